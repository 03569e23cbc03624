"""Headered CSV exports: reading raw chunks as text, and writing exports.

Raw exports are read under a declared all-text schema, never inferred, so
tokens such as 'NA' or 'NaN' stay text and only empty fields become null.
Quotes are escaped by doubling them, as spreadsheet tools do.
"""

from __future__ import annotations

import csv
import re
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import text_schema
from .files import Folder, first_lines, join_files

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


# Null marker that never occurs in text, so a quoted empty field stays ''.
NEVER_NULL = "\u0000"


def read_raw(spark: SparkSession, path, schema: T.StructType, multiline: bool = True,
             keep_empty: bool = False) -> DataFrame:
    """Reads headered CSV files as the given schema.

    The header of every file must name the schema's columns in order, else
    the read fails. With `multiline`, quoted fields may hold line breaks; each
    file is then read by one task, so exports should come in bounded chunks.
    Empty fields are null; with `keep_empty`, only unquoted empty fields are
    null and a quoted empty field ("") reads as ''.
    """
    reader = (spark.read.schema(schema).options(**CSV_OPTIONS)
              .option("enforceSchema", "false")
              .option("multiLine", str(multiline).lower())
              .option("mode", "FAILFAST"))
    if keep_empty:
        reader = reader.option("nullValue", NEVER_NULL)
    return reader.csv(path)


def holds_line_breaks(df: DataFrame) -> Column:
    """Whether any text of a frame holds a line break, as an aggregate to observe while the frame is written."""
    texts = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, T.StringType)]
    broken = [F.coalesce(F.contains(text, F.lit(end)), F.lit(False)) for text in texts for end in "\n\r"]
    return F.coalesce(F.bool_or(reduce(Column.__or__, broken, F.lit(False))), F.lit(False))


def read_large(spark: SparkSession, path, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """Reads CSV files written by `write_csv` like `read_raw`, but every file in many tasks.

    Without `multiline`, no field may hold a line break; the files are then read once
    and nothing is shuffled. With it, quoted fields may hold them: a line whose quotes are odd in number opens
    or closes such a field. These lines are counted block by block, and the lines
    between an opening and its closing one are put together again.
    """
    if not multiline:
        return read_raw(spark, path, schema, multiline=False)
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    for file, line in zip(files, first_lines(spark, files), strict=True):
        if line is not None and next(csv.reader([line]), []) != schema.names:
            raise ValueError(f"{file}: its header should name {', '.join(schema.names)}")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
        "value", ((F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2).alias("odd"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd")).select(
        "file", "block", F.coalesce(F.sum("odd").over(earlier.partitionBy("file").orderBy("block")), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("file", "block").orderBy("line")
    lines = (lines.withColumn("place", F.row_number().over(in_block))
             .withColumn("within", F.coalesce(F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .where("block > 0 or place > 1").join(F.broadcast(blocks), ["file", "block"]).withColumn("before", F.col("before") + F.col("within")))
    whole = (F.col("odd") == 0) & (F.col("before") % 2 == 0)
    broken = lines.where(~whole).groupBy("file", F.floor(F.col("before") / 2)).agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    records = lines.where(whole).select("value").unionAll(broken.select(F.array_join("lines.value", "\n")))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    options = CSV_OPTIONS | {"header": "false", "mode": "FAILFAST", "multiLine": "true", "lineSep": "\n"}
    return records.where("value != ''").select(F.from_csv("value", columns, options).alias("row")).select("row.*")


def read_exports(spark: SparkSession, path, columns) -> DataFrame:
    """Reads headered CSV files by column name, whatever the order of each file's columns.

    Returns the named columns as text; other columns are left out. A file whose
    header lacks one of them, or names one twice, is an error, except that a file
    without any content has no rows. Empty fields are null; all other text stays as
    it is. Each file is read by one task, so exports should come in bounded chunks.

    Only the first line of each file is read to learn its header. Files with equal
    headers are then read together.
    """
    # Spark lists the files, so hidden ones are left out and patterns work as in any read.
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    layouts: dict[tuple, list] = {}
    for file, line in zip(files, first_lines(spark, files), strict=True):
        if line is None:
            continue
        header = tuple(next(csv.reader([line.removeprefix("\ufeff")]), ()))
        wrong = [c for c in columns if header.count(c) != 1]
        if wrong:
            raise ValueError(f"{file}: its header should name {', '.join(wrong)} once")
        layouts.setdefault(header, []).append(re.sub(r"([\\*?\[\]{}])", r"\\\1", file))
    if not layouts:
        return spark.createDataFrame([], text_schema(columns))
    frames = []
    for header, group in layouts.items():
        places = text_schema([f"c{i}" for i in range(len(header))])
        rows = spark.read.schema(places).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(group)
        frames.append(rows.select(*[F.col(f"c{header.index(c)}").alias(c) for c in columns]))
    return reduce(DataFrame.unionAll, frames)


def combine(frames) -> DataFrame:
    """UNION ALL of exports, aligned by column name; a column missing from an
    export is null in its rows. Repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_chunks(spark: SparkSession, layouts) -> DataFrame:
    """Reads several groups of exports, one (path or glob, schema) per header
    layout, and combines them by column name."""
    return combine([read_raw(spark, path, schema) for path, schema in layouts])


def write_csv(df: DataFrame, path: str, single_file: bool = False, rows_per_file: int | None = None,
              mode: str = "overwrite") -> None:
    """Writes headered CSV, keeping leading and trailing spaces.

    `single_file` writes exactly one data file. Under a folder that is mounted on
    all machines, many tasks write it together; in other file systems, whose files
    have one writer each, the final write runs in one task. `rows_per_file` bounds
    the data rows of each file; every file gets its own header line.
    """
    if single_file and not rows_per_file and Folder(df.sparkSession, path).mounted:
        return _write_together(df, path, mode)
    w = _writer(df.repartition(1) if single_file else df, mode)
    if rows_per_file:
        w = w.option("maxRecordsPerFile", int(rows_per_file))
    w.csv(path)


def _writer(df: DataFrame, mode: str):
    return (df.write.mode(mode).options(**CSV_OPTIONS)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("dateFormat", "yyyy-MM-dd"))


def _write_together(df: DataFrame, path: str, mode: str) -> None:
    """Writes one file from pieces, which lie beside the target meanwhile. It appears when it is complete."""
    spark = df.sparkSession
    target, pieces = Folder(spark, path), Folder(spark, f"{path.rstrip('/')}-pieces-{uuid.uuid4().hex}")
    _writer(df, "error").option("header", "false").csv(pieces.path)
    old = target.names()
    # Without rows, Spark writes one file with the header alone, and clears the target if it should.
    _writer(df.limit(0), mode).csv(path)
    for name in [n for n in target.names() if n.endswith(".csv") and n not in old]:
        target.move(name, f"_header-{name}")
        parts = sorted(n for n in pieces.names() if n.endswith(".csv"))
        join_files(spark, [target.local(f"_header-{name}"), *map(pieces.local, parts)], target.local(f"_joined-{name}"))
        target.delete(f"_header-{name}")
        target.move(f"_joined-{name}", name)
    pieces.delete("")


def file_row_counts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Data rows per CSV file of a folder: file_name and rows."""
    df = read_raw(spark, path, schema).select(F.input_file_name().alias("_file"))
    return (df.groupBy("_file").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.regexp_extract("_file", r"([^/]+)$", 1).alias("file_name"), "rows"))
