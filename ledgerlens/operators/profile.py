"""Profiles of raw export files, to find a broken file and column before the load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_date_mixed, parse_decimal
from ..schemas import RAW_TXN_COLUMNS

PROFILED = tuple(c for c in RAW_TXN_COLUMNS if c != "source_file")


def profile_exports(raw: DataFrame) -> DataFrame:
    """One row per source_file and column: rows, missing, unreadable and distinct values.

    Missing values are null, empty or only spaces; unreadable ones are dates and
    amounts that the load can't read. Rows are counted per value first, so every
    value is judged once and the distinct count is exact without holding a file's
    values in memory.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in PROFILED])
    values = raw.select("source_file", F.inline(cells)).groupBy("source_file", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    name, value = F.col("column_name"), F.col("value")
    missing = F.coalesce(F.trim(value) == "", F.lit(True))
    read = F.when(name == "date", parse_date_mixed("value").isNotNull()).when(name == "amount", parse_decimal(F.regexp_replace(value, ",", "")).isNotNull())
    read = read.when(name == "amount_usd", parse_decimal("value").isNotNull()).otherwise(True)
    return values.groupBy("source_file", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("missing"),
        F.sum(F.when(~missing & ~read, F.col("n")).otherwise(0)).alias("unreadable"), F.count("value").alias("distinct_values"))
