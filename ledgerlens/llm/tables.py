"""Intermediate tables in the cluster's shared folder, and null-safe column helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes a frame as Parquet under the shared folder and reads it back.

    This cuts the lineage: a lost executor never makes later steps compute the
    frame again, and Spark knows the table's true size when it plans a join.
    Joins with the stored table start from shuffles of their own, which
    adaptive execution can split where a key is frequent.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def packed(rows: DataFrame, **columns) -> DataFrame:
    """The rows as one struct column `row` beside new columns, so that no names can clash."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *[c.alias(name) for name, c in columns.items()])


def unpacked(rows: DataFrame, columns: list[str], **changed) -> DataFrame:
    """The columns of `packed` rows again, with new values for some of them."""
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in columns])
