"""Operators shared by the transaction, customer and category jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import styled

def normalize_text(df: DataFrame, styles: dict) -> DataFrame:
    """Trims the named columns and applies their case style; null stays null."""
    return df.withColumns({c: styled(c, s) for c, s in styles.items()})


def null_safe_same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def dedupe(df: DataFrame, keys=("transaction_id",), order_by=None, latest_first: str | None = None) -> DataFrame:
    """One row per key; the survivor sorts first by `order_by` (default: every
    other column in table order), ascending, nulls last.

    All null keys form one group. Rows equal in every ordering column are
    interchangeable, so the survivor's values do not depend on partitioning
    or row order. `latest_first` names a timestamp column that orders before
    the others, latest first.

    Written as `row_number() = 1`, which Spark plans with a partial
    per-key limit before the shuffle: each map partition sends at most one row
    per key, so a key holding a large share of the rows never lands whole in
    one task.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else list(others)
    order += [c for c in others if c not in order]
    sort = [F.col(c).asc_nulls_last() for c in order]
    if latest_first is not None:
        sort = [F.col(latest_first).desc_nulls_last()] + sort
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_survivor_rank", F.row_number().over(w)).filter(
        F.col("_survivor_rank") == 1).drop("_survivor_rank")


def consistent_keys(df: DataFrame, key: str, value_columns, rows_column: str = "rows"):
    """Splits keys into accepted and rejected by whether all their rows agree.

    Returns (accepted, rejected). `accepted` has one row per key whose rows are
    all identical in `value_columns` (exact repeats count once), with those
    values. `rejected` lists keys whose rows differ, with their row count.
    One aggregation computes both.
    """
    row = F.struct(*[F.col(c) for c in value_columns])
    g = df.groupBy(key).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.count(F.lit(1)).alias(rows_column)
    )
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    accepted = g.filter(same).select(key, *[F.col(f"_lo.{c}").alias(c) for c in value_columns])
    rejected = g.filter(~same).select(key, rows_column)
    return accepted, rejected
