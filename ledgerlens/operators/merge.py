"""Merging a later re-export of transactions into the loaded fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..rules import DEFAULT_RULES, CleaningRules
from ..schemas import RAW_TXN_COLUMNS
from .common import dedupe
from .transactions import clean_survivors


def align_resend(resend: DataFrame) -> DataFrame:
    """Re-export columns matched by name to the raw layout, plus exported_at.

    A re-export has no raw spending type; it is null (the type is looked up anyway).
    """
    cols = [F.col(c).cast("string").alias(c) if c in resend.columns else F.lit(None).cast("string").alias(c)
            for c in RAW_TXN_COLUMNS]
    return resend.select(*cols, F.col("exported_at"))


def latest_resent(resend: DataFrame) -> DataFrame:
    """One raw row per re-sent transaction id: the latest export wins, ties are
    broken by the other raw columns as in the main dedupe."""
    aligned = align_resend(resend)
    kept = dedupe(aligned, ["transaction_id"], order_by=list(RAW_TXN_COLUMNS[1:]), latest_first="exported_at")
    return kept.select(*RAW_TXN_COLUMNS)


def fact_changes(fact: DataFrame, resend: DataFrame, category_dim: DataFrame,
                 rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """What `merge_resend` changes in the fact, value by value.

    One row per transaction and column that differs: transaction_id, column_name,
    change ('added' for a transaction new to the fact, else 'changed'), old_value
    and new_value as text. Rows that are sent again unchanged give none. Only the
    re-sent transactions are compared.
    """
    new = clean_survivors(latest_resent(resend), category_dim, rules)
    columns = [c for c in new.columns if c != "transaction_id"]
    old = fact.select(F.col("transaction_id").alias("_id"), F.struct(*columns).alias("_old"))
    both = new.join(old, F.col("transaction_id").eqNullSafe(F.col("_id")), "left")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").cast("string").alias("old_value"), F.col(c).cast("string").alias("new_value")) for c in columns])
    change = F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change")
    return (both.select("transaction_id", change, F.inline(cells)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select("transaction_id", "column_name", "change", "old_value", "new_value"))


def merge_resend(fact: DataFrame, resend: DataFrame, category_dim: DataFrame,
                 rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The fact with re-sent transactions replaced and new ones added.

    Kept re-sent rows are cleaned with the load's rules; rows whose date does
    not parse are not applied. Ids compare null-safe, so the fact stays unique
    by transaction_id. Spark broadcasts the
    batch's ids while they are few, so the fact is filtered in place; applying the
    same batch again gives the same fact.
    """
    return with_replaced(fact, clean_survivors(latest_resent(resend), category_dim, rules))


def with_replaced(fact: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The fact with the cleaned rows in place of those with the same ids. `cleaned` is read twice."""
    ids = cleaned.select(F.col("transaction_id").alias("_batch_id"))
    untouched = fact.join(ids, fact["transaction_id"].eqNullSafe(F.col("_batch_id")), "left_anti")
    return untouched.unionByName(cleaned)
