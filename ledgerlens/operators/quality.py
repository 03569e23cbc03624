"""Load audit, row-count validation and dimension key checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_date_mixed, parse_decimal
from ..rules import DEFAULT_COUNT_RULES, CountRule
from ..schemas import RAW_CUSTOMER_COLUMNS, RAW_TXN_COLUMNS
from .categories import normalize_categories
from .common import consistent_keys
from .reports import usd_total
from .transactions import dedupe_transactions

AUDIT_COLUMNS = ("raw_transactions", "customers", "categories", "after_dedupe", "duplicates_removed",
                 "bad_dates", "final_rows", "anomalies", "total_removed")


def transaction_stage_counts(raw_tx: DataFrame) -> DataFrame:
    """Counts after the dedupe: surviving ids, undated survivors and anomalies
    among the dated ones, in one pass over the dedupe."""
    survivors = dedupe_transactions(raw_tx.select(*RAW_TXN_COLUMNS))
    dated = parse_date_mixed("date").isNotNull()
    amount = parse_decimal(F.regexp_replace(F.col("amount"), ",", ""))
    anomaly = F.coalesce(amount <= 0, F.lit(True))
    return survivors.agg(
        F.count(F.lit(1)).alias("after_dedupe"),
        F.count_if(~dated).alias("bad_dates"),
        F.count_if(dated & anomaly).alias("anomalies"),
    )


def etl_audit(raw_tx: DataFrame, raw_customers: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """One row of load stage counts. Law: raw = duplicates + bad dates + final."""
    tx = transaction_stage_counts(raw_tx)
    sizes = [(name, df.agg(F.count(F.lit(1)).alias("value"))) for name, df in
             (("raw_transactions", raw_tx), ("customers", raw_customers), ("categories", raw_categories))]
    long = reduce(DataFrame.unionByName, [
        tx.select(F.stack(F.lit(3), *[x for c in ("after_dedupe", "bad_dates", "anomalies")
                                       for x in (F.lit(c), F.col(c))]).alias("metric", "value")),
        *[df.select(F.lit(name).alias("metric"), "value") for name, df in sizes],
    ])
    wide = long.agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m)
                      for m in ("raw_transactions", "customers", "categories", "after_dedupe",
                                "bad_dates", "anomalies")])
    raw, after, bad = F.col("raw_transactions"), F.col("after_dedupe"), F.col("bad_dates")
    return wide.select(
        "raw_transactions", "customers", "categories", "after_dedupe",
        (raw - after).alias("duplicates_removed"), "bad_dates", (after - bad).alias("final_rows"),
        "anomalies", (raw - (after - bad)).alias("total_removed"),
    )


def check_counts(tables: dict, rules=DEFAULT_COUNT_RULES) -> DataFrame:
    """One row per rule: table_name, actual, rule, threshold, passed."""
    rows = []
    for r in rules:
        actual = tables[r.table_name].agg(F.count(F.lit(1)).alias("actual"))
        ok = (F.col("actual") >= r.threshold) if r.rule == "at_least" else (F.col("actual") == r.threshold)
        rows.append(actual.select(
            F.lit(r.table_name).alias("table_name"), "actual", F.lit(r.rule).alias("rule"),
            F.lit(r.threshold).cast("bigint").alias("threshold"), ok.alias("passed")))
    return reduce(DataFrame.unionByName, rows)


class ValidationError(AssertionError):
    """Raised when a row-count check fails."""


def require(checks: DataFrame) -> list:
    """Collects the check rows (one per rule) and raises naming every failed one."""
    rows = checks.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        detail = "; ".join(f"{r['table_name']}: {r['actual']} rows, expected {r['rule']} {r['threshold']}"
                           for r in failed)
        raise ValidationError(f"row-count checks failed: {detail}")
    return rows


def dimension_key_check(raw_customers: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Dimension keys whose repeated rows disagree, which the dimension loads reject.

    Customers compare whole raw rows; categories compare normalised rows.
    Keys whose repeats are identical are not listed.
    """
    cust_values = [c for c in RAW_CUSTOMER_COLUMNS if c != "customer_id"]
    _, cust_bad = consistent_keys(raw_customers.select(*RAW_CUSTOMER_COLUMNS), "customer_id", cust_values)
    _, cat_bad = consistent_keys(normalize_categories(raw_categories), "sub_category",
                                 ["category", "spending_type"])
    return (cust_bad.select(F.lit("customers").alias("table_name"),
                            F.col("customer_id").alias("key_value"), "rows")
            .unionByName(cat_bad.select(F.lit("categories").alias("table_name"),
                                        F.col("sub_category").alias("key_value"), "rows")))


def orphan_keys(fact: DataFrame, customers: DataFrame, categories: DataFrame, raw_customers: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Customer and category keys of the fact that the dimensions lack, with the transactions and dollars behind each.

    `cause` is 'rejected' where the raw exports do hold the key, so that the load
    left it out because its records differ, else 'missing'. Keys compare exactly; a
    null key matches nothing and is listed too. The fact is summed up per key before
    anything is joined.
    """
    found = []
    for table, key, dimension, raw in (
            ("customers", "customer_id", customers, raw_customers.select("customer_id")),
            ("categories", "sub_category", categories, normalize_categories(raw_categories).select("sub_category"))):
        used = fact.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("transactions"), usd_total().alias("usd"))
        orphans = used.join(dimension.select(F.col(key).alias("known")), F.col("key_value") == F.col("known"), "left_anti")
        exported = raw.select(F.col(key).alias("exported")).distinct()
        cause = F.when(F.col("exported").isNotNull(), "rejected").otherwise("missing")
        found.append(orphans.join(exported, F.col("key_value") == F.col("exported"), "left")
                     .select(F.lit(table).alias("table_name"), "key_value", cause.alias("cause"), "transactions", "usd"))
    return reduce(DataFrame.unionByName, found)


__all__ = ["AUDIT_COLUMNS", "CountRule", "ValidationError", "check_counts", "dimension_key_check",
           "etl_audit", "orphan_keys", "require", "transaction_stage_counts"]
