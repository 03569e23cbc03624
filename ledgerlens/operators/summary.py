"""A daily summary of the analysis view, from which reports are answered without reading transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..rules import Segment
from ..schemas import TOTAL
from .model import apply_filters, row_class
from .reports import usd_total, with_savings_rate

ALL = "all"
BREAKDOWNS = ("category", "sub_category", "spending_type", "payment_method", "currency", "occupation")
KEYS = ("date", "city", "income_level", "breakdown", "value")
COUNTS, AMOUNTS = ("transactions", "anomalies"), ("usd", "expense", "income", "savings")
SUMMARY_COLUMNS = ("date", "city", "income_level", *BREAKDOWNS, "amount_usd", "transaction_type", "is_anomaly")


def daily_summary(view: DataFrame) -> DataFrame:
    """Counts and dollar sums per day, city, income level and value of each breakdown.

    Every transaction counts once in each breakdown, and in 'all' (value 'All').
    Null values form groups of their own. The view is read once. Its rows are first
    brought together by month, so that a task sums up the days of a few months and not
    groups of the whole period; adaptive execution splits a month with many rows. The
    sums are then shuffled, about as many as the result has rows.
    """
    view = view.select(*SUMMARY_COLUMNS, "month").hint("rebalance", "month")
    values = F.array(F.struct(F.lit(ALL).alias("breakdown"), F.lit("All").alias("value")),
                     *[F.struct(F.lit(b).alias("breakdown"), F.col(b).alias("value")) for b in BREAKDOWNS])
    usd = F.col("amount_usd")
    rows = view.select("date", "city", "income_level", usd.alias("usd"), F.when(row_class("debit"), usd).alias("expense"), F.when(row_class("income"), usd).alias("income"),
                       F.when(row_class("savings"), usd).alias("savings"), row_class("anomaly").alias("anomaly"), F.inline(values))
    return rows.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("transactions"), F.count_if("anomaly").alias("anomalies"), *[usd_total(c).alias(c) for c in AMOUNTS])


def summarised(summary: DataFrame, breakdown: str = ALL, segment: Segment | None = None) -> DataFrame:
    """A report from the stored summary: every measure per value of a breakdown, under the reports' filters."""
    rows = apply_filters(summary.filter(F.col("breakdown") == breakdown), segment)
    totals = [F.coalesce(F.sum(c), F.lit(0)).cast("long" if c in COUNTS else TOTAL).alias(c) for c in (*COUNTS, *AMOUNTS)]
    return rows.groupBy("value").agg(*totals)


def summarised_kpis(summary: DataFrame, segment: Segment | None = None) -> DataFrame:
    """The headline figures from the stored summary; the same as `kpi_overview` of the filtered view."""
    totals = summarised(summary, ALL, segment).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(c) for c, kind in (("income", TOTAL), ("expense", TOTAL), ("anomalies", "long"))])
    return with_savings_rate(totals).select("income", "expense", "savings_rate", "anomalies")
