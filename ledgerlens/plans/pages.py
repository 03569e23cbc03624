"""Dashboard pages: each page's reports under one filter, as one long table.

A page is the union of its sections, and each section reads the view. Pass a
stored view: over a lazy one, every section would clean and join the raw rows
again. The constants below name the view columns that each page needs.

Columns: section, key (the group value or figure name), measure (dollars or
a count), pct (a share or rate), label (display text), position (rank where
the section is ordered).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import millions_label, percent_label, thousands_label
from ..operators import reports as rep
from ..operators.model import apply_filters
from ..rules import Segment
from ..schemas import TOTAL

SIDEBAR_COLUMNS = ("date", "year", "customer_id", "city", "income_level")
OVERVIEW_COLUMNS = ("month", "spending_type", "transaction_type", "amount_usd", "is_anomaly", "category", "city",
                    "income_level", "customer_id")
SPENDING_COLUMNS = ("transaction_id", "category", "sub_category", "spending_type", "transaction_type", "amount_usd",
                    "payment_method")
CUSTOMERS_COLUMNS = ("customer_id", "city", "occupation", "income_level", "gender", "transaction_type", "amount_usd")
SAVINGS_COLUMNS = ("month", "spending_type", "sub_category", "income_level", "amount_usd")
QUALITY_COLUMNS = ("transaction_id", "customer_id", "date", "amount", "currency", "amount_usd", "category",
                   "sub_category", "spending_type", "transaction_type", "payment_method", "is_anomaly")


def section(df: DataFrame, name: str, key, measure=None, pct=None, label=None, position=None) -> DataFrame:
    def c(x, cast):
        if x is None:
            return F.lit(None).cast(cast)
        return (F.col(x) if isinstance(x, str) else x).cast(cast)
    key_col = F.col(key) if isinstance(key, str) else key
    return df.select(
        F.lit(name).alias("section"), key_col.cast("string").alias("key"),
        c(measure, TOTAL).alias("measure"), c(pct, "double").alias("pct"),
        c(label, "string").alias("label"), c(position, "int").alias("position"),
    )


def _union(parts) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _kpi_sections(v: DataFrame) -> list:
    k = rep.kpi_overview(v)
    return [
        section(k, "kpi", F.lit("income"), "income", label=millions_label("income")),
        section(k, "kpi", F.lit("expense"), "expense", label=millions_label("expense")),
        section(k, "kpi", F.lit("savings_rate"), pct="savings_rate", label=percent_label("savings_rate")),
        section(k, "kpi", F.lit("anomalies"), "anomalies", label=thousands_label("anomalies")),
    ]


def sidebar_page(view: DataFrame) -> DataFrame:
    """Date limits, filter choices and dataset sizes of the unfiltered view."""
    bounds = rep.date_bounds(view)
    stats = rep.dataset_stats(view)
    opts = rep.filter_options(view)
    return _union([
        section(bounds, "date_limits", F.lit("min_date"), label="min_date"),
        section(bounds, "date_limits", F.lit("max_date"), label="max_date"),
        section(opts, "choices", F.concat_ws(":", "option", "value"), label="value", position="position"),
        *[section(stats, "dataset", F.lit(c), c) for c in ("transactions", "customers", "first_year", "last_year")],
    ])


def overview_page(view: DataFrame, segment: Segment | None = None) -> DataFrame:
    v = apply_filters(view, segment)
    monthly = rep.monthly_by_spending_type(v)
    return _union([
        *_kpi_sections(v),
        section(monthly, "monthly_trend", F.concat_ws("|", "month", "spending_type"), "usd"),
        section(rep.top_category_share(v), "top_categories", "category", "usd", "pct", "label", "position"),
        section(rep.top_cities(v), "top_cities", "city", "usd", position="position"),
        section(rep.city_expense_share(v), "city_share", "city", "usd", "pct", "label"),
        section(rep.with_share(rep.customers_by(v, "income_level"), "customers"), "customer_mix",
                "income_level", "customers", "pct"),
    ])


def spending_page(view: DataFrame, segment: Segment | None = None) -> DataFrame:
    v = apply_filters(view, segment)
    return _union([
        section(rep.with_share(rep.expense_by(v, "category"), "usd"), "expense_by_category",
                "category", "usd", "pct"),
        section(rep.with_share(rep.essential_split(v), "usd"), "essential_split", "spending_type", "usd", "pct"),
        section(rep.payment_method_usage(v), "payment_methods", "payment_method", "transactions",
                label="label", position="position"),
        section(rep.top_sub_categories(v), "top_sub_categories", "sub_category", "usd",
                label="label", position="position"),
    ])


def customers_page(view: DataFrame, segment: Segment | None = None) -> DataFrame:
    v = apply_filters(view, segment)
    return _union([
        section(rep.expense_by(v, "city"), "expense_by_city", "city", "usd"),
        section(rep.expense_by_occupation(v), "expense_by_occupation", "occupation", "usd",
                position="position"),
        section(rep.with_share(rep.customers_by(v, "income_level"), "customers"), "customers_by_income_level",
                "income_level", "customers", "pct"),
        section(rep.with_share(rep.customers_by(v, "gender"), "customers"), "customers_by_gender",
                "gender", "customers", "pct"),
    ])


def savings_page(view: DataFrame, segment: Segment | None = None) -> DataFrame:
    v = apply_filters(view, segment)
    return _union([
        section(rep.savings_by(v, "month"), "monthly_savings", "month", "usd"),
        section(rep.savings_by_income_level(v), "savings_by_income_level", "income_level", "usd",
                position="position"),
        section(rep.income_by_source(v), "income_by_source", "sub_category", "usd", label="label",
                position="position"),
    ])


def quality_page(view: DataFrame, segment: Segment | None = None) -> DataFrame:
    v = apply_filters(view, segment)
    q = rep.quality_summary(v)
    return _union([
        section(rep.with_share(rep.currency_distribution(v), "transactions"), "currencies", "currency",
                "transactions", "pct"),
        section(rep.anomalies_by_category(v), "anomalies_by_category", "category", "anomalies",
                position="position"),
        *[section(q, "quality", F.lit(c), c) for c in ("rows", "anomalies", "unknown_payments", "uncategorised")],
        section(q, "quality", F.lit("anomaly_pct"), pct="anomaly_pct", label=percent_label("anomaly_pct")),
        section(rep.sample_records(v), "sample_records", "transaction_id", "amount_usd",
                label=F.concat_ws("|", F.col("date").cast("string"), "category", "payment_method"),
                position="position"),
    ])
