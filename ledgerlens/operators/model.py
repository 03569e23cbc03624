"""The analysis view and the report filters.

The view is the fact left-joined to the customer dimension, with calendar
columns. It stays lazy: each report prunes it to the columns it needs, and
filters reach the Parquet scan of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..rules import KNOWN_SPENDING_TYPES, Segment
from ..schemas import VIEW_COLUMNS

CUSTOMER_ATTRIBUTES = ("city", "occupation", "income_level", "age", "gender", "monthly_income_usd")


def with_calendar(df: DataFrame, column: str = "date") -> DataFrame:
    """Adds month ('yyyy-MM'), year and month_num (1 to 12)."""
    d = F.col(column)
    return df.withColumns({
        "month": F.date_format(d, "yyyy-MM"),
        "year": F.year(d),
        "month_num": F.month(d),
    })


def analysis_view(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every fact row with its customer's attributes and calendar columns.

    Unmatched transactions stay, with null customer columns; the view's
    customer_id comes from the customer row, so it is null for them.

    Spark broadcasts the customers while their current size allows it and
    shuffles both sides otherwise. Pass the stored customer table for a large
    dimension: adaptive execution then splits the partitions of customers with
    many transactions.
    """
    cust = customers.select(
        F.col("customer_id").alias("_cust_key"),
        *CUSTOMER_ATTRIBUTES,
        F.col("customer_id").alias("_cust_id"),
    )
    joined = fact.join(cust, fact["customer_id"] == cust["_cust_key"], "left")
    joined = with_calendar(joined.drop("customer_id").withColumnRenamed("_cust_id", "customer_id"))
    return joined.select(*VIEW_COLUMNS)


def apply_filters(view: DataFrame, segment: Segment | None = None) -> DataFrame:
    """Optional filters, ANDed: a date range (both ends included, applied only
    when both are given) and exact city and income level ('All' or None turns
    a filter off)."""
    if segment is None:
        return view
    if segment.date_from is not None and segment.date_to is not None:
        view = view.filter(F.col("date").between(F.lit(segment.date_from).cast("date"),
                                                 F.lit(segment.date_to).cast("date")))
    for column, value in (("city", segment.city), ("income_level", segment.income_level)):
        if value is not None and value != "All":
            view = view.filter(F.col(column) == F.lit(value))
    return view


def row_class(name: str) -> Column:
    """The rows a report selects, as a never-null boolean column."""
    st, tt = F.col("spending_type"), F.col("transaction_type")
    classes = {
        "debit": tt == "debit",
        "income": st == "Income",
        "savings": st == "Savings",
        "essential": st == "Essential",
        "non_essential": st == "Non-Essential",
        "known_type": st.isin(*KNOWN_SPENDING_TYPES),
        "anomaly": F.col("is_anomaly"),
    }
    return F.coalesce(classes[name], F.lit(False))


def row_class_flags(view: DataFrame) -> DataFrame:
    """One row per transaction with every report row class as a flag."""
    names = ("debit", "income", "savings", "essential", "non_essential", "known_type", "anomaly")
    return view.select("transaction_id", *[row_class(n).alias(f"is_{n}") for n in names])
