"""Figures over months: changes from one month to the next and customers' statements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import TOTAL
from .model import row_class
from .reports import kpi_columns, with_savings_rate


def kpi_period_change(view: DataFrame) -> DataFrame:
    """Each month's headline figures and their change against the calendar month before.

    Changes are percentages of the earlier figure, null unless it is above 0; the
    savings rate changes in percentage points. All are null where the month before
    has no rows. The comparison runs over one row per month.
    """
    months = with_savings_rate(view.groupBy("month").agg(*kpi_columns()))
    order = Window.orderBy("month")
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    follows = F.add_months(F.lag(first_day).over(order), 1) == first_day

    def before(c: str) -> Column:
        return F.when(follows, F.lag(c).over(order).cast("double"))

    def change(c: str) -> Column:
        return F.when(before(c) > 0, 100.0 * (F.col(c).cast("double") - before(c)) / before(c)).alias(f"{c}_change_pct")
    return months.select("month", "income", "expense", "savings_rate", "anomalies", change("income"), change("expense"),
                         (F.col("savings_rate") - before("savings_rate")).alias("savings_rate_change"), change("anomalies"))


def customer_monthly_statement(view: DataFrame) -> DataFrame:
    """Each known customer's figures of each month with transactions, and the net total to date.

    Savings are debits as a rule and then count as expense too. Transactions are
    summed before the shuffle; the running total orders one row per month.
    """
    savings = F.coalesce(F.sum(F.when(row_class("savings"), F.col("amount_usd"))), F.lit(0)).cast(TOTAL)
    months = view.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("transactions"), *kpi_columns(), savings.alias("savings"))
    to_date = F.sum(F.col("income") - F.col("expense")).over(Window.partitionBy("customer_id").orderBy("month"))
    return with_savings_rate(months).select("customer_id", "month", "transactions", "income", "expense", "savings", "savings_rate", "anomalies",
                                            to_date.cast(TOTAL).alias("net_to_date"))
