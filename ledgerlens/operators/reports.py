"""Dashboard figures over the analysis view.

Every grouped report drops null group keys and gives 0 for a group whose
amounts are all null. Sums stay decimal, so totals are exact. Grouping uses
Spark's partial aggregation, so a customer or category holding a large share
of the rows is summed within each map partition before the shuffle.

Positions and shares are computed on aggregated rows, whose number is the
number of distinct group values (categories, cities, levels), not the number
of transactions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import millions_label, percent_label, thousands_label, title_case
from ..schemas import TOTAL
from .model import row_class


def usd_total(column: str = "amount_usd") -> Column:
    """Exact dollar sum; null amounts are skipped and an empty sum is 0."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)


def sum_by(v: DataFrame, key, rows: Column | None = None, measure: str = "usd") -> DataFrame:
    """Dollar total per non-null value of `key` (one column or several)."""
    keys = [key] if isinstance(key, str) else list(key)
    if rows is not None:
        v = v.filter(rows)
    for k in keys:
        v = v.filter(F.col(k).isNotNull())
    return v.groupBy(*keys).agg(usd_total().alias(measure))


def count_by(v: DataFrame, key: str, rows: Column | None = None,
             measure: str = "transactions") -> DataFrame:
    """Number of non-null transaction ids per non-null value of `key`."""
    if rows is not None:
        v = v.filter(rows)
    return v.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("transaction_id").alias(measure))


def customers_by(v: DataFrame, key: str, measure: str = "customers") -> DataFrame:
    """Exact number of distinct matched customers with a transaction, per value of `key`."""
    return v.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.countDistinct("customer_id").alias(measure))


def approx_customers_by(v: DataFrame, key: str, rsd: float = 0.01,
                        measure: str = "customers_est") -> DataFrame:
    """Distinct matched customers per value of `key`, estimated with HyperLogLog++.

    Each task keeps a fixed-size sketch per group instead of the set of ids,
    so the cost does not grow with the number of customers. The relative
    standard deviation is `rsd`; small groups are counted almost exactly.
    """
    return v.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias(measure))


def ranked(df: DataFrame, measure: str, ascending: bool, key, position: str = "position") -> DataFrame:
    """Adds a 1-based position by `measure`; equal measures are ordered by `key`.

    Runs on an aggregated result, one row per group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    m = F.col(measure).asc() if ascending else F.col(measure).desc()
    w = Window.orderBy(m, *[F.col(k).asc() for k in keys])
    return df.withColumn(position, F.row_number().over(w))


def top_k(df: DataFrame, measure: str, k: int, key, position: str = "position") -> DataFrame:
    """The k groups with the largest measure, ties broken by key ascending.

    orderBy + limit plans as a per-partition top-k followed by one merge of at
    most k rows per partition.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = df.orderBy(F.col(measure).desc(), *[F.col(k_).asc() for k_ in keys]).limit(k)
    return ranked(best, measure, False, keys, position)


def with_share(df: DataFrame, measure: str, partition_by=None, out: str = "pct") -> DataFrame:
    """Adds 100 * measure / total of the measure within the partition (the whole
    result when None); null when the total is 0."""
    parts = [] if partition_by is None else ([partition_by] if isinstance(partition_by, str) else list(partition_by))
    total = F.sum(F.col(measure)).over(Window.partitionBy(*parts))
    pct = F.when(total != 0, F.lit(100.0) * F.col(measure).cast("double") / total.cast("double"))
    return df.withColumn(out, pct)


# ---- headline figures -------------------------------------------------------

def kpi_columns() -> list:
    income = F.coalesce(F.sum(F.when(row_class("income"), F.col("amount_usd"))), F.lit(0)).cast(TOTAL)
    expense = F.coalesce(F.sum(F.when(row_class("debit"), F.col("amount_usd"))), F.lit(0)).cast(TOTAL)
    return [income.alias("income"), expense.alias("expense"),
            F.count_if(row_class("anomaly")).alias("anomalies")]


def with_savings_rate(df: DataFrame) -> DataFrame:
    """savings_rate = (income - expense) / income * 100 when income > 0, else 0."""
    i, e = F.col("income"), F.col("expense")
    rate = F.when(i > 0, (i - e).cast("double") / i.cast("double") * 100.0).otherwise(F.lit(0.0))
    return df.withColumn("savings_rate", rate)


def kpi_overview(v: DataFrame) -> DataFrame:
    """Income (spending_type 'Income'), expense (debits, savings included),
    savings rate and anomaly count, in one pass. Anomalies stay in the sums."""
    out = with_savings_rate(v.agg(*kpi_columns()))
    return out.select("income", "expense", "savings_rate", "anomalies")


def kpi_by_segment(v: DataFrame, dimensions=("city", "income_level"), all_label: str = "All") -> DataFrame:
    """Headline figures for every combination of filter choices, 'All' included.

    The view is first summed per (city, income level) pair, with partial
    sums before the shuffle; the cube over those few pairs then produces
    every grouping set. A null value counts only under 'All' for its column.
    One zero-valued row is added so the ('All', 'All') total exists even for
    an empty view.
    """
    dims = list(dimensions)
    pairs = v.groupBy(*dims).agg(
        F.sum(F.when(row_class("income"), F.col("amount_usd"))).alias("_income"),
        F.sum(F.when(row_class("debit"), F.col("amount_usd"))).alias("_expense"),
        F.count_if(row_class("anomaly")).alias("_anomalies"),
    )
    zero = pairs.sparkSession.createDataFrame([tuple([None] * len(dims) + [None, None, 0])], pairs.schema)
    cube = pairs.unionByName(zero).cube(*dims).agg(
        F.coalesce(F.sum("_income"), F.lit(0)).cast(TOTAL).alias("income"),
        F.coalesce(F.sum("_expense"), F.lit(0)).cast(TOTAL).alias("expense"),
        F.coalesce(F.sum("_anomalies"), F.lit(0)).cast("bigint").alias("anomalies"),
        *[F.grouping(d).alias(f"_g_{d}") for d in dims],
    )
    for d in dims:
        # A grouped null is no filter choice, nor is a value called like the total:
        # both count in the totals only.
        cube = cube.filter((F.col(f"_g_{d}") == 1) | (F.col(d) != all_label))
    labelled = cube.select(
        *[F.when(F.col(f"_g_{d}") == 1, F.lit(all_label)).otherwise(F.col(d)).alias(d) for d in dims],
        "income", "expense", "anomalies",
    )
    return with_savings_rate(labelled).select(*dims, "income", "expense", "savings_rate", "anomalies")


def quality_summary(v: DataFrame) -> DataFrame:
    """Rows, anomalies and their percentage (null for no rows), 'Unknown'
    payment methods and uncategorised rows (case-insensitive)."""
    out = v.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(row_class("anomaly")).alias("anomalies"),
        F.count_if(F.col("payment_method") == "Unknown").alias("unknown_payments"),
        F.count_if(F.lower(F.col("sub_category")) == "uncategorised").alias("uncategorised"),
    )
    pct = F.when(F.col("rows") > 0, F.col("anomalies").cast("double") * 100.0 / F.col("rows"))
    return out.select("rows", "anomalies", pct.alias("anomaly_pct"), "unknown_payments", "uncategorised")


def date_bounds(view: DataFrame) -> DataFrame:
    return view.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def filter_options(view: DataFrame, columns=("city", "income_level")) -> DataFrame:
    """Sorted distinct non-null values of each filter column, with positions."""
    long = view.unpivot([], list(columns), "option", "value").filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("option").orderBy(F.col("value").asc())
    return long.withColumn("position", F.row_number().over(w))


def dataset_stats(view: DataFrame) -> DataFrame:
    return view.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("customer_id").alias("customers"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


# ---- grouped reports --------------------------------------------------------

def monthly_by_spending_type(v: DataFrame) -> DataFrame:
    return sum_by(v, ["month", "spending_type"], row_class("known_type"))


def expense_by(v: DataFrame, key: str) -> DataFrame:
    """Dollar spending of debits per value of `key`."""
    return sum_by(v, key, row_class("debit"))


def expense_by_occupation(v: DataFrame) -> DataFrame:
    return ranked(expense_by(v, "occupation"), "usd", True, "occupation")


def essential_split(v: DataFrame) -> DataFrame:
    """Essential against non-essential totals, with no debit filter."""
    return sum_by(v, "spending_type", row_class("essential") | row_class("non_essential"))


def savings_by(v: DataFrame, key: str) -> DataFrame:
    return sum_by(v, key, row_class("savings"))


def savings_by_income_level(v: DataFrame) -> DataFrame:
    return ranked(savings_by(v, "income_level"), "usd", False, "income_level")


def income_by_source(v: DataFrame) -> DataFrame:
    out = ranked(sum_by(v, "sub_category", row_class("income")), "usd", True, "sub_category")
    return out.select("sub_category", title_case("sub_category").alias("label"), "usd", "position")


def payment_method_usage(v: DataFrame) -> DataFrame:
    out = ranked(count_by(v, "payment_method"), "transactions", False, "payment_method")
    return out.select("payment_method", title_case("payment_method").alias("label"),
                      "transactions", "position")


def currency_distribution(v: DataFrame) -> DataFrame:
    return count_by(v, "currency")


def anomalies_by_category(v: DataFrame) -> DataFrame:
    counts = count_by(v, "category", row_class("anomaly"), measure="anomalies")
    return ranked(counts, "anomalies", True, "category")


def city_expense_share(v: DataFrame) -> DataFrame:
    out = with_share(expense_by(v, "city"), "usd")
    return out.withColumn("label", percent_label("pct"))


def top_categories(v: DataFrame, k: int = 6) -> DataFrame:
    return top_k(expense_by(v, "category"), "usd", k, "category")


def top_category_share(v: DataFrame, k: int = 6) -> DataFrame:
    """Each of the top categories as a share of those top categories only."""
    out = with_share(top_categories(v, k), "usd")
    return out.withColumn("label", percent_label("pct"))


def top_sub_categories(v: DataFrame, k: int = 10) -> DataFrame:
    out = top_k(expense_by(v, "sub_category"), "usd", k, "sub_category")
    return out.select("sub_category", title_case("sub_category").alias("label"), "usd", "position")


def top_cities(v: DataFrame, k: int = 8) -> DataFrame:
    return top_k(expense_by(v, "city"), "usd", k, "city")


BREAKDOWN_COLUMNS = ("transaction_id", "customer_id", "category", "spending_type", "transaction_type", "amount_usd",
                     "currency", "income_level", "gender")


def breakdown_share(v: DataFrame) -> DataFrame:
    """Slice percentages of the breakdown reports, in one long table.

    Reads the view five times (BREAKDOWN_COLUMNS of it), so pass a stored one.
    """
    parts = {
        "expense_by_category": expense_by(v, "category").select(
            F.col("category").alias("value"), F.col("usd").alias("measure")),
        "essential_split": essential_split(v).select(
            F.col("spending_type").alias("value"), F.col("usd").alias("measure")),
        "currency_distribution": currency_distribution(v).select(
            F.col("currency").alias("value"), F.col("transactions").alias("measure")),
        "customers_by_income_level": customers_by(v, "income_level").select(
            F.col("income_level").alias("value"), F.col("customers").alias("measure")),
        "customers_by_gender": customers_by(v, "gender").select(
            F.col("gender").alias("value"), F.col("customers").alias("measure")),
    }
    long = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("breakdown"), "value", F.col("measure").cast(TOTAL).alias("measure"))
        for name, df in parts.items()
    ])
    return with_share(long, "measure", "breakdown")


def sample_records(v: DataFrame, n: int = 50) -> DataFrame:
    """The n rows with the smallest transaction_id (a null id first), numbered."""
    cols = ["transaction_id", "customer_id", "date", "amount", "currency", "amount_usd", "category",
            "sub_category", "spending_type", "transaction_type", "payment_method", "is_anomaly"]
    first = v.select(*cols).orderBy(F.col("transaction_id").asc_nulls_first()).limit(n)
    w = Window.orderBy(F.col("transaction_id").asc_nulls_first())
    return first.withColumn("position", F.row_number().over(w))


def title_case_labels(fact: DataFrame, columns=("sub_category", "payment_method")) -> DataFrame:
    """Distinct non-null values of the label columns with their title-case label."""
    long = fact.unpivot([], list(columns), "source", "value").filter(F.col("value").isNotNull()).distinct()
    return long.withColumn("label", title_case("value"))


def format_measures(kpi: DataFrame) -> DataFrame:
    """Report labels of the headline figures: '$129.7M', '9.5%', '59,448'."""
    return kpi.select(
        millions_label("income").alias("income_label"),
        millions_label("expense").alias("expense_label"),
        percent_label("savings_rate").alias("savings_rate_label"),
        thousands_label("anomalies").alias("anomalies_label"),
    )


def sort_dimensions(category_dim_df: DataFrame, customer_dim_df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of each dimension in natural order, nulls last."""
    cats = category_dim_df.select(F.col("category").alias("first"), F.col("sub_category").alias("second"))
    custs = customer_dim_df.select(F.col("customer_id").alias("first"), F.col("name").alias("second"))
    out = []
    for name, df in (("categories", cats), ("customers", custs)):
        order = [F.col("first").asc_nulls_last(), F.col("second").asc_nulls_last()]
        head = df.orderBy(*order).limit(n)
        out.append(head.select(F.lit(name).alias("dimension"),
                               F.row_number().over(Window.orderBy(*order)).alias("position"),
                               "first", "second"))
    return reduce(DataFrame.unionByName, out)

