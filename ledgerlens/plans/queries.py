"""Named jobs over a folder of raw exports, one function per job.

Each function takes a SparkSession and the folder holding the raw Parquet
exports and returns a lazy DataFrame. Jobs that write tables put them in a new
folder under the session's shared folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import parse_date_mixed, parse_iso_date
from ..operators import categories as cat_ops
from ..operators import customers as cust_ops
from ..operators import faults, insight, model, periods, quality
from ..operators import merge as merging
from ..operators import profile as profiles
from ..operators import rejects as rejecting
from ..operators import reports as rep
from ..operators import summary as summaries
from ..operators import transactions as tx_ops
from ..operators.common import normalize_text
from ..rules import DEFAULT_RULES, Segment
from ..schemas import FACT_SCHEMA, LOAD_ORDER, RAW_TXN_COLUMNS, RAW_TXN_SCHEMA
from ..session import run_folder
from ..sources.csv import combine, file_row_counts, holds_line_breaks, read_large, write_csv
from ..sources.warehouse import (
    Warehouse, append_warehouse, create_warehouse, reload_warehouse, write_clustered,
)
from . import pages
from .daily import validated_load
from .resend import BucketedFact
from .tables import RawTables, category_dimension, clean_fact, customer_dimension, view_of

# Filters of the example segment reports.
EXAMPLE_DATE_RANGE = ("2024-01-01", "2024-06-30")
EXAMPLE_SEGMENT = ("Prek Amra", "Low")


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


# ---- customers ---------------------------------------------------------------

def normalize_customer_text(spark, folder):
    return cust_ops.normalize_customer_text(_raw(spark, folder).cust_raw)


def canonicalize_city(spark, folder):
    raw = _raw(spark, folder)
    df = raw.cust_raw.select("customer_id", F.col("city").alias("raw_city"), "city")
    df = normalize_text(df, {"city": "initcap"})
    return cust_ops.canonicalize(df, "city", raw.city_alias).select("customer_id", "raw_city", "city")


def null_age_outliers(spark, folder):
    lo, hi = DEFAULT_RULES.age_bounds
    df = _raw(spark, folder).cust_raw.select("customer_id", F.col("age").alias("raw_age"))
    return cust_ops.null_outside(df, "raw_age", lo, hi, out="age")


def null_invalid_income(spark, folder):
    df = _raw(spark, folder).cust_raw.select(
        "customer_id", F.col("monthly_income_usd").alias("raw_income"))
    return cust_ops.null_non_positive(df, "raw_income", out="monthly_income_usd")


def conform_customers(spark, folder):
    raw = _raw(spark, folder)
    return cust_ops.conform_customers(raw.cust_raw, raw.city_alias)


# ---- categories --------------------------------------------------------------

def normalize_categories(spark, folder):
    return cat_ops.normalize_categories(_raw(spark, folder).category_raw)


def build_category_dim(spark, folder):
    raw = _raw(spark, folder)
    return cat_ops.flatten_taxonomy(raw.category_tree, category_dimension(raw))


def taxonomy_stats(spark, folder):
    return cat_ops.taxonomy_stats(category_dimension(_raw(spark, folder)))


# ---- transactions ------------------------------------------------------------

def dedupe_transactions(spark, folder):
    return tx_ops.dedupe_transactions(_raw(spark, folder).txn_raw.select(*RAW_TXN_COLUMNS))


def normalize_transaction_text(spark, folder):
    return tx_ops.normalize_transaction_text(_raw(spark, folder).txn_raw.select(*RAW_TXN_COLUMNS))


def parse_mixed_dates(spark, folder):
    df = _raw(spark, folder).txn_raw.select("transaction_id", F.col("date").alias("raw_date"))
    return df.withColumn("date", parse_date_mixed("raw_date"))


def drop_bad_dates(spark, folder):
    survivors = dedupe_transactions(spark, folder)
    return tx_ops.drop_undated(tx_ops.parse_dates(survivors)).select("transaction_id", "date")


def parse_amounts(spark, folder):
    df = _raw(spark, folder).txn_raw.select("transaction_id", "amount", "amount_usd")
    return tx_ops.parse_amounts(df)


def flag_anomalies(spark, folder):
    df = tx_ops.parse_amounts(_raw(spark, folder).txn_raw.select("transaction_id", "amount", "amount_usd"))
    return tx_ops.flag_anomalies(df).select("transaction_id", "amount", "is_anomaly")


def backfill_amount_usd(spark, folder):
    df = _raw(spark, folder).txn_raw.select("transaction_id", "currency", "amount", "amount_usd")
    df = tx_ops.parse_amounts(normalize_text(df, {"currency": "upper"}))
    return tx_ops.backfill_usd(df).select("transaction_id", "currency", "amount", "amount_usd")


def fill_defaults(spark, folder):
    return tx_ops.fill_defaults(normalize_transaction_text(spark, folder))


def derive_spending_type(spark, folder):
    raw = _raw(spark, folder)
    survivors = tx_ops.dedupe_transactions(raw.txn_raw.select(*RAW_TXN_COLUMNS))
    df = survivors.select(
        "transaction_id",
        F.coalesce(F.lower(F.trim("sub_category")), F.lit(DEFAULT_RULES.uncategorised)).alias("sub_category"),
        "spending_type",
    )
    return tx_ops.derive_spending_type(df, category_dimension(raw)).select(
        "transaction_id", "sub_category", "spending_type")


def conform_transactions(spark, folder):
    return clean_fact(_raw(spark, folder))


def calendar_columns(spark, folder):
    fact = clean_fact(_raw(spark, folder)).select("transaction_id", "date")
    return model.with_calendar(fact)


# ---- analysis view and filters -------------------------------------------------

def enrich_customers(spark, folder):
    return view_of(_raw(spark, folder))


def filter_date_range(spark, folder):
    lo, hi = EXAMPLE_DATE_RANGE
    return model.apply_filters(view_of(_raw(spark, folder)), Segment(date_from=lo, date_to=hi))


def filter_segment(spark, folder):
    city, level = EXAMPLE_SEGMENT
    return model.apply_filters(view_of(_raw(spark, folder)), Segment(city=city, income_level=level))


def filter_row_class(spark, folder):
    return model.row_class_flags(view_of(_raw(spark, folder)))


# ---- reports -------------------------------------------------------------------

def _view(spark, folder) -> DataFrame:
    return view_of(_raw(spark, folder))


def _stored_view(spark, folder, columns) -> DataFrame:
    """Some of the view's columns, written once and read back.

    Reports with several sections read this table, so the raw rows are cleaned
    and joined once, not once per section.
    """
    path = run_folder(spark, "view")
    _view(spark, folder).select(*columns).write.parquet(path)
    return spark.read.parquet(path)


def date_bounds(spark, folder):
    return rep.date_bounds(_view(spark, folder))


def filter_options(spark, folder):
    return rep.filter_options(_view(spark, folder))


def dataset_stats(spark, folder):
    return rep.dataset_stats(_view(spark, folder))


def kpi_overview(spark, folder):
    return rep.kpi_overview(_view(spark, folder))


def quality_summary(spark, folder):
    return rep.quality_summary(_view(spark, folder))


def kpi_by_segment(spark, folder):
    return rep.kpi_by_segment(_view(spark, folder))


def monthly_by_spending_type(spark, folder):
    return rep.monthly_by_spending_type(_view(spark, folder))


def expense_by_category(spark, folder):
    return rep.expense_by(_view(spark, folder), "category")


def expense_by_city(spark, folder):
    return rep.expense_by(_view(spark, folder), "city")


def expense_by_occupation(spark, folder):
    return rep.expense_by_occupation(_view(spark, folder))


def essential_split(spark, folder):
    return rep.essential_split(_view(spark, folder))


def monthly_savings(spark, folder):
    return rep.savings_by(_view(spark, folder), "month")


def savings_by_income_level(spark, folder):
    return rep.savings_by_income_level(_view(spark, folder))


def income_by_source(spark, folder):
    return rep.income_by_source(_view(spark, folder))


def payment_method_usage(spark, folder):
    return rep.payment_method_usage(_view(spark, folder))


def currency_distribution(spark, folder):
    return rep.currency_distribution(_view(spark, folder))


def anomalies_by_category(spark, folder):
    return rep.anomalies_by_category(_view(spark, folder))


def customers_by_income_level(spark, folder):
    return rep.customers_by(_view(spark, folder), "income_level")


def customers_by_gender(spark, folder):
    return rep.customers_by(_view(spark, folder), "gender")


def approx_customers_by_income_level(spark, folder):
    return rep.approx_customers_by(_view(spark, folder), "income_level")


def city_expense_share(spark, folder):
    return rep.city_expense_share(_view(spark, folder))


def top_category_share(spark, folder):
    return rep.top_category_share(_view(spark, folder))


def breakdown_share(spark, folder):
    return rep.breakdown_share(_stored_view(spark, folder, rep.BREAKDOWN_COLUMNS))


def top_categories(spark, folder):
    return rep.top_categories(_view(spark, folder))


def top_sub_categories(spark, folder):
    return rep.top_sub_categories(_view(spark, folder))


def top_cities(spark, folder):
    return rep.top_cities(_view(spark, folder))


def sort_by_measure(spark, folder):
    return rep.ranked(rep.expense_by(_view(spark, folder), "category"), "usd", False, "category")


def sort_dimensions(spark, folder):
    raw = _raw(spark, folder)
    return rep.sort_dimensions(category_dimension(raw), customer_dimension(raw))


def sample_records(spark, folder):
    return rep.sample_records(_view(spark, folder))


def title_case_labels(spark, folder):
    return rep.title_case_labels(clean_fact(_raw(spark, folder)))


def format_measures(spark, folder):
    return rep.format_measures(rep.kpi_overview(_view(spark, folder)))


def kpi_period_change(spark, folder):
    return periods.kpi_period_change(_view(spark, folder))


def customer_monthly_statement(spark, folder):
    """Writes the statements as a warehouse table and returns it."""
    wh = Warehouse(spark, run_folder(spark, "statements"))
    wh.write("customer_monthly_statement", periods.customer_monthly_statement(_view(spark, folder)))
    return wh.read("customer_monthly_statement")


def dashboard_summary_load(spark, folder):
    """Writes the daily summary as a warehouse table and returns it."""
    wh = Warehouse(spark, run_folder(spark, "summary"))
    wh.write("daily_summary", summaries.daily_summary(_view(spark, folder)))
    return wh.read("daily_summary")


def unusual_spending(spark, folder):
    return insight.unusual_spending(clean_fact(_raw(spark, folder)))


def estimate_spending_type(spark, folder):
    """Writes the estimates as a table of their own, beside the unchanged fact, and returns them."""
    wh = Warehouse(spark, run_folder(spark, "estimates"))
    wh.write("transactions_cleaned", clean_fact(_raw(spark, folder)))
    wh.write("spending_type_estimates", insight.estimate_spending_type(wh.read("transactions_cleaned")))
    return wh.read("spending_type_estimates")


# ---- damage of existing tables ---------------------------------------------------

def inject_nulls(spark, folder):
    return faults.inject_nulls(_raw(spark, folder).cust_raw,
                               {"age": 0.01, "monthly_income_usd": 0.015, "city": 0.05})


def inject_text_noise(spark, folder):
    return faults.inject_text_noise(_raw(spark, folder).cust_raw, ["name", "city"])


def inject_date_formats(spark, folder):
    df = _raw(spark, folder).cust_raw.select("customer_id", "customer_since")
    df = df.withColumn("customer_since", parse_iso_date("customer_since"))
    return faults.mix_date_formats(df, "customer_since")


def inject_amount_errors(spark, folder):
    df = null_invalid_income(spark, folder).select("customer_id", F.col("monthly_income_usd").alias("value"))
    return faults.inject_amount_errors(df.withColumnRenamed("value", "monthly_income_usd"),
                                       "monthly_income_usd").withColumnRenamed("monthly_income_usd", "value")


def inject_variants(spark, folder):
    raw = _raw(spark, folder)
    return faults.inject_variants(raw.cust_raw, "city", raw.city_alias)


def inject_outliers(spark, folder):
    return faults.inject_outliers(_raw(spark, folder).cust_raw, "age", ["0", "150", "999"], 0.01)


def inject_duplicates(spark, folder):
    return faults.inject_duplicates(_raw(spark, folder).cust_raw, 0.03)


def assign_weighted(spark, folder):
    df = _raw(spark, folder).cust_raw.select("customer_id")
    return faults.assign_weighted(df, "assigned", [("Savings", 0.4), ("Current", 0.3), ("Mobile Wallet", 0.3)],
                                  salt="account_type")


# ---- audit and validation ----------------------------------------------------------

def dimension_key_check(spark, folder):
    raw = _raw(spark, folder)
    return quality.dimension_key_check(raw.cust_raw, raw.category_raw)


def orphan_keys(spark, folder):
    raw = _raw(spark, folder)
    return quality.orphan_keys(clean_fact(raw), customer_dimension(raw), category_dimension(raw), raw.cust_raw, raw.category_raw)


def profile_exports(spark, folder):
    return profiles.profile_exports(combine_chunks(spark, folder))


def load_rejects(spark, folder):
    """Writes the rows that the load leaves out as a warehouse table and returns it."""
    wh = Warehouse(spark, run_folder(spark, "rejects"))
    wh.write("transactions_marked", rejecting.with_repeats(_raw(spark, folder).txn_raw))
    wh.write("transactions_rejected", rejecting.rejected_rows(wh.read("transactions_marked")))
    return wh.read("transactions_rejected")


def etl_audit(spark, folder):
    raw = _raw(spark, folder)
    return quality.etl_audit(raw.txn_raw, raw.cust_raw, raw.category_raw)


# ---- warehouse -------------------------------------------------------------------


def incremental_fact_merge(spark, folder):
    raw = _raw(spark, folder)
    fact = BucketedFact(spark, run_folder(spark, "merge"))
    fact.load(clean_fact(raw))
    fact.apply(raw.txn_resend, category_dimension(raw), 1)
    return fact.read()


def resend_changes(spark, folder):
    """Merges the re-export and returns the log of changed values, to which every batch adds its own."""
    raw, wh = _raw(spark, folder), Warehouse(spark, run_folder(spark, "changes"))
    categories = category_dimension(raw)
    wh.write("transactions_cleaned", clean_fact(raw))
    fact = wh.read("transactions_cleaned")
    # Both belong to one batch, so both are worked out from the fact as it was before it.
    wh.write("fact_changes", merging.fact_changes(fact, raw.txn_resend, categories), "append")
    wh.write("transactions_cleaned", merging.merge_resend(fact, raw.txn_resend, categories))
    return wh.read("fact_changes")


def warehouse_layout(spark, folder):
    path = run_folder(spark, "layout")
    write_clustered(clean_fact(_raw(spark, folder)), path)
    return spark.read.parquet(path)


# ---- CSV exports -----------------------------------------------------------------

def combine_chunks(spark, folder):
    raw = _raw(spark, folder)
    resend = raw.txn_resend.withColumn("exported_at", F.col("exported_at").cast("timestamp"))
    return combine([raw.txn_raw, resend])


def sink_csv_single(spark, folder):
    path, written = run_folder(spark, "export"), Observation()
    fact = clean_fact(_raw(spark, folder))
    write_csv(fact.observe(written, holds_line_breaks(fact).alias("line_breaks")), path, single_file=True)
    return read_large(spark, path, FACT_SCHEMA, multiline=written.get["line_breaks"])


def sink_csv_chunks(spark, folder, rows_per_file: int = 100_000):
    path = run_folder(spark, "chunks")
    write_csv(_raw(spark, folder).txn_raw.select(*RAW_TXN_COLUMNS), path, rows_per_file=rows_per_file)
    return file_row_counts(spark, path, RAW_TXN_SCHEMA)


# ---- relational warehouse ------------------------------------------------------------

def _embedded_db(spark, label):
    """An in-memory database living inside this job's own JVM."""
    name = run_folder(spark, label).rsplit("/", 1)[-1].replace("-", "_")
    url = f"jdbc:derby:memory:{name};create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


# ---- dashboard pages ---------------------------------------------------------------

def sidebar_page(spark, folder):
    return pages.sidebar_page(_stored_view(spark, folder, pages.SIDEBAR_COLUMNS))


def overview_page(spark, folder):
    return pages.overview_page(_stored_view(spark, folder, pages.OVERVIEW_COLUMNS))


def spending_page(spark, folder):
    return pages.spending_page(_stored_view(spark, folder, pages.SPENDING_COLUMNS))


def customers_page(spark, folder):
    return pages.customers_page(_stored_view(spark, folder, pages.CUSTOMERS_COLUMNS))


def savings_page(spark, folder):
    return pages.savings_page(_stored_view(spark, folder, pages.SAVINGS_COLUMNS))


def quality_page(spark, folder):
    return pages.quality_page(_stored_view(spark, folder, pages.QUALITY_COLUMNS))
