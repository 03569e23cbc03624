"""Physical plans: lookups broadcast, no Python evaluation, per-key limits
before the dedupe shuffle, filters pushed to the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.model import analysis_view
from ledgerlens.operators.summary import daily_summary
from ledgerlens.plans import queries as q
from ledgerlens.plans.tables import RawTables, clean_fact, customer_dimension, view_of
from ledgerlens.schemas import CUSTOMER_SCHEMA, FACT_SCHEMA
from ledgerlens.sources.warehouse import create_warehouse


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_cleaning_plan(spark, small):
    plan = plan_of(clean_fact(RawTables(spark, small)))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    # The per-key limit runs before the shuffle as well as after it.
    first_limit = plan.index("WindowGroupLimit")
    assert plan.count("WindowGroupLimit") >= 2 and first_limit < plan.rindex("Exchange")


def test_the_view_reads_no_notes(spark, small):
    plan = plan_of(view_of(RawTables(spark, small)))
    assert "payment_method:string" in plan and "notes:string" not in plan and "source_file" not in plan


def test_report_plans_have_no_python(spark, small):
    for name in ("kpi_overview", "kpi_by_segment", "income_by_source", "city_expense_share", "breakdown_share"):
        plan = plan_of(getattr(q, name)(spark, small))
        assert "EvalPython" not in plan, name


def test_summary_sums_up_one_month_after_another(spark, small):
    plan = plan_of(daily_summary(spark.createDataFrame([], view_of(RawTables(spark, small)).schema)))
    spread = re.search(r"\((\d+)\) Exchange\n[^\n]*\nArguments: hashpartitioning\(month#\d+, \d+\), REBALANCE_PARTITIONS_BY_COL", plan)
    # Rows move before they are repeated for each breakdown, and partial sums after it.
    assert spread and int(spread[1]) < int(re.search(r"\((\d+)\) Generate", plan)[1])
    assert re.search(r"hashpartitioning\(date#\d+, city#\d+, income_level#\d+, breakdown#\d+, value#\d+", plan)


def test_filters_reach_the_scan(spark, small, scratch):
    clean_fact(RawTables(spark, small)).write.parquet(f"{scratch}/fact")
    stored = spark.read.parquet(f"{scratch}/fact")
    plan = plan_of(stored.filter(F.col("date") >= "2024-01-01").select("amount_usd"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2024-01-01)]" in plan
    assert "ReadSchema: struct<date:date,amount_usd:decimal(15,2)>" in plan


def test_shuffle_join_path_gives_the_same_view(spark, small):
    raw = RawTables(spark, small)
    fact, customers = clean_fact(raw), customer_dimension(raw)
    broadcast_view = {tuple(r) for r in analysis_view(fact, customers).collect()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_view = analysis_view(fact, customers)
        assert "SortMergeJoin" in plan_of(shuffled_view)
        assert {tuple(r) for r in shuffled_view.collect()} == broadcast_view
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_broadcast_follows_the_current_size_of_a_file(spark, scratch):
    path, fact = f"{scratch}/customers", spark.createDataFrame([], FACT_SCHEMA)
    for rows, join in ((2, "BroadcastHashJoin"), (3_000_000, "SortMergeJoin")):
        customer = [F.sha2(F.col("id").cast("string"), 256).alias(f.name).cast(f.dataType) if f.name == "customer_id"
                    else F.lit(None).cast(f.dataType).alias(f.name) for f in CUSTOMER_SCHEMA]
        spark.range(rows).select(*customer).write.mode("overwrite").parquet(path)
        assert join in plan_of(analysis_view(fact, spark.read.parquet(path)))


def test_catalog_tables_created_with_warehouse_types(spark, scratch):
    create_warehouse(spark, f"{scratch}/catalog", database="ledger_test")
    cols = {r["col_name"]: r["data_type"] for r in spark.sql("DESCRIBE ledger_test.transactions_cleaned").collect()}
    assert cols["transaction_id"] == "varchar(36)"
    assert cols["amount"] == "decimal(15,2)"
    spark.sql("INSERT INTO ledger_test.categories VALUES ('rice', 'Groceries', 'Essential')")
    assert spark.table("ledger_test.categories").count() == 1
