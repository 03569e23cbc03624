"""Results worked out by hand where rounding, names, clocks or file contents are unusual."""

from __future__ import annotations

import csv
import glob
import os
import time
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

import ledger_job
from ledgerlens.functions.parse import parse_decimal, parse_int_truncated
from ledgerlens.functions.text import millions_label
from ledgerlens.operators.reports import kpi_by_segment
from ledgerlens.plans.daily import run_daily
from ledgerlens.schemas import RAW_TXN_COLUMNS
from ledgerlens.sources.warehouse import Warehouse, write_clustered


def test_amounts_are_rounded_once(spark):
    given = ["1.00499999999999", "1.005", "-1.005", "1e3", " 2,5", "0.994999999999999", "12.5.0"]
    found = spark.createDataFrame([(x,) for x in given], "x string").select(parse_decimal("x")).collect()
    assert [r[0] for r in found] == [Decimal("1.00"), Decimal("1.01"), Decimal("-1.01"), Decimal("1000.00"), None, Decimal("0.99"), None]


def test_ages_are_cut_not_rounded(spark):
    given = ["14.99999999999", "90.99999999999", "25.0", ".9", "-3.9", "+7", "2.5e1", "x"]
    found = spark.createDataFrame([(x,) for x in given], "x string").select(parse_int_truncated("x")).collect()
    assert [r[0] for r in found] == [14, 90, 25, 0, -3, 7, 25, None]


def test_millions_close_to_a_half(spark):
    given = [Decimal("149999.99"), Decimal("250000.01"), Decimal("250000.00"), Decimal("350000.00")]
    found = spark.createDataFrame([(x,) for x in given], "x decimal(38,2)").select(millions_label("x")).collect()
    assert [r[0] for r in found] == ["$0.1M", "$0.3M", "$0.2M", "$0.4M"]


def test_city_named_like_the_total(spark):
    rows = [("All", "Low", "Income", "credit", Decimal(5), False), ("Kratea", "Low", "Income", "credit", Decimal(7), False)]
    view = spark.createDataFrame(rows, "city string, income_level string, spending_type string, transaction_type string, amount_usd decimal(15,2), is_anomaly boolean")
    found = sorted((r.city, r.income_level, r.income) for r in kpi_by_segment(view).collect())
    assert found == [("All", "All", Decimal(12)), ("All", "Low", Decimal(12)), ("Kratea", "All", Decimal(7)), ("Kratea", "Low", Decimal(7))]


def test_reload_from_a_late_clock_is_visible(spark, scratch, monkeypatch):
    warehouse = Warehouse(spark, f"{scratch}/wh")
    warehouse.write("t", spark.range(3))
    now = time.time_ns()
    monkeypatch.setattr(time, "time_ns", lambda: now - 60 * 10**9)
    monkeypatch.setattr(time, "time", lambda: now / 1e9 - 60)
    warehouse.write("t", spark.range(5))
    assert warehouse.read("t").count() == 5
    warehouse.write("t", spark.range(2), "append")
    assert warehouse.read("t").count() == 7


def test_rewritten_layout_holds_only_the_new_rows(spark, scratch):
    rows = lambda *years: spark.createDataFrame([("c", f"{y}-05-01") for y in years], "customer_id string, date string").withColumn("date", F.to_date("date"))
    write_clustered(rows(2023, 2024), f"{scratch}/fact")
    write_clustered(rows(2024), f"{scratch}/fact")
    assert [r.year for r in spark.read.parquet(f"{scratch}/fact").collect()] == [2024]


def _write_csv(path, columns, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as file:
        csv.writer(file).writerows([columns, *rows])


@pytest.fixture
def exports(scratch):
    """Two transactions, made up for the test, as plain CSV exports without a source_file column."""
    columns = [c for c in RAW_TXN_COLUMNS if c != "source_file"]
    row = {"transaction_id": "t1", "customer_id": "CUST_1", "date": "2024-05-01", "amount": "4100", "currency": "KHR", "category": "Food", "sub_category": "rice", "transaction_type": "debit"}
    _write_csv(f"{scratch}/tx/a.csv", columns, [[row.get(c, "") for c in columns], [(row | {"transaction_id": "t2", "date": "never"}).get(c, "") for c in columns]])
    _write_csv(f"{scratch}/cust/a.csv", "customer_id name age gender marital_status city income_level monthly_income_usd occupation account_type customer_since".split(), [["CUST_1", "a", "30"] + [""] * 8])
    _write_csv(f"{scratch}/cat/a.csv", ["category", "sub_category", "spending_type"], [["Food", "Rice", "Essential"]])
    return ["--transactions", f"{scratch}/tx", "--customers", f"{scratch}/cust", "--categories", f"{scratch}/cat", "--warehouse", f"{scratch}/wh"]


def test_load_from_plain_exports(spark, exports, scratch):
    ledger_job.main(["load", *exports, "--export", f"{scratch}/export"])
    fact = Warehouse(spark, f"{scratch}/wh").read("transactions_cleaned").collect()
    assert [(r.transaction_id, r.amount_usd, r.spending_type) for r in fact] == [("t1", Decimal("1.00"), "Essential")]
    assert glob.glob(f"{scratch}/export/*.csv")


def test_daily_load_ends_with_an_error_when_a_check_fails(exports, monkeypatch):
    monkeypatch.setattr(ledger_job, "run_daily", partial(run_daily, sleep=lambda _: None))
    with pytest.raises(Exception, match="row|count|transactions"):
        ledger_job.main(["daily", *exports])
