"""Customer and category tables, damage and CSV output, with values worked out by hand. All rows are made up."""

from __future__ import annotations

import glob
import hashlib
from datetime import date
from decimal import Decimal as D

import pytest

from ledgerlens.functions.parse import parse_int_truncated
from ledgerlens.operators import faults
from ledgerlens.operators.categories import taxonomy_stats
from ledgerlens.operators.customers import conform_customers
from ledgerlens.operators.reports import sort_dimensions
from ledgerlens.schemas import RAW_CUSTOMER_COLUMNS, text_schema
from ledgerlens.sources.csv import write_csv

CATEGORY = "sub_category string, category string, spending_type string"


@pytest.mark.parametrize("text, number", [
    ("25", 25), ("25.9", 25), ("-3.9", -3), (" 7 ", 7), ("1.49999999999999e1", 14), ("9.09999999999999e1", 90), (".05e2", 5), ("5e-1", 0), ("0e999999", 0),
    ("1e999999999", None), ("2147483648", None), ("0.0000000000000000000000000000000000000000000005e46", 5), ("12.5.0", None), ("", None), (None, None)])
def test_truncated_numbers(spark, text, number):
    assert spark.createDataFrame([(text,)], "t string").select(parse_int_truncated("t")).first()[0] == number


def test_customers(spark):
    raw = spark.createDataFrame([
        ("c1", " ana LEE ", "9.09999999999999e1", "Female", "Single", "phnom-sok", "Low", "120.5", "Teacher", "Savings", "2020-01-31"),
        ("c2", None, "14.9", None, None, " east town ", None, "-5", None, None, "31/01/2020")], text_schema(RAW_CUSTOMER_COLUMNS))
    aliases = spark.createDataFrame([("Phnom-Sok ", "Phnom Sok")], "alias string, city string")
    assert {tuple(r) for r in conform_customers(raw, aliases).collect()} == {
        ("c1", "Ana Lee", 90, "Female", "Single", "Phnom Sok", "Low", D("120.50"), "Teacher", "Savings", date(2020, 1, 31)),
        ("c2", None, None, None, None, "East Town", None, None, None, None, None)}


def test_category_sizes_and_first_rows(spark):
    categories = spark.createDataFrame([("tea", "Food", "Essential"), ("rice", "Food", "Essential"), ("gold", "Bank", "Savings"), ("odd", None, None)], CATEGORY)
    customers = spark.createDataFrame([("c2", "Bo"), ("c1", None), ("c3", "Cy")], "customer_id string, name string")
    assert [tuple(r) for r in taxonomy_stats(categories).collect()] == [(4, 2)]
    assert {tuple(r) for r in sort_dimensions(categories, customers, 2).collect()} == {
        ("categories", 1, "Bank", "gold"), ("categories", 2, "Food", "rice"), ("customers", 1, "c1", None), ("customers", 2, "c2", "Bo")}


@pytest.mark.parametrize("rates, text", [((1, 0, 0), "0.00"), ((0, 1, 0), "-1234.50"), ((0, 0, 1), "1,234.50"), ((0, 0, 0), "1234.50")])
def test_damaged_amounts(spark, rates, text):
    rows = spark.createDataFrame([("c1", D("1234.5")), ("c2", None)], "customer_id string, usd decimal(10,2)")
    assert [r.rendered for r in faults.inject_amount_errors(rows, "usd", rates=rates).orderBy("customer_id").collect()] == [text, None]


def test_weighted_labels(spark):
    ids = [f"c{i}" for i in range(50)]
    draws = {i: int(hashlib.md5(f"kind:{i}".encode()).hexdigest()[:8], 16) % 10_000 for i in ids}
    found = faults.assign_weighted(spark.createDataFrame([(i,) for i in ids], "customer_id string"), "kind", [("A", 0.2), ("B", 0.5), ("C", 0.3)]).collect()
    assert {r.customer_id: r.kind for r in found} == {i: "A" if u < 2000 else "B" if u < 7000 else "C" for i, u in draws.items()}


def test_single_csv_file(spark, scratch):
    rows = spark.createDataFrame([(1, ' a, "b" ', date(2024, 1, 2), None)], "id int, note string, day date, gone string").repartition(4)
    write_csv(rows, f"{scratch}/out", single_file=True)
    file, = glob.glob(f"{scratch}/out/*.csv")
    with open(file) as text:
        assert text.read() == 'id,note,day,gone\n1," a, ""b"" ",2024-01-02,\n'
