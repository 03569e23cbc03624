"""Rejects, orphan keys, file profiles, unusual payments, estimates and change logs over rows made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import rejects
from ledgerlens.operators.insight import estimate_spending_type, unusual_spending
from ledgerlens.operators.merge import fact_changes, merge_resend
from ledgerlens.operators.profile import profile_exports
from ledgerlens.operators.quality import dimension_key_check, orphan_keys
from ledgerlens.operators.transactions import clean_transactions
from ledgerlens.schemas import FACT_SCHEMA, RAW_CUSTOMER_COLUMNS, RAW_TXN_COLUMNS, RAW_TXN_SCHEMA, text_schema

CATEGORY = "sub_category string, category string, spending_type string"


def rows_of(df, *columns):
    return Counter(tuple(r) for r in (df.select(*columns) if columns else df).collect())


@pytest.fixture
def raw(spark):
    def make(*rows):
        """Raw transactions from dicts; other columns are null."""
        return spark.createDataFrame([tuple(r.get(c) for c in RAW_TXN_COLUMNS) for r in rows], RAW_TXN_SCHEMA).repartition(3)
    return make


@pytest.fixture
def fact(spark):
    def make(*rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in FACT_SCHEMA) for r in rows], FACT_SCHEMA)
    return make


@pytest.mark.parametrize("copies_at_a_time", [2, 10_000])
def test_rejects(spark, raw, monkeypatch, copies_at_a_time):
    monkeypatch.setattr(rejects, "COPIES", copies_at_a_time)
    good, bad = "2024-01-02", "2024-02-30"
    given = [("a", good, "x")] * 6 + [("a", good, "y"), ("a", bad, "x"), ("b", good, None), ("c", bad, None), ("d", bad, "z"), ("d", bad, "z"), (None, good, "1"), (None, good, "2"), ("e", bad, "x"), ("e", "03/04/2024", "x")]
    table = raw(*[{"transaction_id": i, "date": d, "notes": n} for i, d, n in given])
    found = rejects.rejected_rows(rejects.with_repeats(table))
    assert rows_of(found, "reason", "transaction_id", "date", "notes") == Counter({
        ("duplicate", "a", good, "x"): 5, ("duplicate", "a", good, "y"): 1, ("duplicate", "a", bad, "x"): 1, ("bad_date", "c", bad, None): 1,
        # Of equal rows, one survives and is then rejected for its date.
        ("duplicate", "d", bad, "z"): 1, ("bad_date", "d", bad, "z"): 1, ("duplicate", None, good, "2"): 1,
        # The survivor is chosen before dates are read.
        ("duplicate", "e", bad, "x"): 1})
    loaded = clean_transactions(table, spark.createDataFrame([], CATEGORY))
    assert found.count() + loaded.count() == len(given)


def test_orphan_keys(spark, fact):
    used = fact(*[{"customer_id": c, "sub_category": s, "amount_usd": usd} for c, s, usd in (
        ("c1", "rice", D(1)), ("c2", "rice", D(2)), ("c2", "gold", D(3)), ("c3", "Rice", None), (None, "tea", D(5)))])
    customers = spark.createDataFrame([("c1",)], "customer_id string")
    categories = spark.createDataFrame([("rice", "Food", "Essential")], CATEGORY)
    raw_customers = spark.createDataFrame([("c1",), ("c2",), ("c2",)], "customer_id string")
    raw_categories = spark.createDataFrame([(" TEA ", "Food", "Essential"), ("tea", "Food", "Income")], CATEGORY)
    assert set(rows_of(orphan_keys(used, customers, categories, raw_customers, raw_categories))) == {
        ("customers", "c2", "rejected", 2, D(5)), ("customers", "c3", "missing", 1, D(0)), ("customers", None, "missing", 1, D(5)),
        ("categories", "tea", "rejected", 1, D(5)), ("categories", "gold", "missing", 1, D(3)), ("categories", "Rice", "missing", 1, D(0))}


def test_dimension_keys_with_differing_records(spark):
    def customer(i, name):
        return (i, name) + (None,) * (len(RAW_CUSTOMER_COLUMNS) - 2)
    customers = spark.createDataFrame([customer("c1", "A"), customer("c1", "A"), customer("c2", "B"), customer("c2", None), customer("c2", "B")], text_schema(RAW_CUSTOMER_COLUMNS))
    categories = spark.createDataFrame([("Tea", "food", "Essential"), ("tea ", "Food", "Essential"), ("gold", "Bank", "Income"), ("GOLD", "Bank", "Savings")], CATEGORY)
    assert set(rows_of(dimension_key_check(customers, categories))) == {("customers", "c2", 3), ("categories", "gold", 2)}


def test_profile(raw):
    found = profile_exports(raw(*[{"source_file": f, "date": d, "amount": a, "amount_usd": a} for f, d, a in (
        ("f", "2024-01-02", "1,000"), ("f", "2024-02-30", "$5"), ("f", " ", None), ("f", "2024-01-02", ""), ("g", "x", "1"))]))
    stats = {(r.source_file, r.column_name): (r.rows, r.missing, r.unreadable, r.distinct_values) for r in found.collect()}
    assert len(stats) == 24
    assert stats["f", "date"] == (4, 1, 1, 3) and stats["f", "amount"] == (4, 2, 1, 3) and stats["f", "amount_usd"] == (4, 2, 2, 3)
    assert stats["f", "notes"] == (4, 4, 0, 0) and stats["g", "date"] == (1, 0, 1, 1)


def test_unusual_payments(fact):
    def paid(who, what, *amounts, kind="debit"):
        return [{"transaction_id": f"{who}{what}{a}", "customer_id": who, "sub_category": what, "amount_usd": D(a), "transaction_type": kind, "date": date(2024, 1, 2)} for a in amounts]
    table = fact(*paid("c1", "tea", "4", "5", "6", "80"), *paid("c2", "tea", "1.11", "1.11", "1.11", "11.10"), *paid("c2", "gold", "1", "900"),
                 *paid("c3", "tea", "1", "1", "1", "99", kind="credit"), *paid(None, "tea", "0.01", "0.02", "0.03", "0.26", "-7"))
    assert set(rows_of(unusual_spending(table), "customer_id", "amount_usd", "usual_usd", "payments")) == {("c1", D(80), 5.5, 4), (None, D("0.26"), 0.025, 4)}


def test_estimates(fact):
    rows = [("Food", "debit", "Essential")] * 2 + [("Food", "debit", "Savings"), ("Food", "credit", "Income"), (None, "debit", "Savings"), (None, "debit", "Savings")]
    rows += [("Food", "debit", "Unknown"), ("Food", "credit", "Unknown"), ("Food", "Unknown", "Unknown"), ("Else", "credit", "Unknown"), ("Else", "Unknown", "Unknown"), (None, "debit", "Unknown")]
    table = fact(*[{"transaction_id": str(i), "category": c, "transaction_type": t, "spending_type": s} for i, (c, t, s) in enumerate(rows)])
    # Of all known rows, three are Savings and two Essential.
    assert set(rows_of(estimate_spending_type(table))) == {("6", "Essential"), ("7", "Income"), ("8", "Essential"), ("9", "Income"), ("10", "Savings"), ("11", "Savings")}
    assert set(rows_of(estimate_spending_type(table.where("spending_type = 'Unknown'")), "spending_type")) == {("Essential",)}


def test_change_log(spark, raw):
    categories = spark.createDataFrame([("tea", "Food", "Essential")], CATEGORY)
    before = clean_transactions(raw({"transaction_id": "a", "date": "2024-01-02", "amount": "5", "currency": "USD", "sub_category": "tea"},
                                    {"transaction_id": "b", "date": "2024-01-02", "amount": "1"}), categories)
    resend = raw({"transaction_id": "a", "date": "2024-01-03", "amount": "-7", "currency": "USD", "sub_category": "TEA"}, {"transaction_id": "b", "date": "02/01/2024", "amount": "1.00"},
                 {"transaction_id": None, "date": "2024-01-02", "notes": "n"}, {"transaction_id": "d", "date": "never"}).withColumn("exported_at", F.current_timestamp())
    changes = fact_changes(before, resend, categories)
    assert set(rows_of(changes.where("transaction_id = 'a'"))) == {
        ("a", "date", "changed", "2024-01-02", "2024-01-03"), ("a", "amount", "changed", "5.00", "-7.00"), ("a", "amount_usd", "changed", "5.00", "-7.00"), ("a", "is_anomaly", "changed", "false", "true")}
    others = changes.where("transaction_id is null")
    assert set(rows_of(others, "change", "old_value")) == {("added", None)} and ("notes", "n") in rows_of(others, "column_name", "new_value")
    assert changes.where("transaction_id in ('b', 'd')").isEmpty()
    assert fact_changes(merge_resend(before, resend, categories), resend, categories).isEmpty()
