"""Re-exports merged into the bucketed fact. All rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlens.plans.resend import FACT, BucketedFact


@pytest.fixture
def categories(spark):
    return spark.createDataFrame([("rice", "Food", "Essential")], "sub_category string, category string, spending_type string")


def export(spark, *rows):
    """Re-sent rows (transaction_id, amount_usd, day of export)."""
    full = [(i, usd, f"2026-01-{day:02d} 08:00:00", "2024-05-01" if usd != "undated" else "never") for i, usd, day in rows]
    return spark.createDataFrame(full, "transaction_id string, amount_usd string, exported_at string, date string").selectExpr("* except (exported_at)", "timestamp(exported_at) exported_at")


def amounts(fact):
    return {r.transaction_id: r.amount_usd for r in fact.read().collect()}


def test_only_touched_buckets_are_rewritten(spark, scratch, categories):
    source = BucketedFact(spark, f"{scratch}/a")
    source.parts.ensure(8)
    source.apply(export(spark, *[(f"t{i}", "1", 1) for i in range(60)]), categories, 1)
    fact = BucketedFact(spark, f"{scratch}/b")
    fact.parts.ensure(8)
    fact.load(source.read())
    before = set(fact.parts.paths(FACT))
    fact.apply(export(spark, ("t7", "5", 2)), categories, 1)
    assert len(before) == 8 and len(before - set(fact.parts.paths(FACT))) == 1
    assert amounts(fact) == {f"t{i}": Decimal(5 if i == 7 else 1) for i in range(60)}


def test_latest_export_wins_and_ties_have_one_result(spark, scratch, categories):
    fact = BucketedFact(spark, f"{scratch}/c")
    fact.parts.ensure(4)
    fact.apply(export(spark, ("a", "9", 1), ("a", "3", 3), ("a", "1", 2), ("b", "7", 1), ("b", "5", 1), ("c", "undated", 1), (None, "2", 1)), categories, 1)
    expected = {"a": Decimal(3), "b": Decimal(5), None: Decimal(2)}
    assert amounts(fact) == expected
    for _ in range(2):
        fact.apply(export(spark, ("a", "4", 5)), categories, 2)
        assert amounts(fact) == expected | {"a": Decimal(4)}
    fact.apply(export(spark, ("a", "4", 5)).limit(0), categories, 3)
    assert amounts(fact) == expected | {"a": Decimal(4)}


def test_a_larger_fact_gets_more_buckets(spark, scratch, categories):
    made = BucketedFact(spark, f"{scratch}/made")
    made.parts.ensure(1)
    made.apply(export(spark, *[(f"t{i}", "1", 1) for i in range(40)]), categories, 1)
    buckets = []
    for size in (1 << 30, 100):
        fact = BucketedFact(spark, f"{scratch}/size-{size}")
        fact.load(made.read(), bucket_bytes=size)
        # The number is stored with the table, so later runs use it too.
        again = BucketedFact(spark, f"{scratch}/size-{size}")
        again.apply(export(spark, ("t7", "5", 2)), categories, 1)
        assert amounts(again) == {f"t{i}": Decimal(5 if i == 7 else 1) for i in range(40)}
        buckets.append(again.parts.buckets)
    assert buckets[0] == 16 < buckets[1]
