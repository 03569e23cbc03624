"""Laws of the fault injectors: the cleaning rules undo the damage they add."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.parse import parse_date_mixed
from ledgerlens.operators import faults
from ledgerlens.operators.customers import canonicalize, normalize_customer_text, null_outside
from ledgerlens.plans.tables import RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request, spark, data_dir):
    return RawTables(spark, f"{data_dir}/{request.param}")


def test_rendered_dates_read_back(raw):
    df = raw.cust_raw.select("customer_id", "customer_since")
    out = faults.mix_date_formats(df, "customer_since").withColumn("back", parse_date_mixed("rendered"))
    assert out.filter(~F.col("back").eqNullSafe(F.col("customer_since").try_cast("date"))
                      & F.col("customer_since").rlike(r"^\d{4}-\d{2}-\d{2}$")).count() == 0
    formats = {r[0] for r in out.select(F.regexp_replace("rendered", r"\d", "9")).distinct().collect()}
    assert formats <= {"9999-99-99", "99/99/9999", "99-99-9999", None}


def test_variants_map_back(raw):
    aliases = raw.city_alias
    tagged = raw.cust_raw.withColumn("orig", F.col("city"))
    damaged = faults.inject_variants(tagged, "city", aliases)
    changed = damaged.filter(~F.col("city").eqNullSafe(F.col("orig")))
    assert changed.count() > 0
    # canonicalize_city: initcap of the trimmed value, then the alias lookup.
    back = canonicalize(changed.withColumn("city", F.initcap(F.trim("city"))), "city", aliases)
    want = canonicalize(changed.withColumn("city", F.initcap(F.trim("orig"))), "city", aliases)
    assert back.select("customer_id", "city").exceptAll(want.select("customer_id", "city")).count() == 0


def test_outliers_are_nulled(raw):
    tagged = raw.cust_raw.withColumn("orig", F.col("age"))
    hit = faults.inject_outliers(tagged, "age", ["0", "150", "999"], 0.01).filter(F.col("age") != F.col("orig"))
    assert null_outside(hit, "age", 15, 90).filter(F.col("age").isNotNull()).count() == 0


def test_duplicates_removed_give_input_back(raw):
    damaged = faults.inject_duplicates(raw.cust_raw, 0.03)
    assert damaged.distinct().exceptAll(raw.cust_raw.distinct()).count() == 0
    extra = damaged.count() - raw.cust_raw.count()
    assert extra == damaged.exceptAll(raw.cust_raw).count()


def test_text_noise_is_undone_by_normalising(raw):
    damaged = faults.inject_text_noise(raw.cust_raw, ["name", "city"])
    a = normalize_customer_text(damaged).select("name", "city")
    b = normalize_customer_text(raw.cust_raw).select("name", "city")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nulls_only_where_drawn(raw):
    damaged = faults.inject_nulls(raw.cust_raw, {"city": 0.05})
    assert damaged.select("name", "age").exceptAll(raw.cust_raw.select("name", "age")).count() == 0
    assert damaged.filter(F.col("city").isNull()).count() >= raw.cust_raw.filter(F.col("city").isNull()).count()
