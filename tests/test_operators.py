"""Edge cases of the cleaning rules and reports on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.parse import parse_date_mixed
from ledgerlens.functions.text import millions_label, percent_label, thousands_label, title_case
from ledgerlens.operators import reports as rep
from ledgerlens.operators.categories import category_dim, flatten_taxonomy
from ledgerlens.operators.common import dedupe
from ledgerlens.operators.customers import canonicalize, customer_dim, null_non_positive, null_outside
from ledgerlens.operators.model import analysis_view
from ledgerlens.operators.transactions import (
    backfill_usd, clean_transactions, fill_defaults, flag_anomalies, normalize_transaction_text, parse_amounts,
)
from ledgerlens.schemas import RAW_CATEGORY_SCHEMA, RAW_CUSTOMER_SCHEMA, RAW_TXN_COLUMNS, RAW_TXN_SCHEMA


def txn(spark, rows):
    full = [tuple(r.get(c) for c in RAW_TXN_COLUMNS) for r in rows]
    return spark.createDataFrame(full, RAW_TXN_SCHEMA)


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_dedupe_survivor_independent_of_partitioning(spark):
    rows = [("a", "2", None), ("a", "1", "z"), ("a", "1", None), (None, "x", "y"), (None, "w", None),
            ("b", "9", "9"), ("b", "9", "9")]
    df = spark.createDataFrame(rows, "k string, c1 string, c2 string")
    expected = {("a", "1", "z"), (None, "w", None), ("b", "9", "9")}
    for n in (1, 3, 7):
        got = {tuple(r) for r in dedupe(df.repartition(n), ["k"]).collect()}
        assert got == expected


def test_text_styles_and_defaults(spark):
    df = txn(spark, [
        {"transaction_id": "t1", "payment_method": "  ABA BANK  ", "currency": " usd", "category": "CAFÉ drinks",
         "sub_category": "\tRice ", "transaction_type": "DEBIT"},
        {"transaction_id": "t2", "payment_method": None},
        {"transaction_id": "t3", "payment_method": "   "},
    ])
    out = {r["transaction_id"]: r for r in fill_defaults(normalize_transaction_text(df)).collect()}
    assert out["t1"]["payment_method"] == "Aba Bank"
    assert out["t1"]["currency"] == "USD"
    assert out["t1"]["category"] == "Café Drinks"
    assert out["t1"]["sub_category"] == "\trice"
    assert out["t1"]["transaction_type"] == "debit"
    assert out["t2"]["payment_method"] == "Unknown"
    assert out["t2"]["sub_category"] == "Uncategorised"
    assert out["t2"]["notes"] == ""
    assert out["t2"]["category"] is None
    assert out["t3"]["payment_method"] == ""


def test_mixed_dates(spark):
    df = one_col(spark, ["03/04/2024", "03-04-2024", "2024-3-5", "2024-02-30", "03-04-24", None, " 2024-01-01",
                         "2024/01/01", "not a date", ""])
    got = [r[0] for r in df.select(parse_date_mixed("s")).collect()]
    assert got == [dt.date(2024, 4, 3), dt.date(2024, 3, 4), dt.date(2024, 3, 5)] + [None] * 7


def test_amounts_and_anomalies(spark):
    df = txn(spark, [{"transaction_id": str(i), "amount": a, "amount_usd": None}
                     for i, a in enumerate(["1,250.00", "0", "-5", "junk", "NaN", "1e3", " 12.345 ", "$15.00", None])])
    rows = flag_anomalies(parse_amounts(df)).orderBy(F.col("transaction_id").cast("int")).collect()
    assert [r["amount"] for r in rows] == [Decimal("1250.00"), Decimal("0.00"), Decimal("-5.00"), None, None,
                                           Decimal("1000.00"), Decimal("12.35"), None, None]
    assert [r["is_anomaly"] for r in rows] == [False, True, True, True, True, False, False, True, True]


def test_backfill(spark):
    cases = [("8200", "KHR", None), ("-8200", "KHR", None), ("20.50", "KHR", None), ("7.25", "USD", None),
             ("8200", None, None), ("0", "USD", "3.10"), ("100", "US$", None)]
    df = txn(spark, [{"transaction_id": str(i), "amount": a, "currency": c, "amount_usd": u}
                     for i, (a, c, u) in enumerate(cases)])
    out = backfill_usd(flag_anomalies(parse_amounts(df)))
    rows = out.orderBy(F.col("transaction_id").cast("int")).collect()
    assert [r["amount_usd"] for r in rows] == [Decimal("2.00"), Decimal("-2.00"), Decimal("0.01"), Decimal("7.25"),
                                               None, Decimal("3.10"), None]
    assert rows[5]["is_anomaly"] is True


def test_customer_rules(spark):
    ages = one_col(spark, ["14", "15", "90", "91", "25.0", "x", "", " 30 ", None], "age")
    got = [r["age"] for r in null_outside(ages, "age", 15, 90).collect()]
    assert got == [None, 15, 90, None, 25, None, None, 30, None]
    incomes = one_col(spark, ["-500", "0", "0.01", "1234.5", None, "abc"], "inc")
    got = [r["inc"] for r in null_non_positive(incomes, "inc").collect()]
    assert got == [None, None, Decimal("0.01"), Decimal("1234.50"), None, None]


def test_canonicalize_ignores_case_but_not_accents(spark):
    aliases = spark.createDataFrame([("Prek-Amra", "Prek Amra"), ("PrekAmra", "Prek Amra"), ("Kratéa", "Kratea")],
                                    "alias string, city string")
    df = one_col(spark, ["Prek-amra", "Prekamra", "Kratéa", "Kratea", "Elsewhere", None], "city")
    got = [r["city"] for r in canonicalize(df, "city", aliases).collect()]
    assert sorted(got, key=str) == sorted(["Prek Amra", "Prek Amra", "Kratea", "Kratea", "Elsewhere", None], key=str)


def test_customer_dim_rejects_conflicts(spark):
    base = ["C1", "Ann Lee", "30", "Female", "Single", "Prek Amra", "Low", "100", "Teacher", "Savings", "2020-01-01"]
    other = list(base)
    other[5] = "Kratea"
    same = ["C2"] + base[1:]
    rows = [tuple(base), tuple(other), tuple(same), tuple(same)]
    raw = spark.createDataFrame(rows, RAW_CUSTOMER_SCHEMA)
    aliases = spark.createDataFrame([], "alias string, city string")
    dim, rejected = customer_dim(raw, aliases)
    assert [r["customer_id"] for r in dim.collect()] == ["C2"]
    assert [(r["customer_id"], r["rows"]) for r in rejected.collect()] == [("C1", 2)]


def test_category_dim_and_tree(spark):
    raw = spark.createDataFrame([("Dining", " Café Drinks ", "Non-Essential"), ("dining", "café drinks", "Non-Essential"),
                                 ("Transport", "Parking", "Essential"), ("transport", "parking", "Non-Essential")],
                                RAW_CATEGORY_SCHEMA)
    dim, rejected = category_dim(raw)
    assert [tuple(r) for r in dim.collect()] == [("café drinks", "Dining", "Non-Essential")]
    assert [r["sub_category"] for r in rejected.collect()] == ["parking"]
    tree = spark.createDataFrame([("Dining", ["CAFÉ DRINKS", None, "Tea", "Tea"]), ("Other", [])],
                                 "category string, sub_categories array<string>")
    got = sorted(tuple(r) for r in flatten_taxonomy(tree, dim).collect())
    assert got == [("Dining", "café drinks", "Non-Essential"), ("Dining", "tea", "Unknown"),
                   ("Dining", "tea", "Unknown")]


def test_copies_are_ranked_alike_without_notes(spark):
    cats = category_dim(spark.createDataFrame([], RAW_CATEGORY_SCHEMA))[0]
    raw = txn(spark, [{"transaction_id": i, "date": "2024-01-05", "amount": amount, "payment_method": method, "notes": note, "source_file": file}
                      for i, amount, method, note, file in (
                          ("t1", "2", "Cash", "a", "1"), ("t1", "1", None, "b", "1"), ("t1", "1", "Card", "c", "2"),
                          ("t2", "5", "Cash", None, None), ("t2", "5", "Cash", "z", "1"), ("t2", "5", "Cash", "z", "1"),
                          (None, "7", "", "n", None), (None, None, None, None, None))])
    full, short = clean_transactions(raw, cats), clean_transactions(raw, cats, notes=False)
    assert full.schema == short.schema and full.count() == 3
    assert set(full.drop("notes").collect()) == set(short.drop("notes").collect())


def test_uncategorised_income_is_not_income(spark):
    cats = spark.createDataFrame([("Income", "Salary", "Income")], RAW_CATEGORY_SCHEMA)
    raw = txn(spark, [
        {"transaction_id": "t1", "customer_id": "C9", "date": "2024-01-05", "amount": "100", "currency": "USD",
         "sub_category": None, "spending_type": "Income", "transaction_type": "credit"},
        {"transaction_id": "t2", "customer_id": "C9", "date": "2024-01-06", "amount": "50", "currency": "USD",
         "sub_category": "salary", "transaction_type": "credit"},
    ])
    fact = clean_transactions(raw, category_dim(cats)[0])
    types = {r["transaction_id"]: (r["sub_category"], r["spending_type"]) for r in fact.collect()}
    assert types == {"t1": ("Uncategorised", "Unknown"), "t2": ("salary", "Income")}
    view = analysis_view(fact, spark.createDataFrame([], "customer_id string, city string, occupation string, "
                                                         "income_level string, age int, gender string, "
                                                         "monthly_income_usd decimal(10,2)"))
    kpi = rep.kpi_overview(view).collect()[0]
    assert kpi["income"] == Decimal("50.00")
    q = rep.quality_summary(view).collect()[0]
    assert q["uncategorised"] == 1
    assert rep.customers_by(view, "income_level").count() == 0


def view_rows(spark, rows):
    schema = ("transaction_id string, date date, amount decimal(15,2), currency string, amount_usd decimal(15,2), "
              "category string, sub_category string, spending_type string, transaction_type string, "
              "payment_method string, is_anomaly boolean, city string, occupation string, income_level string, "
              "age int, gender string, monthly_income_usd decimal(10,2), customer_id string, month string, "
              "year int, month_num int")
    return spark.createDataFrame(rows, schema)


def vrow(tid, usd, st, tt, category="Food", city=None, anomaly=False):
    return (tid, dt.date(2024, 1, 1), usd, "USD", usd, category, "x", st, tt, "Cash", anomaly, city,
            None, None, None, None, None, None, "2024-01", 2024, 1)


def test_kpi_example_and_empty(spark):
    v = view_rows(spark, [vrow("1", Decimal("100"), "Income", "credit"),
                          vrow("2", Decimal("60"), "Essential", "debit"),
                          vrow("3", Decimal("30"), "Savings", "debit")])
    k = rep.kpi_overview(v).collect()[0]
    assert (k["income"], k["expense"], k["savings_rate"], k["anomalies"]) == (Decimal("100.00"), Decimal("90.00"),
                                                                              pytest.approx(10.0), 0)
    empty = view_rows(spark, [])
    k = rep.kpi_overview(empty).collect()[0]
    assert (k["income"], k["expense"], k["savings_rate"], k["anomalies"]) == (0, 0, 0.0, 0)
    q = rep.quality_summary(empty).collect()[0]
    assert q["rows"] == 0 and q["anomaly_pct"] is None
    seg = rep.kpi_by_segment(empty).collect()
    assert [(r["city"], r["income_level"], r["income"]) for r in seg] == [("All", "All", 0)]


def test_all_null_amounts_give_zero(spark):
    v = view_rows(spark, [vrow("1", None, "Essential", "debit", category="Rent")])
    assert [tuple(r) for r in rep.expense_by(v, "category").collect()] == [("Rent", Decimal("0.00"))]


def test_top_share_of_seven_equal_categories(spark):
    v = view_rows(spark, [vrow(str(i), Decimal("10"), "Essential", "debit", category=c)
                          for i, c in enumerate("GFEDCBA")])
    rows = rep.top_category_share(v).orderBy("position").collect()
    assert [r["category"] for r in rows] == list("ABCDEF")
    assert {r["label"] for r in rows} == {"16.7%"}


def test_unknown_customer_counts_in_kpi_not_in_city(spark):
    v = view_rows(spark, [vrow("1", Decimal("5"), "Essential", "debit", city=None),
                          vrow("2", Decimal("7"), "Essential", "debit", city="Kratea")])
    assert rep.kpi_overview(v).collect()[0]["expense"] == Decimal("12.00")
    assert [tuple(r) for r in rep.expense_by(v, "city").collect()] == [("Kratea", Decimal("7.00"))]


def test_labels(spark):
    df = spark.createDataFrame([("bank deposit (aba/acleda)", 129_712_345.0, 9.45, 59448),
                                ("moto-taxi", -1_234_567.0, 0.25, 7), ("", 0.0, 100.0, 0), (None, 1e6, 0.05, 1000)],
                               "s string, m double, p double, n bigint")
    rows = df.select(title_case("s"), millions_label("m"), percent_label("p"), thousands_label("n")).collect()
    assert [tuple(r) for r in rows] == [
        ("Bank Deposit (Aba/Acleda)", "$129.7M", "9.4%", "59,448"),
        ("Moto-Taxi", "$-1.2M", "0.2%", "7"),
        ("", "$0.0M", "100.0%", "0"),
        (None, "$1.0M", "0.0%", "1,000"),
    ]


def test_scale_conf_sizes_partitions():
    from ledgerlens.session import scale_conf
    conf = scale_conf(100 * 1024 ** 4)
    assert 50_000 <= int(conf["spark.sql.shuffle.partitions"]) <= 100_000  # 1 to 2 GB each
    assert 1 << 30 <= int(conf["spark.sql.files.maxPartitionBytes"]) <= 2 << 30
    assert scale_conf(1)["spark.sql.shuffle.partitions"] == "200"
