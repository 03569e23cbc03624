"""Sinks, the warehouse, validation and the merge: round trips and laws."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F
from test_plans import plan_of

from ledgerlens.operators.merge import merge_resend
from ledgerlens.operators.quality import ValidationError, check_counts, require
from ledgerlens.plans import queries as q
from ledgerlens.plans.tables import RawTables, category_dimension, clean_fact
from ledgerlens.rules import CountRule
from ledgerlens.schemas import  RAW_TXN_COLUMNS, RAW_TXN_SCHEMA
from ledgerlens.sources.csv import combine, file_row_counts, read_large, read_raw, write_csv
from ledgerlens.sources.files import join_files
from ledgerlens.sources.warehouse import Warehouse, write_clustered


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_unfinished_write_is_invisible(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.write("t", spark.range(3))
    # A segment written without a log entry, as after a stop mid-run.
    spark.range(100).write.parquet(f"{scratch}/wh/t/seg-99999999999999999999-stopped")
    assert wh.read("t").count() == 3


def test_validation_rows_and_require(spark):
    tables = {"transactions_cleaned": spark.range(5), "customers": spark.range(399), "categories": spark.range(64)}
    rules = (CountRule("transactions_cleaned", "at_least", 5), CountRule("customers", "exactly", 400),
             CountRule("categories", "exactly", 64))
    rows = {r["table_name"]: r["passed"] for r in check_counts(tables, rules).collect()}
    assert rows == {"transactions_cleaned": True, "customers": False, "categories": True}
    with pytest.raises(ValidationError, match="customers"):
        require(check_counts(tables, rules))


def test_csv_round_trip_keeps_text(spark, small, scratch):
    raw = RawTables(spark, small).txn_raw.select(*RAW_TXN_COLUMNS)
    write_csv(raw, f"{scratch}/csv")
    back = read_raw(spark, f"{scratch}/csv", RAW_TXN_SCHEMA)
    expected = raw.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in RAW_TXN_COLUMNS])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_one_csv_file_is_written_and_read_in_many_tasks(spark, scratch):
    # Made-up notes with line breaks, quotes and commas, some longer than a block.
    notes = ["plain", None, 'a "b", c', "two\nlines", '"\n"\n\n', "cr\rlf\r\nend", " \n ", "id,note", "x\n" * 300, '"' * 7]
    rows = spark.createDataFrame([(str(i), notes[i % len(notes)], i % 3 == 0) for i in range(500)], "id string, note string, odd boolean").repartition(5)
    write_csv(rows.limit(3), f"{scratch}/one", single_file=True)
    write_csv(rows, f"{scratch}/one", single_file=True)
    assert len([n for n in os.listdir(f"{scratch}/one") if n.endswith(".csv")]) == 1 and os.listdir(scratch) == ["one"]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert spark.read.text(f"{scratch}/one").rdd.getNumPartitions() > 20
        back = sorted(read_large(spark, f"{scratch}/one", rows.schema).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert back == sorted(rows.collect()) == sorted(read_raw(spark, f"{scratch}/one", rows.schema).collect())
    with pytest.raises(ValueError, match="header"):
        read_large(spark, f"{scratch}/one", rows.select("note", "id", "odd").schema)


@pytest.mark.parametrize(("note", "once"), [('a, "b"', True), ("two\nlines", False), ("carriage\rreturn", False), (None, True)])
def test_an_export_is_read_back_in_one_scan_unless_texts_hold_line_breaks(spark, small, scratch, note, once):
    # Made-up notes in one of two transactions; all other texts are empty.
    raw = [("1", "c", "2024-01-01", *[""] * 8, note, None), (None, "c", "2024-01-02", *[None] * 8, " x ", None)]
    spark.createDataFrame(raw, RAW_TXN_SCHEMA).write.parquet(f"{scratch}/txn_raw.parquet")
    RawTables(spark, small).category_raw.write.parquet(f"{scratch}/category_raw.parquet")
    back = q.sink_csv_single(spark, scratch)
    fact = clean_fact(RawTables(spark, scratch))
    expected = fact.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if f.dataType.typeName() == "string" else f.name for f in fact.schema])
    assert sorted(back.collect(), key=str) == sorted(expected.collect(), key=str)
    plan = plan_of(back)
    assert len(re.findall(r"^\(\d+\) Scan", plan, re.M)) == 1 and "Exchange" not in plan if once else "Exchange" in plan


def test_an_export_without_rows_is_read_back(spark, small, scratch):
    spark.createDataFrame([], RAW_TXN_SCHEMA).write.parquet(f"{scratch}/txn_raw.parquet")
    RawTables(spark, small).category_raw.write.parquet(f"{scratch}/category_raw.parquet")
    assert q.sink_csv_single(spark, scratch).collect() == []


def test_files_are_joined_slice_by_slice(spark, scratch):
    texts = ["head\n", "", "0123456789" * 5, "z"]
    for i, text in enumerate(texts):
        with open(f"{scratch}/{i}", "w") as out:
            out.write(text)
    join_files(spark, [f"{scratch}/{i}" for i in range(len(texts))], f"{scratch}/all", slice_bytes=7)
    with open(f"{scratch}/all") as joined:
        assert joined.read() == "".join(texts)


def test_csv_header_mismatch_raises(spark, scratch):
    spark.createDataFrame([("1", "2")], "b string, a string").write.option("header", "true").csv(f"{scratch}/h")
    with pytest.raises(Exception):
        read_raw(spark, f"{scratch}/h", spark.createDataFrame([], "a string, b string").schema).collect()


def test_combine_aligns_by_name(spark):
    a = spark.createDataFrame([("1", "2")], "a string, b string")
    b = spark.createDataFrame([("4", "3", "x")], "b string, a string, c string")
    assert sorted(tuple(r) for r in combine([a, b]).collect()) == [("1", "2", None), ("3", "4", "x")]


def test_chunked_csv_bounds_rows(spark, small, scratch):
    raw = RawTables(spark, small).txn_raw.select(*RAW_TXN_COLUMNS)
    write_csv(raw, f"{scratch}/chunks", rows_per_file=300)
    counts = file_row_counts(spark, f"{scratch}/chunks", RAW_TXN_SCHEMA).collect()
    assert all(1 <= r["rows"] <= 300 for r in counts)
    assert sum(r["rows"] for r in counts) == raw.count()
    for name in os.listdir(f"{scratch}/chunks"):
        if name.endswith(".csv"):
            with open(f"{scratch}/chunks/{name}") as fh:
                assert fh.readline().startswith("transaction_id,customer_id,")


def test_clustered_layout_prunes_years(spark, small, scratch):
    fact = clean_fact(RawTables(spark, small))
    write_clustered(fact, f"{scratch}/layout", partitions=4)
    folders = [n for n in os.listdir(f"{scratch}/layout") if not n.startswith(("_", "."))]
    assert folders and all(n.startswith("year=") for n in folders)
    back = spark.read.parquet(f"{scratch}/layout")
    assert back.drop("year").exceptAll(fact).count() == 0 and fact.exceptAll(back.drop("year")).count() == 0
    back.createOrReplaceTempView("clustered_fact")
    plan = spark.sql("EXPLAIN FORMATTED SELECT * FROM clustered_fact WHERE year = 2024").collect()[0][0]
    assert "PartitionFilters: [isnotnull(year" in plan


def test_merge_is_idempotent(spark, small):
    raw = RawTables(spark, small)
    cat = category_dimension(raw)
    once = merge_resend(clean_fact(raw), raw.txn_resend, cat)
    twice = merge_resend(once, raw.txn_resend, cat)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == once.select("transaction_id").distinct().count()


def test_approx_customers_within_five_percent(spark, data_dir):
    for name in ("sf0.01", "odd"):
        folder = f"{data_dir}/{name}"
        exact = {r["income_level"]: r["customers"] for r in q.customers_by_income_level(spark, folder).collect()}
        est = {r["income_level"]: r["customers_est"] for r in q.approx_customers_by_income_level(spark, folder).collect()}
        assert set(est) == set(exact)
        assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_read_chunks_aligns_header_layouts(spark, scratch):
    from ledgerlens.sources.csv import read_chunks
    # Two made-up export layouts with the same columns in different orders.
    spark.createDataFrame([("1", "x")], "a string, b string").write.option("header", "true").csv(f"{scratch}/ab")
    spark.createDataFrame([("y", "2"), ("NA", "")], "b string, a string").write.option("header", "true") \
        .csv(f"{scratch}/ba")
    ab = spark.createDataFrame([], "a string, b string").schema
    ba = spark.createDataFrame([], "b string, a string").schema
    got = sorted((tuple(r) for r in read_chunks(spark, [(f"{scratch}/ab", ab), (f"{scratch}/ba", ba)]).collect()),
                 key=str)
    assert got == sorted([("1", "x"), ("2", "y"), (None, "NA")], key=str)
