"""Filters on the clustered layout skip files and row groups."""

from __future__ import annotations

import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.sources.warehouse import write_clustered


def groups_that_may_hold(folder, column, value):
    """Row groups whose least and greatest values don't rule the value out, by file, and the number of all groups."""
    found, total = Counter(), 0
    for file in glob.glob(f"{folder}/year=*/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        place = meta.schema.names.index(column)
        for i in range(meta.num_row_groups):
            bounds = meta.row_group(i).column(place).statistics
            found[file] += bounds.min <= value <= bounds.max
            total += 1
    return +found, total


@pytest.fixture(scope="module")
def layout(spark, tmp_path_factory):
    """100,000 rows, made up for the test, of 500 customers and 20 categories."""
    folder = str(tmp_path_factory.mktemp("layout"))
    rows = spark.range(100_000).select(
        F.md5(F.col("id").cast("string")).alias("transaction_id"), F.format_string("c%03d", F.xxhash64("id", F.lit(1)) % 250 + 250).alias("customer_id"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 700).cast("int")).alias("date"),
        F.format_string("k%02d", F.xxhash64("id", F.lit(2)) % 10 + 10).alias("category"), F.lit("Essential").alias("spending_type"))
    write_clustered(rows, folder, partitions=8, row_group_bytes=100_000)
    return folder


def test_a_customer_is_in_few_files(layout):
    files, _ = groups_that_may_hold(layout, "customer_id", "c100")
    assert len(files) <= 4 < len(glob.glob(f"{layout}/year=*/*.parquet"))


def test_a_category_is_in_few_row_groups(layout):
    groups, total = groups_that_may_hold(layout, "category", "k05")
    assert total >= 40 and groups.total() <= total / 3
