"""Reading the raw exports and building the cleaned tables from them.

A folder holds one Parquet table per raw export (txn_raw, txn_resend,
cust_raw, category_raw, category_tree, city_alias). The builders here return
lazy DataFrames; nothing runs until a report or a sink asks for rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.categories import category_dim
from ..operators.customers import customer_dim
from ..operators.model import analysis_view
from ..operators.transactions import clean_transactions
from ..rules import DEFAULT_RULES, CleaningRules


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class RawTables:
    """The raw exports of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def category_dimension(raw: RawTables) -> DataFrame:
    return category_dim(raw.category_raw)[0]


def customer_dimension(raw: RawTables, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    return customer_dim(raw.cust_raw, raw.city_alias, rules)[0]


def clean_fact(raw: RawTables, rules: CleaningRules = DEFAULT_RULES, notes: bool = True) -> DataFrame:
    return clean_transactions(raw.txn_raw, category_dimension(raw), rules, notes)


def view_of(raw: RawTables, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The analysis view of the raw exports, which has no notes."""
    return analysis_view(clean_fact(raw, rules, notes=False), customer_dimension(raw, rules))
