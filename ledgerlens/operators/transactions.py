"""Cleaning of raw transaction exports into the typed fact table.

The steps run in a fixed order, which is part of their meaning: deduplicate
raw rows, fold case, parse and drop undated rows, parse amounts, flag
anomalies, back-fill dollar values, fill defaults, look up the spending type
and select the warehouse columns. Currency is upper-cased before the back-fill
compares it, and defaults are filled after case folding so they keep their
capital letter. All steps but the dedupe and the lookup are narrow
projections that Spark fuses into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_date_mixed, parse_decimal
from ..functions.text import styled
from ..rules import DEFAULT_RULES, CleaningRules
from ..schemas import FACT_SCHEMA, RAW_TXN_COLUMNS
from .common import dedupe, normalize_text


def dedupe_transactions(raw: DataFrame) -> DataFrame:
    """One raw row per transaction_id, before any cleaning.

    The survivor is the row that sorts first by the other raw columns in table
    order, ascending, nulls last; all null ids form one group.
    """
    return dedupe(raw, ["transaction_id"])


def normalize_transaction_text(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trims and case-folds category, payment_method, sub_category,
    transaction_type and currency; a value of only spaces becomes ''."""
    return normalize_text(df, rules.styles("transactions"))


def parse_dates(df: DataFrame, column: str = "date", out: str | None = None) -> DataFrame:
    """Parses the mixed-format date text into a date; null when no format fits."""
    return df.withColumn(out or column, parse_date_mixed(column))


def drop_undated(df: DataFrame, column: str = "date") -> DataFrame:
    """Removes rows whose parsed date is null. No other step removes rows."""
    return df.filter(F.col(column).isNotNull())


def parse_amounts(df: DataFrame) -> DataFrame:
    """Reads amount (commas removed) and amount_usd (as is) as decimal(15,2)."""
    return df.withColumns({
        "amount": parse_decimal(F.replace(F.col("amount"), F.lit(","), F.lit(""))),
        "amount_usd": parse_decimal("amount_usd"),
    })


def anomaly_flag(amount: Column) -> Column:
    """True when the amount is null, zero or negative; never null."""
    return F.coalesce(amount <= 0, F.lit(True))


def usd_value(amount: Column, amount_usd: Column, currency: Column,
              rules: CleaningRules = DEFAULT_RULES) -> Column:
    """amount_usd, or where it is null, amount / units-per-dollar of a known
    currency rounded half up to cents; null for any other currency."""
    rates = F.create_map(*[x for cur, rate in rules.units_per_usd for x in (F.lit(cur), F.lit(rate))])
    rate = F.when(currency.isNotNull(), F.try_element_at(rates, currency))
    converted = F.round(amount / rate, 2).try_cast("decimal(15,2)")
    return F.coalesce(amount_usd, converted)


def flag_anomalies(df: DataFrame, column: str = "amount") -> DataFrame:
    """is_anomaly: the amount is null, zero or negative. Rows are kept."""
    return df.withColumn("is_anomaly", anomaly_flag(F.col(column)))


def backfill_usd(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fills a null amount_usd from amount and currency.

    A known currency gives amount / units-per-dollar rounded half up to cents;
    any other or null currency leaves the value null. A present amount_usd is
    kept even when amount is bad.
    """
    return df.withColumn("amount_usd", usd_value(F.col("amount"), F.col("amount_usd"), F.col("currency"), rules))


def fill_defaults(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replaces nulls with the load's defaults; '' stays ''. category is not filled."""
    return df.fillna(dict(rules.transaction_defaults))


def derive_spending_type(tx: DataFrame, category_dim: DataFrame,
                         rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replaces the raw spending_type by the category dimension's type for the
    row's sub_category; a miss gives 'Unknown'. The row count never changes.

    The dimension is unique by sub_category; Spark broadcasts it while it is small,
    and then the fact is not shuffled for this join.
    """
    lookup = category_dim.select(
        F.col("sub_category").alias("_dim_key"), F.col("spending_type").alias("_dim_type")
    )
    joined = tx.join(lookup, F.col("sub_category") == F.col("_dim_key"), "left")
    derived = F.coalesce(F.col("_dim_type"), F.lit(rules.unknown_spending_type)).alias("spending_type")
    cols = [c for c in tx.columns if c != "spending_type"]
    return joined.select(*[F.col(c) for c in cols], derived)


def conform_fact(df: DataFrame, also=()) -> DataFrame:
    """The 13 fact columns in warehouse order with their warehouse types, and other columns as they are."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields], *also)


def clean_survivors(survivors: DataFrame, category_dim: DataFrame,
                    rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleans deduplicated raw rows into fact rows; undated rows are dropped."""
    return drop_undated(clean_rows(survivors, category_dim, rules))


def clean_rows(raw: DataFrame, category_dim: DataFrame, rules: CleaningRules = DEFAULT_RULES, also=()) -> DataFrame:
    """Every raw row as a fact row, with a null date where it has none, and the columns named in `also` as they are.

    The steps (case folding, dates, amounts, anomaly flag, back-fill,
    defaults) are the column expressions of the single-step operators above,
    composed into two projections.
    """
    styles = rules.styles("transactions")
    defaults = dict(rules.transaction_defaults)

    def text(c):
        return styled(c, styles[c]) if c in styles else F.col(c)

    parsed = raw.select(
        "transaction_id", "customer_id", parse_date_mixed("date").alias("date"),
        parse_decimal(F.replace(F.col("amount"), F.lit(","), F.lit(""))).alias("amount"),
        text("currency").alias("currency"), parse_decimal("amount_usd").alias("amount_usd"),
        text("category").alias("category"), text("sub_category").alias("sub_category"),
        text("transaction_type").alias("transaction_type"), text("payment_method").alias("payment_method"),
        "notes", *also,
    )

    def filled(c):
        return F.coalesce(F.col(c), F.lit(defaults[c])) if c in defaults else F.col(c)

    typed = parsed.select(
        "transaction_id", "customer_id", "date", "amount", filled("currency").alias("currency"),
        usd_value(F.col("amount"), F.col("amount_usd"), F.col("currency"), rules).alias("amount_usd"),
        "category", filled("sub_category").alias("sub_category"),
        filled("transaction_type").alias("transaction_type"), filled("payment_method").alias("payment_method"),
        filled("notes").alias("notes"), anomaly_flag(F.col("amount")).alias("is_anomaly"), *also,
    )
    return conform_fact(derive_spending_type(typed, category_dim, rules), also)


def clean_transactions(raw: DataFrame, category_dim: DataFrame,
                       rules: CleaningRules = DEFAULT_RULES, notes: bool = True) -> DataFrame:
    """The whole transaction cleaning: dedupe, then `clean_survivors`.

    Without `notes`, that column holds only its default, and the notes and source files
    are neither read nor sorted. They come last in the order of copies, so they never
    decide between copies that differ in any other column.
    """
    raw = raw.select(*RAW_TXN_COLUMNS)
    if notes:
        survivors = dedupe_transactions(raw)
    else:
        survivors = dedupe_transactions(raw.drop("notes", "source_file")).withColumn("notes", F.lit(None).cast("string"))
    return clean_survivors(survivors, category_dim, rules)
