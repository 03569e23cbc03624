"""Cleaning of raw customer records into the typed customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_decimal, parse_int_truncated, parse_iso_date
from ..functions.text import styled
from ..rules import DEFAULT_RULES, CleaningRules
from ..schemas import CUSTOMER_SCHEMA, RAW_CUSTOMER_COLUMNS
from .common import consistent_keys, normalize_text


def normalize_customer_text(df: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Trims name and city and gives them initcap; other columns unchanged."""
    return normalize_text(df, rules.styles("customers"))


def alias_lookup(aliases: DataFrame, alias_col: str = "alias", target_col: str = "city") -> DataFrame:
    """One row per alias key (trimmed, lower case) with its canonical value.

    Aliases that differ only in case collapse to one key; the smallest target
    wins so the lookup never multiplies rows.
    """
    key = F.lower(F.trim(F.col(alias_col)))
    return (aliases.filter(F.col(alias_col).isNotNull())
            .groupBy(key.alias("_alias_key"))
            .agg(F.min(target_col).alias("_alias_target")))


def canonicalize(df: DataFrame, column: str, aliases: DataFrame, out: str | None = None,
                 alias_col: str = "alias", target_col: str = "city") -> DataFrame:
    """Replaces known alternative spellings by their canonical value, ignoring case.

    A value whose lower case equals a trimmed alias in lower case becomes the
    alias's target; other values, and nulls, pass through. Accents matter.
    Spark broadcasts the alias table while it is small.
    """
    lookup = alias_lookup(aliases, alias_col, target_col)
    joined = df.join(lookup, F.lower(F.col(column)) == F.col("_alias_key"), "left")
    target = out or column
    fixed = F.coalesce(F.col("_alias_target"), F.col(column)).alias(target)
    cols = [F.col(c) if c != target else fixed for c in df.columns]
    if target not in df.columns:
        cols.append(fixed)
    return joined.select(*cols)


def null_outside(df: DataFrame, column: str, lo: int, hi: int, out: str | None = None) -> DataFrame:
    """Reads the text as a number truncated to an integer; null outside [lo, hi]."""
    return df.withColumn(out or column, bounded_int(column, lo, hi))


def null_non_positive(df: DataFrame, column: str, out: str | None = None,
                      precision: int = 10, scale: int = 2) -> DataFrame:
    """Reads the text as money; null when unreadable, zero or negative."""
    return df.withColumn(out or column, positive_money(column, precision, scale))


def bounded_int(c, lo: int, hi: int):
    """The text as a number truncated to an integer, null outside [lo, hi]."""
    v = parse_int_truncated(c)
    return F.when(v.between(lo, hi), v)


def positive_money(c, precision: int = 10, scale: int = 2):
    """The text as money, null when unreadable, zero or negative."""
    v = parse_decimal(c, precision, scale)
    return F.when(v > 0, v)


def conform_customers(raw: DataFrame, aliases: DataFrame,
                      rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Types every raw customer row into the warehouse schema; repeats are kept.

    One projection types the columns, the alias lookup then fixes the city.
    """
    lo, hi = rules.age_bounds
    styles = rules.styles("customers")
    typed = raw.select(*[
        (styled(c, styles[c]) if c in styles
         else bounded_int(c, lo, hi) if c == "age"
         else positive_money(c) if c == "monthly_income_usd"
         else parse_iso_date(c) if c == "customer_since"
         else F.col(c)).alias(c)
        for c in RAW_CUSTOMER_COLUMNS
    ])
    df = canonicalize(typed, "city", aliases)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CUSTOMER_SCHEMA.fields])


def customer_dim(raw: DataFrame, aliases: DataFrame, rules: CleaningRules = DEFAULT_RULES):
    """The customer dimension and the rejected ids.

    Returns (dimension, rejected). An id whose raw rows are not all identical
    is rejected and absent from the dimension; exact repeats count once.
    The consistency check runs on raw rows, before cleaning, so cleaning runs
    once per accepted id.
    """
    raw = raw.select(*RAW_CUSTOMER_COLUMNS)
    values = [c for c in RAW_CUSTOMER_COLUMNS if c != "customer_id"]
    accepted, rejected = consistent_keys(raw, "customer_id", values)
    return conform_customers(accepted, aliases, rules), rejected
