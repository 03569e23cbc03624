"""The category dimension: lookup normalisation, conflict rejection and the
flattened category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..rules import DEFAULT_RULES, CleaningRules
from .common import consistent_keys


def normalize_categories(raw: DataFrame) -> DataFrame:
    """Lower-case trimmed key, initcap trimmed category, spending type unchanged.

    Columns are taken by name, since exports may order them differently.
    Repeated keys are kept.
    """
    return raw.select(
        F.lower(F.trim("sub_category")).alias("sub_category"),
        F.initcap(F.trim("category")).alias("category"),
        F.col("spending_type"),
    )


def category_dim(raw: DataFrame):
    """The category dimension keyed by lower-case sub-category, and the rejects.

    Returns (dimension, rejected). Identical normalised rows count once; a key
    whose normalised rows differ is rejected and absent.
    """
    accepted, rejected = consistent_keys(
        normalize_categories(raw), "sub_category", ["category", "spending_type"]
    )
    return accepted, rejected


def flatten_taxonomy(tree: DataFrame, category_dim_df: DataFrame,
                     rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row per element of each category's sub-category list, with its type.

    The element is trimmed and lower-cased and looked up in the dimension;
    a miss gives 'Unknown'. Empty lists and null elements give no row.
    """
    items = (tree.select("category", F.explode("sub_categories").alias("_item"))
             .filter(F.col("_item").isNotNull())
             .select("category", F.lower(F.trim("_item")).alias("sub_category")))
    lookup = category_dim_df.select(
        F.col("sub_category").alias("_key"), F.col("spending_type").alias("_type")
    )
    joined = items.join(lookup, F.col("sub_category") == F.col("_key"), "left")
    return joined.select(
        "category", "sub_category",
        F.coalesce(F.col("_type"), F.lit(rules.unknown_spending_type)).alias("spending_type"),
    )


def taxonomy_stats(category_dim_df: DataFrame) -> DataFrame:
    """Number of sub-categories and of distinct non-null categories."""
    return category_dim_df.agg(
        F.count(F.lit(1)).alias("sub_categories"),
        F.countDistinct("category").alias("categories"),
    )
