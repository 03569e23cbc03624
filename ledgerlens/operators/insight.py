"""What the fact does not say itself: unusual payments and the spending type of unclassified rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..rules import DEFAULT_RULES, KNOWN_SPENDING_TYPES, CleaningRules


def unusual_spending(fact: DataFrame, factor: float = 10) -> DataFrame:
    """Debits of more than `factor` times the customer's median payment for the same sub-category.

    usual_usd is that median, over all such payments above 0; payments is their
    number. Groups are summed up first, and only those whose largest payment is
    unusual are looked up again, so a customer with very many payments is no burden.
    """
    paid = fact.where((F.col("transaction_type") == "debit") & (F.col("amount_usd") > 0))
    # A median of cents has at most three decimals, so it is compared exactly.
    usual = paid.groupBy(F.col("customer_id").alias("by"), F.col("sub_category").alias("what")).agg(
        F.round(F.median("amount_usd"), 3).cast("decimal(20,3)").alias("usual"), F.count(F.lit(1)).alias("payments"), F.max("amount_usd").alias("most"))
    limit = F.col("usual") * F.lit(factor).cast("decimal(12,3)")
    found = paid.join(usual.where(F.col("most") > limit), F.col("customer_id").eqNullSafe(F.col("by")) & F.col("sub_category").eqNullSafe(F.col("what")))
    return found.where(F.col("amount_usd") > limit).select("transaction_id", "customer_id", "date", "sub_category", "amount_usd", F.col("usual").cast("double").alias("usual_usd"), "payments")


# Each level's columns; an estimate comes from the first one with known rows like the transaction.
LEVELS = (("category", "transaction_type"), ("category",), ("transaction_type",), ())


def estimate_spending_type(fact: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The likely spending type of every transaction whose type is unknown: (transaction_id, spending_type).

    It is the most frequent known type (the first by name of equally frequent ones)
    among transactions of the same category and transaction type; where there are
    none, of the same category, else of the same transaction type, else of all. A
    fact without any known type gives 'Essential'.
    """
    known = fact.where(F.col("spending_type").isin(*KNOWN_SPENDING_TYPES)).groupBy("category", "transaction_type", "spending_type").agg(F.count(F.lit(1)).alias("n"))
    rows, estimates = fact.where(F.col("spending_type") == rules.unknown_spending_type).select("transaction_id", "category", "transaction_type"), []
    for i, level in enumerate(LEVELS):
        counts = known.groupBy(*level, "spending_type").agg(F.sum("n").alias("n"))
        best = counts.groupBy(*[F.col(c).alias(f"{c}_{i}") for c in level]).agg(F.min(F.struct((-F.col("n")).alias("n"), "spending_type")).alias(f"best_{i}"))
        alike = F.lit(True)
        for c in level:
            alike = alike & F.col(c).eqNullSafe(F.col(f"{c}_{i}"))
        rows = rows.join(best, alike, "left")
        estimates.append(F.col(f"best_{i}.spending_type"))
    return rows.select("transaction_id", F.coalesce(*estimates, F.lit("Essential")).alias("spending_type"))
