"""Parameters of the cleaning rules, gathered in one immutable object.

Every rate, default, bound and threshold the jobs use is a field here, so a
team can change a rule without touching operator code.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class CleaningRules:
    # Units of each currency per US dollar; currencies not listed are not converted.
    units_per_usd: tuple = (("KHR", Decimal(4100)), ("USD", Decimal(1)))
    # Case style applied after trimming, per transaction text column.
    transaction_styles: tuple = (
        ("category", "initcap"),
        ("payment_method", "initcap"),
        ("sub_category", "lower"),
        ("transaction_type", "lower"),
        ("currency", "upper"),
    )
    # Case style applied after trimming, per customer text column.
    customer_styles: tuple = (("name", "initcap"), ("city", "initcap"))
    # Values that replace nulls after case folding.
    transaction_defaults: tuple = (
        ("currency", "Unknown"),
        ("payment_method", "Unknown"),
        ("transaction_type", "Unknown"),
        ("sub_category", "Uncategorised"),
        ("notes", ""),
    )
    unknown_spending_type: str = "Unknown"
    uncategorised: str = "Uncategorised"
    age_bounds: tuple = (15, 90)

    def styles(self, kind: str) -> dict:
        return dict(self.transaction_styles if kind == "transactions" else self.customer_styles)


@dataclass(frozen=True)
class CountRule:
    """A row-count expectation on one warehouse table."""
    table_name: str
    rule: str  # 'at_least' or 'exactly'
    threshold: int


# Default expectations of the daily validation.
DEFAULT_COUNT_RULES = (
    CountRule("transactions_cleaned", "at_least", 1_000_000),
    CountRule("customers", "exactly", 400),
    CountRule("categories", "exactly", 64),
)

# Spending types the reports treat as known.
KNOWN_SPENDING_TYPES = ("Income", "Essential", "Non-Essential", "Savings")

DEFAULT_RULES = CleaningRules()


@dataclass(frozen=True)
class Segment:
    """Optional report filters: a date range and exact city and income level."""
    date_from: object = None
    date_to: object = None
    city: str | None = None
    income_level: str | None = None
