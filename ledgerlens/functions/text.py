"""Text column functions: trimming, case styles, title-case labels and report formats.

All are built from JVM-side Spark functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Removes leading and trailing space characters only; tabs stay."""
    return F.trim(col_of(c))


def styled(c, style: str) -> Column:
    """Trims, then applies a case style: 'initcap', 'lower', 'upper' or 'keep'.

    initcap upper-cases the first character of each space-separated word and
    lower-cases the rest, so 'PAY-LATER' gives 'Pay-later'.
    """
    t = trimmed(c)
    if style == "initcap":
        return F.initcap(t)
    if style == "lower":
        return F.lower(t)
    if style == "upper":
        return F.upper(t)
    if style == "keep":
        return t
    raise ValueError(f"unknown case style {style!r}")


def title_case(c) -> Column:
    """Title case where every non-letter starts a new word: 'tuk-tuk' gives 'Tuk-Tuk'.

    The text is split into maximal runs of letters and of non-letters; each
    letter run gets an upper-case first letter and lower-case rest, the other
    runs are kept as they are.
    """
    runs = F.regexp_extract_all(col_of(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ).otherwise(w),
    )
    return F.when(col_of(c).isNull(), F.lit(None)).otherwise(F.array_join(fixed, ""))


def one_decimal(c) -> Column:
    """A number rounded half to even to one decimal and written with exactly one."""
    return F.bround(col_of(c).cast("decimal(38,18)"), 1).cast("decimal(38,1)").cast("string")


def percent_label(c) -> Column:
    """'9.5%': rounded half to even to one decimal, then a percent sign."""
    return F.concat(one_decimal(c), F.lit("%"))


def millions_label(c) -> Column:
    """'$129.7M': dollars divided by a million, rounded half to even to one decimal."""
    # Rounded before the division, which would round as well.
    rounded = F.bround(col_of(c).cast("decimal(30,2)"), -5)
    return F.concat(F.lit("$"), one_decimal(rounded / F.lit(1_000_000)), F.lit("M"))


def thousands_label(c) -> Column:
    """'59,448': a whole number with a comma every three digits."""
    return F.format_number(col_of(c).cast("bigint"), 0)
