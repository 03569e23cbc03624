"""Tolerant parsers from raw text to typed values; bad input becomes null.

Spark's ANSI mode makes plain casts throw on bad text, so every parser here
guards with a pattern and uses the try_ forms of casts and date parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# An optionally signed decimal numeral, possibly in exponent form, with
# optional surrounding whitespace. ASCII digits only.
NUMERAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Date readings tried in order: year-month-day with '-', day/month/year with
# '/', month-day-year with '-'. Four-digit years, one- or two-digit months and days.
DATE_READINGS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
)

ISO_DATE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")


def parse_decimal(c, precision: int = 15, scale: int = 2) -> Column:
    """Reads a decimal numeral, rounded half up to `scale`; anything else is null.

    'NaN', 'n/a', '$15.00', '12.5.0' and blanks are null; '1e3' is 1000.
    A value too large for the precision is null as well.
    """
    t = col_of(c)
    # The cast from text rounds once; any step between would round a second time.
    return F.when(t.rlike(NUMERAL), F.trim(t, F.lit(" \t\r\n")).try_cast(f"decimal({precision},{scale})"))


def parse_int_truncated(c) -> Column:
    """Reads a numeral and truncates it toward zero to an integer; '25.0' is 25, '1.49e1' is 14.

    The decimal point is moved in the text, so no digit is ever rounded.
    """
    t = F.trim(col_of(c), F.lit(" \t\r\n"))

    def part(group: int) -> Column:
        return F.regexp_extract(t, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)$", group)
    digits = F.concat(part(2), part(3))
    point = F.length(part(2)) + F.when(part(4) == "", 0).otherwise(part(4).try_cast("long"))
    # Eleven zeros more than there are digits are too many for an integer anyway.
    whole = F.rpad(digits, F.least(point, F.length(digits) + 11).cast("int"), F.lit("0"))
    return F.when(t.rlike(NUMERAL) & (point <= 0), 0).when(t.rlike(NUMERAL), F.concat(part(1), whole).try_cast("int"))


def parse_date_mixed(c, readings=DATE_READINGS) -> Column:
    """First reading that covers the whole text and names a real day, else null.

    '03/04/2024' is 3 April, '03-04-2024' is 4 March, '2024-3-5' is 5 March;
    '2024-02-30', '03-04-24' and padded text are null.
    """
    t = col_of(c)
    return F.coalesce(*[
        F.when(t.rlike(pattern), F.try_to_date(t, fmt)) for pattern, fmt in readings
    ])


def parse_iso_date(c) -> Column:
    """A real date written yyyy-MM-dd with two-digit month and day, else null."""
    pattern, fmt = ISO_DATE
    t = col_of(c)
    return F.when(t.rlike(pattern), F.try_to_date(t, fmt))
