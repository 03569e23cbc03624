"""The numeral parser against a plain-Python reading of the same rule."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.functions.parse import parse_decimal

NUMERAL = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")


def expected(text):
    """Reads a numeral, rounds half up to cents, null when unreadable or too
    large for decimal(15,2)."""
    if text is None or not NUMERAL.match(text):
        return None
    try:
        value = Decimal(text.strip()).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < Decimal("1e13") else None


numerals = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.integers(min_value=0, max_value=10 ** 15).map(str),
    st.one_of(st.just(""), st.just("."), st.integers(0, 999999).map(lambda n: f".{n}")),
    st.one_of(st.just(""), st.integers(-4, 4).map(lambda n: f"e{n}")),
    st.sampled_from(["", " ", "  "]),
)
# Made-up junk of the kinds found in money exports.
junk = st.sampled_from(["NaN", "n/a", "$15.00", "12.5.0", " ", "", "1,000", "abc", "--1", "1e", ".", "+"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(numerals, junk, st.none()), min_size=40, max_size=80))
def test_parse_decimal_matches_plain_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [expected(t) for t in texts]
