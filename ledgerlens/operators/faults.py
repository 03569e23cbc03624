"""Reproducible damage of an existing table, for testing cleaning jobs at full scale.

Every operator draws from a hash of a row key and a salt (see
`functions.draws`), never from a random generator, so the damaged table does
not depend on partitioning and rows with the same key get the same damage.
All operators are narrow projections except `inject_variants`, which joins a
small lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.draws import draw_hash, draw_unit, rate_units
from ..functions.parse import parse_iso_date

# Text noise of the exported data: 10% lower case, 7% upper case, 5% padded.
TEXT_NOISE_RATES = (0.10, 0.07, 0.05)
# Date renderings: 50% yyyy-MM-dd, 25% dd/MM/yyyy, 25% MM-dd-yyyy.
DATE_FORMAT_WEIGHTS = (("yyyy-MM-dd", 0.50), ("dd/MM/yyyy", 0.25), ("MM-dd-yyyy", 0.25))
# Amount errors: 1% zero, 2% negative, 6% with thousands separators.
AMOUNT_ERROR_RATES = (0.01, 0.02, 0.06)


def inject_nulls(df: DataFrame, rates: dict, key: str = "customer_id") -> DataFrame:
    """Nulls each named column where u(column name) < its rate."""
    return df.withColumns({
        c: F.when(draw_unit(c, key) >= rate_units(rate), F.col(c)) for c, rate in rates.items()
    })


def inject_text_noise(df: DataFrame, columns, key: str = "customer_id",
                      rates=TEXT_NOISE_RATES) -> DataFrame:
    """Lower-cases, upper-cases or pads with two spaces on each side, by u(column name)."""
    lower, upper, pad = rates
    t1 = rate_units(lower)
    t2 = t1 + rate_units(upper)
    t3 = t2 + rate_units(pad)
    out = {}
    for c in columns:
        d = draw_unit(c, key)
        v = F.col(c)
        out[c] = (F.when(d < t1, F.lower(v))
                  .when(d < t2, F.upper(v))
                  .when(d < t3, F.concat(F.lit("  "), v, F.lit("  ")))
                  .otherwise(v))
    return df.withColumns(out)


def mix_date_formats(df: DataFrame, column: str, key: str = "customer_id",
                     weights=DATE_FORMAT_WEIGHTS, out: str = "rendered") -> DataFrame:
    """Renders a date column as text in a reproducible mix of formats.

    The column may be a date or ISO text; a null date gives null.
    """
    d = F.col(column) if dict(df.dtypes)[column] == "date" else parse_iso_date(column)
    draw = draw_unit(column, key)
    expr = None
    upper = 0
    for i, (fmt, weight) in enumerate(weights):
        upper += rate_units(weight)
        rendered = F.date_format(d, fmt)
        if i == len(weights) - 1:
            expr = rendered if expr is None else expr.otherwise(rendered)
        else:
            expr = F.when(draw < upper, rendered) if expr is None else expr.when(draw < upper, rendered)
    return df.withColumn(out, F.when(d.isNotNull(), expr))


def inject_amount_errors(df: DataFrame, column: str, key: str = "customer_id",
                         rates=AMOUNT_ERROR_RATES, out: str = "rendered") -> DataFrame:
    """Renders a money column as text, zero, negative or comma-formatted by u(column).

    Values are written with two decimals: '0.00', '-1234.50', '1,234.50', '1234.50'.
    """
    zero, negative, commas = rates
    t1 = rate_units(zero)
    t2 = t1 + rate_units(negative)
    t3 = t2 + rate_units(commas)
    v = F.col(column).cast("decimal(38,2)")
    d = draw_unit(column, key)
    plain = v.cast("string")
    rendered = (F.when(d < t1, F.lit("0.00"))
                .when(d < t2, (-F.abs(v)).cast("decimal(38,2)").cast("string"))
                .when(d < t3, F.format_number(v, 2))
                .otherwise(plain))
    return df.withColumn(out, F.when(v.isNotNull(), rendered))


def inject_variants(df: DataFrame, column: str, variants: DataFrame, key: str = "customer_id",
                    rate: float = 0.30, value_col: str = "city", variant_col: str = "alias") -> DataFrame:
    """Replaces a share of values by one of their listed spellings.

    The spellings of a value are the `variant_col` entries of `variants` rows
    whose `value_col` equals it, sorted by code point. Where u(column + '_var')
    < rate and a value has k >= 1 spellings, it becomes spelling number
    h(column + '_pick') mod k.
    """
    spellings = (variants.filter(F.col(variant_col).isNotNull())
                 .groupBy(F.col(value_col).alias("_v_value"))
                 .agg(F.array_sort(F.collect_list(variant_col)).alias("_v_list")))
    joined = df.join(spellings, F.col(column) == F.col("_v_value"), "left")
    k = F.size("_v_list")
    pick = F.element_at("_v_list", (F.pmod(draw_hash(f"{column}_pick", key), k) + 1).cast("int"))
    hit = (draw_unit(f"{column}_var", key) < rate_units(rate)) & F.col("_v_list").isNotNull() & (k >= 1)
    return (joined.withColumn(column, F.when(hit, pick).otherwise(F.col(column)))
            .drop("_v_value", "_v_list").select(*df.columns))


def inject_outliers(df: DataFrame, column: str, values, rate: float, key: str = "customer_id") -> DataFrame:
    """Where u(column + '_bad') < rate, the value becomes values[h(column + '_pick') mod n]."""
    choices = F.array(*[F.lit(v) for v in values])
    pick = F.element_at(choices, (F.pmod(draw_hash(f"{column}_pick", key), len(values)) + 1).cast("int"))
    hit = draw_unit(f"{column}_bad", key) < rate_units(rate)
    return df.withColumn(column, F.when(hit, pick).otherwise(F.col(column)))


def inject_duplicates(df: DataFrame, rate: float = 0.03, key: str = "customer_id",
                      salt: str = "dup") -> DataFrame:
    """Appends one exact copy of each row with u(salt) < rate."""
    return df.unionByName(df.filter(draw_unit(salt, key) < rate_units(rate)))


def assign_weighted(df: DataFrame, out: str, weights, key: str = "customer_id",
                    salt: str | None = None, given: str | None = None) -> DataFrame:
    """Labels each row from a weighted list by cumulative thresholds on u(salt).

    `weights` is a list of (label, weight); with `given`, it is a dict from
    each value of that parent column to its own list.
    """
    draw = draw_unit(salt or out, key)

    def chain(pairs):
        expr, upper = None, 0
        for i, (label, weight) in enumerate(pairs):
            upper += rate_units(weight)
            if i == len(pairs) - 1:
                return F.lit(label) if expr is None else expr.otherwise(F.lit(label))
            expr = F.when(draw < upper, F.lit(label)) if expr is None else expr.when(draw < upper, F.lit(label))
        return expr

    if given is None:
        return df.withColumn(out, chain(list(weights)))
    expr = None
    for parent, pairs in weights.items():
        cond = F.col(given) == F.lit(parent)
        expr = F.when(cond, chain(list(pairs))) if expr is None else expr.when(cond, chain(list(pairs)))
    return df.withColumn(out, expr)
