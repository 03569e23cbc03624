"""Reproducible pseudo-random draws from a row key and a salt.

A draw depends only on the key and the salt, never on partitioning, row order
or a seed, so a damaged table can be rebuilt identically by any engine:
h(salt) is the first eight hex digits of md5(salt + ':' + key) as an integer,
and u(salt) = h(salt) mod 10000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

UNITS = 10_000


def draw_hash(salt: str, key) -> Column:
    digest = F.md5(F.concat(F.lit(salt), F.lit(":"), col_of(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def draw_unit(salt: str, key) -> Column:
    """A draw in [0, 10000)."""
    return F.pmod(draw_hash(salt, key), F.lit(UNITS))


def rate_units(rate: float) -> int:
    """A rate such as 0.015 as a threshold in draw units (150)."""
    return int(round(rate * UNITS))
