"""The raw transaction rows that the load leaves out, each with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import parse_date_mixed
from ..schemas import RAW_TXN_COLUMNS
from .transactions import dedupe_transactions

# Copies of one row that are written out at a time.
COPIES = 10_000


def same(a: DataFrame, b: DataFrame, columns) -> object:
    """A join condition: all columns agree, nulls included."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & a[c].eqNullSafe(b[c])
    return condition


def with_repeats(raw: DataFrame) -> DataFrame:
    """The raw columns, and whether the row's transaction id occurs more than once (`repeated`)."""
    raw = raw.select(*RAW_TXN_COLUMNS)
    ids = raw.groupBy(F.col("transaction_id").alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id", F.lit(True).alias("repeated"))
    return raw.join(ids, F.col("transaction_id").eqNullSafe(F.col("id")), "left").select(*RAW_TXN_COLUMNS, F.coalesce("repeated", F.lit(False)).alias("repeated"))


def rejected_rows(marked: DataFrame) -> DataFrame:
    """Every row that does not reach the fact, from the rows of `with_repeats`: reason and the raw columns.

    'duplicate' is every row but the survivor of its id, 'bad_date' a survivor
    without a readable date. Rejects and fact together have as many rows as `raw`.

    Only ids that occur more than once are compared. Equal rows are counted rather
    than numbered, and a survivor is found by its whole row, not by its id, so an id
    that a large share of the rows has is spread over all tasks. Store `marked`
    first: it is read three times.
    """
    unread = parse_date_mixed("date").isNull()
    once = marked.where(~F.col("repeated") & unread).select(F.lit("bad_date").alias("reason"), *RAW_TXN_COLUMNS)
    repeated = marked.where("repeated").select(*RAW_TXN_COLUMNS)
    rows = repeated.groupBy(*RAW_TXN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    survivors = dedupe_transactions(repeated)
    kept = survivors.select(*RAW_TXN_COLUMNS, F.lit(1).alias("kept"))
    spare = rows.join(kept, same(rows, kept, RAW_TXN_COLUMNS), "left").select(*[rows[c] for c in RAW_TXN_COLUMNS], (F.col("copies") - F.coalesce("kept", F.lit(0))).alias("spare"))
    # Blocks of copies are dealt out before they are written out, for rows with very many of them.
    blocks = spare.where("spare > 0").withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("spare") - 1) / COPIES))))
    size = F.least(F.lit(COPIES), F.col("spare") - F.col("block") * COPIES).cast("int")
    copies = blocks.withColumn("size", size).repartition("block", *RAW_TXN_COLUMNS).withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("size"))))
    return (once.unionByName(copies.select(F.lit("duplicate").alias("reason"), *RAW_TXN_COLUMNS))
            .unionByName(survivors.where(unread).select(F.lit("bad_date").alias("reason"), *RAW_TXN_COLUMNS)))
