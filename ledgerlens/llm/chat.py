"""Collapses logged snapshots of growing conversations and renders the rest as training text.

Chat services log a conversation again after each turn. Only the longest
snapshot adds anything. Uses Spark SQL functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def render_turn(role: Column, text: Column) -> Column:
    """One turn in the common chat markup; markers inside a text lose their bars, so that no text can end its turn."""
    safe = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<$1>")
    return F.concat(F.lit(TURN_START), F.coalesce(role, F.lit("unknown")), F.lit("\n"), safe, F.lit(TURN_END))


def _told_apart(turns: DataFrame) -> DataFrame:
    """The turns with a column `alone`: a hash of role and text where there is no conv_id, else null.

    Turns without a conv_id lose their number, so that equal ones are one.
    """
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("role", "text", F.struct(F.col("role").isNull(), F.col("text").isNull())))
    return turns.select("conv_id", alone.alias("alone"), F.when(F.col("conv_id").isNotNull(), F.col("turn")).alias("turn"), "role", "text")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, alone, n_turns) of conversations that are not the beginning of a longer one.

    turns: (conv_id, turn, role, text). Turns are ordered by `turn`, then role and
    text; a repeated row counts once. Of equal conversations the smallest conv_id
    stays. Nothing says that turns with a null conv_id belong together, so each is a
    conversation of its own; `alone` tells them apart and is null for all others.

    Every turn has two 64-bit hashes of its position, role and text. Their
    running exclusive-or identifies the conversation's beginning up to that turn.
    """
    text = F.struct(F.col("role").isNull().alias("r"), F.col("text").isNull().alias("t"))
    rows = _told_apart(turns).select("conv_id", "alone", "turn", F.xxhash64("role", "text", text).alias("a"), F.xxhash64("text", text, "role").alias("b")).distinct()
    order = Window.partitionBy("conv_id", "alone").orderBy("turn", "a", "b")
    placed = rows.withColumn("n", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    prefix = placed.select("conv_id", "alone", "n", F.bit_xor(F.xxhash64("n", "a", "b")).over(so_far).alias("x"), F.bit_xor(F.xxhash64("b", "n", "a")).over(so_far).alias("y"),
                           F.lead("n").over(order).isNull().alias("last"))
    prefix = stored(prefix, "prefixes")
    whole = prefix.where("last").groupBy("n", "x", "y").agg(F.min("conv_id").alias("conv_id"), F.min("alone").alias("alone"))
    whole = whole.withColumn("alone", F.when(F.col("conv_id").isNull(), F.col("alone")))
    begun = prefix.where("not last").select("n", "x", "y").distinct()
    return whole.join(begun, ["n", "x", "y"], "left_anti").select("conv_id", "alone", F.col("n").alias("n_turns"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Renders each maximal conversation: (conv_id, n_turns, text). See `maximal_conversations`."""
    kept = stored(maximal_conversations(turns), "conversations").select(F.col("conv_id").alias("id"), F.col("alone").alias("single"), "n_turns")
    parts = _told_apart(turns).join(kept, F.col("conv_id").eqNullSafe(F.col("id")) & F.col("alone").eqNullSafe(F.col("single")))
    turn = F.struct("turn", F.xxhash64("role", "text", F.struct(F.col("role").isNull(), F.col("text").isNull())).alias("a"), "role", "text")
    whole = parts.groupBy("conv_id", "alone", "n_turns").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    return whole.select("conv_id", "n_turns", F.array_join(F.transform("turns", lambda t: render_turn(t["role"], t["text"])), "\n").alias("text"))
