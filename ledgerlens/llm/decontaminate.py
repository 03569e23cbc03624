"""Finds passages of a benchmark in documents, with Spark SQL functions only.

A window of a document can only reach the similarity to an item if it shares a
five-word shingle with it, so windows are taken where such a shingle occurs,
aligned to the item. It must even share one of the item's rarest shingles, those
that together weigh more than a copy may lack. An equality join on these finds
every candidate; the shared weight of all shingles then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import packed, stored, unpacked

THRESHOLD = 0.8
SHINGLE_WORDS = 5
# Shingles of the benchmark that are sent to every executor at a time (about
# 50 MB); a larger benchmark is searched for in several passes.
BLOCK_SHINGLES = 1_000_000


def _words(text: str) -> Column:
    return F.array_remove(F.split(text, r"[ \t-\r]+"), "")


def _shingle(words: str, at: Column) -> Column:
    """A hash of the five words from a position on; past the end there are fewer, which match nothing."""
    return F.xxhash64(*[F.get(words, at + k) for k in range(SHINGLE_WORDS)])


def _shingles(words: str) -> Column:
    """The hashes of all runs of five words."""
    return F.slice(F.transform(words, lambda _, i: _shingle(words, i)), 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(0)))


def _rarest(grams: str, threshold: float) -> Column:
    """The heaviest of an item's shingles, one of which every text with `threshold` of their weight has."""
    ordered = F.array_sort(F.transform(grams, lambda g: F.struct((-g["weight"]).alias("w"), g["gram"].alias("gram"))))
    # The margin covers rounding: a shingle too many costs nothing but a comparison.
    lacking = F.aggregate(grams, F.lit(0.0), lambda s, g: s + g["weight"]) * (1 - threshold) + 1e-6
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n"))
    count = F.aggregate(ordered, start, lambda s, g: F.struct((s["sum"] - g["w"]).alias("sum"), (s["n"] + (s["sum"] <= lacking).cast("int")).alias("n")))["n"]
    return F.array_distinct(F.transform(F.slice(ordered, 1, count), lambda g: g["gram"]))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Items (item_id, text) with their number of words and weighted shingles.

    A shingle weighs ln(1 + items / items that hold it): text that many items share says little.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where(F.size("words") >= SHINGLE_WORDS).distinct()
    items = stored(items.withColumn("grams", _shingles("words")), "items")
    count = items.count()
    weight = (items.select("item_id", F.explode(F.array_distinct("grams")).alias("gram")).groupBy("gram")
              .agg(F.log1p(F.lit(float(count)) / F.count_distinct("item_id")).alias("weight")))
    weighted = (items.select("item_id", "words", F.posexplode("grams").alias("at", "gram")).join(weight, "gram")
                .groupBy("item_id", "words").agg(F.collect_list(F.struct("at", "gram", "weight")).alias("grams")))
    return stored(weighted.select("item_id", F.size("words").alias("n"), "grams"), "items")


def contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Where documents (doc_id, text) hold at least `threshold` of the weight of a benchmark item.

    Returns (doc_id, text_key, item_id, start, n_words, similarity): one row per
    document text and item, with the most similar window (the first of equals),
    its first word's position from 0 and its length. text_key is xxhash64(text).

    Words are split at ASCII white space. Null texts, and items under five
    words, match nothing; repeated rows are reported once.
    """
    items = benchmark_items(benchmark)
    total = items.agg(F.sum(F.size("grams"))).first()[0] or 0
    passes = max(1, -(-total // block_shingles))
    grams = items.select("item_id", F.col("n").alias("n_words"), F.explode("grams").alias("g")).select("g.gram", "g.at", "n_words").distinct()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), _words("text").alias("words"))
    # One generated loop splits, hashes and looks up each text. The outer form has no
    # filter on empty arrays, for which Spark would split every text once more.
    places = texts.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("pos", "word")).withColumn("gram", _shingle("words", F.col("pos")))

    def windows(part: int) -> DataFrame:
        some = grams if passes == 1 else grams.where(F.pmod(F.xxhash64("gram"), F.lit(passes)) == part)
        found = places.join(F.broadcast(some), "gram")
        start = F.greatest(F.col("pos") - F.col("at"), F.lit(0))
        return found.select("doc_id", "text_key", start.alias("start"), F.slice("words", start + 1, F.col("n_words")).alias("window"), "n_words").distinct()

    found = stored(reduce(DataFrame.union, map(windows, range(passes))).withColumn("window_key", F.xxhash64("window")), "windows")
    # Windows with the same words are compared once, however many documents hold them.
    texts_of = stored(found.groupBy("window_key", "n_words").agg(F.min("window").alias("window")).withColumn("own", _shingles("window")), "window-texts")
    left = texts_of.select("window_key", "n_words", "own", F.explode(F.array_distinct("own")).alias("gram"))
    right = items.select("item_id", F.col("n").alias("n_words"), "grams", F.explode(_rarest("grams", threshold)).alias("gram"))
    near = left.join(right, ["n_words", "gram"])
    whole = F.aggregate("grams", F.lit(0.0), lambda s, g: s + g["weight"])
    shared = F.aggregate("grams", F.lit(0.0), lambda s, g: s + F.when(F.array_contains("own", g["gram"]), g["weight"]).otherwise(0.0))
    alike = near.select("window_key", "n_words", "item_id", (shared / whole).alias("similarity")).where(F.col("similarity") >= threshold).distinct()
    best = (found.select("doc_id", "text_key", "start", "window_key", "n_words").join(stored(alike, "alike"), ["window_key", "n_words"])
            .groupBy("doc_id", "text_key", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("start"), "n_words")).alias("best")))
    return best.select("doc_id", "text_key", "item_id", (-F.col("best.start")).alias("start"), "best.n_words", "best.similarity")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item; all columns stay, null texts too."""
    leaked = stored(contaminated(documents, benchmark, **options).select(F.col("text_key").alias("leak")).distinct(), "leaks")
    rows = packed(documents, key=F.xxhash64("text")).join(leaked, F.col("key") == F.col("leak"), "left_anti")
    return unpacked(rows, documents.columns)
