"""Judges documents by their text and by the sites and sections they come from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .measures import measure
from .near import with_marks
from .tables import packed, stored, unpacked
from .words import FOLDED, Words, run_hashes, slices, words

# Labelled documents that the text model learns from, at most: those with the
# smallest hashes of their doc_id. Their features reach the driver, about 2 KB each.
TRAINING_DOCUMENTS = 10_000
# Enough for a decisive word seldom to share its bucket with a frequent one.
BUCKETS = 1 << 20
SHAPES = 5
_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[0x80:] = True


def features(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct word buckets, flat, with their n+1 offsets, and SHAPES dense features a text."""
    text = np.repeat(np.arange(len(w.bounds) - 1), w.counts())
    # A word's letters count, not its case or the punctuation behind it.
    folded = run_hashes(FOLDED[w.data], _LETTERS[w.data], w.start)
    pair = np.unique(text * BUCKETS + (folded % np.uint64(BUCKETS)).astype(np.int64))
    m = measure(w).astype(np.float64)
    share = lambda a, b: m[:, a] / np.maximum(m[:, b], 1)
    shapes = np.stack([share(2, 1) * 10, share(3, 5), share(4, 0), share(6, 7), np.minimum(share(1, 0) / 10, 5)], axis=1)
    return pair % BUCKETS, np.searchsorted(pair // BUCKETS, np.arange(len(w.bounds))), shapes


class TextModel:
    """Logistic regression over the distinct words of a text and its shape."""

    def __init__(self, buckets: np.ndarray, first: np.ndarray, shapes: np.ndarray, good: np.ndarray, steps: int = 400, penalty: float = 3e-4):
        n = len(good)
        rows = np.repeat(np.arange(n), np.diff(first))
        # Words of fewer than five documents only help to learn these by heart.
        common = np.bincount(buckets, minlength=BUCKETS) >= 5
        keep = common[buckets]
        used, buckets = np.unique(buckets[keep], return_inverse=True)
        rows, width = rows[keep], len(used)
        # Each word starts from how much likelier it is in good than in bad documents,
        # so that words with clear evidence are learned before chance differences.
        ratio = np.log((np.bincount(buckets, good[rows], width) + 1) / (good.sum() + 2)) - np.log((np.bincount(buckets, ~good[rows], width) + 1) / ((~good).sum() + 2))
        scale = ratio[buckets]
        self.word, self.shape, word = np.zeros(BUCKETS, np.float32), np.zeros(SHAPES), np.zeros(width)
        rate = (good.sum() + 1) / (n + 2)
        self.bias = np.log(rate / (1 - rate))
        if good.all() or not good.any():
            return
        state = [np.zeros(width), np.zeros(SHAPES), 0.0]
        sums = [np.full(width, 1e-8), np.full(SHAPES, 1e-8), 1e-8]
        for step in range(1, steps + 1):
            z = np.bincount(rows, word[buckets] * scale, n) + shapes @ self.shape + self.bias
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - good) / n
            slopes = [np.bincount(buckets, error[rows] * scale, width) + penalty * word, shapes.T @ error, error.sum()]
            moves = []
            for k, slope in enumerate(slopes):
                state[k] = 0.9 * state[k] + 0.1 * slope
                sums[k] = 0.99 * sums[k] + 0.01 * slope * slope
                moves.append(0.05 * state[k] / (1 - 0.9**step) / (np.sqrt(sums[k] / (1 - 0.99**step)) + 1e-5))
            word, self.shape, self.bias = word - moves[0], self.shape - moves[1], self.bias - moves[2]
        self.word[used] = word * ratio

    def evidence(self, w: Words) -> np.ndarray:
        """The log odds that each text is good."""
        buckets, first, shapes = features(w)
        total = np.concatenate([[0], np.cumsum(self.word[buckets], dtype=np.float64)])
        return total[first[1:]] - total[first[:-1]] + shapes @ self.shape + self.bias


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            buckets, first, shapes = features(words(part.column(1)))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(buckets.astype(np.int32)))
            dense = pa.ListArray.from_arrays(pa.array(np.arange(len(shapes) + 1, dtype=np.int32) * SHAPES), pa.array(shapes.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part.column(0), lists, dense], ["good", "buckets", "shapes"])


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> TextModel:
    """Learns from documents (doc_id, text) with labels (doc_id, good boolean), at most `most` of them."""
    clear = labels.groupBy("doc_id").agg(F.min("good").alias("good"), F.max("good").alias("other")).where("good = other").select("doc_id", "good")
    some = stored(clear.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most), "training-ids")
    chosen = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("good", "text")
    rows = chosen.mapInArrow(_training_rows, "good boolean, buckets array<int>, shapes array<double>").toArrow().combine_chunks()
    if not rows.num_rows:
        return TextModel(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros((0, SHAPES)), np.zeros(0, bool))
    lists = rows.column("buckets").combine_chunks()
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    return TextModel(lists.flatten().to_numpy().astype(np.int64), first, rows.column("shapes").combine_chunks().flatten().to_numpy().reshape(-1, SHAPES),
                     rows.column("good").to_numpy().astype(bool))


def _strength(groups: DataFrame, above: Column, rate: float) -> float:
    """How many documents the prior of a level counts for, by the method of moments.

    `above` is the rate that each group is shrunk towards. Groups that differ from
    it little more than chance explains get a strong prior.
    """
    g, noise = groups.agg(F.avg((F.col("good") / F.col("n") - above) ** 2), F.avg(above * (1 - above) / F.col("n"))).first()
    spread = max((g or 0.0) - (noise or 0.0), 1e-6)
    return min(max(rate * (1 - rate) / spread - 1, 1.0), 1e6)


def judge_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Scores documents (doc_id, text), one row per input row.

    labels: (doc_id, good boolean). A text model gives each document's evidence.
    Summed by host and by path, it gives each site's and section's share of good
    documents, shrunk towards the level above: a section with few documents is
    judged like its host, a host with few like the whole. The score combines the
    document's own evidence with how its section compares with the whole.

    Returns (doc_id, text_key, host, path, evidence, site_rate, score, kept);
    kept: a score of 0.5 or more. Null hosts and paths form groups of their own.
    A null text is judged like an empty one. Without labels all documents are kept.
    """
    model = train(documents, labels, most)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(model.evidence(words(part.column(part.num_columns - 1))))], [*part.schema.names[:-1], "evidence"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"), "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]) + ", evidence double"
    found = stored(rows.mapInArrow(judged, schema), "evidence")
    odds = lambda p: F.log(p / (1 - p))
    good = 1 / (1 + F.exp(-F.greatest(F.least("evidence", F.lit(30.0)), F.lit(-30.0))))
    paths = stored(found.groupBy("host", "path").agg(F.sum(good).alias("good"), F.count("*").alias("n")), "paths")
    hosts = stored(paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")), "hosts")
    total, n = hosts.agg(F.sum("good"), F.sum("n")).first()
    rate = ((total or 0.0) + 1) / ((n or 0) + 2)
    strong = _strength(hosts, F.lit(rate), rate)
    host_rate = hosts.select("host", ((F.col("good") + strong * rate) / (F.col("n") + strong)).alias("host_rate"))
    placed = stored(paths.join(stored(host_rate, "host-rates"), "host"), "placed-paths")
    weak = _strength(placed, F.col("host_rate"), rate)
    path_rate = placed.select(F.col("host").alias("h"), F.col("path").alias("p"), ((F.col("good") + weak * F.col("host_rate")) / (F.col("n") + weak)).alias("site_rate"))
    joined = found.join(stored(path_rate, "path-rates"), (F.col("host") == F.col("h")) & (F.col("path") == F.col("p")))
    score = 1 / (1 + F.exp(-(F.col("evidence") + odds(F.col("site_rate")) - odds(F.lit(rate)))))
    return joined.withColumn("score", score).select("doc_id", "text_key", "host", "path", "evidence", "site_rate", "score", (F.col("score") >= 0.5).alias("kept"))


def good_documents(documents: DataFrame, labels: DataFrame, host: Column, path: Column, **options) -> DataFrame:
    """The documents that `judge_quality` keeps, with all their columns."""
    bad = judge_quality(documents, labels, host, path, **options).where("not kept").select("doc_id", F.col("text_key").alias("bad")).distinct()
    bad = stored(bad, "rejected")
    # Only rows that may be rejected are shuffled for the join.
    rows = with_marks(packed(documents, id=F.col("doc_id"), item=F.xxhash64("text")), bad.select(F.col("bad").alias("item")))
    kept = rows.where("marked").join(bad, (F.col("item") == F.col("bad")) & F.col("id").eqNullSafe(F.col("doc_id")), "left_anti")
    return unpacked(rows.where("not marked").unionByName(kept), documents.columns)
