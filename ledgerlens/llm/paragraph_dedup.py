"""Passages that repeat within and across documents.

Whole lines are found by banded min-hashes, other passages by runs of words that
are chosen by their hashes, so that equal passages have equal runs wherever they
stand and wherever their lines break.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .near import key_mapper, verified_links, with_marks
from .tables import packed, stored, unpacked
from .words import SHINGLE_WORDS, shingles, slices, words

THRESHOLD = 0.8
MIN_WORDS = 50
# Runs of so many words stand for passages; of so many successive ones, one is chosen.
RUN_WORDS, WINDOW = 10, 11
HASHES = 30
TARGET_RECALL = 0.999


def tune_bands(threshold: float = THRESHOLD, hashes: int = HASHES, recall: float = TARGET_RECALL) -> tuple[int, int]:
    """(bands, rows): the longest bands that still find pairs at the threshold with the target probability."""
    fitting = [(hashes // rows, rows) for rows in range(1, hashes + 1) if 1 - (1 - threshold**rows) ** (hashes // rows) >= recall]
    return fitting[-1] if fitting else (hashes, 1)


def chosen_runs(hashes: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash in every `window` successive ones of a text; `first` has the texts' offsets.

    Two texts that share so many successive hashes share a chosen one.
    """
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    begin = np.arange(len(hashes) - window + 1)
    chosen = begin + np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1)
    inside = begin + window <= np.repeat(first[1:], np.diff(first))[:len(begin)]
    return np.unique(chosen[inside])


def _line_mapper(bands: int, depth: int, size: int, min_words: int):
    """`key_mapper`, with each line's number of words besides."""
    keys = key_mapper(bands, depth, size, min_words)

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                keyed = pa.Table.from_batches(keys(iter([part]))).combine_chunks().to_batches()[0]
                counts = words(part.column(part.num_columns - 1)).counts().astype(np.int32)
                yield pa.RecordBatch.from_arrays([*keyed.columns, pa.array(counts)], [*keyed.schema.names, "n_words"])
    return mapper


def _run_mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a last column `text` by the first word of each line (`lines`) and the text's chosen runs (`at`, `line`, `runs`)."""
    for batch in batches:
        for part in slices(batch):
            found = words(part.column(part.num_columns - 1))
            hashes, first = shingles(found, RUN_WORDS)
            chosen = chosen_runs(hashes, first, WINDOW)
            ends = np.searchsorted(chosen, first).astype(np.int32)
            at = chosen - np.repeat(first[:-1], np.diff(ends))
            # Lines are numbered through all texts of the slice; every text begins a new one.
            breaks = np.flatnonzero(found.data == 10)
            line_ends = np.searchsorted(breaks, found.bounds) + np.arange(len(found.bounds))
            of_word = np.searchsorted(breaks, found.start) + np.repeat(np.arange(part.num_rows), found.counts())
            begins = np.searchsorted(of_word, np.arange(line_ends[-1])) - np.repeat(found.first[:-1], np.diff(line_ends))
            line = of_word[np.repeat(found.first[:-1], np.diff(ends)) + at] - np.repeat(line_ends[:-1], np.diff(ends))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (at.astype(np.int32), line.astype(np.int32), hashes[chosen].astype(np.int64))]
            lines = pa.ListArray.from_arrays(line_ends.astype(np.int32), pa.array(begins.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], lines, *lists], [*part.schema.names[:-1], "lines", "at", "line", "runs"])


def repeated_paragraphs(documents: DataFrame, threshold: float = THRESHOLD, min_words: int = MIN_WORDS, size: int = SHINGLE_WORDS) -> DataFrame:
    """Paragraphs (lines) of documents (doc_id, text), and passages wherever lines break, that repeat an earlier one.

    Paragraphs with a band of equal min-hashes are compared exactly; those whose
    sets of five-word runs have a Jaccard similarity of at least `threshold` are
    linked, and of every connected group the first (smallest doc_id, then
    position) stays. All others are returned whole. In the paragraphs that stay,
    passages that occur word for word in an earlier place are returned too, also
    where they run over several lines. All of `min_words` words or more are found,
    except for up to ten words at either end.

    Returns (doc_id, row_key, paragraph, first_word, n_words, kept_doc_id,
    kept_paragraph), counted from 0; the words are those of the paragraph. A passage
    over several lines gives a row for each of them.

    Passages of 50 words are long enough to be copies; shorter ones, such as phrases
    and quotations, repeat in documents that are otherwise their own. Those of less
    than `min_words` - 20 words are never reported. `min_words` is 30 at least for
    passages, whatever is given for paragraphs. Null and empty texts have no
    paragraphs. Input rows equal in doc_id and text count as one document. row_key is
    xxhash64(doc_id, text).
    """
    rows = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    lines = rows.select("doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    place = F.struct("doc_id", "row_key", "paragraph")
    lines = lines.select(place.alias("owner"), F.xxhash64("text").alias("item"), "text")
    bands, depth = tune_bands(threshold)
    longs, ints = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
    schema = T.StructType([*lines.schema.fields[:2], T.StructField("keys", longs), T.StructField("n_words", T.IntegerType())])
    keyed = stored(lines.mapInArrow(_line_mapper(bands, depth, size, min_words), schema).where("keys is not null"), "paragraphs")
    classes = stored(keyed.groupBy("item").agg(F.min("owner").alias("owner"), F.count("*").alias("copies")), "classes")
    heads = keyed.join(classes.select(F.col("item").alias("i"), F.col("owner").alias("o")), (F.col("item") == F.col("i")) & (F.col("owner").eqNullSafe(F.col("o")))).select("item", "keys")
    links = stored(verified_links(heads, classes, lines, threshold, size).select(F.col("item").alias("a"), F.col("head").alias("b")), "links")
    group = connected_components(links)
    repeated = classes.join(group, F.col("item") == F.col("node"), "left").withColumn("component", F.coalesce("component", "item"))
    repeated = stored(repeated.select("item", "owner", "copies", "component"), "groups")
    first = repeated.groupBy("component").agg(F.min("owner").alias("kept"), F.sum("copies").alias("n")).where("n > 1").drop("n")
    kept = stored(repeated.join(stored(first, "first"), "component").select("item", "kept"), "kept")
    whole = stored(keyed.select("owner", "item", "n_words").join(kept, "item").where("owner <> kept").select("owner", "n_words", "kept"), "whole")
    schema = T.StructType([*rows.schema.fields[:2], *[T.StructField(name, ints) for name in ("lines", "at", "line")], T.StructField("runs", longs)])
    runs = stored(rows.mapInArrow(_run_mapper, schema), "runs")
    gone = whole.groupBy(F.col("owner.row_key").alias("of")).agg(F.collect_set("owner.paragraph").alias("gone"))
    inside = _repeated_runs(runs, gone, max(min_words, 3 * RUN_WORDS) - 2 * RUN_WORDS)
    return (whole.select("owner.doc_id", "owner.row_key", "owner.paragraph", F.lit(0).alias("first_word"), "n_words", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.paragraph").alias("kept_paragraph"))
            .unionByName(inside))


def _repeated_runs(texts: DataFrame, gone: DataFrame, least: int) -> DataFrame:
    """Chosen runs that all occur earlier, joined to passages and cut at line ends; lines that are gone don't count."""
    left = texts.join(gone, F.col("row_key") == F.col("of"), "left")
    run = F.filter(F.arrays_zip("at", "line", "runs"), lambda r: ~F.coalesce(F.array_contains("gone", r["line"]), F.lit(False)))
    runs = stored(left.select("doc_id", "row_key", F.inline(run)).withColumnRenamed("runs", "run"), "runs-left")
    # Hashes are counted first, so that places are compared only for the few that repeat.
    again = stored(runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run"), "repeated-runs")
    places = stored(runs.join(again, "run"), "places")
    place = F.struct("doc_id", "row_key", "at", "line")
    first = stored(places.groupBy("run").agg(F.min(place).alias("kept")), "first-runs")
    later = places.join(first, "run").where(~place.eqNullSafe(F.col("kept"))).select("doc_id", "row_key", "at", "kept")
    order = Window.partitionBy("row_key").orderBy("at")
    # Neighbouring chosen runs of one passage are at most a window apart.
    apart = F.coalesce(F.col("at") - F.lag("at").over(order) > WINDOW, F.lit(True)).cast("int")
    passages = later.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(order)).groupBy("row_key", "passage")
    found = passages.agg(F.min("at").alias("begin"), (F.max("at") + RUN_WORDS).alias("end"), F.min_by("kept", "at").alias("kept")).where(F.col("end") - F.col("begin") >= least)
    lines = stored(found, "passages").join(texts.select("doc_id", "row_key", "lines"), "row_key").select("*", F.posexplode("lines").alias("paragraph", "first"))
    following = F.coalesce(F.get("lines", F.col("paragraph") + 1), F.col("end"))
    begin = F.greatest("begin", "first")
    pieces = lines.select("doc_id", "row_key", "paragraph", (begin - F.col("first")).alias("first_word"), (F.least("end", following) - begin).alias("n_words"),
                          F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_paragraph"))
    # Input rows equal in doc_id and text have equal places, so their passages are the same rows.
    return pieces.where("n_words > 0").distinct()


def without_repeats(documents: DataFrame, **options) -> DataFrame:
    """The documents with their repeated paragraphs and passages cut out of `text`; all rows and columns stay.

    A document left without paragraphs has an empty text. n_chars, where there is
    such a column, follows the new text.
    """
    span = F.struct("paragraph", "first_word", "n_words")
    gone = repeated_paragraphs(documents, **options).groupBy(F.col("row_key").alias("of")).agg(F.collect_set(span).alias("gone"))
    gone = stored(gone, "removals")
    # Only rows that may lose something are shuffled for the join.
    every = with_marks(packed(documents, item=F.xxhash64("doc_id", "text")), gone.select(F.col("of").alias("item")))
    rows = every.where("marked").join(gone, F.col("item") == F.col("of"), "left")
    text, changed = F.col("row.text"), {}
    lines = F.transform(F.split(text, "\n"), lambda line, i: _cut(line, F.filter("gone", lambda g: g["paragraph"] == i)))
    left = F.array_join(F.filter(lines, lambda line: line.isNotNull()), "\n")
    changed["text"] = F.when(F.col("gone").isNull(), text).otherwise(left)
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("gone").isNull(), F.col("row.n_chars")).otherwise(F.length(left).cast(kind))
    return unpacked(every.where("not marked"), documents.columns).unionByName(unpacked(rows, documents.columns, **changed))


def _cut(line: Column, spans: Column) -> Column:
    """The line without the words of some spans; null if none are left."""
    tokens = F.regexp_extract_all(line, F.lit(r"(?:^[ \t-\r]+)?[^ \t-\r]+[ \t-\r]*"), F.lit(0))
    kept = F.filter(tokens, lambda _, k: ~F.exists(spans, lambda g: (k >= g["first_word"]) & (k < g["first_word"] + g["n_words"])))
    return F.when(F.size(spans) == 0, line).when(F.size(kept) > 0, F.array_join(kept, ""))
