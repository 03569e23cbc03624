"""Names the language of whole texts with a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored
from .words import FOLDED, slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
CODE = 8
# The network learns from at most so many documents of each language, and from
# so many windows of each, spread over its whole text.
TRAINING_DOCUMENTS = 1500
TRAINING_WINDOWS = 3
# Few windows are gone through more often, until so many steps are made.
LEAST_STEPS = 800
UNKNOWN = "und"


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in rows of WINDOW bytes, the last of each filled up with spaces, and each row's text."""
    sizes = np.diff(bounds)
    rows = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), rows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(rows) - rows, rows)
    begin = bounds[:-1][text] + nth * WINDOW
    at = begin[:, None] + np.arange(WINDOW)
    inside = at < bounds[1:][text][:, None]
    return np.where(inside, FOLDED[data[np.minimum(at, max(0, len(data) - 1))]], 32).astype(np.uint8), text


class ByteNetwork:
    """Filters of several widths over byte codes, their largest response in a window, then softmax."""

    def __init__(self, names: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.names, wide = names, max(WIDTHS)
        self.code = draw.normal(0, 0.5, (256, CODE)).astype(np.float32)
        self.filters = draw.normal(0, 0.3, (wide * CODE, FILTERS * len(WIDTHS))).astype(np.float32)
        # Narrow filters ignore the last bytes of the widest one's reach.
        self.reach = np.repeat(np.arange(wide)[:, None] < np.array(WIDTHS)[None, :], CODE, axis=0).repeat(FILTERS, axis=1).astype(np.float32)
        self.filters *= self.reach
        self.out = draw.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32)
        self.base = np.zeros(len(names), np.float32)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """(windows, positions, filters)"""
        codes, wide = self.code[rows], max(WIDTHS)
        spans = np.lib.stride_tricks.sliding_window_view(codes.reshape(len(rows), -1), wide * CODE, axis=1)[:, ::CODE]
        return spans.reshape(-1, wide * CODE) @ self.filters

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Log probabilities of the languages for each window."""
        out = np.empty((len(rows), len(self.names)), np.float32)
        for at in range(0, len(rows), 64):
            part = rows[at:at + 64]
            most = self.responses(part).reshape(len(part), -1, self.filters.shape[1]).max(axis=1)
            out[at:at + 64] = np.tanh(most) @ self.out + self.base
        out -= out.max(axis=1, keepdims=True)
        return out - np.log(np.exp(out).sum(axis=1, keepdims=True))

    def fit(self, rows: np.ndarray, language: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 3e-3) -> None:
        draw, wide = np.random.default_rng(11), max(WIDTHS)
        values = [self.code, self.filters, self.out, self.base]
        mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        step = 0
        for _ in range(max(epochs, -(-LEAST_STEPS * batch // len(rows)))):
            order = draw.permutation(len(rows))
            for at in range(0, len(rows), batch):
                x, y = rows[order[at:at + batch]], language[order[at:at + batch]]
                n, width = len(x), self.filters.shape[1]
                response = self.responses(x).reshape(n, -1, width)
                where = response.argmax(axis=1)
                top = np.tanh(np.take_along_axis(response, where[:, None], 1)[:, 0])
                z = top @ self.out + self.base
                p = np.exp(z - z.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                p[np.arange(n), y] -= 1
                p /= n
                # Only the position of each filter's largest response has a slope.
                inner = (p @ self.out.T) * (1 - top * top)
                seen = x[np.arange(n)[:, None, None], where[:, :, None] + np.arange(wide)]
                codes = self.code[seen].reshape(n, width, wide * CODE)
                slopes = [np.zeros_like(self.code), np.einsum("nf,nfk->kf", inner, codes) * self.reach, top.T @ p, p.sum(axis=0)]
                np.add.at(slopes[0], seen, (inner[:, :, None] * self.filters.T[None]).reshape(n, width, wide, CODE))
                step += 1
                for v, m, s, slope in zip(values, mean, square, slopes, strict=True):
                    m += 0.1 * (slope - m)
                    s += 0.01 * (slope * slope - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Some windows of each text (lang, text), evenly spread over it."""
    for batch in batches:
        for part in slices(batch):
            rows, text = cut_windows(*text_bytes(part.column(1)))
            first = np.searchsorted(text, np.arange(part.num_rows + 1))
            picked = np.unique((first[:-1, None] + np.diff(first)[:, None] * (np.arange(TRAINING_WINDOWS) + 0.5)[None, :] / TRAINING_WINDOWS).astype(np.int64))
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text[picked])), pa.array([r.tobytes() for r in rows[picked]], pa.binary())], ["lang", "bytes"])


def train(documents: DataFrame, most: int = TRAINING_DOCUMENTS) -> ByteNetwork | None:
    """Learns from documents (doc_id, text, lang); None if none has both a lang and a letter."""
    clear = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    ids = stored(clear.select(F.col("doc_id").alias("id"), F.col("lang").alias("of")).distinct(), "labelled-ids")
    sizes = ids.groupBy(F.col("of").alias("language")).agg(F.count("*").alias("n"))
    # Of a large language only ids with small hashes are ranked, about twice as many as are chosen.
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    few = ids.join(sizes, F.col("of") == F.col("language")).where(place * F.col("n") < 2 * most + 100)
    nth = F.row_number().over(Window.partitionBy("of").orderBy(F.xxhash64("id"), "id"))
    chosen = stored(few.select("id", "of", nth.alias("nth")).where(F.col("nth") <= most).select("id", "of"), "training-ids")
    some = clear.join(F.broadcast(chosen), (F.col("doc_id") == F.col("id")) & (F.col("lang") == F.col("of")))
    rows = some.select("lang", "text").mapInArrow(_samples, "lang string, bytes binary").toArrow()
    if not rows.num_rows:
        return None
    names, language = np.unique(np.array(rows.column("lang").to_pylist()), return_inverse=True)
    network = ByteNetwork([str(x) for x in names])
    windows = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8).reshape(-1, WINDOW)
    order = np.lexsort((*windows[:, :16].T, language))  # Spark returns the rows in no fixed order
    network.fit(windows[order], language[order])
    return network


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Adds `lang_pred` and `score` (0 to 1) to documents with a column `text`.

    They replace columns of these names; all others and all rows stay.

    Every part of a text counts: its windows' log probabilities are averaged. The
    score is that average's probability. A text that is null or has no letter is
    `und` with a score of 0, as is every text without a trained network.
    """
    documents = documents.drop("lang_pred", "score")
    if network is None:
        return documents.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = documents.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    at = documents.columns.index("text")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n = part.num_rows
                rows, text = cut_windows(*text_bytes(part.column(at)))
                mean = np.zeros((n, len(network.names)))
                np.add.at(mean, text, network.log_odds(rows))
                mean = np.exp(mean / np.maximum(np.bincount(text, minlength=n), 1)[:, None])
                mean /= mean.sum(axis=1, keepdims=True)
                best = mean.argmax(axis=1)
                found = [pa.array([network.names[k] for k in best], pa.string()), pa.array(mean[np.arange(n), best])]
                yield pa.RecordBatch.from_arrays([*part.columns, *found], schema.names)

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.mapInArrow(judged, schema).withColumns({"lang_pred": F.when(letters, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(letters, F.col("score")).otherwise(0.0)})
