"""Words, word hashes and shingles of whole Arrow columns of text, computed with numpy.

A word is a run of characters other than the ASCII space, tab, newline,
vertical tab, form feed and carriage return. All of these are single bytes in
UTF-8, so words are found on the raw bytes of a column without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Texts are processed in slices of about this many bytes, so that the working
# arrays stay small whatever the batch size; one longer text is its own slice.
SLICE_BYTES = 1 << 20
# Enough for a slice and its separators.
USUAL_POWERS = SLICE_BYTES + (1 << 16)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Capitals read as small letters: ASCII's, and the second bytes of accented, Greek and Cyrillic ones.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[0x80:0x9F] += 32
_BASE = 0x9E3779B97F4A7C15


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


_usual_tables = lru_cache(maxsize=1)(_tables)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the powers 0 to size-1 of an odd base modulo 2^64, and of its inverse.

    A worker keeps only the tables that usual slices need; those for one very long
    text are made anew, so that it doesn't hold their memory for good.
    """
    return _usual_tables(USUAL_POWERS) if size <= USUAL_POWERS else _tables(size)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts: byte positions, hashes, and where each text's words begin."""

    data: np.ndarray    # the texts' bytes, one after the other
    bounds: np.ndarray  # n+1 byte offsets of the texts in data
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    hash: np.ndarray    # uint64 hash of each word
    first: np.ndarray   # n+1 word offsets of the texts

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def run_hashes(data: np.ndarray, counted: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the counted bytes from each position in `begin` up to the next one."""
    power, inverse = powers(len(data))
    value = (data.astype(np.uint64) + np.uint64(1)) * counted * power[:len(data)]
    return mix(np.add.reduceat(value, begin) * inverse[begin]) if len(begin) else np.zeros(0, np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column's bytes and the n+1 offsets of its texts; a null has no bytes."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in row slices of about `size` bytes of text each."""
    _, bounds = text_bytes(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def words(texts: pa.Array) -> Words:
    """The words of each text; nulls and blank texts have none."""
    data, bounds = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, bounds, none, none, none.astype(np.uint64), np.zeros(len(bounds), np.int64))
    solid = ~_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = solid[edges]
    ends[edges - 1] = solid[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, bounds, start, end, run_hashes(data, solid, start), np.searchsorted(start, bounds))


def shingles(w: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of `size` words, and the n+1 offsets of the texts in them.

    A text of fewer words has one shingle of all its words; one without words has none.
    """
    n = len(w.hash)
    at, last = np.arange(n), np.repeat(w.first[1:], w.counts())
    out = np.zeros(n, np.uint64)
    for k in range(size):
        part = np.zeros(n, np.uint64)
        part[:max(0, n - k)] = w.hash[k:]
        part[at + k >= last] = 0
        out = out * np.uint64(0xD6E8FEB86659FD93) + part
    whole = at + size <= last
    whole[w.first[:-1][w.counts() > 0]] = True
    return mix(out[whole]), np.concatenate([[0], np.cumsum(whole)])[w.first]


def min_hashes(grams: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """`count` 32-bit min-hashes of each text's shingles, as an array of texts by hashes.

    Texts without shingles get the largest value throughout.
    """
    out = np.full((len(first) - 1, count), 0xFFFFFFFF, np.uint32)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return out
    short = (grams >> np.uint64(32)).astype(np.uint32)
    draws = np.random.default_rng(20).integers(0, 1 << 32, (2, count), np.uint32)
    for j in range(count):
        out[some, j] = np.minimum.reduceat((short ^ draws[0, j]) * (draws[1, j] | np.uint32(1)), first[some])
    return out


def band_keys(signatures: np.ndarray, depth: int) -> np.ndarray:
    """One 64-bit key for every `depth` successive min-hashes of a signature."""
    n, count = signatures.shape
    parts = signatures.reshape(n, count // depth, depth).astype(np.uint64)
    key = np.broadcast_to(np.arange(1, count // depth + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(depth):
        key = mix(key * np.uint64(_BASE) + parts[:, :, k])
    return key.astype(np.int64)


def list_column(values: np.ndarray) -> pa.Array:
    """A two-dimensional array as an Arrow column of lists."""
    n, width = values.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, pa.array(values.reshape(-1)))
