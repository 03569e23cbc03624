"""Plain measures of whole texts that quality rules and classifiers use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .words import SHINGLE_WORDS, Words, mix, run_hashes, slices, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters"]

_SYMBOL, _UPPER, _LETTER, _CHARACTER = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[65:91] = True
_LETTER[65:91] = _LETTER[97:123] = True
_CHARACTER[:0x80] = _CHARACTER[0xC0:] = True  # the first byte of each code point


def _per_text(w: Words, marks: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return np.diff(total[w.bounds])


def _later(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries repeat an earlier one of their group, and which have an equal one at all."""
    key = mix(values + groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, equal = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    equal[order[1:]] |= same
    equal[order[:-1]] |= same
    return later, equal


def measure(w: Words) -> np.ndarray:
    """The MEASURES of each text, as an array of texts by measures.

    n_words: words; word_chars: their code points; n_symbols: characters of
    #*$%&|<>; n_dup_lines: lines with a word that equal an earlier line of the
    text; n_repeat_words: words inside five-word runs that occur at least twice in
    the text, the first run included; n_lines: lines with a word; n_upper and
    n_letters: ASCII capitals and letters. All are 0 for null and empty texts.
    """
    n, counts = len(w.bounds) - 1, w.counts()
    text = np.repeat(np.arange(n), counts)
    out = np.zeros((n, len(MEASURES)), np.int64)
    if not len(w.hash):
        out[:, 2] = _per_text(w, _SYMBOL[w.data])
        return out
    characters = np.concatenate([[0], np.cumsum(_CHARACTER[w.data], dtype=np.int64)])
    out[:, 0] = counts
    out[:, 1] = np.bincount(text, characters[w.end] - characters[w.start], n)
    out[:, 2], out[:, 6], out[:, 7] = (_per_text(w, m[w.data]) for m in (_SYMBOL, _UPPER, _LETTER))

    # Lines are compared with their white space: two lines are equal byte by byte.
    breaks = np.flatnonzero(w.data == 10)
    begin = np.unique(np.concatenate([breaks + 1, w.bounds[:-1]]))
    begin = begin[begin < len(w.data)]
    filled = np.searchsorted(w.start, np.append(begin[1:], len(w.data))) > np.searchsorted(w.start, begin)
    hashes = run_hashes(w.data, w.data != 10, begin)
    owner = np.searchsorted(w.bounds, begin, "right") - 1
    later, _ = _later(owner[filled], hashes[filled])
    out[:, 3] = np.bincount(owner[filled], later, n)
    out[:, 5] = np.bincount(owner[filled], minlength=n)

    size = SHINGLE_WORDS
    if len(w.hash) >= size:
        run = np.zeros(len(w.hash) - size + 1, np.uint64)
        for k in range(size):
            run = run * np.uint64(0xD6E8FEB86659FD93) + w.hash[k:len(w.hash) - size + 1 + k]
        inside = np.flatnonzero(text[size - 1:] == text[:len(text) - size + 1])
        _, equal = _later(text[inside], run[inside])
        cover = np.zeros(len(w.hash) + 1, np.int64)
        np.add.at(cover, inside[equal], 1)
        np.add.at(cover, inside[equal] + size, -1)
        out[:, 4] = np.bincount(text, np.cumsum(cover[:-1]) > 0, n)
    return out


def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """An Arrow mapper that replaces a last column `text` by its MEASURES."""
    for batch in batches:
        for part in slices(batch):
            columns = [pa.array(x) for x in measure(words(part.column(part.num_columns - 1))).T]
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], [*part.schema.names[:-1], *MEASURES])


MEASURE_SCHEMA = ", ".join(f"{m} long" for m in MEASURES)
