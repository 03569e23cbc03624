"""Encodes whole text columns with a SentencePiece model, and decodes them again.

A batch's distinct word pieces of equal length advance together through one
table of their prefixes, as in Viterbi's algorithm: for each end position, the
hashes of all substrings that end there are looked up among the sorted hashes
of the vocabulary, and the best last piece is stored with a pointer back.

In a unigram model the best last piece has the largest total score. In a BPE
model exactly one last piece can stand there: the one that no merge across its
left edge would have broken up (see `Vocabulary.joinable`). The result equals
that of merging pairs one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from .words import mix, powers, slices

SPACE = "▁"
SLICE_BYTES = 1 << 20
# Piece ids that are decoded at a time.
DECODED_IDS = 1 << 17


class Lookup:
    """Finds values by 64-bit key: a sorted key table, and where the keys of each slot of leading bits begin."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        # With some sixteen slots a key, most absent keys meet an empty slot.
        bits = int(len(keys)).bit_length() + 4
        self.shift = np.uint64(64 - bits)
        self.start = np.searchsorted(self.keys >> self.shift, np.arange((1 << bits) + 1, dtype=np.uint64)).astype(np.int32)
        self.filled = np.diff(self.start) > 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        out = np.full(keys.shape, -1, np.int64)
        flat, keys = out.reshape(-1), keys.reshape(-1)
        slot = (keys >> self.shift).astype(np.int64)
        rest = np.flatnonzero(self.filled[slot])
        keys, slot = keys[rest], slot[rest]
        at, end = self.start[slot], self.start[slot + 1]
        while len(rest):
            hit = self.keys[at] == keys
            flat[rest[hit]] = self.values[at[hit]]
            at = at + 1
            more = ~hit & (at < end)
            rest, keys, at, end = rest[more], keys[more], at[more], end[more]
        return out


class Vocabulary:
    """The pieces of a SentencePiece model file, with what segmenting needs of them."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if spec.normalizer_spec.name != "identity" or not spec.normalizer_spec.add_dummy_prefix or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models without text normalisation are supported")
        kind = type(spec.pieces[0])
        self.pieces = [p.piece for p in spec.pieces]
        self.unigram = spec.trainer_spec.model_type == 1
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kind.UNKNOWN)
        self.silent = [i for i, p in enumerate(spec.pieces) if p.type == kind.CONTROL]
        ids = [i for i, p in enumerate(spec.pieces) if p.type in (kind.NORMAL, kind.USER_DEFINED)]
        self.ids = {self.pieces[i]: i for i in ids}
        self._spelling(spec)
        # One more entry stands for any character outside the vocabulary.
        self.score = np.array([p.score for p in spec.pieces] + [min(p.score for p in spec.pieces) - 10], np.float64)
        codes = [np.frombuffer(self.pieces[i].encode("utf-32-le"), np.uint32).astype(np.uint64) for i in ids]
        self.longest = max(map(len, codes))
        power = powers(self.longest)[0]
        self.lookup = Lookup(mix(np.array([(c * power[:len(c)]).sum() for c in codes], np.uint64)), np.array(ids))
        letters = np.unique(np.concatenate(codes))
        self.letter = np.zeros(0x110000, np.int16 if len(letters) < 32_000 else np.int32)
        self.letter[letters] = np.arange(1, len(letters) + 1)
        self.joined = np.zeros((len(letters) + 1,) * 2, bool)
        for c in codes:
            self.joined[self.letter[c[:-1]], self.letter[c[1:]]] = True
        if not self.unigram:
            self._merges()

    def _spelling(self, spec: sentencepiece_model_pb2.ModelProto) -> None:
        """The bytes that each piece stands for, one after the other."""
        kind = type(spec.pieces[0])
        texts = [p.piece.replace(SPACE, " ").encode() if p.type in (kind.NORMAL, kind.USER_DEFINED) else b"" for p in spec.pieces]
        for byte, i in self.bytes.items():
            texts[i] = bytes([byte])
        texts[self.unknown] = (spec.trainer_spec.unk_surface or " \u2047 ").encode()
        self.spelling = np.frombuffer(b"".join(texts), np.uint8)
        self.spelled_from = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])

    def decode(self, lists: pa.Array) -> pa.Array:
        """The text of each list of piece ids."""
        flat, rows = lists.flatten().to_numpy(zero_copy_only=False), pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)
        data, ends = _spread(self.spelling, self.spelled_from, flat)
        bounds = ends[np.concatenate([[0], np.cumsum(rows, dtype=np.int64)])]
        texts = [data[a + 1 if a < b and data[a] == 32 else a:b].tobytes().decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
        return pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), pa.array(texts, pa.string()))

    def _merges(self) -> None:
        """How merging pairs, best score first and then leftmost, builds each piece."""
        n = len(self.pieces)
        self.left, self.right = np.full(n + 1, -1), np.full(n + 1, -1)
        _, rank = np.unique(-self.score[:n], return_inverse=True)
        self.rank = np.append(2 * rank + 2, 0)
        pairs = {}
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.rank[i] = 0
            for cut in range(1, len(piece)):
                a, b = self.ids.get(piece[:cut]), self.ids.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a, b] = i
        for piece, i in self.ids.items():
            parts = [self.ids.get(c, n) for c in piece]
            while len(parts) > 1:
                options = [(self.rank[pairs[p]], k) for k, p in enumerate(zip(parts, parts[1:])) if p in pairs]
                if not options:
                    break
                k = min(options)[1]
                last, parts[k:k + 2] = (parts[k], parts[k + 1]), [pairs[parts[k], parts[k + 1]]]
            if len(piece) > 1 and parts == [i]:
                self.left[i], self.right[i] = last
        self.built = (self.rank == 0) | (self.left >= 0)
        keys = np.array([a * (n + 1) + b for a, b in pairs] or [0], np.uint64)
        self.pairs = Lookup(mix(keys), np.array([*pairs.values()] or [-1]))

    def joinable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves these neighbours side by side.

        Undoes the merges of both pieces from the latest on. If the parts that
        then touch could have been merged before the next step that was undone,
        merging would have crossed the edge.
        """
        out, active = np.ones(len(left), bool), np.arange(len(left))
        limit = np.full(len(left), np.iinfo(np.int64).max)
        while len(active):
            crossing = self.pairs.find(mix((left * (len(self.pieces) + 1) + right).astype(np.uint64)))
            crossed = (crossing >= 0) & (self.rank[crossing] < limit)
            out[active[crossed]] = False
            a, b = self.rank[left], self.rank[right]
            go = ~crossed & ((a > 0) | (b > 0))
            active, left, right, a, b = active[go], left[go], right[go], a[go], b[go]
            first = a > b
            # Of equally good merges the leftmost is made first.
            limit = np.where(first, a, b + 1)
            left, right = np.where(first, self.right[left], left), np.where(first, right, self.left[right])
        return out

    def segment(self, codes: np.ndarray) -> list[np.ndarray]:
        """The piece ids of words of equal length, given as an array of words by code points."""
        n, size = codes.shape
        outside, start = len(self.pieces), -1
        sums = np.zeros((n, size + 1), np.uint64)
        np.cumsum(codes.astype(np.uint64) * powers(size + 1)[0][:size], axis=1, out=sums[:, 1:])
        inverse = powers(size + 1)[1]
        last, back = np.full((n, size + 1), start), np.zeros((n, size + 1), np.int32)
        total = np.zeros((n, size + 1))
        for end in range(1, size + 1):
            begin = np.arange(max(0, end - self.longest), end)
            piece = self.lookup.find(mix((sums[:, end:end + 1] - sums[:, begin]) * inverse[begin]))
            piece[piece[:, -1] < 0, -1] = outside
            gain = np.full(piece.shape, -np.inf)
            row, column = np.nonzero(piece >= 0)
            new, before = piece[row, column], last[row, begin[column]]
            if self.unigram:
                gain[row, column] = total[row, begin[column]] + self.score[new]
            else:
                fits = self.built[new]
                inner = np.flatnonzero(fits & (begin[column] > 0))
                fits[inner] = self.joinable(before[inner], new[inner])
                gain[row[fits], column[fits]] = 0
            best = gain.argmax(axis=1)
            every = np.arange(n)
            last[:, end], back[:, end], total[:, end] = piece[every, best], begin[best], gain[every, best]
        out, at, every = np.full((n, size), -1), np.full(n, size), np.arange(n)
        for k in range(size - 1, -1, -1):
            some = at > 0
            if not some.any():
                break
            out[some, k] = last[every[some], at[some]]
            at[some] = back[every[some], at[some]]
        return out

    def spelled(self, character: str) -> list[int]:
        """The byte pieces of a character outside the vocabulary."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]


def _spread(values: np.ndarray, first: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs `pick` of a ragged array, one after the other, and their n+1 offsets."""
    sizes = first[pick + 1] - first[pick]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.arange(bounds[-1]) + np.repeat(first[pick] - bounds[:-1], sizes)], bounds


class Encoder:
    """Encodes texts, segmenting each distinct word once until KNOWN_WORDS are held."""

    KNOWN_WORDS = 1 << 18

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.keys, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.first = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _places(self, keys: np.ndarray, codes: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Where the pieces of each distinct word are held; new words are segmented first."""
        if len(self.keys) > self.KNOWN_WORDS:
            self._forget()
        near = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        new = np.flatnonzero(self.keys[near] != keys) if len(self.keys) else np.arange(len(keys))
        ids, owner = [], []
        for length in np.unique(size[new]):
            some = new[size[new] == length]
            texts = codes[begin[some][:, None] + np.arange(length)]
            found = self.vocabulary.segment(texts)
            found, texts = self._spelled(found, texts)
            row, column = np.nonzero(found >= 0)
            ids.append(found[row, column])
            owner.append(some[row])
        if ids:
            ids, owner = np.concatenate(ids), np.concatenate(owner)
            order = np.argsort(owner, kind="stable")
            ends = np.searchsorted(owner[order], new, "right")
            self.place = np.append(self.place, len(self.keys) + np.arange(len(new)))
            self.first = np.append(self.first, self.first[-1] + ends)
            self.ids = np.append(self.ids, ids[order].astype(np.int32))
            self.keys = np.append(self.keys, keys[new])
            order = np.argsort(self.keys)
            self.keys, self.place = self.keys[order], self.place[order]
        return self.place[np.searchsorted(self.keys, keys)]

    def _spelled(self, found: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary, which are words of their own, as byte pieces or the unknown piece."""
        outside = np.flatnonzero((found == len(self.vocabulary.pieces)).any(axis=1))
        if not len(outside):
            return found, texts
        wide = np.full((len(found), max(4, found.shape[1])), -1)
        wide[:, :found.shape[1]] = found
        for i in outside:
            spelled = self.vocabulary.spelled(chr(texts[i, 0]))
            wide[i, :len(spelled)] = spelled
        return wide, texts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all texts, one after the other, and the n+1 offsets of the texts."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in marked], dtype=np.int64)])
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        # No piece holds two characters that are not neighbours in some piece: words end there.
        letter = self.vocabulary.letter[codes]
        begins = np.concatenate([[True], ~self.vocabulary.joined[letter[:-1], letter[1:]]])
        begins[bounds[:-1][bounds[:-1] < len(codes)]] = True
        begin = np.flatnonzero(begins)
        size = np.diff(np.append(begin, len(codes)))
        power, inverse = powers(len(codes))
        key = mix(np.add.reduceat(codes * power[:len(codes)], begin) * inverse[begin])
        distinct, at, word = np.unique(key, return_index=True, return_inverse=True)
        places = self._places(distinct, codes, begin[at], size[at])
        flat, ends = _spread(self.ids, self.first, places[word])
        return flat, ends[np.searchsorted(begin, bounds)]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(Vocabulary(model))


def _few_ids(lists: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges (first, number) of a column of id lists, each of about DECODED_IDS ids."""
    ends, at = lists.offsets.to_numpy(), 0
    while at < len(lists):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + DECODED_IDS, "right")) - 1)
        yield at, to - at
        at = to


def encode_column(documents: DataFrame, model: bytes, to: str = "token_ids", restored: str | None = None) -> DataFrame:
    """Adds the piece ids of a column `text` as `to` (array<int>), in place of a column of that name.

    `restored` may name one more column, which says whether decoding the ids gives the
    text back. It is found in the same step, so no second encoder is built.

    `model` is the content of a SentencePiece model file without text
    normalisation; its spaces-to-marks rule and leading mark are applied. The
    result equals the sentencepiece library's. A null text has null ids, an empty
    one none. Characters outside the vocabulary become byte pieces, or the unknown
    piece where the model has no byte pieces. Other columns and all rows stay.
    """
    documents = documents.drop(to, *([restored] if restored else []))
    schema = T.StructType([*documents.schema.fields, T.StructField(to, T.ArrayType(T.IntegerType())), *([T.StructField(restored, T.BooleanType())] if restored else [])])
    column = documents.columns.index("text")

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for part in slices(batch, SLICE_BYTES):
                texts = part.column(column)
                ids, first = encoder.encode([t or "" for t in texts.to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids), mask=texts.is_null())
                added = [lists]
                if restored:
                    same = [pc.equal(encoder.vocabulary.decode(lists.slice(at, n)), texts.slice(at, n).cast(pa.string())) for at, n in _few_ids(lists)]
                    added.append(pa.concat_arrays(same).fill_null(True))
                yield pa.RecordBatch.from_arrays([*part.columns, *added], schema.names)
    return documents.mapInArrow(mapper, schema)


def decode_column(encoded: DataFrame, model: bytes, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Adds the text that a column of piece ids stands for.

    Marks become spaces and the first one is dropped; control pieces are silent;
    bytes that are not valid UTF-8 become replacement characters. Null ids give a
    null text. A text that itself holds the mark character comes back with a space
    in its place; every other text comes back exactly.
    """
    schema = T.StructType([*encoded.schema.fields, T.StructField(to, T.StringType())])
    column = encoded.columns.index(ids)

    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _encoder(model).vocabulary
        for batch in batches:
            for at, n in _few_ids(batch.column(column)):
                part = batch.slice(at, n)
                yield pa.RecordBatch.from_arrays([*part.columns, vocabulary.decode(part.column(column))], [*part.schema.names, to])
    return encoded.mapInArrow(mapper, schema)
