"""Exact Jaccard verification of texts that share min-hash keys, without listing all pairs.

Items that share a key get that key's smallest item as a label. Two items that
share any key also share a label, so comparing the items of each label covers
every candidate pair, and most items carry one or two labels whatever the
number of keys. Items of a label are compared in tiles of bounded size; a tile
reports each item's number of partners and its group in the tile, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored
from .words import SHINGLE_WORDS, band_keys, list_column, min_hashes, shingles, slices, words

# Items of one label compared with each other at a time.
TILE_ITEMS = 128
_COLUMNS = 4096
# Bits that mark the items to compare: 16 MB, whatever their number.
MARKS = 1 << 27


def key_mapper(bands: int, depth: int, size: int = SHINGLE_WORDS, at_least: int = 1):
    """An Arrow mapper that replaces a last column `text` by its min-hash keys (`keys`), one for each band of `depth` min-hashes.

    Texts of fewer than `at_least` words, or without words, have null keys.
    """
    def mapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column(part.num_columns - 1))
                grams, first = shingles(found, size)
                keys = list_column(band_keys(min_hashes(grams, first, bands * depth), depth))
                keys = pc.if_else(pa.array(found.counts() >= max(1, at_least)), keys, None)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], keys], [*part.schema.names[:-1], "keys"])
    return mapper


def _incidence(rows: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each row, and how many of them each two rows share."""
    order = np.argsort(values, kind="stable")
    rows, values = rows[order], values[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    rows, values = rows[fresh], values[fresh]
    sizes = np.bincount(rows, minlength=n)
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    run = np.cumsum(begins) - 1
    common = np.bincount(run)[run] > 1
    rows, column = rows[common], np.cumsum(begins[common]) - 1
    shared = np.zeros((n, n), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        lo, hi = np.searchsorted(column, (at, at + _COLUMNS))
        block = np.zeros((n, min(_COLUMNS, column[-1] + 1 - at)), np.float32)
        block[rows[lo:hi], column[lo:hi] - at] = 1
        shared += block @ block.T
    return sizes, shared


def _groups(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row is connected to."""
    lowest = np.arange(len(linked))
    while True:
        best = np.minimum(lowest, np.where(linked, lowest[None, :], len(linked)).min(axis=1))
        if (best == lowest).all():
            return lowest
        lowest = best


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Row blocks that end where a tile ends, with the offsets of their tiles."""
    held: list[pa.RecordBatch] = []

    def block() -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        return rows, np.concatenate([_starts(rows), [rows.num_rows]])

    for batch in batches:
        for part in slices(batch):
            cut = int(_starts(part)[-1])
            if cut:
                held.append(part.slice(0, cut))
                yield block()
                held = []
            held.append(part.slice(cut))
    if held:
        yield block()


def _starts(rows: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([rows.column(k).to_numpy(zero_copy_only=False) for k in range(3)])
    return np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)]))


def _verifier(threshold: float, size: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tiles in _whole_groups(b for b in batches if b.num_rows):
            label, low, high, own, item, copies = (rows.column(k).to_numpy(zero_copy_only=False) for k in range(6))
            labels = rows.column(6)
            other, ends = labels.values.to_numpy(zero_copy_only=False), labels.offsets.to_numpy()
            grams, first = shingles(words(rows.column(7)), size)
            found: list[tuple] = []
            for a, b in zip(tiles[:-1], tiles[1:], strict=True):
                _, at = np.unique(item[a:b], return_index=True)
                at, n = at + a, len(at)
                if n < 2:
                    continue
                counts = first[at + 1] - first[at]
                sizes, shared = _incidence(np.repeat(np.arange(n), counts), np.concatenate([grams[first[i]:first[i + 1]] for i in at]), n)
                linked = shared * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-6 * threshold
                np.fill_diagonal(linked, False)
                if low[a] != high[a]:
                    linked &= own[at][:, None] != own[at][None, :]
                if not linked.any():
                    continue
                # A pair that also meets under a smaller label is counted there.
                earlier = [other[ends[i]:ends[i + 1]] for i in at]
                earlier = [x[x < label[a]] for x in earlier]
                if any(map(len, earlier)):
                    linked &= _incidence(np.repeat(np.arange(n), [len(x) for x in earlier]), np.concatenate(earlier), n)[1] == 0
                some = linked.any(axis=1)
                found.append((item[at][some], item[at][_groups(linked)][some], (linked @ copies[at])[some]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found, strict=True)], ["item", "head", "links"])
    return verify


def with_marks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The texts with a boolean `marked`: whether their `item` (a hash) may be among `items`, found without a shuffle of the texts.

    Items are marked in a bitmap of fixed size, which every task gets. Items with the
    same bit pass too, so this only spares work; a join has to follow.
    """
    slot = F.pmod(F.col("item"), F.lit(MARKS))
    marks = items.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = texts.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("block"), "left")
    return found.select(*texts.columns, F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False)).alias("marked"))


def marked(texts: DataFrame, items: DataFrame) -> DataFrame:
    """The texts whose `item` may be among `items`."""
    return with_marks(texts, items).where("marked").drop("marked")


def verified_links(keys: DataFrame, classes: DataFrame, texts: DataFrame, threshold: float, size: int = SHINGLE_WORDS) -> DataFrame:
    """Links between items whose shingle sets have a Jaccard similarity of at least `threshold`.

    keys: (item long, keys array<long>); items that share a key are candidates.
    classes: (item, owner, copies), one row per item; texts: (item, owner, text),
    where the row with the class's owner gives the item's text.

    Returns (item, head, links), several rows per item: `links` sums to the
    copies of all other items linked to it, and item-head edges connect exactly
    the items that links connect. Items without links are absent.
    """
    rows = keys.select("item", F.explode("keys").alias("key"))
    shared = rows.groupBy("key").agg(F.min("item").alias("label"), F.max("item").alias("last")).where("label < last").drop("last")
    member = stored(rows.join(stored(shared, "shared-keys"), "key").groupBy("item").agg(F.collect_set("label").alias("labels")), "labels")
    each = member.select("item", "labels", F.explode("labels").alias("label"))
    sizes = stored(each.groupBy("label").agg(F.ceil(F.count("*") / F.lit(TILE_ITEMS)).cast("int").alias("tiles")), "tiles")
    placed = (each.join(sizes, "label").join(classes, "item")
              .withColumn("own", F.pmod(F.xxhash64("item"), "tiles").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("item", "owner", "copies", "labels", "label", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    source = marked(texts, member).select(F.col("item").alias("of"), F.col("owner").alias("by"), "text")
    tiles = (placed.join(source, (F.col("item") == F.col("of")) & F.col("owner").eqNullSafe(F.col("by")))
             .select("label", "low", "high", "own", "item", "copies", "labels", "text")
             .repartition("label", "low", "high").sortWithinPartitions("label", "low", "high"))
    return tiles.mapInArrow(_verifier(threshold, size), "item long, head long, links long")
