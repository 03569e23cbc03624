"""Documents whose sets of word n-grams are similar, found by fixed bands of min-hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .near import key_mapper, verified_links
from .tables import packed, stored, unpacked
from .words import SHINGLE_WORDS

THRESHOLD = 0.8
TREES = 24
LONGEST_PREFIX = 12
TARGET_RECALL = 0.9999


def prefix_length(threshold: float, trees: int = TREES, longest: int = LONGEST_PREFIX, recall: float = TARGET_RECALL) -> int:
    """How many min-hashes each of the `trees` bands has; candidates share all of them in one band.

    Long bands give few candidates. This is the longest length, up to `longest`, at
    which two texts exactly as similar as the threshold meet in at least one band
    with the target probability; more similar texts meet more often. The length
    follows from the threshold alone and is the same for all texts.
    """
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD, trees: int = TREES, recall: float = TARGET_RECALL, size: int = SHINGLE_WORDS) -> DataFrame:
    """Joins documents (doc_id, text) with a Jaccard similarity of at least `threshold`.

    Each text's distinct runs of five words are summarised by `trees` bands of
    min-hashes. Texts with an equal band are candidates (see `prefix_length`); every candidate pair is then compared exactly.

    Returns (doc_id, text_key, component, class_id, n_links), one row per input row.
    component identifies the group of documents connected by links, class_id is
    the smallest doc_id in it (groups can share one, or have only null ids), and
    n_links the number of other rows with an equal text or a similar one.
    Texts of fewer than five words are compared as a whole. Null or blank texts
    have no links, no component and their own doc_id as class. Repeated rows count as copies of
    each other. Other columns are ignored.
    """
    rows = documents.select("doc_id", F.xxhash64("text").alias("item"), "text")
    schema = T.StructType([*rows.schema.fields[:2], T.StructField("keys", T.ArrayType(T.LongType()))])
    keyed = stored(rows.mapInArrow(key_mapper(trees, prefix_length(threshold, trees, recall=recall), size), schema), "bands")
    classes = stored(keyed.where("keys is not null").groupBy("item").agg(F.min("doc_id").alias("owner"), F.count("*").alias("copies")), "classes")
    heads = keyed.join(classes.select("item", "owner"), "item").where(F.col("doc_id").eqNullSafe(F.col("owner"))).select("item", "keys")
    links = stored(verified_links(heads, classes, rows.withColumnRenamed("doc_id", "owner"), threshold, size), "links")
    group = connected_components(links.select(F.col("item").alias("a"), F.col("head").alias("b")))
    member = (classes.join(links.groupBy(F.col("item").alias("i")).agg(F.sum("links").alias("links")), F.col("item") == F.col("i"), "left")
              .join(group, F.col("item") == F.col("node"), "left")
              .select("item", "owner", F.coalesce("component", "item").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    member = stored(member, "members")
    first = stored(member.groupBy("component").agg(F.min("owner").alias("class_id")), "class-ids")
    named = stored(member.join(first, "component").select("item", "component", "class_id", "n_links"), "named")
    return (keyed.select("doc_id", F.when(F.col("keys").isNotNull(), F.col("item")).alias("text_key")).join(named, F.col("text_key") == F.col("item"), "left")
            .select("doc_id", "text_key", "component", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def one_of_each(documents: DataFrame, **options) -> DataFrame:
    """Keeps, of each group of near-duplicate documents, one row with the smallest doc_id.

    All columns stay. Rows with null or blank text stay, each of them.
    """
    found = near_duplicates(documents, **options).where("text_key is not null")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    # One key for the join and the choice below, so that documents move once.
    chosen = stored(found.groupBy("component").agg(smallest).select(F.xxhash64("first.text_key", "first.doc_id").alias("of")), "chosen")
    rows = packed(documents, key=F.xxhash64(F.xxhash64("text"), "doc_id"), filled=F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)))
    kept = rows.join(chosen, F.col("key") == F.col("of"), "left_semi")
    # Rows equal in id and text are still there together: keep one of them.
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    kept = kept.withColumn("nth", nth).where("nth = 1").drop("nth")
    return unpacked(kept.unionByName(rows.where("not filled")), documents.columns)
