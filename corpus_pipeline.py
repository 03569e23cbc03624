"""Turns raw documents into token ids for training, in stages that each write their result.

Each stage is a function of (spark, documents, folder) and works on what the
stage before it kept. Stages read their other tables (labels, benchmark) from
the folder. `run` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontaminate import without_benchmark
from ledgerlens.llm.jobs import fit_labels, model_bytes
from ledgerlens.llm.ngram_join import one_of_each
from ledgerlens.llm.paragraph_dedup import without_repeats
from ledgerlens.llm.pieces import encode_column
from ledgerlens.llm.quality_classifier import good_documents
from ledgerlens.llm.tables import read, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return good_documents(docs, fit_labels(read(spark, folder, "labels")), F.col("source"), F.col("lang"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts paragraphs that repeat an earlier one out of the texts."""
    return without_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold an item of the benchmark."""
    return without_benchmark(docs, read(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each text's SentencePiece ids: (doc_id, token_ids, n_tokens)."""
    encoded = encode_column(docs.select("doc_id", "text"), model_bytes())
    return encoded.select("doc_id", "token_ids", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each result is written and read again."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
