"""The operators applied to whole tables of a folder: documents, pages, benchmark, labels, conversations.

Each job is a function of (spark, folder) and reads `<folder>/<table>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import run_folder

from . import warc
from .chat import format_conversations
from .decontaminate import contaminated
from .language_id import identify_languages, train
from .licenses import scan_licenses
from .main_text import extract_main_text
from .ngram_join import near_duplicates
from .paragraph_dedup import repeated_paragraphs
from .pieces import encode_column
from .quality_classifier import judge_quality
from .quality_rules import quality_rules
from .tables import read
from .whitening import finite, quantised, whiten

MODEL_FILE = "piece_bpe_32k.model"


def fit_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, good): good documents have quality and are not toxic; rows without a quality say nothing."""
    return labels.where("quality is not null").select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def model_bytes(folder: str | None = None) -> bytes:
    """The SentencePiece model file in a folder of tokenizers, by default that in TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the place and similarity of each."""
    return contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and whether the rules keep it."""
    return quality_rules(read(spark, folder, "documents"), read(spark, folder, "labels"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a source is a host, and its languages are its sections."""
    return judge_quality(read(spark, folder, "documents"), fit_labels(read(spark, folder, "labels")), F.col("source"), F.col("lang")).drop("text_key")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back."""
    encoded = encode_column(read(spark, folder, "documents").select("doc_id", "text"), model_bytes(), restored="restored")
    return encoded.select("doc_id", "token_ids", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "restored")


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(read(spark, folder, "documents")).drop("text_key", "component")


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs that repeat one of an earlier document, and where that one is."""
    return repeated_paragraphs(read(spark, folder, "documents")).drop("row_key")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and lists the records read back from them."""
    files = warc.write_archives(read(spark, folder, "pages"), run_folder(spark, "warc"))
    found = warc.read_archives(spark, files)
    return found.select(warc.page_id("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
                        "record_type", warc.page_id("refers_to").alias("refers_to"))


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return format_conversations(read(spark, folder, "conversations"))


def identify_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language. A third of the documents is held out from learning."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    part = F.crc32(F.col("doc_id").cast("string")) % 3
    network = train(documents.where(part != 1))
    rows = documents.select("doc_id", F.coalesce(part == 1, F.lit(False)).alias("held_out"), "text")
    return identify_languages(rows, network).drop("text")


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licences; sources and their languages are directories.

    Documents have no file names, so they inherit what others of their source and language state for the whole site.
    """
    path = F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string"))
    # Documents without a source share no site.
    placed = F.when(F.col("source").isNotNull(), path).alias("path")
    found = scan_licenses(read(spark, folder, "documents").select(F.struct("doc_id", path.alias("path")).alias("file_id"), placed, "text"))
    return found.select("file_id.doc_id", "file_id.path", "licenses", "similarity", "inherited_from")


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened components, one row for each."""
    vectors = read(spark, folder, "embeddings").where(finite("embedding")).select("vec_id", quantised("embedding").alias("vector"))
    whitened = whiten(vectors).select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value"))
    return whitened.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return extract_main_text(read(spark, folder, "pages"))
