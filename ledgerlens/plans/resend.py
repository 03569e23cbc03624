"""A fact table in id buckets, of which a re-export rewrites only those it touches."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..operators.merge import latest_resent, with_replaced
from ..operators.transactions import clean_survivors
from ..rules import DEFAULT_RULES, CleaningRules
from ..schemas import FACT_SCHEMA
from ..streaming.parts import BUCKET_BYTES, PartStore, bucket_of, buckets_for

FACT = "transactions_cleaned"


class BucketedFact:
    """Fact rows stored by a hash of their transaction_id, under one new root folder."""

    def __init__(self, spark, root: str):
        self.parts = PartStore(spark, root)

    def _write(self, rows: DataFrame, batch: int, touched: list) -> None:
        placed = rows.withColumn("_bucket", bucket_of(buckets=self.parts.buckets))
        # Gathers each bucket's rows, so that a bucket gets few files; adaptive execution splits large ones.
        self.parts.commit(batch, {FACT: self.parts.stage(FACT, placed.hint("rebalance", "_bucket"), "_bucket", touched)})

    def load(self, fact: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> None:
        """Stores the first version of the fact, in buckets of about `bucket_bytes` of its source files."""
        self.parts.ensure(buckets_for(fact, bucket_bytes))
        self._write(fact, 0, list(range(self.parts.buckets)))

    def apply(self, resend: DataFrame, category_dim: DataFrame, batch: int, rules: CleaningRules = DEFAULT_RULES) -> None:
        """Merges a re-export (see `merge_resend`); `batch` counts the re-exports from 1.

        Buckets without a re-sent id keep their files. Applying a batch again
        starts from the fact as it was before that batch.
        """
        spark, path = self.parts.spark, f"{self.parts.root}/_resent/{batch}-{uuid.uuid4().hex}"
        clean_survivors(latest_resent(resend), category_dim, rules).write.parquet(path)
        cleaned = spark.read.parquet(path)
        touched = [r[0] for r in cleaned.select(bucket_of(buckets=self.parts.buckets)).distinct().collect()]
        if touched:
            self._write(with_replaced(self.parts.read(FACT, FACT_SCHEMA, batch, touched), cleaned), batch, touched)

    def read(self) -> DataFrame:
        return self.parts.read(FACT, FACT_SCHEMA)
