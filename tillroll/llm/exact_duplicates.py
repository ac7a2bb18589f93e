"""Exact duplicates of whole texts, without shuffling texts that occur once.

Partitions exchange compressed fingerprints to learn which of their texts may have
a copy elsewhere (see hash_exchange). Only these suspects are shuffled, and
grouped by their whole text, so a fingerprint that matches by chance joins nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hash_exchange import exchange


def _fingerprints(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when all their bytes are; null counts as empty. Of equal texts the
    row with the largest doc_id (keep_id) is kept, and group_size counts the rows. Rows that
    repeat both doc_id and text are kept or dropped together. A row without doc_id
    counts in its group and is never kept. Other columns of `docs` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = texts.select(F.xxhash64("text").alias("print"))
    answers = exchange(prints, _fingerprints, prints.count())

    @F.pandas_udf("boolean")
    def repeated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = answers.of_this_partition()
        for prints in batches:
            yield pd.Series(known(prints.to_numpy(np.int64).view(np.uint64)))

    suspects = texts.withColumn("print", F.xxhash64("text")).filter(repeated("print"))
    groups = suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.filter("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    found = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep, F.lit(False)).alias("kept"),
        "text_sha256",
    )
