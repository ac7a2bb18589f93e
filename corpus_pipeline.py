"""From raw documents to a training set: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes (spark, docs, folder), works on all that the stage before has kept, and returns a
DataFrame; all but the last return rows of documents. `run` writes each result as Parquet to the
shared checkpoint folder and reads it again for the next stage, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontamination, near_duplicates, source_mix, token_files, toxicity
from tillroll.llm.folder_queries import END_ID
from tillroll.llm.tables import stored
from tillroll.plans.storage import scratch_path

#: The column that carries each document's place in training from the mix to the token files.
POSITION = "training_position"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted to the labelled ones does not call toxic."""
    model = toxicity.fit_on_tables(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, which share at least 80 % of their shingles."""
    return near_duplicates.without_near_duplicates(docs, link_percent=80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, with the position of each in training."""
    return source_mix.mixed_documents(docs.drop(POSITION), position=POSITION)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents in training order, and what they hold: doc_id, start, n_tokens, ids_crc32."""
    target = scratch_path(spark, "training-set")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, target, tokenizer, END_ID, order=(POSITION, "doc_id"))
    return token_files.token_digests(spark, target)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
