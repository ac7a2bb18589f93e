"""The corpus operators over the tables of a folder: each takes (spark, folder) and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, html_text, language_id, near_duplicates, repeated_passages, similarity_join, source_mix, token_counts, token_files, toxicity
from tillroll.llm import exact_duplicates as exact
from tillroll.plans.storage import scratch_path

END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_and_read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token files and return what these hold: doc_id, start, n_tokens, ids_crc32."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), target, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_files.token_digests(spark, target)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and the one of each group that stays."""
    return exact.exact_duplicates(_table(spark, folder, "documents"))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page, without everything around it."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def _held_out(folds: int, fold: int):
    """Whether a document is kept out of training, by a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw a third of the labels."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_on_tables(docs, _table(spark, folder, "labels").filter(~_held_out(3, 1)))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def find_benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark in documents: one row per document and item."""
    return decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses to earlier text, and a digest of those it keeps."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never saw a quarter of them."""
    docs = _table(spark, folder, "documents")
    found = language_id.detect_languages(docs, language_id.fit_on_table(docs.filter(~_held_out(4, 2))))
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 1024 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by weight takes of each document, in training order."""
    return source_mix.mix_sources(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document among texts that share 90 % of their three-word shingles."""
    return similarity_join.similar_texts(_table(spark, folder, "documents"))
