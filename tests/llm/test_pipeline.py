"""The corpus pipeline on small, odd and empty tables; texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline
from tillroll.llm import folder_queries


def write_tables(spark, folder, docs, labels, benchmark):
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, position int, training_position int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_on_small_odd_tables(spark, scratch_dir):
    """The rude word is invented for the test."""
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    texts = [" ".join(word() for _ in range(40)) for _ in range(120)]
    texts = [t + " grumblefritz, grumblefritz" if i % 3 == 0 else t for i, t in enumerate(texts)]
    item = " ".join(word() for _ in range(20))
    texts += [None, "", " ", texts[1], texts[1] + " more", f"see {item} there"]
    rows = [(i, t, None, draw.choice(["a", "b", None]), 1, i, None) for i, t in enumerate(texts)]
    write_tables(spark, scratch_dir, rows, [(i, int(i % 3 == 0)) for i in range(120)], [(1, item), (2, None), (None, "x")])
    found = {r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert found <= {i for i in range(len(rows)) if i % 3 or i >= 120}
    assert not {123, 124, 125} & found and 1 in found


def test_pipeline_without_rows(spark, scratch_dir):
    write_tables(spark, scratch_dir, [], [], [])
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0


@pytest.mark.parametrize("query", [folder_queries.score_toxicity, folder_queries.detect_languages, folder_queries.find_benchmark_overlaps, folder_queries.extract_main_text])
def test_queries_on_rows_with_nulls(spark, query):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert query(spark, folder).count() >= 0
