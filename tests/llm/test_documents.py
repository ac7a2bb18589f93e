"""Exact duplicates, token files and counts, source mix and decontamination on small tables."""

import hashlib
import itertools
import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from tillroll.llm import decontamination, exact_duplicates, source_mix, token_counts, token_files

TEXTS = ["a b", None, "", "a b", "a b ", "É'll don't <|endoftext|> STOP", "ab" * 30000, " \n\t x  y", "a b", "中文 ́x 12345"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["s", None, "é"][i % 3], i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(3)


def test_exact_duplicates(docs):
    got = {r.doc_id: r for r in exact_duplicates.exact_duplicates(docs).collect()}
    for i, text in enumerate(TEXTS):
        same = [k for k, t in enumerate(TEXTS) if (t or "") == (text or "")]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        assert tuple(got[i]) == (i, max(same), len(same), i == max(same), digest)
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_token_counts_equal_the_library(docs):
    path, library = tokenizer("byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in enumerate(TEXTS)}


def test_token_files_round_trip(spark, docs, scratch_dir):
    path, library = tokenizer("word_bpe_49k.json")
    folder = f"file://{scratch_dir}/tokens"
    token_files.write_token_files(docs, folder, path, 1)
    start = 0
    for row in sorted(token_files.read_token_files(spark, folder).collect()):
        ids = [*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, bytes(row.ids)) == (start, struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)
    assert sorted(r.doc_id for r in token_files.read_token_files(spark, folder, [7, 3, 99]).collect()) == [3, 7]


def test_token_files_keep_a_given_order(spark, scratch_dir):
    rows = [(i % 20, f"text {i % 20}", (i * 37 % 60) / 60) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, position double").repartition(3)
    folder = f"file://{scratch_dir}/tokens"
    token_files.write_token_files(docs, folder, tokenizer("word_bpe_49k.json")[0], 1, order=("position", "doc_id"))
    got = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == [r[0] for r in sorted(rows, key=lambda r: r[2])]


def test_damaged_token_file_is_noticed(spark, docs, scratch_dir):
    folder = f"file://{scratch_dir}/tokens"
    name = token_files.write_token_files(docs, folder, tokenizer("word_bpe_49k.json")[0], 1).first().file
    path = f"{scratch_dir}/tokens/{name}"
    with open(path, "rb") as file:
        content = bytearray(file.read())
    content[10] ^= 255
    with open(path, "wb") as file:
        file.write(content)
    with pytest.raises(Exception, match="checksum|decompress|corrupt|Corrupt"):
        token_files.read_token_files(spark, folder).collect()


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 40), source) for i, source in enumerate(["a"] * 700 + ["b"] * 150 + [None] * 150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mix_sources(docs).collect()
    sizes = {s: sum(i % 40 for i, _, x in rows if x == s) for s in ("a", "b", None)}
    total, source = sum(sizes.values()), {i: s for i, _, s in rows}
    assert total * 2 / 8 < 3 * sizes["b"]
    for name, weight in (("a", 5), ("b", 2), (None, 1)):
        own = [r for r in got if source[r.doc_id] == name]
        assert own[0].target == pytest.approx(total * weight / 8)
        assert sum(r.taken for r in own) == round(own[0].target)
        assert all(r.size == r.doc_id % 40 and r.taken <= 3 * r.size for r in own)
    placed = [r.position for r in got if r.position is not None]
    assert placed == sorted(placed) and 0 <= placed[0] and placed[-1] <= 1
    assert source_mix.mix_sources(docs.limit(0)).count() == 0
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_repeats_of_a_source_are_spread_over_training(spark):
    rows = [(i, "w " * 10, "a" if i < 20 else "b") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = source_mix.mixed_documents(docs, weights=(1, 1), tilts=(0.0, 0.0), position="at").collect()
    small = [r for r in got if r.source == "a"]
    assert [r.at for r in got] == sorted(r.at for r in got)
    assert [r.at for r in small] == pytest.approx([i / 60 for i in range(60)])
    assert [r.doc_id for r in small[:20]] == [r.doc_id for r in small[20:40]] == [r.doc_id for r in small[40:]]


def test_targets_stop_at_the_limit(spark):
    rows = [(0, "w " * 10, "a"), (1, "w " * 500, "b"), (2, "w " * 490, "c")]
    got = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: round(r.target, 6) for r in got.collect()} == {0: 30, 1: round(970 * 2 / 3, 6), 2: round(970 / 3, 6)}


def test_benchmark_passages_with_replaced_words(spark):
    item = [f"word{i}" for i in range(30)]
    changed = [("other" if i in (7, 19) else w.upper() + ",") for i, w in enumerate(item)]
    texts = [" ".join(["x", *item, "y"]), "\n".join(changed), " ".join(item[:9]), None, "", " ".join(["short", "item", "of", "five", "words"]), "short item of five other words"]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "Short item of five words."), (3, None), (4, "x y")], "item_id long, text string")
    got = sorted(map(tuple, decontamination.benchmark_overlaps(docs, benchmark).collect()))
    assert got == [(0, 1, 1, 30, 30), (1, 1, 0, 30, 28), (5, 2, 0, 5, 5), (6, 2, 0, 5, 4)]
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect() if r.doc_id is not None) == [2, 3, 4]


def test_benchmark_items_with_any_word_replaced(spark):
    item = [f"word{i}" for i in range(15)]
    long_item = [f"term{i}" for i in range(40)]
    texts = [" ".join(["before", *item[:i], "other", *item[i + 1 :], "after"]) for i in range(15)]
    texts.append(" ".join("other" if i % 5 == 4 else w for i, w in enumerate(long_item)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(long_item))], "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert sorted(got) == list(range(16))
    assert all(r.words >= 13 and 5 * r.equal_words >= 4 * r.words for r in got.values())
    assert (got[15].words, got[15].equal_words) == (40, 32)


def agreeing(item, text):
    """Whether 13 words in a row, or the whole item, agree with the text in at least 80 % at any alignment."""
    least = min(13, len(item))
    for shift in range(-len(item), len(text)):
        same = [text[i + shift] == word if 0 <= i + shift < len(text) else None for i, word in enumerate(item)]
        for a in range(len(item)):
            for b in range(a + least, len(item) + 1):
                if None not in same[a:b] and 5 * sum(same[a:b]) >= 4 * (b - a):
                    return True
    return False


def test_overlaps_equal_those_of_every_alignment(spark):
    """Every way to replace one to three words of short items, and random changes in longer ones."""
    draw = random.Random(3)
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in (4, 5, 7, 9, 10, 12, 13, 14, 22)}
    texts = []
    for n, item in items.items():
        ways = [x for k in (0, 1, 2, 3) for x in itertools.combinations(range(n), k)]
        ways = ways if n <= 13 else draw.sample(ways, 60) + [tuple(draw.sample(range(n), 4)) for _ in range(60)]
        for way in ways:
            words = ["other" if i in way else word for i, word in enumerate(item)]
            texts.append((n, ["before"] * draw.randrange(3) + words + ["after"] * draw.randrange(3)))
    docs = spark.createDataFrame([(i, " ".join(words)) for i, (_, words) in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    assert got == {(i, n) for i, (n, words) in enumerate(texts) if n >= 5 and agreeing(items[n], words)}
