"""Repeated passages against a brute-force look-up of every window."""

import random
import re

import tillroll.llm.repeated_passages as passages


def brute_force(rows):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    seen, out = set(), {}
    for i in sorted(words):
        covered = set()
        for s in range(len(words[i]) - 19):
            window = tuple(words[i][s : s + 20])
            if window in seen:
                covered.update(range(s, s + 20))
            seen.add(window)
        out[i] = (len(words[i]), len(covered), " ".join(w for k, w in enumerate(words[i]) if k not in covered))
    return out


def invented_rows():
    rng = random.Random(3)
    passages = [[f"p{n}w{i}" for i in range(size)] for n, size in enumerate((19, 20, 21, 50, 200))]
    rows = []
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(5)):
            words += [rng.choice(["a", "the", "é", "x."]) for _ in range(rng.randrange(12))]
            passage = rng.choice(passages)
            cut = rng.randrange(4)
            words += passage[cut:] if rng.random() < 0.7 else passage[: len(passage) // 2]
        rows.append(rng.choice([" ", "\n", "  "]).join(words))
    rows += [None, "", " ".join(["again"] * 100), " ".join(["again"] * 60), "x " * 3000]
    return list(enumerate(rows, start=7))


def check(spark, rows):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == brute_force(rows)


def test_removed_words_equal_brute_force(spark):
    check(spark, invented_rows())


def test_prefix_groups_hold_all_suffixes_of_a_prefix():
    import numpy as np

    rng = np.random.default_rng(1)
    symbols = rng.integers(0, 3, 4_000_000).astype(np.uint32)
    suffixes = np.arange(len(symbols) - 20)
    groups = list(passages._prefix_groups(symbols, suffixes, np.arange(len(suffixes))))
    assert len(groups) > 5 and max(map(len, groups)) <= passages.GROUP_SUFFIXES
    assert np.array_equal(np.sort(np.concatenate(groups)), suffixes)
    group_of = np.empty(len(suffixes), int)
    for n, g in enumerate(groups):
        group_of[g] = n
    head = np.zeros(len(suffixes), np.int64)
    for i in range(20):
        head = head * 3 + symbols[suffixes + i]
    order = np.argsort(head)
    same = head[order][1:] == head[order][:-1]
    assert (group_of[order][1:] == group_of[order][:-1])[same].all()


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in passages.remove_repeated_passages(docs).collect())
    assert got == [("1", 0), ("1", 0), ("2", 30), ("None", 0)]
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_but_not_a_text(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(1, passage), (2, f"some words first {passage}"), (2, "short"), (2, None), (3, "x " + passage)]
    found = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in found) == [(1, 30, 0), (2, 0, 0), (2, 1, 0), (2, 33, 30), (3, 31, 30)]
