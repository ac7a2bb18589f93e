"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from tillroll.llm.components import components
from tillroll.llm.near_duplicates import near_duplicate_groups


def shingle_set(text):
    low = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return frozenset()
    if len(words) < 5:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force(rows, percent):
    sets = {i: shingle_set(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in ids}


def invented_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, texts = [], [[rng.choice(vocabulary) for _ in range(n)] for n in (80, 120, 300, 60, 45, 3, 5, 1)]
    for base in texts:
        for _ in range(25):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append(" ".join(words))
    chain = [rng.choice(vocabulary) for _ in range(100)]
    for step in range(20):
        chain = chain[2:] + [f"c{step}", f"d{step}"]
        rows.append("\n".join(chain).upper() if step % 2 else "\t".join(chain))
    rows += [None, "", " \n", "É a b c d e", "é a b c d e", "long " * 5000 + "x", "long " * 4000]
    rng.shuffle(rows)
    return list(enumerate(rows, start=3))


@pytest.mark.parametrize("percent", [85, 80])
def test_groups_equal_brute_force(spark, percent):
    rows = invented_rows()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, root string, bucket int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, percent).collect()}
    assert got == brute_force(rows, percent)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    got = sorted(near_duplicate_groups(docs).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True), (None, 1, None, True)]
    assert near_duplicate_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("order", ["chain", "star", "none"])
def test_components(spark, order):
    links = {"chain": [(i, i + 1) for i in range(60)], "star": [(9, i) for i in range(9)], "none": []}[order]
    got = components(spark.createDataFrame(links, "a long, b long").repartition(5))
    assert sorted(map(tuple, got.collect())) == {"chain": [(i, 0) for i in range(1, 61)], "star": [(i, 0) for i in range(1, 10)], "none": []}[order]
