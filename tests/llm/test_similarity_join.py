"""Groups of the similarity join against a comparison of all pairs; the texts are made up for the tests."""

import random
import re

import pytest

from tillroll.llm.similarity_join import similar_texts

LOWER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(rows, percent):
    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[max(top(i), top(j))] = min(top(i), top(j))
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)] = min(doc_id, least.get(top(i), doc_id))
    return sorted((doc_id, len(s), least[top(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets, strict=True)))


def invented_rows(seed):
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)]
    texts = [[draw.choice(words) for _ in range(n)] for n in (60, 90, 150, 240, 400, 30, 12)]
    rows = [None, "", " \n\t", "one", "One", "one two", "one TWO ", "one two three", "É à", "é à", "\x0bone\x0ctwo three"]
    for text in texts:
        for _ in range(28):
            copy = list(text)
            for _ in range(draw.choice((0, 1, 1, 2, 2, 3, 4, 5, len(text) // 20, len(text) // 14))):
                at = draw.randrange(len(copy))
                kind = draw.randrange(4)
                if kind == 0:
                    copy[at] = f"own{draw.random()}"
                elif kind == 1:
                    copy[at] = draw.choice(words)
                elif kind == 2 and len(copy) > 4:
                    del copy[at : at + draw.randrange(1, 4)]
                else:
                    copy[at:at] = [draw.choice(words)]
            rows.append(draw.choice((" ", "\n", "  ")).join(copy))
    ids = draw.sample(range(10_000), len(rows))
    return list(zip(ids, rows, strict=True))


@pytest.mark.parametrize(("seed", "percent"), [(1, 90), (2, 90), (3, 80)])
def test_groups_equal_those_of_all_pairs(spark, seed, percent):
    rows = invented_rows(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, size int").repartition(6)
    found = similar_texts(docs, percent).collect()
    wanted = brute_force(rows, percent)
    assert len({r[2] for r in wanted}) < len(rows) - 20
    assert sorted(tuple(r) for r in found) == wanted


def test_repeated_ids_nulls_and_no_rows(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (5, "x y z"), (None, "a b c d"), (None, "other"), (9, "X y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(r) for r in similar_texts(docs).collect()), key=str)
    assert found == sorted([(5, 2, 5), (5, 2, 5), (5, 1, 5), (None, 2, 5), (None, 1, None), (9, 1, 5)], key=str)
    assert similar_texts(docs.limit(0)).count() == 0
