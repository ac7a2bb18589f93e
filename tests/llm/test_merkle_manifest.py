"""Manifest and proofs against a plain tree over sorted rows."""

from hashlib import sha256

import pytest

from tillroll.llm.merkle_manifest import verify_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, held string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def tree(nodes):
    """(top, siblings of each node from the bottom up)"""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 8
            beside[i] += [x for j, x in enumerate(nodes[run : run + 8], run) if j != place]
            at[i] = place // 8
        nodes = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


def manifest(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        members = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees[lang] = (members, *tree([leaf(*r[:5]) for r in members]))
    root, above = tree([trees[lang][1] for lang in langs])
    found = []
    for lang, rest in zip(langs, above, strict=True):
        members, top, beside = trees[lang]
        found += [(r[0], leaf(*r[:5]), top, root, h(*own, *rest)) for r, own in zip(members, beside, strict=True)]
    return found


@pytest.mark.parametrize("large", [{}, {"en": 9000, "de": 4096, "fr": 4097}])
def test_manifest_equals_a_plain_tree(spark, large):
    sizes = {"en": 137, "de": 64, "fr": 65, "es": 8, "x": 1, None: 9, "É": 2, "": 3, "pt": 1, "zz": 10} | large
    rows, doc_id = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            doc_id = (doc_id * 7 + 11) % 100_003
            rows.append((doc_id, None if i % 5 == 0 else f"s{i}", lang, i, None if i % 7 == 3 else f"Text {i}" * (i % 3), 1, None))
    rows += [rows[0], (None, "a", "en", None, "no id", 1, None), (rows[1][0], "b", "en", 1, "other row, same id", 1, None)]
    rows = [(*r[:6], r[4].lower() if r[4] and i % 3 == 0 else r[4]) for i, r in enumerate(rows)]
    found = verify_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), "held").collect()
    key = lambda r: tuple(str(x) for x in r)
    assert sorted((tuple(r[:5]) for r in found), key=key) == sorted(manifest(rows), key=key)
    changed = {leaf(*r[:5]) for r in rows if r[4] != r[6]}
    assert all(r.verified == (r.leaf not in changed) == (r.folded_root == r.root) for r in found)


def test_empty_table_and_single_row(spark):
    assert verify_rows(spark.createDataFrame([], SCHEMA)).count() == 0
    (row,) = verify_rows(spark.createDataFrame([(7, "a", "en", 1, "x", 1, "")], SCHEMA)).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == h()
