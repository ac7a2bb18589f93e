"""Basket queries agree with oracle SQL or a brute-force count."""

import itertools
from collections import Counter, defaultdict

import pytest

from tests.compare import assert_same_bag
from tillroll.operators.pricing import PRICED_LINES_SQL_CTE
from tillroll.plans import folder_queries as q
from tillroll.sources import tables

SQL_CASES = [
    ("multi_product_baskets", False),
    ("common_product_sets", True),
    ("common_brand_sets", False),
    ("basket_size_distribution", False),
    ("product_pair_counts", False),
]


@pytest.mark.parametrize(
    "name", ["load_customers", "load_products", "load_promotion_rules", "load_transactions", "load_returns"]
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_loader_matches_oracle(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    sql = PRICED_LINES_SQL_CTE + getattr(tables, name.upper() + "_SQL")
    assert_same_bag(getattr(q, name)(spark, root), root, sql)


def _basket_sets(spark, root):
    rows = tables.load_transactions(spark, root).select("transaction_id", "items").collect()
    sets = defaultdict(set)
    for r in rows:
        sets[r.transaction_id]  # every basket counts, even an empty one
        for it in r["items"] or []:
            if it is not None and it["product_id"] is not None:
                sets[r.transaction_id].add(it["product_id"])
    return sets


def _brute_itemsets(sets, min_count):
    # Level-wise enumeration; each candidate set is counted over all baskets.
    freq = {}
    level = {frozenset([i]) for s in sets.values() for i in s}
    size = 1
    while level:
        counts = Counter()
        for s in sets.values():
            for cand in level:
                if cand <= s:
                    counts[cand] += 1
        kept = {c: n for c, n in counts.items() if n >= min_count}
        freq.update(kept)
        size += 1
        items = sorted({i for c in kept for i in c})
        level = {
            frozenset(c)
            for c in itertools.combinations(items, size)
            if all(frozenset(sub) in kept for sub in itertools.combinations(c, size - 1))
        }
    return freq


def test_components_match_union_find(spark, sf001):
    sets = _basket_sets(spark, sf001)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in sets.values():
        for i in s:
            parent.setdefault(i, i)
        items = sorted(s)
        for a, b in zip(items, items[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = q.co_purchase_components(spark, sf001).collect()
    assert {r.product_id: (r.component, r.component_size) for r in got} == expected
