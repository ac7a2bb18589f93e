"""Customers under several ids, against SQL and a comparison of all pairs."""

import itertools
import random

import pytest

from tests.compare import assert_same_bag
from tillroll.operators.customer_matches import CUSTOMER_IDENTITY_MATCHES_SQL, customer_identity_matches
from tillroll.operators.pricing import PRICED_LINES_SQL_CTE
from tillroll.plans import folder_queries

SCHEMA = "customer_id string, name string, purchase_history array<string>"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_equal_their_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_bag(folder_queries.customer_identity_matches(spark, root), root, PRICED_LINES_SQL_CTE + CUSTOMER_IDENTITY_MATCHES_SQL)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_equal_brute_force(spark, max_edits):
    """Invented names of one to seven letters with edits anywhere; one product that everybody bought."""
    rng = random.Random(max_edits)
    rows = []
    for group in range(40):
        name = "".join(rng.choice("abé") for _ in range(rng.randrange(1, 7)))
        history = ["hot"] + [f"p{rng.randrange(12)}" for _ in range(rng.randrange(1, 6))]
        for _ in range(5):
            letters = list(name)
            for _ in range(rng.randrange(3)):
                at = rng.randrange(len(letters) + 1)
                letters[at : at + rng.randrange(2)] = rng.choice(["", "a", "ü"])
            products = [p for p in history if rng.random() < 0.8] + rng.choice([[], [None], ["hot"], ["other"]])
            text = "".join(letters)
            rows.append((f"c{rng.randrange(150)}", rng.choice([text, f"  {text.upper()} "]), products))
    rows += [("x", "", ["hot", "p1"]), ("y", " ", ["hot", "p1"]), ("z", "a", None), rows[0]]
    wanted = {}
    for (a, name_a, had_a), (b, name_b, had_b) in itertools.permutations(rows, 2):
        x, y = (n.lower().strip() for n in (name_a, name_b))
        p, q = ({i for i in had or [] if i} for had in (had_a, had_b))
        if a < b and x and y and len(p & q) >= 2 and 2 * len(p & q) >= len(p | q) and edits(x, y) <= max_edits:
            fewest, most = wanted.get((a, b), (99, 0))
            wanted[a, b] = (min(fewest, edits(x, y)), max(most, len(p & q)))
    got = customer_identity_matches(spark.createDataFrame(rows, SCHEMA), max_edits).collect()
    assert {(r.customer_a, r.customer_b): (r.name_edits, r.shared_products) for r in got} == wanted and wanted


def test_no_customers(spark):
    assert customer_identity_matches(spark.createDataFrame([], SCHEMA)).isEmpty()
