"""The audit sample against SQL and a plain walk along the line of baskets."""

import random
from fractions import Fraction

import pytest

from tests.compare import assert_same_bag
from tillroll.operators.pricing import PRICED_LINES_SQL_CTE
from tillroll.operators.tax_audit import TAX_AUDIT_SAMPLE_SQL, tax_audit_sample
from tillroll.plans import folder_queries

SCHEMA = "transaction_id string, non_returned_products_tax_amount double"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_equals_its_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_bag(folder_queries.tax_audit_sample(spark, root), root, PRICED_LINES_SQL_CTE + TAX_AUDIT_SAMPLE_SQL)


@pytest.mark.parametrize(("picks", "start"), [(1, "1"), (7, "0.5"), (100, "0.000001"), (1000, "1"), (50, "0.3")])
def test_sample_equals_a_walk(spark, picks, start):
    """Points right on the end of a basket, baskets longer than a step, and rows that can't be drawn."""
    rng = random.Random(picks)
    taxes = [(f"t{i:03}", rng.choice([1, 5, 10, 10, 10, 500])) for i in range(120)]
    total = sum(tax for _, tax in taxes)
    places = [(i + Fraction(start)) * total / picks for i in range(picks)]
    wanted, end = {}, 0
    for name, tax in taxes:
        hits = sum(end < place <= end + tax for place in places)
        end += tax
        if hits:
            wanted[name] = (tax / 100, end / 100, hits)
    rows = [(name, tax / 100) for name, tax in taxes] + [("t0", 0.0), ("t1", -5.0), ("t2", None)]
    rng.shuffle(rows)
    got = tax_audit_sample(spark.createDataFrame(rows, SCHEMA).repartition(3), picks, float(start)).collect()
    assert {r.transaction_id: tuple(r)[1:] for r in got} == wanted
    assert sum(r.hits for r in got) == picks


def test_no_taxes_and_wrong_parameters(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert tax_audit_sample(none).isEmpty()
    with pytest.raises(ValueError):
        tax_audit_sample(none, start=0.0)
