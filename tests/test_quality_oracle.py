"""Data-quality checks agree with the oracle SQL."""

import pytest

from tests.compare import assert_same_bag
from tillroll.operators import quality
from tillroll.operators.pricing import PRICED_LINES_SQL_CTE
from tillroll.plans import folder_queries as q

NAMES = [
    "validate_transactions",
    "invalid_products",
    "unmatched_line_items",
    "unmatched_returns",
    "return_customer_mismatch",
    "duplicate_keys",
    "dedupe_transactions",
    "overlapping_promotions",
    "nonstandard_membership_levels",
    "purchase_history_drift",
    "late_arrival_report",
    "refund_lag_by_month",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_check_matches_oracle(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    sql = PRICED_LINES_SQL_CTE + getattr(quality, name.upper() + "_SQL")
    assert_same_bag(getattr(q, name)(spark, root), root, sql)
