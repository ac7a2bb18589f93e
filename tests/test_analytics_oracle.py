"""Analyses of the fact agree with the oracle SQL."""

import pytest

from tests.compare import assert_same_bag
from tillroll.operators import analytics
from tillroll.operators.pricing import PRICED_LINES_SQL_CTE
from tillroll.plans import folder_queries as q

NAMES = [
    "customer_rfm",
    "cohort_retention",
    "regional_yoy_growth",
    "top_products_by_region",
    "running_customer_spend",
    "repeat_purchase_gaps",
    "sales_rollup",
    "monthly_sales_by_level_pivot",
    "product_return_rates",
    "promotion_effectiveness",
    "monthly_tax_by_rate",
    "daily_sales_moving_average",
    "new_vs_returning_customers",
    "distinct_customers_by_region_year",
    "membership_mix_by_region",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_analysis_matches_oracle(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    sql = PRICED_LINES_SQL_CTE + getattr(analytics, name.upper() + "_SQL")
    assert_same_bag(getattr(q, name)(spark, root), root, sql, places=6)
