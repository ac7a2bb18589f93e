"""The fact and the eleven reports agree with the oracle SQL."""

import pytest

from tests.compare import assert_same_bag
from tillroll.operators import pricing, reports
from tillroll.plans import folder_queries as q

CASES = [
    ("priced_line_items", pricing.PRICED_LINE_ITEMS_SQL, False),
    ("sales_by_transaction", reports.SALES_BY_TRANSACTION_SQL, True),
    ("tax_by_transaction", reports.TAX_BY_TRANSACTION_SQL, True),
    ("daily_sales_and_tax", reports.DAILY_SALES_AND_TAX_SQL, True),
    ("customer_yearly_spend", reports.CUSTOMER_YEARLY_SPEND_SQL, True),
    ("product_sales_and_tax", reports.PRODUCT_SALES_AND_TAX_SQL, True),
    ("sales_by_tax_bracket", reports.SALES_BY_TAX_BRACKET_SQL, False),
    ("promotion_sales_by_membership", reports.PROMOTION_SALES_BY_MEMBERSHIP_SQL, False),
    ("customer_spend_segments", reports.CUSTOMER_SPEND_SEGMENTS_SQL, False),
    ("customer_brand_habits", reports.CUSTOMER_BRAND_HABITS_SQL, True),
    ("regional_performance", reports.REGIONAL_PERFORMANCE_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_oracle(spark, request, folder, name, sql, ordered):
    root = request.getfixturevalue(folder)
    sql_text = sql if name == "priced_line_items" else pricing.PRICED_LINES_SQL_CTE + sql
    assert_same_bag(getattr(q, name)(spark, root), root, sql_text, ordered=ordered)
