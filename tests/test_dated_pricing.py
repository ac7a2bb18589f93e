"""Prices and promotions by purchase day, and months restated after their close."""

import datetime as dt

import pytest

from tests.compare import assert_same_bag
from tillroll.operators import dated_pricing, month_close, pricing
from tillroll.plans import folder_queries

FACT = pricing.PRICED_LINES_SQL_CTE
D = dt.date


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (folder_queries.price_lines_by_purchase_day, dated_pricing.PRICE_LINES_BY_PURCHASE_DAY_SQL),
        (folder_queries.promotion_uplift, dated_pricing.PROMOTION_UPLIFT_SQL),
        (folder_queries.restate_closed_months, month_close.RESTATE_CLOSED_MONTHS_SQL),
    ],
)
def test_queries_equal_their_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    found = query(spark, root)
    assert not found.isEmpty()
    assert_same_bag(found, root, FACT + sql)


def sold(spark, *days):
    rows = [("t", "c", "p", str(day), day.year, 2, day) for day in days]
    return spark.createDataFrame(rows, "transaction_id string, customer_id string, product_id string, date string, year int, quantity int, day date")


def test_of_overlapping_prices_the_latest_counts(spark):
    """Overlaps, gaps, open ends, repeated rows and unusable prices, day by day against a plain search."""
    prices = [
        ("p", 1.0, 0.1, D(2024, 1, 1), D(2024, 1, 10)),
        ("p", 2.0, 0.1, D(2024, 1, 5), D(2024, 1, 7)),
        ("p", 2.0, 0.1, D(2024, 1, 5), D(2024, 1, 7)),
        ("p", float("nan"), 0.1, D(2024, 1, 6), None),
        ("p", 3.0, None, D(2024, 1, 6), None),
        ("p", 4.0, 0.2, D(2024, 1, 13), None),
        ("p", 5.0, 0.2, D(2024, 1, 15), D(2024, 1, 14)),
        (None, 9.0, 0.2, D(2024, 1, 1), None),
    ]
    table = spark.createDataFrame(prices, "product_id string, price double, tax_rate double, valid_from date, valid_to date")
    days = [D(2023, 12, 31) + dt.timedelta(i) for i in range(20)]
    got = {r.day: r.price for r in dated_pricing.join_prices(sold(spark, *days), table).collect()}
    wanted = {}
    for day in days:
        valid = [(p[3], p[1]) for p in prices if p[0] and p[1] == p[1] and p[2] and p[3] <= day and (p[4] is None or day <= p[4])]
        if valid:
            wanted[day] = max(valid)[1]
    assert got == wanted and len(got) == 17


def test_a_return_refunds_its_units(spark):
    """Of 3 units at 10.00 in two lines, 2 came back: two thirds of each line, rounded half up."""
    baskets = spark.createDataFrame(
        [("t", [("p", 1), ("p", 2), ("p", -4), ("q", 1), ("r", None)])], "transaction_id string, items array<struct<product_id string, quantity int>>"
    )
    back = spark.createDataFrame(
        [(1, "t", "p", 1), (1, "t", "p", 1), (2, "t", "p", 1), (3, "t", "p", -5), (4, "t", "q", 9), (5, "t", None, 1), (6, "t", "r", 1)],
        "return_id long, transaction_id string, return_product_id string, quantity int",
    )
    units = dated_pricing.returned_units(baskets, back)
    lines = spark.createDataFrame(
        [("t", "p", "10.00"), ("t", "p", "-0.01"), ("t", "q", "5.55"), ("t", "r", None), ("u", "p", "1.00")],
        "transaction_id string, product_id string, total string",
    )
    lines = lines.selectExpr("transaction_id", "product_id", "CAST(total AS decimal(22, 2)) AS total_price_after_discount_tax")
    got = [(r.product_id, str(r.refund_amount), str(r.kept_amount)) for r in dated_pricing.refund_returned_units(lines, units).collect()]
    assert sorted(got) == [("p", "-0.01", "0.00"), ("p", "0.00", "1.00"), ("p", "6.67", "3.33"), ("q", "5.55", "0.00"), ("r", "None", "None")]


def test_months_add_up(spark, odd):
    rows = folder_queries.restate_closed_months(spark, odd).collect()
    for r in rows:
        assert round(r.closed_sales + r.late_basket_sales - r.later_refunds - r.current_sales, 2) == 0
    assert any(r.later_refunds > 0 for r in rows) and any(r.late_basket_sales > 0 for r in rows)
