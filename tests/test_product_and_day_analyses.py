"""Price response, unusual days and similar products against SQL and plain Python."""

import datetime as dt
import itertools
import math
import random
import statistics

import pytest

from tests.compare import assert_same_bag
from tillroll.operators import price_response, similar_products, unusual_days
from tillroll.operators.pricing import PRICED_LINES_SQL_CTE
from tillroll.plans import folder_queries

FIRST = dt.date(2024, 1, 1)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (folder_queries.price_response, price_response.PRICE_RESPONSE_SQL),
        (folder_queries.unusual_sales_days, unusual_days.UNUSUAL_SALES_DAYS_SQL),
        (folder_queries.similar_products, similar_products.SIMILAR_PRODUCTS_SQL),
    ],
)
def test_queries_equal_their_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_bag(query(spark, root), root, PRICED_LINES_SQL_CTE + sql, places=5)


def test_price_response_of_small_tables(spark):
    """Price 1 sells 4 and 2 units, price 3 sells none: the line falls by 1.5 per unit of price."""
    baskets = [
        ("2024-01-01", [("p", 5), ("p", -1), ("p", None), ("one", 7)]),
        ("2024-01-02", [("p", 2), (None, 9)]),
        ("2024-01-03", []),
        ("2024-01-04 08:00", [("p", 50), ("never", 1)]),
        ("no day", [("p", 1000)]),
    ]
    daily = price_response.daily_units(spark.createDataFrame(baskets, "date string, items array<struct<product_id string, quantity int>>"))
    prices = [
        ("p", 1.0, FIRST, dt.date(2024, 1, 2)),
        ("p", 3.0, dt.date(2024, 1, 3), dt.date(2024, 1, 3)),
        ("one", 1.0, FIRST, None),
        ("unsold", 1.0, FIRST, dt.date(2024, 1, 1)),
        ("unsold", 2.0, dt.date(2024, 1, 2), None),
        ("same", 2.0, FIRST, dt.date(2024, 1, 2)),
        ("same", 2.0, dt.date(2024, 1, 3), None),
    ]
    table = spark.createDataFrame([(p, c, 0.1, a, b) for p, c, a, b in prices], "product_id string, price double, tax_rate double, valid_from date, valid_to date")
    got = {r.product_id: tuple(r)[1:] for r in price_response.price_response(daily, table).collect()}
    assert got == {"p": (3, pytest.approx(5 / 3), 2.0, pytest.approx(-1.25)), "unsold": (4, 1.75, 0.0, None)}
    assert price_response.price_response(daily.limit(0), table).isEmpty()
    assert price_response.price_response(daily, table.limit(0)).isEmpty()


def test_unusual_days_are_found_and_ordinary_ones_left(spark):
    """A spike, a day without sales and a region that never varies, against a plain loop."""
    rng = random.Random(3)
    days = [FIRST + dt.timedelta(i) for i in range(120) if i % 31]
    sales = {("North", d): 10_000 + 3_000 * d.weekday() + rng.randrange(-200, 200) for d in days}
    sales |= {("South", d): 500 for d in days}
    sales["North", days[50]] = 90_000
    del sales["North", days[70]]
    sales["South", days[9]] = 99_999
    table = spark.createDataFrame([(r, d, c) for (r, d), c in sales.items()], "geographic_region string, day date, cents long")

    wanted = {}
    for region in ("North", "South"):
        expected = {}
        for day in days:
            around = [day + dt.timedelta(7 * k) for k in (-4, -3, -2, -1, 1, 2, 3, 4)]
            expected[day] = statistics.median(sales.get((region, d), 0) for d in around if d in days)
        typical = statistics.median(abs(sales.get((region, d), 0) - e) for d, e in expected.items())
        for day, e in expected.items():
            if typical and abs(sales.get((region, day), 0) - e) >= 8 * typical:
                wanted[region, day] = (sales.get((region, day), 0) / 100, e / 100, (sales.get((region, day), 0) - e) / typical)
    got = {(r.geographic_region, r.day): tuple(r)[2:] for r in unusual_days.unusual_sales_days(table).collect()}
    assert got == wanted
    assert set(got) == {("North", days[50]), ("North", days[70])}
    assert unusual_days.unusual_sales_days(table.limit(0)).isEmpty()


@pytest.mark.parametrize(("least", "similarity"), [(1, 0.0), (3, 0.4), (5, 0.1)])
def test_similar_products_equal_brute_force(spark, least, similarity):
    """Customers who bought everything count in full, though they form no pairs."""
    rng = random.Random(least)
    products = [f"p{i:02}" for i in range(25)]
    bought = {(f"c{c}", p) for c in range(30) for p in rng.sample(products, rng.randrange(1, 8))}
    bought |= {(f"all{c}", p) for c in range(3) for p in products}
    buyers = {p: {c for c, q in bought if q == p} for p in products}
    wanted = {}
    for a, b in itertools.combinations(products, 2):
        shared = len(buyers[a] & buyers[b])
        alike = shared / math.sqrt(len(buyers[a]) * len(buyers[b]))
        if shared >= least and alike >= similarity:
            wanted[a, b] = (shared, alike)
    table = spark.createDataFrame(sorted(bought), "customer_id string, product_id string")
    got = {(r.product_a, r.product_b): (r.customers, r.similarity) for r in similar_products.similar_products(table, least, similarity).collect()}
    assert got == wanted and got
    assert similar_products.similar_products(table.limit(0)).isEmpty()
