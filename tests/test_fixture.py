"""A small hand-checked case: invented rows, amounts worked out by hand."""

import pytest

from tests.compare import as_bag
from tillroll.operators import pricing, reports
from tillroll.sources.tables import RetailTables, drop_incomplete_rows, explode_promotions, transaction_year

CUSTOMERS = "customer_id string, name string, membership_level string, geographic_region string, purchase_history array<string>"
PRODUCTS = "product_id string, description string, attribute struct<brand:string,model:string,color:string>, price double, tax_rate double"
PROMOTIONS = "promo_id string, description string, discount double, applicable_products array<string>, membership_level string"
TRANSACTIONS = "transaction_id string, customer_id string, date string, items array<struct<product_id:string,quantity:int>>"
RETURNS = "transaction_id string, customer_id string, return_product_id string"


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up customers, products, promotions, baskets and returns.
    customers = spark.createDataFrame(
        [
            ("c1", "Ann", "Gold", "North", ["p1"]),
            ("c2", "Bo", "Silver", "South", []),
            ("c3", None, "Gold", "North", ["p2"]),
        ],
        CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            ("p1", "a", ("A", "m", "c"), 100.00, 0.10),
            ("p2", "b", ("B", "m", "c"), 1.15, 0.105),
            ("p3", "c", (None, "m", "c"), 500.00, 0.25),
        ],
        PRODUCTS,
    )
    promotions = spark.createDataFrame(
        [("m1", "x", 0.20, ["p1"], "Gold"), ("m2", "y", 0.50, ["p2"], "Gold")], PROMOTIONS
    )
    transactions = spark.createDataFrame(
        [
            ("t1", "c1", "2024-01-05", [("p1", 2), ("p2", 1)]),
            ("t2", "c1", "2024-01-05", [("p3", 1)]),
            ("t3", "c2", "2025-03-01", [("p2", 2), ("p1", 1)]),
            ("t4", "c3", "2024-02-01", [("p1", 1), ("p2", 1)]),
            ("t5", "c1", "2024-06-01", []),
        ],
        TRANSACTIONS,
    )
    returns = spark.createDataFrame([("t3", "c2", "p1"), ("t3", "c9", "p2")], RETURNS)
    return RetailTables(
        drop_incomplete_rows(customers),
        drop_incomplete_rows(products),
        explode_promotions(drop_incomplete_rows(promotions)),
        transaction_year(drop_incomplete_rows(transactions)),
        drop_incomplete_rows(returns),
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact(tables):
    fact = pricing.priced_line_items(tables).select(
        "transaction_id",
        "product_id",
        "total_price_before_discount_tax",
        "discount_amount",
        "total_price_after_discount",
        "tax_amount",
        "total_price_after_discount_tax",
        "is_returned",
        "total_price_after_discount_tax_return_check",
    )
    assert as_bag(fact.collect()) == as_bag(
        [
            ("t1", "p1", 200.00, 40.00, 160.00, 16.00, 176.00, False, 176.00),
            ("t1", "p2", 1.15, 0.58, 0.57, 0.06, 0.63, False, 0.63),
            ("t2", "p3", 500.00, 0.00, 500.00, 125.00, 625.00, False, 625.00),
            ("t3", "p1", 100.00, 0.00, 100.00, 10.00, 110.00, True, 0.00),
            ("t3", "p2", 2.30, 0.00, 2.30, 0.24, 2.54, True, 0.00),
        ]
    )


def test_overlapping_promotions_and_duplicate_returns_fan_out(spark, tables):
    extra_rule = spark.createDataFrame([("m3", "z", 0.10, "p1", "Gold")], tables.promotions.schema)
    dup_return = spark.createDataFrame([("t3", "c2", "p1")], tables.returns.schema)
    t = RetailTables(
        tables.customers,
        tables.products,
        tables.promotions.unionByName(extra_rule),
        tables.transactions,
        tables.returns.unionByName(dup_return),
    )
    fact = pricing.priced_lines(t)
    t1p1 = fact.where("transaction_id = 't1' AND product_id = 'p1'").select("discount").collect()
    assert sorted(r.discount for r in t1p1) == [0.1, 0.2]
    assert fact.where("transaction_id = 't3' AND product_id = 'p1'").count() == 2


def test_malformed_dates_give_null_year_not_failure(spark):
    # Made-up date strings in the shapes that land.
    df = spark.createDataFrame(
        [(" 2023-05-06",), ("2023-02-30",), ("2023/05/06",), ("",), ("2023-05-06T10:00",), ("2024-02-29 x",)],
        "date string",
    )
    got = [r.year for r in transaction_year(df).collect()]
    assert got == [2023, None, None, None, 2023, 2024]


def test_nan_price_and_null_quantity(spark, tables):
    nan_product = spark.createDataFrame([("p4", "d", ("C", "m", "c"), float("nan"), 0.1)], PRODUCTS)
    assert drop_incomplete_rows(nan_product).count() == 0
    basket = transaction_year(
        spark.createDataFrame([("t9", "c1", "2024-03-03", [("p1", None)])], TRANSACTIONS)
    )
    t = RetailTables(tables.customers, tables.products, tables.promotions, basket, tables.returns)
    r = pricing.priced_line_items(t).first()
    assert r.total_price_before_discount_tax is None and r.total_price_after_discount_tax is None
    assert r.is_returned is False and r.total_price_after_discount_tax_return_check is None


def test_repartitioning_changes_no_report(spark, sf001):
    from tillroll.sources.tables import load_sources

    t = load_sources(spark, sf001)
    shuffled = RetailTables(
        t.customers.repartition(7), t.products.repartition(3), t.promotions,
        t.transactions.repartition(11, "customer_id"), t.returns.repartition(5),
    )
    a = reports.regional_performance(pricing.priced_lines(t)).collect()
    b = reports.regional_performance(pricing.priced_lines(shuffled)).collect()
    assert a == b
