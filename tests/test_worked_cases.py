"""Small made-up tables with results worked out by hand."""

import datetime as dt

from tillroll.operators import analytics, quality

ITEMS = "array<struct<product_id:string,quantity:int>>"
BASKETS = f"transaction_id string, customer_id string, date string, items {ITEMS}"


def _at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)


def test_basket_price_bands_hold_their_upper_end(spark):
    lines = [
        ("North", "T1", 200), ("North", "T1", 300), ("North", "T2", 500.01), ("North", "T3", 0),
        ("North", "T4", -500), ("North", "T5", -0.01), ("North", "T6", None), ("NORTH", "T1", 12000),
    ]
    fact = spark.createDataFrame(
        [(r, t, None if v is None else str(v)) for r, t, v in lines], "geographic_region string, transaction_id string, v string"
    ).selectExpr("*", "cast(v as decimal(22,2)) total_price_after_discount_tax")
    got = {tuple(r) for r in analytics.basket_price_bands(fact).collect()}
    assert got == {
        ("North", 0.0, 500.0, 2, 500.0),
        ("North", 500.0, 1000.0, 1, 500.01),
        ("North", -1000.0, -500.0, 1, -500.0),
        ("North", -500.0, 0.0, 1, -0.01),
        ("NORTH", 11500.0, 12000.0, 1, 12000.0),
    }


def test_refund_lag_by_product_takes_the_earliest_basket_with_the_product(spark):
    baskets = spark.createDataFrame(
        [
            ("T1", "C1", "2024-01-05", [("P1", 1), ("P1", 2)]),
            ("T1", "C2", "2024-01-03", [("P1", 1)]),
            ("T1", "C2", "2024-01-01", [("P2", 1)]),
            ("T2", "C1", "2024-02-30", [("P1", 1)]),
        ],
        BASKETS,
    )
    returns = spark.createDataFrame(
        [("T1", "C1", "P1", _at(10)), ("T1", "C1", "P1", _at(10)), ("T1", "C1", "P1", _at(2)), ("T2", "C1", "P1", _at(9)), ("T9", "C1", "P3", _at(9))],
        "transaction_id string, customer_id string, return_product_id string, received_at timestamp",
    )
    got = {r.product_id: tuple(r)[1:] for r in quality.refund_lag_by_product(returns, baskets).collect()}
    assert got == {"P1": (4, 3, 13 / 3, 7), "P3": (1, 0, None, None)}


def test_validation_parts_good_rows_from_the_quarantine(spark, scratch_dir):
    rows = [
        ("T1", "C1", "2024-01-05", [("P1", 1)], _at(5)),
        ("T1", "C1", "2024-01-05", [("P1", 1)], _at(5)),
        # Same id, customer, day and arrival as the rows above, but another item.
        ("T1", "C1", "2024-01-05", [("P9", 0)], _at(5)),
        ("T2", "C9", "2024-13-05", [], _at(6)),
        (None, None, None, None, _at(7)),
        ("T3", "C1", "2024-01-05", [(None, None), ("P1", 1)], _at(8)),
    ]
    raw = spark.createDataFrame(rows, BASKETS + ", received_at timestamp")
    customers = spark.createDataFrame([("C1",)], "customer_id string")
    products = spark.createDataFrame([("P1",)], "product_id string")
    good, bad = quality.validate_transactions(raw, customers, products, f"{scratch_dir}/validated")
    assert good.columns == raw.columns
    assert good.collect() == raw.limit(2).collect()
    assert {r.transaction_id: r.reasons for r in bad.collect()} == {
        "T1": ["bad_quantity", "unknown_product"],
        "T2": ["bad_date", "empty_items", "unknown_customer"],
        None: ["null_customer_id", "null_date", "null_items", "null_transaction_id"],
        "T3": ["bad_quantity", "null_product"],
    }


def test_deduplication_keeps_the_earliest_copy_and_settles(spark):
    rows = [
        ("T1", None, "2024-01-05", [("P1", 1)], _at(8)),
        ("T1", None, "2024-01-05", [("P1", 1)], _at(5)),
        ("T1", None, "2024-01-05", [("P1", 2)], _at(6)),
    ]
    once = quality.dedupe_transactions(spark.createDataFrame(rows, BASKETS + ", received_at timestamp"))
    arrivals = spark.createDataFrame([(_at(5),), (_at(6),)], "t timestamp").collect()
    assert sorted(r.received_at for r in once.collect()) == [r.t for r in arrivals]
    assert sorted(quality.dedupe_transactions(once).collect()) == sorted(once.collect())
