"""Sketch answers stay within their stated error of the exact answers."""

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from tillroll.operators.analytics import with_day
from tillroll.plans import folder_queries as q


def test_distinct_customers_within_five_percent_and_exact_when_small(spark, sf01):
    fact = q._fact(spark, sf01)
    exact = {
        (r.geographic_region, r.day): r.n
        for r in with_day(fact)
        .groupBy("geographic_region", "day")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    got = {(r.geographic_region, r.day): r.approx_customers for r in q.approx_distinct_customers(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_basket_value_quantiles_within_one_percent_of_rank(spark, sf01):
    fact = q._fact(spark, sf01)
    values = defaultdict(list)
    for r in (
        fact.groupBy("geographic_region", "year", "transaction_id")
        .agg(F.sum("total_price_after_discount_tax").cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .collect()
    ):
        values[(r.geographic_region, r.year)].append(r.v)
    for r in q.approx_basket_value_quantiles(spark, sf01).collect():
        vs = sorted(values[(r.geographic_region, r.year)])
        n = len(vs)
        assert r.baskets == n
        for qv, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert p in vs
            rank = bisect.bisect_right(vs, p)
            assert abs(rank - qv * n) <= max(1, 0.01 * n)


def test_top_products_are_exact(spark, sf01):
    fact = q._fact(spark, sf01)
    exact = (
        fact.groupBy("product_id")
        .agg(F.sum("quantity").cast("double").alias("u"))
        .orderBy(F.desc_nulls_last("u"), "product_id")
        .limit(20)
        .collect()
    )
    got = q.approx_top_products(spark, sf01).orderBy("rank").collect()
    assert [(r.rank, r.product_id, r.units_estimate) for r in got] == [
        (i + 1, r.product_id, r.u) for i, r in enumerate(exact)
    ]
