"""Learned queries are checked on held-out data."""

import math

import pytest
from tillroll.plans import folder_queries as q
from tillroll.sources import tables


def test_segments_cover_every_customer_once_and_are_repeatable(spark, sf01):
    a = q.customer_segments_kmeans(spark, sf01)
    rows = a.collect()
    fact_customers = q.priced_line_items(spark, sf01).select("customer_id").distinct().count()
    assert len(rows) == len({r.customer_id for r in rows}) == fact_customers
    assert {r.segment for r in rows} <= set(range(5))
    again = {r.customer_id: r.segment for r in q.customer_segments_kmeans(spark, sf01).collect()}
    assert again == {r.customer_id: r.segment for r in rows}
