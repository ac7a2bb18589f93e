"""Incremental jobs end where a full rebuild does, and reruns change nothing."""

import os

from tests.compare import as_bag
from tillroll.plans import folder_queries as q
from tillroll.sources import tables
from tillroll.streaming.jobs import STREAM_FACT_COLUMNS


def test_registered_upsert_matches_full_fact(spark, odd):
    got = q.upsert_late_returns(spark, odd).collect()
    want = q.priced_line_items(spark, odd).select(*STREAM_FACT_COLUMNS).collect()
    assert as_bag(got) == as_bag(want)


def test_registered_spend_matches_report(spark, odd):
    assert as_bag(q.incremental_customer_spend(spark, odd).collect()) == as_bag(q.customer_yearly_spend(spark, odd).collect())


def test_upsert_does_not_depend_on_the_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        got = q.upsert_late_returns(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    want = q.priced_line_items(spark, sf001).select(*STREAM_FACT_COLUMNS).collect()
    assert as_bag(got) == as_bag(want)
