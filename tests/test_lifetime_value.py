"""Expected spend of customers, tested on a held-out year."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.operators import lifetime_value, pricing
from tillroll.plans import folder_queries


def test_expected_spend_on_real_baskets(spark, sf01):
    rows = folder_queries.customer_lifetime_value(spark, sf01).collect()
    assert len({r.customer_id for r in rows}) == len(rows) > 100
    assert all(r.expected_spend is not None and 0 <= r.expected_spend < float("inf") for r in rows)
    tested = [r for r in rows if r.past_year_expected is not None]
    expected, actual = sum(r.past_year_expected for r in tested), sum(r.past_year_actual for r in tested)
    assert actual / 2 < expected < actual * 2
    assert all(r.past_year_expected is None for r in rows if r.age_days < 365)
    same = {}
    for r in rows:
        assert same.setdefault(tuple(r)[1:5], r.expected_spend) == r.expected_spend


def test_spend_does_not_leak_from_the_held_out_year(spark, sf001):
    """Other amounts in the past year change what was spent, not what was expected."""
    fact = pricing.priced_lines(folder_queries.tables.load_sources(spark, sf001))
    last = F.col("date") > "2024-01-01"
    kept = "total_price_after_discount_tax_return_check"
    changed = fact.withColumn(kept, F.when(last, F.lit(1)).otherwise(F.col(kept)).cast("decimal(22,2)"))
    one, other = ({r.customer_id: r for r in lifetime_value.customer_lifetime_value(x).collect()} for x in (fact, changed))
    near = lambda a, b: a is b is None or abs(a - b) < 1e-6 * (1 + abs(a))
    assert all(near(r.past_year_expected, other[i].past_year_expected) for i, r in one.items())
    assert any(r.past_year_actual != other[i].past_year_actual for i, r in one.items())


def test_customers_without_earlier_rows(spark):
    rows = [("t1", "c", "2024-12-01", 5.0), ("t2", "c", "2024-12-31", None), ("t3", "d", "2025-01-02", 9.0), ("t4", "e", "no day", 9.0)]
    fact = spark.createDataFrame(rows, "transaction_id string, customer_id string, date string, x double")
    fact = fact.withColumn("total_price_after_discount_tax_return_check", F.col("x").cast("decimal(22,2)"))
    (row,) = lifetime_value.customer_lifetime_value(fact, dt.date(2024, 12, 31)).collect()
    assert (row.recency_days, row.age_days, row.frequency, row.monetary, row.past_year_expected, row.past_year_actual) == (0, 30, 2, 5.0, None, 5.0)
    assert 0 <= row.expected_spend < 100
    assert lifetime_value.customer_lifetime_value(fact.limit(0)).count() == 0


def test_an_account_that_outspends_all_others(spark):
    """Forty steady customers and an account with a thousand times their spend all keep spending as before."""
    months = [f"{year}-{month:02d}-15" for year in (2022, 2023, 2024) for month in range(1, 13)]
    spend = {f"c{i}": 20.0 + i for i in range(40)} | {"guest": 1e9}
    rows = [(f"{c}-{day}", c, day, amount) for c, amount in spend.items() for day in months]
    fact = spark.createDataFrame(rows, "transaction_id string, customer_id string, date string, x double")
    fact = fact.withColumn("total_price_after_discount_tax_return_check", F.col("x").cast("decimal(22,2)"))
    for row in lifetime_value.customer_lifetime_value(fact).collect():
        assert 0.5 < row.expected_spend / (12 * spend[row.customer_id]) < 2
