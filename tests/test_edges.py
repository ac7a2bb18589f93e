"""Boundary and failure behaviour of the reports, on rows the tests build."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.functions.money import MONEY
from tillroll.sources.tables import load_sources


def _fact(spark, rows):
    # Made-up fact rows: (customer, region, level, year, tax_rate, discount, kept, tax, returned)
    df = spark.createDataFrame(
        rows,
        "customer_id string, geographic_region string, membership_level string, year int, "
        "tax_rate double, discount double, kept double, tax double, is_returned boolean",
    )
    return df.select(
        F.concat(F.lit("t"), F.col("customer_id")).alias("transaction_id"),
        "customer_id",
        F.lit("p").alias("product_id"),
        F.lit("2024-01-01").alias("date"),
        "year",
        "membership_level",
        "geographic_region",
        F.struct(F.lit("b").alias("brand")).alias("attribute"),
        "tax_rate",
        "discount",
        F.col("tax").cast(MONEY).alias("tax_amount"),
        F.col("kept").cast(MONEY).alias("total_price_after_discount_tax"),
        "is_returned",
        F.col("kept").cast(MONEY).alias("total_price_after_discount_tax_return_check"),
    )


def test_spend_tiers_at_their_limits(spark):
    fact = _fact(
        spark,
        [(c, "N", "Gold", 2024, 0.1, 0.0, v, 0.0, False) for c, v in
         [("a", 500.0), ("b", 500.01), ("c", 1000.0), ("d", 1000.01), ("e", -1.0), ("f", None), ("g", 0.0)]],
    )
    got = {r.customer_id: r.customer_expenditure_segmentation for r in reports.customer_spend_segments(fact).collect()}
    assert got == {
        "a": "low_expenditure_tier",
        "b": "medium_expenditure_tier",
        "c": "medium_expenditure_tier",
        "d": "high_expenditure_tier",
        "e": "high_expenditure_tier",
        "f": "high_expenditure_tier",
        "g": "low_expenditure_tier",
    }


def test_tax_brackets_at_their_limits(spark):
    rates = [0.0, 0.1, 0.105, 0.2, 0.2000001, -0.05, 1.5]
    fact = _fact(spark, [(str(i), "N", "Gold", 2024, r, 0.0, 1.0, 0.0, False) for i, r in enumerate(rates)])
    got = dict(reports.sales_by_tax_bracket(fact).collect())
    assert got == {"0 - 0.1": 2.0, "0.11 - 0.2": 2.0, "others": 3.0}


def test_region_label_at_threshold_and_parameter(spark):
    fact = _fact(
        spark,
        [("a", "North", "Gold", 2024, 0.1, 0.0, 3000.0, 1.0, False),
         ("b", "South", "Gold", 2024, 0.1, 0.0, 3000.01, 1.0, False),
         ("c", "East", "Gold", 2024, 0.1, 0.0, -5.0, 1.0, False)],
    )
    got = {r.geographic_region: r.performance_per_geographic_region for r in reports.regional_performance(fact).collect()}
    assert got == {
        "North": "low_performing_geographic_location",
        "South": "high_performing_geographic_location",
        "East": "high_performing_geographic_location",
    }
    higher = {r.geographic_region: r.performance_per_geographic_region
              for r in reports.regional_performance(fact, threshold=5000.0).collect()}
    assert higher["South"] == "low_performing_geographic_location"


def test_zero_and_negative_discounts(spark):
    fact = _fact(
        spark,
        [("a", "N", "Gold", 2024, 0.1, 0.0, 10.0, 0.0, False),
         ("b", "N", "Gold", 2024, 0.1, -0.1, 20.0, 0.0, False),
         ("c", "N", "Gold", 2024, 0.1, 0.2, 40.0, 0.0, False)],
    )
    row = reports.promotion_sales_by_membership(fact).first()
    # A 0% promotion counts as full price; a negative one counts in neither column.
    assert (row.total_sales_with_promotions, row.total_sales_without_promotions) == (40.0, 10.0)


def test_all_returned_group_has_null_regional_tax_but_zero_elsewhere(spark):
    fact = _fact(spark, [("a", "West", "Gold", 2024, 0.1, 0.0, 0.0, 5.0, True)])
    assert reports.regional_performance(fact).first().total_tax_per_geographic_region_per_year is None
    assert reports.tax_by_transaction(fact).first().non_returned_products_tax_amount == 0.0


def test_tied_sort_keys_break_on_the_group_key(spark):
    fact = _fact(spark, [(c, "N", "Gold", 2024, 0.1, 0.0, 7.0, 0.0, False) for c in ["c", "a", "b"]])
    assert [r.transaction_id for r in reports.sales_by_transaction(fact).collect()] == ["ta", "tb", "tc"]


def test_missing_input_path_fails_the_load(spark, scratch_dir):
    with pytest.raises(Exception):
        load_sources(spark, f"{scratch_dir}/nowhere").customers.collect()
