"""Plan-level checks: built-in expressions only, no row-pair joins, pruned scans."""

import re

import pytest

from tillroll.plans import folder_queries as q

# Queries whose plan is a single DataFrame (jobs that write tables are
# checked through their tests).
PLANNED = [
    "priced_line_items",
    "sales_by_transaction",
    "tax_by_transaction",
    "daily_sales_and_tax",
    "customer_yearly_spend",
    "product_sales_and_tax",
    "sales_by_tax_bracket",
    "promotion_sales_by_membership",
    "customer_spend_segments",
    "customer_brand_habits",
    "regional_performance",
    "multi_product_baskets",
    "common_product_sets",
    "common_brand_sets",
    "basket_size_distribution",
    "product_pair_counts",
    "customer_rfm",
    "cohort_retention",
    "regional_yoy_growth",
    "top_products_by_region",
    "running_customer_spend",
    "repeat_purchase_gaps",
    "sales_rollup",
    "monthly_sales_by_level_pivot",
    "product_return_rates",
    "promotion_effectiveness",
    "monthly_tax_by_rate",
    "daily_sales_moving_average",
    "new_vs_returning_customers",
    "distinct_customers_by_region_year",
    "membership_mix_by_region",
    "approx_distinct_customers",
    "approx_basket_value_quantiles",
    "approx_top_products",
    "parse_landing_transactions",
    "landing_rejects",
    "validate_transactions",
    "invalid_products",
    "unmatched_line_items",
    "unmatched_returns",
    "return_customer_mismatch",
    "duplicate_keys",
    "dedupe_transactions",
    "overlapping_promotions",
    "nonstandard_membership_levels",
    "purchase_history_drift",
    "late_arrival_report",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_python_or_pair_joins(spark, sf001, name):
    plan = plan_text(getattr(q, name)(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def formatted(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def sections(text: str) -> list[str]:
    # The numbered operator sections of a formatted plan.
    return [sec.strip() for sec in re.split(r"\n(?=\(\d+\) )", text) if re.match(r"\(\d+\) ", sec)]


def exchange_inputs(text: str) -> list[str]:
    # The "Input" line of every shuffle and broadcast in a formatted plan.
    return [
        line
        for sec in sections(text)
        if "Exchange" in sec.splitlines()[0]
        for line in sec.splitlines()
        if line.startswith("Input")
    ]


def test_wide_columns_never_cross_a_shuffle(spark, sf001):
    # Loading reads every declared column (a null in any drops the row), but
    # nothing the report does not use is shuffled or broadcast.
    text = formatted(q.regional_performance(spark, sf001))
    inputs = exchange_inputs(text)
    assert inputs
    for line in inputs:
        for wide in ("purchase_history", "description", "attribute", "name#"):
            assert wide not in line, line
    scans = [sec for sec in sections(text) if "Scan parquet" in sec.splitlines()[0]]
    tx = [sec for sec in scans if "transactions.parquet" in sec][0]
    assert "received_at" not in tx


def test_lines_are_shuffled_once_when_no_table_is_small_enough_to_broadcast(spark, sf001):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inputs = exchange_inputs(formatted(q.priced_line_items(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len([line for line in inputs if "quantity#" in line]) == 1


@pytest.mark.parametrize("name", ["regional_yoy_growth", "restate_closed_months"])
def test_reports_shuffle_the_lines_only_to_price_them(spark, sf001, name):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inputs = exchange_inputs(formatted(getattr(q, name)(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len([line for line in inputs if "quantity#" in line or "total#" in line]) == 1


def test_top_k_limit_runs_before_the_shuffle(spark, sf001):
    df = q.top_products_by_region(spark, sf001)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan
