"""The whole report job.

Load the five inputs, build the priced fact once, and publish the eleven
reports under an output root, one JSON Lines folder each, with the
folder names the reports have always been published under.

The fact is computed once and stored as Parquet in the session's shared
checkpoint folder, holding only the columns the reports read.  All ten
fact reports then scan that table, so the four joins run once, a lost
executor costs only its own tasks instead of the whole lineage, and the
stored copy is removed when the job ends.  Any load or write error fails
the job.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, pricing, reports
from tillroll.plans import storage
from tillroll.sinks.json_sink import publish_json
from tillroll.sources.tables import RetailTables, load_sources

# Published folder name and the report written there.
FACT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sales_agg_by_transactions_df": reports.sales_by_transaction,
    "tax_agg_by_transactions_df": reports.tax_by_transaction,
    "sales_tax_agg_by_day": reports.daily_sales_and_tax,
    "amount_by_customer_df": reports.customer_yearly_spend,
    "sales_tax_by_products_df": reports.product_sales_and_tax,
    "sales_by_tax_brackets_df": reports.sales_by_tax_bracket,
    "sales_by_promotions_membership_level": reports.promotion_sales_by_membership,
    "segmenting_on_expenditure_df": reports.customer_spend_segments,
    "segmenting_on_habits_df": reports.customer_brand_habits,
    "sales_tax_by_geographic_df": reports.regional_performance,
}
BASKET_REPORT = "frequent_product_list_df"
REPORT_ORDER = [
    "sales_agg_by_transactions_df",
    "tax_agg_by_transactions_df",
    "sales_tax_agg_by_day",
    "amount_by_customer_df",
    "sales_tax_by_products_df",
    BASKET_REPORT,
    "sales_by_tax_brackets_df",
    "sales_by_promotions_membership_level",
    "segmenting_on_expenditure_df",
    "segmenting_on_habits_df",
    "sales_tax_by_geographic_df",
]

# Fact columns the reports read.
REPORT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "date",
    "year",
    "membership_level",
    "geographic_region",
    "tax_rate",
    "discount",
    "tax_amount",
    "total_price_after_discount_tax",
    "is_returned",
    "total_price_after_discount_tax_return_check",
]


def brand_attribute() -> Column:
    """The one product attribute that the reports read."""
    return F.struct(F.col("attribute.brand").alias("brand")).alias("attribute")


def report_fact(tables: RetailTables) -> DataFrame:
    """The fact narrowed to what the reports read (brand kept in ``attribute``)."""
    fact = pricing.priced_lines(tables)
    return fact.select(*REPORT_COLUMNS, brand_attribute())


def publish_reports(
    spark: SparkSession,
    tables: RetailTables,
    output_root: str,
    single_file: bool | None = None,
    concurrency: int = 4,
) -> DataFrame:
    """Publish the eleven reports of ``tables`` under ``output_root``.

    Returns one row per folder: ``report`` and the ``rows`` written there.
    """
    stored_path = storage.scratch_path(spark, "report-fact")
    report_fact(tables).write.parquet(stored_path)
    try:
        fact = spark.read.parquet(stored_path)
        return publish_fact_reports(spark, fact, tables.transactions, output_root, single_file, concurrency)
    finally:
        storage.remove_own(spark, stored_path)


def publish_fact_reports(
    spark: SparkSession,
    fact: DataFrame,
    transactions: DataFrame,
    output_root: str,
    single_file: bool | None = None,
    concurrency: int = 4,
) -> DataFrame:
    """Publish the eleven reports of a stored :func:`report_fact` and the baskets it came from.

    Returns the same rows as :func:`publish_reports`.  Every report scans ``fact``.
    """

    def publish(name: str) -> int:
        df = baskets.common_product_sets(transactions) if name == BASKET_REPORT else FACT_REPORTS[name](fact)
        return publish_json(df, output_root, name, single_file=single_file)

    # The reports are independent jobs over the stored fact; submitting
    # a few at once keeps the cluster busy while small ones finish.
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        counts = dict(zip(REPORT_ORDER, pool.map(publish, REPORT_ORDER)))
    return spark.createDataFrame(
        [(name, counts[name]) for name in REPORT_ORDER], "report string, rows bigint"
    )


def run_all_reports(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    single_file: bool | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Load the inputs under ``input_root`` and publish all reports."""
    return publish_reports(spark, load_sources(spark, input_root, fmt=fmt), output_root, single_file)


def resume_reports(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    single_file: bool | None = None,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Rerun the job over an output root where an earlier run stopped.

    ``fact`` is the stored :func:`report_fact` of the stopped run, if it got that far and
    no input has changed since; without it the lines are priced again.  Every report is
    recomputed and its folder replaced, so complete, half written, stale and missing
    folders all end as a clean run leaves them; uncommitted task output of the stopped
    run sits in hidden folders (names starting with an underscore) that readers skip.
    Returns the rows that a reader finds in each published folder.
    """
    tables = load_sources(spark, input_root)
    if fact is None:
        return publish_reports(spark, tables, output_root, single_file)
    return publish_fact_reports(spark, fact, tables.transactions, output_root, single_file)


def published_row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """Rows in each published report folder, as a reader sees them."""
    root = output_root.rstrip("/")
    counts = [(name, spark.read.text(f"{root}/{name}").count()) for name in REPORT_ORDER]
    return spark.createDataFrame(counts, "report string, rows bigint")
