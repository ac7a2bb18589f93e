"""Streaming versions of the pricing job.

Baskets (or returns) are read as a file stream typed by the declared
schema, plus ``received_at``.  The dimensions (customers, products,
promotions and, for pricing, returns) are read whole when each micro-batch
is planned, through stream-static joins.  Every job keeps its progress in a
checkpoint folder, so a restart resumes where it stopped without losing
or repeating rows: the file sink commits each batch once, reports that are
rewritten whole after each batch are idempotent, and per-batch partial
results are written to a partition named by the batch id and replaced on
replay.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from tillroll.functions.dates import purchase_day, purchase_year
from tillroll.functions.money import MONEY
from tillroll.operators import pricing, reports
from tillroll.operators.quality import utc_day
from tillroll.sources.tables import RetailTables, drop_incomplete_rows

STREAM_FACT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "product_id",
    "quantity",
    "total_price_after_discount_tax",
    "is_returned",
    "total_price_after_discount_tax_return_check",
]


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of Parquet files typed by ``schema`` plus ``received_at``.

    Incomplete rows (a null declared column) are dropped as on load.
    """
    full = StructType(list(schema.fields)).add("received_at", TimestampType())
    reader = spark.readStream.schema(full)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return drop_incomplete_rows(reader.parquet(path), [f.name for f in schema.fields])


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_priced_line_items(
    baskets: DataFrame, static: RetailTables, output: str, checkpoint: str
) -> None:
    """Price baskets as they land and append the lines to a Parquet fact.

    ``baskets`` is a stream of loaded basket rows; ``static`` supplies the
    dimensions, promotion rules and returns.  Runs until the landed files
    are processed.
    """
    stream = baskets.withColumn("year", purchase_year("date"))
    tables = RetailTables(static.customers, static.products, static.promotions, stream, static.returns)
    fact = pricing.publish_amounts(pricing.priced_lines(tables)).select(*STREAM_FACT_COLUMNS)
    query = (
        fact.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
    _await(query)


def _rewrite_each_batch(result: DataFrame, output: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def stream_regional_performance(
    baskets: DataFrame, static: RetailTables, output: str, checkpoint: str, threshold: float = 3000.0
) -> None:
    """Keep the regional sales, tax and performance report current.

    Sums are kept in the streaming state (checkpointed), and the whole
    report, one row per region and year, is rewritten after each batch.
    """
    stream = baskets.withColumn("year", purchase_year("date"))
    tables = RetailTables(static.customers, static.products, static.promotions, stream, static.returns)
    report = reports.regional_performance(pricing.priced_lines(tables), threshold)
    _rewrite_each_batch(report, output, checkpoint)


def line_totals(static: RetailTables) -> DataFrame:
    """Billed amount per (basket, product) over lines priced without returns."""
    return pricing.lines_before_returns(static).groupBy("transaction_id", "product_id").agg(
        F.sum("total_price_after_discount_tax").alias("refund"), F.count("*").alias("lines")
    )


def stream_refunds_by_return_day(
    returns: DataFrame, static: RetailTables, output: str, checkpoint: str
) -> None:
    """Keep what :func:`refunds_from_partials` adds up current while returns stream in.

    A batch of returns prices only the baskets that it names, however long the
    history is, and writes its sums per UTC landing day to ``output/batch_id=N``.
    """

    def daily_refunds(batch: DataFrame) -> DataFrame:
        named = static.transactions.join(batch.select("transaction_id").distinct(), "transaction_id", "left_semi")
        totals = line_totals(replace(static, transactions=named)).withColumnRenamed("product_id", "return_product_id")
        matched = batch.join(totals, ["transaction_id", "return_product_id"], "left")
        return matched.groupBy(utc_day("received_at").alias("day")).agg(
            F.count("*").alias("returns"), F.count("lines").alias("matched_returns"), F.sum("refund").alias("refund")
        )

    _write_partials(returns, daily_refunds, output, checkpoint)


def refunds_from_partials(spark: SparkSession, output: str) -> DataFrame:
    """Refunds owed per UTC landing day of returns, at the lines' billed amount.

    No refund to add up (no match, or only lines without an amount) is 0.
    """
    schema = "day date, returns bigint, matched_returns bigint, refund decimal(38,2), batch_id int"
    refund = F.coalesce(F.round(F.sum("refund"), 2), F.lit(0).cast(MONEY)).cast("double")
    return spark.read.schema(schema).parquet(output).groupBy("day").agg(
        F.sum("returns").alias("returns"), F.sum("matched_returns").alias("matched_returns"), refund.alias("refund_amount")
    )


def _write_partials(stream: DataFrame, summed: Callable[[DataFrame], DataFrame], output: str, checkpoint: str) -> None:
    """Write ``summed`` of each batch to a partition of its own, which a repeated batch replaces."""

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            (
                summed(batch)
                .withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(output)
            )
        finally:
            batch.unpersist()

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def _landed_sales(batch: DataFrame, static: RetailTables) -> DataFrame:
    """Basket rows and kept sales per landing time and purchase day."""
    baskets = batch.withColumn("year", purchase_year("date")).where("year IS NOT NULL")
    tables = RetailTables(static.customers, static.products, static.promotions, baskets, static.returns)
    fact = pricing.lines_with_returns(tables, "received_at").withColumn("day", purchase_day("date"))
    kept = fact.groupBy("received_at", "day").agg(F.sum("total_price_after_discount_tax_return_check").alias("kept_sum"))
    rows = baskets.withColumn("day", purchase_day("date")).groupBy("received_at", "day").agg(F.count("*").alias("landed_rows"))
    return rows.join(kept, ["received_at", "day"], "left")


def stream_daily_sales_watermark(baskets: DataFrame, static: RetailTables, output: str, checkpoint: str) -> None:
    """Keep what :func:`daily_sales_from_partials` needs up to date while baskets stream in.

    Whether a row is too late depends on its landing time and purchase day alone.  Each
    batch therefore prices all its rows and writes sums per landing time and day to
    ``output/batch_id=N``; which of them count is decided on reading, when files that
    arrived out of order are there too.
    """
    _write_partials(baskets, lambda batch: _landed_sales(batch, static), output, checkpoint)


def daily_sales_from_partials(spark: SparkSession, output: str, delay_days: int = 7) -> DataFrame:
    """Daily kept sales without baskets that landed too late: one row per day with a counted row.

    A row counts if its purchase day is at most ``delay_days`` before the newest
    purchase day among rows that landed strictly earlier, however the stream was cut
    into files and batches.  The running maximum is taken per landing hour and then
    across hours, so no window spans the whole history.
    """
    landed = spark.read.schema("received_at timestamp, day date, landed_rows bigint, kept_sum decimal(38,2), batch_id int").parquet(output)
    landed = landed.withColumn("hour", F.date_trunc("hour", "received_at"))
    times = landed.groupBy("hour", "received_at").agg(F.max("day").alias("newest"))
    in_hour = Window.partitionBy("hour").orderBy("received_at").rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy("hour").agg(F.max("newest").alias("newest")).select("hour", F.max("newest").over(across).alias("before_hour"))
    times = times.withColumn("before", F.max("newest").over(in_hour)).join(hours, "hour")
    latest = times.select("hour", "received_at", F.greatest("before", "before_hour").alias("latest"))
    counted = F.col("latest").isNull() | (F.col("day") >= F.date_sub("latest", delay_days))
    days = landed.join(latest, ["hour", "received_at"]).groupBy("day").agg(
        F.round(F.sum(F.when(counted, F.col("kept_sum"))), 2).cast("double").alias("kept_sales"),
        F.sum(F.when(counted, 0).otherwise(F.col("landed_rows"))).alias("dropped_rows"),
        F.max(counted).alias("any_counted"),
    )
    return days.where("any_counted").drop("any_counted")


# Oracle SQL (DuckDB dialect) for the streaming jobs' end states, appended
# to the fact's WITH list from the pricing module (``totalled`` holds the
# lines priced before returns, ``fact`` the full fact).
STREAM_PRICED_LINE_ITEMS_SQL = """
SELECT transaction_id, customer_id, product_id, quantity,
       CAST(total_price_after_discount_tax AS DOUBLE) AS total_price_after_discount_tax,
       is_returned,
       CAST(total_price_after_discount_tax_return_check AS DOUBLE)
         AS total_price_after_discount_tax_return_check
FROM fact
"""

STREAM_REFUNDS_BY_RETURN_DAY_SQL = """
, line_sums AS (SELECT transaction_id, product_id, SUM(total) AS refund
                FROM totalled GROUP BY 1, 2),
landed AS (SELECT transaction_id, return_product_id, received_at FROM return_products
           WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
             AND return_product_id IS NOT NULL)
SELECT CAST(r.received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS returns,
       count(l.transaction_id) AS matched_returns,
       CAST(coalesce(ROUND(SUM(l.refund), 2), 0) AS DOUBLE) AS refund_amount
FROM landed r LEFT JOIN line_sums l
  ON l.transaction_id = r.transaction_id AND l.product_id = r.return_product_id
GROUP BY 1
"""
