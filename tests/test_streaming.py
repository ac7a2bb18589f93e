"""Streaming jobs end where the batch jobs do."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import as_bag, assert_same_bag
from tillroll.functions.dates import purchase_day
from tillroll.operators import pricing
from tillroll.plans import folder_queries as q
from tillroll.sources import tables
from tillroll.sources.schemas import read_declared_schemas
from tillroll.streaming import jobs


def test_stream_fact_equals_batch_fact(spark, sf001):
    got = q.stream_priced_line_items(spark, sf001)
    want = q.priced_line_items(spark, sf001).select(*jobs.STREAM_FACT_COLUMNS)
    assert as_bag(got.collect()) == as_bag(want.collect())


def test_stream_regional_report_equals_batch_report(spark, odd):
    got = q.stream_regional_performance(spark, odd).collect()
    want = q.regional_performance(spark, odd).collect()
    assert as_bag(got) == as_bag(want)


def test_stream_refunds_match_oracle(spark, sf001):
    sql = pricing.PRICED_LINES_SQL_CTE + jobs.STREAM_REFUNDS_BY_RETURN_DAY_SQL
    assert_same_bag(q.stream_refunds_by_return_day(spark, sf001), sf001, sql)


def test_refunds_do_not_depend_on_batches(spark, sf001, scratch_dir):
    """Returns of one day and basket in several files, each a batch of its own."""
    static = tables.load_sources(spark, sf001)
    raw = tables.read_raw(spark, sf001, "return_products")
    raw.repartition(4).write.parquet(f"{scratch_dir}/landed")
    names = [f for f in raw.schema.fields if f.name in static.returns.columns]
    stream = jobs.read_stream(spark, f"{scratch_dir}/landed", T.StructType(names), max_files_per_trigger=1)
    jobs.stream_refunds_by_return_day(stream, static, f"{scratch_dir}/sums", f"{scratch_dir}/checkpoint")
    assert spark.read.parquet(f"{scratch_dir}/sums").select("batch_id").distinct().count() == 4
    sql = pricing.PRICED_LINES_SQL_CTE + jobs.STREAM_REFUNDS_BY_RETURN_DAY_SQL
    assert_same_bag(jobs.refunds_from_partials(spark, f"{scratch_dir}/sums"), sf001, sql)


def _watermark_brute_force(spark, root):
    raw = (
        tables.read_raw(spark, root, "transactions")
        .na.drop(subset=["transaction_id", "customer_id", "date", "items"])
        .withColumn("day", purchase_day("date"))
        .where(F.col("day").isNotNull())
        .withColumn("rid", F.monotonically_increasing_id())
    )
    rows = raw.select("rid", "received_at", "day").collect()
    by_ts = defaultdict(list)
    for r in rows:
        by_ts[r.received_at].append(r)
    latest, counted, dropped = None, set(), Counter()
    for ts in sorted(by_ts):
        for r in by_ts[ts]:
            if latest is None or r.day >= latest - dt.timedelta(days=7):
                counted.add(r.rid)
            else:
                dropped[r.day] += 1
        top = max(r.day for r in by_ts[ts])
        latest = top if latest is None else max(latest, top)
    keep = raw.where(F.col("rid").isin(list(counted))).drop("rid", "day", "received_at")
    t = tables.load_sources(spark, root)
    fact = pricing.priced_lines(
        tables.RetailTables(t.customers, t.products, t.promotions, tables.transaction_year(keep), t.returns)
    )
    kept = {
        r.day: r.k
        for r in fact.groupBy(purchase_day("date").alias("day"))
        .agg(F.round(F.sum("total_price_after_discount_tax_return_check"), 2).cast("double").alias("k"))
        .collect()
    }
    counted_days = {r.day for r in rows if r.rid in counted}
    return {d: (kept.get(d), dropped.get(d, 0)) for d in counted_days}


def test_stream_watermark_matches_per_row_rule(spark, sf001):
    want = _watermark_brute_force(spark, sf001)
    got = {r.day: (r.kept_sales, r.dropped_rows) for r in q.stream_daily_sales_watermark(spark, sf001).collect()}
    assert got == want
    assert sum(v[1] for v in want.values()) > 0


def test_stream_watermark_is_the_same_over_many_batches_and_a_restart(spark, sf001, scratch_dir):
    # Land the baskets as five files in received_at order, stream one file per
    # batch, stop after two batches and restart from the checkpoint.
    raw = tables.read_raw(spark, sf001, "transactions")
    ordered = raw.withColumn("slice", F.ntile(5).over(Window.orderBy("received_at")))
    landing = os.path.join(scratch_dir, "landing")
    for i in range(1, 6):
        ordered.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(f"{landing}/part{i}")
    schemas = read_declared_schemas(tables.read_raw(spark, sf001, "source_schemas"))
    static = tables.load_sources(spark, sf001, schemas)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    # What a job that stopped in its very first write leaves behind.
    os.makedirs(os.path.join(out, "_temporary", "0"))
    stream = jobs.read_stream(spark, f"{landing}/part[12]", schemas["transactions"], 1)
    jobs.stream_daily_sales_watermark(stream, static, out, ck)
    stream = jobs.read_stream(spark, f"{landing}/part*", schemas["transactions"], 1)
    jobs.stream_daily_sales_watermark(stream, static, out, ck)
    got = {r.day: (r.kept_sales, r.dropped_rows) for r in jobs.daily_sales_from_partials(spark, out).collect()}
    assert got == _watermark_brute_force(spark, sf001)
    assert spark.read.parquet(out).select("batch_id").distinct().count() == 5


def _land_in_order(spark, root, folder, parts=4):
    # The baskets table split into files by arrival order, as they would land.
    raw = tables.read_raw(spark, root, "transactions")
    ordered = raw.withColumn("slice", F.ntile(parts).over(Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        ordered.where(F.col("slice") == i).drop("slice").coalesce(1).write.parquet(f"{folder}/part{i}")


def test_stream_fact_restarts_without_loss_or_duplicates(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land_in_order(spark, sf001, landing)
    schemas = read_declared_schemas(tables.read_raw(spark, sf001, "source_schemas"))
    static = tables.load_sources(spark, sf001, schemas)
    out, ck = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "ck")
    first = jobs.read_stream(spark, f"{landing}/part[12]", schemas["transactions"], 1)
    jobs.stream_priced_line_items(first.drop("received_at"), static, out, ck)
    rest = jobs.read_stream(spark, f"{landing}/part*", schemas["transactions"], 1)
    jobs.stream_priced_line_items(rest.drop("received_at"), static, out, ck)
    jobs.stream_priced_line_items(rest.drop("received_at"), static, out, ck)
    want = q.priced_line_items(spark, sf001).select(*jobs.STREAM_FACT_COLUMNS)
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(want.collect())


def test_stream_report_restarts_without_double_counting(spark, odd, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _land_in_order(spark, odd, landing, parts=3)
    schemas = read_declared_schemas(tables.read_raw(spark, odd, "source_schemas"))
    static = tables.load_sources(spark, odd, schemas)
    out, ck = os.path.join(scratch_dir, "report"), os.path.join(scratch_dir, "ck")
    first = jobs.read_stream(spark, f"{landing}/part1", schemas["transactions"], 1)
    jobs.stream_regional_performance(first.drop("received_at"), static, out, ck)
    rest = jobs.read_stream(spark, f"{landing}/part*", schemas["transactions"], 1)
    jobs.stream_regional_performance(rest.drop("received_at"), static, out, ck)
    want = q.regional_performance(spark, odd)
    assert as_bag(spark.read.parquet(out).collect()) == as_bag(want.collect())


def test_watermark_does_not_depend_on_files(spark, sf001, scratch_dir):
    """One landing time cut over two files, and files that arrive in the wrong order."""
    at = lambda text: dt.datetime.fromisoformat(text + "+00:00")
    item = spark.read.parquet(f"{sf001}/products.parquet").where("price > 1 AND tax_rate >= 0").dropna().first().product_id
    customer = spark.read.parquet(f"{sf001}/customers.parquet").dropna().first().customer_id
    rows = [
        ("a", "2024-01-01", at("2024-03-01 10:00:00")),
        ("b", "2024-03-01", at("2024-03-01 10:00:00")),
        ("c", "2024-02-20", at("2024-03-01 10:00:01")),
        ("d", "2024-02-25", at("2024-03-01 12:00:00")),
        ("e", "2024-01-05", at("2024-02-28 09:00:00")),
        ("f", "no day", at("2024-01-01 09:00:00")),
        ("g", "2024-01-05", at("2024-03-01 12:00:01")),
    ]
    schema = read_declared_schemas(tables.read_raw(spark, sf001, "source_schemas"))["transactions"]
    static = tables.load_sources(spark, sf001)
    results = []
    for name, files in {"one": [rows], "each": [[r] for r in rows], "backwards": [[r] for r in reversed(rows)]}.items():
        folder = f"{scratch_dir}/{name}"
        for part in files:
            baskets = [(i, customer, date, [(item, 1)], landed) for i, date, landed in part]
            full = T.StructType([*schema.fields, T.StructField("received_at", T.TimestampType())])
            by_name = [dict(zip(("transaction_id", "customer_id", "date", "items", "received_at"), b, strict=True)) for b in baskets]
            spark.createDataFrame(by_name, full).coalesce(1).write.mode("append").parquet(f"{folder}/landed")
            stream = jobs.read_stream(spark, f"{folder}/landed", schema)
            jobs.stream_daily_sales_watermark(stream, static, f"{folder}/sales", f"{folder}/checkpoint")
        results.append(sorted((str(r.day), r.kept_sales, r.dropped_rows) for r in jobs.daily_sales_from_partials(spark, f"{folder}/sales").collect()))
    assert results[0] == results[1] == results[2]
    assert [(day, dropped) for day, _, dropped in results[0]] == [("2024-01-01", 0), ("2024-01-05", 1), ("2024-02-25", 0), ("2024-03-01", 0)]
