"""Queries over a folder of landed tables.

Each function takes a session and the folder holding the retail tables
(``<root>/<table>.parquet``, with the declared schemas in
``source_schemas``) and returns the query's DataFrame.  Queries that keep a
table write it under the session's checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, pricing, reports
from tillroll.sources import tables


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return pricing.priced_lines(tables.load_sources(spark, root))


def priced_line_items(spark: SparkSession, root: str) -> DataFrame:
    return pricing.priced_line_items(tables.load_sources(spark, root))


def sales_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_transaction(_fact(spark, root))


def tax_by_transaction(spark: SparkSession, root: str) -> DataFrame:
    return reports.tax_by_transaction(_fact(spark, root))


def daily_sales_and_tax(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales_and_tax(_fact(spark, root))


def customer_yearly_spend(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_yearly_spend(_fact(spark, root))


def product_sales_and_tax(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_sales_and_tax(_fact(spark, root))


def sales_by_tax_bracket(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_tax_bracket(_fact(spark, root))


def promotion_sales_by_membership(spark: SparkSession, root: str) -> DataFrame:
    return reports.promotion_sales_by_membership(_fact(spark, root))


def customer_spend_segments(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_spend_segments(_fact(spark, root))


def customer_brand_habits(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_brand_habits(_fact(spark, root))


def regional_performance(spark: SparkSession, root: str) -> DataFrame:
    return reports.regional_performance(_fact(spark, root))


def _transactions(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_transactions(spark, root)


def multi_product_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.multi_product_baskets(_transactions(spark, root))


def common_product_sets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.common_product_sets(_transactions(spark, root))


def common_brand_sets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.common_brand_sets(_transactions(spark, root), tables.load_products(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_size_distribution(_transactions(spark, root))


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return baskets.product_pair_counts(_transactions(spark, root))


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.frequent_itemsets(_transactions(spark, root))


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    return baskets.association_rules(_transactions(spark, root))


def co_purchase_components(spark: SparkSession, root: str) -> DataFrame:
    return baskets.co_purchase_components(_transactions(spark, root))


def load_customers(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_customers(spark, root)


def load_products(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_products(spark, root)


def load_promotion_rules(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_promotion_rules(spark, root)


def load_transactions(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_transactions(spark, root)


def load_returns(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_returns(spark, root)


def _analytics():
    from tillroll.operators import analytics

    return analytics


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().customer_rfm(_fact(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().cohort_retention(_fact(spark, root))


def regional_yoy_growth(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().regional_yoy_growth(_fact(spark, root))


def top_products_by_region(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().top_products_by_region(_fact(spark, root))


def running_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().running_customer_spend(_fact(spark, root))


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().repeat_purchase_gaps(_fact(spark, root))


def sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().sales_rollup(_fact(spark, root))


def monthly_sales_by_level_pivot(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().monthly_sales_by_level_pivot(_fact(spark, root))


def product_return_rates(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().product_return_rates(_fact(spark, root))


def promotion_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    t = tables.load_sources(spark, root)
    return _analytics().promotion_effectiveness(pricing.priced_lines(t), t.promotions)


def monthly_tax_by_rate(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().monthly_tax_by_rate(_fact(spark, root))


def daily_sales_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().daily_sales_moving_average(_fact(spark, root))


def new_vs_returning_customers(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().new_vs_returning_customers(_fact(spark, root))


def distinct_customers_by_region_year(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().distinct_customers_by_region_year(_fact(spark, root))


def basket_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().basket_price_bands(_fact(spark, root))


def membership_mix_by_region(spark: SparkSession, root: str) -> DataFrame:
    return _analytics().membership_mix_by_region(tables.load_customers(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.operators import approx

    return approx.approx_distinct_customers(_fact(spark, root))


def approx_basket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.operators import approx

    return approx.approx_basket_value_quantiles(_fact(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.operators import approx

    return approx.approx_top_products(_fact(spark, root))


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    """The whole job, publishing under a fresh folder of the checkpoint root."""
    from tillroll.plans import job, storage

    return job.run_all_reports(spark, root, storage.scratch_path(spark, "reports"))


def _quality():
    from tillroll.operators import quality

    return quality


def validate_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write good and quarantined rows as a table, and list the quarantined ones."""
    from tillroll.plans import storage

    _, quarantined = _quality().validate_transactions(
        tables.read_raw(spark, root, "transactions"),
        tables.load_customers(spark, root),
        tables.load_products(spark, root),
        storage.scratch_path(spark, "validated-baskets"),
    )
    return quarantined


def invalid_products(spark: SparkSession, root: str) -> DataFrame:
    return _quality().invalid_products(tables.read_raw(spark, root, "products"))


def unmatched_line_items(spark: SparkSession, root: str) -> DataFrame:
    return _quality().unmatched_line_items(
        tables.load_transactions(spark, root),
        tables.load_customers(spark, root),
        tables.load_products(spark, root),
    )


def unmatched_returns(spark: SparkSession, root: str) -> DataFrame:
    return _quality().unmatched_returns(
        tables.load_returns(spark, root), tables.load_transactions(spark, root)
    )


def return_customer_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return _quality().return_customer_mismatch(
        tables.load_returns(spark, root), tables.load_transactions(spark, root)
    )


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    names = ["customers", "products", "promotions", "transactions"]
    return _quality().duplicate_keys({n: tables.read_raw(spark, root, n) for n in names})


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write the table without re-sent copies and read it back."""
    from tillroll.plans import storage

    return storage.stored(_quality().dedupe_transactions(tables.read_raw(spark, root, "transactions")), "baskets")


def overlapping_promotions(spark: SparkSession, root: str) -> DataFrame:
    return _quality().overlapping_promotions(tables.load_promotion_rules(spark, root))


def nonstandard_membership_levels(spark: SparkSession, root: str) -> DataFrame:
    return _quality().nonstandard_membership_levels(
        tables.read_raw(spark, root, "customers"), tables.read_raw(spark, root, "promotions")
    )


def purchase_history_drift(spark: SparkSession, root: str) -> DataFrame:
    return _quality().purchase_history_drift(tables.load_customers(spark, root), _fact(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return _quality().late_arrival_report(tables.read_raw(spark, root, "transactions"))


def declared_schema_columns(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.sources.schemas import declared_schema_columns as columns

    return columns(tables.read_raw(spark, root, "source_schemas"))


def _landing(spark: SparkSession, root: str):
    from tillroll.sources.schemas import read_declared_schemas

    schema = read_declared_schemas(tables.read_raw(spark, root, "source_schemas"))["transactions"]
    return tables.read_raw(spark, root, "landing_lines"), schema


def parse_landing_transactions(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.sources.landing import parse_landing_lines

    return parse_landing_lines(*_landing(spark, root))


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected lines to a quarantine table and read it back."""
    from tillroll.plans import storage
    from tillroll.sources.landing import landing_rejects as rejects

    return storage.stored(rejects(*_landing(spark, root)), "rejected-lines")


def _stream_source(spark: SparkSession, root: str, name: str) -> str:
    # A landed table is a folder of files or a single file; a single file
    # is streamed through a pattern that matches exactly it.
    from tillroll.plans import storage

    path = tables.table_path(root, name)
    fs, p = storage._fs(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def _stream_inputs(spark: SparkSession, root: str, name: str):
    from tillroll.sources.schemas import read_declared_schemas
    from tillroll.streaming import jobs

    schemas = read_declared_schemas(tables.read_raw(spark, root, "source_schemas"))
    stream = jobs.read_stream(spark, _stream_source(spark, root, name), schemas[name])
    return stream, tables.load_sources(spark, root, schemas)


def stream_priced_line_items(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.plans import storage
    from tillroll.streaming import jobs

    work = storage.scratch_path(spark, "stream-fact")
    stream, static = _stream_inputs(spark, root, "transactions")
    jobs.stream_priced_line_items(stream.drop("received_at"), static, f"{work}/fact", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/fact")


def stream_regional_performance(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.plans import storage
    from tillroll.streaming import jobs

    work = storage.scratch_path(spark, "stream-regional")
    stream, static = _stream_inputs(spark, root, "transactions")
    jobs.stream_regional_performance(stream.drop("received_at"), static, f"{work}/report", f"{work}/checkpoint")
    return reports.regional_performance_order(spark.read.parquet(f"{work}/report"))


def stream_refunds_by_return_day(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.plans import storage
    from tillroll.streaming import jobs

    work = storage.scratch_path(spark, "stream-refunds")
    stream, static = _stream_inputs(spark, root, "return_products")
    jobs.stream_refunds_by_return_day(stream, static, f"{work}/partials", f"{work}/checkpoint")
    return jobs.refunds_from_partials(spark, f"{work}/partials")


def stream_daily_sales_watermark(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.plans import storage
    from tillroll.streaming import jobs

    work = storage.scratch_path(spark, "stream-watermark")
    stream, static = _stream_inputs(spark, root, "transactions")
    jobs.stream_daily_sales_watermark(stream, static, f"{work}/partials", f"{work}/checkpoint")
    return jobs.daily_sales_from_partials(spark, f"{work}/partials")


def _declared(spark: SparkSession, root: str):
    from tillroll.sources.schemas import read_declared_schemas

    return read_declared_schemas(tables.read_raw(spark, root, "source_schemas"))


def upsert_late_returns(spark: SparkSession, root: str, cutoff: str = "2024-07-01") -> DataFrame:
    """Build the stored fact with returns landed before ``cutoff``, then merge
    the later returns quarter by quarter, in landing order."""
    from tillroll.plans import incremental, storage
    from tillroll.streaming.jobs import STREAM_FACT_COLUMNS

    schemas = _declared(spark, root)
    loaded = tables.load_sources(spark, root, schemas)
    names = [f.name for f in schemas["return_products"].fields]
    returns = incremental.loaded_with_arrival(tables.read_raw(spark, root, "return_products"), names)
    store = incremental.FactStore(spark, storage.scratch_path(spark, "fact-store"), files_per_month=1)
    store.build(loaded, returns, cutoff)
    for start, end in incremental.landing_windows(returns, cutoff, "quarter"):
        store.merge_returns(returns, start, end)
    return store.read().select(*STREAM_FACT_COLUMNS).transform(pricing.publish_amounts)


def incremental_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Customer yearly spend maintained batch by batch of landing days.

    The history is taken as one batch, and each of the last seven days as one more."""
    from tillroll.plans import incremental, storage

    schemas = _declared(spark, root)
    dims = tables.load_sources(spark, root, schemas)
    tx_cols = [f.name for f in schemas["transactions"].fields]
    ret_cols = [f.name for f in schemas["return_products"].fields]
    baskets = incremental.baskets_with_year(
        incremental.loaded_with_arrival(tables.read_raw(spark, root, "transactions"), tx_cols)
    )
    returns = incremental.loaded_with_arrival(tables.read_raw(spark, root, "return_products"), ret_cols)
    ends = incremental.closed_days(baskets.select("received_at").unionAll(returns.select("received_at")))
    work = storage.scratch_path(spark, "customer-spend")
    return incremental.customer_spend_in_batches(spark, dims, baskets, returns, work, ends)


def append_landing_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Seed a basket store from the table, append the landed files once."""
    from tillroll.plans import incremental, storage

    schema = _declared(spark, root)["transactions"]
    store = incremental.TransactionStore(spark, storage.scratch_path(spark, "basket-store"))
    store.initialise(tables.read_raw(spark, root, "transactions"))
    store.append(tables.read_raw(spark, root, "landing_lines"), schema)
    return store.read()


def customer_segments_kmeans(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.operators import models

    return models.customer_segments_kmeans(_fact(spark, root))


def return_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out lines scored by the return model trained on the other lines."""
    from tillroll.operators import models

    return models.scored_returns(_fact(spark, root))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.operators import models

    return models.product_recommendations(_fact(spark, root))


def weekly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.operators import models

    return models.weekly_demand_forecast(models.units_sold(_transactions(spark, root)))


# --- the pricing job step by step -----------------------------------------------------
# Each step is the fact built up to and including that operator, so a user
# can inspect any stage of the chain over the whole tables.


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Basket rows with every declared column set (NaN counts as unset)."""
    schema = _declared(spark, root)["transactions"]
    raw = tables.scan_declared(spark, tables.table_path(root, "transactions"), schema)
    return tables.drop_incomplete_rows(raw)


def explode_promotions(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_promotion_rules(spark, root)


def transaction_year(spark: SparkSession, root: str) -> DataFrame:
    return tables.load_transactions(spark, root)


def explode_line_items(spark: SparkSession, root: str) -> DataFrame:
    return pricing.explode_line_items(tables.load_transactions(spark, root))


def join_customers(spark: SparkSession, root: str) -> DataFrame:
    return pricing.customer_lines(tables.load_sources(spark, root))


def join_products(spark: SparkSession, root: str) -> DataFrame:
    return pricing.join_products(join_customers(spark, root), tables.load_products(spark, root))


def line_gross_amount(spark: SparkSession, root: str) -> DataFrame:
    return pricing.publish_amounts(pricing.line_gross_amount(join_products(spark, root)))


def _lines_with_promotions(spark: SparkSession, root: str) -> DataFrame:
    t = tables.load_sources(spark, root)
    products = pricing.with_promotion_rules(t.products, t.promotions)
    lines = pricing.customer_lines(t).transform(pricing.join_products, products)
    return lines.transform(pricing.join_promotions).transform(pricing.line_gross_amount)


def join_promotions(spark: SparkSession, root: str) -> DataFrame:
    return pricing.publish_amounts(_lines_with_promotions(spark, root))


def line_discount(spark: SparkSession, root: str) -> DataFrame:
    return pricing.publish_amounts(pricing.line_discount(_lines_with_promotions(spark, root)))


def line_tax(spark: SparkSession, root: str) -> DataFrame:
    return pricing.publish_amounts(pricing.lines_before_returns(tables.load_sources(spark, root)))


def join_returns(spark: SparkSession, root: str) -> DataFrame:
    lines = pricing.lines_with_return_counts(tables.load_sources(spark, root))
    return pricing.publish_amounts(pricing.join_returns(lines).drop("return_count"))


def line_return_adjustment(spark: SparkSession, root: str) -> DataFrame:
    return priced_line_items(spark, root)


def discount_view(spark: SparkSession, root: str) -> DataFrame:
    return pricing.discount_view(priced_line_items(spark, root))


def returns_view(spark: SparkSession, root: str) -> DataFrame:
    return pricing.returns_view(priced_line_items(spark, root))


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by each of the five loaders."""
    t = tables.load_sources(spark, root)
    parts = [
        ("customers", t.customers),
        ("products", t.products),
        ("promotions", t.promotions),
        ("transactions", t.transactions),
        ("return_products", t.returns),
    ]
    out = None
    for name, df in parts:
        counted = df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def sink_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish the per-basket sales report as JSON Lines and read it back."""
    from tillroll.plans import storage
    from tillroll.sinks.json_sink import publish_json, read_published

    report = reports.sales_by_transaction(_fact(spark, root))
    out = storage.scratch_path(spark, "sink-json")
    publish_json(report, out, "sales_agg_by_transactions_df")
    return read_published(spark, out, "sales_agg_by_transactions_df", report.schema)


def _returns_with_arrival(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.plans import incremental

    names = [f.name for f in _declared(spark, root)["return_products"].fields]
    return incremental.loaded_with_arrival(tables.read_raw(spark, root, "return_products"), names)


def refund_lag_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Days from purchase to a return's landing, per landing month."""
    return _quality().refund_lag_by_month(_returns_with_arrival(spark, root), tables.load_transactions(spark, root))


def refund_lag_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Days from purchase to a return's landing, per product."""
    return _quality().refund_lag_by_product(_returns_with_arrival(spark, root), tables.load_transactions(spark, root))


def _dated_lines(spark: SparkSession, root: str) -> DataFrame:
    from tillroll.operators import dated_pricing

    loaded = tables.load_sources(spark, root)
    landed = (tables.read_raw(spark, root, name) for name in ("product_prices", "promotion_periods", "return_quantities"))
    return dated_pricing.dated_lines(loaded.transactions, loaded.customers, loaded.promotions, *landed)


def price_lines_by_purchase_day(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines with the price, tax rate and promotions valid on their day, refunding only returned units."""
    from tillroll.operators import dated_pricing

    return dated_pricing.publish_dated_lines(_dated_lines(spark, root))


def promotion_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Kept sales of promoted products before, during and after each promotion period, per membership level."""
    from tillroll.operators import dated_pricing
    from tillroll.plans import storage

    daily = storage.stored(dated_pricing.daily_kept_sales(_dated_lines(spark, root)), "daily-sales")
    rules = tables.load_promotion_rules(spark, root)
    return dated_pricing.promotion_uplift(daily, rules, tables.read_raw(spark, root, "promotion_periods"))


def restate_closed_months(spark: SparkSession, root: str) -> DataFrame:
    """Sales of each month as its closed books had them, and as they are known now."""
    from dataclasses import replace

    from tillroll.operators import month_close
    from tillroll.plans import incremental

    names = [f.name for f in _declared(spark, root)["transactions"].fields]
    baskets = incremental.loaded_with_arrival(tables.read_raw(spark, root, "transactions"), names)
    loaded = tables.load_sources(spark, root)
    loaded = replace(loaded, transactions=incremental.baskets_with_year(baskets), returns=_returns_with_arrival(spark, root))
    return month_close.restate_closed_months(loaded)


def reconcile_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publish the reports, read them back, and compare their totals with those of the fact."""
    from tillroll.plans import job, reconcile, storage

    output_root = storage.scratch_path(spark, "reports")
    loaded = tables.load_sources(spark, root)
    fact = storage.stored(job.report_fact(loaded), "report-fact")
    job.publish_fact_reports(spark, fact, loaded.transactions, output_root)
    return reconcile.reconcile_reports(spark, output_root, fact)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """What each customer can be expected to spend in the next year."""
    from tillroll.operators import lifetime_value

    return lifetime_value.customer_lifetime_value(_fact(spark, root))


def price_response(spark: SparkSession, root: str) -> DataFrame:
    """Average price and units of each product that changed its price, and how units respond to price."""
    from tillroll.operators import price_response as response
    from tillroll.plans import storage

    daily = storage.stored(response.daily_units(tables.load_transactions(spark, root)), "daily-units")
    return response.price_response(daily, tables.read_raw(spark, root, "product_prices"))


def unusual_sales_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a region sold far more or less than around the same weekdays."""
    from tillroll.operators import unusual_days
    from tillroll.plans import storage

    daily = storage.stored(unusual_days.regional_daily_sales(_fact(spark, root)), "regional-days")
    return unusual_days.unusual_sales_days(daily)


def similar_products(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share many of their customers."""
    from tillroll.operators import similar_products as similar
    from tillroll.plans import storage

    return similar.similar_products(storage.stored(similar.purchases(tables.load_transactions(spark, root)), "purchases"))


def publish_report_changes(spark: SparkSession, root: str, cutoff: str = "2024-12-01 00:00:00 UTC") -> DataFrame:
    """Publish what changed in each report since it was run on the baskets and returns landed before ``cutoff``."""
    from dataclasses import replace

    from tillroll.plans import incremental, job, report_changes, storage

    names = [f.name for f in _declared(spark, root)["transactions"].fields]
    landed = incremental.loaded_with_arrival(tables.read_raw(spark, root, "transactions"), names)
    before = F.col("received_at") < F.lit(cutoff).cast("timestamp")
    now = tables.load_sources(spark, root)
    arrived = replace(now, transactions=incremental.baskets_with_year(landed), returns=_returns_with_arrival(spark, root))
    then_fact, now_fact = report_changes.earlier_and_current_facts(arrived, before)
    previous, current, changes = (storage.scratch_path(spark, f"reports-{part}") for part in ("previous", "current", "changes"))
    job.publish_fact_reports(spark, then_fact, arrived.transactions.where(before), previous)
    job.publish_fact_reports(spark, now_fact, now.transactions, current)
    return report_changes.publish_report_changes(spark, report_changes.report_schemas(now), previous, current, changes)


def customer_identity_matches(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of customer ids with nearly equal names and much the same purchase history."""
    from tillroll.operators import customer_matches

    return customer_matches.customer_identity_matches(tables.load_customers(spark, root))


def tax_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """Baskets to audit, drawn in proportion to their tax."""
    from tillroll.operators import tax_audit

    return tax_audit.tax_audit_sample(reports.tax_by_transaction(_fact(spark, root)))
