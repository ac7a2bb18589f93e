"""Analyses of the priced fact: customers, cohorts, products and time.

All take the decimal fact of ``priced_lines``.  A line's ``day`` is the
calendar day its date string names (null when it names none).  Sums ignore
nulls, are exact and are rounded to cents half away from zero.

Wide groups are aggregated before any window: a window over a customer's
purchase days sees one row per day, not one per line, so even the store's
guest account stays a small partition.  Where a series over calendar days
is needed, it is built by shifting a day's value onto the following days and
aggregating, instead of a window over the whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, purchase_day
from tillroll.functions.money import MONEY, as_double, sum_cents, sum_cents_where

KEPT = "total_price_after_discount_tax_return_check"
TOTAL = "total_price_after_discount_tax"
TAX = "tax_amount"
NET = "total_price_after_discount"


def with_day(fact: DataFrame) -> DataFrame:
    """The fact with ``day``, the calendar day of its date string."""
    return fact.withColumn("day", purchase_day("date"))


def _months_between(later, earlier):
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def customer_rfm(fact: DataFrame, as_of: str | dt.date = "2024-12-31") -> DataFrame:
    """Recency, frequency and monetary value per customer as of ``as_of``."""
    as_of_day = F.lit(as_of).cast("date")
    out = with_day(fact).groupBy("customer_id").agg(
        F.max("day").alias("last_purchase_day"),
        F.count_distinct("transaction_id").alias("frequency"),
        sum_cents(KEPT).alias("monetary"),
    )
    return out.select(
        "customer_id",
        "last_purchase_day",
        F.datediff(as_of_day, "last_purchase_day").cast("int").alias("recency_days"),
        "frequency",
        as_double("monetary").alias("monetary"),
    )


def _active_months(fact: DataFrame) -> DataFrame:
    return (
        with_day(fact)
        .where(F.col("day").isNotNull())
        .select("customer_id", month_start("day").alias("month"))
        .distinct()
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-purchase-month cohort and months since."""
    active = _active_months(fact)
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    counted = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", _months_between(F.col("month"), F.col("cohort_month")).alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    return counted.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def regional_yoy_growth(fact: DataFrame) -> DataFrame:
    """Kept sales per region and year with growth over the year before."""
    sales = (
        fact.where(F.col("year").isNotNull())
        .groupBy("geographic_region", "year")
        .agg(sum_cents(KEPT).alias("sales"))
    )
    year_before = Window.partitionBy("geographic_region").orderBy("year").rangeBetween(-1, -1)
    out = sales.withColumn("prior_sales", F.max("sales").over(year_before)).select(
        "geographic_region",
        "year",
        as_double("sales").alias("sales"),
        as_double("prior_sales").alias("prior_sales"),
    )
    growth = F.when(
        F.col("prior_sales") != 0, (F.col("sales") - F.col("prior_sales")) / F.col("prior_sales")
    )
    return out.withColumn("growth", growth)


def top_products_by_region(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by kept sales per region and year.

    Ties go to the smaller product id; null sales sort last.  Spark pushes
    the ``rank <= k`` limit below the shuffle, so each task forwards at most
    ``k`` products per group.
    """
    sales = fact.groupBy("geographic_region", "year", "product_id").agg(
        sum_cents(KEPT).alias("sales")
    )
    w = Window.partitionBy("geographic_region", "year").orderBy(
        F.desc_nulls_last("sales"), F.asc("product_id")
    )
    ranked = sales.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "geographic_region", "year", F.col("rank").cast("int"), "product_id", as_double("sales").alias("sales")
    )


def _daily_customer(fact: DataFrame) -> DataFrame:
    return (
        with_day(fact)
        .where(F.col("day").isNotNull())
        .groupBy("customer_id", "day")
        .agg(sum_cents(KEPT).alias("day_sales"))
    )


def running_customer_spend(fact: DataFrame) -> DataFrame:
    """Each customer's kept spend per purchase day and cumulated to date."""
    daily = _daily_customer(fact)
    w = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "customer_id",
        "day",
        as_double("day_sales").alias("day_sales"),
        as_double(F.sum("day_sales").over(w)).alias("cumulative_sales"),
    )


def repeat_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Customers with two or more purchase days: count, mean and largest gap."""
    days = (
        with_day(fact).where(F.col("day").isNotNull()).select("customer_id", "day").distinct()
    )
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    out = gaps.groupBy("customer_id").agg(
        F.count("*").alias("purchase_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("gap").alias("max_gap_days"),
    )
    return out.where(F.col("purchase_days") >= 2).select(
        "customer_id",
        "purchase_days",
        (F.datediff("last_day", "first_day") / (F.col("purchase_days") - 1)).cast("double").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int"),
    )


_ROLLUP_LEVEL = {0: 0, 1: 1, 3: 2, 7: 3}


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Kept sales and lines from (region, level, year) up to a grand total.

    The fact is first reduced to exact unrounded sums per finest group, so
    the rollup's row expansion works on that small table.  Nulls in a
    grouping column stay their own group, told apart from rolled-up
    columns by the grouping level.
    """
    keys = ["geographic_region", "membership_level", "year"]
    base = fact.groupBy(*keys).agg(F.sum(KEPT).alias("s"), F.count("*").alias("n"))
    rolled = base.rollup(*keys).agg(
        F.grouping_id().alias("gid"), F.sum("s").alias("s"), F.sum("n").alias("lines")
    )
    level = F.lit(None).cast("int")
    for gid, lvl in _ROLLUP_LEVEL.items():
        level = F.when(F.col("gid") == gid, F.lit(lvl)).otherwise(level)
    return rolled.select(
        level.alias("grouping_level"),
        *keys,
        as_double(F.round("s", 2)).alias("sales"),
        F.col("lines").cast("long"),
    )


LEVELS = (("bronze", "Bronze"), ("silver", "Silver"), ("gold", "Gold"))


def monthly_sales_by_level_pivot(fact: DataFrame) -> DataFrame:
    """Kept sales per month with one column per membership level.

    The three standard levels are fixed columns; every other level string
    (wrong case, padded, unknown) adds to ``other``.
    """
    rows = with_day(fact).where(F.col("day").isNotNull()).withColumn("month", month_start("day"))
    level = F.col("membership_level")
    standard = level.isin([name for _, name in LEVELS])
    aggs = [as_double(sum_cents_where(level == name, KEPT)).alias(col) for col, name in LEVELS]
    aggs.append(as_double(sum_cents_where(~standard, KEPT)).alias("other"))
    return rows.groupBy("month").agg(*aggs)


def product_return_rates(fact: DataFrame) -> DataFrame:
    """Lines, returned lines, their share and the refunded amount per product."""
    out = fact.groupBy("product_id").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("is_returned"), 1)).alias("returned_lines"),
        sum_cents_where(F.col("is_returned"), TOTAL).alias("refunded"),
    )
    return out.select(
        "product_id",
        "lines",
        "returned_lines",
        (F.col("returned_lines") / F.col("lines")).alias("return_rate"),
        as_double("refunded").alias("refunded"),
    )


def promotion_effectiveness(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Lines, discount given, kept sales and customers per promotion.

    A line is attributed to every rule for its product at exactly its
    membership level with the line's own discount.  Promotions that priced
    no line report zeros.
    """
    keyed = rules.select(
        "promo_id",
        F.col("applicable_products").alias("product_id"),
        "membership_level",
        "discount",
    )
    attributed = fact.join(keyed, ["product_id", "membership_level", "discount"]).groupBy(
        "promo_id"
    ).agg(
        F.count("*").alias("lines"),
        sum_cents("discount_amount").alias("discount_given"),
        sum_cents(KEPT).alias("kept_sales"),
        F.count_distinct("customer_id").alias("customers"),
    )
    promos = rules.select("promo_id").distinct()
    out = promos.join(attributed, "promo_id", "left")
    return out.select(
        "promo_id",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce(as_double("discount_given"), F.when(F.col("lines").isNull(), 0.0)).alias("discount_given"),
        F.coalesce(as_double("kept_sales"), F.when(F.col("lines").isNull(), 0.0)).alias("kept_sales"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
    )


def monthly_tax_by_rate(fact: DataFrame) -> DataFrame:
    """Tax collected and refunded, and the taxable base, per month and rate."""
    rows = with_day(fact).withColumn("month", month_start("day"))
    kept = ~F.col("is_returned")
    out = rows.groupBy("month", "tax_rate").agg(
        sum_cents_where(kept, TAX).alias("tax_collected"),
        sum_cents_where(F.col("is_returned"), TAX).alias("tax_refunded"),
        sum_cents_where(kept, NET).alias("taxable_base"),
    )
    return out.select(
        "month",
        "tax_rate",
        *[as_double(c).alias(c) for c in ("tax_collected", "tax_refunded", "taxable_base")],
    )


def daily_sales_moving_average(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily kept sales and their trailing ``days``-day calendar average.

    Each day's sales are copied onto the ``days`` calendar days whose window
    holds it and summed there, so days without sales count as 0 and no
    window spans the whole table.
    """
    daily = (
        with_day(fact)
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.round(F.sum(F.coalesce(F.col(KEPT), F.lit(0).cast(MONEY))), 2).alias("kept_sales"))
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"),
        "kept_sales",
    )
    window_sums = spread.groupBy("day").agg(F.sum("kept_sales").alias("window_sum"))
    return daily.join(window_sums, "day").select(
        "day",
        as_double("kept_sales").alias("kept_sales"),
        (as_double("window_sum") / days).alias("avg_7d"),
    )


def new_vs_returning_customers(fact: DataFrame) -> DataFrame:
    """Buying customers per month, split into first-time and returning."""
    active = _active_months(fact)
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    flagged = active.join(first, "customer_id")
    is_new = F.col("month") == F.col("first_month")
    out = flagged.groupBy("month").agg(
        F.count("*").alias("active_customers"),
        F.count(F.when(is_new, 1)).alias("new_customers"),
    )
    return out.withColumn(
        "returning_customers", F.col("active_customers") - F.col("new_customers")
    )


def distinct_customers_by_region_year(fact: DataFrame) -> DataFrame:
    """Exact buying customers, baskets, lines and mean kept basket value
    per region and year."""
    out = fact.groupBy("geographic_region", "year").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("transaction_id").alias("baskets"),
        F.count("*").alias("lines"),
        F.sum(KEPT).alias("kept"),
    )
    return out.select(
        "geographic_region",
        "year",
        "customers",
        "baskets",
        "lines",
        (as_double("kept") / F.col("baskets")).alias("avg_basket_kept"),
    )


def basket_price_bands(fact: DataFrame, width: float = 500.0) -> DataFrame:
    """Baskets per region and band of basket value.

    A basket's value is what its lines in the region were billed, returned ones
    included; baskets without any amount are left out.  Bands are ``width`` wide
    and hold their upper end: ``band_from < value <= band_to``, and 0 is in the
    band from 0.  There is no top band.
    """
    baskets = fact.groupBy("geographic_region", "transaction_id").agg(F.sum(TOTAL).alias("value"))
    # In whole cents, so that no rounding moves a basket over an edge.
    cents, step = (F.col("value") * 100).cast("long"), round(width * 100)
    below = F.when(cents == 0, F.lit(0)).otherwise(cents - 1 - F.pmod(cents - 1, F.lit(step)))
    return (
        baskets.where("value IS NOT NULL")
        .groupBy("geographic_region", (below / 100).cast("double").alias("band_from"))
        .agg(F.count("*").alias("baskets"), F.round(F.sum("value"), 2).cast("double").alias("basket_value"))
        .select("geographic_region", "band_from", (F.col("band_from") + step / 100).alias("band_to"), "baskets", "basket_value")
    )


def membership_mix_by_region(customers: DataFrame) -> DataFrame:
    """Customers per region and exact membership level, and their share of
    the region's distinct customers."""
    mix = customers.groupBy("geographic_region", "membership_level").agg(
        F.count_distinct("customer_id").alias("customers")
    )
    region = customers.groupBy("geographic_region").agg(
        F.count_distinct("customer_id").alias("region_customers")
    )
    return mix.join(region, "geographic_region").select(
        "geographic_region",
        "membership_level",
        "customers",
        (F.col("customers") / F.col("region_customers")).alias("share"),
    )


# Oracle SQL (DuckDB dialect), each appended to the fact's WITH list
# from the pricing module; the fact there carries ``day`` already.
_K = "total_price_after_discount_tax_return_check"


def _sum_where(cond: str, x: str) -> str:
    return (
        f"CAST(ROUND(CASE WHEN count(*) FILTER (WHERE {cond}) = 0 THEN 0 "
        f"ELSE SUM({x}) FILTER (WHERE {cond}) END, 2) AS DOUBLE)"
    )


CUSTOMER_RFM_SQL = f"""
SELECT customer_id, max(day) AS last_purchase_day,
       CAST(date_diff('day', max(day), DATE '2024-12-31') AS INTEGER) AS recency_days,
       count(DISTINCT transaction_id) AS frequency,
       CAST(ROUND(SUM({_K}), 2) AS DOUBLE) AS monetary
FROM fact GROUP BY customer_id
"""

_ACTIVE_MONTHS_SQL = """
, act AS (SELECT DISTINCT customer_id, date_trunc('month', day)::DATE AS month
          FROM fact WHERE day IS NOT NULL),
first_month AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1)
"""

COHORT_RETENTION_SQL = _ACTIVE_MONTHS_SQL + """
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first_month GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month)
            AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM act a JOIN first_month c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2
"""

REGIONAL_YOY_GROWTH_SQL = f"""
, s AS (SELECT geographic_region, year, CAST(ROUND(SUM({_K}), 2) AS DOUBLE) AS sales
        FROM fact WHERE year IS NOT NULL GROUP BY 1, 2)
SELECT a.geographic_region, a.year, a.sales, b.sales AS prior_sales,
       CASE WHEN b.sales <> 0 THEN (a.sales - b.sales) / b.sales END AS growth
FROM s a LEFT JOIN s b ON a.geographic_region = b.geographic_region AND b.year = a.year - 1
"""

TOP_PRODUCTS_BY_REGION_SQL = f"""
, s AS (SELECT geographic_region, year, product_id, ROUND(SUM({_K}), 2) AS sales
        FROM fact GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT geographic_region, year,
         CAST(row_number() OVER (PARTITION BY geographic_region, year
                                 ORDER BY sales DESC NULLS LAST, product_id) AS INTEGER) AS rank,
         product_id, CAST(sales AS DOUBLE) AS sales
  FROM s) WHERE rank <= 10
"""

RUNNING_CUSTOMER_SPEND_SQL = f"""
, d AS (SELECT customer_id, day, ROUND(SUM({_K}), 2) AS day_sales
        FROM fact WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, day, CAST(day_sales AS DOUBLE) AS day_sales,
       CAST(SUM(day_sales) OVER (PARTITION BY customer_id ORDER BY day
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_sales
FROM d
"""

REPEAT_PURCHASE_GAPS_SQL = """
, d AS (SELECT DISTINCT customer_id, day FROM fact WHERE day IS NOT NULL),
g AS (SELECT customer_id, day,
             date_diff('day', lag(day) OVER (PARTITION BY customer_id ORDER BY day), day) AS gap
      FROM d)
SELECT customer_id, count(*) AS purchase_days,
       date_diff('day', min(day), max(day)) / (count(*) - 1) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
"""

SALES_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(geographic_region, membership_level, year)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       geographic_region, membership_level, year,
       CAST(ROUND(SUM({_K}), 2) AS DOUBLE) AS sales, count(*) AS lines
FROM fact GROUP BY ROLLUP (geographic_region, membership_level, year)
"""

MONTHLY_SALES_BY_LEVEL_PIVOT_SQL = f"""
SELECT date_trunc('month', day)::DATE AS month,
       {_sum_where("membership_level = 'Bronze'", _K)} AS bronze,
       {_sum_where("membership_level = 'Silver'", _K)} AS silver,
       {_sum_where("membership_level = 'Gold'", _K)} AS gold,
       {_sum_where("membership_level NOT IN ('Bronze', 'Silver', 'Gold')", _K)} AS other
FROM fact WHERE day IS NOT NULL GROUP BY 1
"""

PRODUCT_RETURN_RATES_SQL = f"""
SELECT product_id, count(*) AS lines, count(*) FILTER (WHERE is_returned) AS returned_lines,
       (count(*) FILTER (WHERE is_returned)) / count(*) AS return_rate,
       {_sum_where("is_returned", "total_price_after_discount_tax")} AS refunded
FROM fact GROUP BY 1
"""

PROMOTION_EFFECTIVENESS_SQL = f"""
, att AS (SELECT r.promo_id, f.customer_id, f.discount_amount, f.{_K} AS kept
          FROM fact f JOIN rules r
            ON r.applicable_products = f.product_id AND r.membership_level = f.membership_level
           AND r.discount = f.discount),
agg AS (SELECT promo_id, count(*) AS lines, ROUND(SUM(discount_amount), 2) AS dg,
               ROUND(SUM(kept), 2) AS ks, count(DISTINCT customer_id) AS customers
        FROM att GROUP BY 1)
SELECT p.promo_id, coalesce(a.lines, 0) AS lines,
       CAST(CASE WHEN a.lines IS NULL THEN 0 ELSE a.dg END AS DOUBLE) AS discount_given,
       CAST(CASE WHEN a.lines IS NULL THEN 0 ELSE a.ks END AS DOUBLE) AS kept_sales,
       coalesce(a.customers, 0) AS customers
FROM (SELECT DISTINCT promo_id FROM rules) p LEFT JOIN agg a USING (promo_id)
"""

MONTHLY_TAX_BY_RATE_SQL = f"""
SELECT date_trunc('month', day)::DATE AS month, tax_rate,
       {_sum_where("NOT is_returned", "tax_amount")} AS tax_collected,
       {_sum_where("is_returned", "tax_amount")} AS tax_refunded,
       {_sum_where("NOT is_returned", "total_price_after_discount")} AS taxable_base
FROM fact GROUP BY 1, 2
"""

DAILY_SALES_MOVING_AVERAGE_SQL = f"""
, d AS (SELECT day, ROUND(SUM(coalesce({_K}, 0)), 2) AS kept_sales
        FROM fact WHERE day IS NOT NULL GROUP BY 1)
SELECT a.day, CAST(a.kept_sales AS DOUBLE) AS kept_sales,
       CAST((SELECT SUM(b.kept_sales) FROM d b WHERE b.day BETWEEN a.day - 6 AND a.day)
            AS DOUBLE) / 7 AS avg_7d
FROM d a
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = _ACTIVE_MONTHS_SQL + """
SELECT month, count(*) AS active_customers,
       count(*) FILTER (WHERE month = cohort_month) AS new_customers,
       count(*) FILTER (WHERE month <> cohort_month) AS returning_customers
FROM act JOIN first_month USING (customer_id) GROUP BY 1
"""

DISTINCT_CUSTOMERS_BY_REGION_YEAR_SQL = f"""
SELECT geographic_region, year, count(DISTINCT customer_id) AS customers,
       count(DISTINCT transaction_id) AS baskets, count(*) AS lines,
       CAST(SUM({_K}) AS DOUBLE) / count(DISTINCT transaction_id) AS avg_basket_kept
FROM fact GROUP BY 1, 2
"""

MEMBERSHIP_MIX_BY_REGION_SQL = """
, mix AS (SELECT geographic_region, membership_level, count(DISTINCT customer_id) AS customers
          FROM cust GROUP BY 1, 2),
reg AS (SELECT geographic_region, count(DISTINCT customer_id) AS rc FROM cust GROUP BY 1)
SELECT m.geographic_region, m.membership_level, m.customers, m.customers / r.rc AS share
FROM mix m JOIN reg r USING (geographic_region)
"""
