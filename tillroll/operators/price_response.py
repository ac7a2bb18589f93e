"""How the units sold of each product respond to its price.

Prices change a few times a year, sales happen daily.  A product's days are neither
rows nor list entries here: between two changes its price stands still, and a calendar
says how many trading days that lasted.  Only days with sales are rows, and they meet
their product in one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import purchase_day
from tillroll.operators.dated_pricing import price_on, price_periods


def daily_units(transactions: DataFrame) -> DataFrame:
    """Units per product and day; a day's row with a null product keeps days without items.

    Null quantities count as none and negative ones are taken off.
    """
    items = transactions.select(purchase_day("date").alias("day"), F.explode_outer("items").alias("item")).where("day IS NOT NULL")
    units = F.coalesce(F.sum("item.quantity"), F.lit(0)).alias("units")
    return items.groupBy(F.col("item.product_id").alias("product_id"), "day").agg(units)


def _calendar(daily: DataFrame) -> DataFrame:
    """One row: first_day, end (the day after the last one) and, for each day from one to the other, the trading days before it.

    It is as long as the time between the first and the last sale, whatever the number of sales.
    """
    traded = daily.select("day", F.lit(1).alias("traded")).distinct()
    ends = traded.agg(F.min("day").alias("first_day"), F.date_add(F.max("day"), 1).alias("end"))
    all_days = ends.select("*", F.explode(F.sequence("first_day", "end")).alias("day")).join(traded, "day", "left")
    before = F.coalesce(F.sum("traded").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return all_days.withColumn("before", before).groupBy("first_day", "end").agg(F.sort_array(F.collect_list("before")).alias("before"))


def _days_by_price(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per product: its price_periods, and ``steps``, the prices it had with the trading days that each stood."""

    def within(day: Column) -> Column:
        return F.least(F.greatest(day, "first_day"), "end")

    def trading_days_before(day: Column) -> Column:
        return F.get("before", F.datediff(day, "first_day"))

    def step(start: Column, i: Column) -> Column:
        stop = F.coalesce(F.get("changes", i + 1), "end")
        return F.struct(price_on(start)["price"].alias("price"), (trading_days_before(stop) - trading_days_before(start)).alias("days"))

    changes = F.transform("price_periods", lambda p: F.array(within(p["valid_from"]), within(F.date_add(p["valid_to"], 1))))
    dated = price_periods(prices).join(F.broadcast(calendar)).withColumn("changes", F.array_sort(F.array_distinct(F.flatten(changes))))
    steps = F.filter(F.transform("changes", step), lambda s: s["price"].isNotNull() & (s["days"] > 0))
    return dated.select("product_id", "price_periods", steps.alias("steps"))


def price_response(daily: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per product that had two prices or more: its average price and units, and its elasticity.

    ``daily`` is :func:`daily_units` (read several times, so best stored); ``prices`` is
    read as landed.  Each trading day on which a product has a price is one point,
    also without a sale.  ``elasticity`` is the slope of the least-squares line of units
    on price, times average price over average units: -2 means that 1 % on the price
    takes 2 % off the units.  It is null for a product whose units add up to 0.
    """

    def total(of) -> Column:
        return F.aggregate("steps", F.lit(0.0), lambda sofar, s: sofar + s["days"] * of(s["price"]))

    priced = _days_by_price(prices, _calendar(daily)).where("array_min(steps.price) < array_max(steps.price)")
    priced = priced.withColumn("days", total(lambda price: F.lit(1.0)))
    priced = priced.withColumn("avg_price", total(lambda price: price) / F.col("days"))
    spread = total(lambda price: (price - F.col("avg_price")) * (price - F.col("avg_price")))
    priced = priced.select("product_id", "price_periods", F.col("days").cast("long").alias("days"), "avg_price", spread.alias("spread"))

    # Distances from the average price add up to 0, so days without a sale add nothing to the slope.
    sold = priced.join(daily.where("units != 0"), "product_id", "left").withColumn("price", price_on(F.col("day"))["price"])
    sums = sold.groupBy("product_id", "days", "avg_price", "spread").agg(
        F.coalesce(F.sum(F.when(F.col("price").isNotNull(), F.col("units"))), F.lit(0)).alias("units"),
        F.sum(F.col("units") * (F.col("price") - F.col("avg_price"))).alias("together"),
    )
    avg_units = F.col("units") / F.col("days")
    elasticity = F.when(F.col("units") != 0, F.round(F.col("together") / F.col("spread") * F.col("avg_price") / avg_units, 6))
    return sums.select("product_id", "days", "avg_price", avg_units.alias("avg_units"), elasticity.alias("elasticity"))


# Reference SQL (DuckDB dialect), appended to the pricing module's WITH list.  It forms every
# point of every product and fits the line with the built-in regression.
PRICE_RESPONSE_SQL = """
, usable AS (
  SELECT DISTINCT product_id, valid_from, valid_to, price FROM product_prices
  WHERE price IS NOT NULL AND NOT isnan(price) AND tax_rate IS NOT NULL AND NOT isnan(tax_rate)),
points AS (
  SELECT u.product_id, d.day, max_by(u.price, u.valid_from) AS price
  FROM (SELECT DISTINCT day FROM tx WHERE day IS NOT NULL) d
  JOIN usable u ON u.valid_from <= d.day AND (u.valid_to IS NULL OR d.day <= u.valid_to)
  GROUP BY u.product_id, d.day),
sold AS (SELECT product_id, day, coalesce(sum(quantity), 0) AS units FROM lines GROUP BY ALL),
fitted AS (
  SELECT p.product_id, count(*) AS days, avg(p.price) AS avg_price, avg(coalesce(s.units, 0)) AS avg_units,
         regr_slope(coalesce(s.units, 0), p.price) AS slope
  FROM points p LEFT JOIN sold s ON s.product_id = p.product_id AND s.day = p.day
  GROUP BY p.product_id HAVING count(DISTINCT p.price) > 1)
SELECT product_id, days, avg_price, avg_units, CASE WHEN avg_units != 0 THEN round(slope * avg_price / avg_units, 6) END AS elasticity
FROM fitted
"""
