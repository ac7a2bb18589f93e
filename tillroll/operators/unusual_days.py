"""Days on which a region sold far more or less than is usual.

A day is compared with the same weekday in the weeks around it, so neither the
weekly rhythm nor the season counts as unusual.  Medians keep one odd day from
hiding another.  All work after the first aggregation is on one row per region
and trading day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.analytics import KEPT, with_day

WEEKS_AROUND = 4


def regional_daily_sales(fact: DataFrame) -> DataFrame:
    """Kept sales in whole cents per region and purchase day."""
    dated = with_day(fact).where("day IS NOT NULL")
    cents = F.coalesce(F.sum(KEPT) * 100, F.lit(0)).cast("long")
    return dated.groupBy("geographic_region", "day").agg(cents.alias("cents"))


def _median(values: Column) -> Column:
    """Median of a short array of numbers; null if it is empty."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    return F.when(n > 0, middle / 2)


def unusual_sales_days(daily: DataFrame, factor: float = 8.0) -> DataFrame:
    """One row per region and day whose sales are at least ``factor`` typical gaps from what was expected.

    ``daily`` is :func:`regional_daily_sales` (read three times, so best stored).
    A day on which any region sold something is a trading day of all regions.
    ``expected_sales`` is the median of the region's other trading days of the same weekday up
    to four weeks away, and the typical gap is the median distance from it.  A region
    that mostly sells exactly what is expected has no typical gap, and no row.

    Amounts are whole cents in doubles until the end, where halves and quarters
    are exact, so a day right on the limit counts.
    """
    grid = daily.select("geographic_region").distinct().join(F.broadcast(daily.select("day").distinct()))
    number = F.datediff("day", F.lit("1970-01-05").cast("date"))
    sales = grid.join(daily, ["geographic_region", "day"], "left").select(
        "geographic_region", "day", number.alias("number"), F.coalesce("cents", F.lit(0)).cast("double").alias("cents")
    )
    weekday = Window.partitionBy("geographic_region", F.pmod("number", F.lit(7))).orderBy("number")
    before = F.collect_list("cents").over(weekday.rangeBetween(-7 * WEEKS_AROUND, -1))
    after = F.collect_list("cents").over(weekday.rangeBetween(1, 7 * WEEKS_AROUND))
    sales = sales.withColumn("around", F.concat(before, after)).withColumn("expected", _median(F.col("around")))
    sales = sales.withColumn("gap", F.abs(F.col("cents") - F.col("expected")))
    typical = sales.groupBy("geographic_region").agg(F.median("gap").alias("typical")).where("typical > 0")
    found = sales.join(F.broadcast(typical), "geographic_region").where(F.col("gap") >= F.col("typical") * factor)
    return found.select(
        "geographic_region",
        "day",
        (F.col("cents") / 100).alias("sales"),
        (F.col("expected") / 100).alias("expected_sales"),
        ((F.col("cents") - F.col("expected")) / F.col("typical")).alias("deviation"),
    )


# Reference SQL (DuckDB dialect), appended to the pricing module's WITH list.
UNUSUAL_SALES_DAYS_SQL = """
, dated AS (
  SELECT geographic_region, day, total_price_after_discount_tax_return_check AS kept FROM fact WHERE day IS NOT NULL),
grid AS (
  SELECT r.geographic_region, d.day, CAST(coalesce(sum(s.kept), 0) * 100 AS DOUBLE) AS cents
  FROM (SELECT DISTINCT geographic_region FROM dated) r
  CROSS JOIN (SELECT DISTINCT day FROM dated) d
  LEFT JOIN dated s ON s.geographic_region = r.geographic_region AND s.day = d.day
  GROUP BY ALL),
expected AS (
  SELECT a.geographic_region, a.day, a.cents, median(b.cents) AS expected
  FROM grid a JOIN grid b ON b.geographic_region = a.geographic_region AND abs(b.day - a.day) IN (7, 14, 21, 28)
  GROUP BY ALL),
typical AS (SELECT geographic_region, median(abs(cents - expected)) AS typical FROM expected GROUP BY ALL)
SELECT geographic_region, day, cents / 100 AS sales, expected / 100 AS expected_sales, (cents - expected) / typical AS deviation
FROM expected JOIN typical USING (geographic_region)
WHERE typical > 0 AND abs(cents - expected) >= 8 * typical
"""
