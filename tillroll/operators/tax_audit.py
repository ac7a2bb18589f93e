"""A sample of baskets for a tax audit, each drawn with a chance in proportion to its tax.

Baskets stand in order of their id, each as long as its tax, and evenly spaced
points along the line pick the sample.  An error rate found in it then estimates the
error in all tax, and no large basket is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import as_double, cents
from tillroll.plans.storage import stored


def running_totals(rows: DataFrame, order: str, amount: str) -> DataFrame:
    """Add ``running``, the sum of ``amount`` up to and including the row, and ``total``, that of all rows.

    Ranges of ``order`` (a unique column) are summed up side by side; only one sum
    for each range has to be added up in one place.
    """
    ranged = stored(rows.repartitionByRange(order).withColumn("range", F.spark_partition_id()), "ranged")
    sums = ranged.groupBy("range").agg(F.sum(amount).alias("inside"))
    earlier = F.sum("inside").over(Window.orderBy("range")) - F.col("inside")
    sums = sums.select("range", earlier.alias("earlier"), F.sum("inside").over(Window.partitionBy()).alias("total"))
    inside = F.sum(amount).over(Window.partitionBy("range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn("inside", inside).join(F.broadcast(sums), "range").withColumn("running", F.col("earlier") + F.col("inside")).drop("range", "inside", "earlier")


def tax_audit_sample(taxes: DataFrame, picks: int = 400, start: float = 0.5) -> DataFrame:
    """Baskets hit by ``picks`` points: transaction_id, tax, running_tax and hits.

    ``taxes`` is the report of tax per basket; baskets without tax can't be drawn.  The first
    point lies ``start`` steps (above 0, at most 1, up to six decimals) into the line, the others a
    step apart.  A basket that is longer than a step is always drawn, maybe more than
    once; ``hits`` add up to ``picks``.  The same baskets give the same sample.
    """
    if picks < 1 or not 0 < start <= 1:
        raise ValueError("picks has to be at least 1, and start above 0 and at most 1")
    tax = (cents("non_returned_products_tax_amount") * 100).cast("decimal(20,0)")
    rows = running_totals(taxes.select("transaction_id", tax.alias("tax")).where("tax > 0"), "transaction_id", "tax")
    total = F.col("total").cast("decimal(20,0)")

    def points_up_to(place: Column) -> Column:
        """Whole numbers i with (i + start) * total / picks <= place, in exact decimals."""
        reached = place.cast("decimal(20,0)") * F.lit(picks).cast("decimal(9,0)") + total * F.lit(f"{1 - start:.6f}").cast("decimal(7,6)")
        return F.call_function("div", reached, total)

    hits = points_up_to(F.col("running")) - points_up_to(F.col("running") - F.col("tax"))
    found = rows.withColumn("hits", hits).where("hits > 0")
    return found.select("transaction_id", as_double(F.col("tax") / 100).alias("tax"), as_double(F.col("running") / 100).alias("running_tax"), "hits")


# Reference SQL (DuckDB dialect), appended to the pricing module's WITH list.  It looks up the basket of each point.
TAX_AUDIT_SAMPLE_SQL = """
, taxed_baskets AS (
  SELECT transaction_id, CAST(sum(tax_amount) FILTER (WHERE NOT is_returned) * 100 AS HUGEINT) AS tax FROM fact GROUP BY transaction_id),
line AS (SELECT transaction_id, tax, CAST(sum(tax) OVER (ORDER BY transaction_id) AS HUGEINT) AS running FROM taxed_baskets WHERE tax > 0),
points AS (SELECT (2 * i + 1) * (SELECT max(running) FROM line) AS place FROM range(400) AS t(i))
SELECT transaction_id, tax / 100 AS tax, running / 100 AS running_tax, count(*) AS hits
FROM line JOIN points ON place <= 800 * running AND place > 800 * (running - tax)
GROUP BY ALL
"""
