"""Places of rows in sorted groups, where no task holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """`rows` with a column `place`: 0 for the first row of each group, then 1, 2 and so on.

    Nulls come first and form a group of their own. `order` should tell all rows of a group
    apart, or reruns may number equal ones differently.

    Rows are dealt out in sorted ranges, so a large group lies in several consecutive ones. Only
    the first group of a range can have begun before it: what is sent to all tasks is at most
    one number per range.
    """
    dealt = stored(rows.repartitionByRange(group, *order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(group, "range").count().withColumn("before", F.sum("count").over(earlier)).filter("before > 0")
    before = F.broadcast(sizes.select(F.col(group).alias("group_before"), F.col("range").alias("range_before"), "before"))
    inside = F.row_number().over(Window.partitionBy("range", group).orderBy(*order)) - 1
    numbered = dealt.withColumn("inside", inside).join(
        before, (F.col("range") == F.col("range_before")) & F.col(group).eqNullSafe(F.col("group_before")), "left"
    )
    return numbered.withColumn("place", F.col("inside") + F.coalesce("before", F.lit(0))).select(*rows.columns, "place")
