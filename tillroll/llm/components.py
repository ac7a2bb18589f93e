"""Connected components of a large set of links, as union-find in two layers.

Each task first joins the links it holds with its own union-find, which leaves
at most one link per node. Star contractions over the whole table then join what
the tasks found, until every node points at the smallest node it can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def _local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if root(x) != x]
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([root(x) for x in nodes], pa.int64())], ["node", "root"]
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    `links` has two long columns without nulls. Returns (node, root) for each
    node that reaches a smaller one; all others are their own root. Without
    links the result is empty.
    """
    stars = stored(links.toDF("node", "root").mapInArrow(_local_roots, "node long, root long"), "stars")
    while not _settled(stars):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        ends = F.explode(F.array("node", "root")).alias("node")
        stars = stored(both.join(least, "node").select(ends, F.col("least").alias("root")).filter("node > root").distinct(), "stars")
    return stars


def _settled(stars: DataFrame) -> bool:
    """Whether each node has one root, and no root has a root of its own."""
    ends = stars.select(F.col("node").alias("end"), F.lit(1).alias("up")).unionByName(
        stars.select(F.col("root").alias("end"), F.lit(0).alias("up")).distinct()
    )
    return ends.groupBy("end").agg(F.sum("up").alias("up"), F.min("up").alias("least")).filter("up > 1 OR up > least").isEmpty()
