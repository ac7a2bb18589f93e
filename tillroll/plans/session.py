"""A Spark session configured for the retail jobs.

Adaptive execution re-plans joins and shuffles from measured sizes: it
broadcasts a join side only when the side it measured is below the
broadcast threshold, splits skewed partitions (the store's guest account
holds about a tenth of all baskets, forty products about a third of all
lines) and merges small shuffle partitions.  Timestamps are read in UTC.

On a large cluster, set ``spark.sql.shuffle.partitions`` to roughly the
shuffled bytes divided by 128 MB (adaptive execution merges partitions
that turn out small) and ``spark.checkpoint.dir`` to a folder every
executor can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Iterative jobs checkpoint every round; drop the files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillroll",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the job's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    return spark
