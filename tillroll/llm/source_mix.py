"""Mix sources to target weights along a curriculum that changes over time.

Every source gets a share of all words by its weight, up to a number of repeats.
Its documents stand in a random but fixed order and supply their words one after
another, again from the start when the source is repeated. The source's demand
at time t is the integral of its weight schedule, which rises or falls linearly. A
document's position in training is the time at which demand reaches its first word; each
repeat of the source gives it another one.

Only DataFrame functions are used. Running sums are taken in two steps (within
blocks of a source, then over blocks), so a source that holds most rows is still
spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BLOCK = 10_000
WEIGHTS, TILTS, REPEATS = (5, 2, 1), (-0.5, 0.0, 0.5), 3


def _pick(values: Sequence[float], place: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[int], tilts: Sequence[float], repeats: int) -> DataFrame:
    """Target words per source: in proportion to weight, but at most `repeats` times its size.

    What the limit cuts off goes to the other sources by weight. So all targets are
    weight x level or the limit, whichever is less, with one level for all; over the
    sources ordered by limit / weight, it is the largest level at which those before are full.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("place", place).withColumn("weight", _pick(weights, F.col("place")))
    sources = sources.withColumn("tilt", _pick(tilts, F.col("place"))).withColumn("limit", F.col("source_size") * repeats)
    every = Window.partitionBy()
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(fuller), F.lit(0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))
    level = F.max("level").over(every)
    return sources.withColumn("level", left / open_weight).select(
        "source", "source_size", "documents", "tilt", F.least(F.col("limit").cast("double"), F.col("weight") * level).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, tilts: Sequence[float] = TILTS, repeats: int = REPEATS
) -> DataFrame:
    """One row per document, in order of position: doc_id, size, source_size, target, taken, position.

    `docs` has doc_id, source and text. Sources take `weights` and `tilts` in turn by
    code point, null last; a tilt of -1 to 1 moves a source to the start or the end of
    training. size counts the document's words and taken those the mix takes, repeats
    counted. The taken words of a source add up to its target, rounded: only its last document
    can be taken in part. position is from 0 to 1, that of the first repeat; it is null for documents
    that are not taken (all without words, for instance). Each repeated row counts as a document.
    """
    taken = sum((_taken(lap) for lap in range(repeats)), F.lit(0)).cast("long")
    position = F.when(F.col("taken") > 0, _position(0))
    return (
        _placed(docs, weights, tilts, repeats)
        .withColumn("taken", taken)
        .select("doc_id", "size", "source_size", "target", "taken", position.alias("position"))
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")
    )


def _placed(docs: DataFrame, weights: Sequence[int], tilts: Sequence[float], repeats: int) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, tilt, and start, the words of its source before it."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", words.alias("size")), "sizes")
    sources = stored(source_targets(sizes, weights, tilts, repeats), "sources")
    blocks = (sources.agg(F.sum("documents")).first()[0] or 0) // ROWS_PER_BLOCK + 1

    draw = F.xxhash64("doc_id", F.lit("mix"))
    sizes = sizes.withColumn("draw", draw).withColumn("block", F.pmod(draw, F.lit(blocks)))
    before = Window.orderBy("block").partitionBy("source").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    starts = starts.withColumn("block_start", F.coalesce(F.sum("words").over(before), F.lit(0)))
    starts = starts.join(sources, starts["source"].eqNullSafe(sources["source"])).drop(sources["source"], "documents", "words")

    within = Window.partitionBy("source", "block").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = sizes["source"].eqNullSafe(starts["source"]) & (sizes["block"] == starts["block"])
    return sizes.join(starts, same).select(
        "doc_id", "size", "source_size", "target", "tilt", (F.col("block_start") + F.col("start")).alias("start")
    )


def _taken(lap: int) -> Column:
    """Words that are taken of a document when its source is gone through for the (lap + 1)th time."""
    left = F.round("target").cast("long") - F.col("source_size") * lap - F.col("start")
    return F.greatest(F.lit(0), F.least("size", left))


def _position(lap: int) -> Column:
    return _time_of((F.col("start") + F.col("source_size") * lap) / F.col("target"), F.col("tilt"))


def _time_of(share: Column, tilt: Column) -> Column:
    """The time at which a schedule of weight 1 - tilt + 2 tilt t has asked for a share of its words."""
    linear = 1 - tilt
    root = F.sqrt(F.greatest(F.lit(0.0), linear * linear + 4 * tilt * share))
    return F.when(F.abs(tilt) < 1e-9, share).otherwise((root - linear) / (2 * tilt)) + F.lit(0.0)


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    tilts: Sequence[float] = TILTS,
    repeats: int = REPEATS,
    position: str | None = None,
) -> DataFrame:
    """The rows of `docs` as often as the mix takes them, in training order, with the same columns.

    Each copy stands at its own position, so a repeated source lasts as long as its schedule
    asks. Copies are whole. A part of a copy counts as one if it is at least half of it or the
    only one of its document. `position` names a column to add with each copy's position, for
    readers that don't keep the order of rows.
    """
    laps = [F.when((_taken(lap) > 0) & ((2 * _taken(lap) >= F.col("size")) | F.lit(lap == 0)), _position(lap)) for lap in range(repeats)]
    plan = _placed(docs, weights, tilts, repeats).select("doc_id", *(x.alias(f"lap{lap}") for lap, x in enumerate(laps)))
    plan = plan.groupBy("doc_id").agg(*(F.min(f"lap{lap}").alias(f"lap{lap}") for lap in range(repeats))).filter("lap0 IS NOT NULL")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(plan, rows["doc_id"].eqNullSafe(plan["doc_id"]))
    copies = F.explode(F.array_compact(F.array(*(f"lap{lap}" for lap in range(repeats))))).alias("position")
    added = [F.col("position").alias(position)] if position else []
    return rows.select("row", copies).sort("position", "row.doc_id").select("row.*", *added)
