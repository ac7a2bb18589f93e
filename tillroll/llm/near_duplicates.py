"""Groups of near-duplicate texts: SuperMinHash signatures, banding, exact checks, union-find.

A text is its set of distinct five-word shingles, with A-Z lower-cased. Two texts
are linked when they share at least a given percentage of their joint shingles (85
unless the caller says otherwise); a group is what links connect.

1. One pass over the texts makes a SuperMinHash signature of each set. In it every
   shingle deals a random permutation of ranks over all components, so components
   are correlated and vary less than independent hashes; ranks above a text's
   largest minimum can't matter, which ends the work early.
2. Texts with equal sets become one class. Classes whose signatures agree in a whole
   band meet in a bucket. Bands are as long as they can be while a pair at the threshold
   meets nowhere at most once in 20,000 times: 21 bands of 6 components for 85 %, 25 of
   5 for 80 %.
3. In a bucket, every class is compared on the full sets with the most central one, whose
   shingles are the most common. Pairs of a bucket that are still in different groups
   follow in growing blocks. A bucket of alike texts thus costs one comparison per text,
   not one per pair.
4. Two bounds skip pairs that can't be linked, and no others: the shingles that a text
   shares with any candidate at all, and the distances to the central class (Jaccard
   distance obeys the triangle inequality).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.hash_exchange import exchange
from tillroll.llm.tables import stored
from tillroll.llm.words import distinct_pairs, mix, shingles, split_words, text_chunks

SHINGLE_WORDS = 5
LINK_PERCENT = 85
COMPONENTS = 126
MISSED = 1 / 20_000
FIRST_BLOCK = 16
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def banding(link_percent: int) -> tuple[int, int]:
    """Number of bands and components in each for pairs that share at least `link_percent` % of their shingles."""
    alike = link_percent / 100
    rows = max((r for r in range(1, COMPONENTS + 1) if (1 - alike**r) ** (COMPONENTS // r) <= MISSED), default=1)
    return COMPONENTS // rows, rows


def _linked(link_percent: int) -> str:
    return f"100 * shared >= {link_percent} * joint"


def super_min_hash(texts: np.ndarray, hashes: np.ndarray, count: int, size: int) -> np.ndarray:
    """Signatures (count x size) of `count` sets, given as distinct (text, hash) pairs.

    Step j gives each element one component of its own permutation with a value between
    j and j + 1. A text takes no further step once all its components are below j + 1.
    """
    signature = np.full((count, size), np.inf)
    flat = signature.reshape(-1)
    ranks = np.broadcast_to(np.arange(size, dtype=np.uint8), (len(texts), size)).copy()
    rows = np.arange(len(texts))
    for j in range(size):
        draw = mix(hashes + np.uint64((2 * j + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        other = j + ((draw & np.uint64(0xFFFFF)) % np.uint64(size - j)).astype(np.int64)
        component = ranks[rows, other].astype(np.int64)
        ranks[rows, other] = ranks[rows, j]
        np.minimum.at(flat, texts * size + component, j + (draw >> np.uint64(20)).astype(np.float64) / 2.0**44)
        open_texts = signature.max(axis=1) > j + 1
        more = open_texts[texts]
        if not more.any():
            break
        texts, hashes, rows = texts[more], hashes[more], rows[more]
    return signature


def _sketches(n_bands: int, band_rows: int):
    size = n_bands * band_rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                texts, hashes = distinct_pairs(*shingles(split_words(data, offsets, lower=True), SHINGLE_WORDS))
                count = end - row
                sizes = np.bincount(texts, minlength=count)
                first = np.concatenate([[0], np.cumsum(sizes)])
                set_a, set_b = (_sums(mix(hashes ^ np.uint64(salt)), first) for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F))
                values = super_min_hash(texts, hashes, count, size).view(np.uint64).reshape(count, n_bands, band_rows)
                bands = np.broadcast_to(np.arange(1, n_bands + 1, dtype=np.uint64), (count, n_bands)).copy()
                for i in range(band_rows):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
                filled = sizes > 0
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(filled * n_bands)]), pa.int32()),
                    pa.array(bands[filled].reshape(-1).view(np.int64)),
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, count), pa.array(sizes, pa.int64()), pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)), lists],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return sketch


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[first[1:]] - total[first[:-1]]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared and joint shingles of each pair of texts."""
    for batch in batches:
        for row, end, data, offsets in text_chunks(batch.column(2)):
            count = end - row
            left = distinct_pairs(*shingles(split_words(data, offsets, lower=True), SHINGLE_WORDS))
            shared = np.zeros(count, np.int64)
            joint = np.bincount(left[0], minlength=count)
            for row_b, end_b, data_b, offsets_b in text_chunks(batch.column(3).slice(row, count)):
                right = distinct_pairs(*shingles(split_words(data_b, offsets_b, lower=True), SHINGLE_WORDS))
                joint[row_b:end_b] += np.bincount(right[0], minlength=end_b - row_b)
                here = slice(*np.searchsorted(left[0], [row_b, end_b]))
                texts = np.concatenate([left[0][here], right[0] + row_b])
                hashes = np.concatenate([left[1][here], right[1]])
                kept, _ = distinct_pairs(texts, hashes)
                shared += np.bincount(texts, minlength=count) - np.bincount(kept, minlength=count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, count), batch.column(1).slice(row, count), pa.array(shared), pa.array(joint - shared)],
                ["a", "b", "shared", "joint"],
            )


def _compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b, shared, joint) of each pair of text ids, on the full shingle sets."""
    both = pairs.join(texts.toDF("a", "text_a").hint("merge"), "a").join(texts.toDF("b", "text_b").hint("merge"), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_compared, "a long, b long, shared long, joint long")


def _text_shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_chunks(batch.column(1)):
        yield distinct_pairs(*shingles(split_words(data, offsets, lower=True), SHINGLE_WORDS))[1]


def _common_shingles(texts: DataFrame) -> DataFrame:
    """(node, shingles, common): how many shingles a text has, and how many of them another text may have too."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    answers = exchange(texts, _text_shingles, size // 6)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = answers.of_this_partition()
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                owner, hashes = distinct_pairs(*shingles(split_words(data, offsets, lower=True), SHINGLE_WORDS))
                sizes = np.bincount(owner, minlength=end - row)
                common = np.bincount(owner[known(hashes)], minlength=end - row)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(sizes), pa.array(common)], ["node", "shingles", "common"])

    return texts.mapInArrow(count, "node long, shingles long, common long").groupBy("node").agg(F.max("shingles").alias("shingles"), F.max("common").alias("common"))


def _can_link(a: str, b: str, link_percent: int) -> str:
    """Whether two texts could share enough: no more than the shingles that both have in common with any text."""
    most = f"least({a}.common, {b}.common)"
    return f"100 * {most} >= {link_percent} * ({a}.shingles + {b}.shingles - {most})"


def near_duplicate_groups(docs: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    `docs` has doc_id and text; other columns are ignored. Texts that share at least
    `link_percent` % of their joint shingles are linked. component_id is the smallest
    doc_id that links reach, and kept marks that document. A text without words (or null)
    has no shingle and no link. Rows that repeat a doc_id each give a row and count as
    linked. A row without doc_id is in no group: it is kept and its component_id is null.
    """
    sketches = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_sketches(*banding(link_percent)), _SKETCH), "sketches")
    filled = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(
        filled.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "bands")).alias("one")).select("set_a", "set_b", "one.*"),
        "classes",
    )
    roots = _class_roots(docs, classes, link_percent)
    named = (
        classes.select("set_a", "set_b", F.col("doc_id").alias("node"))
        .join(roots, "node", "left")
        .select("set_a", "set_b", F.coalesce("root", "node").alias("component"))
    )
    found = sketches.drop("bands").join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return found.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _class_roots(docs: DataFrame, classes: DataFrame, link_percent: int) -> DataFrame:
    """(node, root) of the classes that are linked with a smaller one."""
    members = classes.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1").select("bucket")
    members = stored(members.join(shared, "bucket"), "buckets")
    ids = members.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").hint("merge")
    texts = stored(texts.join(ids.hint("merge"), "doc_id", "left_semi"), "candidates")

    traits = _common_shingles(texts).filter(f"100 * common >= {link_percent} * shingles")
    members = stored(members.join(traits, "node").select("bucket", F.struct("node", "shingles", "common").alias("x")), "members")
    central = F.max(F.struct(F.expr("x.common / x.shingles").alias("share"), -F.col("x.node"), "x"))["x"]
    pivots = members.groupBy("bucket").agg(central.alias("pivot"), F.count("*").alias("size")).filter("size > 1")
    members = members.join(pivots, "bucket")
    pairs = members.filter(f"x.node != pivot.node AND {_can_link('x', 'pivot', link_percent)}")
    pairs = pairs.select(F.col("x.node").alias("a"), F.col("pivot.node").alias("b")).distinct()
    compared = stored(_compare(pairs, texts), "compared")
    roots = components(compared.filter(_linked(link_percent)).select("a", "b"))
    away = compared.select(F.col("a").alias("node"), F.col("b").alias("pivot_node"), F.expr("1 - shared / joint").alias("away"))
    members = members.select("bucket", "size", "x", F.col("x.node").alias("node"), F.col("pivot.node").alias("pivot_node"))
    return _join_mixed_buckets(members.join(away, ["node", "pivot_node"], "left"), classes, texts, roots, link_percent)


def _with_root(table: DataFrame, roots: DataFrame, node: str, name: str) -> DataFrame:
    found = table.join(roots.select(F.col("node").alias(node), F.col("root").alias(name)), node, "left")
    return found.withColumn(name, F.coalesce(name, node))


def _join_mixed_buckets(members: DataFrame, classes: DataFrame, texts: DataFrame, roots: DataFrame, link_percent: int) -> DataFrame:
    """Add the links between texts of one bucket that are not in one group yet.

    Any such pair has a text outside the bucket's largest group. These texts take turns,
    in random order and in blocks that grow, to be compared with the rest of the bucket;
    what a block joins needs no comparison in the next one. A pair that meets in several
    buckets is compared in the first.
    """
    spread = _with_root(members, roots, "node", "root")
    sizes = spread.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
    mixed = sizes.agg(F.max(F.struct("n", "root"))["root"].alias("main"), F.count("*").alias("groups")).filter("groups > 1")
    turn = F.expr("pmod(xxhash64(node), 1073741824) / 1073741824D * size")
    members = members.join(mixed.select("bucket", "main"), "bucket").withColumn("turn", turn)
    members = stored(members.join(classes.select(F.col("doc_id").alias("node"), "bands"), "node"), "mixed")
    largest = members.agg(F.max("size")).first()[0] or 0
    low, high = 0, FIRST_BLOCK
    while low < largest:
        spread = _with_root(_with_root(members, roots, "node", "root"), roots, "main", "main_root")
        first = spread.filter(f"root != main_root AND turn >= {low} AND turn < {high}")
        first = first.select("bucket", F.col("x").alias("y"), F.col("root").alias("root_y"), F.col("away").alias("away_y"), F.col("bands").alias("bands_y"))
        near = F.coalesce(F.abs(F.col("away") - F.col("away_y")) <= 1 - link_percent / 100 + 1e-9, F.lit(True))
        pairs = (
            first.join(spread.select("bucket", "x", "root", "away", "bands", "pivot_node"), "bucket")
            .filter((F.col("root") != F.col("root_y")) & near & F.expr(_can_link("x", "y", link_percent)))
            .filter("x.node != pivot_node AND y.node != pivot_node AND array_intersect(bands, bands_y)[0] = bucket")
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
            .distinct()
        )
        links = stored(_compare(pairs, texts), "compared").filter(_linked(link_percent)).select("a", "b")
        if not links.isEmpty():
            roots = components(roots.toDF("a", "b").unionByName(links))
        low, high = high, high * FIRST_BLOCK
    return roots


def without_near_duplicates(docs: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """The rows of `docs` that are kept: of each group the document with the smallest doc_id."""
    dropped = near_duplicate_groups(docs, link_percent).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
