"""Groups of texts whose sets of three-word shingles are nearly equal, by an exact set-similarity join.

Two texts are linked when they share at least 90 % of their joint shingles (or another given
percentage); a group is what links connect. The join uses relations between sets to skip work:

1. A linked text has few shingles that no other text has. An exchange of compressed hashes finds the
   texts for which this holds; only their sets are looked at further, one for all texts with an equal set.
2. Shingles are ordered from rare to common. A linked pair shares one of the first shingles of either
   set, so only these are put into index lists, with their position. A position says how much two
   sets can still have in common from there on. Entries that only reach a smaller set form blocks of their own,
   and two such blocks are never joined.
3. In each list, one set leads: the one with most shingles known elsewhere. The others are compared with it,
   and what they have more or less than the leader is kept. The answer for any other pair of
   the list then follows from these differences, without reading either set again: what the leader
   has, less what one of both lacks, plus what both have beyond it.
4. Pairs that are in one group already need no answer. The rest is worked off in blocks that grow, as each
   block joins groups and so saves work in the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.hash_exchange import Answers, exchange
from tillroll.llm.tables import stored
from tillroll.llm.words import distinct_pairs, mix, shingles, split_words, text_chunks

SHINGLE_WORDS = 3
LINK_PERCENT = 90
FIRST_BLOCK = 16
_SALTS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)


def _sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, end row, text of each shingle, its hash, bounds of each text's shingles) of parts of a batch."""
    for row, end, data, offsets in text_chunks(texts):
        owner, hashes = distinct_pairs(*shingles(split_words(data, offsets, lower=True), SHINGLE_WORDS))
        yield row, end, owner, hashes, np.searchsorted(owner, np.arange(end - row + 1))


def _identity(hashes: np.ndarray, first: np.ndarray) -> list[pa.Array]:
    """Two sums over each set that together tell it from all others."""
    found = []
    for salt in _SALTS:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
        found.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
    return found


def _hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, _, _, hashes, _ in _sets(batch.column(1)):
        yield hashes


def _traits(answers: Answers):
    """Size and identity of each text's set, and how many of its shingles may occur elsewhere."""

    def traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = answers.of_this_partition()
        for batch in batches:
            for row, end, owner, hashes, first in _sets(batch.column(1)):
                common = np.bincount(owner[known(hashes)], minlength=end - row)
                columns = [batch.column(0).slice(row, end - row), pa.array(np.diff(first), pa.int64()), *_identity(hashes, first), pa.array(common, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "common"])

    return traits


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets themselves, as lists of hashes."""
    for batch in batches:
        for _, _, _, hashes, first in _sets(batch.column(0)):
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*_identity(hashes, first), lists], ["set_a", "set_b", "hashes"])


def _enough(shared: str | Column, size_a: str, size_b: str, percent: int) -> Column:
    """Whether sets of these sizes are linked if they share so many shingles."""
    shared = F.col(shared) if isinstance(shared, str) else shared
    return (100 + percent) * shared >= percent * (F.col(size_a) + F.col(size_b))


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """Lists of sets by shingle: (token, node, size, reach, near, central).

    reach is how many shingles a set has from this one on, which is the most that it can share with another
    if this is the first that they share. near marks entries that reach a set of the same size.
    """
    tokens = sets.select("node", "size", F.explode("hashes").alias("token"))
    counts = tokens.groupBy("token").agg(F.count("*").alias("texts"))
    ranked = tokens.join(counts.hint("merge"), "token").groupBy("node", "size")
    ranked = ranked.agg(F.array_sort(F.collect_list(F.struct("texts", "token"))).alias("tokens"), F.sum(F.expr("IF(texts > 1, 1, 0)")).alias("common"))
    least = F.ceil(F.col("size") * percent / 100)
    first = ranked.select("node", "size", "common", F.posexplode(F.slice("tokens", 1, (F.col("size") - least + 1).cast("int"))).alias("position", "x"))
    reach = F.col("size") - F.col("position")
    near = (100 + percent) * reach >= 2 * percent * F.col("size")
    central = F.struct((F.col("common") / F.col("size")).alias("share"), (-F.col("node")).alias("first"))
    entries = first.filter("x.texts > 1").select(F.col("x.token").alias("token"), "node", "size", reach.alias("reach"), near.alias("near"), central.alias("central"))
    entries = stored(entries, "index")
    lists = entries.groupBy("token").agg(F.count("*").alias("members"), F.max("near").alias("any_near"), F.max("central")["first"].alias("leader"))
    return entries.join(lists.filter("members > 1 AND any_near").withColumn("leader", -F.col("leader")).drop("any_near"), "token")


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """What each set has more (`more`) and less (`less`) than its leader, and how much they share."""
    own = sets.select("node", "size", "hashes")
    lead = sets.select(F.col("node").alias("leader"), F.col("size").alias("leader_size"), F.col("hashes").alias("leader_hashes"))
    both = pairs.join(own.hint("merge"), "node").join(lead.hint("merge"), "leader")
    more, less = F.array_except("hashes", "leader_hashes"), F.array_except("leader_hashes", "hashes")
    return both.select("node", "leader", "size", "leader_size", more.alias("more"), less.alias("less")).withColumn("shared", F.col("size") - F.size("more"))


def _with_root(table: DataFrame, roots: DataFrame, node: str, name: str) -> DataFrame:
    found = table.join(roots.select(F.col("node").alias(node), F.col("root").alias(name)), node, "left")
    return found.withColumn(name, F.coalesce(name, node))


def _derived_links(pairs: DataFrame, differences: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, leader) that are linked, by their differences from the leader alone."""
    for side in ("a", "b"):
        known = differences.select(F.col("node").alias(side), "leader", *(F.col(x).alias(f"{x}_{side}") for x in ("size", "more", "less")), *(["leader_size"] if side == "a" else []))
        pairs = pairs.join(known.hint("merge"), [side, "leader"])
    shared = F.col("leader_size") - F.size(F.array_union("less_a", "less_b")) + F.size(F.array_intersect("more_a", "more_b"))
    return pairs.filter(_enough(shared, "size_a", "size_b", percent)).select("a", "b")


def _groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) of the sets that links connect with a smaller node."""
    index = stored(_index(sets, percent), "lists")
    pairs = index.filter("node != leader").select("node", "leader").distinct()
    differences = stored(_differences(pairs, sets), "differences")
    links = differences.filter(_enough("shared", "size", "leader_size", percent))
    roots = components(links.select(F.col("node").alias("a"), F.col("leader").alias("b")))

    shared = differences.select("node", "leader", "shared")
    index = index.filter("node != leader").join(shared, ["node", "leader"])
    spread = _with_root(index, roots, "node", "root")
    mixed = spread.groupBy("token").agg(F.min("root").alias("least"), F.max("root").alias("greatest")).filter("least != greatest").select("token")
    turn = F.expr("pmod(xxhash64(node), 1073741824) / 1073741824D * members").alias("turn")
    index = stored(index.join(mixed, "token").select("token", "leader", "members", "node", "size", "reach", "near", "shared", turn), "mixed")
    largest = index.agg(F.max("members")).first()[0] or 0
    low, high = 0, FIRST_BLOCK
    while low < largest:
        spread = _with_root(index, roots, "node", "root")
        sizes = spread.groupBy("token", "root").count().groupBy("token")
        main = sizes.agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.count("*").alias("roots")).filter("roots > 1").select("token", "main")
        spread = spread.join(main, "token")
        first = spread.filter(f"root != main AND turn >= {low} AND turn < {high}")
        first = first.select("token", *(F.col(x).alias(f"{x}_b") for x in ("node", "size", "reach", "near", "shared", "root")))
        most = F.least("shared", "shared_b") + F.least(F.col("size") - F.col("shared"), F.col("size_b") - F.col("shared_b"))
        possible = (F.col("near") | F.col("near_b")) & _enough(F.least(most, "reach", "reach_b"), "size", "size_b", percent)
        found = spread.join(first, "token").filter((F.col("root") != F.col("root_b")) & possible)
        found = found.groupBy(F.least("node", "node_b").alias("a"), F.greatest("node", "node_b").alias("b")).agg(F.min("leader").alias("leader"))
        links = stored(_derived_links(found, differences, percent), "links")
        if not links.isEmpty():
            roots = components(roots.toDF("a", "b").unionByName(links))
        low, high = high, high * FIRST_BLOCK
    return roots


def similar_texts(docs: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id that links reach.

    `docs` has doc_id and text; other columns are ignored. A-Z are lower-cased. A text with one
    or two words is one shingle. A text without words (or null) has none and no link: its
    component_id is its own doc_id. Rows that repeat a doc_id are texts of their own. A row
    without a doc_id is in a group only if an equal text with one is. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    answers = exchange(texts, _hashes, size // 6)
    traits = stored(texts.mapInArrow(_traits(answers), "doc_id long, n_shingles long, set_a long, set_b long, common long"), "traits")

    classes = traits.filter("n_shingles > 0").groupBy("set_a", "set_b")
    classes = classes.agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"), F.max("common").alias("common"))
    classes = stored(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    candidates = classes.filter(f"100 * common >= {link_percent} * size AND doc_id IS NOT NULL")
    listed = texts.hint("merge").join(candidates.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi").select("text")
    listed = listed.mapInArrow(_listed, "set_a long, set_b long, hashes array<long>")
    sets = listed.join(candidates, ["set_a", "set_b"]).select("node", "size", "hashes").dropDuplicates(["node"])
    roots = _groups(stored(sets, "sets"), link_percent)

    named = _with_root(classes.select("set_a", "set_b", "doc_id", "node"), roots, "node", "root")
    names = named.groupBy("root").agg(F.min("doc_id").alias("component"))
    named = named.join(names, "root").select("set_a", "set_b", "component")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return traits.join(named, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", component.alias("component_id"))
