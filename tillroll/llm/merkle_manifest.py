"""A manifest of a table of documents as a hash tree, and proofs that single rows belong to it.

Each row is a leaf. Per language, the leaves in order of doc_id are hashed in runs of eight, the
results again, and so on up to one subroot; the subroots give the root in the same way. Whoever
knows the root can check one row with the few digests beside its path, without the table.

The trees are worked on in superblocks of 8**4 neighbouring nodes:

1. Each superblock is reduced to its top node. The tops form a tree of their own, which is reduced
   in the same way until each tree has one node left.
2. On the way down, the nodes of a superblock and the one row that describes the path above it are
   cogrouped. The group finishes its own levels, joins both parts of each proof and folds it.

A language may thus hold most rows: its tree is spread over as many groups as it has superblocks.

A path is a list of runs from the node to the root. In each run, `*` stands for the node on the path.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ranks import ranked
from tillroll.llm.tables import stored

FAN, LEVELS = 8, 4
BLOCK = FAN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_NODES = "tree string, place long, digest string"


def leaf_digest(fields: Iterable[str] = FIELDS) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its value, or `-` for null."""
    values = [F.col(name).cast("string") for name in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str], first: bool) -> list[list[str]]:
    """The levels of a superblock above its nodes, up to one node.

    The first superblock of a tree ends where one node is left: if there are others, it is full.
    The others always rise by LEVELS, so that their tops stand beside each other.
    """
    found = [nodes]
    while len(found[-1]) > 1 or not first and len(found) <= LEVELS:
        last = found[-1]
        found.append([digest("".join(last[i : i + FAN])) for i in range(0, len(last), FAN)])
    return found


def runs_beside(found: list[list[str]], place: int) -> list[str]:
    """The runs on the path of a node through its superblock."""
    runs = []
    for level in found[:-1]:
        start = place - place % FAN
        run = level[start : start + FAN]
        run[place - start] = "*"
        runs.append("".join(run))
        place //= FAN
    return runs


def fold(leaf: str, path: Iterable[str]) -> str:
    """The root that follows from a leaf and the path above it."""
    for run in path:
        leaf = digest(run.replace("*", leaf))
    return leaf


def _top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    tree, block = key
    top = levels(nodes.sort_values("place")["digest"].tolist(), block == 0)[-1][0]
    return pd.DataFrame({"tree": [tree], "place": [block], "digest": [top]})


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of each superblock, as nodes of a smaller tree."""
    return stored(nodes.select("tree", "place", "digest").groupBy("tree", _block()).applyInPandas(_top, _NODES), "superblocks")


def _with_path(key: tuple, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    found = levels(nodes["digest"].tolist(), key[1] == 0)
    rest, top = above["path"].iloc[0].tolist(), above["top"].iloc[0]
    paths = [runs_beside(found, i) + rest for i in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"], "place": nodes["place"], "path": paths, "top": top})


def _paths(nodes: DataFrame) -> DataFrame:
    """(tree, place, path, top) of each node: the runs between it and the one node that its tree ends in."""
    if nodes.filter("place > 0").isEmpty():
        return nodes.select("tree", "place", F.expr("CAST(array() AS array<string>)").alias("path"), F.col("digest").alias("top"))
    above = _paths(_tops(nodes)).withColumnRenamed("place", "block")
    both = nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block"))
    return stored(both.applyInPandas(_with_path, "tree string, place long, path array<string>, top string"), "paths")


def _proofs(key: tuple, leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proof of each leaf of a superblock, and the root that follows from the row that is held."""
    leaves = leaves.sort_values("place")
    found = levels(leaves["digest"].tolist(), key[1] == 0)
    rest, root = above["path"].iloc[0].tolist(), above["root"].iloc[0]
    above_digests = "".join(rest).replace("*", "")
    proofs, folded = [], []
    for i, held in enumerate(leaves["held"]):
        runs = runs_beside(found, i)
        proofs.append(digest("".join(runs).replace("*", "") + above_digests))
        folded.append(fold(held, runs + rest))
    return pd.DataFrame(
        {
            "doc_id": leaves["doc_id"],
            "leaf": leaves["digest"],
            "subroot": above["top"].iloc[0],
            "root": root,
            "proof_sha256": proofs,
            "folded_root": folded,
            "verified": [x == root for x in folded],
        }
    )


def verify_rows(docs: DataFrame, held_text: str = "text") -> DataFrame:
    """Build the manifest of `docs` and check the rows that somebody holds against it.

    `docs` has doc_id, source, lang, n_chars and text. `held_text` names a column with the text of
    the row as it is to be checked; the other fields are taken to be unchanged. Other columns are
    ignored.

    One row per document: doc_id, leaf, subroot (of its language), root, proof_sha256 (digest of the
    proof: the digests beside the path, from the leaf up), folded_root (what the held row and the
    proof lead to) and verified (whether that is the root).

    Nulls have an encoding of their own, so null and empty texts differ. Rows without a language
    form the first tree, rows without a doc_id come first in theirs. Rows that repeat a doc_id are
    leaves of their own, in order of their digests. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    held = leaf_digest(held_text if name == "text" else name for name in FIELDS).alias("held")
    leaves = stored(ranked(docs.select(tree, "doc_id", leaf_digest().alias("digest"), held), "tree", ["doc_id", "digest", "held"]), "leaves")

    blocks = _paths(_tops(leaves))
    subroots = ranked(blocks.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("lang"), F.col("top").alias("digest")), "tree", ["lang"])
    subroots = stored(subroots, "subroots")
    roots = _paths(subroots).select("place", F.col("path").alias("path_above"), F.col("top").alias("root"))
    roots = subroots.join(roots, "place").select(F.col("lang").alias("tree"), "path_above", "root")
    above = blocks.join(roots, "tree").select("tree", F.col("place").alias("block"), F.concat("path", "path_above").alias("path"), "top", "root")

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    both = leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", "block"))
    return both.applyInPandas(
        _proofs,
        f"doc_id {doc_id}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )
