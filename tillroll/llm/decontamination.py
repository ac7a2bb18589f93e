"""Training documents that hold passages of a benchmark, also with some words replaced.

Spaced seeds find them: a mask picks some of 13 consecutive words, and the picked words are
hashed. A replaced word only spoils the hashes that pick it. The masks are chosen so that one of them
avoids the replaced words wherever they are, as long as a fifth of the words at most is replaced. Around
each hit the document and the benchmark item are compared word by word.

Words are runs of letters and digits with A-Z lower-cased, so punctuation and line
breaks make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, mix, split_words, text_chunks

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
LEAST_ITEM_WORDS = 5
LEAST_OVERLAP = 13
PICKED_WORDS = 7
MISMATCH_COST = 4
BLOCK_BYTES = 8 << 20
_OVERLAPS = "doc_id long, item_id long, start long, words long, equal_words long"


@lru_cache(maxsize=None)
def masks(words: int) -> tuple[str, ...]:
    """Masks of which one fits into any passage of so many words (13 at most) without meeting a replaced word.

    Each step takes the mask that avoids most of the sets of replaced words that are still open.
    """
    replaced = words // 5
    picked = min(PICKED_WORDS, words - replaced - (words > 6))
    open_sets = set(combinations(range(words), replaced))
    avoided = {}
    for rest in combinations(range(1, words), picked - 1):
        mask = (0, *rest)
        places = [{x + shift for x in mask} for shift in range(words - mask[-1])]
        avoided[mask] = {x for x in open_sets if any(place.isdisjoint(x) for place in places)}
    chosen = []
    while open_sets:
        best = max(avoided, key=lambda mask: len(avoided[mask] & open_sets))
        open_sets -= avoided[best]
        chosen.append("".join("1" if i in best else "0" for i in range(best[-1] + 1)))
    return tuple(chosen)


def _masked(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the picked words for each start at which the mask fits."""
    size = max(0, len(hashes) - len(mask) + 1)
    total = np.full(size, len(mask), np.uint64)
    for i, picked in enumerate(mask):
        if picked == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + size]
    return mix(total)


@dataclass(frozen=True)
class Block:
    """Some benchmark items and, for each mask, their sorted hashes with item and place."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: list[tuple[int, str]]) -> Block:
        ids, words, found = [], [], {}
        for item_id, text in items:
            hashes = split_words(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]), SEPARATORS, lower=True).hashes
            if len(hashes) < LEAST_ITEM_WORDS:
                continue
            for mask in masks(min(len(hashes), LEAST_OVERLAP)):
                masked = _masked(hashes, mask)
                found.setdefault(mask, []).append((masked, np.full(len(masked), len(ids)), np.arange(len(masked))))
            ids.append(item_id)
            words.append(hashes)
        seeds = {}
        for mask, parts in found.items():
            hashes, item, place = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            seeds[mask] = hashes[order], item[order], place[order]
        return cls(ids, words, seeds)

    def hits(self, words: Words) -> set[tuple[int, int, int]]:
        """(text, item, first word of the item if it lay whole in the words) of each seed in common."""
        found = set()
        for mask, (hashes, item, place) in self.seeds.items():
            masked = _masked(words.hashes, mask)
            low = np.searchsorted(hashes, masked)
            starts = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == masked)
            owner = np.searchsorted(words.first, starts, "right") - 1
            inside = starts + len(mask) <= words.first[owner + 1]
            for at, text in zip(starts[inside].tolist(), owner[inside].tolist(), strict=True):
                for i in range(low[at], np.searchsorted(hashes, masked[at], "right")):
                    found.add((text, int(item[i]), at - int(place[i])))
        return found


def best_overlap(equal: np.ndarray) -> tuple[int, int]:
    """Bounds of the run with most equal words, when each other word costs MISMATCH_COST of them."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))])
    gain = score - np.minimum.accumulate(score)
    end = int(gain.argmax())
    return int(np.flatnonzero(score[: end + 1] == score[: end + 1].min())[-1]), end


def longest_alike(equal: np.ndarray) -> tuple[int, int]:
    """Bounds of the longest run in which at least 80 % of the words are equal."""
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -4))])
    highest_after = np.maximum.accumulate(score[::-1])[::-1]
    ends = np.searchsorted(-highest_after, -score, "right") - 1
    begin = int((ends - np.arange(len(score))).argmax())
    return begin, int(ends[begin])


def _overlaps(block: Block, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
    for text, item, at in block.hits(words):
        begin, end = words.first[text], words.first[text + 1]
        wanted = block.words[item]
        low, high = max(at, begin), min(at + len(wanted), end)
        equal = words.hashes[low:high] == wanted[low - at : high - at]
        least = min(LEAST_OVERLAP, len(wanted))
        a, b = best_overlap(equal)
        if b - a < least:
            a, b = longest_alike(equal)
        if b - a >= least:
            yield text, block.ids[item], int(low + a - begin), b - a, int(equal[a:b].sum())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of benchmark items in documents: doc_id, item_id, start, words, equal_words.

    `docs` has doc_id and text, `benchmark` item_id and text. A row means that `words` consecutive
    words of the document, from word `start` on, agree with the item in at least 80 %, and that
    they are at least 13 words or the whole item. An item with fewer than 5 words says too little and is
    ignored, as are null texts and ids.
    Of several overlaps with one item, the longest is given.

    The benchmark is taken in blocks of a few megabytes, each of which is sent to all tasks.
    """
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    found = None
    for number in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        shared = docs.sparkSession.sparkContext.broadcast(Block.of([(r.item_id, r.text) for r in rows]))
        part = texts.mapInArrow(_finder(shared), _OVERLAPS)
        found = part if found is None else found.unionByName(part)
    longest = F.max(F.struct("words", "equal_words", (-F.col("start")).alias("start"))).alias("x")
    return found.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", (-F.col("x.start")).alias("start"), "x.words", "x.equal_words"
    )


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, _, data, offsets in text_chunks(batch.column(1)):
                for text, *rest in _overlaps(shared.value, split_words(data, offsets, SEPARATORS, lower=True)):
                    rows.append((batch.column(0)[row + text].as_py(), *rest))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "start", "words", "equal_words"])

    return find


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no passage of the benchmark; rows without doc_id stay."""
    return docs.join(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
