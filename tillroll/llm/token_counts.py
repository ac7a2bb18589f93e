"""Token counts of byte-level BPE vocabularies, without making token ids.

A text splits into pieces by the vocabulary's pattern. In each piece, a heap yields the
adjacent pair that merges first and a linked list joins it, until no pair of the
vocabulary is left. A piece has as many tokens as bytes, less one for each merge. The heap
keeps this near-linear even for a piece as long as its text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_KEPT = 500_000
SHIFT = 31
PLACE = (1 << SHIFT) - 1
PIECE_LENGTH_KEPT = 60


def byte_characters() -> list[str]:
    """The characters that stand for the 256 bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others for 256 and up in turn.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def merge_ranks(merges: list[tuple[str, str]]) -> dict[int, int]:
    """Rank of each pair of symbols that merges, by left << SHIFT | right.

    Symbols are numbers here: a byte is itself, and what the pair of rank r makes is 256 + r.
    """
    numbers = {character: byte for byte, character in enumerate(byte_characters())}
    ranks = {}
    for rank, (a, b) in enumerate(merges):
        ranks[numbers[a] << SHIFT | numbers[b]] = rank
        numbers.setdefault(a + b, 256 + rank)
    return ranks


def count_merged(symbols: list[int], ranks: dict[int, int]) -> int:
    """How many symbols are left when the adjacent pair of lowest rank is merged again and again."""
    size = left = len(symbols)
    rank_of = ranks.get
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    rank_at = [rank_of(a << SHIFT | b, -1) for a, b in zip(symbols, symbols[1:], strict=False)]
    heap = [rank << SHIFT | i for i, rank in enumerate(rank_at) if rank >= 0]
    heapify(heap)
    rank_at.append(-1)
    while heap:
        first = heappop(heap)
        i, rank = first & PLACE, first >> SHIFT
        if rank_at[i] != rank:
            continue
        j = after[i]
        k = after[i] = after[j]
        rank_at[i] = rank_at[j] = -1
        symbols[i] = merged = 256 + rank
        left -= 1
        if k < size:
            before[k] = i
            rank = rank_at[i] = rank_of(merged << SHIFT | symbols[k], -1)
            if rank >= 0:
                heappush(heap, rank << SHIFT | i)
        h = before[i]
        if h >= 0:
            rank = rank_at[h] = rank_of(symbols[h] << SHIFT | merged, -1)
            if rank >= 0:
                heappush(heap, rank << SHIFT | h)
    return left


class _Kept(dict):
    """Values by key, computed when first asked for and dropped together when there are too many."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= PIECE_LENGTH_KEPT:
            if len(self) >= PIECES_KEPT:
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.ranks = merge_ranks([m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"]])
        special = [x["content"] for x in content["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.pattern = regex.compile(PATTERN)
        self.pieces = _Kept(self._count_piece)
        self.words = _Kept(self._count_word)

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special.search(text) else [text]
        return len(parts) - 1 + sum(map(self._count_part, parts))

    def _count_part(self, text: str) -> int:
        """A space between two other characters goes with what follows, so words can be counted one by one."""
        first, *rest = text.split(" ")
        total = sum(map(self.words.__getitem__, rest))
        if total != total or not first or first[-1].isspace():
            return self._count_pieces(text)
        return self._count_pieces(first) + total

    def _count_word(self, word: str) -> float:
        """Tokens of a word and the space before it; not a number if white space touches that space or the next."""
        if not word or word[0].isspace() or word[-1].isspace():
            return float("nan")
        return self._count_pieces(f" {word}")

    def _count_pieces(self, text: str) -> int:
        return sum(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def _count_piece(self, piece: str) -> int:
        return count_merged(list(piece.encode()), self.ranks)


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than `limit` tokens).

    `tokenizer` is the path of a byte-level BPE file of the tokenizers library. Null text
    counts as empty, with 0 tokens. The strings of special tokens in a text count as one
    token each. Nulls, repeated rows and extra columns need no care: each row is counted alone.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer)
        for batch in batches:
            counts = [int(counter.count(text.as_py() or "")) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", size, "text").mapInArrow(count, f"doc_id {doc_id}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
