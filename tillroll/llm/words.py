"""Words of whole Arrow batches as 64-bit hashes, without a Python loop per word.

A word is a run of bytes that are not separators. Its hash is a polynomial over
its bytes, taken from one running sum over the batch, then mixed. Texts are
handled in chunks of half a megabyte, so memory does not grow with a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
CHUNK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""

    def run(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return run(_BASE), run(pow(_BASE, -1, 1 << 64))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


@dataclass
class Words:
    """Words of some texts. Text i owns the words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def texts_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """Words of the texts whose bytes are data[offsets[i]:offsets[i + 1]]."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values = BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(word)
    before[0] = False
    before[1:] = word[:-1]
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.empty_like(word)
    after[-1] = False
    after[:-1] = word[1:]
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length()) + 1
    powers, inverse = _powers(size)
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()) if texts.type != pa.large_binary() else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    rows = len(texts)
    if not rows:
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, np.int64, rows + 1, texts.offset * 8)
    data = np.frombuffer(content, np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(rows, max(end, row + 1))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of `length` consecutive words, by doubling; runs may cross texts."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out, done, power, have = None, 0, hashes, 1
    rest = length
    while rest:
        if rest & 1:
            part = power[done:]
            out = part if out is None else mix(out[: len(part)] * np.uint64(_BASE) + part[: len(out)])
            done += have
        rest >>= 1
        if rest:
            power = mix(power[:-have] * np.uint64(0xD6E8FEB86659FD93) + power[have:])
            have *= 2
    return out[: len(hashes) - length + 1]


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of `length` words inside one text.

    A text with fewer words gives its whole sequence as one run; one without words gives none.
    """
    counts = np.diff(words.first)
    runs = run_hashes(words.hashes, length)
    owner = words.texts_of_words()
    place = np.arange(len(words.hashes)) - words.first[owner]
    whole = np.flatnonzero(place + length <= counts[owner])
    texts, hashes = owner[whole], runs[whole]
    short = np.flatnonzero((counts > 0) & (counts < length))
    if len(short):
        extra = np.array(
            [_sequence(words.hashes[words.first[i] : words.first[i + 1]]) for i in short], np.uint64
        )
        texts, hashes = np.concatenate([texts, short]), np.concatenate([hashes, extra])
        order = np.argsort(texts, kind="stable")
        texts, hashes = texts[order], hashes[order]
    return texts, hashes


def _sequence(hashes: np.ndarray) -> int:
    total = len(hashes)
    for h in hashes.tolist():
        total = (total * _BASE + h) & 0xFFFFFFFFFFFFFFFF
    return total


def distinct_pairs(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs, ordered by text and hash."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(texts), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return texts[new], hashes[new]
