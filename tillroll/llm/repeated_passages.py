"""Remove passages of 20 or more words that already occur earlier in the corpus.

This takes a suffix tree over all texts, of which only the nodes at least 20 words
deep matter. Three steps keep it small:

1. Partitions exchange compressed hashes of their 20-word windows (see
   hash_exchange). Suffixes whose first 20 words occur once can't hang under a deep node
   and are dropped.
2. The others are dealt out by a run of words in them that all suffixes under one deep node
   share, so that each subtree lies in one partition. Neighbouring suffixes travel together
   as one piece of text, and a partition sends each window once, however often it has it.
3. Each task divides its suffixes by prefixes, longer ones where many suffixes share them,
   until a group fits in memory. It sorts the group by words; neighbours that agree in 20
   words hang under one deep node, and all but the earliest of its leaves are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hash_exchange import exchange
from tillroll.llm.words import Words, mix, run_hashes, split_words, text_chunks

WINDOW_WORDS = 20
KEY_WORDS = 4
GROUP_SUFFIXES = 200_000
SENT_BYTES = 4 << 20
_PIECES = "key long, doc_id long, start long, windows long, words binary"
_REPEATS = "doc_id long, start long, windows long"


def _windows(words: Words) -> np.ndarray:
    """Index of the first word of each window that lies in one text."""
    owner = words.texts_of_words()
    return np.flatnonzero(np.arange(len(owner)) + WINDOW_WORDS <= words.first[owner + 1]) if len(owner) else owner


def _window_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_chunks(batch.column(1)):
        words = split_words(data, offsets)
        yield run_hashes(words.hashes, WINDOW_WORDS)[_windows(words)]


def _keys(hashes: np.ndarray) -> np.ndarray:
    """The least hash of all KEY_WORDS-word runs in each window."""
    least, have, want = run_hashes(hashes, KEY_WORDS), 1, WINDOW_WORDS - KEY_WORDS + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    return least


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new run starts: rows at which any column differs from the row before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _pieces(keys, docs, starts, at, symbols) -> Iterator[pa.RecordBatch]:
    """Rows of consecutive windows with one key; with symbols, each has the words of its windows."""
    first = _runs(keys, docs, starts - np.arange(len(starts)))
    counts = np.diff(first, append=len(keys))
    sizes = counts + WINDOW_WORDS - 1 if symbols is not None else np.zeros(len(first), np.int64)
    a = 0
    while a < len(first):
        b = max(a + 1, int(np.searchsorted(np.cumsum(sizes[a:]) * 4 + np.arange(1, len(first) - a + 1) * 40, SENT_BYTES)) + a)
        ends = np.concatenate([[0], np.cumsum(sizes[a:b])])
        content = b""
        if symbols is not None:
            content = symbols[np.repeat(at[first[a:b]] - ends[:-1], sizes[a:b]) + np.arange(ends[-1])].tobytes()
        text = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(content)])
        rows = first[a:b]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[rows].view(np.int64)), pa.array(docs[rows]), pa.array(starts[rows]), pa.array(counts[a:b]), text],
            ["key", "doc_id", "start", "windows", "words"],
        )
        a = b


def _prefix_groups(symbols: np.ndarray, suffixes: np.ndarray, places: np.ndarray, depth: int = 0) -> Iterator[np.ndarray]:
    """Divide suffixes (rows of `places`) into groups of limited size that hold whole prefixes."""
    if len(places) <= GROUP_SUFFIXES or depth == WINDOW_WORDS:
        yield places
        return
    word = symbols[suffixes[places] + depth]
    order = np.argsort(word, kind="stable")
    places, word = places[order], word[order]
    bounds = [*_runs(word), len(places)]
    begin = 0
    for a, b in zip(bounds, bounds[1:], strict=False):
        if b - begin > GROUP_SUFFIXES and a > begin:
            yield places[begin:a]
            begin = a
        if b - a > GROUP_SUFFIXES:
            yield from _prefix_groups(symbols, suffixes, places[a:b], depth + 1)
            begin = b
    if begin < len(places):
        yield places[begin:]


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of the pieces that also start earlier; pieces without words are known repeats."""
    held = []
    for batch in batches:
        sent = np.diff(np.frombuffer(batch.column(4).buffers()[1], np.int32, len(batch) + 1, batch.column(4).offset * 4)) > 0
        known = batch.filter(pa.array(~sent))
        yield pa.RecordBatch.from_arrays(known.columns[1:4], ["doc_id", "start", "windows"])
        held.append(batch.filter(pa.array(sent)))
    if not sum(map(len, held)):
        return
    table = pa.Table.from_batches(held)
    docs, starts, counts = (table[c].to_numpy() for c in ("doc_id", "start", "windows"))
    symbols = np.frombuffer(b"".join(x.as_py() for c in table["words"].chunks for x in c), np.uint32)
    before = np.cumsum(counts) - counts
    step = np.arange(int(counts.sum())) - np.repeat(before, counts)
    sizes = counts + WINDOW_WORDS - 1
    suffixes = np.repeat(np.cumsum(sizes) - sizes, counts) + step
    docs, starts = np.repeat(docs, counts), np.repeat(starts, counts) + step
    repeated = np.zeros(len(docs), bool)
    for group in _prefix_groups(symbols, suffixes, np.arange(len(docs))):
        words = symbols[suffixes[group][:, None] + np.arange(WINDOW_WORDS)].view(np.uint64)
        order = np.lexsort([starts[group], docs[group], *words.T])
        group, words = group[order], words[order]
        node = np.ones(len(group), bool)
        node[1:] = (words[1:] != words[:-1]).any(axis=1)
        earliest = group[np.flatnonzero(node)][np.cumsum(node) - 1]
        repeated[group] = (docs[group] != docs[earliest]) | (starts[group] != starts[earliest])
    docs, starts = docs[repeated], starts[repeated]
    if len(docs):
        first = _runs(docs, starts - np.arange(len(starts)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs[first]), pa.array(starts[first]), pa.array(np.diff(first, append=len(docs)))], ["doc_id", "start", "windows"]
        )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Runs of consecutive windows whose words also start earlier: doc_id, start (word), windows.

    `docs` has doc_id and text. Earlier means a smaller doc_id, or an earlier word of the same document.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    answers = exchange(texts, _window_hashes, size // 6)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = answers.of_this_partition()
        parts, symbols, total = [], [], 0
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column(1)):
                words = split_words(data, offsets)
                windows = _windows(words)
                hashes = run_hashes(words.hashes, WINDOW_WORDS)[windows]
                often = known(hashes)
                windows, hashes = windows[often], hashes[often]
                if not len(windows):
                    continue
                owner = np.searchsorted(words.first, windows, "right") - 1
                ids = batch.column(0).slice(row, end - row).to_numpy()
                parts.append((hashes, _keys(words.hashes)[windows], ids[owner], windows - words.first[owner], windows + total))
                symbols.append(words.hashes.astype(np.uint32))
                total += len(symbols[-1])
        if not parts:
            return
        hashes, keys, ids, starts, at = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((starts, ids, hashes))
        run = _runs(hashes[order])
        earliest = np.repeat(order[run], np.diff(run, append=len(order)))
        later = np.zeros(len(order), bool)
        later[order] = (ids[order] != ids[earliest]) | (starts[order] != starts[earliest])
        yield from _pieces(mix(ids[later].view(np.uint64)), ids[later], starts[later], at[later], None)
        yield from _pieces(keys[~later], ids[~later], starts[~later], at[~later], np.concatenate(symbols))

    return texts.mapInArrow(send, _PIECES).repartition("key").mapInArrow(_repeats, _REPEATS)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, repeats in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
            words = (text.as_py() or b"").split()
            total = len(words)
            if repeats.is_valid:
                covered = np.zeros(total + 1, np.int64)
                for repeat in repeats.as_py():
                    covered[min(total, repeat["start"])] += 1
                    covered[min(total, repeat["start"] + repeat["windows"] + WINDOW_WORDS - 1)] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
            rows.append((total, total - len(words), b" ".join(words)))
        counts, removed, kept = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text (kept words joined by one space).

    Removes each word that a repeated window of 20 words covers. All windows are judged on
    the input texts. Null text counts as empty. A row without doc_id keeps its words and makes
    no other row lose any. Rows that repeat a doc_id count as one document: they don't repeat each
    other, and all lose the words at the places at which one of them does, even if their texts differ.
    """
    repeats = repeated_windows(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(repeats, "doc_id", "left")
    return texts.select("doc_id", "text", "repeats").mapInArrow(_without_repeats, "doc_id long, n_words long, n_removed long, kept_text string")
