"""Language of texts, word by word, by a linear-chain conditional random field.

A word's score for each language is the sum of learned weights of its three-byte runs, its
first and last bytes and the word itself (a lexicon). Learned transitions say how likely the
next word stays in the language. Forward-backward turns both into the probability of each
language at each word, so a text that switches languages is followed through. The
language with the most probability over all words is the text's.

Training text is made of runs of words from documents of all languages, because real
documents carry one label and would teach the transitions nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, mix, split_words, text_chunks

UNKNOWN = "und"
BUCKETS = 1 << 18
CHAIN_WORDS = 64
RUN_WORDS = 40
SAMPLE_TEXTS = 400
BATCH_CHAINS, EPOCHS, RATE = 256, 4, 0.3


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the three-byte runs, where each word's runs start, and three buckets per word."""
    sizes = words.ends - words.starts
    first = np.cumsum(sizes) - sizes
    data = words.data.astype(np.uint64)
    data += np.uint64(32) * ((data >= 65) & (data <= 90))
    at = np.repeat(words.starts - first, sizes) + np.arange(int(sizes.sum()))
    here = data[at]
    before, after = data[at - 1], data[np.minimum(at + 1, len(data) - 1)]
    before[first] = after[first + sizes - 1] = 32
    runs = mix(before << np.uint64(16) | here << np.uint64(8) | after) % np.uint64(BUCKETS)
    last = first + sizes - 1
    head = here[first] << np.uint64(8) | after[first]
    tail = before[last] << np.uint64(8) | here[last] | before[np.maximum(last - 1, first)] << np.uint64(16)
    whole = np.stack([mix(head + np.uint64(1 << 40)), mix(tail + np.uint64(2 << 40)), mix(words.hashes)], axis=1) % np.uint64(BUCKETS)
    return runs.astype(np.int64), first, whole.astype(np.int64)


def _scores(weights: np.ndarray, runs: np.ndarray, first: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[runs], first, axis=0) + weights[whole].sum(axis=1)


def forward_backward(scores: np.ndarray, used: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language probabilities (chains x words x languages) and the summed ones of neighbouring pairs.

    `used` marks the words of each chain; the rest of a chain is padding.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(transitions)
    chains, length, languages = scores.shape
    forward, backward = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        x = forward[:, t - 1] @ step * local[:, t]
        forward[:, t] = np.where(used[:, t, None], x / x.sum(axis=1, keepdims=True), forward[:, t - 1])
    pairs = np.zeros((languages, languages))
    for t in range(length - 1, 0, -1):
        ahead = np.where(used[:, t, None], local[:, t] * backward[:, t], 0)
        x = ahead @ step.T
        both = np.einsum("ci,cj->cij", forward[:, t - 1], ahead) * step
        pairs += (both / np.maximum(both.sum(axis=(1, 2), keepdims=True), 1e-300)).sum(axis=0)
        backward[:, t - 1] = np.where(used[:, t, None], x / np.maximum(x.sum(axis=1, keepdims=True), 1e-300), 1)
    joint = forward * backward
    return joint / joint.sum(axis=2, keepdims=True), pairs


def _chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Chain and place in it of each word, for texts with these numbers of words."""
    chains = -(-counts // CHAIN_WORDS)
    place = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.cumsum(chains) - chains, counts) + place // CHAIN_WORDS, place % CHAIN_WORDS, int(chains.sum())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: pa.Array) -> Iterator[tuple[list[str], list[float]]]:
        """(language, share of the words' probability) of the texts, chunk by chunk."""
        for row, end, data, offsets in text_chunks(texts):
            words = split_words(data, offsets, lower=True)
            letters = np.concatenate([[0], np.cumsum((data | 32 >= 97) & (data | 32 <= 122))])
            lettered = letters[offsets[1:]] > letters[offsets[:-1]]
            for i in np.flatnonzero(~lettered & (np.diff(words.first) > 0)):
                lettered[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode()))
            if not self.languages or not lettered.any():
                yield [UNKNOWN] * (end - row), [0.0] * (end - row)
                continue
            chain, place, chains = _chains(np.diff(words.first))
            scores = np.zeros((chains, CHAIN_WORDS, len(self.languages)))
            used = np.zeros((chains, CHAIN_WORDS), bool)
            scores[chain, place], used[chain, place] = _scores(self.weights, *word_features(words)), True
            likely = forward_backward(scores, used, self.transitions)[0][chain, place]
            total = np.concatenate([np.zeros((1, likely.shape[1])), np.cumsum(likely, axis=0)])
            shares = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(np.diff(words.first), 1)[:, None]
            best = shares.argmax(axis=1)
            names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)]
            yield names, np.where(lettered, np.clip(shares.max(axis=1), 0, 1), 0.0).tolist()


def fit(texts: Sequence[str], languages: Sequence[str]) -> LanguageModel:
    """Train on texts with one language each, by stochastic gradients with adapted rates."""
    names = tuple(sorted(set(languages)))
    words = [text.encode().split() for text in texts]
    rng = np.random.default_rng(0)
    runs = [(w[i : i + RUN_WORDS], names.index(name)) for w, name in zip(words, languages, strict=True) for i in range(0, len(w), RUN_WORDS)]
    weights, transitions = np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names), len(names)))
    model = LanguageModel(names, weights, transitions)
    if len(names) < 2:
        return model
    squares, pair_squares = np.full_like(weights, 1e-2), np.full_like(transitions, 1.0)
    order = rng.permutation(len(runs))
    stream = [(w, label) for i in order for w, label in ((w, runs[i][1]) for w in runs[i][0])]
    size = CHAIN_WORDS * BATCH_CHAINS
    for _ in range(EPOCHS):
        for begin in range(0, len(stream), size):
            part = stream[begin : begin + size]
            labels = np.array([label for _, label in part])
            data = np.frombuffer(b" ".join(w for w, _ in part), np.uint8)
            features = word_features(split_words(data, np.array([0, len(data)]), lower=True))
            chain, place, chains = _chains(np.array([len(part)]))
            scores, used = np.zeros((chains, CHAIN_WORDS, len(names))), np.zeros((chains, CHAIN_WORDS), bool)
            scores[chain, place], used[chain, place] = _scores(weights, *features), True
            likely, pairs = forward_backward(scores, used, transitions)
            slope = np.eye(len(names))[labels] - likely[chain, place]
            same = np.flatnonzero(chain[1:] == chain[:-1])
            seen = np.zeros_like(pairs)
            np.add.at(seen, (labels[same], labels[same + 1]), 1)
            pair_slope = (seen - pairs) / chains
            pair_squares += pair_slope**2
            transitions += RATE * pair_slope / np.sqrt(pair_squares)
            found, first, whole = features
            owner = np.repeat(np.arange(len(part)), np.diff(first, append=len(found)))
            buckets = np.concatenate([found, whole.reshape(-1)])
            owners = np.concatenate([owner, np.repeat(np.arange(len(part)), whole.shape[1])])
            touched, at = np.unique(buckets, return_inverse=True)
            step = np.stack([np.bincount(at, slope[owners, k], len(touched)) for k in range(len(names))], axis=1) / chains
            squares[touched] += step**2
            weights[touched] += RATE * step / np.sqrt(squares[touched])
    return model


def fit_on_table(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit on documents with a lang, at most `sample_texts` of each, drawn by a hash of doc_id."""
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    ids = None
    for language in languages:
        part = known.filter(F.col("lang") == language).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
        ids = part if ids is None else ids.union(part)
    if ids is None:
        return fit([], [])
    rows = sorted((r.doc_id, r.lang, r.text) for r in known.select("doc_id", "lang", "text").join(F.broadcast(ids), "doc_id").collect())
    return fit([r[2] for r in rows], [r[1] for r in rows])


def detect_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (the language's share of the text, 0 to 1).

    Only the text decides. A text that is null or has no letter gives `und` and 0. Each row is
    judged alone, so repeated rows agree.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for more_names, more_scores in shared.value.predict(batch.column(1)):
                names += more_names
                scores += more_scores
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(detect, f"doc_id {doc_id}, lang_pred string, score double")
