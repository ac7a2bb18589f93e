"""Toxicity of texts by compression distance to two zstandard dictionaries.

One dictionary is trained on ordinary text. The other holds the words that toxic texts share and
that are far more frequent in them, so words that toxic and ordinary texts use alike don't blur the
distance. Each window of a text, one word, is compressed with the ordinary dictionary
alone and together with the toxic one. The share of its length that the second saves says how much of it
resembles toxic text. How many windows save how much becomes a probability by a logistic curve
fitted to labelled texts.

A zstandard frame has a fixed cost of about ten bytes, more than a short word is worth. Letters are
therefore spelled as three bytes each before they are compressed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOXIC_BYTES, ORDINARY_BYTES = 16384, 32768
LEAST_TEXTS, CONTRAST = 3, 20
FRAME_BYTES = 9
SAVED = (0.2, 0.35, 0.5, 0.6, 0.7, 0.8)
FOLDS = 2
SAMPLE_TEXTS, SAMPLE_TEXT_BYTES = 3000, 32768
KNOWN_WORDS = 1 << 17
_PUNCTUATION = b".,;:!?"
_SPELLED = [bytes((i * 2654435761 + j * 40503 + 12345 >> 7 + 5 * j) & 255 for j in range(3)) for i in range(256)]


def _words(text: bytes) -> list[bytes]:
    return [word.strip(_PUNCTUATION) for word in text.lower().split()]


def _spelled(word: bytes) -> bytes:
    return b"".join([_SPELLED[letter] for letter in b" " + word + b" "])


def _toxic_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words that several toxic texts share and that ordinary ones hardly use, the most common last."""
    texts = Counter(word for text in toxic for word in set(_words(text)))
    here, there = (Counter(word for text in part for word in _words(text)) for part in (toxic, ordinary))
    rate = CONTRAST * len(toxic) / max(1, len(ordinary))
    return [word for n, word in sorted((n, word) for word, n in texts.items() if word and n >= LEAST_TEXTS and here[word] >= rate * there[word])]


def _ordinary_dictionary(texts: list[bytes], without: set[bytes]) -> bytes:
    """Trained on every second text; too few texts for training serve as they are."""
    samples = [b"".join(_spelled(word) for word in _words(text) if word not in without) for text in texts[::2]]
    try:
        return zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-ORDINARY_BYTES:]


@lru_cache(maxsize=2)
def _savings(toxic: bytes, ordinary: bytes) -> Callable[[bytes], float]:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=17, hash_log=17, search_log=7, min_match=3, target_length=64, strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=0
    )
    plain, both = (
        zstandard.ZstdCompressor(
            compression_params=parameters, dict_data=zstandard.ZstdCompressionDict(content or b" " * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        ).compress
        for content in (ordinary, ordinary + toxic)
    )

    @lru_cache(maxsize=KNOWN_WORDS)
    def saved(word: bytes) -> float:
        window = _spelled(word)
        length = len(plain(window))
        return (length - len(both(window))) / (length - FRAME_BYTES)

    return saved


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...] = (-30.0,) + (0.0,) * (1 + 2 * len(SAVED))

    def features(self, text: bytes) -> np.ndarray:
        """How many windows there are, and how many save at least each share of their length."""
        saved = np.array([*map(_savings(self.toxic, self.ordinary), _words(text))])
        counts = np.array([np.count_nonzero(saved >= share) for share in SAVED], float)
        return np.array([1.0, np.log1p(len(saved)), *np.log1p(counts), *np.sqrt(counts / max(1, len(saved)))])

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ np.array(self.weights), -30, 30))))


def _logistic(rows: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small ridge, by Newton's method."""
    beta, ridge = np.zeros(rows.shape[1]), np.diag([1e-6, *[0.3] * (rows.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weight * (labels - p)) - ridge @ beta
        step = np.linalg.solve((rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge + 1e-9 * np.eye(len(beta)), slope)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return beta


def _dictionaries(texts: list[bytes], labels: np.ndarray) -> ToxicityModel:
    toxic, ordinary = ([text for text, label in zip(texts, labels, strict=True) if label == x] for x in (True, False))
    words = _toxic_words(toxic, ordinary)
    return ToxicityModel(b"".join(map(_spelled, words))[-TOXIC_BYTES:], _ordinary_dictionary(ordinary, set(words)))


def fit(texts: Sequence[str | None], toxic: Sequence[int], toxic_rate: float) -> ToxicityModel:
    """Train the dictionaries on all texts, and the curve on texts that their own dictionaries have not seen.

    For the curve the texts of either label are dealt into folds; each fold is measured with dictionaries of the
    others. `toxic_rate` is the share of toxic texts in general; the sample may hold another one.
    """
    content = [(text or "").encode() for text in texts]
    labels = np.array(toxic, bool)
    if labels.all() or not labels.any():
        return ToxicityModel(b"", b"")
    fold = np.zeros(len(labels), int)
    for value in (False, True):
        fold[labels == value] = np.arange(np.count_nonzero(labels == value)) % FOLDS
    rows = np.zeros((len(labels), len(ToxicityModel.weights)))
    for k in range(FOLDS):
        others = np.flatnonzero(fold != k)
        model = _dictionaries([content[i] for i in others], labels[others])
        for i in np.flatnonzero(fold == k):
            rows[i] = model.features(content[i])
    share = labels.mean()
    weight = np.where(labels, toxic_rate / share, (1 - toxic_rate) / (1 - share))
    beta = _logistic(rows, labels.astype(float), weight)
    return replace(_dictionaries(content, labels), weights=tuple(beta.tolist()))


def fit_on_tables(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit on labelled documents: at most `sample_texts` toxic and twice as many ordinary ones.

    `labels` has doc_id and toxic (0 or 1; null rows are ignored). The sample is drawn by a hash
    of doc_id, so reruns agree. Texts over 32 KB are not learned from, which bounds the sample's bytes.
    """
    labels = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    rate = labels.agg(F.avg("toxic")).first()[0] or 0.0
    picked = [labels.filter(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size) for value, size in ((1, sample_texts), (0, 2 * sample_texts))]
    sample = F.broadcast(picked[0].union(picked[1]))
    short = docs.select("doc_id", "text").filter(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_TEXT_BYTES)
    rows = sorted((r.doc_id, r.text or "", r.toxic) for r in short.join(sample, "doc_id").collect())
    return fit([r[1] for r in rows], [r[2] for r in rows], rate)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 if score is at least `threshold`).

    Only the text decides; null counts as empty, and an empty text gets the score of a text
    without windows. Each row is scored alone, so repeated rows get equal scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py() or b"") for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_id}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below `threshold`, with all columns.

    At one half, a text goes if it is likelier toxic than not.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda text: model.score(text.encode())).astype("float64")

    return docs.filter(score("text") < threshold)
