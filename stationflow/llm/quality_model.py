"""A quality classifier over subword vectors.

Words and character n-grams of a text are hashed to learned vectors, their mean goes through a
softmax, and everything is trained by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.text import hash_words, mix, words_of

_BITS = 15
BUCKETS = 1 << _BITS
_SHIFT = np.uint64(64 - _BITS)
#: A bucket of its own for words that repeat the word before them.
_REPEAT = 0
_SHORTEST, _LONGEST = 3, 5


@dataclass
class QualityModel:
    """What a text's buckets add to the log-odds of good quality, on average, and what holds for any text."""

    evidence: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """The probability that a text is good.  An empty or NULL text gets that of the average example."""
        found = buckets(text)
        odds = self.bias + (float(self.evidence[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))


def buckets(text: str | None) -> np.ndarray:
    """The buckets of all words and of the 3 to 5 character sequences inside a word or at its edge."""
    words = hash_words(words_of(text))
    if not len(words):
        return np.empty(0, np.int64)
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    blank = np.cumsum((points == 32) | ((points >= 9) & (points <= 13)))
    whole = mix(words + np.uint64(1)) >> _SHIFT
    found = [np.where(words == np.roll(words, 1), np.uint64(_REPEAT), whole)]
    value = points
    for size in range(2, _LONGEST + 1):
        value = value[:-1] * np.uint64(0x9E3779B97F4A7C15) + points[size - 1:]
        if size >= _SHORTEST:
            inside = blank[size - 2:-1] == blank[:len(value)]
            found.append(mix(value[inside] + np.uint64(size)) >> _SHIFT)
    return np.concatenate(found).astype(np.int64)


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 4000) -> QualityModel:
    """A model of ``docs(doc_id, text)`` from ``labels(doc_id, label)``: 1 for good texts, 0 for bad ones.

    At most ``max_examples`` labels are used, chosen by a hash of their doc_id.  That many are small
    enough to be sent to the documents, and the features of their whole texts fit in the memory of
    one machine.  NULL labels are skipped.  Without examples every score is 0.5.
    """
    chosen = (labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "label").mapInPandas(_examples, "label int, bucket binary, share binary").toArrow()
    texts = [(np.frombuffer(b, np.int32), np.frombuffer(s, np.float32))
             for b, s in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist())]
    return train(texts, rows.column(0).to_numpy())


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int = 8, epochs: int = 4,
          rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Gradient descent over texts given as buckets and their shares."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    out, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(texts)
    for step, i in enumerate(np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)]) if steps else []):
        now = rate * (1 - step / steps)
        bucket, share = texts[i]
        mean = share @ vectors[bucket]
        logits = mean @ out + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = out @ error
        out -= now * np.outer(mean, error)
        bias -= 0.05 * now * error
        vectors[bucket] -= now * share[:, None] * back
    difference = out[:, 1] - out[:, 0]
    return QualityModel(vectors @ difference, float(bias[1] - bias[0]))


def quality_score(model: QualityModel, docs: DataFrame, text: str = "text") -> Column:
    """A column with the score of every text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score(text)


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [np.unique(buckets(text), return_counts=True) for text in batch["text"]]
        yield pd.DataFrame({"label": batch["label"], "bucket": [b.astype(np.int32).tobytes() for b, _ in rows],
                            "share": [(n / max(n.sum(), 1)).astype(np.float32).tobytes() for _, n in rows]})
