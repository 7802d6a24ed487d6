"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model sees which words, pairs of neighbours and pairs with one word between a text
holds, hashed to a fixed number of coordinates. FTRL-proximal gives each coordinate
its own learning rate, and its L1 term keeps the weight of whatever carries no
evidence at exactly zero. What remains is a few thousand numbers, which go to every task.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the model learns from: all, or this many chosen by a hash of their id.
TRAIN_ROWS = 20_000
BITS = 20
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.0

#: Upper case becomes lower case, punctuation becomes space.
_PLAIN = bytes(
    i + 32 if 65 <= i < 91 else 32 if i < 48 or 58 <= i < 65 or 91 <= i < 97 or 123 <= i < 128 else i for i in range(256)
)
_NEXT, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def features(text: str | None, hashes: dict) -> np.ndarray:
    """Coordinates of a text's words, neighbouring pairs and pairs with one word between, with repeats."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    joined = np.concatenate([h, (h[:-1] * _NEXT) ^ h[1:], (h[:-2] * _SKIP) ^ h[2:]])
    return ((joined * _NEXT) >> np.uint64(64 - BITS)).astype(np.int64)


def fit_ftrl(examples: Iterable[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias from pairs of distinct coordinates and label, visited in order ``epochs`` times."""
    examples = list(examples)
    size = (1 << BITS) + 1  # the last coordinate is the bias, which L1 leaves alone
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    bias = lambda: -z[-1] / ((BETA + np.sqrt(n[-1])) / ALPHA)
    for _ in range(epochs):
        for at, label in examples:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias(), -35, 35))) - label
            for where, old in ((at, w), (-1, bias())):
                rate = (np.sqrt(n[where] + error * error) - np.sqrt(n[where])) / ALPHA
                z[where] += error - rate * old
                n[where] += error * error
    return weights(slice(0, size - 1)), float(bias())


def fit_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, doc_id: str = "doc_id", text: str = "text") -> dict[int, float]:
    """Learn ``labels.toxic`` from the documents whose label row satisfies ``may_learn``.

    Returns the weights that are not zero, by coordinate; the bias stands at
    ``2 ** BITS``. Labels other than 0 and 1 are ignored. Without labels the result
    is a bias that gives probability one half.
    """
    known = labels.where(may_learn & F.col("toxic").isin(0, 1) & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), "toxic").orderBy(F.xxhash64(doc_id), doc_id, "toxic").limit(TRAIN_ROWS)
    chosen = docs.join(F.broadcast(known), docs[doc_id] == F.col("id")).select("id", "toxic", docs[text].alias("text"))
    bounded = chosen.orderBy(F.xxhash64("id"), "id", "toxic", F.xxhash64("text")).limit(TRAIN_ROWS)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = _WordHashes()
        rows = rows.iloc[np.random.default_rng(1).permutation(len(rows))]
        weights, bias = fit_ftrl((np.unique(features(t, hashes)), y) for t, y in zip(rows["text"], rows["toxic"]))
        at = np.flatnonzero(weights)
        return pd.DataFrame({"at": np.append(at, 1 << BITS), "weight": np.append(weights[at], bias)})

    found = bounded.groupBy().applyInPandas(fit, "at long, weight double").collect()
    return {r["at"]: r["weight"] for r in found} or {1 << BITS: 0.0}


def toxicity(text: Column, weights: dict[int, float]) -> Column:
    """Probability that a text is toxic, from 0 to 1. A missing text counts as empty."""
    at = np.fromiter(weights.keys(), np.int64, len(weights))
    value = np.fromiter(weights.values(), np.float64, len(weights))

    def score(texts: pd.Series) -> pd.Series:
        table, hashes = np.zeros((1 << BITS) + 1), _WordHashes()
        table[at] = value
        logits = []
        for t in texts:
            found = features(t, hashes)
            found = np.unique(found[table[found] != 0])
            logits.append(table[-1] + table[found].sum())
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -35, 35))), dtype="float64")

    return F.pandas_udf(score, "double")(text)
