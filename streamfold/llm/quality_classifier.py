"""Tell good texts from bad ones by regularised quadratic discriminant analysis.

Each text becomes a few statistics that do not depend on its length. Each class of labelled
texts gets a mean and a covariance, shrunk towards the pooled covariance and a multiple of the
identity. A text's score compares its Mahalanobis distances to the classes, taken with
Cholesky factors that are computed once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.words import hash_words, text_blocks

# What each place of the statistics vector holds; shares are of the text's bytes or words.
STATISTICS = ("capitals", "digits", "signs", "stops", "line_ends", "repeated_words", "word_bytes")
SHORT = 20  # plain five-letter words added to every text, so that a few words say little
POOLING, RIDGE = 0.1, 0.05  # shares of the pooled covariance and of the identity

_CLASS = np.zeros(256, np.uint8)  # 1 capital letter, 2 digit, 3 sign, 4 full stop or comma, 5 line end
_CLASS[65:91], _CLASS[48:58], _CLASS[10] = 1, 2, 5
_CLASS[[33, 35, 36, 37, 38, 42, 60, 62, 63, 64, 94, 95, 123, 124, 125, 126]] = 3
_CLASS[[44, 46]] = 4


class Discriminant(NamedTuple):
    """Per class (0 and 1): mean, inverse Cholesky factor, and log prior less half the log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; a null text counts as empty."""
    out = [np.zeros((0, len(STATISTICS)))]
    for _, raw, offsets in text_blocks(column):
        words, begins = hash_words(raw, offsets)
        size, count = np.diff(offsets), np.diff(begins)
        kind = _CLASS[raw]
        total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
        same = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1]
        repeated = same[begins[1:]] - same[np.minimum(begins[:-1] + 1, begins[1:])]
        spaces = total(raw == 32) + total(kind == 5)
        shares = [total(kind == k) / (size + SHORT * 5) for k in (1, 2, 3, 4, 5)] + [np.maximum(repeated, 0) / (count + SHORT)]
        mean_size = (size - spaces + SHORT * 5) / (count + SHORT)
        out.append(np.stack([*map(np.sqrt, shares), np.log(mean_size)], 1))
    return np.concatenate(out)


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats): the statistics of every whole text."""

    @F.arrow_udf("array<double>")
    def stats(text: pa.Array) -> pa.Array:
        values = statistics(text)
        return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS), values.ravel())

    return docs.select("doc_id", stats("text").alias("stats"))


def fit(stats: DataFrame, label: str) -> Discriminant:
    """Fit on all rows with a label of 0 or 1; only sums of products reach the driver."""
    d = len(STATISTICS)
    x = [F.get("stats", F.lit(i)) for i in range(d)]
    sums = [F.sum(a) for a in x] + [F.sum(x[i] * x[j]) for i in range(d) for j in range(d)]
    rows = stats.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count("*"), *sums).collect()
    found = {int(r[0]): np.array(r[1:], float) for r in rows}
    blank = np.concatenate([[1.0], np.zeros(d), np.eye(d).ravel()])  # a class without examples
    moments = [found.get(k, blank) for k in (0, 1)]
    counts = np.array([m[0] for m in moments])
    means = np.array([m[1 : d + 1] / m[0] for m in moments])
    own = np.array([m[d + 1 :].reshape(d, d) / m[0] - np.outer(a, a) for m, a in zip(moments, means)])
    pooled = np.tensordot(counts / counts.sum(), own, 1)
    factors, offsets = [], []
    for k in (0, 1):
        s = (1 - POOLING) * own[k] + POOLING * pooled
        s = (1 - RIDGE) * s + (RIDGE * np.trace(s) / d + 1e-9) * np.eye(d)
        root = np.linalg.cholesky(s)
        factors.append(np.linalg.inv(root))
        offsets.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(root)).sum())
    return Discriminant(means, np.array(factors), np.array(offsets))


def score(stats: str, model: Discriminant) -> Column:
    """Probability (0 to 1) of label 1 for a column of statistics."""

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        x = column.flatten().to_numpy().reshape(-1, len(STATISTICS))
        log = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, o in zip(*model)]
        return pa.array(1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500))))

    return probability(F.col(stats))
