"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labels(labels: DataFrame, label: str, size: int) -> DataFrame:
    """About ``size`` rows (doc_id, label) of each value of a label; null labels are left out.

    Rows are picked by a hash of doc_id, so every run picks the same ones.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    share = F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000)) / 1_000_000
    wanted = F.lit(False)
    for value, count in known.groupBy(label).count().collect():  # one row for each class
        wanted |= (F.col(label) == value) & (share < size / count)
    return known.where(wanted)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """Texts of such a sample. It has a bounded number of short rows and is sent to all tasks."""
    return docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels, label, size)), "doc_id")
