"""Keep intermediate tables, and fetch the texts of some documents without moving all the others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.session import scratch_dir

BITS = 1 << 23


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back: it is computed once, and kept."""
    path = scratch_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bitmap(values: DataFrame, bit: Column) -> Broadcast[np.ndarray]:
    """Send a bitmap of one megabyte to every executor, with the bits set that some rows name (0 to BITS - 1)."""
    taken = values.select(bit.alias("bit")).distinct().toPandas().bit.to_numpy(np.int64)
    bits = np.zeros(BITS, bool)
    bits[taken] = True
    return values.sparkSession.sparkContext.broadcast(np.packbits(bits))


def is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether each of some bits of a bitmap is set."""
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)


def in_set(values: DataFrame, column: Column) -> Column:
    """Whether a whole-number column may hold one of some values: true for all of them, and for few others.

    The values (first column) become a bitmap, however many there are.
    """
    bit = lambda x: F.pmod(F.xxhash64(x.cast("long")), F.lit(BITS))
    sent = bitmap(values, bit(F.col(values.columns[0])))

    @F.arrow_udf("boolean")
    def found(bit: pa.Array) -> pa.Array:
        return pa.array(is_set(sent.value, bit.to_numpy(zero_copy_only=False)))

    return found(bit(column))


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, text) of the documents with some ids, and of few others; join to be exact."""
    return docs.select("doc_id", "text").where(in_set(ids, F.col("doc_id")))
