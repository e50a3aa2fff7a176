"""Deal rows into shards as one uniform shuffle, with shard sizes that are exact.

How many rows each input partition sends to each shard follows the multivariate hypergeometric
law, which is the law of a uniform shuffle. Given these counts, every partition permutes its
own rows; after the exchange the rows of each shard are permuted once more.

The counts form a matrix of partitions by shards. It is never built: a task finds its own row by
halving the list of partitions again and again and drawing how the shards' places split between
the halves. All draws are seeded, so a task that runs again decides alike.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 1 << 18  # rows of a shard that one task orders, about
STRATUM_ROWS = 900_000_000  # the sampler takes fewer than a billion rows at once


def shard_places(rows_before: int, shards: int) -> np.ndarray:
    """How many of the first rows each shard takes, so that counts differ by one at most."""
    return (rows_before + np.arange(shards)) // shards


def matrix_row(ends: np.ndarray, part: int, shards: int, seed: int) -> np.ndarray:
    """Rows that one partition sends to each shard. ``ends``: cumulative rows of the partitions."""
    before = lambda k: int(ends[k - 1]) if k else 0
    stratum = lambda k: before(k) // STRATUM_ROWS
    low = int(np.searchsorted(np.concatenate([[0], ends[:-1]]), stratum(part) * STRATUM_ROWS))
    high = int(np.searchsorted(np.concatenate([[0], ends[:-1]]), (stratum(part) + 1) * STRATUM_ROWS))
    places = shard_places(before(high), shards) - shard_places(before(low), shards)
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(places, before(middle) - before(low), method="marginals")
        low, high, places = (low, middle, left) if part < middle else (middle, high, places - left)
    return places


@lru_cache(maxsize=4)
def _deck(ends: bytes, part: int, shards: int, seed: int) -> np.ndarray:
    """The shard of every row of one partition, in random order."""
    counts = matrix_row(np.frombuffer(ends, np.int64), part, shards, seed)
    return np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    The input is written to the checkpoint folder first: partitions and the order of rows in them
    must not change between counting and dealing, also when executors are lost. Columns named
    shard or slot are replaced. An empty table stays empty; repeated rows are dealt singly.
    """
    rows = rows.drop("shard", "slot")
    fixed = rows.select(F.struct(*rows.columns).alias("row"), F.monotonically_increasing_id().alias("at")).checkpoint()
    part = F.shiftright("at", 33)
    counts = dict(fixed.groupBy(part.alias("part")).count().collect())  # one number for each partition
    ends = np.cumsum([counts.get(k, 0) for k in range(max(counts, default=-1) + 1)], dtype=np.int64)
    sent = rows.sparkSession.sparkContext.broadcast(ends.tobytes())

    @F.arrow_udf("int")
    def shard(at: pa.Array) -> pa.Array:
        at = at.to_numpy(zero_copy_only=False)
        out = np.empty(len(at), np.int32)
        for k in np.unique(at >> 33):
            own = at >> 33 == k
            out[own] = _deck(sent.value, int(k), shards, seed)[at[own] & ((1 << 33) - 1)]
        return pa.array(out)

    # The second permutation orders each shard by a random number. Blocks of it are numbered apart
    # and set one after the other, so no task holds a whole shard.
    total = int(ends[-1]) if len(ends) else 0
    blocks = total // shards // BLOCK_ROWS + 1
    mixed = fixed.withColumn("shard", shard("at")).withColumn("random", F.xxhash64(F.lit(seed), "at"))
    mixed = mixed.withColumn("block", F.pmod(F.shiftright("random", 20), F.lit(blocks)))
    nth = F.row_number().over(Window.partitionBy("shard", "block").orderBy("random", "at"))
    placed = mixed.withColumn("nth", nth.cast("long") - 1)
    if blocks > 1:
        sizes = mixed.groupBy("shard", "block").count()
        before = F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")
        placed = placed.join(sizes.select("shard", "block", before.alias("before")), ["shard", "block"])
    else:
        placed = placed.withColumn("before", F.lit(0))
    return placed.select("row.*", "shard", (F.col("before") + F.col("nth")).alias("slot"))


def shard_report(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place every document in a shard; shards hold equally many documents, give or take one."""
    text = F.coalesce(F.encode("text", "utf-8"), F.lit(b""))
    light = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(light, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
