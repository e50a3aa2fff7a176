"""Message-log records: coordinates, arrival order and text views of keys and values.

A record is ``key binary, value binary, topic string, partition int, offset long,
timestamp timestamp``. It is identified by ``(topic, partition, offset)``; rows that share
those coordinates are stored copies of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

COORDS = ["topic", "partition", "offset"]

# Arrival order of records across topics: record time, then topic name, partition, offset.
# Topic names sort blocked_users < censor-actions < messages, so actions that arrive in
# the same millisecond as a message come before it.
ARRIVAL_ORDER = ["arrival", "topic", "partition", "offset"]


def of_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Records of the given topics; the filter reaches the Parquet scan."""
    return records.where(F.col("topic").isin(list(topics)))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: stored copies of the same coordinates count once.

    Rows with equal coordinates are whole copies of each other, so a distinct over all
    columns removes them with a hash aggregation and map-side combining.
    """
    return records.distinct()


def utf8_text(col: Column | str) -> Column:
    """Bytes as UTF-8 text, invalid sequences replaced by U+FFFD; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def arrival_struct(prefix: str = "") -> Column:
    """The arrival order of a row as one comparable struct."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ARRIVAL_ORDER])


def text_view(records: DataFrame) -> DataFrame:
    """Records with key and value shown as UTF-8 text."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def spread(records: DataFrame) -> DataFrame:
    """Spread records over all cores when the input has fewer splits than the session's cores.

    Decoding is CPU-bound; an input of one large file is read as few splits, so without this
    the decode would run in a few tasks. Inputs with enough splits are left as they are.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        return records.repartition(cores)
    return records
