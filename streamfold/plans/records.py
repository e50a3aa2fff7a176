"""Reports over the stored record tables of all topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.sources.records import distinct_records
from streamfold.sources.tables import table

RECORD_TABLES = ("chat_records", "log_records", "cdc_records")


def offsets_summary(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, stored rows, offset and time range, null keys and values.

    Stored rows are counted before copies are removed; everything else counts each record once.
    """
    rows = records.groupBy("topic", "partition").agg(F.count("*").alias("n_rows"))
    recs = distinct_records(records).groupBy("topic", "partition").agg(
        F.count("*").alias("n_records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("key").isNull()).alias("n_null_keys"),
        F.count_if(F.col("value").isNull()).alias("n_null_values"),
    )
    return recs.join(rows, ["topic", "partition"]).select(
        "topic", "partition", "n_records", "n_rows", "min_offset", "max_offset", "first_ts", "last_ts",
        "n_null_keys", "n_null_values")


def topic_offsets_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets summary over the chat, service-log and change record tables together."""
    allrecs = None
    for name in RECORD_TABLES:
        t = table(spark, tables_dir, name)
        allrecs = t if allrecs is None else allrecs.unionByName(t)
    return offsets_summary(allrecs)
