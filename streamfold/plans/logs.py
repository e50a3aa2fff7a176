"""Jobs over the service-log topic (``log_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators import decode, logs
from streamfold.sources.tables import table

LOG_TABLE = "log_records"


def _records(spark, tables_dir):
    return table(spark, tables_dir, LOG_TABLE)


def decode_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log messages; undecodable records are skipped."""
    return decode.log_messages(_records(spark, tables_dir)).select(
        "partition", "offset", "record_key", "id", "content", "event_time", "source")


def malformed_log_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records that do not decode, with coordinates, key and raw value."""
    return decode.malformed_log_records(_records(spark, tables_dir)).select(
        "partition", "offset", "record_key", "raw_value")


def encode_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log messages written back as keyed JSON records."""
    return logs.encode_log_messages(decode.log_messages(_records(spark, tables_dir)))


def producer_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer runs recovered from id restarts."""
    return logs.producer_runs(decode.log_messages(_records(spark, tables_dir)))


def log_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log messages delivered more than once."""
    return logs.log_duplicates(decode.log_messages(_records(spark, tables_dir)))


def lost_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of message ids that a producer run sent and that never arrived in readable form."""
    return logs.lost_ids(decode.log_messages(_records(spark, tables_dir)))
