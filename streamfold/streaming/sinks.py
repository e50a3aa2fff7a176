"""Idempotent table and topic sinks for delivered messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamWriter

from streamfold.session import prepare, scratch_dir
from streamfold.sources.records import distinct_records
from streamfold.streaming.common import latest_version, record_stream, run_until_caught_up, write_version
from streamfold.streaming.progress import POSITIONS_SCHEMA, CommittedTable, VersionedTable, advanced, new_records

MIRROR_SCHEMA = "topic string, source_partition int, source_offset bigint, key binary, value binary"
FILTERED_SCHEMA = "source_partition int, source_offset bigint, topic string, key string, value string"

MESSAGE_TABLE_COLUMNS = ["id", "sender", "recipient", "content", "event_time", "partition", "offset"]
_ORDER = ["arrival", "partition", "offset"]


def upsert_messages(spark: SparkSession, root: str, batch: DataFrame, version: int) -> DataFrame:
    """Upsert a batch of delivered messages into the message table keyed by id.

    For each id the last message in arrival order wins. The table is created when absent and
    columns added later are accepted (as nullable). Applying a batch twice changes nothing.
    """
    prepare(spark)
    prev_v = latest_version(spark, root)
    rows = batch
    if prev_v is not None:
        prev = spark.read.parquet(f"{root}/v={prev_v}")
        rows = prev.unionByName(batch, allowMissingColumns=True)
    others = [c for c in rows.columns if c != "id"]
    last = rows.groupBy("id").agg(F.max_by(F.struct(*others), F.struct(*_ORDER)).alias("last"))
    table = last.select("id", *[F.col(f"last.{c}").alias(c) for c in others])
    write_version(table, root, version)
    return spark.read.parquet(f"{root}/v={version}")


def message_table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered messages upserted into a table by id, then the same batch replayed."""
    from streamfold.plans import chat

    judged = chat._judged(spark, tables_dir).where(~F.col("blocked"))
    batch = judged.select("id", "sender", "recipient", F.col("content_after").alias("content"),
                          "event_time", "partition", "offset", "arrival").persist()
    root = scratch_dir(spark, "message-table")
    upsert_messages(spark, root, batch, 0)
    table = upsert_messages(spark, root, batch, 1)
    batch.unpersist()
    return table.select(*MESSAGE_TABLE_COLUMNS)


def publish(log: CommittedTable, records: DataFrame, number: int, partitions: int = 12) -> None:
    """Append keyed records (topic, key, value, ...) to a stored log under an append number.

    Equal keys of a topic land in one target partition; records without a key are dealt out by value.
    A number that was committed before is not written again.
    """
    rows = records.withColumn("target_partition", F.pmod(F.hash(F.coalesce("key", "value")), F.lit(partitions)))
    log.append(rows.repartition("topic", "target_partition"), number)


def kafka_sink(records: DataFrame, servers: str, checkpoint: str, **options: str) -> DataStreamWriter:
    """Writer of a stream of records (topic, key, value) to Kafka, acknowledged by all replicas.

    Progress is saved after the write, so delivery is at least once. Needs the Spark Kafka connector.
    """
    writer = records.select("topic", "key", "value").writeStream.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", servers).option("kafka.acks", "all")
    return writer.options(**options).option("checkpointLocation", checkpoint)


class TopicMirror:
    """Per batch: append the records not copied before to the second log."""

    def __init__(self, root: str):
        self.log = CommittedTable(f"{root}/log")
        self.positions = VersionedTable(f"{root}/positions", POSITIONS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        before = self.positions.read(spark, batch_id - 1)
        records = new_records(batch, before)
        named = distinct_records(records).select("topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value")
        publish(self.log, named, batch_id)
        # Reads the coordinates alone once more, which costs less than holding all payloads.
        self.positions.write(advanced(before, records), batch_id)


def run_mirror(spark: SparkSession, source: str, root: str, restarts: int = 1, max_files_per_trigger: int | None = None) -> TopicMirror:
    mirror = TopicMirror(root)
    for _ in range(1 + restarts):
        run_until_caught_up(record_stream(spark, source, max_files_per_trigger), mirror, f"{root}/checkpoint")
    return mirror


def topic_mirror_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All chat records copied to a second log by a stream that is stopped and started again."""
    mirror = run_mirror(spark, f"{tables_dir.rstrip('/')}/chat_records.parquet", scratch_dir(spark, "topic-mirror"))
    return mirror.log.read(spark, MIRROR_SCHEMA)


def publish_filtered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered messages appended to the filtered_messages log, keyed by recipient, and read back."""
    from streamfold.plans import chat

    log = CommittedTable(scratch_dir(spark, "filtered-messages"))
    publish(log, chat.filtered_records(spark, tables_dir), 0)
    return log.read(spark, FILTERED_SCHEMA)
