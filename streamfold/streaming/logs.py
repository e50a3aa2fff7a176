"""Service-log and topic readers as streams: typed ingest, raw scans and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators import decode
from streamfold.operators.logs import consume_batches
from streamfold.plans.chat import partition_scan
from streamfold.session import prepare, scratch_dir
from streamfold.sources.records import COORDS, distinct_records, of_topics, text_view
from streamfold.streaming.common import (
    latest_version,
    read_batches,
    record_stream,
    run_until_caught_up,
    schema_columns,
    write_batch,
)
from streamfold.streaming.progress import POSITIONS_SCHEMA, CommittedTable, VersionedTable, advanced, new_records

LOG_SCHEMA = ("partition int, offset bigint, record_key string, id bigint, content string, "
              "event_time timestamp, source string")
LOG_REJECT_SCHEMA = "partition int, offset bigint, record_key string, raw_value string"
SCAN_SCHEMA = "key string, value string, partition int, offset bigint, timestamp timestamp"
CHECKED_SCHEMA = "topic string, arrival timestamp, _valid boolean, " + LOG_SCHEMA
BATCH_SCHEMA = ("partition int, batch_no bigint, first_offset bigint, last_offset bigint, n_records int, "
                "n_malformed int, commit_offset bigint, complete boolean")
FOLLOWED_SCHEMA = "offset bigint, id string, sender string, recipient string, content string, event_time bigint"
FAN_SCHEMA = "partition int, n_records bigint, n_valid bigint, max_offset bigint"


class LogIngest:
    """Per batch: typed log messages and rejects, each written under the batch id."""

    def __init__(self, root: str):
        self.typed, self.rejects = f"{root}/typed", f"{root}/rejects"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        prepare(batch.sparkSession)
        # Decoded once for both tables; only rejects keep their raw value.
        checked = decode.log_records_checked(batch)
        checked = checked.withColumn("raw_value", F.when(~F.col("_valid"), F.col("raw_value"))).persist()
        write_batch(decode.accepted_log_messages(checked).select(*schema_columns(LOG_SCHEMA)), self.typed, batch_id)
        write_batch(decode.rejected_log_records(checked).drop("topic"), self.rejects, batch_id)
        checked.unpersist()


def run_log_ingest(spark: SparkSession, source: str, root: str, restarts: int = 1,
                   max_files_per_trigger: int | None = None) -> LogIngest:
    handler = LogIngest(root)
    for _ in range(1 + restarts):
        run_until_caught_up(record_stream(spark, source, max_files_per_trigger), handler, f"{root}/checkpoint")
    return handler


def log_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed log table built from the service log read as a stream with a restart."""
    handler = run_log_ingest(spark, f"{tables_dir.rstrip('/')}/log_records.parquet",
                             scratch_dir(spark, "log-stream-ingest"))
    return read_batches(spark, handler.typed, LOG_SCHEMA).dropDuplicates(["partition", "offset"])


class TopicScan:
    def __init__(self, root: str, topic: str):
        self.out, self.topic = f"{root}/records", topic

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        recs = distinct_records(of_topics(batch, self.topic))
        write_batch(text_view(recs).select("key", "value", "partition", "offset", "timestamp"), self.out, batch_id)


def topic_scan(spark: SparkSession, tables_dir: str, topic: str = decode.MESSAGES) -> DataFrame:
    """One topic read from its first offset as a stream, stopped and restarted once."""
    root = scratch_dir(spark, "topic-scan")
    handler = TopicScan(root, topic)
    for _ in range(2):
        stream = record_stream(spark, f"{tables_dir.rstrip('/')}/chat_records.parquet")
        run_until_caught_up(stream.where(F.col("topic") == topic), handler, f"{root}/checkpoint")
    return read_batches(spark, handler.out, SCAN_SCHEMA).dropDuplicates(["partition", "offset"])


class FanOutSubscriber:
    """One subscriber: per batch, what it read per partition; records it read before do not count again."""

    def __init__(self, root: str, name: str):
        self.name, self.out = name, f"{root}/{name}/reads"
        self.positions = VersionedTable(f"{root}/{name}/positions", POSITIONS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        before = self.positions.read(spark, batch_id - 1)
        # Dealt out by coordinates first: a few large files would otherwise be decoded in as few tasks.
        records = new_records(batch, before).repartition(*COORDS)
        checked = decode.log_records_checked(records, dedupe=False).groupBy(*COORDS, "_valid").agg(
            F.max("arrival").alias("timestamp")).persist()
        stats = checked.groupBy("partition").agg(
            F.count("*").alias("n_records"), F.count_if("_valid").alias("n_valid"),
            F.max("offset").alias("max_offset"))
        write_batch(stats, self.out, batch_id)
        self.positions.write(advanced(before, checked), batch_id)
        checked.unpersist()


def fan_out(spark: SparkSession, tables_dir: str, subscribers=("audit", "archive")) -> DataFrame:
    """Two subscribers read every service-log record, each with its own checkpoint."""
    root = scratch_dir(spark, "fan-out")
    source = f"{tables_dir.rstrip('/')}/log_records.parquet"
    out = None
    for name in subscribers:
        handler = FanOutSubscriber(root, name)
        run_until_caught_up(record_stream(spark, source), handler, f"{root}/{name}/checkpoint")
        reads = subscriber_reads(spark, handler)
        out = reads if out is None else out.unionByName(reads)
    return out


def subscriber_reads(spark: SparkSession, handler: FanOutSubscriber) -> DataFrame:
    """What a subscriber has read so far: records, valid ones and the position per partition."""
    return read_batches(spark, handler.out, FAN_SCHEMA).groupBy("partition").agg(
        F.sum("n_records").cast("bigint").alias("n_records"),
        F.sum("n_valid").cast("bigint").alias("n_valid"),
        (F.max("max_offset") + 1).alias("committed"),
    ).select(F.lit(handler.name).alias("subscriber"), "*")


class BatchConsumer:
    """Processes the records of each partition in groups of a fixed number and commits after each group.

    A group may span micro-batches: its first records wait in the state until the rest has arrived.
    Processed groups are appended with their commit position. A retried micro-batch cuts the same groups.
    """

    def __init__(self, root: str, size: int = 10):
        self.size = size
        self.groups = CommittedTable(f"{root}/groups")
        self.messages = f"{root}/messages"
        self.positions = VersionedTable(f"{root}/positions", POSITIONS_SCHEMA)
        self.waiting = VersionedTable(f"{root}/waiting", CHECKED_SCHEMA)
        self.progress = VersionedTable(f"{root}/progress", "partition int, batches bigint, committed bigint")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        before, progress = self.positions.read(spark, batch_id - 1), self.progress.read(spark, batch_id - 1)
        checked = decode.log_records_checked(new_records(batch, before)).select(*schema_columns(CHECKED_SCHEMA))
        rows = self.waiting.read(spark, batch_id - 1).unionByName(checked).persist()
        groups = self.cut(rows, progress).where("complete").persist()
        now = groups.groupBy("partition").agg((F.max("batch_no") + 1).alias("batches"), F.max("commit_offset").alias("committed"))
        now = progress.unionByName(now).groupBy("partition").agg(F.max("batches").alias("batches"), F.max("committed").alias("committed"))
        self.progress.write(now, batch_id)
        placed = rows.join(F.broadcast(self.progress.read(spark, batch_id)), "partition", "left")
        processed = F.coalesce(F.col("offset") < F.col("committed"), F.lit(False))
        write_batch(placed.where(processed & F.col("_valid")).select(*schema_columns(LOG_SCHEMA)), self.messages, batch_id)
        self.groups.append(groups, batch_id)
        self.waiting.write(placed.where(~processed).select(*schema_columns(CHECKED_SCHEMA)), batch_id)
        self.positions.write(advanced(before, rows.withColumnRenamed("arrival", "timestamp")), batch_id)
        for held in (groups, rows):
            held.unpersist()

    def cut(self, rows: DataFrame, progress: DataFrame) -> DataFrame:
        """Records after the last commit, cut into groups that go on counting from it."""
        done = F.coalesce("batches", F.lit(0))
        groups = consume_batches(rows, self.size).join(F.broadcast(progress.drop("committed")), "partition", "left")
        return groups.withColumn("batch_no", F.col("batch_no") + done).drop("batches")

    def tail(self, spark: SparkSession) -> DataFrame:
        """The open group of each partition, for when no more records come."""
        version = latest_version(spark, self.positions.root)
        version = -1 if version is None else version
        return self.cut(self.waiting.read(spark, version), self.progress.read(spark, version))


def run_batch_consumer(spark: SparkSession, source: str, root: str, restarts: int = 1,
                       max_files_per_trigger: int | None = None) -> BatchConsumer:
    consumer = BatchConsumer(root)
    for _ in range(1 + restarts):
        run_until_caught_up(record_stream(spark, source, max_files_per_trigger), consumer, f"{root}/checkpoint")
    return consumer


def consumed_batches(spark: SparkSession, consumer: BatchConsumer) -> DataFrame:
    """All processed groups and the open ones at the end of the log."""
    return consumer.groups.read(spark, BATCH_SCHEMA).unionByName(consumer.tail(spark))


def batch_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service log consumed in groups of ten records, with a stop and a restart between."""
    source = f"{tables_dir.rstrip('/')}/log_records.parquet"
    return consumed_batches(spark, run_batch_consumer(spark, source, scratch_dir(spark, "batch-consume")))


class PartitionFollower:
    """Shows the messages of one partition from a given offset on, each once.

    The offset counts only until something was read; afterwards the job's own progress does.
    """

    def __init__(self, root: str, partition: int, start: int | None):
        self.partition, self.start = partition, start
        self.messages, self.rejects = f"{root}/messages", f"{root}/rejects"
        self.positions = VersionedTable(f"{root}/positions", POSITIONS_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        before = self.positions.read(spark, batch_id - 1)
        wanted = batch.where((F.col("partition") == self.partition) & (F.col("offset") >= F.lit(self.start).cast("bigint")))
        records = new_records(wanted, before).persist()
        write_batch(decode.chat_messages(records).select(*schema_columns(FOLLOWED_SCHEMA)), self.messages, batch_id)
        write_batch(decode.malformed_chat_records(records), self.rejects, batch_id)
        self.positions.write(advanced(before, records), batch_id)
        records.unpersist()


def run_follower(spark: SparkSession, source: str, root: str, start: int | None, partition: int = 0,
                 topic: str = decode.MESSAGES, restarts: int = 1, max_files_per_trigger: int | None = None) -> PartitionFollower:
    follower = PartitionFollower(root, partition, start)
    for _ in range(1 + restarts):
        stream = record_stream(spark, source, max_files_per_trigger).where((F.col("topic") == topic) & (F.col("partition") == partition))
        run_until_caught_up(stream, follower, f"{root}/checkpoint")
    return follower


def partition_follow_stream(spark: SparkSession, tables_dir: str, since=None) -> DataFrame:
    """Partition 0 of the messages topic followed from the first offset at or after an instant."""
    start = partition_scan(spark, tables_dir, since=since).agg(F.min("offset")).first()[0]
    source = f"{tables_dir.rstrip('/')}/chat_records.parquet"
    follower = run_follower(spark, source, scratch_dir(spark, "partition-follow"), start)
    return read_batches(spark, follower.messages, FOLLOWED_SCHEMA)
