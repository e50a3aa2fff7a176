"""Moderation over the three live chat topics, with state carried across micro-batches.

A message must be judged by every action that arrived before it, but sources run ahead of each other:
a micro-batch may hold messages whose actions come later. Times never fall within a topic partition, so
once every partition of the action topics was read beyond a message's arrival, nothing can change its
verdict. Until then the message waits. The result does not depend on how records are split into
micro-batches. Actions that every message still to come must see are kept as the last one of each pair
or word, later ones in full; they never expire.

Outputs and state are written under the batch id with overwrite, so a retried batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions.text import fold_case
from streamfold.operators import decode, moderation
from streamfold.plans.chat import DELIVERED_COLUMNS, delivered
from streamfold.session import prepare, scratch_dir
from streamfold.sources.records import ARRIVAL_ORDER
from streamfold.streaming.common import latest_version, read_batches, record_stream, run_until_caught_up, write_batch
from streamfold.streaming.progress import POSITIONS_SCHEMA, VersionedTable, advanced, new_records

# Partitions of the source topics. Messages wait until each partition of actions was read far enough.
SOURCE_PARTITIONS = {decode.MESSAGES: 12, decode.BLOCKED_USERS: 12, decode.CENSOR_ACTIONS: 1}

COORDINATES = "topic string, partition int, offset bigint, arrival timestamp"
MESSAGES_SCHEMA = f"{COORDINATES}, record_key string, id string, sender string, recipient string, content string, event_time bigint"
BLOCKS_SCHEMA = f"{COORDINATES}, owner string, blocked_id string, action string"
CENSORS_SCHEMA = f"{COORDINATES}, owner string, word string, action string"
DELIVERED_SCHEMA = ("partition int, offset bigint, key string, id string, sender string, "
                    "recipient string, content string, event_time bigint")
HOURLY_SCHEMA = "hour timestamp, recipient string, n_delivered bigint, n_masked bigint"


def _compacted(actions: DataFrame, keys: list[Column], settled: Column) -> DataFrame:
    """Actions without those that no later message can see: of the settled ones, the last per key stays."""
    last = actions.where(settled).groupBy(*keys).agg(F.max_by(F.struct(*actions.columns), F.struct(*ARRIVAL_ORDER)).alias("last"))
    return actions.where(~settled).unionByName(last.select("last.*"))


def _hourly(judged: DataFrame) -> DataFrame:
    return judged.groupBy(F.date_trunc("hour", "arrival").alias("hour"), "recipient").agg(
        F.count("*").alias("n_delivered"),
        F.count_if(F.col("content_after") != F.col("content")).alias("n_masked"),
    )


class ModerationStream:
    """Per-batch handler; ``root`` holds delivered, rejects, hourly and state folders."""

    def __init__(self, root: str, source_partitions: dict[str, int]):
        self.delivered, self.rejects, self.hourly = f"{root}/delivered", f"{root}/rejects", f"{root}/hourly"
        self.source_partitions = source_partitions
        self.positions = VersionedTable(f"{root}/state/positions", POSITIONS_SCHEMA)
        self.waiting = VersionedTable(f"{root}/state/waiting", MESSAGES_SCHEMA)
        self.blocks = VersionedTable(f"{root}/state/blocks", BLOCKS_SCHEMA)
        self.censors = VersionedTable(f"{root}/state/dictionary", CENSORS_SCHEMA)

    def read_until(self, positions: DataFrame, *topics: str) -> Column:
        """Whether a row arrived before all that is still to come of some topics."""
        known = positions.where(F.col("topic").isin(list(topics)))
        read, micros = known.agg(F.count("*"), F.unix_micros(F.min("seen_until"))).first()
        if read < sum(self.source_partitions[topic] for topic in topics):
            return F.lit(False)  # a partition was never read
        return F.col("arrival") < F.timestamp_micros(F.lit(micros))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        before = self.positions.read(spark, batch_id - 1)
        records = new_records(batch, before).persist()
        self.positions.write(advanced(before, records), batch_id)
        columns = lambda table: [field.name for field in table.read(spark, -1).schema]
        messages = self.waiting.read(spark, batch_id - 1).unionByName(decode.chat_messages(records)).persist()
        blocks = decode.valid_block_actions(decode.block_actions(records)).select(*columns(self.blocks))
        blocks = self.blocks.read(spark, batch_id - 1).unionByName(blocks).persist()
        censors = decode.valid_censor_actions(decode.censor_actions(records)).select(*columns(self.censors))
        censors = self.censors.read(spark, batch_id - 1).unionByName(censors).persist()

        now = self.positions.read(spark, batch_id)
        ready = self.read_until(now, decode.BLOCKED_USERS, decode.CENSOR_ACTIONS)
        out = moderation.moderate(messages.where(ready), blocks, censors).where(~F.col("blocked"))
        out = out.drop("block_offset", "n_masked", "masked_keys").persist()  # read by no output
        write_batch(delivered(out), self.delivered, batch_id)
        write_batch(_hourly(out), self.hourly, batch_id)
        write_batch(decode.malformed_chat_records(records), self.rejects, batch_id)
        self.waiting.write(messages.where(~ready), batch_id)
        settled = ready & self.read_until(now, decode.MESSAGES)
        self.blocks.write(_compacted(blocks, [F.col("owner"), F.col("blocked_id")], settled), batch_id)
        self.censors.write(_compacted(censors, [F.col("owner"), fold_case(F.col("word"))], settled), batch_id)
        for held in (out, records, messages, blocks, censors):
            held.unpersist()

    def rest(self, spark: SparkSession) -> DataFrame:
        """Verdicts on the messages that still wait, if no more actions come before them."""
        version = latest_version(spark, self.censors.root)
        version = -1 if version is None else version
        tables = (table.read(spark, version) for table in (self.waiting, self.blocks, self.censors))
        return moderation.moderate(*tables).where(~F.col("blocked"))


def run(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
        restarts: int = 1, source_partitions: dict[str, int] = SOURCE_PARTITIONS) -> ModerationStream:
    """Run the moderation stream over ``source`` until caught up, then again ``restarts`` times.

    Every run resumes from the same checkpoint, as a stopped and restarted job does.
    """
    handler = ModerationStream(root, source_partitions)
    for _ in range(1 + restarts):
        stream = record_stream(spark, source, max_files_per_trigger)
        stream = stream.where(F.col("topic").isin(list(decode.CHAT_TOPICS)))
        run_until_caught_up(stream, handler, f"{root}/checkpoint")
    return handler


def delivered_output(spark: SparkSession, handler: ModerationStream) -> DataFrame:
    """All delivered messages once the input has ended: those written, and those that waited to the end."""
    return read_batches(spark, handler.delivered, DELIVERED_SCHEMA).select(*DELIVERED_COLUMNS).unionByName(delivered(handler.rest(spark)))


def hourly_output(spark: SparkSession, handler: ModerationStream) -> DataFrame:
    """Delivered and masked messages per (hour, recipient) once the input has ended."""
    counts = read_batches(spark, handler.hourly, HOURLY_SCHEMA).unionByName(_hourly(handler.rest(spark)))
    return counts.groupBy("hour", "recipient").agg(F.sum("n_delivered").alias("n_delivered"), F.sum("n_masked").alias("n_masked"))


def moderate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderate chat_records read as a stream, with one stop and restart; delivered rows."""
    root = scratch_dir(spark, "moderate-stream")
    handler = run(spark, f"{tables_dir.rstrip('/')}/chat_records.parquet", root)
    return delivered_output(spark, handler)


def hourly_delivered_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of delivered and masked messages per recipient per hour of arrival."""
    root = scratch_dir(spark, "hourly-delivered")
    handler = run(spark, f"{tables_dir.rstrip('/')}/chat_records.parquet", root)
    return hourly_output(spark, handler)
