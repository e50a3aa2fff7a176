"""Block state and censor dictionary kept current from their topics read as streams.

The last accepted action of each entry, in arrival order, is kept in a state table that each
micro-batch carries on. Each micro-batch hands on the entries it touched;
the published table is rebuilt from the previous version and those changes, so an entry
whose last action is an unblock or a remove is deleted from it. Replayed records cannot
change an entry, because the last action by arrival order is the same however often it is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators import decode
from streamfold.operators.state import with_word_key
from streamfold.session import prepare, scratch_dir
from streamfold.sources.records import arrival_struct, of_topics
from streamfold.streaming.common import (
    latest_version,
    read_version,
    record_stream,
    run_until_caught_up,
    write_version,
)
from streamfold.streaming.progress import LastChanges

BLOCK_TABLE_SCHEMA = "blocker string, blocked string, blocked_at bigint, last_offset bigint"
DICT_TABLE_SCHEMA = "owner string, word_key string, word string, added_at bigint"


class PublishChanges:
    """Rebuild a keyed table from its previous version and one batch of changed entries."""

    def __init__(self, root: str, keys: list[str], schema: str, keep, project):
        self.root, self.keys, self.schema = root, keys, schema
        self.keep, self.project = keep, project

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        prepare(spark)
        prev = read_version(spark, self.root, batch_id - 1, self.schema)
        changed = changed.persist()
        rows = self.project(changed)
        kept = self.project(changed.where(self.keep))
        table = prev.join(rows.select(*self.keys), self.keys, "left_anti").unionByName(kept)
        write_version(table, self.root, batch_id)
        changed.unpersist()


def _latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    v = latest_version(spark, root)
    return read_version(spark, root, v if v is not None else -1, schema)


def block_changes(records: DataFrame) -> DataFrame:
    """Accepted block actions as changes of their entry (owner, blocked_id)."""
    valid = decode.valid_block_actions(decode.block_actions(records, dedupe=False))
    return valid.select("owner", "blocked_id", F.struct("action", "event_time", "offset").alias("last"), arrival_struct().alias("at"))


def dictionary_changes(records: DataFrame) -> DataFrame:
    """Accepted censor actions as changes of their entry (owner, word_key)."""
    valid = with_word_key(decode.valid_censor_actions(decode.censor_actions(records, dedupe=False)))
    return valid.select("owner", "word_key", F.struct("action", "word", "event_time").alias("last"), arrival_struct().alias("at"))


def _run(spark, source, root, topic, fold, restarts, max_files_per_trigger):
    for _ in range(1 + restarts):
        stream = of_topics(record_stream(spark, source, max_files_per_trigger), topic)
        run_until_caught_up(stream, fold, f"{root}/checkpoint")


def run_block_state(spark: SparkSession, source: str, root: str, restarts: int = 1,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the blocked-pairs table current from ``source``; returns its latest version."""
    table_root = f"{root}/blocked_pairs"
    handler = PublishChanges(
        table_root, ["blocker", "blocked"], BLOCK_TABLE_SCHEMA,
        keep=F.col("last.action") == "block",
        project=lambda df: df.select(F.col("owner").alias("blocker"), F.col("blocked_id").alias("blocked"),
                                     F.col("last.event_time").alias("blocked_at"),
                                     F.col("last.offset").alias("last_offset")),
    )
    fold = LastChanges(f"{root}/changes", ["owner", "blocked_id"], block_changes, handler)
    _run(spark, source, root, decode.BLOCKED_USERS, fold, restarts, max_files_per_trigger)
    return _latest(spark, table_root, BLOCK_TABLE_SCHEMA)


def run_censor_dictionary(spark: SparkSession, source: str, root: str, restarts: int = 1,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the dictionary table current from ``source``; returns its latest version."""
    table_root = f"{root}/dictionary"
    handler = PublishChanges(
        table_root, ["owner", "word_key"], DICT_TABLE_SCHEMA,
        keep=F.col("last.action") == "add",
        project=lambda df: df.select("owner", "word_key", F.col("last.word").alias("word"),
                                     F.col("last.event_time").alias("added_at")),
    )
    fold = LastChanges(f"{root}/changes", ["owner", "word_key"], dictionary_changes, handler)
    _run(spark, source, root, decode.CENSOR_ACTIONS, fold, restarts, max_files_per_trigger)
    return _latest(spark, table_root, DICT_TABLE_SCHEMA)


def block_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked pairs kept current from the blocked_users topic read as a stream."""
    return run_block_state(spark, f"{tables_dir.rstrip('/')}/chat_records.parquet",
                           scratch_dir(spark, "block-state-stream"))


def censor_dictionary_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The censor dictionary kept current from the censor-actions topic read as a stream."""
    return run_censor_dictionary(spark, f"{tables_dir.rstrip('/')}/chat_records.parquet",
                                 scratch_dir(spark, "censor-dictionary-stream"))
