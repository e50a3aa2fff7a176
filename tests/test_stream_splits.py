"""Streaming jobs give the same result however records are split into micro-batches.

Records are split by topic, by partition and by time, and some are delivered again later at their
old offsets. The job stops after the first micro-batch; the second one fails once and is retried.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamfold.operators import decode, logs as log_operators
from streamfold.plans import cdc, chat, logs
from streamfold.sources.tables import table
from streamfold.streaming import cdc as cdc_stream
from streamfold.streaming import logs as log_stream
from streamfold.streaming import moderation, sinks
from streamfold.streaming.progress import VersionedTable

COPIED = "offset % 7 = 0"


def arrive(spark, parts, inbox, first):
    """Put each part into the inbox as one file; names follow the order."""
    os.makedirs(inbox, exist_ok=True)
    for k, part in enumerate(parts, first):
        part.coalesce(1).write.parquet(f"{inbox}-{k}")
        for name in os.listdir(f"{inbox}-{k}"):
            if name.endswith(".parquet"):
                os.link(f"{inbox}-{k}/{name}", f"{inbox}/{k:03d}.parquet")


def in_two_runs(spark, parts, inbox, run, monkeypatch):
    """Run over the first part, then over the rest, whose first attempt fails while it stores its state."""
    arrive(spark, parts[:1], inbox, 0)
    run()
    arrive(spark, parts[1:], inbox, 1)
    write = VersionedTable.write
    with monkeypatch.context() as broken:
        def fail(self, rows, version):
            write(self, rows, version)
            raise OSError("made-up failure")
        broken.setattr(VersionedTable, "write", fail)
        with pytest.raises(Exception, match="made-up failure"):
            run()
    return run()


def rows(df, *columns):
    return Counter(map(str, df.select(*columns).collect()))


def chat_splits(records):
    messages = F.col("topic") == decode.MESSAGES
    noon = F.col("timestamp") < F.lit("2026-03-15 12:00:00").cast("timestamp")
    return {
        "messages first": [records.where(messages), records.where(~messages).unionByName(records.where(messages).where(COPIED))],
        "actions first": [records.where(~messages), records.where(messages)],
        "partitions": [records.where("partition % 3 = 2"), records.where("partition % 3 < 2")],
        "time": [records.where(noon), records.where(~noon).unionByName(records.where(noon).where(COPIED))],
    }


@pytest.mark.parametrize("split", ["messages first", "actions first", "partitions", "time"])
def test_moderation_does_not_depend_on_the_split(spark, data_root, tmp_path, monkeypatch, split):
    tables = os.path.join(data_root, "sf0.001")
    parts = chat_splits(table(spark, tables, "chat_records"))[split]
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "job")
    handler = in_two_runs(spark, parts, inbox, lambda: moderation.run(spark, inbox, root, restarts=0), monkeypatch)
    wanted = chat.moderate_messages(spark, tables).cache()
    assert rows(moderation.delivered_output(spark, handler), *wanted.columns) == rows(wanted, *wanted.columns)
    assert moderation.hourly_output(spark, handler).agg(F.sum("n_delivered")).first()[0] == wanted.count()


def test_mirror_and_follower_show_each_record_once(spark, data_root, tmp_path, monkeypatch):
    tables = os.path.join(data_root, "sf0.001")
    records = table(spark, tables, "chat_records")
    inbox = str(tmp_path / "inbox")
    mirror = in_two_runs(spark, chat_splits(records)["time"], inbox, lambda: sinks.run_mirror(spark, inbox, str(tmp_path / "mirror"), 0), monkeypatch)
    copied = mirror.log.read(spark, sinks.MIRROR_SCHEMA)
    wanted = records.distinct().select("topic", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value")
    assert rows(copied, *wanted.columns) == rows(wanted, *wanted.columns)

    messages = decode.chat_messages(records).where("partition = 3")
    start = messages.agg(F.percentile_approx("offset", 0.4)).first()[0]
    inbox = str(tmp_path / "again")
    follower = in_two_runs(spark, chat_splits(records)["time"], inbox,
                           lambda: log_stream.run_follower(spark, inbox, str(tmp_path / "follow"), start, 3, restarts=0), monkeypatch)
    shown = spark.read.parquet(follower.messages).drop("batch")
    assert rows(shown, "offset", "id", "content") == rows(messages.where(F.col("offset") >= start), "offset", "id", "content")


def test_groups_go_on_across_micro_batches(spark, data_root, tmp_path, monkeypatch):
    tables = os.path.join(data_root, "sf0.01")
    records = table(spark, tables, "log_records")
    noon = F.col("timestamp") < F.lit("2026-03-15 12:00:00").cast("timestamp")
    parts = [records.where(noon), records.where(~noon).unionByName(records.where(noon).where(COPIED))]
    inbox = str(tmp_path / "inbox")
    consumer = in_two_runs(spark, parts, inbox, lambda: log_stream.run_batch_consumer(spark, inbox, str(tmp_path / "job"), 0), monkeypatch)
    wanted = log_operators.consume_batches(decode.log_records_checked(records))
    assert rows(log_stream.consumed_batches(spark, consumer), *wanted.columns) == rows(wanted, *wanted.columns)

    inbox = str(tmp_path / "subscriber")
    subscriber = log_stream.FanOutSubscriber(str(tmp_path), "audit")
    run = lambda: log_stream.run_until_caught_up(log_stream.record_stream(spark, inbox), subscriber, str(tmp_path / "checkpoint"))
    in_two_runs(spark, parts, inbox, run, monkeypatch)
    read = log_stream.subscriber_reads(spark, subscriber).agg(F.sum("n_records"), F.sum("n_valid")).first()
    assert tuple(read) == (records.distinct().count(), logs.decode_log_messages(spark, tables).count())


def test_product_totals_take_back_what_changes_undo(spark, data_root, tmp_path, monkeypatch):
    tables = os.path.join(data_root, "sf0.01")
    records = table(spark, tables, "cdc_records")
    noon = F.col("timestamp") < F.lit("2026-03-15 12:00:00").cast("timestamp")
    parts = [records.where(noon), records.where(~noon).unionByName(records.where(noon).where(COPIED))]
    inbox = str(tmp_path / "inbox")
    handler = in_two_runs(spark, parts, inbox, lambda: cdc_stream.run_product_totals(spark, inbox, str(tmp_path / "job"), 0), monkeypatch)
    wanted = cdc.cdc_apply_orders(spark, tables).groupBy("product_name").agg(
        F.count("*").alias("n_orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"))
    assert rows(cdc_stream.current_totals(spark, handler), *wanted.columns) == rows(wanted, *wanted.columns)
