"""Sinks: incremental loads with a stored mark, keyed record output and the message table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamfold.plans import cdc
from streamfold.sources.tables import table
from streamfold.streaming import sinks
from streamfold.streaming.progress import CommittedTable
from streamfold.streaming.sinks import publish, upsert_messages


def test_load_increment_appends_once_and_moves_the_mark(spark, sf001, tmp_path):
    orders = table(spark, sf001, "shop_orders")
    target = CommittedTable(str(tmp_path / "orders"))
    first = cdc.load_increment(spark, orders.where("id <= 1000"), target)
    second = cdc.load_increment(spark, orders, target)
    again = cdc.load_increment(spark, orders, target)
    loaded = target.read(spark, orders.schema)
    assert first == 1000 and second == again == orders.agg(F.max("id")).first()[0]
    assert len(target.commits(spark)) == 2
    assert loaded.count() == orders.count() == loaded.select("id").distinct().count()


def test_a_load_that_dies_before_its_commit_leaves_no_rows(spark, sf001, tmp_path, monkeypatch):
    orders = table(spark, sf001, "shop_orders")
    target = CommittedTable(str(tmp_path / "orders"))
    with monkeypatch.context() as broken:
        broken.setattr(target, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cdc.load_increment(spark, orders, target)
    assert target.read(spark, orders.schema).count() == 0
    cdc.load_increment(spark, orders, target)
    assert target.read(spark, orders.schema).count() == orders.count()
    with pytest.raises(Exception, match="(?i)exist"):
        target._publish(spark, {"number": 0, "part": "another"})


def test_published_records_keep_equal_keys_together(spark, tmp_path):
    recs = spark.createDataFrame([("t", f"u{i % 7}" if i % 9 else None, f"v{i}") for i in range(200)], "topic string, key string, value string")
    log = CommittedTable(str(tmp_path / "topic"))
    publish(log, recs, 0, 4)
    publish(log, recs, 0, 4)  # a retry after the commit
    publish(log, recs, 1, 4)
    out = log.read(spark, "key string, value string, target_partition int")
    assert out.count() == 400
    assert out.where("key is not null").groupBy("key").agg(F.countDistinct("target_partition").alias("n")).where("n > 1").count() == 0
    assert out.where("key is null").select("target_partition").distinct().count() > 1


def test_message_table_upsert_is_idempotent(spark, tmp_path):
    rows = [("m1", "a", "b", "x", 1, 0, 10, "2026-03-02 00:00:01"),
            ("m1", "a", "b", "y", 2, 0, 11, "2026-03-02 00:00:02"),
            ("m2", "c", "d", "z", 3, 1, 5, "2026-03-02 00:00:03")]
    batch = spark.createDataFrame(rows, "id string, sender string, recipient string, content string, "
                                        "event_time bigint, partition int, offset bigint, arrival string") \
        .withColumn("arrival", F.to_timestamp("arrival"))
    root = str(tmp_path / "messages")
    once = upsert_messages(spark, root, batch, 0).collect()
    twice = upsert_messages(spark, root, batch, 1).collect()
    assert sorted(once) == sorted(twice)
    assert {r.id: r.content for r in twice} == {"m1": "y", "m2": "z"}
    wider = batch.limit(1).withColumn("client", F.lit("web"))
    assert "client" in upsert_messages(spark, root, wider, 2).columns


def test_the_replayed_batch_is_judged_once(spark, data_root, monkeypatch):
    kept, upsert = [], sinks.upsert_messages
    monkeypatch.setattr(sinks, "upsert_messages", lambda spark, root, batch, version: kept.append(batch.is_cached) or upsert(spark, root, batch, version))
    assert sinks.message_table_sink(spark, f"{data_root}/sf0.001").count() > 0
    assert kept == [True, True]
