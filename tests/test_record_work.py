"""Record streams decode each record once, on all cores, and hold no payload they do not need."""

from __future__ import annotations

from streamfold.operators import decode
from streamfold.streaming import logs, sinks

from tests.records_builder import frame, message, record


def log_file(spark, path):
    """One record file of log messages made up for the test; every tenth is malformed."""
    value = lambda n: "{" if n % 10 == 0 else '{"id":%d,"content":"c","timestamp":"2026-03-02T10:00:00Z","source":"s"}' % n
    frame(spark, [record("service-log", f"key-{n}", value(n), n) for n in range(200)]).coalesce(1).write.parquet(path)
    return path


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_field_names_are_folded_once_for_all_fields(spark):
    plan = optimized(decode.chat_messages(frame(spark, [message(1, "m1", "ann", "bob", "hi")]), dedupe=False))
    assert plan.count("map_keys(") == 1


def test_log_times_are_matched_once(spark):
    plan = optimized(decode.log_records_checked(frame(spark, [record("service-log", "k", "{}", 1)]), dedupe=False))
    assert plan.count("RLIKE(") == 1


def test_log_ingest_decodes_once_for_both_tables(spark, tmp_path, monkeypatch):
    calls, checked = [], decode.log_records_checked
    monkeypatch.setattr(decode, "log_records_checked", lambda *a, **k: calls.append(1) or checked(*a, **k))
    source = log_file(spark, f"{tmp_path}/in")
    ingest = logs.run_log_ingest(spark, source, f"{tmp_path}/out", restarts=0)
    assert len(calls) == 1
    assert spark.read.parquet(ingest.typed).count() == 180
    assert {row.raw_value for row in spark.read.parquet(ingest.rejects).collect()} == {"{"}


def test_a_subscriber_spreads_one_file_before_decoding(spark, tmp_path, monkeypatch):
    plans, checked = [], decode.log_records_checked
    monkeypatch.setattr(decode, "log_records_checked", lambda df, **k: plans.append(optimized(df)) or checked(df, **k))
    reader = logs.FanOutSubscriber(str(tmp_path), "audit")
    reader(spark.read.parquet(log_file(spark, f"{tmp_path}/in")), 0)
    assert "RepartitionByExpression" in plans[0]
    found = logs.subscriber_reads(spark, reader).first()
    assert (found.n_records, found.n_valid) == (200, 180)


def test_the_mirror_does_not_hold_payloads(spark, tmp_path, monkeypatch):
    plans, publish = [], sinks.publish

    def watched(log, records, number):
        plans.append(records._jdf.queryExecution().withCachedData().toString())
        publish(log, records, number)

    monkeypatch.setattr(sinks, "publish", watched)
    mirror = sinks.TopicMirror(str(tmp_path))
    mirror(spark.read.parquet(log_file(spark, f"{tmp_path}/in")), 0)
    assert "InMemoryRelation" not in plans[0]
    assert mirror.log.read(spark, sinks.MIRROR_SCHEMA).count() == 200
