"""Streaming jobs over record files that arrive in parts, with a stop and restart between.

The stored records are cut by arrival time into several files. The first half is processed,
the job stops, the rest arrives, and the job resumes from its checkpoint. Final results must
equal the batch jobs over the whole table.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from streamfold.plans import cdc, chat, logs
from streamfold.streaming import cdc as cdc_stream
from streamfold.streaming import logs as log_stream
from streamfold.streaming import moderation as moderation_stream
from streamfold.streaming import state as state_stream
from streamfold.streaming.common import record_stream, run_until_caught_up
from tests.records_builder import censor, frame, message

PARTS = 4


def _split(spark, source, folder):
    """Write the records of ``source`` as PARTS files cut by arrival time, in order."""
    df = spark.read.parquet(source)
    ts = sorted(r[0] for r in df.select(F.unix_micros("timestamp")).distinct().collect())
    cuts = [ts[len(ts) * i // PARTS] for i in range(1, PARTS)]
    edges = [None, *cuts, None]
    paths = []
    for i in range(PARTS):
        part = df
        if edges[i] is not None:
            part = part.where(F.unix_micros("timestamp") >= edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.unix_micros("timestamp") < edges[i + 1])
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    """Move the first ``upto`` parts' files into the stream's inbox folder, in order."""
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                target = os.path.join(inbox, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


@pytest.fixture(scope="module")
def chat_inbox(spark, sf001, tmp_path_factory):
    base = tmp_path_factory.mktemp("chat-parts")
    return _split(spark, os.path.join(sf001, "chat_records.parquet"), str(base)), str(base / "inbox")


def _two_phase(paths, inbox, run):
    _arrive(paths, inbox, PARTS // 2)
    run(0)
    _arrive(paths, inbox, PARTS)
    return run(1)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_moderation_stream_equals_batch(spark, sf001, chat_inbox, tmp_path):
    paths, inbox = chat_inbox
    root = str(tmp_path / "moderation")
    handler = _two_phase(paths, inbox, lambda _: moderation_stream.run(spark, inbox, root, 1, restarts=0))
    got = moderation_stream.delivered_output(spark, handler)
    want = chat.moderate_messages(spark, sf001)
    cols = ["partition", "offset", "key", "content"]
    assert _rows(got, cols) == _rows(want, cols)
    # A batch replayed after a failure overwrites its own output: results do not change.
    hourly = moderation_stream.hourly_output(spark, handler)
    assert hourly.agg(F.sum("n_delivered")).first()[0] == want.count()


def test_block_state_stream_equals_batch(spark, sf001, chat_inbox, tmp_path):
    paths, inbox = chat_inbox
    root = str(tmp_path / "blocks")
    got = _two_phase(paths, inbox, lambda _: state_stream.run_block_state(spark, inbox, root, restarts=0, max_files_per_trigger=1))
    cols = ["blocker", "blocked", "blocked_at", "last_offset"]
    assert _rows(got, cols) == _rows(chat.block_state(spark, sf001), cols)


def test_dictionary_stream_equals_batch(spark, sf001, chat_inbox, tmp_path):
    paths, inbox = chat_inbox
    root = str(tmp_path / "dictionary")
    got = _two_phase(paths, inbox, lambda _: state_stream.run_censor_dictionary(spark, inbox, root, restarts=0, max_files_per_trigger=1))
    cols = ["owner", "word_key", "word", "added_at"]
    assert _rows(got, cols) == _rows(chat.censor_dictionary(spark, sf001), cols)


def test_cdc_stream_apply_equals_batch(spark, sf001, tmp_path):
    paths = _split(spark, os.path.join(sf001, "cdc_records.parquet"), str(tmp_path / "parts"))
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "apply")
    handlers = _two_phase(paths, inbox, lambda _: cdc_stream.run_apply(spark, inbox, root, restarts=0, max_files_per_trigger=1))
    got = cdc_stream.current(spark, handlers["postgres-cdc.public.orders"])
    cols = ["id", "user_id", "product_name", "quantity", "order_date"]
    assert _rows(got, cols) == _rows(cdc.cdc_apply_orders(spark, sf001), cols)
    users = cdc_stream.current(spark, handlers["postgres-cdc.public.users"])
    ucols = ["id", "name", "email", "created_at"]
    assert _rows(users, ucols) == _rows(cdc.cdc_apply_users(spark, sf001), ucols)


def test_log_stream_ingest_equals_batch(spark, sf001, tmp_path):
    paths = _split(spark, os.path.join(sf001, "log_records.parquet"), str(tmp_path / "parts"))
    inbox = str(tmp_path / "inbox")
    root = str(tmp_path / "ingest")
    handler = _two_phase(paths, inbox, lambda _: log_stream.run_log_ingest(spark, inbox, root, restarts=0, max_files_per_trigger=1))
    from streamfold.streaming.common import read_batches

    got = read_batches(spark, handler.typed, log_stream.LOG_SCHEMA).dropDuplicates(["partition", "offset"])
    cols = ["partition", "offset", "id", "content", "event_time", "source"]
    assert _rows(got, cols) == _rows(logs.decode_log_messages(spark, sf001), cols)


def test_small_files_share_a_micro_batch(spark, tmp_path):
    inbox, batches = str(tmp_path / "inbox"), []
    frame(spark, [message(n, f"m{n}", "a", "b", "hi") for n in range(8)]).repartition(4).write.parquet(inbox)
    assert sum(name.endswith(".parquet") for name in os.listdir(inbox)) > 1
    run_until_caught_up(record_stream(spark, inbox), lambda batch, _: batches.append(batch.count()), str(tmp_path / "checkpoint"))
    assert batches == [8]


def test_last_changes_go_on_from_the_micro_batch_before(spark, tmp_path):
    """Words and chat are made up for this test."""
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "job")
    run = lambda: state_stream.run_censor_dictionary(spark, inbox, root, restarts=0)
    frame(spark, [censor(1, "slugs"), censor(2, "weeds"), censor(9, "moles")]).coalesce(1).write.parquet(inbox)
    assert _rows(run(), ["word"]) == [("moles",), ("slugs",), ("weeds",)]
    # One word goes, one action is read late and is older than what is known, and one record comes again.
    rows = [censor(10, "slugs", "remove"), censor(8, "moles", "remove"), censor(2, "weeds")]
    frame(spark, rows).coalesce(1).write.mode("append").parquet(inbox)
    assert _rows(run(), ["word"]) == [("moles",), ("weeds",)]
    # Entries lie in the versioned table alone, not in hundreds of small state files for each micro-batch.
    assert not os.path.exists(f"{root}/checkpoint/state") and os.path.exists(f"{root}/changes/v=1")
