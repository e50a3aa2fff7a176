"""Reports compared with plain Python versions over the decoded rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streamfold.functions.text import token_key, tokens
from streamfold.operators import logs as log_operators
from streamfold.plans import cdc, chat, logs
from streamfold.sources.tables import table


def test_lost_ids_complete_every_run(spark, sf001):
    runs = {(r.source, r.run_start): r.max_id for r in logs.producer_runs(spark, sf001).collect()}
    arrived = defaultdict(set)
    starts = defaultdict(list)
    for source, start in runs:
        starts[source].append(start)
    for r in logs.decode_log_messages(spark, sf001).where("event_time is not null").collect():
        owner = max((s for s in starts[r.source] if s <= r.event_time), default=None)
        if owner and r.id >= 1:
            arrived[r.source, owner].add(r.id)
    lost = defaultdict(set)
    for r in logs.lost_log_messages(spark, sf001).collect():
        ids = set(range(r.first_id, r.last_id + 1))
        assert len(ids) == r.n_ids and not ids & lost[r.source, r.run_start]
        assert r.first_id - 1 not in lost[r.source, r.run_start]
        lost[r.source, r.run_start] |= ids
    for run, last in runs.items():
        assert arrived[run] | lost[run] == set(range(1, last + 1)) and not arrived[run] & lost[run]


def test_a_gap_of_a_billion_ids_is_one_row(spark):
    start = dt.datetime(2026, 3, 2)
    sent = [("app", start + dt.timedelta(seconds=k), i) for k, i in enumerate([1, 2, 1_000_000_003, 1_000_000_004])]
    lost = log_operators.lost_ids(spark.createDataFrame(sent, "source string, event_time timestamp, id bigint")).collect()
    assert [(r.first_id, r.last_id, r.n_ids) for r in lost] == [(3, 1_000_000_002, 1_000_000_000)]


def test_copies_are_compared_column_by_column(spark, sf001):
    listed = {(r.table_name, r.id): (r.status, r.differing) for r in cdc.reconcile_captured_tables(spark, sf001).collect()}
    for name, source, copy, columns in (("users", "shop_users", cdc.cdc_apply_users, ["name", "email", "created_at"]),
                                        ("orders", "shop_orders", cdc.cdc_apply_orders, ["user_id", "product_name", "quantity", "order_date"])):
        left = {r.id: r for r in table(spark, sf001, source).collect()}
        right = {r.id: r for r in copy(spark, sf001).collect()}
        plain = lambda v: v.replace(microsecond=v.microsecond // 1000 * 1000) if isinstance(v, dt.datetime) else v
        for key in left.keys() | right.keys():
            if key not in right or key not in left:
                assert listed.pop((name, key)) == ("missing" if key in left else "surplus", None)
                continue
            unequal = [c for c in columns if plain(left[key][c]) != right[key][c]]
            assert listed.pop((name, key), None) == (("different", ",".join(unequal)) if unequal else None)
    assert not listed


def test_word_reports(spark, sf001):
    judged = chat._judged(spark, sf001).withColumn("words", F.transform(tokens(F.col("content")), token_key)).collect()
    masked, seen, stopped = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in judged:
        for word in set(r.masked_keys or []) if not r.blocked else ():
            masked[word] += 1
        for word in set(r.words) - {""}:
            seen[word] += 1
            stopped[word] += r.blocked
    acts = defaultdict(list)
    for r in chat.decode_censor_actions(spark, sf001).where("owner = 'global' and action in ('add', 'remove')").select(
            token_key(F.lit("")).alias("_"), F.lower(F.translate("word", "İΣ", "iσ")).alias("word"), "arrival", "offset", "action").collect():
        acts[r.word].append((r.arrival, r.offset, r.action))
    end = table(spark, sf001, "chat_records").agg(F.max("timestamp")).first()[0]
    days = {}
    for word, changes in acts.items():
        total, since = dt.timedelta(), None
        for at, _, action in sorted(changes):
            if action == "add" and since is None:
                since, days[word] = at, 0
            elif action == "remove" and since is not None:
                total, since = total + (at - since), None
        if word in days:
            days[word] = (total + (end - since if since else dt.timedelta())) / dt.timedelta(days=1)
    usage = {r.word_key: r for r in chat.dictionary_word_usage(spark, sf001).collect()}
    assert usage.keys() == days.keys()
    for word, r in usage.items():
        assert r.days_in_force == pytest.approx(days[word]) and r.n_messages == masked[word]

    banned = {r.word_key for r in chat.censor_dictionary(spark, sf001).where("owner = 'global'").collect()}
    found = {r.word: r for r in chat.banned_word_candidates(spark, sf001).collect()}
    assert found.keys() == {word for word, n in stopped.items() if n} - banned
    share = sum(r.blocked for r in judged) / len(judged)
    for word, r in found.items():
        assert (r.n_blocked, r.n_messages) == (stopped[word], seen[word])
        assert r.lift == pytest.approx(r.n_blocked / r.n_messages / share)
