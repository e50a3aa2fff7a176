"""Lag of copied topics and erasure of deleted users, against plain Python versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from streamfold.operators import cdc as operators
from streamfold.operators import lag
from streamfold.plans import cdc, chat
from streamfold.sources.tables import table
from tests.records_builder import frame, record


def hourly(records, reports):
    """Every report looked up in the whole log."""
    log = defaultdict(dict)
    for r in records:
        log[r.topic, r.partition][r.offset] = r.timestamp
    hours = defaultdict(list)
    for r in reports:
        place = r.topic, r.partition
        position = max(x.applied_up_to for x in reports if (x.topic, x.partition) == place and x.ts <= r.ts)
        end = max((o for o, t in log[place].items() if t <= r.ts), default=-1)
        waiting = sorted(o for o in log[place] if position < o <= end)
        millis = lambda t: t.replace(microsecond=t.microsecond // 1000 * 1000)
        delay = max((millis(r.ts) - millis(log[place][waiting[0]])) // dt.timedelta(milliseconds=1), 0) if waiting else 0
        hours[(*place, r.ts.replace(minute=0, second=0, microsecond=0))].append((r.ts, len(waiting), delay))
    return {k: (max(x[1] for x in v), max(x[2] for x in v), max(v)[1]) for k, v in hours.items()}


@pytest.mark.parametrize("run_offsets", [7, lag.RUN_OFFSETS])
def test_lag_equals_a_search_of_the_whole_log(spark, sf001, run_offsets):
    records, reports = table(spark, sf001, "chat_records"), table(spark, sf001, "replica_progress").where("ts < '2026-03-05'")
    found = lag.hourly_lag(lag.replica_lag(records, reports, run_offsets)).collect()
    got = {(r.topic, r.partition, r.hour): (r.max_backlog, r.max_delay_ms, r.last_backlog) for r in found}
    followed = records.where("topic <> 'messages'").select("topic", "partition", "offset", "timestamp").collect()
    assert len(got) == len(found) > 0 and got == hourly(followed, reports.collect())


def test_nothing_of_deleted_users_remains(spark, sf001, tmp_path):
    before = table(spark, sf001, "cdc_records")
    after = cdc.erase_deleted_users(spark, sf001, str(tmp_path / "archive"))
    users = lambda log: operators.decode_changes(operators.change_events(log), operators.USERS_TOPIC, operators.USERS_COLUMNS)
    current = lambda log: sorted(operators.apply_changes(users(log), operators.USERS_COLUMNS).collect())
    assert operators.deleted_keys(users(before)).count() > 0 == operators.deleted_keys(users(after)).count()
    assert current(before) == current(after)
    others = lambda log: log.where(f"topic <> '{operators.USERS_TOPIC}'").select(*after.columns).distinct()
    assert others(before).exceptAll(others(after)).count() == others(after).exceptAll(others(before)).count() == 0
    assert operators.without_deleted_rows(after, operators.USERS_TOPIC).count() == after.count()


def test_which_records_belong_to_a_deleted_user(spark):
    """Made-up users: 1 is deleted, 2 is deleted and created again."""
    def change(seq, user, op, value=True):
        row = {"id": user, "name": f"user {user}"}
        body = {"payload": {"op": op, "before": {"id": user} if op == "d" else None, "after": None if op == "d" else row,
                            "source": {"lsn": seq}, "ts_ms": seq}}
        return record(operators.USERS_TOPIC, f'{{"payload": {{"id": {user}}}}}', body if value else "broken", seq)

    rows = [change(1, 1, "c"), change(2, 2, "c"), change(3, 1, "d"), change(4, 2, "d"), change(5, 2, "c"), change(6, 1, "u", False),
            change(7, 2, "u", False), record(operators.USERS_TOPIC, None, "broken", 8), record("other", None, "broken", 9)]
    rows.append((rows[0][0], None, *rows[0][2:4], 10, rows[0][5]))  # a tombstone
    kept = operators.without_deleted_rows(frame(spark, rows), operators.USERS_TOPIC).collect()
    assert sorted(r.offset for r in kept) == [2, 4, 5, 7, 9]
