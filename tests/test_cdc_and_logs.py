"""Change apply, version history and log decoding compared with plain Python over the records."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from streamfold.plans import cdc, logs

UTC = dt.timezone.utc


def _records(path):
    seen = {}
    for r in pq.read_table(path).to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def _events(records, topic):
    out = []
    for r in records:
        if r["topic"] != topic or r["value"] is None:
            continue
        try:
            doc = json.loads(r["value"].decode("utf-8", errors="replace"))
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("payload"), dict):
            continue
        p = doc["payload"]
        row_id = (p.get("after") or {}).get("id")
        if row_id is None:
            row_id = (p.get("before") or {}).get("id")
        out.append((r, p, row_id))
    return out


def _ms(v):
    return None if v is None else dt.datetime.fromtimestamp(v / 1000, UTC).replace(tzinfo=None)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_apply_orders_keeps_last_change_per_id(spark, data_root, table_set):
    tables = os.path.join(data_root, table_set)
    events = _events(_records(os.path.join(tables, "cdc_records.parquet")), "postgres-cdc.public.orders")
    last = {}
    for r, p, row_id in events:
        key = ((p.get("source") or {}).get("lsn") or -1, r["timestamp"], r["offset"])
        if row_id not in last or key > last[row_id][0]:
            last[row_id] = (key, p)
    want = {}
    for row_id, (_, p) in last.items():
        if p["op"] != "d":
            a = p["after"]
            want[row_id] = (a.get("user_id"), a.get("product_name"), a.get("quantity"), _ms(a.get("order_date")))
    got = {r.id: (r.user_id, r.product_name, r.quantity, r.order_date)
           for r in cdc.cdc_apply_orders(spark, tables).collect()}
    assert got == want


def test_user_history_versions_end_at_next_event(spark, sf001):
    events = _events(_records(os.path.join(sf001, "cdc_records.parquet")), "postgres-cdc.public.users")
    per_id = {}
    for r, p, row_id in events:
        lsn = (p.get("source") or {}).get("lsn")
        per_id.setdefault(row_id, {}).setdefault(lsn, (r["timestamp"], r["offset"], p))
    want = set()
    for row_id, by_lsn in per_id.items():
        ordered = [by_lsn[k] for k in sorted(by_lsn, key=lambda k: (k, by_lsn[k][0], by_lsn[k][1]))]
        n = 0
        for i, (_, _, p) in enumerate(ordered):
            if p["op"] == "d":
                continue
            n += 1
            nxt = ordered[i + 1][2] if i + 1 < len(ordered) else None
            want.add((row_id, n, p["after"].get("email"), _ms(nxt["ts_ms"]) if nxt else None,
                      bool(nxt and nxt["op"] == "d")))
    got = {(r.id, r.version_no, r.email, r.valid_to, r.ended_by_delete)
           for r in cdc.user_history(spark, sf001).collect()}
    assert got == want


RFC3339 = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def _log_decode(raw):
    try:
        doc = json.loads(raw.decode("utf-8", errors="replace"),
                         object_pairs_hook=lambda pairs: ("obj", pairs))
    except ValueError:
        return None
    out = {"id": 0, "content": "", "timestamp": None, "source": ""}
    if doc is None:
        return out
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None
    for k, v in doc[1]:
        k = k.lower()
        if k not in out:
            continue
        if v is None:
            out[k] = 0 if k == "id" else ("" if k != "timestamp" else None)
        elif k == "id" and type(v) is int and -(2**63) <= v < 2**63:
            out[k] = v
        elif k != "id" and isinstance(v, str):
            out[k] = v
        else:
            return None
    ts = out["timestamp"]
    if ts is not None:
        m = RFC3339.match(ts)
        if not m:
            return None
        frac = (m.group(7) or ".0")[1:7].ljust(6, "0")
        try:
            t = dt.datetime(*map(int, m.groups()[:6]), int(frac))
        except ValueError:
            return None
        if m.group(8) != "Z":
            sign = 1 if m.group(8)[0] == "+" else -1
            t -= sign * dt.timedelta(hours=int(m.group(8)[1:3]), minutes=int(m.group(8)[4:6]))
        out["timestamp"] = t
    return out


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_log_decode_matches_python(spark, data_root, table_set):
    tables = os.path.join(data_root, table_set)
    want_ok, want_bad = {}, set()
    for r in _records(os.path.join(tables, "log_records.parquet")):
        d = _log_decode(r["value"]) if r["value"] is not None else None
        if d is None:
            want_bad.add((r["partition"], r["offset"]))
        else:
            want_ok[(r["partition"], r["offset"])] = (d["id"], d["content"], d["timestamp"], d["source"])
    got = {(r.partition, r.offset): (r.id, r.content, r.event_time, r.source)
           for r in logs.decode_log_messages(spark, tables).collect()}
    bad = {(r.partition, r.offset) for r in logs.malformed_log_records(spark, tables).collect()}
    assert got == want_ok
    assert bad == want_bad


def test_encoded_log_messages_decode_back(spark, sf001):
    from streamfold.operators import decode
    from streamfold.sources.records import RECORD_SCHEMA

    enc = logs.encode_log_messages(spark, sf001)
    recs = enc.selectExpr("cast(key as binary) as key", "cast(value as binary) as value",
                          "'service-log' as topic", "partition", "offset",
                          "timestamp'2026-03-01 00:00:00' as timestamp")
    recs = spark.createDataFrame(recs.rdd, RECORD_SCHEMA)
    decoded = decode.log_messages(recs)
    timed = decoded.where("event_time > timestamp'1000-01-01 00:00:00'")
    back = {(r.partition, r.offset): (r.id, r.content, r.event_time, r.source) for r in timed.collect()}
    orig_df = logs.decode_log_messages(spark, sf001)
    orig = {(r.partition, r.offset): (r.id, r.content, r.event_time, r.source)
            for r in orig_df.where("event_time is not null").collect()}
    assert back == orig
    # Messages without a time are written with the zero time, as a Go producer writes them.
    untimed = orig_df.where("event_time is null").count()
    assert enc.where(enc.value.contains('"timestamp":"0001-01-01T00:00:00Z"')).count() == untimed


def test_incremental_load_returns_nothing_past_the_new_mark(spark, sf001):
    rows = cdc.incremental_load(spark, sf001)
    new_mark = rows.agg({"id": "max"}).first()[0]
    assert cdc.incremental_load(spark, sf001, mark=new_mark).count() == 0
