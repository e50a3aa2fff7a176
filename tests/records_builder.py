"""Build small record tables in the message-log schema for tests."""

from __future__ import annotations

import datetime as dt
import json

from streamfold.sources.records import RECORD_SCHEMA

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def record(topic, key, value, seq, partition=0, offset=None):
    """One record arriving ``seq`` seconds after a fixed start; value dicts become JSON."""
    if isinstance(value, (dict, list)) or value is None and False:
        value = json.dumps(value)
    raw = value.encode("utf-8") if isinstance(value, str) else value
    k = key.encode("utf-8") if isinstance(key, str) else key
    return (k, raw, topic, partition, seq if offset is None else offset, BASE + dt.timedelta(seconds=seq))


def message(seq, mid, sender, recipient, content):
    return record("messages", sender, {"id": mid, "from": sender, "to": recipient, "content": content,
                                       "timestamp": 1708368000 + seq}, seq)


def block(seq, blocker, blocked, action="block", key=None):
    return record("blocked_users", key if key is not None else blocker,
                  {"blocker_id": blocker, "blocked_id": blocked, "action": action, "timestamp": 1708368000 + seq}, seq)


def censor(seq, word, action="add", key="global"):
    return record("censor-actions", key, {"word": word, "action": action, "timestamp": 1708368000 + seq}, seq)


def frame(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)
