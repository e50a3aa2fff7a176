"""Decode record values of the chat and service-log topics into typed rows.

Each topic has a fixed JSON shape. Decoding keeps record coordinates so that every typed
row can be traced to its record, and splits records into accepted rows and rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.functions.json import INTEGER, TEXT, decode_json, rows_where_valid
from streamfold.sources.records import distinct_records, of_topics, spread, utf8_text

MESSAGES = "messages"
BLOCKED_USERS = "blocked_users"
CENSOR_ACTIONS = "censor-actions"
FILTERED_MESSAGES = "filtered_messages"
CHAT_TOPICS = (MESSAGES, BLOCKED_USERS, CENSOR_ACTIONS)

# JSON fields of each chat topic and their kinds.
MESSAGE_FIELDS = {"id": TEXT, "from": TEXT, "to": TEXT, "content": TEXT, "timestamp": INTEGER}
BLOCK_FIELDS = {"blocker_id": TEXT, "blocked_id": TEXT, "action": TEXT, "timestamp": INTEGER}
CENSOR_FIELDS = {"word": TEXT, "action": TEXT, "timestamp": INTEGER}
TOPIC_FIELDS = {MESSAGES: MESSAGE_FIELDS, BLOCKED_USERS: BLOCK_FIELDS, CENSOR_ACTIONS: CENSOR_FIELDS}

# Accepted actions of the two state folds, compared exactly (no trimming, no case change).
BLOCK_ACTIONS = ("block", "unblock")
CENSOR_ACTIONS_ACCEPTED = ("add", "remove")

# RFC 3339 date-time: date, 'T', time with an optional fraction, then 'Z' or a numeric offset.
RFC3339 = r"\A(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))\z"


def _value_text() -> Column:
    return utf8_text("value")


def _decoded(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    base = records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        utf8_text("key").alias("record_key"),
        F.col("value"),
    )
    return decode_json(base, _value_text(), fields).drop("value")


def chat_messages(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed chat messages of the messages topic; malformed records are left out.

    Columns: topic, partition, offset, arrival, record_key, id, sender, recipient, content,
    event_time. Retries of one message are separate rows.
    """
    recs = of_topics(records, MESSAGES)
    recs = distinct_records(recs) if dedupe else spread(recs)
    return (
        rows_where_valid(_decoded(recs, MESSAGE_FIELDS))
        .select(
            "topic",
            "partition",
            "offset",
            "arrival",
            "record_key",
            F.col("_f_id").alias("id"),
            F.col("_f_from").alias("sender"),
            F.col("_f_to").alias("recipient"),
            F.col("_f_content").alias("content"),
            F.col("_f_timestamp").alias("event_time"),
        )
    )


def block_actions(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed block actions of the blocked_users topic, owned by their record key.

    Columns: topic, partition, offset, arrival, owner, blocker_id, blocked_id, action, event_time.
    """
    recs = of_topics(records, BLOCKED_USERS)
    if dedupe:
        recs = distinct_records(recs)
    return (
        rows_where_valid(_decoded(recs, BLOCK_FIELDS))
        .select(
            "topic",
            "partition",
            "offset",
            "arrival",
            F.col("record_key").alias("owner"),
            F.col("_f_blocker_id").alias("blocker_id"),
            F.col("_f_blocked_id").alias("blocked_id"),
            F.col("_f_action").alias("action"),
            F.col("_f_timestamp").alias("event_time"),
        )
    )


def censor_actions(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed censor actions of the censor-actions topic, owned by their record key.

    Columns: topic, partition, offset, arrival, owner, word, action, event_time.
    """
    recs = of_topics(records, CENSOR_ACTIONS)
    if dedupe:
        recs = distinct_records(recs)
    return (
        rows_where_valid(_decoded(recs, CENSOR_FIELDS))
        .select(
            "topic",
            "partition",
            "offset",
            "arrival",
            F.col("record_key").alias("owner"),
            F.col("_f_word").alias("word"),
            F.col("_f_action").alias("action"),
            F.col("_f_timestamp").alias("event_time"),
        )
    )


def malformed_chat_records(records: DataFrame) -> DataFrame:
    """Chat records whose value cannot be decoded into its topic's type.

    Columns: topic, partition, offset, record_key, raw_value.
    """
    recs = distinct_records(of_topics(records, *CHAT_TOPICS))
    rejects = None
    for topic, fields in TOPIC_FIELDS.items():
        base = of_topics(recs, topic).select(
            "topic",
            "partition",
            "offset",
            utf8_text("key").alias("record_key"),
            utf8_text("value").alias("raw_value"),
        )
        checked = decode_json(base, F.col("raw_value"), fields, prefix="_unused_")
        bad = rows_where_valid(
            checked.select("topic", "partition", "offset", "record_key", "raw_value", "_valid"),
            valid=False,
        )
        rejects = bad if rejects is None else rejects.unionByName(bad)
    return rejects


def invalid_actions(blocks: DataFrame, censors: DataFrame) -> DataFrame:
    """Decoded actions no state fold accepts. Columns: topic, partition, offset, owner, action."""
    cols = ["topic", "partition", "offset", "owner", "action"]
    return (
        blocks.where(~F.col("action").isin(list(BLOCK_ACTIONS))).select(*cols)
        .unionByName(censors.where(~F.col("action").isin(list(CENSOR_ACTIONS_ACCEPTED))).select(*cols))
    )


def valid_block_actions(blocks: DataFrame) -> DataFrame:
    """Block actions the fold accepts: exactly block or unblock, with an owner."""
    return blocks.where(F.col("action").isin(list(BLOCK_ACTIONS)) & F.col("owner").isNotNull())


def valid_censor_actions(censors: DataFrame) -> DataFrame:
    """Censor actions the fold accepts: exactly add or remove, with an owner."""
    return censors.where(
        F.col("action").isin(list(CENSOR_ACTIONS_ACCEPTED)) & F.col("owner").isNotNull()
    )


# Service log ---------------------------------------------------------------------------

LOG_FIELDS = {"id": INTEGER, "content": TEXT, "timestamp": TEXT, "source": TEXT}


def _log_decoded(records: DataFrame) -> DataFrame:
    base = records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        utf8_text("key").alias("record_key"),
        utf8_text("value").alias("raw_value"),
    )
    d = decode_json(base, F.col("raw_value"), LOG_FIELDS, nullable=frozenset({"timestamp"}))
    ts_text = F.col("_f_timestamp")
    # The cast keeps microseconds and cuts further digits. It knows offsets up to 18 hours only,
    # so a longer offset is taken off here.
    part = lambda n: F.regexp_extract(ts_text, RFC3339, n)
    local = F.concat(part(1), F.lit("Z")).try_cast("timestamp")
    minutes = F.coalesce(part(3).try_cast("long") * 60 + part(4).try_cast("long"), F.lit(0))
    ahead = F.when(part(2) == "-", -minutes).otherwise(minutes)
    far = F.timestamp_micros(F.unix_micros(local) - ahead * 60_000_000)
    timed = d.withColumn("event_time", F.when(ts_text.rlike(RFC3339), F.coalesce(ts_text.try_cast("timestamp"), far)))
    return timed.select(
        "topic",
        "partition",
        "offset",
        "arrival",
        "record_key",
        "raw_value",
        (F.col("_valid") & (ts_text.isNull() | F.col("event_time").isNotNull())).alias("_valid"),
        F.col("_f_id").alias("id"),
        F.col("_f_content").alias("content"),
        "event_time",
        F.col("_f_source").alias("source"),
    )


def log_records_checked(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Service-log records with a validity flag and their decoded fields."""
    recs = distinct_records(records) if dedupe else records
    return _log_decoded(recs)


def accepted_log_messages(checked: DataFrame) -> DataFrame:
    """The checked records that decode, as typed log messages."""
    return rows_where_valid(checked.select(
        "topic", "partition", "offset", "arrival", "record_key", "id", "content", "event_time", "source",
        "_valid",
    ))


def rejected_log_records(checked: DataFrame) -> DataFrame:
    """The checked records that do not decode, with their raw value."""
    return rows_where_valid(
        checked.select("topic", "partition", "offset", "record_key", "raw_value", "_valid"), valid=False
    )


def log_messages(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed log messages. Columns: partition, offset, record_key, id, content, event_time, source."""
    return accepted_log_messages(log_records_checked(records, dedupe))


def malformed_log_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Service-log records that do not decode. Columns: partition, offset, record_key, raw_value."""
    return rejected_log_records(log_records_checked(records, dedupe))
