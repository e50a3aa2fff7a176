"""Jobs over the chat topics: decoding, state tables, moderation and their reports.

Every function takes a SparkSession and the folder holding ``chat_records.parquet`` and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfold.functions.json import decode_json
from streamfold.operators import decode, lag, moderation, state
from streamfold.sources.records import distinct_records, of_topics, utf8_text
from streamfold.session import utc_instant
from streamfold.sources.tables import table

CHAT_TABLE = "chat_records"

# The instant block_state_at and partition_scan look back to unless told otherwise.
DEFAULT_INSTANT = dt.datetime(2026, 3, 16, 0, 0, 0)

DELIVERED_COLUMNS = ["partition", "offset", "key", "id", "sender", "recipient", "content", "event_time"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, CHAT_TABLE)


def _messages(spark, tables_dir, dedupe=True):
    return decode.chat_messages(_records(spark, tables_dir), dedupe=dedupe)


def _valid_blocks(spark, tables_dir):
    return decode.valid_block_actions(decode.block_actions(_records(spark, tables_dir)))


def _valid_censors(spark, tables_dir):
    return decode.valid_censor_actions(decode.censor_actions(_records(spark, tables_dir)))


def _instant(value) -> F.Column:
    return utc_instant(value if value is not None else DEFAULT_INSTANT)


# Decoding -------------------------------------------------------------------------------

def decode_chat_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid record of the messages topic as a typed chat message."""
    return _messages(spark, tables_dir).select(
        "partition", "offset", "arrival", "record_key", "id", "sender", "recipient", "content", "event_time"
    )


def decode_block_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid record of the blocked_users topic as a typed block action."""
    return decode.block_actions(_records(spark, tables_dir)).drop("topic")


def decode_censor_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid record of the censor-actions topic as a typed censor action."""
    return decode.censor_actions(_records(spark, tables_dir)).drop("topic")


def malformed_chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat records that do not decode under their topic's type: the reject report."""
    return decode.malformed_chat_records(_records(spark, tables_dir))


def invalid_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded block and censor actions whose action no fold accepts."""
    recs = _records(spark, tables_dir)
    return decode.invalid_actions(decode.block_actions(recs), decode.censor_actions(recs))


def render_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message record as one display line with coordinates, key, time and payload."""
    recs = distinct_records(of_topics(_records(spark, tables_dir), decode.MESSAGES))
    line = F.format_string(
        "partition=%d offset=%d key=%s time=%s value=%s",
        F.col("partition"),
        F.col("offset"),
        F.coalesce(utf8_text("key"), F.lit("")),
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"),
        utf8_text("value"),
    )
    return recs.select("partition", "offset", line.alias("line"))


def key_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records whose record key differs from the key their payload implies."""
    recs = _records(spark, tables_dir)
    msgs = decode.chat_messages(recs).select(
        "topic", "partition", "offset", "record_key", F.col("sender").alias("expected_key"))
    blocks = decode.block_actions(recs).select(
        "topic", "partition", "offset", F.col("owner").alias("record_key"),
        F.col("blocker_id").alias("expected_key"))
    censors = decode.censor_actions(recs).select(
        "topic", "partition", "offset", F.col("owner").alias("record_key"),
        F.lit(state.GLOBAL_OWNER).alias("expected_key"))
    allrows = msgs.unionByName(blocks).unionByName(censors)
    return allrows.where(
        F.col("record_key").isNull() | (F.col("record_key") != F.col("expected_key"))
    )


# State ----------------------------------------------------------------------------------

def block_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs blocked after all accepted block actions."""
    return state.block_state(_valid_blocks(spark, tables_dir))


def block_state_at(spark: SparkSession, tables_dir: str, instant=None) -> DataFrame:
    """Pairs blocked at an instant: only actions whose record time is at or before it."""
    valid = _valid_blocks(spark, tables_dir).where(F.col("arrival") <= _instant(instant))
    return state.block_state(valid)


def block_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's final block list with block times, empty lists included."""
    return state.block_lists(_valid_blocks(spark, tables_dir))


def blocked_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block list size of every user seen as sender, recipient or block owner."""
    recs = _records(spark, tables_dir)
    msgs = decode.chat_messages(recs)
    blocks = decode.block_actions(recs)
    users = (
        msgs.select(F.col("sender").alias("user_id"))
        .unionByName(msgs.select(F.col("recipient").alias("user_id")))
        .unionByName(blocks.select(F.col("owner").alias("user_id")))
        .where(F.col("user_id").isNotNull())
        .distinct()
    )
    return state.blocked_counts(users, state.block_state(decode.valid_block_actions(blocks)))


def top_blocked_users(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Users blocked by the most people at the end, ranked; the first ``top`` rows."""
    counts = block_state(spark, tables_dir).groupBy(F.col("blocked").alias("user_id")).agg(
        F.count("*").alias("n_blockers"))
    ranked = counts.orderBy(F.desc("n_blockers"), F.asc("user_id")).limit(top)
    w = Window.orderBy(F.desc("n_blockers"), F.asc("user_id"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "n_blockers")


def censor_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final dictionary entries per state owner."""
    return state.censor_dictionary(_valid_censors(spark, tables_dir))


def censored_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final dictionary size per owner, with a row for global always."""
    valid = _valid_censors(spark, tables_dir)
    return state.censored_word_count(valid, state.censor_dictionary(valid))


def block_list_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner's block list size after every accepted block action."""
    return state.block_list_changelog(_valid_blocks(spark, tables_dir))


def dictionary_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner's dictionary size after every accepted censor action."""
    return state.dictionary_changelog(_valid_censors(spark, tables_dir))


def blocked_pair_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block periods per pair with start, end and length."""
    return state.blocked_pair_durations(_valid_blocks(spark, tables_dir))


def encode_block_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final block lists as keyed JSON state records: {"users": {id: {user_id, timestamp}}}."""
    lists = state.block_lists(_valid_blocks(spark, tables_dir))
    users = F.map_from_entries(F.transform("blocked", lambda e: F.struct(e["user_id"], e)))
    return lists.select(
        F.col("owner").alias("key"), F.to_json(F.struct(users.alias("users"))).alias("value")
    )


def encode_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final dictionaries as keyed JSON state records: {"words": {key: {word, timestamp}}}."""
    valid = _valid_censors(spark, tables_dir)
    entries = state.censor_dictionary(valid).groupBy("owner").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "word_key", F.struct("word", F.col("added_at").alias("timestamp"))))).alias("words")
    )
    owners = valid.select("owner").distinct()
    words = F.coalesce(F.col("words"), F.create_map().cast("map<string,struct<word:string,timestamp:bigint>>"))
    return owners.join(entries, "owner", "left").select(
        F.col("owner").alias("key"), F.to_json(F.struct(words.alias("words"))).alias("value")
    )


# Moderation -----------------------------------------------------------------------------

def _judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _records(spark, tables_dir)
    msgs = decode.chat_messages(recs, dedupe=False)
    blocks = decode.valid_block_actions(decode.block_actions(recs))
    censors = decode.valid_censor_actions(decode.censor_actions(recs))
    return moderation.moderate(msgs, blocks, censors)


def delivered(judged: DataFrame) -> DataFrame:
    """Delivered messages keyed by recipient, masked content in place of the original."""
    return judged.where(~F.col("blocked")).select(
        "partition",
        "offset",
        F.col("recipient").alias("key"),
        "id",
        "sender",
        "recipient",
        F.col("content_after").alias("content"),
        "event_time",
    )


def moderate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop messages blocked as of arrival, mask banned words in the rest, key by recipient."""
    return delivered(_judged(spark, tables_dir))


def moderation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every message with its text before and after moderation."""
    judged = moderation.outcome_of(_judged(spark, tables_dir))
    return judged.select(
        "partition", "offset", "id", "sender", "recipient", "outcome",
        F.col("content").alias("content_before"), "content_after",
    )


def _block_judged(spark, tables_dir):
    recs = _records(spark, tables_dir)
    msgs = decode.chat_messages(recs, dedupe=False)
    blocks = decode.valid_block_actions(decode.block_actions(recs))
    return moderation.block_asof(msgs, blocks)


def drop_blocked_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages not blocked at arrival, unmasked, keyed by recipient."""
    return _block_judged(spark, tables_dir).where(~F.col("blocked")).select(
        "partition", "offset", F.col("recipient").alias("key"), "id", "sender", "recipient",
        "content", "event_time")


def blocked_messages_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages dropped by blocking at arrival, with the offset of the deciding block."""
    return _block_judged(spark, tables_dir).where(F.col("blocked")).select(
        "partition", "offset", "id", "sender", "recipient", "block_offset")


def drop_blocked_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose (recipient, sender) is not blocked in the final block state."""
    recs = _records(spark, tables_dir)
    msgs = decode.chat_messages(recs)
    final = state.block_state(decode.valid_block_actions(decode.block_actions(recs)))
    kept = msgs.join(
        final.select(F.col("blocker").alias("recipient"), F.col("blocked").alias("sender")),
        ["recipient", "sender"],
        "left_anti",
    )
    return kept.select("partition", "offset", F.col("recipient").alias("key"), "id", "sender",
                       "recipient", "content", "event_time")


def censor_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message masked with the dictionary in force at its arrival, ignoring blocks."""
    recs = _records(spark, tables_dir)
    msgs = decode.chat_messages(recs)
    valid = decode.valid_censor_actions(decode.censor_actions(recs))
    out = moderation.censor(msgs, moderation.dictionary_intervals(valid), ["topic", "partition", "offset"])
    return out.select("partition", "offset", F.col("content_masked").alias("content"),
                      (F.col("n_masked") > 0).alias("masked"), F.col("n_masked").cast("int").alias("n_masked"))


def censor_text_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message masked with the final global dictionary."""
    recs = _records(spark, tables_dir)
    msgs = decode.chat_messages(recs)
    valid = decode.valid_censor_actions(decode.censor_actions(recs))
    ivals = moderation.final_dictionary_intervals(state.censor_dictionary(valid))
    out = moderation.censor(msgs, ivals, ["topic", "partition", "offset"])
    return out.select("partition", "offset", F.col("content_masked").alias("content"),
                      (F.col("n_masked") > 0).alias("masked"), F.col("n_masked").cast("int").alias("n_masked"))


def most_masked_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked tokens and messages per dictionary entry, over delivered messages."""
    judged = _judged(spark, tables_dir).where(~F.col("blocked"))
    per_msg = judged.select("topic", "partition", "offset", F.explode("masked_keys").alias("word_key")) \
        .groupBy("topic", "partition", "offset", "word_key").agg(F.count("*").alias("n"))
    return per_msg.groupBy("word_key").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count("*").alias("n_messages"))


def _audit_with_arrival(spark, tables_dir):
    return moderation.outcome_of(_judged(spark, tables_dir))


def sender_drop_rate(spark: SparkSession, tables_dir: str, min_messages: int = 20) -> DataFrame:
    """Share of each active sender's messages dropped by blocks and share censored."""
    a = _audit_with_arrival(spark, tables_dir)
    g = a.groupBy("sender").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("outcome") == "blocked").alias("n_blocked"),
        F.count_if(F.col("outcome") == "censored").alias("n_censored"),
    ).where(F.col("n_messages") >= min_messages)
    return g.select("sender", "n_messages", "n_blocked", "n_censored",
                    (F.col("n_blocked") / F.col("n_messages")).alias("drop_rate"),
                    (F.col("n_censored") / F.col("n_messages")).alias("censor_rate"))


def conversation_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent and delivered and first and last arrival per (sender, recipient)."""
    a = _audit_with_arrival(spark, tables_dir)
    return a.groupBy("sender", "recipient").agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("outcome") != "blocked").alias("n_delivered"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )


def moderation_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of messages received, blocked, censored and forwarded unchanged."""
    a = _audit_with_arrival(spark, tables_dir)
    return a.groupBy(F.to_date("arrival").alias("day")).agg(
        F.count("*").alias("n_messages"),
        F.count_if(F.col("outcome") == "blocked").alias("n_blocked"),
        F.count_if(F.col("outcome") == "censored").alias("n_censored"),
        F.count_if(F.col("outcome") == "forwarded").alias("n_forwarded"),
        F.count_distinct("sender").alias("n_senders"),
    )


def filtered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered messages as JSON records of the filtered_messages topic, keyed by recipient."""
    d = moderate_messages(spark, tables_dir)
    value = F.to_json(F.struct(
        F.col("id"), F.col("sender").alias("from"), F.col("recipient").alias("to"),
        F.col("content"), F.col("event_time").alias("timestamp")))
    return d.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                    F.lit(decode.FILTERED_MESSAGES).alias("topic"), F.col("key"), value.alias("value"))


def dictionary_word_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each banned word was in force and how many delivered messages it masked."""
    end = _records(spark, tables_dir).agg(F.unix_micros(F.max("timestamp"))).first()[0]
    return moderation.word_usage(_valid_censors(spark, tables_dir), _judged(spark, tables_dir), F.timestamp_micros(F.lit(end)))


def banned_word_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words typical of blocked messages that the final dictionary does not hold."""
    return moderation.ban_candidates(_judged(spark, tables_dir), state.censor_dictionary(_valid_censors(spark, tables_dir)))


# Record and traffic reports -------------------------------------------------------------

def late_messages(spark: SparkSession, tables_dir: str, max_lag_seconds: int = 300) -> DataFrame:
    """Messages that reached the log more than ``max_lag_seconds`` after their own time."""
    m = _messages(spark, tables_dir).where(F.col("event_time") > 0)
    lag = F.floor(F.unix_micros("arrival") / F.lit(1_000_000)) - F.col("event_time")
    return m.withColumn("lag_seconds", lag.cast("bigint")).where(F.col("lag_seconds") > max_lag_seconds) \
        .select("partition", "offset", "sender", "event_time", "lag_seconds")


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message records whose key and value bytes repeat at other offsets (producer retries)."""
    recs = distinct_records(of_topics(_records(spark, tables_dir), decode.MESSAGES))
    groups = recs.groupBy("key", "value").agg(
        F.count("*").alias("n_copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        ((F.unix_millis(F.max("timestamp")) - F.unix_millis(F.min("timestamp")))).alias("span_ms"),
    ).where(F.col("n_copies") > 1)
    d = decode_json(groups, utf8_text("value"), decode.MESSAGE_FIELDS)
    return d.select(F.when(F.col("_valid"), F.col("_f_id")).alias("id"),
                    "n_copies", "first_offset", "last_offset", "span_ms")


def hot_keys(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The most frequent record keys of each chat topic and their share of the topic."""
    recs = distinct_records(of_topics(_records(spark, tables_dir), *decode.CHAT_TOPICS))
    per_key = recs.groupBy("topic", "key").agg(F.count("*").alias("n_records"))
    totals = per_key.groupBy("topic").agg(F.sum("n_records").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.desc("n_records"), F.asc("key"))
    ranked = per_key.where(F.col("key").isNotNull()).withColumn("rank", F.row_number().over(w)) \
        .where(F.col("rank") <= top)
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int"), utf8_text("key").alias("key"), "n_records",
        (F.col("n_records") / F.col("_total")).alias("share"))


def partition_scan(spark: SparkSession, tables_dir: str, topic: str = decode.MESSAGES,
                   partition: int = 0, since=None) -> DataFrame:
    """One partition of a topic from the first offset at or after an instant."""
    part = of_topics(_records(spark, tables_dir), topic).where(F.col("partition") == partition)
    start = part.where(F.col("timestamp") >= _instant(since)).agg(F.min("offset")).scalar()
    recs = distinct_records(part).where(F.col("offset") >= start)
    return recs.select("offset", utf8_text("key").alias("key"), utf8_text("value").alias("value"),
                       "timestamp")


# Approximate reports --------------------------------------------------------------------

def approx_daily_active_senders(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders and recipients per day (HyperLogLog++ sketches)."""
    m = _messages(spark, tables_dir)
    return m.groupBy(F.to_date("arrival").alias("day")).agg(
        F.approx_count_distinct("sender", rsd).alias("senders"),
        F.approx_count_distinct("recipient", rsd).alias("recipients"),
    )


def approx_top_senders(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Senders with at least ``share`` of all messages, with their message counts."""
    m = _messages(spark, tables_dir)
    counts = m.groupBy("sender").agg(F.count("*").alias("n_messages"))
    total = m.agg(F.count("*")).scalar()
    return counts.where(F.col("n_messages") >= total * F.lit(share)).select("sender", "n_messages")


def approx_content_length_quantiles(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message size in bytes per day."""
    m = _messages(spark, tables_dir)
    q = F.percentile_approx(F.octet_length("content"), [0.5, 0.9, 0.99], accuracy)
    return m.groupBy(F.to_date("arrival").alias("day")).agg(
        F.count("*").alias("n"), q.alias("_q")
    ).select("day", "n", F.col("_q")[0].cast("double").alias("p50"),
             F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99"))


def moderate_with_lagging_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderate as the live filter did, reading state from asynchronously updated replicas.

    A block or censor action counts from the first report in ``replica_progress`` by which the
    filter's copy had applied it, so messages that arrived before are judged by the older state.
    """
    recs, progress = _records(spark, tables_dir), table(spark, tables_dir, "replica_progress")
    msgs = decode.chat_messages(recs, dedupe=False)
    blocks = moderation.as_applied(decode.valid_block_actions(decode.block_actions(recs)), progress)
    censors = moderation.as_applied(decode.valid_censor_actions(decode.censor_actions(recs)), progress)
    return delivered(moderation.moderate(msgs, blocks, censors))


def replica_lag_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the filter's copies of the block and dictionary topics lagged behind the log, hour by hour."""
    return lag.hourly_lag(lag.replica_lag(_records(spark, tables_dir), table(spark, tables_dir, "replica_progress")))


def moderation_replay_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose outcome would change if judged by the final state instead of as of arrival.

    Judging by arrival is what the filter does; replaying old messages against today's block
    lists and dictionary would drop, censor or release some of them. Columns: partition,
    offset, sender, recipient, outcome_asof, outcome_final.
    """
    recs = _records(spark, tables_dir)
    msgs = decode.chat_messages(recs)
    blocks = decode.valid_block_actions(decode.block_actions(recs))
    censors = decode.valid_censor_actions(decode.censor_actions(recs))
    asof = moderation.outcome_of(moderation.moderate(decode.chat_messages(recs, dedupe=False), blocks, censors))
    final_pairs = state.block_state(blocks).select(
        F.col("blocker").alias("recipient"), F.col("blocked").alias("sender"), F.lit(True).alias("_blocked"))
    final = moderation.censor(
        msgs.join(final_pairs, ["recipient", "sender"], "left"),
        moderation.final_dictionary_intervals(state.censor_dictionary(censors)),
        ["topic", "partition", "offset"],
    )
    final = final.select(
        "topic", "partition", "offset",
        F.when(F.coalesce("_blocked", F.lit(False)), F.lit("blocked"))
        .when(F.col("n_masked") > 0, F.lit("censored"))
        .otherwise(F.lit("forwarded")).alias("outcome_final"),
    )
    both = asof.select("topic", "partition", "offset", "sender", "recipient",
                       F.col("outcome").alias("outcome_asof")).join(final, ["topic", "partition", "offset"])
    return both.where(F.col("outcome_asof") != F.col("outcome_final")).drop("topic")
