"""Fold block and censor action logs into state tables, and report how state changed.

State belongs to the record key of an action (its owner). Within one owner, entries are
keyed by the blocked user or by the folded word, and the last accepted action in arrival
order decides an entry. Invalid actions change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfold.functions.text import fold_case
from streamfold.operators.asof import running_sum
from streamfold.sources.records import ARRIVAL_ORDER

GLOBAL_OWNER = "global"


def _last_per(actions: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The payload of the last action per key, in arrival order (partial aggregation first)."""
    return actions.groupBy(*keys).agg(
        F.max_by(F.struct(*payload), F.struct(*ARRIVAL_ORDER)).alias("last")
    )


def block_state(valid_blocks: DataFrame) -> DataFrame:
    """Currently blocked pairs. Columns: blocker, blocked, blocked_at, last_offset."""
    last = _last_per(valid_blocks, ["owner", "blocked_id"], ["action", "event_time", "offset"])
    return last.where(F.col("last.action") == "block").select(
        F.col("owner").alias("blocker"),
        F.col("blocked_id").alias("blocked"),
        F.col("last.event_time").alias("blocked_at"),
        F.col("last.offset").alias("last_offset"),
    )


def block_lists(valid_blocks: DataFrame) -> DataFrame:
    """Each owner's block list, sorted by user id; owners whose pairs are all unblocked get [].

    Columns: owner, blocked array<struct<user_id, timestamp>>, n_blocked.
    """
    last = _last_per(valid_blocks, ["owner", "blocked_id"], ["action", "event_time"])
    entry = F.when(
        F.col("last.action") == "block",
        F.struct(F.col("blocked_id").alias("user_id"), F.col("last.event_time").alias("timestamp")),
    )
    lists = last.groupBy("owner").agg(F.array_sort(F.collect_list(entry)).alias("blocked"))
    return lists.select("owner", "blocked", F.size("blocked").alias("n_blocked"))


def blocked_counts(users: DataFrame, state: DataFrame) -> DataFrame:
    """Block list size of every user in ``users`` (column user_id), 0 without a list."""
    counts = state.groupBy(F.col("blocker").alias("user_id")).agg(F.count("*").alias("n_blocked"))
    return users.join(counts, "user_id", "left").select(
        "user_id", F.coalesce("n_blocked", F.lit(0)).cast("bigint").alias("n_blocked")
    )


def with_word_key(censors: DataFrame) -> DataFrame:
    """Add the dictionary entry key of each action's word: folded case, never trimmed."""
    return censors.withColumn("word_key", fold_case(F.col("word")))


def censor_dictionary(valid_censors: DataFrame) -> DataFrame:
    """Dictionary entries per owner. Columns: owner, word_key, word, added_at."""
    last = _last_per(with_word_key(valid_censors), ["owner", "word_key"], ["action", "word", "event_time"])
    return last.where(F.col("last.action") == "add").select(
        "owner",
        "word_key",
        F.col("last.word").alias("word"),
        F.col("last.event_time").alias("added_at"),
    )


def censored_word_count(valid_censors: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Dictionary size per owner that received an accepted action, and for global always."""
    owners = valid_censors.select("owner").unionByName(
        valid_censors.sparkSession.range(1).select(F.lit(GLOBAL_OWNER).alias("owner"))
    ).distinct()
    counts = dictionary.groupBy("owner").agg(F.count("*").alias("n_words"))
    return owners.join(counts, "owner", "left").select(
        "owner", F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words")
    )


def _state_changes(actions: DataFrame, entry_keys: list[str], on_action: str) -> DataFrame:
    """Per accepted action, +1 / -1 / 0: how the owner's entry count changes with it."""
    w = Window.partitionBy(*entry_keys).orderBy(*ARRIVAL_ORDER)
    was_on = F.coalesce(F.lag("action").over(w) == on_action, F.lit(False))
    is_on = F.col("action") == on_action
    return actions.withColumn(
        "delta", is_on.cast("int") - was_on.cast("int")
    )


def block_list_changelog(valid_blocks: DataFrame) -> DataFrame:
    """Block list size of the owner after every accepted action.

    Columns: partition, offset, owner, action, list_size.
    """
    changes = _state_changes(valid_blocks, ["owner", "blocked_id"], "block")
    sized = running_sum(changes, ["owner"], ARRIVAL_ORDER, "delta", "list_size")
    return sized.select("partition", "offset", "owner", "action", "list_size")


def dictionary_changelog(valid_censors: DataFrame) -> DataFrame:
    """Dictionary size of the owner after every accepted action.

    Columns: offset, owner, word, action, dict_size.
    """
    changes = _state_changes(with_word_key(valid_censors), ["owner", "word_key"], "add")
    sized = running_sum(changes, ["owner"], ARRIVAL_ORDER, "delta", "dict_size")
    return sized.select("offset", "owner", "word", "action", "dict_size")


def blocked_pair_durations(valid_blocks: DataFrame) -> DataFrame:
    """One row per block period of a pair: from the block that starts it to the ending unblock.

    Columns: blocker, blocked, started, ended, seconds.
    """
    w = Window.partitionBy("owner", "blocked_id").orderBy(*ARRIVAL_ORDER)
    prev = F.coalesce(F.lag("action").over(w), F.lit("unblock"))
    flips = valid_blocks.withColumn("_prev", prev).where(F.col("_prev") != F.col("action"))
    w2 = Window.partitionBy("owner", "blocked_id").orderBy(*ARRIVAL_ORDER)
    ended = F.lead("arrival").over(w2)
    periods = flips.withColumn("ended", ended).where(F.col("action") == "block")
    return periods.select(
        F.col("owner").alias("blocker"),
        F.col("blocked_id").alias("blocked"),
        F.col("arrival").alias("started"),
        "ended",
        (
            (F.unix_micros("ended") - F.unix_micros("arrival")).cast("double") / F.lit(1_000_000.0)
        ).alias("seconds"),
    )
