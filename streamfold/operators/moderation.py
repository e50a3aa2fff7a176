"""Moderate chat messages against the block and dictionary state in force when each arrived.

Blocking: a message is dropped when the last accepted block action of its recipient about
its sender, before the message in arrival order, is ``block``. Censoring: each token whose
cleaned, folded form is a dictionary entry of the global owner at the message's arrival is
replaced by one star per UTF-8 byte; if anything was masked the tokens are rejoined with
single spaces, else the text stays untouched. Blocking comes first, so a dropped message is
never masked.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.functions.text import mask_flags, mask_positions, token_key, tokens
from streamfold.operators.asof import DEFAULT_BUCKET_SECONDS, asof_last
from streamfold.operators.state import GLOBAL_OWNER, with_word_key
from streamfold.sources.records import ARRIVAL_ORDER, arrival_struct

MESSAGE_KEY = ["topic", "partition", "offset"]


def block_asof(messages: DataFrame, valid_blocks: DataFrame,
               bucket_seconds: int = DEFAULT_BUCKET_SECONDS, drop_copies: bool = True) -> DataFrame:
    """Messages with ``blocked`` and ``block_offset`` judged as of each message's arrival.

    The lookup is keyed by (recipient, sender) against (owner, blocked_id), compared exactly.
    The result keeps the ``_bucket`` column of the lookup, on which it is partitioned.
    Stored copies of one message record are dropped in the same pass unless ``drop_copies``
    is false.
    """
    acts = valid_blocks.select(
        F.col("owner").alias("recipient"),
        F.col("blocked_id").alias("sender"),
        *ARRIVAL_ORDER,
        "action",
    )
    judged = asof_last(
        messages,
        acts,
        ["recipient", "sender"],
        ARRIVAL_ORDER,
        F.struct(F.col("action"), F.col("offset").alias("block_offset")),
        "_last_block",
        bucket_seconds=bucket_seconds,
        copy_cols=MESSAGE_KEY if drop_copies else (),
    )
    blocked = F.coalesce(F.col("_last_block.action") == "block", F.lit(False))
    return (
        judged.withColumn("blocked", blocked)
        .withColumn("block_offset", F.when(blocked, F.col("_last_block.block_offset")))
        .drop("_last_block")
    )


def as_applied(actions: DataFrame, progress: DataFrame, bucket_reports: int = 100_000) -> DataFrame:
    """Actions with ``arrival`` set to the moment when the filter's copy of their topic had them.

    ``progress`` holds reports (ts, topic, partition, applied_up_to). An action counts from the
    first report that reaches its offset; actions that no report reaches were never seen and go.
    Reports are searched in buckets of positions, about ``bucket_reports`` reports to each.
    """
    low, high, count = progress.agg(F.min("applied_up_to"), F.max("applied_up_to"), F.count("*")).first()
    width = ((high or 0) - (low or 0)) // (count // bucket_reports + 1) + 1
    reports = progress.select("topic", "partition", F.col("applied_up_to").alias("_position"), F.col("ts").alias("_ts"))
    both = actions.withColumn("_position", F.col("offset")).unionByName(reports, allowMissingColumns=True)
    both = both.withColumn("_part", F.floor(F.col("_position") / width))
    place = ["topic", "partition", "_part"]
    within = Window.partitionBy(*place).orderBy(F.desc("_position"))
    beyond = Window.partitionBy("topic", "partition").orderBy(F.desc("_part")).rowsBetween(Window.unboundedPreceding, -1)
    later = both.groupBy(*place).agg(F.min("_ts").alias("_first")).select(*place, F.min("_first").over(beyond).alias("_later"))
    found = both.withColumn("_here", F.min("_ts").over(within)).where(F.col("offset").isNotNull()).join(later, place)
    return (
        found.withColumn("arrival", F.least("_here", "_later"))
        .where(F.col("arrival").isNotNull())
        .select(*actions.columns)
    )


def dictionary_intervals(valid_censors: DataFrame, owner: str = GLOBAL_OWNER) -> DataFrame:
    """Arrival intervals during which each entry key is in ``owner``'s dictionary.

    Columns: word_key, lo (arrival struct of an add), hi (arrival struct of the next action on
    that key, null if none). A message arriving strictly between lo and hi sees the entry.
    """
    acts = with_word_key(valid_censors.where(F.col("owner") == owner))
    w = Window.partitionBy("word_key").orderBy(*ARRIVAL_ORDER)
    return (
        acts.withColumn("hi", F.lead(arrival_struct()).over(w))
        .where(F.col("action") == "add")
        .select("word_key", arrival_struct().alias("lo"), "hi")
    )


def final_dictionary_intervals(dictionary: DataFrame, owner: str = GLOBAL_OWNER) -> DataFrame:
    """Entries of a final dictionary as intervals open on both ends, for :func:`censor`."""
    return dictionary.where(F.col("owner") == owner).select(
        "word_key",
        F.lit(None).cast(_arrival_type(dictionary)).alias("lo"),
        F.lit(None).cast(_arrival_type(dictionary)).alias("hi"),
    )


def _arrival_type(df: DataFrame) -> str:
    return "struct<arrival:timestamp,topic:string,partition:int,offset:bigint>"


# Dictionaries of up to this many intervals are applied as a literal lookup inside each row,
# with no explode, join or regrouping of messages.
INLINE_INTERVAL_ROWS = 5_000
# Slots the intervals are dealt into by their key's hash, so that a token is compared with one or two.
LOOKUP_SLOTS = 4_096


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(LOOKUP_SLOTS)).cast("int")


def _inline_dictionary(intervals: DataFrame, max_rows: int):
    """The intervals as a literal array of slots, or None when there are too many.

    The array is handed over as one JSON text, which Spark reads once while it plans. Built from a literal
    for every field, it would make a plan of tens of thousands of expressions.
    """
    moment = lambda end: F.when(F.col(end).isNotNull(), F.struct(
        F.unix_micros(f"{end}.arrival").alias("micros"), f"{end}.topic", f"{end}.partition", f"{end}.offset")).alias(end)
    rows = intervals.select(_slot(F.col("word_key")).alias("slot"), "word_key", moment("lo"), moment("hi")).limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    slots: list[list] = [[] for _ in range(LOOKUP_SLOTS)]
    for r in rows:
        slots[r["slot"]].append({"key": r["word_key"]} | {end: r[end] and r[end].asDict() for end in ("lo", "hi")})
    moment_type = "struct<micros:bigint,topic:string,partition:int,offset:bigint>"
    return F.from_json(
        F.lit(json.dumps(slots)), f"array<array<struct<key:string,lo:{moment_type},hi:{moment_type}>>>", {"mode": "FAILFAST"})


def _censor_inline(messages: DataFrame, lookup, content_col: str, active=None) -> DataFrame:
    """Mask in one projection; rows where ``active`` is false get no masking work at all."""
    at = F.struct(F.unix_micros("arrival").alias("micros"), "topic", "partition", "offset")

    def hit(k):
        in_force = lambda iv: (iv["key"] == k) & (iv["lo"].isNull() | (iv["lo"] < at)) & (iv["hi"].isNull() | (at < iv["hi"]))
        return F.exists(F.get(lookup, _slot(k)), in_force)

    keys = F.transform(tokens(F.col(content_col)), token_key)
    if active is not None:
        keys = F.when(active, keys).otherwise(F.array().cast("array<string>"))
    staged = messages.withColumn("_keys", keys).withColumn("_hits", F.transform(F.col("_keys"), hit))
    masked_keys = F.filter(F.zip_with(F.col("_keys"), F.col("_hits"), lambda k, h: F.when(h, k)),
                           lambda k: k.isNotNull())
    n_masked = F.size(F.filter(F.col("_hits"), lambda h: h))
    out = staged.withColumn("masked_keys", masked_keys).withColumn("n_masked", n_masked)
    return (
        out.withColumn("content_masked", mask_flags(F.col(content_col), F.col("_hits"), F.col("n_masked") > 0))
        .drop("_keys", "_hits")
    )


def censor(
    messages: DataFrame,
    intervals: DataFrame,
    key_cols: list[str],
    content_col: str = "content",
) -> DataFrame:
    """Mask dictionary words in ``content_col`` as of each message's arrival.

    ``key_cols`` identify a message uniquely. Adds columns ``content_masked``, ``n_masked``
    (tokens masked) and ``masked_keys`` (entry key of each masked token).
    Only token positions and keys are exploded, never the message text itself. The intervals
    of one key never overlap, so a token matches at most one of them.
    """
    lookup = _inline_dictionary(intervals, INLINE_INTERVAL_ROWS)
    if lookup is not None:
        return _censor_inline(messages, lookup, content_col)
    exploded = messages.select(
        *key_cols,
        arrival_struct().alias("_at"),
        F.posexplode(tokens(F.col(content_col))).alias("_pos", "_tok"),
    ).withColumn("word_key", token_key(F.col("_tok")))
    in_force = (F.col("lo").isNull() | (F.col("lo") < F.col("_at"))) & (
        F.col("hi").isNull() | (F.col("_at") < F.col("hi"))
    )
    hits = (
        exploded.join(intervals, "word_key", "inner")
        .where(in_force)
        .select(*key_cols, "_pos", "word_key")
    )
    per_message = hits.groupBy(*key_cols).agg(
        F.collect_list("_pos").alias("_positions"),
        F.collect_list("word_key").alias("masked_keys"),
    )
    out = messages.join(per_message, key_cols, "left")
    return (
        out.withColumn("n_masked", F.coalesce(F.size("_positions"), F.lit(0)))
        .withColumn("content_masked", mask_positions(F.col(content_col), F.col("_positions")))
        .withColumn("masked_keys", F.coalesce("masked_keys", F.array().cast("array<string>")))
        .drop("_positions")
    )


def moderate(
    messages: DataFrame,
    valid_blocks: DataFrame,
    valid_censors: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Judge every message: blocked as of arrival, else masked with the dictionary in force.

    Adds: blocked, block_offset, content_after (null when blocked), n_masked, masked_keys.
    Messages may still hold stored copies of one record; they are removed in the window that
    blocking needs anyway, where copies sort next to each other.
    """
    judged = block_asof(messages, valid_blocks, bucket_seconds)
    intervals = dictionary_intervals(valid_censors)
    lookup = _inline_dictionary(intervals, INLINE_INTERVAL_ROWS)
    if lookup is not None:
        # One projection over all judged messages; blocked ones are skipped, not split off,
        # so the blocking window is computed once.
        masked = _censor_inline(judged, lookup, "content", active=~F.col("blocked"))
        return masked.withColumn(
            "content_after", F.when(F.col("blocked"), F.lit(None).cast("string")).otherwise(F.col("content_masked"))
        ).drop("content_masked", "_bucket")
    # Keys that include the blocking partitioning (recipient, sender, bucket), so that
    # grouping masked tokens and joining them back reuse that one shuffle.
    local_key = ["recipient", "sender", "_bucket", *MESSAGE_KEY]
    passed = judged.where(~F.col("blocked"))
    stopped = judged.where(F.col("blocked"))
    masked = censor(passed, intervals, local_key)
    masked = masked.withColumn("content_after", F.col("content_masked")).drop("content_masked")
    stopped = (
        stopped.withColumn("n_masked", F.lit(0))
        .withColumn("masked_keys", F.array().cast("array<string>"))
        .withColumn("content_after", F.lit(None).cast("string"))
    )
    return masked.unionByName(stopped).drop("_bucket")


def outcome_of(judged: DataFrame) -> DataFrame:
    """Add ``outcome``: blocked, censored (a token was masked) or forwarded."""
    return judged.withColumn(
        "outcome",
        F.when(F.col("blocked"), F.lit("blocked"))
        .when(F.col("n_masked") > 0, F.lit("censored"))
        .otherwise(F.lit("forwarded")),
    )


def word_usage(valid_censors: DataFrame, judged: DataFrame, end: Column, owner: str = GLOBAL_OWNER) -> DataFrame:
    """Per word that ``owner`` ever banned: days in force up to ``end`` and delivered messages it masked."""
    acts = with_word_key(valid_censors.where(F.col("owner") == owner))
    until = F.coalesce(F.lead("arrival").over(Window.partitionBy("word_key").orderBy(*ARRIVAL_ORDER)), end)
    # From one add to the next action the word is in force, whether or not that is another add.
    added = acts.withColumn("_micros", F.unix_micros(until) - F.unix_micros("arrival")).where(F.col("action") == "add")
    periods = added.groupBy("word_key").agg((F.sum("_micros") / (86_400 * 1e6)).alias("days_in_force"))
    masked = judged.where(~F.col("blocked")).select(F.explode(F.array_distinct("masked_keys")).alias("word_key"))
    counts = masked.groupBy("word_key").agg(F.count("*").alias("n_messages"))
    return periods.join(counts, "word_key", "left").fillna(0, ["n_messages"])


def ban_candidates(judged: DataFrame, dictionary: DataFrame, owner: str = GLOBAL_OWNER) -> DataFrame:
    """Words of blocked messages that are not banned: word, n_blocked, n_messages and lift.

    Lift is a word's share of the blocked messages over its share of all messages.
    """
    words = F.array_distinct(F.transform(tokens(F.col("content")), token_key))
    # Every message also counts for the empty word, which gives the totals; no real word is empty.
    words = F.array_union(words, F.array(F.lit("")))
    counts = judged.select("blocked", F.explode(words).alias("word")).groupBy("word").agg(
        F.count_if("blocked").alias("n_blocked"), F.count("*").alias("n_messages")).where("n_blocked > 0").checkpoint()
    total = counts.where("word = ''").first()
    if total is None:
        return counts.withColumn("lift", F.lit(0.0))
    banned = dictionary.where(F.col("owner") == owner).select(F.col("word_key").alias("word"))
    lift = (F.col("n_blocked") / total.n_blocked) / (F.col("n_messages") / total.n_messages)
    return counts.where("word <> ''").join(banned, "word", "left_anti").withColumn("lift", lift)
