"""Jobs over the service log: batching, producer runs, duplicates and the producer side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfold.operators.asof import asof_last, running_sum

# Time written for a log message without one: the zero instant of the producer's clock type.
ZERO_TIME_TEXT = "0001-01-01T00:00:00Z"


def encode_log_messages(messages: DataFrame) -> DataFrame:
    """Typed log messages back to keyed JSON records: key 'key-<id>', RFC 3339 UTC time."""
    ts_text = F.coalesce(
        F.date_format(F.col("event_time"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"), F.lit(ZERO_TIME_TEXT)
    )
    value = F.to_json(
        F.struct(F.col("id"), F.col("content"), ts_text.alias("timestamp"), F.col("source")),
        {"ignoreNullFields": "false"},
    )
    return messages.select(
        "partition",
        "offset",
        F.concat(F.lit("key-"), F.col("id").cast("string")).alias("key"),
        value.alias("value"),
    )


def consume_batches(checked: DataFrame, batch_size: int = 10) -> DataFrame:
    """Cut each partition's records, in offset order, into batches of ``batch_size``.

    ``checked`` holds one row per record with a boolean ``_valid``. Columns: partition,
    batch_no, first_offset, last_offset, n_records, n_malformed, commit_offset, complete.
    The position of a record is a running count, computed in time buckets so that one very
    large partition is not ranked in a single task; record time never falls as offset rises
    within a partition, so time buckets follow offset order.
    """
    ranked = running_sum(
        checked.withColumn("_one", F.lit(1)),
        ["topic", "partition"],
        ["offset"],
        "_one",
        "_pos",
        time_col="arrival",
    )
    batches = ranked.withColumn("batch_no", F.floor((F.col("_pos") - 1) / F.lit(batch_size)))
    out = batches.groupBy("partition", "batch_no").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count("*").cast("int").alias("n_records"),
        F.count_if(~F.col("_valid")).cast("int").alias("n_malformed"),
    )
    return out.select(
        "partition",
        F.col("batch_no").cast("bigint"),
        "first_offset",
        "last_offset",
        "n_records",
        "n_malformed",
        (F.col("last_offset") + 1).alias("commit_offset"),
        (F.col("n_records") == batch_size).alias("complete"),
    )


def producer_runs(messages: DataFrame) -> DataFrame:
    """Producer runs: each (source, time) of a message with id 1 starts one.

    Every message with a time belongs to the run of its source that started last at or before
    it; earlier messages belong to no run. Columns: source, run_start, n_records, n_ids,
    max_id, run_end.
    """
    return owned_messages(messages).groupBy("source", "run_start").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("id").alias("n_ids"),
        F.max("id").alias("max_id"),
        F.max("event_time").alias("run_end"),
    )


def owned_messages(messages: DataFrame) -> DataFrame:
    """Messages that belong to a producer run: source, event_time, id and run_start."""
    timed = messages.where(F.col("event_time").isNotNull())
    starts = timed.where(F.col("id") == 1).select("source", "event_time").distinct()
    return asof_last(
        timed.select("source", "event_time", "id"),
        starts,
        ["source"],
        ["event_time"],
        F.col("event_time"),
        "run_start",
        time_col="event_time",
    ).where(F.col("run_start").isNotNull())


def lost_ids(messages: DataFrame, ids_per_part: int = 1_000_000) -> DataFrame:
    """Unbroken ranges of ids from 1 to each run's largest that no message of the run has.

    Columns: source, run_start, first_id, last_id, n_ids. A gap is found between neighbouring ids, so its
    length costs nothing. Runs are searched in parts of ``ids_per_part`` ids; what a part's first id
    follows on is the largest id of the parts before it.
    """
    run = ["source", "run_start"]
    ids = owned_messages(messages).where("id >= 1").select(*run, "id").distinct()
    ids = ids.withColumn("_part", F.floor(F.col("id") / ids_per_part))
    earlier = Window.partitionBy(*run).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    last = ids.groupBy(*run, "_part").agg(F.max("id").alias("_last"))
    last = last.select(*run, "_part", F.coalesce(F.max("_last").over(earlier), F.lit(0)).alias("_carried"))
    before = F.lag("id").over(Window.partitionBy(*run, "_part").orderBy("id"))
    joined = ids.withColumn("_before", before).join(last, [*run, "_part"])
    first, end = F.coalesce("_before", "_carried") + 1, F.col("id") - 1
    return joined.select(*run, first.alias("first_id"), end.alias("last_id"), (end - first + 1).alias("n_ids")).where("n_ids > 0")


def log_duplicates(messages: DataFrame) -> DataFrame:
    """Log messages carried by more than one record, identified by source, id, time, content."""
    return messages.groupBy("source", "id", "event_time", "content").agg(
        F.count("*").alias("n_copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    ).where(F.col("n_copies") > 1)
