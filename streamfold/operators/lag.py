"""How far a copy of some topics lags behind the log it is fed from.

Long partitions are cut into hours, and into runs of offsets. Each piece is searched on its own, and a
small summary of the pieces carries in what the others contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACE = ["topic", "partition"]
RUN_OFFSETS = 1_000_000  # offsets that are searched together


def _reported(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Each report with its hour, the copy's ``position`` and the log's ``end`` at that moment."""
    told = reports.select(*PLACE, "ts", F.col("applied_up_to").alias("position")).distinct()
    both = log.unionByName(told, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "ts"))
    earlier = Window.partitionBy(*PLACE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(*PLACE, "hour").agg(F.max("offset").alias("end"), F.max("position").alias("position"))
    carried = hours.select(*PLACE, "hour", F.max("end").over(earlier).alias("_end"), F.max("position").over(earlier).alias("_position"))
    within = Window.partitionBy(*PLACE, "hour").orderBy("ts")
    return (
        both.withColumn("_here", F.max("offset").over(within)).withColumn("_told", F.max("position").over(within))
        .where("position is not null").join(carried, [*PLACE, "hour"])
        .select(*PLACE, "hour", "ts", F.greatest("_here", "_end").alias("end"), F.greatest("_told", "_position").alias("position"))
        .distinct()
    )


def _counted(log: DataFrame, points: DataFrame, run_offsets: int) -> DataFrame:
    """For each point (topic, partition, offset): ``n`` records up to it, and ``next_ts`` of the first beyond."""
    both = log.withColumn("record", F.struct("offset", "ts")).unionByName(points, allowMissingColumns=True)
    both = both.withColumn("run", F.floor(F.col("offset") / run_offsets))
    runs = both.groupBy(*PLACE, "run").agg(F.count("record").alias("n"), F.min("record").alias("first"))
    lower, higher = (Window.partitionBy(*PLACE).orderBy(x).rowsBetween(Window.unboundedPreceding, -1) for x in ("run", F.desc("run")))
    carried = runs.select(*PLACE, "run", F.sum("n").over(lower).alias("_n"), F.min("first").over(higher).alias("_first"))
    up_to = Window.partitionBy(*PLACE, "run").orderBy("offset")
    beyond = Window.partitionBy(*PLACE, "run").orderBy(F.desc("offset")).rangeBetween(Window.unboundedPreceding, -1)
    return (
        both.withColumn("_here", F.count("record").over(up_to)).withColumn("_next", F.min("record").over(beyond))
        .where("record is null").join(carried, [*PLACE, "run"])
        .select(*PLACE, "offset", (F.col("_here") + F.coalesce("_n", F.lit(0))).alias("n"), F.coalesce("_next", "_first")["ts"].alias("next_ts"))
    )


def replica_lag(records: DataFrame, reports: DataFrame, run_offsets: int = RUN_OFFSETS) -> DataFrame:
    """Backlog of a copy at every report: topic, partition, hour, ts, backlog (records) and delay_ms.

    ``reports`` (ts, topic, partition, applied_up_to) say up to which offset the copy had applied a
    partition; a report below an earlier one is stale. The backlog is what the log held beyond that
    at the time, the delay the age of its first record. Stored copies of a record count once.
    """
    followed = records.join(reports.select(*PLACE).distinct(), PLACE, "left_semi")
    log = followed.select(*PLACE, "offset", F.col("timestamp").alias("ts")).distinct()
    told = _reported(log, reports)
    points = told.select(*PLACE, F.explode(F.array("position", "end")).alias("offset")).where("offset is not null").distinct()
    counted = _counted(log, points, run_offsets)
    applied = counted.select(*PLACE, F.col("offset").alias("position"), F.col("n").alias("_applied"), "next_ts")
    held = counted.select(*PLACE, F.col("offset").alias("end"), F.col("n").alias("_held"))
    backlog = F.greatest(F.coalesce(F.col("_held") - F.col("_applied"), F.lit(0)), F.lit(0))
    delay = F.greatest(F.unix_millis("ts") - F.unix_millis("next_ts"), F.lit(0))
    return told.join(applied, [*PLACE, "position"]).join(held, [*PLACE, "end"], "left").withColumn("backlog", backlog).select(
        *PLACE, "hour", "ts", "backlog", F.when(F.col("backlog") > 0, delay).otherwise(0).alias("delay_ms"))


def hourly_lag(lag: DataFrame) -> DataFrame:
    """Largest backlog and delay of each hour with reports, and the backlog at its last report."""
    return lag.groupBy(*PLACE, "hour").agg(
        F.max("backlog").alias("max_backlog"), F.max("delay_ms").alias("max_delay_ms"), F.max_by("backlog", "ts").alias("last_backlog"))
