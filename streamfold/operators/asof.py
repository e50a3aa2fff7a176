"""Ordered lookups and running totals that stay parallel when one key is very hot.

A plain window partitioned by a key puts all of that key's rows into one task. Here the
order is also cut into time buckets: each (key, bucket) is windowed on its own, and what
earlier buckets contribute is carried in from a small per-bucket summary. One hot key is then
spread over as many tasks as it has buckets, and results equal the plain window's.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600

_BUCKET = "_bucket"
_SIDE = "_side"
_VALUE = "_asof_value"
_CARRY = "_asof_carry"


def time_bucket(time_col: str, bucket_seconds: int) -> Column:
    """Whole bucket number of a timestamp column."""
    return F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000))


def asof_last(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    time_col: str = "arrival",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    copy_cols: Sequence[str] = (),
) -> DataFrame:
    """For every row of ``left``, ``value`` of the last ``right`` row with equal keys before it.

    ``order`` names the columns that order rows (the first must be ``time_col``); a right row
    counts as before a left row when it sorts before it, and a right row with the same order
    values also counts as before. ``value`` is an expression over ``right``'s columns; the
    result is ``left`` plus ``_bucket`` and column ``out`` (null where no right row precedes),
    hash-partitioned by (keys, _bucket).

    Both sides are shuffled together by (keys, bucket). The per-bucket summaries and the buckets
    that need a carried-in value need other columns, so the inputs are computed a second time for
    them. When ``copy_cols`` is given, left rows equal in those columns and
    in order are stored copies of one row and only one is kept; this uses the same window.
    """
    keys = list(keys)
    order = list(order)
    lb = left.withColumn(_BUCKET, time_bucket(time_col, bucket_seconds))
    rv = right.select(*keys, *order, value.alias(_VALUE)).withColumn(
        _BUCKET, time_bucket(time_col, bucket_seconds)
    )
    value_type = rv.schema[_VALUE].dataType

    # Within each (key, bucket): the last right value up to each row.
    marked_left = lb.withColumn(_SIDE, F.lit(1)).withColumn(_VALUE, F.lit(None).cast(value_type))
    marked_right = rv.withColumn(_SIDE, F.lit(0))
    ordered = Window.partitionBy(*keys, _BUCKET).orderBy(*order, _SIDE)
    within = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    combined = marked_left.unionByName(marked_right, allowMissingColumns=True)
    scanned = combined.withColumn(_VALUE, F.last(F.col(_VALUE), ignorenulls=True).over(within))
    if copy_cols:
        # Stored copies of one left row have equal order values and sort next to each other.
        same = F.lit(True)
        for c in [*copy_cols, _SIDE]:
            same = same & F.coalesce(F.lag(c).over(ordered) == F.col(c), F.lit(False))
        scanned = scanned.withColumn("_copy", same)

    # One pass over each (key, bucket): the value it leaves behind, and whether any of its
    # left rows saw nothing in-bucket and so needs a value carried in from earlier buckets.
    is_right = F.col(_SIDE) == 0
    per_bucket = scanned.groupBy(*keys, _BUCKET).agg(
        F.max_by(F.when(is_right, F.col(_VALUE)), F.when(is_right, F.struct(*order))).alias("_end"),
        F.max((~is_right & F.col(_VALUE).isNull()).cast("int")).alias("_needs"),
    )
    by_bucket = Window.partitionBy(*keys).orderBy(_BUCKET).rangeBetween(Window.unboundedPreceding, -1)
    carried = (
        per_bucket.withColumn(_CARRY, F.last(F.col("_end"), ignorenulls=True).over(by_bucket))
        .where((F.col("_needs") == 1) & F.col(_CARRY).isNotNull())
        .select(*keys, _BUCKET, _CARRY)
    )

    left_rows = scanned.where(F.col(_SIDE) == 1)
    if copy_cols:
        left_rows = left_rows.where(~F.col("_copy"))
    joined = left_rows.join(carried, [*keys, _BUCKET], "left")
    return joined.withColumn(out, F.coalesce(F.col(_VALUE), F.col(_CARRY))).select(
        *left.columns, _BUCKET, out
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    delta: str,
    out: str,
    time_col: str = "arrival",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Running total of ``delta`` per key in ``order``, current row included.

    Buckets of ``time_col`` must follow ``order``: a row in an earlier bucket sorts first.
    """
    keys = list(keys)
    b = df.withColumn(_BUCKET, time_bucket(time_col, bucket_seconds))
    per_bucket = b.groupBy(*keys, _BUCKET).agg(F.sum(delta).alias("_bucket_sum"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *keys, _BUCKET, F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_carry_sum")
    )
    within = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = b.withColumn("_within_sum", F.sum(delta).over(within))
    return (
        scanned.join(offsets, [*keys, _BUCKET], "left")
        .withColumn(out, (F.col("_within_sum") + F.col("_carry_sum")).cast("bigint"))
        .drop("_within_sum", "_carry_sum", _BUCKET)
    )
