"""Jobs over captured change events (``cdc_records``) and the shop tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators import cdc
from streamfold.session import scratch_dir, utc_instant
from streamfold.sources.records import COORDS
from streamfold.sources.tables import table
from streamfold.streaming.common import latest_version
from streamfold.streaming.progress import CommittedTable, VersionedTable

CDC_TABLE = "cdc_records"
DEFAULT_INSTANT = dt.datetime(2026, 3, 16, 0, 0, 0)
DEFAULT_LOAD_CUTOFF = dt.datetime(2026, 3, 23, 0, 0, 0)

USERS_OUT = ["partition", "offset", "op", "lsn", "snapshot", "event_ts", "id", "name", "email", "created_at"]
ORDERS_OUT = ["partition", "offset", "op", "lsn", "snapshot", "event_ts", "id", "user_id",
              "product_name", "quantity", "order_date"]


def _events(spark, tables_dir):
    return cdc.change_events(table(spark, tables_dir, CDC_TABLE))


def _users_changes(spark, tables_dir, events=None):
    ev = events if events is not None else _events(spark, tables_dir)
    return cdc.decode_changes(ev, cdc.USERS_TOPIC, cdc.USERS_COLUMNS)


def _orders_changes(spark, tables_dir, events=None):
    ev = events if events is not None else _events(spark, tables_dir)
    return cdc.decode_changes(ev, cdc.ORDERS_TOPIC, cdc.ORDERS_COLUMNS)


def cdc_decode_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed users changes with restored times."""
    return _users_changes(spark, tables_dir).select(*USERS_OUT)


def cdc_decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders changes with restored times."""
    return _orders_changes(spark, tables_dir).select(*ORDERS_OUT)


def cdc_apply_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current copy of the captured users table."""
    return cdc.apply_changes(_users_changes(spark, tables_dir), cdc.USERS_COLUMNS)


def cdc_apply_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current copy of the captured orders table."""
    return cdc.apply_changes(_orders_changes(spark, tables_dir), cdc.ORDERS_COLUMNS)


def orders_as_of(spark: SparkSession, tables_dir: str, instant=None) -> DataFrame:
    """The captured orders table as it stood at an instant (change time at or before it)."""
    at = utc_instant(instant or DEFAULT_INSTANT)
    changes = _orders_changes(spark, tables_dir).where(F.col("event_ts") <= at)
    return cdc.apply_changes(changes, cdc.ORDERS_COLUMNS)


def orders_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with their current user's name and email."""
    events = _events(spark, tables_dir)
    orders = cdc.apply_changes(_orders_changes(spark, tables_dir, events), cdc.ORDERS_COLUMNS)
    users = cdc.apply_changes(_users_changes(spark, tables_dir, events), cdc.USERS_COLUMNS)
    u = users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                     F.col("email").alias("user_email"))
    return orders.join(u, "user_id", "left").select(
        F.col("id").alias("order_id"), "user_id", "product_name", "quantity", "order_date",
        "user_name", "user_email")


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every captured user with its validity interval."""
    return cdc.history(_users_changes(spark, tables_dir), cdc.USERS_COLUMNS)


def cdc_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change events of the captured tables with their routed topic names."""
    return cdc.route(_events(spark, tables_dir))


def cdc_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily change events per table and operation."""
    return cdc.change_counts(_events(spark, tables_dir))


def multi_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both captured change topics, tagged with their topic."""
    return cdc.captured_records(table(spark, tables_dir, CDC_TABLE), [cdc.USERS_TOPIC, cdc.ORDERS_TOPIC])


def render_change_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each captured change record as a display line."""
    recs = cdc.captured_records(table(spark, tables_dir, CDC_TABLE), [cdc.USERS_TOPIC, cdc.ORDERS_TOPIC])
    line = F.format_string("topic=%s partition=%d offset=%d key=%s value=%s", F.col("topic"),
                           F.col("partition"), F.col("offset"), F.coalesce("key", F.lit("")),
                           F.coalesce("value", F.lit("")))
    return recs.select("topic", "partition", "offset", line.alias("line"))


def cdc_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current shop row as a read change event."""
    users = cdc.snapshot_events(table(spark, tables_dir, "shop_users"), cdc.USERS_TOPIC, ["created_at"])
    orders = cdc.snapshot_events(table(spark, tables_dir, "shop_orders"), cdc.ORDERS_TOPIC, ["order_date"])
    return users.unionByName(orders)


def load_mark(orders: DataFrame, cutoff) -> int:
    """The last id already loaded: the largest id ordered before ``cutoff`` (0 if none)."""
    before = orders.where(F.col("order_date") < utc_instant(cutoff).cast("timestamp_ntz"))
    return before.agg(F.coalesce(F.max("id"), F.lit(0).cast("bigint"))).first()[0]


def shop_orders_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop user: order count, total quantity, first and last order date."""
    users = table(spark, tables_dir, "shop_users").select(F.col("id").alias("user_id"))
    orders = table(spark, tables_dir, "shop_orders").where(F.col("user_id").isNotNull())
    agg = orders.groupBy("user_id").agg(
        F.count("*").alias("n_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return users.join(agg, "user_id", "left").select(
        "user_id",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        "first_order",
        "last_order",
    )


def load_increment(spark: SparkSession, orders: DataFrame, target: CommittedTable, initial_mark: int = 0) -> int:
    """Append the orders past the last load's mark to ``target`` and return the new mark.

    Rows and mark become visible in one commit, and the mark is the largest id that was stored, so
    neither a crash nor rows that arrive meanwhile make a row load twice or not at all. A run with
    nothing new changes nothing; of two runs at once, one fails.
    """
    loads = target.commits(spark)
    mark = loads[-1]["mark"] if loads else initial_mark
    rows = orders.where(F.col("id") > F.lit(mark))
    if rows.isEmpty():
        return mark
    return target.append(rows, len(loads), lambda stored: {"mark": stored.agg(F.max("id")).first()[0]})["mark"]


def incremental_load(spark: SparkSession, tables_dir: str, mark: int | None = None) -> DataFrame:
    """Shop orders past the mark, appended to a target table together with the new mark."""
    orders = table(spark, tables_dir, "shop_orders")
    if mark is None:
        mark = load_mark(orders, DEFAULT_LOAD_CUTOFF)
    target = CommittedTable(scratch_dir(spark, "loaded-orders"))
    load_increment(spark, orders, target, mark)
    return target.read(spark, orders.schema)


def reconcile_captured_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the shop's tables and of their captured copies that are not the same on both sides."""
    events = _events(spark, tables_dir)
    users = cdc.apply_changes(_users_changes(spark, tables_dir, events), cdc.USERS_COLUMNS)
    orders = cdc.apply_changes(_orders_changes(spark, tables_dir, events), cdc.ORDERS_COLUMNS)
    return cdc.differences(table(spark, tables_dir, "shop_users"), users, "users", cdc.USERS_COLUMNS).unionByName(
        cdc.differences(table(spark, tables_dir, "shop_orders"), orders, "orders", cdc.ORDERS_COLUMNS))


def erase_deleted_users(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """The change log without the records of deleted users, for requests to erase personal data.

    The rewritten log becomes the next version of the ``archive`` folder, which readers see once it is whole.
    """
    records = table(spark, tables_dir, CDC_TABLE).select(*COORDS, "timestamp", "key", "value")
    root = archive or scratch_dir(spark, "change-log")
    before = latest_version(spark, root)
    version = 0 if before is None else before + 1
    log = VersionedTable(root, ", ".join(map(" ".join, records.dtypes)))
    log.write(cdc.without_deleted_rows(records, cdc.USERS_TOPIC), version)
    return log.read(spark, version)
