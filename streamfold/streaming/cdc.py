"""Captured tables kept current from their change streams, with idempotent upserts.

Per table and row id, the last change by (lsn, record time, offset) is kept in a state table
that each micro-batch carries on. Each micro-batch's changed ids are upserted into the
current table (or deleted from it) and recorded with their lsn in a deleted-keys table, so a
replayed older event can neither revive nor overwrite a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.operators import cdc
from streamfold.session import prepare, scratch_dir
from streamfold.streaming.common import (
    latest_version,
    read_version,
    record_stream,
    run_until_caught_up,
    write_version,
)
from streamfold.streaming.progress import LastChanges, VersionedTable


def _schema(columns) -> str:
    kinds = {True: "timestamp_ntz"}
    return ", ".join(f"{n} {kinds.get(m, k)}" for n, k, m in columns)


class UpsertTable:
    """Apply one batch of last-change-per-id rows to a current table and a deleted-keys table."""

    def __init__(self, root: str, columns):
        self.table = f"{root}/current"
        self.deleted = f"{root}/deleted"
        self.columns = columns
        self.schema = _schema(columns)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        prepare(spark)
        names = [n for n, _, _ in self.columns if n != "id"]
        changed = changed.persist()
        prev = read_version(spark, self.table, batch_id - 1, self.schema)
        prev_del = read_version(spark, self.deleted, batch_id - 1, "id int, lsn bigint")
        ids = changed.select("id")
        live = changed.where(F.col("last.op") != "d").select("id", *[F.col(f"last.{n}").alias(n) for n in names])
        gone = changed.where(F.col("last.op") == "d").select("id", F.col("last.lsn").alias("lsn"))
        write_version(prev.join(ids, "id", "left_anti").unionByName(live), self.table, batch_id)
        write_version(prev_del.join(ids, "id", "left_anti").unionByName(gone), self.deleted, batch_id)
        changed.unpersist()


def _last_changes(root: str, topic: str, columns, publish) -> LastChanges:
    names = [n for n, _, _ in columns if n != "id"]

    def changes(records: DataFrame) -> DataFrame:
        decoded = cdc.decode_changes(cdc.change_events(records, dedupe=False), topic, columns)
        return decoded.select("id", F.struct("op", "lsn", *names).alias("last"), F.struct("lsn", "timestamp", "offset").alias("at"))

    return LastChanges(root, ["id"], changes, publish)


def run_apply(spark: SparkSession, source: str, root: str, restarts: int = 1,
              max_files_per_trigger: int | None = None) -> dict[str, UpsertTable]:
    """Keep users and orders current from ``source``; each table has its own checkpoint."""
    targets = {
        cdc.USERS_TOPIC: (UpsertTable(f"{root}/users", cdc.USERS_COLUMNS), cdc.USERS_COLUMNS),
        cdc.ORDERS_TOPIC: (UpsertTable(f"{root}/orders", cdc.ORDERS_COLUMNS), cdc.ORDERS_COLUMNS),
    }
    folds = {t: _last_changes(f"{h.table}-changes", t, columns, h) for t, (h, columns) in targets.items()}
    for _ in range(1 + restarts):
        for topic, (handler, _) in targets.items():
            stream = record_stream(spark, source, max_files_per_trigger).where(F.col("topic") == topic)
            run_until_caught_up(stream, folds[topic], f"{handler.table}-checkpoint")
    return {t: h for t, (h, _) in targets.items()}


def current(spark: SparkSession, handler: UpsertTable) -> DataFrame:
    v = latest_version(spark, handler.table)
    return read_version(spark, handler.table, v if v is not None else -1, handler.schema)


def cdc_stream_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and orders kept current from their change streams; returns the orders table."""
    handlers = run_apply(spark, f"{tables_dir.rstrip('/')}/cdc_records.parquet",
                         scratch_dir(spark, "cdc-stream-apply"))
    return current(spark, handlers[cdc.ORDERS_TOPIC])


class ProductTotals:
    """Order count and quantity per product, kept current by what each change takes back and adds."""

    def __init__(self, root: str):
        self.orders = VersionedTable(f"{root}/orders", "id int, product_name string, quantity int")
        self.totals = VersionedTable(f"{root}/totals", "product_name string, n_orders bigint, total_quantity bigint")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        spark = prepare(changed.sparkSession)
        changed = changed.persist()
        before = self.orders.read(spark, batch_id - 1)
        now = changed.where(F.col("last.op") != "d").select("id", "last.product_name", "last.quantity")
        share = lambda rows, sign: rows.select(
            "product_name", F.lit(sign).cast("bigint").alias("n_orders"), (sign * F.coalesce("quantity", F.lit(0))).cast("bigint").alias("total_quantity"))
        taken_back = share(before.join(changed.select("id"), "id", "left_semi"), -1)
        sums = self.totals.read(spark, batch_id - 1).unionByName(taken_back).unionByName(share(now, 1)).groupBy("product_name").agg(
            F.sum("n_orders").alias("n_orders"), F.sum("total_quantity").alias("total_quantity"))
        self.totals.write(sums.where("n_orders > 0"), batch_id)
        self.orders.write(before.join(changed.select("id"), "id", "left_anti").unionByName(now), batch_id)
        changed.unpersist()


def run_product_totals(spark: SparkSession, source: str, root: str, restarts: int = 1, max_files_per_trigger: int | None = None) -> ProductTotals:
    totals = ProductTotals(root)
    fold = _last_changes(f"{root}/changes", cdc.ORDERS_TOPIC, cdc.ORDERS_COLUMNS, totals)
    for _ in range(1 + restarts):
        stream = record_stream(spark, source, max_files_per_trigger).where(F.col("topic") == cdc.ORDERS_TOPIC)
        run_until_caught_up(stream, fold, f"{root}/checkpoint")
    return totals


def current_totals(spark: SparkSession, totals: ProductTotals) -> DataFrame:
    """The totals after the last micro-batch."""
    version = latest_version(spark, totals.totals.root)
    return totals.totals.read(spark, -1 if version is None else version)


def product_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per product kept from the order change stream, with a stop and a restart between."""
    source = f"{tables_dir.rstrip('/')}/cdc_records.parquet"
    return current_totals(spark, run_product_totals(spark, source, scratch_dir(spark, "product-totals")))
