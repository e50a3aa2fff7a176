"""Change data capture: decode change events, route them, and rebuild current tables.

A change record's value is ``{"schema": ..., "payload": {"before", "after", "source", "op",
"ts_ms"}}`` with ``op`` one of r (snapshot read), c, u, d. Updates carry no ``before``;
deletes carry only the key in ``before`` and a null ``after``. Times inside rows are epoch
milliseconds. A null value is a tombstone after a delete and carries no change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamfold.functions.json import single_value
from streamfold.sources.records import distinct_records, of_topics, utf8_text

PREFIX = "postgres-cdc"
USERS_TOPIC = f"{PREFIX}.public.users"
ORDERS_TOPIC = f"{PREFIX}.public.orders"
CAPTURED_TABLES = ("public.users", "public.orders")

# Row images of the captured tables: column name, Spark type, and whether the column holds
# epoch milliseconds to be restored as a UTC wall-clock timestamp.
USERS_COLUMNS = [("id", "int", False), ("name", "string", False), ("email", "string", False),
                 ("created_at", "bigint", True)]
ORDERS_COLUMNS = [("id", "int", False), ("user_id", "int", False), ("product_name", "string", False),
                  ("quantity", "int", False), ("order_date", "bigint", True)]

_ORDER = ["lsn", "timestamp", "offset"]


def _path(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def change_events(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parse change records into envelope columns; tombstones and unparsable values are dropped.

    Columns: topic, partition, offset, timestamp, key, op, lsn, ts_ms, src_schema, src_table,
    payload (variant), row_id.
    """
    recs = (distinct_records(records) if dedupe else records).where(F.col("value").isNotNull())
    text = utf8_text("value")
    with_payload = recs.select(
        "topic", "partition", "offset", "timestamp", "key",
        single_value(text, ".payload").alias("payload"),
    )
    p = F.col("payload")
    keep = _path(p, "$", "struct<op:string>").isNotNull()  # only objects become structs
    events = with_payload.select(
        F.inline(F.when(keep, F.array(F.struct(
            "topic", "partition", "offset", "timestamp", "key",
            _path(p, "$.op", "string").alias("op"),
            _path(p, "$.source.lsn", "bigint").alias("lsn"),
            _path(p, "$.ts_ms", "bigint").alias("ts_ms"),
            _path(p, "$.source.schema", "string").alias("src_schema"),
            _path(p, "$.source.table", "string").alias("src_table"),
            p.alias("payload"),
        ))))
    )
    row_id = F.coalesce(_path(F.col("payload"), "$.after.id", "int"),
                        _path(F.col("payload"), "$.before.id", "int"))
    return events.withColumn("row_id", row_id)


def _image(columns: Sequence[tuple[str, str, bool]], side: str = "after") -> list[Column]:
    out = []
    for name, kind, is_millis in columns:
        v = _path(F.col("payload"), f"$.{side}.{name}", kind)
        if is_millis:
            v = F.timestamp_millis(v).cast("timestamp_ntz")
        out.append(v.alias(name))
    return out


def decode_changes(events: DataFrame, topic: str, columns) -> DataFrame:
    """Typed changes of one captured table: coordinates, op, lsn, snapshot, event_ts, row."""
    ev = events.where(F.col("topic") == topic)
    fields = [c for c in _image(columns) if True]
    return ev.select(
        "partition",
        "offset",
        "timestamp",
        "op",
        "lsn",
        (F.col("op") == "r").alias("snapshot"),
        F.timestamp_millis("ts_ms").alias("event_ts"),
        F.col("row_id").alias("id"),
        *[f for f, (name, _, _) in zip(fields, columns) if name != "id"],
    )


def apply_changes(changes: DataFrame, columns) -> DataFrame:
    """Current rows from typed changes: per id the last event by (lsn, time, offset) decides.

    A delete removes the row; a replayed older event sorts before newer ones and so cannot
    revive or overwrite a row. Partial aggregation keeps hot ids cheap.
    """
    names = [name for name, _, _ in columns if name != "id"]
    last = changes.groupBy("id").agg(
        F.max_by(F.struct("op", *names), F.struct(*_ORDER)).alias("last")
    )
    return last.where(F.col("last.op") != "d").select(
        "id", *[F.col(f"last.{n}").alias(n) for n in names]
    )


def differences(source: DataFrame, copy: DataFrame, name: str, columns) -> DataFrame:
    """Rows that a table and its copy do not share: table_name, id, status and differing.

    ``status`` is missing (only in the source), surplus (only in the copy) or different; ``differing``
    then lists the unequal columns. Null equals null. Copies carry whole milliseconds, so the source's
    times are cut to them.
    """
    names = [column for column, _, _ in columns if column != "id"]
    cut = {column: F.date_trunc("millisecond", column).cast("timestamp_ntz") for column, _, is_millis in columns if is_millis}
    left = source.withColumns(cut).select(F.col("id").cast("long"), F.struct(*names).alias("_source"))
    right = copy.select(F.col("id").cast("long"), F.struct(*names).alias("_copy"))
    unequal = [F.when(~F.col(f"_source.{n}").eqNullSafe(F.col(f"_copy.{n}")), F.lit(n)) for n in names]
    status = F.when(F.col("_copy").isNull(), "missing").when(F.col("_source").isNull(), "surplus").otherwise("different")
    both = left.join(right, "id", "full").select(
        F.lit(name).alias("table_name"), "id", status.alias("status"), F.concat_ws(",", *unequal).alias("differing"))
    return both.where("status <> 'different' or differing <> ''").withColumn(
        "differing", F.when(F.col("status") == "different", F.col("differing")))


def deleted_keys(changes: DataFrame) -> DataFrame:
    """Ids whose last event is a delete, with that event's lsn (kept to stop late revivals)."""
    last = changes.groupBy("id").agg(F.max_by(F.struct("op", "lsn"), F.struct(*_ORDER)).alias("last"))
    return last.where(F.col("last.op") == "d").select("id", F.col("last.lsn").alias("lsn"))


def without_deleted_rows(records: DataFrame, topic: str) -> DataFrame:
    """The change log without any record of rows that are deleted at its end from one table.

    That covers a row's snapshot, changes, deletes, tombstones and replayed copies. A record belongs to
    the row id of its value, else of its key; records of the topic that name no row go too, as nobody
    can say whose data they hold. A row created again after its delete keeps all records. Other topics
    stay as they are, and rebuilding current tables gives the same rows as before.
    """
    log = distinct_records(records)
    others, own = log.where(~F.col("topic").eqNullSafe(topic)), log.where(F.col("topic") == topic)
    value, key = single_value(utf8_text("value")), single_value(utf8_text("key"))
    row = F.coalesce(_path(value, "$.payload.after.id", "int"), _path(value, "$.payload.before.id", "int"), _path(key, "$.payload.id", "int"))
    changes = change_events(of_topics(records, topic)).select(F.col("row_id").alias("id"), "op", *_ORDER)
    kept = own.withColumn("id", row).where("id is not null").join(deleted_keys(changes).select("id"), "id", "left_anti")
    return others.unionByName(kept.select(*log.columns))


def route(events: DataFrame, prefix: str = PREFIX, include: Sequence[str] = CAPTURED_TABLES) -> DataFrame:
    """Events of listed schema.table names, with their topic name prefix.schema.table."""
    full = F.concat_ws(".", F.col("src_schema"), F.col("src_table"))
    return events.where(full.isin(list(include))).select(
        F.col("topic").alias("source_topic"),
        "partition",
        "offset",
        F.concat_ws(".", F.lit(prefix), F.col("src_schema"), F.col("src_table")).alias("topic"),
    )


def snapshot_events(rows: DataFrame, topic: str, time_columns: Sequence[str]) -> DataFrame:
    """Every current row as a read event whose ``after`` image has times in epoch milliseconds."""
    cols = []
    for name in rows.columns:
        c = F.col(name)
        if name in time_columns:
            c = F.unix_millis(c.cast("timestamp"))
        cols.append(c.alias(name))
    after = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return rows.select(F.lit(topic).alias("topic"), F.col("id").cast("bigint").alias("id"),
                       F.lit("r").alias("op"), after.alias("after"))


def change_counts(events: DataFrame) -> DataFrame:
    """Events per (schema, table, op, UTC day of the change time), with distinct row ids."""
    return events.groupBy(
        F.col("src_schema").alias("schema"), F.col("src_table").alias("table"), "op",
        F.to_date(F.timestamp_millis("ts_ms")).alias("day"),
    ).agg(F.count("*").alias("n_events"), F.count_distinct("row_id").alias("n_ids"))


def history(changes: DataFrame, columns) -> DataFrame:
    """Versions of each row: every r, c or u starts one, which the next event of the id ends."""
    names = [name for name, _, _ in columns if name != "id"]
    once = changes.dropDuplicates(["id", "lsn"])
    w = Window.partitionBy("id").orderBy("lsn", "timestamp", "offset")
    nxt = once.withColumn("_next_ts", F.lead("event_ts").over(w)).withColumn(
        "_next_op", F.lead("op").over(w))
    versions = nxt.where(F.col("op") != "d")
    wv = Window.partitionBy("id").orderBy("lsn", "timestamp", "offset")
    return versions.select(
        "id",
        F.row_number().over(wv).cast("int").alias("version_no"),
        *names,
        F.col("event_ts").alias("valid_from"),
        F.col("_next_ts").alias("valid_to"),
        F.coalesce(F.col("_next_op") == "d", F.lit(False)).alias("ended_by_delete"),
    )


def captured_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Records of the given topics as text (a null value, a tombstone, stays null)."""
    recs = distinct_records(of_topics(records, *topics))
    return recs.select("topic", "partition", "offset", "timestamp",
                       utf8_text("key").alias("key"), utf8_text("value").alias("value"))
