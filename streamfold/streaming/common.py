"""Stream sources, run helpers and per-batch tables shared by the streaming jobs.

A job's output for micro-batch ``n`` is written under ``batch=n`` with overwrite, so a batch
that is retried after a failure replaces its own earlier attempt instead of adding to it.
Tables rebuilt after every batch are written as versions ``v=n`` and read back from the
latest version.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from streamfold.session import prepare
from streamfold.sources.records import RECORD_SCHEMA


# Every micro-batch rewrites state and starts dozens of Spark stages, so it should hold much to read.
BATCH_BYTES = 1 << 30


def record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message-log records stored as Parquet files, read as a stream in file order.

    ``path`` is a folder of record files, or one record file. A micro-batch takes files up to
    ``BATCH_BYTES`` together, however many they are, or the given number of files.
    """
    prepare(spark)
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A pattern that matches this path alone: the file source takes a single file no other way.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 **options: str) -> DataFrame:
    """Records read live from Kafka, from the earliest offset, in the record schema.

    Needs the Spark Kafka connector on the classpath. Extra options pass through, e.g.
    ``kafka.security.protocol`` for TLS listeners.
    """
    prepare(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def kafka_partition_stream(spark: SparkSession, bootstrap_servers: str, topic: str, partition: int,
                           offset: int, **options: str) -> DataFrame:
    """One partition read live from Kafka from an offset on; a restarted job goes on from its checkpoint."""
    prepare(spark)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("assign", json.dumps({topic: [partition]}))
        .option("startingOffsets", json.dumps({topic: {partition: offset}}))
        .options(**options)
    )
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process everything available now through ``handler`` (foreachBatch), then stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def schema_columns(schema: str) -> list[str]:
    """Column names of a DDL schema string such as ``"a int, b string"``."""
    return [part.strip().split()[0] for part in schema.split(",")]


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a retried batch overwrites its own earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batch outputs under ``root`` (empty with ``schema`` if none were written)."""
    names = schema_columns(schema)
    try:
        return spark.read.schema(schema).parquet(root).select(*names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version}"


def read_version(spark: SparkSession, root: str, version: int, schema: str | StructType) -> DataFrame:
    """Version ``version`` of a table rebuilt per batch; empty before the first batch (-1).

    A version that should exist and does not is an error, never an empty state.
    """
    if version < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(root, version))


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write version ``version``, the table as of the end of micro-batch ``version``."""
    df.write.mode("overwrite").parquet(version_path(root, version))


def latest_version(spark: SparkSession, root: str) -> int | None:
    """The highest version number written under ``root``, found by listing the folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            n = int(name[2:])
            best = n if best is None else max(best, n)
    return best
