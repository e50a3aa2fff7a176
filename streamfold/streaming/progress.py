"""What a stream job has read, what it has stored, and which of its output counts.

Sources deliver each topic partition in offset order, but may deliver a record again. A job keeps
the highest offset and time seen of every partition: what lies at or below that offset was read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamfold.session import prepare
from streamfold.streaming.common import read_version, version_path, write_version

POSITIONS_SCHEMA = "topic string, partition int, last_offset bigint, seen_until timestamp"


def new_records(batch: DataFrame, positions: DataFrame) -> DataFrame:
    """Records of a micro-batch that no earlier one held. Positions are one row per partition."""
    seen = positions.select("topic", "partition", "last_offset")
    joined = batch.join(F.broadcast(seen), ["topic", "partition"], "left")
    return joined.where(F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))).select(*batch.columns)


def advanced(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Positions after reading more records."""
    read = records.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"), F.max("timestamp").alias("seen_until"))
    return positions.unionByName(read).groupBy("topic", "partition").agg(
        F.max("last_offset").alias("last_offset"), F.max("seen_until").alias("seen_until"))


class VersionedTable:
    """A table rewritten after every micro-batch; the version before the last stays for retries.

    Older versions are removed if this object wrote them.
    """

    def __init__(self, root: str, schema: str | StructType):
        self.root, self.schema = root, schema
        self.written: list[int] = []

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        return read_version(spark, self.root, version, self.schema)

    def write(self, rows: DataFrame, version: int) -> None:
        write_version(rows, self.root, version)
        if version not in self.written:
            self.written.append(version)
        while len(self.written) > 2:
            folder = _path(rows.sparkSession, version_path(self.root, self.written.pop(0)))
            _files(rows.sparkSession, folder).delete(folder, True)


class LastChanges:
    """Keeps the last change of every key and hands on the keys that a micro-batch touched.

    ``changes`` turns records into rows of the keys, a struct ``last`` and what orders them, ``at``.
    ``publish`` gets the keys of those rows with their last change so far, and the micro-batch's number.
    The state is one versioned table, so a retried micro-batch begins with what the one before it left.
    """

    def __init__(self, root: str, keys: list[str], changes: Callable[[DataFrame], DataFrame],
                 publish: Callable[[DataFrame, int], None]):
        self.keys, self.changes, self.publish, self.root = keys, changes, publish, root
        self.state: VersionedTable | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = prepare(batch.sparkSession)
        found = self.changes(batch).withColumn("touched", F.lit(True))
        if self.state is None:
            self.state = VersionedTable(self.root, found.schema)
        before = self.state.read(spark, batch_id - 1).withColumn("touched", F.lit(False))
        now = before.unionByName(found).groupBy(*self.keys).agg(
            F.max_by("last", "at").alias("last"), F.max("at").alias("at"), F.bool_or("touched").alias("touched"))
        self.state.write(now, batch_id)
        self.publish(self.state.read(spark, batch_id).where("touched").select(*self.keys, "last"), batch_id)


class CommittedTable:
    """An append-only table whose parts count once they are committed.

    The rows of each append go to a new folder. A commit file then names that folder, together with
    facts such as a load mark, and appears at once and whole. Readers see committed parts only, so a
    job that dies between the two steps leaves nothing behind that counts, and nothing is overwritten.
    """

    def __init__(self, root: str):
        self.root = root

    def commits(self, spark: SparkSession) -> list[dict]:
        """All commits in order; one small row for each append."""
        folder = _path(spark, f"{self.root}/commits")
        if not _files(spark, folder).exists(folder):
            return []
        lines = spark.read.text(f"{self.root}/commits").collect()
        return sorted((json.loads(line.value) for line in lines), key=lambda commit: commit["number"])

    def append(self, rows: DataFrame, number: int, facts=None, partition_by: tuple[str, ...] = ()) -> dict:
        """Write rows and commit them under a number; a number that is committed already stays as it is.

        ``facts``, a function of the rows as stored, gives what else the commit records. A second
        writer of the same number fails.
        """
        spark = rows.sparkSession
        for commit in self.commits(spark):
            if commit["number"] == number:
                return commit
        part = f"{self.root}/parts/{number:09d}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(part)
        commit = {"number": number, "part": part.rsplit("/", 1)[1]}
        if facts:
            commit |= facts(spark.read.schema(rows.schema).parquet(part))
        self._publish(spark, commit)
        return commit

    def _publish(self, spark: SparkSession, commit: dict) -> None:
        jvm = spark.sparkContext._jvm
        target = _path(spark, f"{self.root}/commits/{commit['number']:09d}.json")
        draft = _path(spark, f"{self.root}/commits/_{uuid.uuid4().hex}")
        files = _files(spark, draft)
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(commit).encode()))
        out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), files.getConf())
        no_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context.rename(files.makeQualified(draft), files.makeQualified(target), no_overwrite)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """The rows of all committed parts."""
        parts = [f"{self.root}/parts/{commit['part']}" for commit in self.commits(spark)]
        if not parts:
            return spark.createDataFrame([], schema)
        found = None
        for part in parts:
            rows = spark.read.schema(schema).parquet(part)
            found = rows if found is None else found.unionByName(rows)
        return found


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _files(spark: SparkSession, path):
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
