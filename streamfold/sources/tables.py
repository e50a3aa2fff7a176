"""Read the stored tables a job works on.

Every table is one Parquet dataset named ``<name>.parquet`` inside a folder given by the
caller. Nothing here names a particular folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamfold.session import prepare


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one stored table; the session is prepared first."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
