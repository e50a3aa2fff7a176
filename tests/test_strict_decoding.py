"""Records with odd endings and times: each is either decoded or reported as malformed."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from streamfold.functions.json import single_value
from streamfold.operators import decode
from streamfold.plans import cdc, chat
from streamfold.session import utc_instant
from streamfold.streaming import logs as log_stream
from tests.records_builder import frame, record

GOOD = '{"id":"a","from":"b","to":"c","content":"d]","timestamp":1}'


def test_only_white_space_may_follow_the_value(spark):
    texts = [GOOD, GOOD + " \n", GOOD + "]", GOOD + "] x", GOOD + "}", GOOD + "] {}", GOOD + ",1", "[1]", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.select("i", single_value(F.col("t")).isNotNull().alias("ok")).orderBy("i").collect()
    assert [r.ok for r in found] == [True, True, False, False, False, False, False, True, False]


def test_a_value_is_parsed_once(spark):
    rows = spark.createDataFrame([(GOOD,)], "t string").select(single_value(F.col("t")))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1


def test_log_times(spark):
    times = {
        "2026-03-02T10:00:00.123456789012Z": dt.datetime(2026, 3, 2, 10, 0, 0, 123456),
        "2026-03-02T10:00:00+19:00": dt.datetime(2026, 3, 1, 15, 0, 0),
        "2026-03-02T10:00:00-03:30": dt.datetime(2026, 3, 2, 13, 30, 0),
        "2026-03-02T10:00:00Z\n": None,
        "2026-03-02T10:00:00+25:00": None,
        "2026-13-02T10:00:00Z": None,
    }
    rows = [record("service-log", f"key-{i}", {"id": i, "content": "c", "timestamp": t, "source": "s"}, i)
            for i, t in enumerate(times)]
    decoded = decode.log_messages(frame(spark, rows))
    got = {r.id: r.t for r in decoded.select("id", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()}
    assert got == {i: t.strftime("%Y-%m-%d %H:%M:%S.%f") for i, t in enumerate(times.values()) if t}


@pytest.fixture
def new_york():
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    yield
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_instants_do_not_depend_on_the_zone_of_the_machine(spark, new_york):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for value in (chat.DEFAULT_INSTANT, cdc.DEFAULT_INSTANT, "2026-03-16 00:00:00"):
        assert spark.range(1).select(F.unix_seconds(utc_instant(value))).first()[0] == 1773619200


def test_streams_read_a_table_stored_as_several_files(spark, sf001, tmp_path):
    source = os.path.join(sf001, "log_records.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(str(tmp_path / "log_records.parquet"))
    order = ["partition", "offset"]
    one, many = (log_stream.log_stream_ingest(spark, folder).orderBy(order).collect() for folder in (sf001, str(tmp_path)))
    assert many and many == one
