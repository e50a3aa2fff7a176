"""Approximate reports checked against exact counts within their stated tolerances."""

from __future__ import annotations

import duckdb

from streamfold.plans import chat
from streamfold.plans.sql import ALL


def _exact_messages(tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW chat_records AS SELECT * FROM read_parquet('{tables}/chat_records.parquet')")
    con.execute(f"CREATE TABLE msgs AS {ALL['decode_chat_messages']}")
    return con


def test_approximate_reports_stay_within_tolerance(spark, sf001):
    con = _exact_messages(sf001)
    n = con.sql("SELECT count(*) FROM msgs").fetchall()[0][0]
    exact = dict(con.sql("SELECT sender, count(*) FROM msgs GROUP BY sender").fetchall())
    top = {r.sender: r.n_messages for r in chat.approx_top_senders(spark, sf001).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(top)
    assert all(exact[s] >= 0.005 * n and abs(c - exact[s]) <= 0.02 * exact[s] for s, c in top.items())

    days = {r[0]: (r[1], r[2]) for r in con.sql(
        "SELECT CAST(arrival AS DATE), count(DISTINCT sender), count(DISTINCT recipient) FROM msgs GROUP BY 1").fetchall()}
    got = {r.day: (r.senders, r.recipients) for r in chat.approx_daily_active_senders(spark, sf001).collect()}
    assert set(got) == set(days)
    for d, (s, r) in days.items():
        assert abs(got[d][0] - s) <= 0.05 * s and abs(got[d][1] - r) <= 0.05 * r

    sizes = {}
    for day, size in con.sql("SELECT CAST(arrival AS DATE), strlen(content) FROM msgs").fetchall():
        sizes.setdefault(day, []).append(size)
    for r in chat.approx_content_length_quantiles(spark, sf001).collect():
        vals = sizes[r.day]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x <= v for x in vals) >= (q - 0.01) * len(vals)
            assert sum(x < v for x in vals) <= (q + 0.01) * len(vals)
