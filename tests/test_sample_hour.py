"""A quiet hour of seven requests, with results worked out by hand.

The lines are made up for this test; addresses and ids are invented."""

import json

from accessflow.operators import agents, ingest, latency
from accessflow.schemas import PERCENTILE_COLUMNS

FIREFOX = "Mozilla/5.0 (Windows NT 10.0; rv:128.0) Gecko/20100101 Firefox/128.0"
CHROME = "Mozilla/5.0 (Linux) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/126.0 Safari/537.36"

# (method, latency, agent) of each request
REQUESTS = [
    ("GET", 40, CHROME), ("PUT", 210, FIREFOX), ("GET", 12, CHROME), ("DELETE", 75, CHROME),
    ("GET", 330, FIREFOX), ("GET", 18, CHROME), ("PUT", 95, FIREFOX),
]


def hour_rows(spark):
    lines = []
    for i, (method, millis, agent) in enumerate(REQUESTS):
        record = {
            "type": "webaccess", "time": f"2026-05-08T19:{10 + i}:30Z", "method": method, "latency": millis,
            "status": 200, "trace_id": f"made-up-{i}", "user_agent": agent,
        }
        lines.append(("quiet.log", i + 1, json.dumps(record)))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    return ingest.accepted(ingest.decode(df))


def test_hour_and_defaults(spark):
    rows = hour_rows(spark).collect()
    assert {(r["year"], r["month"], r["day"], r["hour"]) for r in rows} == {(2026, 5, 8, 19)}
    assert len({r["trace_id"] for r in rows}) == 7
    assert all(r["user_id"] == 0 and r["response_code"] == 0 for r in rows)


def test_percentiles_and_families(spark):
    rows = hour_rows(spark)
    pooled = latency.hourly_percentiles(rows).collect()[0]
    # Sorted: 12 18 40 75 95 210 330; the position is floor(p * 6 / 100).
    assert [pooled[c] for c in PERCENTILE_COLUMNS] == [330, 210, 210, 210, 210, 95, 75, 18, 12, 12]
    families = {r["family"]: r["requests"] for r in agents.hourly_family_counts(rows).collect()}
    assert families["All"] == 7 and families["Chrome"] == 4
