"""The access log as a catalogue table that jobs change hour by hour."""

import collections
import json

import pytest
from pyspark.sql import functions as F

from accessflow import session
from accessflow.operators import idfilters
from accessflow.plans import hourly_log, ingest, rollups, storage
from accessflow.schemas import ACCESS_LOG, BUCKET, RESPONSE_TIME_PERCENTILE, USER_AGENT_HOURLY


def lines(spark, rows):
    """Made-up log lines from (file line, hour, path)."""
    texts = [
        ("f", n, json.dumps({"type": "webaccess", "time": f"2026-03-01T{hour:02d}:00:00Z", "path": path, "latency": n}))
        for n, hour, path in rows
    ]
    return spark.createDataFrame(texts, "file_name string, line_no long, value string")


@pytest.fixture()
def log(spark, scratch):
    session.configure(spark)
    ingest.load_lines(spark, lines(spark, [(1, 1, "/a"), (2, 1, "/b"), (3, 2, "/c"), (4, 3, "/d")]), f"{scratch}/first", f"{scratch}/rejects")
    name = f"log_{abs(hash(scratch))}"
    hourly_log.create(spark, name, f"{scratch}/first")
    yield name
    spark.sql(f"DROP TABLE {name}")


def held(spark, name):
    return sorted((r["hour"], r["path"]) for r in spark.table(name).collect())


def files(spark, name):
    rows = spark.table(name).select("hour", F.input_file_name().alias("file")).distinct().collect()
    found = collections.defaultdict(set)
    for r in rows:
        found[r["hour"]].add(r["file"])
    return found


def test_merge_moves_only_the_hours_it_changes(spark, log, scratch):
    before = files(spark, log)
    for _ in range(2):
        hourly_log.merge_lines(spark, log, lines(spark, [(2, 1, "/new"), (5, 4, "/e")]), f"{scratch}/run")
        assert held(spark, log) == [(1, "/a"), (1, "/new"), (2, "/c"), (3, "/d"), (4, "/e")]
    after = files(spark, log)
    assert (after[2], after[3]) == (before[2], before[3]) and after[1] != before[1]
    assert hourly_log.hours_of(spark, log) == {(2026, 3, 1, h) for h in (1, 2, 3, 4)}


def test_reload_replaces_chosen_hours_whole(spark, log, scratch):
    chosen = [(2026, 3, 1, 1), (2026, 3, 1, 2)]
    hourly_log.reload_hours(spark, log, lines(spark, [(9, 1, "/only"), (10, 3, "/not chosen")]), chosen, f"{scratch}/run")
    assert held(spark, log) == [(1, "/only"), (3, "/d")]


def test_reloaded_copies_go_and_other_hours_stay(spark, log, scratch):
    before = files(spark, log)
    copy = spark.table(log).where("hour = 2").withColumn("trace_id", F.lit("null_1"))
    storage.write_new(copy.select(*ACCESS_LOG.fieldNames()).unionByName(spark.table(log).where("hour = 2")), f"{scratch}/twice", BUCKET)
    hourly_log.replace_hours(spark, log, f"{scratch}/twice")
    assert held(spark, log).count((2, "/c")) == 2
    hourly_log.remove_reloaded(spark, log, f"{scratch}/run")
    assert held(spark, log) == [(1, "/a"), (1, "/b"), (2, "/c"), (3, "/d")]
    assert files(spark, log)[1] == before[1]


def test_hour_filter_reaches_the_scan(spark, log):
    plan = spark.table(log).where(hourly_log.in_hours([(2026, 3, 1, 2), (2026, 3, 1, 3)]))
    assert len(plan.inputFiles()) < len(spark.table(log).inputFiles())
    assert plan.count() == 2
    assert spark.table(log).where(hourly_log.in_hours([])).count() == 0


def test_filters_know_their_ids_and_few_others(spark):
    """Made-up ids: one hour of 20,000 and one of 10."""
    day = {"year": F.lit(2026), "month": F.lit(3), "day": F.lit(1), "hour": (F.col("id") >= 20_000).cast("int")}
    log = spark.range(20_010).withColumns(day | {"trace_id": F.concat(F.lit("t"), F.col("id"), F.lit("_7"))})
    filters = idfilters.build(log).persist()
    held = lambda ids: sorted(r["hour"] for r in idfilters.may_hold(filters, ids).collect())
    one = lambda n: spark.createDataFrame([(f"t{n}",)], "id string")
    assert all(0 in held(one(n)) for n in (0, 9_999, 19_999)) and held(one(20_005)) == [1]
    assert held(spark.range(1_000).select(F.concat(F.lit("foreign"), "id").alias("id"))) == []
    filters.unpersist()


def test_filters_are_built_from_one_row_an_id(spark):
    """More rows, or sorting them, would take memory that grows with the log."""
    log = spark.range(10).selectExpr("2026 year", "3 month", "1 day", "0 hour", "concat('t', id, '_7') trace_id")
    plan = idfilters.build(log)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Generate" not in plan and "SortAggregate" not in plan


def test_ids_are_found_in_rewritten_and_new_hours(spark, log, scratch):
    traced = lambda n, hour, trace: ("g", n, json.dumps(
        {"type": "webaccess", "time": f"2026-03-01T{hour:02d}:00:00Z", "path": f"/{n}", "trace_id": trace}))
    rows = lambda *r: spark.createDataFrame([traced(*x) for x in r], "file_name string, line_no long, value string")
    hourly_log.add_id_filters(spark, log, f"{scratch}/filters")
    hourly_log.merge_lines(spark, log, rows((1, 1, "x_1"), (2, 7, "x_1"), (3, 7, "X_1"), (4, 8, "y")), f"{scratch}/run")
    ids = spark.createDataFrame([("x_1",), ("x_1",), ("unknown",), (None,)], "id string")
    assert hourly_log.hours_with_ids(spark, log, ids.where("id is not null")) == {(2026, 3, 1, 1), (2026, 3, 1, 7)}
    assert sorted(r["path"] for r in hourly_log.with_ids(spark, log, ids).collect()) == ["/1", "/2"]
    spark.sql(f"DROP TABLE {log}_id_filters")


def test_old_hours_leave_once_and_their_rollups_stay(spark, log, scratch):
    stored = f"{scratch}/percentiles", f"{scratch}/browsers"
    expire = lambda: rollups.expire(spark, log, (2026, 3, 2), *stored, session.new_run_dir(spark, "expiry")).collect()
    hourly_log.merge_lines(spark, log, spark.createDataFrame(
        [("h", 1, json.dumps({"type": "webaccess", "time": "2026-03-02T00:00:00Z", "method": "GET"})),
         ("h", 2, json.dumps({"type": "webaccess", "time": "unreadable", "method": "GET"})),
         ("h", 3, json.dumps({"type": "webaccess", "time": "2026-03-01T05:00:00Z", "method": "GET", "latency": 8}))],
        "file_name string, line_no long, value string"), f"{scratch}/run")
    assert sorted((r["hour"], r["requests"]) for r in expire()) == [(1, 2), (2, 1), (3, 1), (5, 1)]
    assert hourly_log.hours_of(spark, log) == {(0, 0, 0, 0), (2026, 3, 2, 0)}
    kept = lambda: (
        [(r["hour"], r["perc50"]) for r in storage.read(spark, stored[0], RESPONSE_TIME_PERCENTILE).collect()],
        sorted((r["hour"], r["userAgentRanks"]["All"]) for r in storage.read(spark, stored[1], USER_AGENT_HOURLY).collect()))
    assert kept() == ([(5, 8)], [(1, 2), (2, 1), (3, 1), (5, 1)])
    assert expire() == [] and kept() == ([(5, 8)], [(1, 2), (2, 1), (3, 1), (5, 1)])
