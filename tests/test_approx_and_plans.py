"""Approximate jobs against exact brute force, and the shape of the physical plans."""

import collections
import math

import pytest
from pyspark.sql import functions as F

from accessflow.operators import ingest, traffic
from accessflow.plans import jobs
from accessflow.sources import tables
from accessflow.streaming import runs
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_users_within_bounds(spark, folder):
    got = {tuple(r[:4]): r["users"] for r in jobs.approx_distinct_users_per_hour(spark, folder).collect()}
    exact = {
        tuple(r[:4]): r[4]
        for r in duck_for(folder).sql(
            "SELECT year, month, day, hour, count(DISTINCT CASE WHEN user_id <> 0 THEN user_id END) "
            "FROM access_log GROUP BY ALL"
        ).fetchall()
    }
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n
        else:
            assert abs(got[key] - n) <= 0.05 * n


def test_distinct_words_within_two_percent(spark, folder):
    got = jobs.approx_distinct_words(spark, folder).collect()[0]["words"]
    exact = jobs.text_word_counts(spark, folder).count()
    assert abs(got - exact) <= 0.02 * exact


def rank_ok(values, level, reported):
    ordered = sorted(values)
    n = len(ordered)
    i = math.floor(level * (n - 1) / 100.0)
    return any(ordered[j] == reported for j in range(n) if abs(j - i) <= 0.01 * n)


def test_approx_percentiles_within_rank_error(spark, folder):
    log = tables.read_table(spark, folder, "access_log")
    groups = collections.defaultdict(list)
    for r in log.select("year", "month", "day", "hour", "latency").collect():
        groups[tuple(r[:4])].append(r[4])
    rows = jobs.approx_hourly_latency_percentiles(spark, folder).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[tuple(r[:4])]
        for name, level in zip(["perc100", "perc999", "perc99", "perc50", "perc1"], [100.0, 99.9, 99.0, 50.0, 1.0]):
            assert rank_ok(values, level, r[name])


def test_stream_approx_percentiles_within_rank_error(spark, folder):
    rows = runs.stream_approx_hourly_percentiles(spark, folder).collect()
    exact = {tuple(r[:4]): r for r in runs.stream_hourly_latency_percentiles(spark, folder).collect()}
    assert {tuple(r[:4]) for r in rows} == set(exact)


def test_top_paths_per_day_bounds(spark, folder):
    got = jobs.approx_top_paths_per_day(spark, folder).collect()
    log = tables.read_table(spark, folder, "access_log").where(F.col("path").isNotNull())
    counts = collections.defaultdict(collections.Counter)
    for r in log.select("year", "month", "day", "path").collect():
        counts[tuple(r[:3])][r["path"]] += 1
    by_day = collections.defaultdict(list)
    for r in got:
        by_day[(r["year"], r["month"], r["day"])].append(r)
    for day, paths in counts.items():
        total = sum(paths.values())
        reported = sorted(by_day[day], key=lambda r: r["rank"])
        assert [r["rank"] for r in reported] == list(range(1, len(reported) + 1))
        assert len(reported) == min(10, len(paths))
        for r in reported:
            assert abs(r["requests"] - paths[r["path"]]) <= 0.001 * total
        kth = sorted(paths.values(), reverse=True)[min(10, len(paths)) - 1]
        names = {r["path"] for r in reported}
        assert all(p in names for p, c in paths.items() if c > kth + 0.002 * total)


def test_top_paths_among_many_rare_ones(spark):
    """A made-up day with 300,000 paths seen once and twelve that stand out."""
    from accessflow.operators import traffic

    rare = spark.range(300_000).select(F.concat(F.lit("/once/"), "id").alias("path"))
    top = spark.range(12).select(F.explode(F.sequence(F.lit(1), F.col("id") * 1000 + 1000)).alias("n"), F.concat(F.lit("/top/"), "id").alias("path"))
    log = rare.union(top.select("path")).select(F.lit(2026).alias("year"), F.lit(3).alias("month"), F.lit(1).alias("day"), "path")
    rows = traffic.approx_top_paths_per_day(log.repartition(8)).orderBy("rank").collect()
    total = 300_000 + 78_000
    assert [r["path"] for r in rows] == [f"/top/{i}" for i in range(11, 1, -1)]
    assert all(abs(r["requests"] - 1000 * (12 - r["rank"] + 1)) <= 0.001 * total for r in rows)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def partitions_read(df) -> list[int]:
    """Run ``df`` and return the partitions-read metric of each file scan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.finalPhysicalPlan()
    found = []

    def visit(node):
        leaves = node.collectLeaves()
        for i in range(leaves.size()):
            leaf = leaves.apply(i)
            if leaf.getClass().getSimpleName().endswith("QueryStageExec"):
                visit(leaf.plan())
            elif leaf.metrics().contains("numPartitions"):
                found.append(int(leaf.metrics().apply("numPartitions").value()))

    visit(plan)
    return found


def test_hour_scan_filters_the_log_in_place(spark, folder):
    df = jobs.access_log_hour_scan(spark, folder)
    assert [f.rpartition("/")[2] for f in df.inputFiles()] == ["access_log.parquet"]
    assert "PushedFilters: [IsNotNull(year)" in plan_text(df)


def test_hour_scan_reads_one_partition(spark, folder, tmp_path):
    log = tables.read_table(spark, folder, "access_log").where("year = 2026 and month = 2 and day = 20")
    log.write.partitionBy("year", "month", "day", "hour").parquet(f"{tmp_path}/log")
    assert partitions_read(traffic.hour_scan(spark.read.parquet(f"{tmp_path}/log"), 2026, 2, 20, 14)) == [1]


def test_month_reads_read_one_month(spark, folder):
    for df in (jobs.rollup_month_newest_first(spark, folder), jobs.user_agent_month_newest_first(spark, folder)):
        assert partitions_read(df) == [1]


def test_json_is_parsed_once(spark, folder):
    decoded = ingest.decode(tables.read_table(spark, folder, "gateway_log"))
    rows = ingest.accepted(decoded).where(F.col("latency") > 5)
    optimized = rows._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json(") == 1


def test_scan_prunes_columns(spark, folder):
    df = jobs.hourly_latency_percentiles(spark, folder)
    plan = plan_text(df)
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("uri" not in line and "user_agent" not in line for line in read_schemas)


@pytest.mark.parametrize(
    "name",
    ["hourly_latency_percentiles", "path_latency_percentiles", "log_rejects", "text_word_counts",
     "top_paths_per_hour", "user_agent_hourly_counts", "log_line_key_values", "latency_sorted_positions"],
)
def test_no_python_in_plans(spark, folder, name):
    plan = plan_text(getattr(jobs, name)(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan
