"""Keyed upserts and partition replacement on Parquet tables."""

import os

from pyspark.sql import functions as F

from accessflow.operators import agents, ingest
from accessflow.plans import ingest as ingest_job
from accessflow.plans import storage
from accessflow.schemas import ACCESS_LOG, BUCKET, MONTH, USER_AGENT_HOURLY

SEED = {"Firefox": 37, "Edge": 12, "All": 61}
SEED_HOURS = [(2025, 10, 9, 14), (2025, 12, 24, 3), (2026, 1, 17, 22), (2026, 4, 30, 7)]


def entries(spark, path):
    table = storage.read(spark, path, USER_AGENT_HOURLY)
    return sorted(tuple(r) for r in agents.map_entries(table).collect())


def files_under(path):
    found = {}
    for root, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                full = os.path.join(root, name)
                found[full] = os.stat(full).st_mtime_ns
    return found


def test_upsert_replaces_whole_map_and_keeps_other_hours(spark, scratch):
    path = f"{scratch}/user_agent_hourly"
    seed = agents.literal_maps(spark, [h + (SEED,) for h in SEED_HOURS])
    storage.upsert(spark, seed, path, USER_AGENT_HOURLY, BUCKET, MONTH)
    assert storage.read(spark, path, USER_AGENT_HOURLY).count() == 4
    before = files_under(path)

    storage.upsert(
        spark, agents.literal_maps(spark, [(2025, 10, 9, 14, {"All": 3})]), path, USER_AGENT_HOURLY, BUCKET, MONTH
    )
    table = storage.read(spark, path, USER_AGENT_HOURLY)
    assert table.count() == 4
    assert dict(table.where("month = 10").collect()[0]["userAgentRanks"]) == {"All": 3}
    after = files_under(path)
    untouched = {p: t for p, t in before.items() if "month=10" not in p}
    assert all(after.get(p) == t for p, t in untouched.items())

    storage.upsert(
        spark, agents.literal_maps(spark, [(2025, 10, 9, 15, {"All": 1})]), path, USER_AGENT_HOURLY, BUCKET, MONTH
    )
    assert storage.read(spark, path, USER_AGENT_HOURLY).count() == 5


def test_literal_maps_refuse_null_keys(spark):
    import pytest

    with pytest.raises(ValueError):
        agents.literal_maps(spark, [(2017, 1, 1, 1, {None: 1})])


def gateway_lines(spark, hours):
    # Made-up log lines, one per listed hour.
    values = []
    for i, (y, m, d, h) in enumerate(hours):
        values.append(
            ("gw/f.log", i + 1,
             f'{{"type":"webaccess","time":"{y:04d}-{m:02d}-{d:02d}T{h:02d}:00:0{i % 10}Z","latency":{i},"trace_id":null}}')
        )
    return spark.createDataFrame(values, "file_name string, line_no bigint, value string")


def test_reloading_the_same_lines_adds_nothing(spark, scratch):
    lines = gateway_lines(spark, [(2026, 3, 1, 0), (2026, 3, 1, 0), (2026, 3, 1, 5)])
    table, quarantine = f"{scratch}/log", f"{scratch}/rejects"
    ingest_job.load_lines(spark, lines, table, quarantine)
    first = sorted(tuple(r) for r in storage.read(spark, table, ACCESS_LOG).collect())
    ingest_job.load_lines(spark, lines, table, quarantine)
    second = sorted(tuple(r) for r in storage.read(spark, table, ACCESS_LOG).collect())
    assert first == second and len(first) == 3


def test_backfill_empties_chosen_hours_without_rows(spark, scratch):
    table = f"{scratch}/log"
    stored = ingest.accepted(ingest.decode(gateway_lines(spark, [(2026, 3, 1, 0), (2026, 3, 1, 1), (2026, 3, 2, 0)])))
    storage.write_new(stored, table, BUCKET)
    before = files_under(table)
    reload = gateway_lines(spark, [(2026, 3, 1, 0), (2026, 3, 1, 0), (2026, 3, 3, 0)])
    ingest_job.backfill_hours(spark, reload, table, [(2026, 3, 1, 0), (2026, 3, 1, 1)])
    after = storage.read(spark, table, ACCESS_LOG)
    counts = {tuple(r[:4]): r["n"] for r in after.groupBy(*BUCKET).agg(F.count("*").alias("n")).collect()}
    assert counts == {(2026, 3, 1, 0): 2, (2026, 3, 2, 0): 1}
    kept = {p: t for p, t in before.items() if "day=2" in p}
    assert kept and all(files_under(table).get(p) == t for p, t in kept.items())


def test_upsert_keeps_rows_of_a_table_without_success_marker(spark, scratch):
    path = f"{scratch}/unmarked"
    storage.upsert(spark, agents.literal_maps(spark, [h + (SEED,) for h in SEED_HOURS]), path, USER_AGENT_HOURLY, BUCKET, MONTH)
    assert not os.path.exists(f"{path}/_SUCCESS")
    storage.upsert(spark, agents.literal_maps(spark, [(2026, 1, 17, 23, SEED)]), path, USER_AGENT_HOURLY, BUCKET, MONTH)
    assert storage.read(spark, path, USER_AGENT_HOURLY).count() == 5


def test_merge_writes_only_the_hours_it_touches(spark, data_dir):
    from accessflow.plans import jobs, warehouse
    from accessflow.schemas import BUCKET

    folder = f"{data_dir}/sf0.001"
    hour_of = lambda file: tuple(int(part.partition("=")[2]) for part in file.split("/")[-5:-1])
    loaded = {tuple(r) for r in jobs._loaded(spark, folder).select("year", "month", "day", "hour").distinct().collect()}
    files = jobs.access_log_ingest_merge(spark, folder).inputFiles()
    stored = warehouse.shared_import(spark, folder, "access_log", BUCKET)
    assert {hour_of(f) for f in files if "access_log_ingest_merge" in f} == loaded
    untouched = {hour_of(f) for f in files if stored in f}
    assert untouched and not untouched & loaded
    assert all("access_log_ingest_merge" in f or stored in f for f in files)
