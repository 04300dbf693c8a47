"""The command-line jobs on a small table."""

from pyspark.sql import functions as F

from accessflow import __main__ as cli
from accessflow.operators import latency
from accessflow.plans import storage
from accessflow.schemas import ACCESS_LOG, PERCENTILE_COLUMNS, RESPONSE_TIME_PERCENTILE


def test_ingest_then_rollup(spark, data_dir, scratch):
    lines = f"{data_dir}/sf0.001/gateway_log.parquet"
    table, rejects, rollup = f"{scratch}/log", f"{scratch}/rejects", f"{scratch}/rollup"
    cli.main(["ingest", "--lines-table", lines, "--table", table, "--quarantine", rejects])
    log = storage.read(spark, table, ACCESS_LOG)
    busiest = log.where("year > 0").groupBy("year", "month", "day", "hour").count().orderBy(F.desc("count")).first()
    hour = tuple(busiest[:4])
    cli.main(["rollup", "--table", table, "--hour", ",".join(map(str, hour)), "--rollup", rollup])
    stored = storage.read(spark, rollup, RESPONSE_TIME_PERCENTILE).collect()
    assert len(stored) == 1 and tuple(stored[0][:5]) == hour + ("GET",)
    expected = latency.hourly_percentiles(log.where(
        (F.col("year") == hour[0]) & (F.col("month") == hour[1]) & (F.col("day") == hour[2]) & (F.col("hour") == hour[3])
    )).collect()[0]
    assert [stored[0][c] for c in PERCENTILE_COLUMNS] == [expected[c] for c in PERCENTILE_COLUMNS]


def test_substrings(spark, scratch, capsys):
    path = f"{scratch}/t.txt"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("banana\ncat\nAB\n\n")
    cli.main(["substrings", "--text", path])
    out = capsys.readouterr().out
    assert "|4    |2           |1           |" in out
