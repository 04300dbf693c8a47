"""Jobs that keep the stored hourly rollups in step with the access log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import session
from accessflow.operators import agents, latency, traffic
from accessflow.plans import hourly_log, storage
from accessflow.schemas import BUCKET, MONTH, PERCENTILE_KEY, RESPONSE_TIME_PERCENTILE, USER_AGENT_HOURLY

ZERO_BUCKET = (0, 0, 0, 0)
"""Holds the requests whose time could not be read."""


def store(spark: SparkSession, rows: DataFrame, percentiles: str, browsers: str, run_dir: str) -> None:
    """Compute the rollups of all hours in ``rows`` (whole hours) and put them into both stored tables.

    ``percentiles`` gets ten percentiles per non-null method, ``browsers`` one map an hour.  Rollups of
    other hours stay as they are."""
    fresh = latency.method_percentiles(rows).where("method is not null").select(*RESPONSE_TIME_PERCENTILE.fieldNames())
    maps = agents.hourly_family_maps(rows)
    for new, path, schema, key in (
        (fresh, percentiles, RESPONSE_TIME_PERCENTILE, PERCENTILE_KEY),
        (maps, browsers, USER_AGENT_HOURLY, BUCKET),
    ):
        written = storage.read(spark, storage.snapshot(spark, new, f"{run_dir}/{key[-1]}-rollups", MONTH), schema)
        storage.upsert(spark, written, path, schema, key, MONTH)


def load(spark: SparkSession, name: str, lines: DataFrame, percentiles: str, browsers: str, run_dir: str) -> DataFrame:
    """Load raw lines into the log ``name``, then renew the rollups of exactly the hours that got rows.

    Returns a report of those hours.  Loading the same lines again changes nothing."""
    loaded = hourly_log.merge_lines(spark, name, lines, run_dir)
    rows = spark.table(name).where(hourly_log.in_hours(loaded))
    store(spark, rows, percentiles, browsers, run_dir)
    counts = spark.createDataFrame([(*hour, n) for hour, n in loaded.items()], ", ".join([*(f"{c} int" for c in BUCKET), "loaded long"]))
    levels = latency.lower_percentiles(rows, BUCKET, [99.0, 50.0], ["perc99", "perc50"])
    report = counts.join(agents.family_totals(rows, BUCKET), BUCKET).join(levels, BUCKET, "left")
    return report.select(
        *BUCKET, "loaded", F.col("All").alias("requests"), "perc99", "perc50",
        F.col("Chrome").alias("chrome"), F.col("Safari").alias("safari"),
    )


def expire(
    spark: SparkSession, name: str, before: tuple[int, int, int], percentiles: str, browsers: str, run_dir: str
) -> DataFrame:
    """Take the hours of all days before ``before`` out of the log once their rollups are stored.

    Returns how many requests each had.  The zero bucket never expires.  If the job dies halfway, the
    hours are still there and the next run takes them."""
    old = [h for h in hourly_log.hours_of(spark, name) if h[:3] < before and h != ZERO_BUCKET]
    rows = spark.table(name).where(hourly_log.in_hours(old))
    store(spark, rows, percentiles, browsers, run_dir)
    removed = session.materialized(traffic.hourly_request_counts(rows), "expired-hours")
    hourly_log.remove_hours(spark, name, old)
    return removed
