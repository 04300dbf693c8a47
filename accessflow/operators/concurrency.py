"""How many requests a gateway host handles at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
"""Microseconds of an hour."""


def _hour_of(instant: F.Column) -> F.Column:
    return instant - F.pmod(instant, F.lit(HOUR))


def hourly_peaks(log: DataFrame) -> DataFrame:
    """The greatest number of requests in progress at one instant, per host and whole hour.

    A request is in progress from its time until its latency has passed; the instant of its end no longer
    counts.  It takes part in every hour that it touches.  Requests without a time or latency are left out.

    Beginnings and ends are added up per instant before they are put in order, so one host's hour is at
    most as many rows as it has milliseconds, however busy the host is."""
    begin = F.unix_micros("time")
    spans = log.where("time is not null and latency > 0").select(
        "host", begin.alias("begin"), (begin + F.col("latency").cast("bigint") * 1000).alias("end")
    )
    hours = F.sequence(_hour_of(F.col("begin")), _hour_of(F.col("end") - 1), F.lit(HOUR))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("change"))
    both = F.array(change(F.greatest("begin", "hour"), 1), change(F.col("end"), -1))
    changes = spans.withColumn("hour", F.explode(hours)).select(
        "host", "hour", F.inline(F.filter(both, lambda c: c["at"] < F.col("hour") + HOUR))
    )
    instants = changes.groupBy("host", "hour", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("host", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.select("host", "hour", "at", F.sum("change").over(so_far).alias("running"))
    top = running.groupBy("host", "hour").agg(F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("top"))
    return top.select(
        "host", F.timestamp_micros("hour").alias("hour_start"), F.col("top.running").alias("peak"),
        F.timestamp_micros(-F.col("top.before")).alias("peak_at"),
    )
