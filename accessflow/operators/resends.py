"""Records that producers appended again because they got no answer the first time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAME = ["topic", "partition", "key", "value"]
"""Columns in which a record and its copy agree."""


def without_resends(records: DataFrame, earlier: DataFrame, span_seconds: int) -> DataFrame:
    """``records`` without those that repeat a record of the same partition, appended at most
    ``span_seconds`` before.

    ``earlier`` holds records that precede them (see ``last_sent``).  A copy counts as well: a chain of copies is as long
    as it goes on.  Records are compared within a slice of time and with the last equal one of
    the slice before, so a value that is sent all the time is not one group."""
    slice_ = F.floor(F.unix_micros("timestamp") / (span_seconds * 1_000_000)).alias("_slice")
    rows = records.select(*records.columns, slice_, F.lit(True).alias("_new"))
    before = earlier.select(*SAME, "offset", "timestamp", slice_).unionByName(rows.select(*SAME, "offset", "timestamp", "_slice"))
    last = before.groupBy(*SAME, "_slice").agg(F.max(F.struct("offset", "timestamp")).alias("_last"))
    last = last.select(*SAME, "_last.*", (F.col("_slice") + 1).alias("_slice"), F.lit(False).alias("_new"))
    now = earlier.select(*SAME, "offset", "timestamp", slice_, F.lit(False).alias("_new"))
    known = rows.unionByName(last, allowMissingColumns=True).unionByName(now, allowMissingColumns=True)
    smaller = Window.partitionBy(*SAME, "_slice").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    previous = F.max(F.unix_micros("timestamp")).over(smaller)
    near = F.unix_micros("timestamp") - previous <= span_seconds * 1_000_000
    marked = known.withColumn("_copy", F.coalesce(near, F.lit(False)))
    return marked.where("_new and not _copy").select(*records.columns)


def last_sent(records: DataFrame, earlier: DataFrame, span_seconds: int) -> DataFrame:
    """What later records can still be copies of: the last of equal records, if it is at most
    ``span_seconds`` older than the newest record of its partition."""
    columns = [*SAME, "offset", "timestamp"]
    last = records.select(*columns).unionByName(earlier.select(*columns)).groupBy(*SAME).agg(
        F.max(F.struct("offset", "timestamp")).alias("_last")
    ).select(*SAME, "_last.*")
    newest = last.groupBy("topic", "partition").agg(F.max(F.unix_micros("timestamp")).alias("_newest"))
    kept = last.join(newest, ["topic", "partition"])
    return kept.where(F.unix_micros("timestamp") >= F.col("_newest") - span_seconds * 1_000_000).select(*columns)
