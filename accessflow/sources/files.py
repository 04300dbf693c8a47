"""Raw text files as (file_name, line_no, value) rows.

Files are read in ordinary splits, in parallel, so a multi-gigabyte hourly log is never
one row or one task.  Line numbers come from counting: each split's lines are counted,
a running sum over the splits of a file gives the split's first line number, and every
line adds its place inside the split.  The small table of split counts (one row per
input split) is broadcast to number the lines when its checked size allows, and joined
by shuffle beyond that.

Only ``\\n`` ends a line, so a ``\\r`` before it stays part of the line; a trailing
newline ends the last line rather than starting an empty one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accessflow import session
from accessflow.operators.joins import join_lookup

LOCAL_SCHEME = "^file:(//)?"
"""Local paths are reported as file: URIs; names are given without the scheme."""


def text_file_lines(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Lines of every file under ``path``; ``file_name`` is relative to ``base`` if given.

    Split boundaries depend on the cluster's size when a scan is planned, so the lines
    are read once, tagged with their split and row id, and written as a table in the
    shared folder; counting and numbering both read that table."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value"),
        F.monotonically_increasing_id().alias("_row_id"),
    )
    raw = session.materialized(raw, "text-lines")
    splits = raw.groupBy("file_path", "block_start").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row_id").alias("_first")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    numbered = join_lookup(raw, splits, ["file_path", "block_start"])
    line_no = (F.col("_before") + F.col("_row_id") - F.col("_first") + F.lit(1)).cast("bigint")

    name = F.regexp_replace(F.col("file_path"), LOCAL_SCHEME, "")
    if base is not None:
        prefix = re.sub(LOCAL_SCHEME, "", base.rstrip("/")) + "/"
        name = F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)
    return numbered.select(name.alias("file_name"), line_no.alias("line_no"), "value")
