"""Zero-based positions of rows within groups, in a total order, without ever holding a
whole group in one task.

A window ``row_number() OVER (PARTITION BY group ORDER BY ...)`` sorts each group inside
one task, so a group holding a third of the data becomes a third of the job on one
core.  Here the rows are range-partitioned on (group, order): Spark samples the keys and
cuts a large group across many partitions.  Each partition is sorted, rows get
increasing ids in that order, and a small table of (partition, group) spans gives each
row the number of earlier rows of its group in earlier partitions.  The numbered rows
are written once so every use sees the same numbering; the spans table is broadcast
after a check of its size, and joined by shuffle beyond it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow import session
from accessflow.operators.joins import join_lookup

PARTITION_BITS = 33
"""monotonically_increasing_id() keeps the partition index above this bit."""


def positions_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Adds ``name``: the row's zero-based place in its group under ``order``.

    ``order`` must make the order total within a group.  Range bounds come from a
    sample that differs between jobs, so the numbered rows are written once (a table
    in the shared folder) and both the spans and the result read that table.  The
    spans table has at most one row per partition plus one per group; it is broadcast
    when its checked size allows."""
    keys = [F.col(c) for c in group]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *keys, *order).sortWithinPartitions(*keys, *order)
    tagged = ranged.withColumn("_row_id", F.monotonically_increasing_id()).withColumn(
        "_part", F.shiftright(F.col("_row_id"), PARTITION_BITS)
    )
    tagged = session.materialized(tagged, "positions")
    spans = tagged.groupBy(*group, "_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    joined = join_lookup(tagged, spans.drop("_rows"), [*group, "_part"])
    position = (F.col("_before") + F.col("_row_id") - F.col("_first")).cast("bigint")
    return joined.withColumn(name, position).drop("_row_id", "_part", "_first", "_before")
