"""The log load job: raw lines in, typed hour-partitioned access log and quarantine out.

The decoded lines are persisted once (memory, spilling to disk) because two outputs
are written from them; a lost executor recomputes its part from the source lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from accessflow.operators import ingest as ops
from accessflow.plans import storage
from accessflow.schemas import ACCESS_LOG, ACCESS_LOG_KEY, BUCKET, REJECTS

LINE_IDENTITY = ("file_name", "line_no")


def load_lines(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    quarantine: str,
    identity: Sequence[str] = LINE_IDENTITY,
    suffix: str = "identity",
) -> None:
    """Load (file_name, line_no, value) rows into the access log at ``table``.

    Creates the table if absent (a first load is one plain partitioned write) and
    otherwise upserts by its key, so loading the same files again adds nothing.
    Rejected lines go to ``quarantine`` with their reason."""
    decoded = ops.decode(lines, identity, suffix=suffix).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        storage.upsert(spark, ops.accepted(decoded), table, ACCESS_LOG, ACCESS_LOG_KEY, BUCKET)
        storage.upsert(
            spark, ops.rejected(decoded), quarantine, REJECTS, list(LINE_IDENTITY), ["reason"]
        )
    finally:
        decoded.unpersist()


def backfill_hours(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    hours: Sequence[tuple[int, int, int, int]],
    identity: Sequence[str] = LINE_IDENTITY,
) -> None:
    """Reload the chosen hour buckets from ``lines``: each chosen hour of the table
    ends up holding exactly the loaded rows of that hour; other hours are untouched,
    and loaded rows of other hours are not added."""
    rows = ops.accepted(ops.decode(lines, identity)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        storage.replace_partitions(spark, rows, table, ACCESS_LOG, BUCKET, hours)
    finally:
        rows.unpersist()
