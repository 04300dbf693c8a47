"""foreachBatch sinks that upsert each micro-batch into a keyed Parquet table."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessflow.plans import storage


def load_number(batch: DataFrame, checkpoint: str, number: int) -> int:
    """A number for a micro-batch that no other checkpoint's batches have.

    Batches count from 0 for every new checkpoint.  The id that Spark keeps in the
    checkpoint goes in front, so that a replay gets the same number again, while a second
    load into the same table does not replace the first one's rows."""
    kept = batch.sparkSession.read.text(f"{checkpoint}/metadata").first()[0]
    return (zlib.crc32(json.loads(kept)["id"].encode()) >> 2) << 32 | number


def upsert_sink(
    path: str,
    schema: T.StructType,
    key: Sequence[str],
    partition_cols: Sequence[str],
    shape: Callable[[DataFrame], DataFrame] | None = None,
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function: shape the batch, then upsert it into ``path`` by ``key``.

    Values written are absolute (running state, not deltas), so replaying a batch
    after a failure rewrites the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (shape(batch) if shape else batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            storage.upsert(batch.sparkSession, rows, path, schema, key, partition_cols)
        finally:
            rows.unpersist()

    return write


BATCH_COLUMN = "batch_id"
FOLDED = -1
"""``batch_id`` of counts folded together by ``fold_counts``."""


def stored_by_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])


def counts_sink(
    path: str, schema: T.StructType, count: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that counts a batch's records and stores the counts in the
    batch's own partition.

    No state is kept between batches, so no record is ever too late, and a replayed batch
    writes its own partition again.  Readers add the batches up (``summed_counts``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = count(batch).select(*schema.fieldNames(), F.lit(int(batch_id)).cast("bigint").alias(BATCH_COLUMN))
        storage.overwrite_partitions(rows, path, [BATCH_COLUMN])

    return write


def _added_up(counts: DataFrame, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in schema.fieldNames() if c not in key]
    return counts.groupBy(*key).agg(*sums).select(*schema.fieldNames())


def summed_counts(spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str]) -> DataFrame:
    """The counts of every key over all batches."""
    return _added_up(storage.read(spark, path, stored_by_batch(schema)), schema, key)


def fold_counts(
    spark: SparkSession, path: str, schema: T.StructType, key: Sequence[str],
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Add the stored batches up into one partition, so that reads stay short; ``merge`` does it for
    rows that are more than sums.

    Run it while no stream writes to the table.  The newest batch of every checkpoint
    stays as it is: a restart may replay that one, and no other."""
    layout = stored_by_batch(schema)
    stored = storage.read(spark, path, layout)
    newest: dict[int, int] = {}
    for (number,) in storage.touched_partitions(stored, [BATCH_COLUMN]):
        if number != FOLDED:
            newest[number >> 32] = max(number, newest.get(number >> 32, number))
    kept = F.col(BATCH_COLUMN).isin(*newest.values())
    older = stored.where(~kept)
    added = merge(older).select(*schema.fieldNames()) if merge else _added_up(older, schema, key)
    folded = added.withColumn(BATCH_COLUMN, F.lit(FOLDED).cast("bigint"))
    rows = folded.unionByName(stored.where(kept)).checkpoint(eager=True)
    storage.overwrite_under_prefix(spark, rows, path, layout, [BATCH_COLUMN], [])
