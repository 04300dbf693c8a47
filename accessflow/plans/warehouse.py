"""Partitioned working tables made from table snapshots.

Jobs that must read "only one hour" or rewrite "only the touched months" need the table
laid out by partition.  A snapshot folder of plain Parquet tables is imported once into
the shared folder, partitioned; read-only jobs share that import, and jobs that change a
table take their own copy in a fresh run folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from accessflow import session
from accessflow.plans import storage
from accessflow.sources.tables import SCHEMAS, read_table, table_path


def _signature(spark: SparkSession, path: str) -> str:
    fs, jpath = storage.filesystem(spark, path)
    summary = fs.getContentSummary(jpath)
    status = fs.getFileStatus(jpath)
    text = f"{fs.makeQualified(jpath).toString()}|{summary.getLength()}|{status.getModificationTime()}"
    return hashlib.md5(text.encode("utf-8")).hexdigest()[:20]


def shared_import(
    spark: SparkSession, folder: str, name: str, partition_cols: Sequence[str]
) -> str:
    """Path of a partitioned import of ``<folder>/<name>.parquet``, made on first use.

    The import is written to a private folder and renamed into place, so a reader never
    sees half of it."""
    source = table_path(folder, name)
    parts = "-".join(partition_cols)
    dest = f"{session.shared_root(spark)}/accessflow-imports/{_signature(spark, source)}/{name}-by-{parts}"
    if storage.exists(spark, dest):
        return dest
    staging = f"{dest}.staging-{uuid.uuid4().hex[:12]}"
    storage.snapshot(spark, read_table(spark, folder, name), staging, partition_cols)
    fs, jdest = storage.filesystem(spark, dest)
    _, jstaging = storage.filesystem(spark, staging)
    fs.mkdirs(jdest.getParent())
    if not fs.rename(jstaging, jdest):
        # Another run imported it first; drop the copy this run made.
        fs.delete(jstaging, True)
    return dest


def read_import(spark: SparkSession, folder: str, name: str, partition_cols: Sequence[str]) -> DataFrame:
    return storage.read(spark, shared_import(spark, folder, name, partition_cols), SCHEMAS[name])


def working_copy(
    spark: SparkSession, folder: str, name: str, partition_cols: Sequence[str], run_dir: str
) -> str:
    """A private, partitioned copy of a snapshot table that a job may change.

    Copied by a Spark job (read the partitioned import, write it again), so the copy is
    spread over the executors instead of streaming through one process."""
    source = shared_import(spark, folder, name, partition_cols)
    dest = f"{run_dir}/{name}"
    storage.snapshot(spark, storage.read(spark, source, SCHEMAS[name]), dest, partition_cols)
    return dest
