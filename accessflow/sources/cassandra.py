"""Cassandra tables through the Spark Cassandra connector.

The connector must be on the classpath (``spark.jars.packages``) and
``spark.cassandra.connection.host`` set.  Cassandra replaces a row with the same
primary key on every write, so appending rows *is* the keyed upsert the Parquet tables
implement with partition merges: the same jobs can write either store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FORMAT = "org.apache.spark.sql.cassandra"


def read_table(spark: SparkSession, keyspace: str, table: str) -> DataFrame:
    """A Cassandra table as a DataFrame; filters on partition-key columns are pushed to
    Cassandra by the connector."""
    return spark.read.format(FORMAT).options(keyspace=keyspace, table=table).load()


def upsert(rows: DataFrame, keyspace: str, table: str) -> None:
    """Write rows; each replaces the stored row with its primary key."""
    rows.write.format(FORMAT).options(keyspace=keyspace, table=table).mode("append").save()


def upsert_sink(keyspace: str, table: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch's rows (replays rewrite the same
    keys, so a replayed batch changes nothing)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, keyspace, table)

    return write
