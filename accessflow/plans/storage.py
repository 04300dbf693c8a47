"""Keyed, partitioned Parquet tables.

The stored tables are keyed: a write for an existing key replaces that row and leaves
every other row alone (last write wins).  On Parquet that is a merge of the partitions a
write touches, followed by a dynamic partition overwrite, which rewrites exactly those
partitions and leaves all others byte-for-byte.  Key matching is null-safe (the zero
bucket has a null time), and duplicate keys within one write keep the first-ranked row.

Assumes a single writer per table; the overwrite of a partition is not atomic across
partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = filesystem(spark, path)
    return bool(fs.exists(jpath))


def is_table(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds data files.  Markers of finished jobs do not count: many
    clusters do not write them."""
    fs, jpath = filesystem(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by this module, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def create_if_absent(
    spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str]
) -> None:
    """Create an empty partitioned table (schema and folder) unless one exists."""
    if exists(spark, path):
        return
    empty = spark.createDataFrame([], schema)
    empty.write.mode("errorifexists").partitionBy(*partition_cols).parquet(path)


def _rebalanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by partition before writing (few files per partition); adaptive
    execution splits a skewed partition value over several tasks."""
    return df.hint("rebalance", *partition_cols)


def write_new(df: DataFrame, path: str, partition_cols: Sequence[str], mode: str = "errorifexists") -> None:
    _rebalanced(df, partition_cols).write.mode(mode).partitionBy(*partition_cols).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace exactly the partitions that ``df`` has rows for."""
    (
        _rebalanced(df, partition_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def partition_filter(values: Iterable[tuple], partition_cols: Sequence[str]):
    """A predicate on partition columns only, so the scan prunes to those partitions."""
    keys = sorted({"\u0001".join("" if v is None else str(v) for v in row) for row in values})
    joined = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partition_cols])
    return joined.isin(keys) if keys else F.lit(False)


def touched_partitions(df: DataFrame, partition_cols: Sequence[str]) -> list[tuple]:
    """Distinct partition values of ``df`` (partition metadata, not data rows)."""
    return [tuple(r) for r in df.select(*partition_cols).distinct().collect()]


def latest_per_key(df: DataFrame, key: Sequence[str], rank_col: str = "_rank") -> DataFrame:
    """Keep one row per key: the one with the lowest ``rank_col`` (null-safe keys).

    Rows tied on rank are ordered by their other columns, so the choice is the same on
    every recomputation (maps cannot be ordered and are left out of the tie-break)."""
    ties = [
        F.col(f.name).asc_nulls_first()
        for f in df.schema.fields
        if f.name not in key and f.name != rank_col and not isinstance(f.dataType, T.MapType)
    ]
    order = Window.partitionBy(*key).orderBy(F.col(rank_col), *ties)
    return (
        df.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .drop("_rn", rank_col)
    )


def upsert(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    key: Sequence[str],
    partition_cols: Sequence[str],
) -> None:
    """Merge ``rows`` into the table at ``path`` by ``key``; incoming rows win.

    Reads only the partitions ``rows`` touch, merges, and overwrites only those."""
    columns = schema.fieldNames()
    incoming = rows.select(*columns)
    if not is_table(spark, path):
        first = latest_per_key(incoming.withColumn("_rank", F.lit(0)), key)
        # Replaces the partitions of these rows only, whatever the folder holds.
        overwrite_partitions(first, path, partition_cols)
        return
    touched = touched_partitions(incoming, partition_cols)
    if not touched:
        return
    stored = read(spark, path, schema).where(partition_filter(touched, partition_cols))
    merged = latest_per_key(
        incoming.withColumn("_rank", F.lit(0)).unionByName(stored.withColumn("_rank", F.lit(1))),
        key,
    )
    overwrite_partitions(merged, path, partition_cols)


def add_missing(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    key: Sequence[str],
    partition_cols: Sequence[str],
) -> None:
    """Append the rows whose key the table at ``path`` does not have yet."""
    held = read(spark, path, schema).select(*[F.col(c).alias(f"_{c}") for c in key])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    write_new(rows.select(*schema.fieldNames()).join(held, same, "left_anti"), path, partition_cols, mode="append")


def _catalog_name(path: str) -> str:
    return "accessflow_t_" + hashlib.md5(path.encode("utf-8")).hexdigest()[:16]


def register(spark: SparkSession, path: str, schema: T.StructType, partition_cols: Sequence[str]) -> str:
    """Name the table at ``path`` in the session catalog (an external table)."""
    name = _catalog_name(path)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_cols)
    escaped = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{escaped}'"
    )
    return name


def empty_partition(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    values: Sequence,
) -> None:
    """Remove every row of one partition: an INSERT OVERWRITE of that static
    partition with no rows."""
    name = register(spark, path, schema, partition_cols)
    spec = ", ".join(
        f"`{c}` = {int(v)}" if isinstance(v, int) else f"`{c}` = '{v}'" for c, v in zip(partition_cols, values)
    )
    nothing = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in schema.fields
        if f.name not in partition_cols
    )
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")


def replace_partitions(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    chosen: Sequence[tuple],
) -> None:
    """Make the chosen partitions hold exactly ``rows`` (their rows in ``rows``; none if
    ``rows`` has none there).  Rows outside the chosen partitions are ignored and all
    other partitions stay as they are."""
    chosen = [tuple(c) for c in chosen]
    selected = rows.select(*schema.fieldNames()).where(partition_filter(chosen, partition_cols))
    filled = set(touched_partitions(selected, partition_cols))
    if filled:
        overwrite_partitions(selected, path, partition_cols)
    stored = read(spark, path, schema).where(partition_filter(chosen, partition_cols))
    for values in touched_partitions(stored, partition_cols):
        if values not in filled:
            empty_partition(spark, path, schema, partition_cols, values)


def snapshot(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    partition_cols: Sequence[str],
) -> str:
    """Write ``source`` as a new partitioned table at ``path`` (which must not exist)."""
    write_new(source, path, partition_cols)
    return path


def overwrite_under_prefix(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    partition_cols: Sequence[str],
    prefix: Sequence,
) -> None:
    """Replace everything under one partition prefix (for example one day of an
    hour-partitioned table, all its sub-partitions) with ``rows``.

    An INSERT OVERWRITE with the prefix as static partition values: Spark removes the
    prefix's partitions and writes the new ones.  ``rows`` must not be computed from the
    table itself; checkpoint them first."""
    name = register(spark, path, schema, partition_cols)
    fixed = list(zip(partition_cols, prefix))
    spec = ", ".join(
        [f"`{c}` = {int(v)}" if isinstance(v, int) else f"`{c}` = '{v}'" for c, v in fixed]
        + [f"`{c}`" for c in partition_cols[len(fixed):]]
    )
    view = f"{name}_incoming"
    data_cols = [f.name for f in schema.fields if f.name not in partition_cols]
    rows.select(*data_cols, *partition_cols[len(fixed):]).createOrReplaceTempView(view)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        cols = ", ".join(f"`{c}`" for c in data_cols + list(partition_cols[len(fixed):]))
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {cols} FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        spark.catalog.dropTempView(view)
