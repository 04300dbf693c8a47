"""The access log as a catalogue table whose hours lie where they were last written.

Every partition of the table names its own folder.  A job that changes some hours writes them to a new
folder and points those partitions there: all other hours keep their files, readers see an hour
either as it was or as it is, and later jobs read the whole log by the table's name.  Replaced files
stay until someone removes them, so a job that reads while hours change is not disturbed."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow.functions.keys import trace_base
from accessflow.operators import idfilters, traffic
from accessflow.operators import ingest as ingest_ops
from accessflow.plans import ingest, storage
from accessflow.schemas import ACCESS_LOG, ACCESS_LOG_KEY, BUCKET

Hour = tuple[int, int, int, int]

FILTERED_IDS = 100_000
"""Beyond this many ids in one search nearly every hour holds one or passes for it, so the log is read whole."""


def _spec(hour: Hour) -> str:
    return ", ".join(f"{c} = {int(v)}" for c, v in zip(BUCKET, hour))


def written_hours(spark: SparkSession, path: str) -> dict[Hour, str]:
    """The hours that a partitioned folder holds, with the folder of each."""
    fs, root = storage.filesystem(spark, "/".join([path, *(f"{c}=*" for c in BUCKET)]))
    folders = [str(s.getPath()) for s in fs.globStatus(root) or []]
    return {tuple(int(part.partition("=")[2]) for part in f.split("/")[-len(BUCKET):]): f for f in folders}


def create(spark: SparkSession, name: str, path: str) -> None:
    """A table over the hours already written in ``path``; nothing is copied."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ACCESS_LOG.fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(BUCKET)}) LOCATION '{path}'")
    _add(spark, name, written_hours(spark, path))


def _add(spark: SparkSession, name: str, hours: dict[Hour, str]) -> None:
    if hours:
        parts = " ".join(f"PARTITION ({_spec(h)}) LOCATION '{folder}'" for h, folder in sorted(hours.items()))
        spark.sql(f"ALTER TABLE {name} ADD {parts}")


def hours_of(spark: SparkSession, name: str) -> set[Hour]:
    rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return {tuple(int(part.partition("=")[2]) for part in r[0].split("/")) for r in rows}


def replace_hours(spark: SparkSession, name: str, path: str, emptied: Iterable[Hour] = ()) -> None:
    """Take the hours written in ``path`` from there, and drop the ``emptied`` ones that it lacks.

    If the table has id filters, those of the new hours are stored first.  Filters of replaced rows stay:
    they can only cause an hour to be read for nothing."""
    if spark.catalog.tableExists(_filters(name)):
        idfilters.build(storage.read(spark, path, ACCESS_LOG)).write.mode("append").saveAsTable(_filters(name))
    new, known = written_hours(spark, path), hours_of(spark, name)
    for hour in sorted(new.keys() & known):
        spark.sql(f"ALTER TABLE {name} PARTITION ({_spec(hour)}) SET LOCATION '{new[hour]}'")
    _add(spark, name, {h: folder for h, folder in new.items() if h not in known})
    remove_hours(spark, name, set(emptied) - new.keys())
    spark.catalog.refreshTable(name)


def in_hours(hours: Iterable[Hour]) -> F.Column:
    """A filter on the bucket columns that the catalogue and Parquet statistics can use: the hours of
    each day are one list of numbers."""
    days: dict[tuple, list[int]] = {}
    for *day, hour in sorted(hours):
        days.setdefault(tuple(day), []).append(hour)
    found = F.lit(False)
    for day, of_day in days.items():
        same = F.col("hour").isin(of_day)
        for column, value in zip(BUCKET, day):
            same &= F.col(column) == value
        found |= same
    return found


def _filters(name: str) -> str:
    return f"{name}_id_filters"


def add_id_filters(spark: SparkSession, name: str, path: str) -> None:
    """Store filters of the source ids of every hour, as a table in ``path``, for ``with_ids``.

    The jobs of this module keep them complete from then on."""
    idfilters.build(spark.table(name)).write.option("path", path).saveAsTable(_filters(name))


def hours_with_ids(spark: SparkSession, name: str, ids: DataFrame) -> set[Hour]:
    """The hours that may hold one of ``ids`` (column ``id``); hours without a filter are among them."""
    filters = spark.table(_filters(name))
    unknown = hours_of(spark, name) - set(storage.touched_partitions(filters, BUCKET))
    return unknown | set(storage.touched_partitions(idfilters.may_hold(filters, ids), BUCKET))


def with_ids(spark: SparkSession, name: str, ids: DataFrame) -> DataFrame:
    """All stored requests whose source id is among ``ids`` (column ``id``), whichever hour holds them.

    Only hours that may hold one of them are read."""
    log, wanted = spark.table(name), ids.where("id is not null").select("id").distinct()
    if wanted.limit(FILTERED_IDS + 1).count() <= FILTERED_IDS:
        log = log.where(in_hours(hours_with_ids(spark, name, wanted)))
    found = log.join(wanted, trace_base(F.col("trace_id")) == F.col("id"), "left_semi")
    return found.select(*ACCESS_LOG.fieldNames())


def remove_hours(spark: SparkSession, name: str, hours: Iterable[Hour]) -> None:
    """Take hours out of the table.  Their files stay until someone removes them."""
    if gone := sorted(set(hours) & hours_of(spark, name)):
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(f'PARTITION ({_spec(h)})' for h in gone)}")
        spark.catalog.refreshTable(name)


def merge_lines(spark: SparkSession, name: str, lines: DataFrame, run_dir: str) -> dict[Hour, int]:
    """Load raw lines into the log by its key; loaded rows win.  Only hours that receive rows are
    written, and lines that cannot be loaded go to ``<run_dir>/rejects``.

    Returns how many rows each of those hours got from the lines."""
    table = f"{run_dir}/hours-{uuid.uuid4().hex[:12]}"
    ingest.load_lines(spark, lines, table, f"{run_dir}/rejects")
    counts = traffic.hourly_request_counts(storage.read(spark, table, ACCESS_LOG)).collect()
    loaded = {tuple(r[c] for c in BUCKET): r["requests"] for r in counts}
    older = spark.table(name).where(in_hours(loaded))
    storage.add_missing(spark, older, table, ACCESS_LOG, ACCESS_LOG_KEY, BUCKET)
    replace_hours(spark, name, table)
    return loaded


def reload_hours(spark: SparkSession, name: str, lines: DataFrame, hours: Iterable[Hour], run_dir: str) -> None:
    """Make the given hours hold exactly what ``lines`` have for them."""
    table = f"{run_dir}/hours-{uuid.uuid4().hex[:12]}"
    rows = ingest_ops.accepted(ingest_ops.decode(lines, ingest.LINE_IDENTITY)).where(in_hours(hours))
    storage.write_new(storage.latest_per_key(rows.withColumn("_rank", F.lit(0)), ACCESS_LOG_KEY), table, BUCKET)
    replace_hours(spark, name, table, emptied=hours)


def remove_reloaded(spark: SparkSession, name: str, run_dir: str) -> None:
    """Keep one copy of every request that was loaded twice; hours without copies are not written."""
    table = f"{run_dir}/hours-{uuid.uuid4().hex[:12]}"
    log = spark.table(name).select(*ACCESS_LOG.fieldNames())
    hours = storage.touched_partitions(traffic.duplicated_hours(log), BUCKET)
    storage.write_new(traffic.reload_copies_removed(log.where(in_hours(hours))), table, BUCKET)
    replace_hours(spark, name, table)
