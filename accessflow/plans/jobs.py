"""Every query as a job of (spark, folder) -> DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that write tables work
in a fresh run folder under the shared checkpoint folder and return what they stored,
read back from storage.  The constants below are the parameters the jobs run with.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accessflow import session
from accessflow.functions.keys import trace_base
from accessflow.operators import agents, concurrency, ingest, jsoncols, latency, parameters, text, traffic, visits
from accessflow.plans import ingest as ingest_job
from accessflow.plans import hourly_log, rollups, storage, warehouse
from accessflow.schemas import (
    ACCESS_LOG,
    BUCKET,
    MONTH,
    PERCENTILE_KEY,
    RESPONSE_TIME_PERCENTILE,
    USER_AGENT_HOURLY,
)
from accessflow.sources import tables

SCAN_HOUR = (2026, 2, 20, 14)
"""The hour the single-hour jobs read."""
ROLLUP_LABEL = "GET"
"""Method label of the pooled hourly rollup (a label, not a filter)."""
ROLLUP_MONTH = (2026, 2)
"""The month the month-reading jobs list."""
CUSTOM_LEVELS = (33.3, 66.6, 90.0, 99.99)
TOP_PATHS = 10
SESSION_GAP_MINUTES = 30
"""A pause of this length ends a visit."""
TOP_WORDS = 20
BACKFILL_HOURS = [(2026, 3, d, h) for d in (1, 2) for h in range(24)]
"""The hours the backfill reloads: all of 1 and 2 March 2026."""
SEARCHED_TIME = ("2026-03-01 10:00:00", "2026-03-01 16:00:00")
"""The id search looks for all requests with the source ids of this time span."""
EXPIRY_DATE = (2026, 2, 16)
"""Hours of earlier days leave the log."""
LITERAL_MAPS = [
    (2026, 2, 10, 3, {"All": 900, "Chrome": 500, "Safari": 120}),
    (2026, 2, 10, 4, {"All": 0}),
    (2025, 10, 1, 0, {"All": 5, "Chrome": 5}),
]
"""Hand-written hourly browser maps for the literal insert."""


def _prepared(spark: SparkSession) -> SparkSession:
    return session.configure(spark)


def _access_log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(_prepared(spark), folder, tables.ACCESS_LOG)


def _gateway_log(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(_prepared(spark), folder, tables.GATEWAY_LOG)


def _text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(_prepared(spark), folder, tables.TEXT_LINES)


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    """The rows the load job makes from the raw gateway lines (not stored)."""
    return ingest.accepted(ingest.decode(_gateway_log(spark, folder)))


# ---- raw gateway lines -------------------------------------------------------------


def log_marker_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw gateway lines that contain the ``webaccess`` marker anywhere (case-sensitive)."""
    return ingest.marked_lines(_gateway_log(spark, folder))


def log_parse_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Typed input fields of every marked, well-formed line whose numbers convert, with the
    raw time text; lines of any time are kept, so a load's field values can be inspected."""
    return ingest.parse_fields(ingest.decode(_gateway_log(spark, folder)))


def log_time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Hour bucket and UTC instant of every marked, well-formed line with a time, with the
    raw time text; unreadable times show as bucket 0, 0, 0, 0 with a null instant."""
    return ingest.time_buckets(ingest.decode(_gateway_log(spark, folder)))


def log_trace_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The trace key each loadable line gets: source id (or ``null``), ``_``, and a
    suffix derived from file and line, so reloads hit the same keys."""
    return ingest.trace_keys(ingest.decode(_gateway_log(spark, folder)))


def log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Marked lines that cannot be loaded, with the raw text and the first failing reason."""
    return ingest.rejected(ingest.decode(_gateway_log(spark, folder)))


def ingest_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Load quality per log file: lines, marked lines, loaded rows, rows with an unreadable
    time, and rejects by reason.  One aggregation over all lines."""
    return ingest.reject_summary(ingest.decode(_gateway_log(spark, folder), only_marked=False))


def log_line_key_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that is one JSON object as (key, value text) rows, keys as written."""
    return jsoncols.key_values(_gateway_log(spark, folder))


def log_schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the raw log lines with the JSON types of its values, so that ignored or
    retyped fields come to light."""
    return jsoncols.schema_profile(_gateway_log(spark, folder))


def raw_log_hourly_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly latency percentiles straight from raw lines: decode and roll up every hour,
    all methods pooled under the label, without storing the log first."""
    return latency.hourly_percentiles(_loaded(spark, folder), ROLLUP_LABEL)


def raw_log_user_agent_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly browser-family counts straight from raw lines, with an ``All`` total."""
    return agents.hourly_family_counts(_loaded(spark, folder))


def access_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load every gateway line into a new access log table; return the stored rows."""
    spark = _prepared(spark)
    run = session.new_run_dir(spark, "access_log_ingest")
    table, quarantine = f"{run}/access_log", f"{run}/access_log_rejects"
    ingest_job.load_lines(spark, _gateway_log(spark, folder), table, quarantine)
    return storage.read(spark, table, ACCESS_LOG)


def _stored_log(spark: SparkSession, folder: str, job: str) -> tuple[str, str]:
    """A catalogue table over the stored log for one job to change, and the job's run folder."""
    run = session.new_run_dir(_prepared(spark), job)
    name = f"access_log_{run.rpartition('-')[2]}"
    hourly_log.create(spark, name, warehouse.shared_import(spark, folder, tables.ACCESS_LOG, BUCKET))
    return name, run


def access_log_ingest_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the loaded gateway rows into the stored access log by key.  Only the hours
    that rows were loaded for are written; the table then takes those from their new place."""
    name, run = _stored_log(spark, folder, "access_log_ingest_merge")
    hourly_log.merge_lines(spark, name, _gateway_log(spark, folder), run)
    return spark.table(name).select(*ACCESS_LOG.fieldNames())


def access_log_hour_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The access log with 1 and 2 March 2026 reloaded from raw lines; only those hours
    are written."""
    name, run = _stored_log(spark, folder, "access_log_hour_backfill")
    hourly_log.reload_hours(spark, name, _gateway_log(spark, folder), BACKFILL_HOURS, run)
    return spark.table(name).select(*ACCESS_LOG.fieldNames())


def _working_rollups(spark: SparkSession, folder: str, run: str) -> tuple[str, str]:
    """Copies of the stored percentile and browser tables for one job to change."""
    names = (tables.RESPONSE_TIME_PERCENTILE, tables.USER_AGENT_HOURLY)
    return tuple(warehouse.working_copy(spark, folder, name, MONTH, run) for name in names)


def log_load_with_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly run: merge raw lines into the access log, then renew the percentile and browser
    rollups of the hours that got rows."""
    name, run = _stored_log(spark, folder, "log_load_with_rollups")
    return rollups.load(spark, name, _gateway_log(spark, folder), *_working_rollups(spark, folder, run), run)


def access_log_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Take hours before the expiry date out of the access log after storing their rollups."""
    name, run = _stored_log(spark, folder, "access_log_expiry")
    return rollups.expire(spark, name, EXPIRY_DATE, *_working_rollups(spark, folder, run), run)


def trace_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored request with one of the searched source ids, whichever hours hold them.
    Filters rule out hours before any request is read."""
    name, run = _stored_log(spark, folder, "trace_id_lookup")
    hourly_log.add_id_filters(spark, name, f"{run}/id_filters")
    searched = _access_log(spark, folder).where(F.col("time") >= F.lit(SEARCHED_TIME[0]).cast("timestamp"))
    searched = searched.where(F.col("time") < F.lit(SEARCHED_TIME[1]).cast("timestamp"))
    ids = searched.select(trace_base(F.col("trace_id")).alias("id")).where("id != 'null'")
    return hourly_log.with_ids(spark, name, ids)


# ---- stored access log ----------------------------------------------------------------


def hourly_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour bucket of the stored log, the zero bucket included."""
    return traffic.hourly_request_counts(_access_log(spark, folder))


def method_hourly_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour bucket and HTTP method (null method its own group)."""
    return traffic.method_hourly_request_counts(_access_log(spark, folder))


def status_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour bucket and HTTP status, with each status's share of the hour."""
    return traffic.status_hourly_counts(_access_log(spark, folder))


def hourly_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and path: requests, 4xx and 5xx counts, and the 5xx share."""
    return traffic.hourly_error_rates(_access_log(spark, folder))


def host_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour bucket and gateway host: requests and total bytes in and out."""
    return traffic.host_hourly_traffic(_access_log(spark, folder))


def user_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user (0 for anonymous): requests and first and last request time."""
    return traffic.user_request_counts(_access_log(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every known user's visits: requests with less than 30 minutes between them."""
    return visits.sessions(_access_log(spark, folder), SESSION_GAP_MINUTES)


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the users first seen on a day are active again on each later day."""
    return visits.retention(_access_log(spark, folder))


def top_paths_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested paths of every hour, ties by path."""
    return traffic.top_paths_per_hour(_access_log(spark, folder), TOP_PATHS)


def approx_top_paths_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most requested paths of every day, robust to the hot polling path."""
    return traffic.approx_top_paths_per_day(_access_log(spark, folder), TOP_PATHS)


def approx_distinct_users_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct known users per hour (HLL sketch; exact for small counts)."""
    return traffic.approx_distinct_users_per_hour(_access_log(spark, folder))


def traffic_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and users by hour, method and status, with all subtotals in one report."""
    return traffic.subtotals(_access_log(spark, folder))


def peak_concurrent_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest number of requests in progress at once, per gateway host and hour.
    Reloaded copies count once."""
    return concurrency.hourly_peaks(traffic.reload_copies_removed(_access_log(spark, folder)))


def uri_parameter_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Which query parameters clients send to each path, how often and with how many values."""
    return parameters.usage(_access_log(spark, folder))


def access_log_hour_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One hour of the access log, read in place: the filter reaches the scan, which skips
    other partitions or row groups."""
    return traffic.hour_scan(_access_log(spark, folder), *SCAN_HOUR)


def access_log_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored request's position in its hour: newest first, then by trace id."""
    return traffic.newest_first(_access_log(spark, folder))


def access_log_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored row as one JSON object with all 22 columns, nulls written out."""
    return traffic.to_json_rows(_access_log(spark, folder))


def access_log_reload_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The access log without reloaded copies.  Only the hours that hold copies are
    written."""
    name, run = _stored_log(spark, folder, "access_log_reload_dedup")
    hourly_log.remove_reloaded(spark, name, run)
    return spark.table(name).select(*ACCESS_LOG.fieldNames())


# ---- latency percentiles --------------------------------------------------------------


def hourly_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower latency percentiles of every hour bucket, all methods pooled and
    labelled ``GET``: the rollup the stored percentile table holds."""
    return latency.hourly_percentiles(_access_log(spark, folder), ROLLUP_LABEL)


def method_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower latency percentiles per hour bucket and real request method."""
    return latency.method_percentiles(_access_log(spark, folder))


def path_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower latency percentiles and request counts per hour bucket and path."""
    return latency.path_percentiles(_access_log(spark, folder))


def daily_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower latency percentiles per calendar day bucket, hours pooled."""
    return latency.daily_percentiles(_access_log(spark, folder))


def custom_level_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact lower latency percentiles per hour for caller-chosen levels, one row per level."""
    return latency.custom_level_percentiles(_access_log(spark, folder), CUSTOM_LEVELS)


def hourly_latency_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Find unusually slow hours: each hour's latencies against the same hour of earlier weeks."""
    return latency.hourly_shifts(_access_log(spark, folder))


HISTOGRAM_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in BUCKET]
    + [T.StructField("latency", T.IntegerType()), T.StructField("c", T.LongType())]
)
DAY = ["year", "month", "day"]


def daily_percentiles_from_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Store hourly latency histograms (partitioned by day, keyed by hour and latency),
    then answer daily percentiles from the stored histograms alone.  A month or a year
    of percentiles then costs a scan of small histograms, not of the log."""
    spark = _prepared(spark)
    run = session.new_run_dir(spark, "daily_percentiles_from_histograms")
    path = f"{run}/latency_histograms"
    hist = latency.hourly_histograms(_access_log(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        storage.upsert(spark, hist, path, HISTOGRAM_SCHEMA, BUCKET + ["latency"], DAY)
    finally:
        hist.unpersist()
    return latency.percentiles_from_histograms(storage.read(spark, path, HISTOGRAM_SCHEMA), DAY)


def approx_hourly_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly percentiles for whole-history rollups.  Computed from per-hour latency
    histograms, which are as cheap as a sketch for integer millisecond latencies and
    carry no rank error."""
    return latency.hourly_percentiles(_access_log(spark, folder), None)


def latency_sorted_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored request's zero-based position in its hour by ascending latency."""
    return latency.sorted_positions(_access_log(spark, folder))


def hourly_latency_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of one stored hour, upserted into a working copy of the rollup table.

    Reads that hour of the log in place; the rollup table is partitioned by month and
    only that month is rewritten.  Returns the computed row."""
    spark = _prepared(spark)
    run = session.new_run_dir(spark, "hourly_latency_rollup")
    hour = traffic.one_hour(_access_log(spark, folder), *SCAN_HOUR)
    row = latency.hourly_percentiles(hour, ROLLUP_LABEL).persist()
    try:
        rollup = warehouse.working_copy(spark, folder, tables.RESPONSE_TIME_PERCENTILE, MONTH, run)
        storage.upsert(spark, row, rollup, RESPONSE_TIME_PERCENTILE, PERCENTILE_KEY, MONTH)
        stored = storage.read(spark, rollup, RESPONSE_TIME_PERCENTILE)
        key = storage.partition_filter([SCAN_HOUR + (ROLLUP_LABEL,)], PERCENTILE_KEY)
        computed = latency.hourly_percentiles(hour, ROLLUP_LABEL).select(*PERCENTILE_KEY)
        return stored.where(key).join(computed, PERCENTILE_KEY, "left_semi")
    finally:
        row.unpersist()


def percentile_rollup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge per-method hourly percentiles into a working copy of the stored rollup."""
    spark = _prepared(spark)
    run = session.new_run_dir(spark, "percentile_rollup_upsert")
    rollup = warehouse.working_copy(spark, folder, tables.RESPONSE_TIME_PERCENTILE, MONTH, run)
    fresh = latency.method_percentiles(_access_log(spark, folder)).where(F.col("method").isNotNull())
    fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        storage.upsert(spark, fresh, rollup, RESPONSE_TIME_PERCENTILE, PERCENTILE_KEY, MONTH)
    finally:
        fresh.unpersist()
    return storage.read(spark, rollup, RESPONSE_TIME_PERCENTILE)


def percentile_rollup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which stored hourly percentiles are missing, out of date or without requests."""
    stored = tables.read_table(_prepared(spark), folder, tables.RESPONSE_TIME_PERCENTILE)
    return latency.audit(_access_log(spark, folder), stored)


def rollup_month_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """One month of the stored rollup, newest hour first (reads one month partition)."""
    spark = _prepared(spark)
    stored = warehouse.read_import(spark, folder, tables.RESPONSE_TIME_PERCENTILE, MONTH)
    month = stored.where(storage.partition_filter([ROLLUP_MONTH], MONTH))
    order = Window.partitionBy(*MONTH).orderBy(F.desc("day"), F.desc("hour"), F.asc("method"))
    return month.select(
        *RESPONSE_TIME_PERCENTILE.fieldNames(),
        (F.row_number().over(order) - F.lit(1)).cast("bigint").alias("position"),
    )


# ---- browser families -----------------------------------------------------------------


def user_agent_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour bucket and browser family, with an ``All`` total."""
    return agents.hourly_family_counts(_access_log(spark, folder))


def user_agent_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per day and browser family, with an ``All`` total."""
    return agents.daily_family_counts(_access_log(spark, folder))


def user_agent_ranks_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The stored hourly browser maps as one row per bucket and map entry."""
    return agents.map_entries(tables.read_table(_prepared(spark), folder, tables.USER_AGENT_HOURLY))


def user_agent_month_newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """One month of stored browser maps as entries, each hour's place newest first
    (reads one month partition)."""
    spark = _prepared(spark)
    stored = warehouse.read_import(spark, folder, tables.USER_AGENT_HOURLY, MONTH)
    month = stored.where(storage.partition_filter([ROLLUP_MONTH], MONTH))
    return agents.month_newest_first(month, *ROLLUP_MONTH)


def user_agent_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly family maps from the access log, upserted into a working copy of the
    stored hourly table (each computed hour's map replaces the stored one whole)."""
    spark = _prepared(spark)
    run = session.new_run_dir(spark, "user_agent_hourly_rollup")
    stored = warehouse.working_copy(spark, folder, tables.USER_AGENT_HOURLY, MONTH, run)
    maps = agents.hourly_family_maps(_access_log(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        storage.upsert(spark, maps, stored, USER_AGENT_HOURLY, BUCKET, MONTH)
    finally:
        maps.unpersist()
    return agents.map_entries(storage.read(spark, stored, USER_AGENT_HOURLY))


def user_agent_literal_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert hand-written hourly browser maps into a working copy of the stored table;
    each written hour's map replaces the stored one whole."""
    spark = _prepared(spark)
    run = session.new_run_dir(spark, "user_agent_literal_upsert")
    stored = warehouse.working_copy(spark, folder, tables.USER_AGENT_HOURLY, MONTH, run)
    storage.upsert(spark, agents.literal_maps(spark, LITERAL_MAPS), stored, USER_AGENT_HOURLY, BUCKET, MONTH)
    return agents.map_entries(storage.read(spark, stored, USER_AGENT_HOURLY))


# ---- plain text -----------------------------------------------------------------------


def substring_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files, and how many contain ``a`` and ``b`` (literal, case-sensitive)."""
    return text.substring_line_counts(_text_lines(spark, folder))


def file_substring_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per text file: lines, and how many contain ``a`` and ``b``."""
    return text.file_substring_line_counts(_text_lines(spark, folder))


def text_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every space-separated token of every text line with its position in the line."""
    return text.tokens(_text_lines(spark, folder))


def text_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every space-separated word across all text lines."""
    return text.word_counts(_text_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent words across all text lines, ties by word."""
    return text.top_words(_text_lines(spark, folder), TOP_WORDS)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct words across all text lines (HLL sketch)."""
    return text.approx_distinct_words(_text_lines(spark, folder))
