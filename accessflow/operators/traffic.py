"""Counts and rankings over the stored access log.

All of these are single aggregations with map-side partial aggregation, so a hot key
(the polling path, the anonymous user 0) is pre-reduced inside every task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessflow.functions import keys
from accessflow.operators.positions import positions_within
from accessflow.schemas import ACCESS_LOG_COLUMNS, BUCKET

DAY = ["year", "month", "day"]


def hourly_request_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("requests"))


def method_hourly_request_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(*BUCKET, "method").agg(F.count(F.lit(1)).alias("requests"))


def status_hourly_counts(log: DataFrame) -> DataFrame:
    """Requests per hour and HTTP status, with the status's share of the hour.

    The hour total is a window over the already-aggregated (hour, status) rows: a
    handful of rows per hour, not the raw requests."""
    counts = log.groupBy(*BUCKET, "status").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy(*BUCKET))
    return counts.select(
        *BUCKET,
        "status",
        "requests",
        (F.col("requests").cast("double") / total.cast("double")).alias("share"),
    )


def hourly_error_rates(log: DataFrame) -> DataFrame:
    """Per hour and path: requests, client errors (4xx), server errors (5xx) and the
    share of requests that failed on the server side."""
    status = F.col("status")
    counts = log.groupBy(*BUCKET, "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((status >= 400) & (status < 500)).alias("client_errors"),
        F.count_if((status >= 500) & (status < 600)).alias("server_errors"),
    )
    return counts.withColumn(
        "server_error_share", F.col("server_errors").cast("double") / F.col("requests").cast("double")
    )


def host_hourly_traffic(log: DataFrame) -> DataFrame:
    return log.groupBy(*BUCKET, "host").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("bytes_in").cast("bigint")).alias("bytes_in"),
        F.sum(F.col("bytes_out").cast("bigint")).alias("bytes_out"),
    )


def user_request_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def top_paths(log: DataFrame, group: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most requested non-null paths per group, ties by path (code point order).

    ``row_number() <= k`` over per-(group, path) counts lets Spark insert a partial
    window-group limit before the shuffle."""
    counts = (
        log.where(F.col("path").isNotNull())
        .groupBy(*group, "path")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    order = Window.partitionBy(*group).orderBy(F.desc("requests"), F.col("path"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        *group, F.col("rank").cast("int"), "path", "requests"
    )


def top_paths_per_hour(log: DataFrame, k: int = 10) -> DataFrame:
    return top_paths(log, BUCKET, k)


TRACKED_PATHS = 10_000
"""Paths that a summary of frequent items keeps.  Counts are then off by less than 0.1 percent of
the rows; a path seen once or twice is dropped before anything is shuffled."""


def approx_top_paths_per_day(log: DataFrame, k: int = 10) -> DataFrame:
    """Daily top paths from mergeable summaries of frequent items.

    Each task sends one summary a day, whatever number of different paths it has read."""
    top = log.where("path is not null").groupBy(*DAY).agg(F.expr(f"approx_top_k(path, {int(k)}, {TRACKED_PATHS})").alias("top"))
    order = F.array_sort(F.transform("top", lambda e: F.struct((-e["count"]).alias("fewer"), e["item"].alias("path"))))
    ranked = top.select(*DAY, F.posexplode(order).alias("at", "entry"))
    return ranked.select(*DAY, (F.col("at") + 1).alias("rank"), "entry.path", (-F.col("entry.fewer")).alias("requests"))


def subtotals(log: DataFrame) -> DataFrame:
    """Requests and distinct known users by hour, method and status, with every subtotal.

    ``by_hour``, ``by_method`` and ``by_status`` tell which columns a row is grouped by, so a null method can be
    told from a total over methods.  The log is read once and summed up per user before it is
    repeated for the eight groupings."""
    users = log.groupBy(F.struct(*BUCKET).alias("bucket"), "method", "status", "user_id").agg(F.count("*").alias("requests"))
    grouped = lambda c: (F.grouping(c) == 0).alias(f"by_{'hour' if c == 'bucket' else c}")
    known = F.when(F.col("user_id") != 0, F.col("user_id"))
    totals = users.cube("bucket", "method", "status").agg(
        *map(grouped, ("bucket", "method", "status")), F.sum("requests").alias("requests"), F.count_distinct(known).alias("users")
    )
    return totals.select("by_hour", "by_method", "by_status", "bucket.*", "method", "status", "requests", "users")


def approx_distinct_users_per_hour(log: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct known users (user_id != 0) per hour with an HLL sketch.

    lg_k = 14 gives about 0.8 % relative standard error; small counts stay exact
    because the sketch keeps individual coupons until it fills.  Hours whose rows are
    all anonymous still appear, with 0."""
    known = F.when(F.col("user_id") != 0, F.col("user_id"))
    return log.groupBy(*BUCKET).agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(known, lg_k)), F.lit(0)
        ).cast("bigint").alias("users")
    )


def one_hour(log: DataFrame, year: int, month: int, day: int, hour: int) -> DataFrame:
    """The rows of one hour bucket.  Plain equality on all four columns lets a table
    partitioned by them read one directory, and any other skip row groups."""
    return log.where(
        (F.col("year") == year)
        & (F.col("month") == month)
        & (F.col("day") == day)
        & (F.col("hour") == hour)
    )


def hour_scan(log: DataFrame, year: int, month: int, day: int, hour: int) -> DataFrame:
    """One hour of the stored log, every column but app_type."""
    return one_hour(log, year, month, day, hour).select(*[c for c in ACCESS_LOG_COLUMNS if c != "app_type"])


def newest_first(log: DataFrame) -> DataFrame:
    """Position of each row within its hour: newest time first, then trace id, nulls
    last.  Positions are computed without sorting a whole hour in one task, so an hour
    holding a large share of all requests still spreads over the cluster."""
    order = [F.col("time").desc_nulls_last(), F.col("trace_id").asc_nulls_last()]
    rows = log.select(*BUCKET, "time", "trace_id")
    return positions_within(rows, BUCKET, order).select(*BUCKET, "time", "trace_id", "position")


def to_json_rows(log: DataFrame) -> DataFrame:
    """Each row as a JSON object with all 22 columns; nulls are written, not omitted."""
    body = F.to_json(
        F.struct(*[F.col(c) for c in ACCESS_LOG_COLUMNS]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"},
    )
    return log.select(*BUCKET, "time", "trace_id", body.alias("json"))


def reload_copies_removed(log: DataFrame) -> DataFrame:
    """Rows equal in every column but the trace suffix reduced to the least trace id.

    A single aggregation over the 21 other columns plus the suffix-free trace id (the
    grouping treats nulls as equal), keeping ``min(trace_id)``."""
    others = [c for c in ACCESS_LOG_COLUMNS if c != "trace_id"]
    return log.groupBy(*others, keys.trace_base(F.col("trace_id")).alias("_base")).agg(
        F.min("trace_id").alias("trace_id")
    ).select(*ACCESS_LOG_COLUMNS)


def duplicated_hours(log: DataFrame) -> DataFrame:
    """Hour buckets that may contain a reloaded copy: two rows with the same hash.

    Rows travel as hashes.  Different rows with equal hashes only name an hour too many."""
    others = [c for c in ACCESS_LOG_COLUMNS if c != "trace_id"]
    row = F.xxhash64(*others, keys.trace_base(F.col("trace_id"))).alias("_row")
    return log.groupBy(*BUCKET, row).count().where("count > 1").select(*BUCKET).distinct()
