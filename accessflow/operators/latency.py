"""Exact "lower" latency percentiles and sorted positions.

Level ``p`` of a group with ``n`` values is the value at zero-based index
``floor(p * (n - 1) / 100)`` of the values sorted ascending, in double arithmetic,
multiplying before dividing.  No interpolation.

The plan never sorts raw rows.  It counts each distinct (group, latency) pair, with a
map-side partial aggregate, then runs one cumulative window over those counts.  A
group's window partition holds one row per *distinct* latency, so an hour that holds a
third of all requests still fits one task.  Two shuffles, the second one tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessflow.schemas import BUCKET, PERCENTILE_COLUMNS, STANDARD_LEVELS


def level_index(level: float, n: F.Column) -> F.Column:
    """floor(level * (n - 1) / 100) in doubles, multiplying first."""
    return F.floor(F.lit(float(level)) * (n - F.lit(1)).cast("double") / F.lit(100.0))


def value_counts(df: DataFrame, keys: Sequence[str], value: str = "latency") -> DataFrame:
    """(keys, value, c): the histogram of ``value`` per group; nulls are dropped."""
    return df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))


def with_cumulative(hist: DataFrame, keys: Sequence[str], value: str = "latency") -> DataFrame:
    """Adds ``n`` (group size) and ``cum`` (rows with value <= this one)."""
    ordered = Window.partitionBy(*keys).orderBy(value)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return hist.select(
        *keys,
        value,
        F.sum("c").over(whole).alias("n"),
        F.sum("c").over(running).alias("cum"),
    )


def lower_percentiles_from_counts(
    hist: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float] = STANDARD_LEVELS,
    names: Sequence[str] = PERCENTILE_COLUMNS,
    value: str = "latency",
    count_name: str | None = None,
) -> DataFrame:
    """Percentiles from a (keys, value, c) histogram; see the module docstring."""
    if len(levels) != len(names):
        raise ValueError("levels and names differ in length")
    cum = with_cumulative(hist, keys, value)
    picks = [
        F.min(F.when(F.col("cum") > level_index(p, F.col("n")), F.col(value))).alias(name)
        for p, name in zip(levels, names)
    ]
    extra = [F.max("n").alias(count_name)] if count_name else []
    return cum.groupBy(*keys).agg(*extra, *picks)


def lower_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float] = STANDARD_LEVELS,
    names: Sequence[str] = PERCENTILE_COLUMNS,
    value: str = "latency",
    count_name: str | None = None,
) -> DataFrame:
    """One row per group with rows: ``keys``, optionally the row count, one column per level."""
    return lower_percentiles_from_counts(
        value_counts(df, keys, value), keys, levels, names, value, count_name
    )


def hourly_percentiles(log: DataFrame, label: str | None = "GET") -> DataFrame:
    """Per hour bucket, all methods pooled; ``method`` is the constant label.

    The label is not a filter: the stored rollup names every pooled row ``GET``."""
    out = lower_percentiles(log, BUCKET)
    if label is None:
        return out
    return out.select(*BUCKET, F.lit(label).alias("method"), *PERCENTILE_COLUMNS)


def method_percentiles(log: DataFrame) -> DataFrame:
    """Per hour bucket and real method (case-sensitive, null its own group)."""
    return lower_percentiles(log, BUCKET + ["method"])


def audit(log: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare stored per-method percentiles with those of the log, key by key.

    ``state`` is ``missing`` (not stored), ``orphaned`` (no requests), ``current`` or
    ``stale``; a stored null equals nothing.  ``requests`` counts the log's rows."""
    key = BUCKET + ["method"]
    computed = lower_percentiles(log, key, count_name="requests").where(F.col("method").isNotNull())
    computed = computed.select(*key, F.struct(*PERCENTILE_COLUMNS).alias("fresh"), "requests")
    held = stored.select(*key, F.struct(*PERCENTILE_COLUMNS).alias("held"))
    same = F.lit(True)
    for name in PERCENTILE_COLUMNS:
        same = same & F.coalesce(F.col("fresh")[name] == F.col("held")[name], F.lit(False))
    state = (
        F.when(F.col("held").isNull(), "missing").when(F.col("fresh").isNull(), "orphaned")
        .when(same, "current").otherwise("stale")
    )
    return computed.join(held, key, "full").select(
        *key, state.alias("state"), F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests")
    )


def path_percentiles(log: DataFrame) -> DataFrame:
    """Per hour bucket and path, with the group's request count."""
    out = lower_percentiles(log, BUCKET + ["path"], count_name="requests")
    return out.select(*BUCKET, "path", F.col("requests").cast("bigint"), *PERCENTILE_COLUMNS)


def daily_percentiles(log: DataFrame) -> DataFrame:
    """Per (year, month, day), hours pooled; the zero bucket is day 0, 0, 0."""
    return lower_percentiles(log, ["year", "month", "day"])


def level_name(level: float) -> str:
    return "lvl_" + repr(float(level)).replace(".", "_").replace("-", "m")


def custom_level_percentiles(log: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Long form: one row per hour bucket and caller-given level, with its latency."""
    levels = [float(x) for x in levels]
    if any(not 0.0 <= x <= 100.0 for x in levels):
        raise ValueError("levels must lie in [0, 100]")
    names = [level_name(x) for x in levels]
    wide = lower_percentiles(log, BUCKET, levels, names)
    pairs = F.array(
        *[F.struct(F.lit(x).alias("level"), F.col(n).alias("latency")) for x, n in zip(levels, names)]
    )
    return wide.select(*BUCKET, F.inline(pairs))


POSITION_CHUNK = 65536
"""Largest run of equal-latency positions one generated row expands to."""


def sorted_positions(log: DataFrame, chunk: int = POSITION_CHUNK) -> DataFrame:
    """Every row's zero-based position in its hour, by ascending latency.

    Positions come from the per-hour histogram rather than a sort of raw rows: the rows
    with latency ``v`` take positions ``cum - c .. cum - 1``, and ties are
    interchangeable.  A run of equal latencies is cut into chunks of at most ``chunk``
    positions, and the chunks are rebalanced, so a hot value in a hot hour spreads over
    many tasks instead of expanding inside one."""
    hist = value_counts(log, BUCKET)
    ordered = Window.partitionBy(*BUCKET).orderBy("latency")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select(*BUCKET, "latency", "c", F.sum("c").over(running).alias("cum"))
    first = F.col("cum") - F.col("c")
    size = F.lit(int(chunk))
    chunks = cum.select(
        *BUCKET,
        "latency",
        "cum",
        F.explode(F.sequence(first, F.col("cum") - F.lit(1), size)).alias("start"),
    ).hint("rebalance")
    last = F.least(F.col("start") + size, F.col("cum")) - F.lit(1)
    return chunks.select(
        *BUCKET,
        F.explode(F.sequence(F.col("start"), last)).alias("position"),
        "latency",
    )


def hourly_histograms(log: DataFrame) -> DataFrame:
    """(hour bucket, latency, c): the mergeable summary behind every rollup.  Small:
    one row per distinct latency per hour."""
    return value_counts(log, BUCKET)


def percentiles_from_histograms(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact percentiles of coarser groups (days, months) by adding hourly histograms."""
    merged = hist.groupBy(*keys, "latency").agg(F.sum("c").alias("c"))
    return lower_percentiles_from_counts(merged, keys)


SHIFTS = "year int, month int, day int, hour int, requests long, baseline_requests long, slower double, faster double"


def _shifts(rows: pa.Table) -> pa.Table:
    """Compare the hours of one weekday hour, in order of date, each with all before it."""
    rows = rows.sort_by("date")
    latencies, slots = np.unique(rows["latency"].to_numpy(), return_inverse=True)
    counts, days = rows["requests"].to_numpy(), rows["date"].to_numpy()
    starts = np.flatnonzero(np.r_[True, days[1:] != days[:-1]])
    earlier, found = np.zeros(len(latencies), np.int64), []
    for a, b in zip(starts, [*starts[1:], len(days)]):
        hour = np.bincount(slots[a:b], counts[a:b], len(latencies)).astype(np.int64)
        if earlier.any():
            n, m = int(hour.sum()), int(earlier.sum())
            ahead = np.cumsum(earlier) / m - np.cumsum(hour) / n
            found.append((a, n, m, max(0.0, float(ahead.max())), max(0.0, float(-ahead.min()))))
        earlier += hour
    at = [f[0] for f in found]
    columns = [rows[c].take(pa.array(at, pa.int64())) for c in BUCKET]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    return pa.table([*columns, *(pa.array([f[i + 1] for f in found], t) for i, t in enumerate(types))],
                    names=[*BUCKET, "requests", "baseline_requests", "slower", "faster"])


def hourly_shifts(log: DataFrame) -> DataFrame:
    """How far each hour's latencies depart from those of the same weekday and hour in earlier weeks.

    ``slower`` and ``faster`` are the largest gaps between the two cumulative shares, from 0 (equal) to 1
    (apart).  Requests are counted per hour and latency first; what is compared in one place is
    the counts of one weekday hour, which do not grow with traffic.  Hours without a real date
    or without an earlier week give no row."""
    counts = log.groupBy(*BUCKET, "latency").agg(F.count("*").alias("requests"))
    date = F.format_string("%04d-%02d-%02d", "year", "month", "day").try_cast("date")
    dated = counts.withColumn("date", date).where("date is not null and latency is not null")
    return dated.groupBy(F.dayofweek("date"), "hour").applyInArrow(_shifts, SHIFTS)
