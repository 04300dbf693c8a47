"""Browser-family request counts and the stored ``userAgentRanks`` maps.

Counts for every family come from one aggregation per bucket: ``count`` for ``All``
and one ``count_if`` per family rule.  Families with no requests are left out of the
result; ``All`` is always present.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accessflow.functions.agents import ALL, FAMILY_RULES, browser_family, check_rules
from accessflow.schemas import BUCKET, USER_AGENT_HOURLY


def family_totals(
    log: DataFrame, group: Sequence[str], rules: Sequence[tuple[str, str]] = FAMILY_RULES
) -> DataFrame:
    """Wide form: ``group`` columns, ``All`` and one count column per family."""
    check_rules(rules)
    family = browser_family(F.col("user_agent"), rules)
    return log.groupBy(*group).agg(
        F.count(F.lit(1)).alias(ALL),
        *[F.count_if(family == F.lit(name)).alias(name) for name, _ in rules],
    )


def _entries(rules: Sequence[tuple[str, str]]) -> F.Column:
    names = [ALL] + [name for name, _ in rules]
    return F.filter(
        F.array(*[F.struct(F.lit(n).alias("family"), F.col(n).alias("requests")) for n in names]),
        lambda e: (e["family"] == F.lit(ALL)) | (e["requests"] > 0),
    )


def family_counts(
    log: DataFrame, group: Sequence[str], rules: Sequence[tuple[str, str]] = FAMILY_RULES
) -> DataFrame:
    """Long form: one row per group and family present, ``All`` always."""
    wide = family_totals(log, group, rules)
    return wide.select(*group, F.inline(_entries(rules)))


def hourly_family_counts(log: DataFrame, rules=FAMILY_RULES) -> DataFrame:
    return family_counts(log, BUCKET, rules)


def daily_family_counts(log: DataFrame, rules=FAMILY_RULES) -> DataFrame:
    return family_counts(log, ["year", "month", "day"], rules)


def hourly_family_maps(log: DataFrame, rules=FAMILY_RULES) -> DataFrame:
    """The stored shape: bucket and ``userAgentRanks`` map<family, count>."""
    wide = family_totals(log, BUCKET, rules)
    return wide.select(*BUCKET, F.map_from_entries(_entries(rules)).alias("userAgentRanks"))


def map_entries(table: DataFrame) -> DataFrame:
    """One row per stored row and map entry; null or empty maps give no rows."""
    return table.select(
        *BUCKET, F.explode(F.col("userAgentRanks")).alias("family", "requests")
    )


def month_newest_first(table: DataFrame, year: int, month: int) -> DataFrame:
    """One month's map entries with the row's place by descending day and hour.

    Only rows with a non-empty map take a place; a month has at most 744 hours, so the
    window over one month partition is small."""
    rows = table.where(
        (F.col("year") == year)
        & (F.col("month") == month)
        & (F.coalesce(F.size("userAgentRanks"), F.lit(0)) > 0)
    )
    order = Window.partitionBy("year", "month").orderBy(F.desc("day"), F.desc("hour"))
    placed = rows.withColumn("position", (F.row_number().over(order) - F.lit(1)).cast("bigint"))
    return placed.select(
        *BUCKET, F.explode("userAgentRanks").alias("family", "requests"), "position"
    )


def literal_maps(spark, rows: Sequence[tuple[int, int, int, int, dict[str, int]]]) -> DataFrame:
    """Hand-written bucket rows with a family map, typed as the stored table."""
    for *_, ranks in rows:
        if any(k is None for k in ranks):
            raise ValueError("map keys must not be null")
    return spark.createDataFrame([tuple(r[:4]) + (dict(r[4]),) for r in rows], USER_AGENT_HOURLY)
