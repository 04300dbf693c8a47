"""What single users do over time: their visits, and the days they come back.

Both reduce the log before anything is gathered by user, so a user with a third of all
requests is a few rows per hour or day by the time the rows of one user meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def known_requests(log: DataFrame) -> DataFrame:
    """Requests with a time by users that are known (0 stands for anonymous ones)."""
    return log.where((F.col("user_id") != 0) & F.col("time").isNotNull())


def slots(log: DataFrame, gap_minutes: int) -> DataFrame:
    """Each user's requests in slots of the gap's length, reduced to their ends.

    Requests in one slot are always less than the gap apart, so they belong to one visit.  Slots
    of different parts of a log can be merged later (``merged_slots``)."""
    gap = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros("time")
    return known_requests(log).groupBy("user_id", (micros - F.pmod(micros, F.lit(gap))).alias("slot")).agg(
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        F.count(F.lit(1)).alias("requests"),
        # Of the paths at one time, the least that is not null.
        F.min(F.struct(micros.alias("at"), F.col("path").isNull().alias("none"), "path")).alias("entry"),
        F.min(F.struct((-micros).alias("at"), F.col("path").isNull().alias("none"), "path")).alias("exit"),
    )


def merged_slots(parts: DataFrame) -> DataFrame:
    """One row per user and slot from the slots of several parts of a log."""
    least = [F.min(c).alias(c) for c in ("first", "entry", "exit")]
    return parts.groupBy("user_id", "slot").agg(*least, F.max("last").alias("last"), F.sum("requests").alias("requests"))


def visits_of(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Join neighbouring slots to visits: less than the gap from one request to the next."""
    in_order = Window.partitionBy("user_id").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap_minutes * 60 * 1_000_000, F.lit(True))
    visits = slots.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(in_order))
    return visits.groupBy("user_id", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"),
        F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("requests").alias("requests"),
        F.min("entry")["path"].alias("entry_path"),
        F.min("exit")["path"].alias("exit_path"),
    ).drop("visit")


def sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: requests of a user with less than the gap between them."""
    return visits_of(slots(log, gap_minutes), gap_minutes)


def retention(log: DataFrame) -> DataFrame:
    """Users by the day they were first seen and the days after it they were active."""
    days = known_requests(log).select("user_id", F.to_date("time").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    return (
        days.withColumn("first_day", first)
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("users"))
    )
