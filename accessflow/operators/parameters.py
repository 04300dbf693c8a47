"""Query parameters of requested addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BROKEN_ESCAPE = "%(?![0-9A-Fa-f]{2})"


def decoded(text: F.Column) -> F.Column:
    """A name or value of a query with ``+`` and ``%XX`` decoded.

    Text with a broken escape, or whose bytes are not UTF-8, stays wholly as written."""
    pieces = F.split(F.replace(text, F.lit("+"), F.lit(" ")), "%")
    escaped = lambda p: F.concat(F.substring(p, 1, 2), F.hex(F.substring(p, 3, 1 << 30)))
    digits = F.transform(pieces, lambda p, i: F.when(i == 0, F.hex(p)).otherwise(escaped(p)))
    plain = F.try_validate_utf8(F.unhex(F.array_join(digits, "")).cast("string"))
    return (
        F.when(~text.rlike("[%+]"), text)
        .when(text.rlike(_BROKEN_ESCAPE), text)
        .otherwise(F.coalesce(plain, text))
    )


def usage(log: DataFrame) -> DataFrame:
    """Per path and parameter name: requests that send it, their share, and how many values it takes.

    A request that repeats a name counts once.  Rows are summed up per value first, so a busy path
    is small before its distinct values are counted."""
    pieces = F.filter(F.split(F.substring(F.col("uri"), F.instr("uri", "?") + 1, F.length("uri")), "&"), lambda p: p != "")
    at = lambda p: F.instr(p, "=")
    name = lambda p: F.when(at(p) > 0, F.substring(p, F.lit(1), at(p) - 1)).otherwise(p)
    value = lambda p: F.when(at(p) > 0, F.substring(p, at(p) + 1, F.length(p))).otherwise("")
    pairs = F.array_distinct(
        F.transform(pieces, lambda p: F.struct(decoded(name(p)).alias("name"), decoded(value(p)).alias("value")))
    )
    sent = log.where(F.instr("uri", "?") > 0).select("path", pairs.alias("pairs"))
    named = sent.select("path", F.col("pairs.name").alias("names"), F.posexplode("pairs").alias("at", "pair"))
    first = F.array_position("names", F.col("pair.name")) == F.col("at") + 1
    values = named.groupBy("path", "pair.name", "pair.value").agg(F.count_if(first).alias("requests"))
    names = values.groupBy("path", "name").agg(F.sum("requests").alias("requests"), F.count("*").alias("distinct_values"))
    paths = log.groupBy(F.col("path").alias("of_path")).agg(F.count("*").alias("of_requests"))
    return names.join(paths, F.col("path").eqNullSafe(F.col("of_path"))).select(
        "path", "name", "requests", (F.col("requests") / F.col("of_requests")).alias("share"), "distinct_values"
    )
