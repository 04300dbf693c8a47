"""From raw gateway log lines to typed, hour-bucketed access log rows.

One pass decodes every marked line: the JSON object is parsed once (a generator keeps
the optimizer from copying the parse into later filters), numbers are coerced, the time
is read and the first reject reason, if any, is attached.  Accepted rows, rejects,
field views and the quality report are all projections of that one decoded frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow.functions import jsonlog, keys, times
from accessflow.schemas import ACCESS_LOG_COLUMNS, BUCKET

RAW = "_raw"
LOCAL = "_local_time"
INSTANT = "_instant"
ISO = "_iso_time"


def marked_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines whose raw text contains the marker anywhere, case-sensitively."""
    return lines.where(jsonlog.has_marker(F.col(value)))


def decode(
    lines: DataFrame,
    identity: Sequence[str] = ("file_name", "line_no"),
    value: str = "value",
    only_marked: bool = True,
    suffix: str = "identity",
) -> DataFrame:
    """Decode log lines.

    Returns the input columns plus ``marked``, the 22 access log columns, ``time_text``,
    ``source_trace_id``, ``reason`` (null for a loadable line) and ``numbers_ok`` (a
    marked, well-formed line whose numeric fields all convert, whatever its time).  With ``only_marked`` unmarked lines are
    dropped before parsing; otherwise they are kept, unparsed, with ``marked`` false.
    ``suffix`` is ``identity`` (deterministic, from the identity columns) or ``random``.
    """
    passthrough = [F.col(c) for c in lines.columns]
    val = F.col(value)
    if only_marked:
        base = marked_lines(lines, value).withColumn("marked", F.lit(True))
        to_parse = val
    else:
        base = lines.withColumn("marked", jsonlog.has_marker(val))
        to_parse = F.when(F.col("marked"), val)
    raw_struct = F.struct(jsonlog.parse_raw(to_parse).alias(RAW))
    parsed = base.select(*passthrough, F.col("marked"), F.inline(F.array(raw_struct)))

    raw = F.col(RAW)
    converted = {f: jsonlog.lenient_number(raw[f], "int") for f in jsonlog.INT_FIELDS}
    converted.update({f: jsonlog.lenient_number(raw[f], "bigint") for f in jsonlog.BIGINT_FIELDS})
    typed = parsed.select(
        *passthrough,
        F.col("marked"),
        raw,
        *[expr.alias(name) for name, expr in converted.items()],
        times.iso_text(raw[jsonlog.TIME_FIELD]).alias(ISO),
    )

    single = jsonlog.is_single_object(val, raw[jsonlog.CORRUPT])
    time_text = raw[jsonlog.TIME_FIELD]
    bad_number = None
    for name in converted:
        cond = jsonlog.number_is_bad(raw[name], F.col(name))
        bad_number = cond if bad_number is None else (bad_number | cond)
    reason = (
        F.when(~F.col("marked"), F.lit(None).cast("string"))
        .when(~single, F.lit("malformed_json"))
        .when(time_text.isNull(), F.lit("missing_time"))
        .when(time_text == "", F.lit("empty_time"))
        .when(bad_number, F.lit("bad_number"))
    )
    local = times.written_local_time(F.col(ISO))
    instant = times.utc_instant(F.col(ISO))
    staged = typed.select(
        *passthrough,
        F.col("marked"),
        raw,
        *[F.col(name) for name in converted],
        reason.alias("reason"),
        (F.col("marked") & single & ~F.coalesce(bad_number, F.lit(False))).alias("numbers_ok"),
        local.alias(LOCAL),
        instant.alias(INSTANT),
    )

    if suffix == "identity":
        tail = keys.identity_suffix(*[F.col(c) for c in identity])
    elif suffix == "random":
        tail = keys.random_suffix()
    else:
        raise ValueError(f"unknown suffix rule {suffix!r}")

    loc, ins = F.col(LOCAL), F.col(INSTANT)
    fields = {
        **{name: F.col(RAW)[name] for name in jsonlog.STRING_FIELDS},
        **{name: F.col(name) for name in converted},
        "time": times.readable_instant(loc, ins),
        "trace_id": keys.trace_key(F.col(RAW)["trace_id"], tail),
    }
    bucket = times.bucket_columns(loc, ins)
    columns: list[Column] = []
    for name in ACCESS_LOG_COLUMNS:
        if name in BUCKET:
            columns.append(bucket[BUCKET.index(name)])
        else:
            columns.append(fields[name].alias(name))
    return staged.select(
        *passthrough,
        F.col("marked"),
        *columns,
        time_text.alias("time_text"),
        F.col(RAW)["trace_id"].alias("source_trace_id"),
        F.col("reason"),
        F.col("numbers_ok"),
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """The 22 access log columns of every marked line that loads."""
    return decoded.where(F.col("marked") & F.col("reason").isNull()).select(*ACCESS_LOG_COLUMNS)


def rejected(decoded: DataFrame, keep: Sequence[str] = ("file_name", "line_no", "value")) -> DataFrame:
    """Marked lines that cannot be loaded, with the raw value and the first reason."""
    return decoded.where(F.col("reason").isNotNull()).select(*keep, "reason")


def parse_fields(decoded: DataFrame) -> DataFrame:
    """Typed input fields of marked, well-formed lines whose numbers convert (any time)."""
    ok = F.col("numbers_ok")
    cols = (
        ["file_name", "line_no", "app_type", "bytes_in", "bytes_out", "host", "latency"]
        + ["method", "path", "referer", "remote_ip", "response_code", "status", "time_text"]
        + ["topic", F.col("source_trace_id").alias("trace_id"), "type", "uri", "user_agent"]
        + ["user_id"]
    )
    return decoded.where(ok).select(*cols)


def time_buckets(decoded: DataFrame) -> DataFrame:
    """Bucket and instant of each marked, well-formed line with a string ``time``."""
    marked = F.from_json(jsonlog.bare_marked(F.col("value")), f"{jsonlog.TIME_FIELD} string", {"allowSingleQuotes": "false"})
    other = jsonlog.is_bare(marked[jsonlog.TIME_FIELD]) | F.col("time_text").rlike(r"^[{\[]")
    unreadable = F.coalesce(F.col("reason").isin("malformed_json", "missing_time"), F.lit(False))
    return decoded.where(F.col("marked") & ~unreadable & ~other).select("file_name", "line_no", "time_text", *BUCKET, "time")


def trace_keys(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("marked") & F.col("reason").isNull()).select("file_name", "line_no", "trace_id")


def reject_summary(decoded_all: DataFrame) -> DataFrame:
    """Per file: lines, marked, loaded, zero-bucket rows and rejects by reason.

    ``decoded_all`` must come from ``decode(..., only_marked=False)`` so unmarked lines
    are counted too.  One aggregation, no join."""
    marked = F.col("marked")
    loaded = marked & F.col("reason").isNull()
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(marked).alias("marked"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(loaded & F.col("time").isNull()).alias("zero_bucket"),
    ] + [F.count_if(F.col("reason") == r).alias(r) for r in jsonlog.REASONS]
    return decoded_all.groupBy("file_name").agg(*aggs)
