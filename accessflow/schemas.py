"""One StructType per stored table, plus the column groups the jobs share."""

from pyspark.sql import types as T

BUCKET = ["year", "month", "day", "hour"]
"""Hour bucket columns; the partition key of the access log."""

MONTH = ["year", "month"]
"""Partition key of the hourly rollup tables."""

ACCESS_LOG_KEY = BUCKET + ["time", "trace_id"]

ACCESS_LOG = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("app_type", T.StringType()),
        T.StructField("bytes_in", T.IntegerType()),
        T.StructField("bytes_out", T.IntegerType()),
        T.StructField("host", T.StringType()),
        T.StructField("latency", T.IntegerType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("referer", T.StringType()),
        T.StructField("remote_ip", T.StringType()),
        T.StructField("response_code", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("trace_id", T.StringType()),
    ]
)
ACCESS_LOG_COLUMNS = [f.name for f in ACCESS_LOG.fields]

PERCENTILE_COLUMNS = [
    "perc100",
    "perc999",
    "perc995",
    "perc99",
    "perc95",
    "perc75",
    "perc50",
    "perc25",
    "perc5",
    "perc1",
]
"""Columns of the stored rollup, one per percentile level, highest level first."""
STANDARD_LEVELS = [100.0, 99.9, 99.5, 99.0, 95.0, 75.0, 50.0, 25.0, 5.0, 1.0]
"""Percentile levels of the stored rollup, in the order of PERCENTILE_COLUMNS."""

RESPONSE_TIME_PERCENTILE = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in BUCKET]
    + [T.StructField("method", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in PERCENTILE_COLUMNS]
)
PERCENTILE_KEY = BUCKET + ["method"]

USER_AGENT_HOURLY = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in BUCKET]
    + [T.StructField("userAgentRanks", T.MapType(T.StringType(), T.LongType()))]
)

LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
"""Raw text: one row per line of a file (gateway logs and plain text alike)."""

MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
"""A message topic record with key and value decoded as text."""

REJECTS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

STREAM_REJECTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
