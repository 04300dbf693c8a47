"""Row keys for the access log.

The stored key is (bucket, time, trace_id), and many requests share a time and a null
trace id.  A suffix ``_<n>`` keeps them apart.  It is derived from the row's identity
(file and line, or topic, partition and offset), so loading the same input again yields
the same keys and overwrites instead of duplicating.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IDENTITY_SEPARATOR = "\u001f"


def identity_suffix(*identity: Column) -> Column:
    """A non-negative decimal integer: the first 15 hex digits of md5 over the identity."""
    text = F.concat_ws(IDENTITY_SEPARATOR, *[c.cast("string") for c in identity])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10)


def random_suffix(seed: int | None = None) -> Column:
    """A random signed 32-bit integer, as the original loader drew; reruns duplicate rows."""
    return F.floor((F.rand(seed) - F.lit(0.5)) * F.lit(4294967296.0)).cast("int").cast("string")


def trace_key(trace_id: Column, suffix: Column) -> Column:
    """``<trace_id or 'null'>_<suffix>``."""
    return F.concat(F.coalesce(trace_id, F.lit("null")), F.lit("_"), suffix)


def trace_base(trace_key_col: Column) -> Column:
    """The trace key without its final ``_`` and suffix."""
    return F.regexp_replace(trace_key_col, r"_[^_]*$", "")
