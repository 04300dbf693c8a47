"""ISO-8601 times as the gateway writes them.

The hour bucket is the date and hour *as written* (a ``+08:00`` time keeps its local
hour), while ``time`` is the instant in UTC.  Only the forms
``YYYY-MM-DD[THH:MM:SS[.fraction][Z|+HH:MM|+HHMM]]`` naming a real date and time are
read; everything else falls into the bucket 0, 0, 0, 0 with a null time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2}|[+-]\d{4})?)?\z"
"""Accepted spellings.  Spark's own cast is wider (space separator, time-only, ``+08``),
so the text is gated by this pattern before casting."""


def iso_text(text: Column) -> Column:
    """The text if it is one of the accepted spellings, else null."""
    return F.when(text.rlike(ISO_TIME), text)


FAR_OFFSET = r"^(.+)([+-])(19|2[0-3]):?([0-5]\d)\z"
"""Offsets beyond 18 hours, which Spark's own cast refuses."""


def _near(iso: Column) -> Column:
    """The text without a far offset; other texts as they are."""
    return F.when(iso.rlike(FAR_OFFSET), F.regexp_extract(iso, FAR_OFFSET, 1)).otherwise(iso)


def written_local_time(iso: Column) -> Column:
    """The written date and time of an accepted text as a zone-less timestamp, or null
    when it names no real date and time."""
    return _near(iso).try_cast("timestamp_ntz")


def utc_instant(iso: Column) -> Column:
    """The instant of an accepted text in UTC, truncated to milliseconds; no zone means
    UTC.  Relies on the session time zone being UTC (see ``accessflow.session``)."""
    part = lambda i: F.regexp_extract(iso, FAR_OFFSET, i)
    minutes = F.concat(part(2), part(3)).try_cast("bigint") * 60 + F.concat(part(2), part(4)).try_cast("bigint")
    far = F.timestamp_micros(F.unix_micros(_near(iso).try_cast("timestamp")) - minutes * 60_000_000)
    return F.date_trunc("millisecond", F.when(iso.rlike(FAR_OFFSET), far).otherwise(iso.try_cast("timestamp")))


def bucket_columns(local: Column, instant: Column) -> list[Column]:
    """year, month, day, hour from the written time; 0s when it could not be read."""
    readable = local.isNotNull() & instant.isNotNull()
    parts = [
        ("year", F.year(local)),
        ("month", F.month(local)),
        ("day", F.dayofmonth(local)),
        ("hour", F.hour(local)),
    ]
    return [F.when(readable, part).otherwise(F.lit(0)).alias(name) for name, part in parts]


def readable_instant(local: Column, instant: Column) -> Column:
    return F.when(local.isNotNull() & instant.isNotNull(), instant)
