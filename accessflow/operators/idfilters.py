"""Small filters that tell which hours cannot hold a request id.

Every hour has a Bloom filter in blocks of ``WORDS`` numbers of 64 bits: an id belongs to one block and
sets one bit in each of its numbers.  An hour has a power of two of blocks, about ``IDS_PER_BLOCK`` ids
each, so that all hours of one size place an id alike and ids meet filters in an equality join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.functions.keys import trace_base
from accessflow.schemas import BUCKET

IDS_PER_BLOCK = 12
"""At most so many on average: at most one in 300,000 foreign ids passes for a member."""
WORDS = 8
LARGEST = 30
"""An hour has at most 2**30 blocks; one with more ids than fit is read more often than need be."""


def _positions(name: str) -> F.Column:
    """The bit of an id in each number of its block: six bits of a hash for each."""
    hashed = F.xxhash64(F.col(name), F.lit(1))
    return F.array(*(F.shiftrightunsigned(hashed, 6 * i).bitwiseAND(63).cast("int") for i in range(WORDS)))


def _block(name: str) -> F.Column:
    """The block of an id in an hour with ``2**level`` of them."""
    return F.pmod(F.xxhash64(F.col(name), F.lit(3)), F.expr("shiftleft(1L, level)"))


def build(log: DataFrame) -> DataFrame:
    """Filters of the source ids of every hour in ``log``: bucket columns, level, block and bits."""
    ids = log.select(*BUCKET, trace_base(F.col("trace_id")).alias("id")).where("id is not null")
    sizes = ids.groupBy(*BUCKET).agg(F.count("*").alias("n")).select(
        *BUCKET, F.least(F.greatest(F.ceil(F.log2(F.col("n") / IDS_PER_BLOCK)), F.lit(0)), F.lit(LARGEST)).cast("int").alias("level")
    )
    placed = ids.join(sizes, BUCKET).select(*BUCKET, "level", _block("id").alias("block"), _positions("id").alias("at"))
    words = [F.bit_or(F.expr(f"shiftleft(1L, at[{i}])")) for i in range(WORDS)]
    return placed.groupBy(*BUCKET, "level", "block").agg(F.array(*words).alias("bits"))


def may_hold(filters: DataFrame, ids: DataFrame) -> DataFrame:
    """The hours whose filters do not rule out every one of ``ids`` (column ``id``)."""
    levels = filters.select("level").distinct()
    wanted = ids.crossJoin(F.broadcast(levels)).select("level", _block("id").alias("block"), _positions("id").alias("at"))
    held = F.forall(F.zip_with("bits", "at", lambda word, at: F.getbit(word, at) == 1), lambda is_set: is_set)
    return filters.join(wanted, ["level", "block"]).where(held).select(*BUCKET).distinct()
