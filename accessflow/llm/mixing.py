"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source's documents stand in a shuffled queue, and the queue is repeated as often as
documents may be used.  A document is served at its virtual finish time: the words of its
source up to and including it, divided by the source's target.  Serving all queues in the
order of these times keeps every source near its share at any moment, so the mix is
simply cut off where the total budget is spent.

Both running sums, within a source and over the whole mix, come from range-partitioned rows and
a small table of partition totals, so a source with a third of all documents is many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accessflow import session
from accessflow.operators.joins import join_lookup
from accessflow.operators.positions import positions_within

WORD = r"[^\x20\x09-\x0D]+"


def running_total(rows: DataFrame, group: Sequence[str], order: Sequence[Column], size: str) -> DataFrame:
    """Add ``through``: the sum of ``size`` over a group's rows up to and including this one.

    The columns of ``group`` are not null.  Each task sums up its sorted rows; what earlier
    partitions hold of the group comes from one total per partition and group."""
    keys = [F.col(c) for c in group]
    ranged = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    schema = rows.withColumns({"_part": F.lit(0), "_end": F.lit(0).cast("long")}).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            ends = total + np.cumsum(batch.column(size).to_numpy())
            total = int(ends[-1]) if len(ends) else total
            new = [pa.array(np.full(len(ends), part, np.int32)), pa.array(ends, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], schema.fieldNames())

    summed = session.materialized(ranged.mapInArrow(add, schema), "running-total")
    spans = summed.groupBy(*group, "_part").agg(F.sum(size).alias("_held"), F.min(F.col("_end") - F.col(size)).alias("_start"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_held").over(earlier), F.lit(0))).drop("_held")
    through = F.col("_end") - F.col("_start") + F.col("_before")
    return join_lookup(summed, spans, [*group, "_part"]).withColumn("through", through).drop("_part", "_end", "_start", "_before")


def fair_rate(sources: DataFrame, budget: float) -> float:
    """Words per unit of weight, such that all sources together give ``budget`` words although none
    gives more than its ``most``: what a full source cannot take is shared by the others."""
    rate = 0.0
    while True:
        full = F.col("most") <= rate * F.col("weight")
        taken, weights = sources.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        if not weights:
            return rate
        shared = (budget - (taken or 0)) / weights
        if shared <= rate:
            return rate
        rate = shared


def mix_sources(
    docs: DataFrame, weights: Sequence[int], percent: int, most_uses: int = 2, seed: int = 7,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """How often each document is used in a mix of ``percent`` of all words.

    Sources in code-point order, null last, take the weights in turn.  No source is used more than
    ``most_uses`` times over; the words it lacks are shared by weight among the others.

    Returns one row per row of ``docs``: ``id``, ``source``, ``size`` (words), ``source_size``, ``target``
    (words that the source should give), ``uses`` and ``finish``, the virtual time of the first use (null in a
    source without words).  Null texts have no words.  The queue's order depends on ids, sizes and the seed, so a second run gives the same mix."""
    source = F.coalesce(F.concat(F.lit("0"), F.col(source_col)), F.lit("1"))
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), source.alias("source"), size.alias("size"))
    turn = F.xxhash64(F.lit(seed), "id")
    queued = running_total(rows.withColumn("turn", turn), ["source"], [F.col("turn"), F.col("id"), F.col("size")], "size")

    sizes = positions_within(queued.groupBy("source").agg(F.sum("size").alias("source_size")), [], [F.col("source")])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    sources = session.materialized(
        sizes.select("source", "source_size", weight.alias("weight"), (most_uses * F.col("source_size")).alias("most")), "sources"
    )
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    target = F.least(F.col("most").cast("double"), fair_rate(sources, budget) * F.col("weight"))
    placed = queued.join(sources.select("source", "source_size", target.alias("target")), "source")

    finish = lambda use: F.try_divide(F.col("through") + use * F.col("source_size"), F.col("target"))
    served = placed.where("size > 0").select(
        "source", "id", "size", F.explode(F.array(*(finish(use) for use in range(most_uses)))).alias("finish")
    )
    mixed = running_total(served, [], [F.col("finish"), F.col("source"), F.col("id")], "size")
    spent = mixed.where(F.col("through") > budget).agg(F.min("finish")).first()[0]
    in_time = lambda use: (F.col("size") > 0) & (finish(use) < (spent or float("inf")))
    uses = sum((F.when(in_time(use), 1).otherwise(0) for use in range(most_uses)), F.lit(0))
    return placed.select(
        "id", F.when(F.col("source") != "1", F.substring("source", 2, 1 << 30)).alias("source"), "size", "source_size", "target",
        uses.cast("int").alias("uses"), finish(0).alias("finish"),
    )
