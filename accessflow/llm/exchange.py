"""Ask the whole corpus about hashed keys while the texts stay where they are.

Many corpus-wide questions have the form "what do all other documents say about this
hash?": is it there twice, how often in total, in which smallest document.  Moving every
document to find out costs a shuffle of the corpus.  Here the documents are written once
in cells (the rows of one task, in a few parts), and only hashes travel:

1. every cell sends each distinct key once, sorted and Golomb-coded, with a value;
2. the keys' owners merge the lists of all cells and answer each list in its own order;
3. each cell reads its answers beside its texts, without a shuffle of the texts.

A key that a third of all documents share is one key per cell, so no owner gets a hot
group.  Cells, lists and answers are recomputed from written tables when executors are
lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accessflow import session

CELLS_PER_TASK = 8
"""Parts that a task's rows are written in; a cell is held in memory as a whole."""
OWNERS_PER_PARTITION = 2

LISTS = "owner int, cell long, keys binary, vals binary"
ANSWERS = "cell long, owner int, answer binary"
SUMMARY = -1


def encode_sorted(keys: np.ndarray) -> bytes:
    """Golomb-code sorted distinct 64-bit keys: gaps with a power-of-two parameter.

    The quotients are unary in one bit stream; of the remainders, whole bytes are stored
    as such and the bits left over as bit planes."""
    n = len(keys)
    if not n:
        return b""
    gaps = np.diff(keys, prepend=np.uint64(0))
    low = max(0, int(float(gaps.astype(np.float64).mean())).bit_length() - 1)
    unary = np.zeros(int((gaps >> np.uint64(low)).sum()) + n, np.uint8)
    unary[np.cumsum((gaps >> np.uint64(low)).astype(np.int64) + 1) - 1] = 1
    whole, rest = divmod(low, 8)
    tail = gaps >> np.uint64(8 * whole)
    planes = [np.packbits(((tail >> np.uint64(b)) & np.uint64(1)).astype(np.uint8)).tobytes() for b in range(rest)]
    head = np.array([n, low, len(unary)], "<u8").tobytes()
    raw = gaps.astype("<u8").view(np.uint8).reshape(n, 8)[:, :whole].tobytes()
    return b"".join([head, np.packbits(unary).tobytes(), raw, *planes])


def decode_sorted(coded: bytes) -> np.ndarray:
    """The keys that ``encode_sorted`` was given."""
    if not coded:
        return np.zeros(0, np.uint64)
    n, low, bits = (int(x) for x in np.frombuffer(coded, "<u8", 3))
    at = 24
    size = (bits + 7) // 8
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(coded, np.uint8, size, at), count=bits))
    gaps = (np.diff(ends, prepend=-1) - 1).astype(np.uint64) << np.uint64(low)
    at += size
    whole, rest = divmod(low, 8)
    raw = np.zeros((n, 8), np.uint8)
    raw[:, :whole] = np.frombuffer(coded, np.uint8, n * whole, at).reshape(n, whole)
    gaps |= raw.reshape(-1).view("<u8")
    at += n * whole
    for b in range(rest):
        plane = np.unpackbits(np.frombuffer(coded, np.uint8, (n + 7) // 8, at), count=n)
        gaps |= plane.astype(np.uint64) << np.uint64(8 * whole + b)
        at += (n + 7) // 8
    return np.cumsum(gaps, dtype=np.uint64)


def owners(spark: SparkSession) -> int:
    """How many owners share the key space; it grows with the shuffle partitions."""
    return OWNERS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_lists(cell: int, keys: np.ndarray, values: np.ndarray, n_owners: int, spare_bits: int = 0) -> pa.Table:
    """Cut a cell's sorted distinct keys into one coded list per owner.

    ``spare_bits`` low bits, zero in every key, are not sent."""
    owner = ((keys >> np.uint64(32)) * np.uint64(n_owners)) >> np.uint64(32)
    cuts = np.searchsorted(owner, np.arange(n_owners + 1))
    filled = np.flatnonzero(np.diff(cuts))
    spans = [(int(cuts[i]), int(cuts[i + 1])) for i in filled]
    return pa.table({
        "owner": pa.array(filled, pa.int32()),
        "cell": pa.array([cell] * len(filled), pa.int64()),
        "keys": pa.array([encode_sorted(keys[a:b] >> np.uint64(spare_bits)) for a, b in spans], pa.binary()),
        "vals": pa.array([values[a:b].tobytes() for a, b in spans], pa.binary()),
    })


def answer_lists(
    lists: DataFrame,
    value_type: str,
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    summary: Callable[[np.ndarray, np.ndarray], bytes] | None = None,
) -> DataFrame:
    """Merge all lists of each owner and answer them.

    ``merge(slots, values)`` gets, for every received key, the number of its distinct key
    (0, 1, ...) and its value, and returns one answer for each distinct key.
    ``summary(keys, answers)``, if given, adds one row per owner with the cell ``SUMMARY``."""

    def reply(table: pa.Table) -> pa.Table:
        sent = [decode_sorted(x) for x in table["keys"].to_pylist()]
        values = np.concatenate([np.frombuffer(x, value_type) for x in table["vals"].to_pylist()])
        keys, slots = np.unique(np.concatenate(sent), return_inverse=True)
        merged = merge(slots, values)
        parts = [x.tobytes() for x in np.split(merged[slots], np.cumsum([len(x) for x in sent])[:-1])]
        cells, owner = table["cell"].to_pylist(), table["owner"][0].as_py()
        if summary:
            cells.append(SUMMARY)
            parts.append(summary(keys, merged))
        return pa.table({
            "cell": pa.array(cells, pa.int64()),
            "owner": pa.array([owner] * len(cells), pa.int32()),
            "answer": pa.array(parts, pa.binary()),
        })

    return lists.groupBy("owner").applyInArrow(reply, ANSWERS)


def joined_answers(table: pa.Table, value_type: str) -> np.ndarray:
    """A cell's answers in the order of its sorted distinct keys."""
    rows = sorted(zip(table["owner"].to_pylist(), table["answer"].to_pylist()))
    return np.concatenate([np.frombuffer(x, value_type) for _, x in rows] or [np.zeros(0, value_type)])


class Bucketed:
    """Rows written once, bucketed by a column, so that reading or joining them by it needs
    no shuffle.  Use as a context manager: the written copy is removed at the end."""

    def __init__(self, rows: DataFrame, column: str, label: str):
        self.spark = rows.sparkSession
        self.path = session.new_run_dir(self.spark, label)
        self.name = f"bucketed_{uuid.uuid4().hex}"
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # The copy of a corpus lasts as long as the job's shuffles do: it should be small.
        rows.write.bucketBy(buckets, column).option("compression", "zstd").option("path", self.path).saveAsTable(self.name)

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def __enter__(self) -> Bucketed:
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        remove_run_dir(self.spark, self.path)


class Cells(Bucketed):
    """Rows bucketed by ``cell``: the rows of one task, in a few parts."""

    def __init__(self, rows: DataFrame, label: str):
        part = F.monotonically_increasing_id() % CELLS_PER_TASK
        cells = rows.withColumn("cell", F.spark_partition_id().cast("long") * CELLS_PER_TASK + part)
        super().__init__(cells, "cell", f"{label}-cells")


class Scratch:
    """Tables that a job writes for itself.  Use as a context manager: they are removed at
    the end, so a result must be written before."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def materialized(self, df: DataFrame, label: str) -> DataFrame:
        """Write a table and read it back, like ``session.materialized``."""
        self.paths.append(session.new_run_dir(self.spark, label))
        df.write.parquet(self.paths[-1])
        return self.spark.read.schema(df.schema).parquet(self.paths[-1])

    def clear(self) -> None:
        while self.paths:
            remove_run_dir(self.spark, self.paths.pop())

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.clear()


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``session.new_run_dir`` named earlier in this run."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)

