"""Find benchmark items inside documents by MinHash containment search.

Items are short and documents long, so their sets are compared piece by piece.  Items are
partitioned by size; for every partition a document is cut into overlapping windows of
twice the partition's largest size, which contain any passage of that size whole.  A
signature keeps the smallest shingle hash in each of many bins.  An item and a window that
agree in any bin are candidates, and a candidate is reported only if enough of the item's
shingles really are in the document.  A short item has too few shingles for that: its
neighbours in the text can take all their bins.  It is a candidate wherever one of its
shingles occurs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm.hashing import blocks

SHINGLE = 5
CONTAINED = 0.8
BINS_PER_SHINGLE = 4
"""Bins of a signature for each shingle of the largest item: with so many bins most
shingles of an item are the smallest of their bins, and one is enough to find it."""
SHORT = 8
"""Items of up to this many shingles are looked up by each of them, without windows."""
BLOCK_ITEMS = 20_000
"""Items searched for in one pass over the documents, which bounds what is broadcast."""


@dataclass
class SizeClass:
    """Signatures of items with up to ``largest`` shingles: values and their items.  Those
    of short items are all their shingles."""

    largest: int
    values: np.ndarray
    items: np.ndarray

    @property
    def bins(self) -> int:
        return BINS_PER_SHINGLE * self.largest

    def sharing(self, values: np.ndarray) -> set[int]:
        """Items with any of the values in their signatures."""
        low, high = np.searchsorted(self.values, values), np.searchsorted(self.values, values, "right")
        return {i for a, b in zip(low[high > low], high[high > low]) for i in self.items[a:b].tolist()}


@dataclass
class ItemIndex:
    """Items of one block, partitioned by size."""

    ids: list[int | None]
    shingles: list[np.ndarray]
    classes: list[SizeClass] = field(default_factory=list)
    known: np.ndarray = field(default_factory=lambda: np.zeros(1 << 22, bool))


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each bin that has one."""
    ordered = np.unique(shingles)
    _, first = np.unique(ordered % np.uint64(bins), return_index=True)
    return ordered[first]


def index_items(ids: list[int | None], texts: list[str]) -> ItemIndex:
    """Items with at least SHINGLE words; shorter ones cannot be told from chance."""
    index = ItemIndex([], [])
    for block in blocks(pa.array(texts, pa.string()), lower=True):
        first, hashes = block.windows(SHINGLE)
        text = block.owners[first]
        for i in np.unique(text):
            index.ids.append(ids[block.first + i])
            index.shingles.append(np.unique(hashes[text == i]))
    sizes = np.array([len(s) for s in index.shingles], np.int64)
    for power in np.unique(np.ceil(np.log2(np.maximum(sizes, 1))).astype(int)):
        mine = np.flatnonzero((sizes <= 2**power) & (sizes > 2**power // 2))
        part = SizeClass(2 ** int(power), np.zeros(0, np.uint64), np.zeros(0, np.int64))
        signatures = [index.shingles[i] if part.largest <= SHORT else signature(index.shingles[i], part.bins) for i in mine]
        values = np.concatenate(signatures)
        order = np.argsort(values, kind="stable")
        part.values, part.items = values[order], np.repeat(mine, [len(s) for s in signatures])[order]
        index.classes.append(part)
        index.known[(values >> np.uint64(42)).astype(np.int64)] = True
    return index


def _found(shingles: np.ndarray, index: ItemIndex, threshold: float) -> set[int | None]:
    """Items contained in a document given as its shingle hashes in text order."""
    candidates: set[int] = set()
    distinct = np.unique(shingles)
    for part in index.classes:
        if part.largest <= SHORT:
            candidates |= part.sharing(distinct)
            continue
        hits = np.flatnonzero(np.isin(shingles, part.values))
        # Only windows with a signature value of some item can agree with it.
        starts = np.unique(np.concatenate([hits // part.largest, hits // part.largest - 1])) * part.largest
        for start in starts[starts >= 0] if len(shingles) > part.largest else starts[-1:] * 0:
            candidates |= part.sharing(signature(shingles[start : start + 2 * part.largest], part.bins))
    return {
        index.ids[i] for i in candidates
        if np.isin(index.shingles[i], distinct, assume_unique=True).sum() >= threshold * len(index.shingles[i])
    }


def find_items(
    docs: DataFrame, items: DataFrame, threshold: float = CONTAINED, text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``benchmark_items``: ids of the items that a text contains.

    An item is contained when ``threshold`` of its distinct five-word shingles (A to Z
    lower-cased) are in the text.  Items without an id are found too and stand as one null
    at the end.  Items with a null text or fewer than five words are never found; null
    texts contain nothing.  An input column named ``benchmark_items`` is replaced."""
    spark = docs.sparkSession
    rows = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    kept = [c for c in docs.columns if c != "benchmark_items"]
    out = docs.select(*kept).withColumn("benchmark_items", F.array().cast("array<bigint>"))
    schema = out.schema
    n_blocks = -(-rows.count() // BLOCK_ITEMS)
    for number in range(n_blocks):
        part = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == number).collect()
        shared = spark.sparkContext.broadcast(index_items([r.id for r in part], [r.text for r in part]))
        out = out.mapInArrow(_search(shared, text_col, threshold), schema)
    return out


def _search(shared, text_col: str, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            found = batch.column("benchmark_items").to_pylist()
            for block in blocks(batch.column(text_col), lower=True):
                first, hashes = block.windows(SHINGLE)
                bounds = np.searchsorted(first, block.bounds)
                hit = index.known[(hashes >> np.uint64(42)).astype(np.int64)]
                for i in np.unique(block.owners[first[hit]]):
                    items = _found(hashes[bounds[i] : bounds[i + 1]], index, threshold)
                    if items:
                        found[block.first + i] = sorted({*found[block.first + i], *items}, key=lambda k: (k is None, k))
            columns = [c if n != "benchmark_items" else pa.array(found, pa.list_(pa.int64())) for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return run
