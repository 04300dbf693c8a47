"""Remove long byte strings that occur more than once anywhere in the corpus.

A string of a few hundred bytes can only be repeated if every run of words inside it is.
The corpus is first asked which runs of four words occur once only; windows that contain
one are out.  The windows left, nearly all truly repeated, are counted over the corpus by
their hashes, and every byte that a repeated window covers is removed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm.exchange import LISTS, Cells, answer_lists, joined_answers, key_lists, owners
from accessflow.llm.hashing import Block, blocks, byte_hashes

WINDOW = 400
RUN_WORDS = 4
SAMPLED = np.uint64(2)
"""One run of words in this many is asked about, chosen by its hash."""

CLEANED = "id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _runs(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the sampled word runs of a block."""
    first, hashes = block.windows(RUN_WORDS)
    chosen = hashes % SAMPLED == 0
    return first[chosen], hashes[chosen]


def _all(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *parts])


def _send(cell: int, hashes: np.ndarray, n_owners: int) -> pa.Table:
    """One list entry per distinct hash: whether the cell has it more than once."""
    hashes = np.sort(hashes)
    heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
    return key_lists(cell, hashes[heads], (np.diff(heads, append=len(hashes)) > 1).astype("u1"), n_owners)


def _repeated(slots: np.ndarray, more: np.ndarray) -> np.ndarray:
    return np.bincount(slots, 1 + more) > 1


def _send_runs(n_owners: int):
    def send(table: pa.Table) -> pa.Table:
        return _send(table["cell"][0].as_py(), _all([_runs(b)[1] for b in blocks(table["text"])]), n_owners)

    return send


def _candidates(table: pa.Table, answers: pa.Table, size: int):
    """For every block, start and hash of the windows without a word run of their own."""
    found = [(b, *_runs(b)) for b in blocks(table["text"])]
    _, slots = np.unique(_all([h for _, _, h in found]), return_inverse=True)
    repeated = joined_answers(answers, "?")[slots]
    at = 0
    for block, first, hashes in found:
        alone = np.append(0, np.cumsum(~repeated[at : at + len(hashes)]))
        at += len(hashes)
        n = len(block.data)
        # Runs that start by, and that end by, each byte.  A run counts as inside a window
        # only with a byte to spare on both sides, where its first and last word end.
        begun, over = (np.cumsum(np.bincount(x, minlength=n + 1)) for x in (block.starts[first], block.ends[first + RUN_WORDS - 1]))
        lengths = np.diff(block.text_bounds)
        room = np.repeat(block.text_bounds[1:], lengths) - np.arange(n)
        start = np.flatnonzero(room >= size)
        low, high = begun[start], over[start + size - 1]
        start = start[alone[np.maximum(low, high)] == alone[low]]
        yield block, start, byte_hashes(block, start, size)


def _send_windows(n_owners: int, size: int):
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        return _send(table["cell"][0].as_py(), _all([h for _, _, h in _candidates(table, answers, size)]), n_owners)

    return send


def _clean(size: int):
    def clean(table: pa.Table, both: pa.Table) -> pa.Table:
        kind = both["kind"].to_numpy()
        found = list(_candidates(table, both.filter(pa.array(kind == 0)), size))
        _, slots = np.unique(_all([h for _, _, h in found]), return_inverse=True)
        repeated = joined_answers(both.filter(pa.array(kind == 1)), "?")[slots]
        at, kept, removed, spans = 0, [], [], []
        for block, start, _ in found:
            start, at = start[repeated[at : at + len(start)]], at + len(start)
            edges = np.bincount(start, minlength=len(block.data) + 1) - np.bincount(start + size, minlength=len(block.data) + 1)
            gone = np.cumsum(edges[:-1]) > 0
            for a, b in zip(block.text_bounds, block.text_bounds[1:]):
                mine = gone[a:b]
                kept.append(block.data[a:b][~mine].tobytes())
                removed.append(int(mine.sum()))
                spans.append(int(np.count_nonzero(mine[1:] & ~mine[:-1])) + int(mine[:1].sum()))
        return pa.table({
            "id": table["id"].cast(pa.int64()), "kept": pa.array(kept, pa.binary()),
            "n_bytes": pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
        })

    return clean


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by ``window`` bytes that also start anywhere else.

    Texts are UTF-8 bytes, a null text has none, and no window crosses two texts; an
    occurrence in the same text counts, overlapping or not, and so do repeated rows.
    Windows are judged on the input, so no copy of a repeated string stays.  Returns
    ``id``, ``kept`` (the bytes left, which may split a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (maximal removed runs) for every row."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    n = owners(docs.sparkSession)
    with Cells(rows, "byte-repeats") as cells:
        grouped = lambda: cells.table().groupBy("cell")
        runs = session.materialized(answer_lists(grouped().applyInArrow(_send_runs(n), LISTS), "u1", _repeated), "repeated-runs")
        lists = grouped().cogroup(runs.groupBy("cell")).applyInArrow(_send_windows(n, window), LISTS)
        windows = session.materialized(answer_lists(lists, "u1", _repeated), "repeated-windows")
        both = runs.withColumn("kind", F.lit(0)).unionByName(windows.withColumn("kind", F.lit(1)))
        return session.materialized(
            grouped().cogroup(both.groupBy("cell")).applyInArrow(_clean(window), CLEANED), "without-repeated-bytes"
        )
