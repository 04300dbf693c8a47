"""Remove passages that repeat an earlier document, by recompression.

Rounds of recompression rename a text: short runs of one word, then pairs of neighbouring
symbols, become new symbols.  Which symbols pair up depends on their names alone, and a
name is a hash of what it stands for, so equal passages get equal symbols in all
documents, except near their ends.  A window of words can only be repeated elsewhere if
every symbol in its middle also occurs in another document.  The symbols' names are
exchanged first; only windows that pass are exchanged, as hashes of their words, to find
the smallest document that has them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm.exchange import LISTS, Cells, answer_lists, joined_answers, key_lists, owners
from accessflow.llm.hashing import Block, blocks, mix

WINDOW = 50
RUN_WORDS = 3
"""Runs of up to this many equal words become one symbol; longer runs stay as words, so
that a window inside a long run looks the same wherever the run ends."""
PAIR_WORDS = (6, 8, 8)
"""Most words that a symbol may stand for after each round of pairing."""
MARGIN = 20
"""Words at either end of a repeated passage whose symbols may depend on what surrounds
it: one symbol for each round, of at most 3, 3, 6 and 8 words."""
NO_ID = np.iinfo(np.int64).max

CLEANED = "id long, kept_text string, n_words long, n_removed long"


def symbols(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols that recompression gives a block's texts."""
    names, starts = block.words, np.arange(len(block.words))
    text = block.owners
    same = np.zeros(len(names), bool)
    same[1:] = (names[1:] == names[:-1]) & (text[1:] == text[:-1])
    heads = np.flatnonzero(~same)
    lengths = np.diff(heads, append=len(names))
    joined = np.repeat((lengths > 1) & (lengths <= RUN_WORDS), lengths)
    keep = ~(joined & same)
    run = np.repeat(lengths, lengths).astype(np.uint64)
    names = np.where(joined, mix(names + run * np.uint64(0xD6E8FEB86659FD93)), names)[keep]
    starts = starts[keep]
    for turn, most in enumerate(PAIR_WORDS):
        if len(names) < 2:
            break
        ends = np.append(starts[1:], len(block.words))
        right = (mix(names + np.uint64(turn + 1)) >> np.uint64(63)).astype(bool)
        pair = ~right[:-1] & right[1:] & (text[starts[:-1]] == text[starts[1:]]) & (ends[1:] - starts[:-1] <= most)
        left = np.flatnonzero(pair)
        names = names.copy()
        names[left] = mix(names[left] * np.uint64(0x9E3779B97F4A7C15) + mix(names[left + 1] + np.uint64(turn)))
        keep = np.ones(len(names), bool)
        keep[left + 1] = False
        names, starts = names[keep], starts[keep]
    return names, starts


def _ids(table: pa.Table) -> np.ndarray:
    return table["id"].fill_null(NO_ID).to_numpy()


def _all(parts: list[np.ndarray], kind: type = np.uint64) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _send_symbols(n_owners: int):
    def send(table: pa.Table) -> pa.Table:
        ids, names, docs = _ids(table), [], []
        for block in blocks(table["text"]):
            found, starts = symbols(block)
            names.append(found)
            docs.append(ids[block.first + block.owners[starts]])
        docs = _all(docs, np.int64)
        # Two different documents show as a change of id between neighbours of a key.
        keys = _all(names)
        order = np.lexsort((docs, keys))
        ordered, doc = keys[order], docs[order]
        head = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else order
        tail = np.append(head[1:], len(keys)) - 1 if len(keys) else head
        seen = np.stack([doc[head], doc[tail]], axis=1).view("V16").reshape(-1)
        return key_lists(table["cell"][0].as_py(), ordered[head], seen, n_owners)

    return send


def _in_two_documents(slots: np.ndarray, seen: np.ndarray) -> np.ndarray:
    span = seen.view(np.int64).reshape(-1, 2)
    n = int(slots.max()) + 1 if len(slots) else 0
    low, high = np.full(n, NO_ID), np.full(n, np.iinfo(np.int64).min)
    np.minimum.at(low, slots, span[:, 0])
    np.maximum.at(high, slots, span[:, 1])
    return low < high


def _smallest(slots: np.ndarray, ids: np.ndarray) -> np.ndarray:
    low = np.full(int(slots.max()) + 1 if len(slots) else 0, NO_ID)
    np.minimum.at(low, slots, ids)
    return low


def _candidates(table: pa.Table, answers: pa.Table, size: int):
    """For every block, the windows whose middle has only symbols of several documents."""
    found = [(b, *symbols(b)) for b in blocks(table["text"])]
    _, slots = np.unique(_all([names for _, names, _ in found]), return_inverse=True)
    shared = joined_answers(answers, "?")[slots]
    at = 0
    for block, names, starts in found:
        alone = np.append(0, np.cumsum(~shared[at : at + len(names)]))
        at += len(names)
        first, hashes = block.windows(size)
        symbol = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(block.words)))
        margin = min(MARGIN, (size - 1) // 2)
        low, high = symbol[first + margin], symbol[first + size - 1 - margin] + 1
        passed = alone[low] == alone[high]
        yield block, first[passed], hashes[passed]


def _send_windows(n_owners: int, size: int):
    def send(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, keys, docs = _ids(table), [], []
        for block, first, hashes in _candidates(table, answers, size):
            keys.append(hashes)
            docs.append(ids[block.first + block.owners[first]])
        keys, slots = np.unique(_all(keys), return_inverse=True)
        return key_lists(table["cell"][0].as_py(), keys, _smallest(slots, _all(docs, np.int64)), n_owners)

    return send


def _clean(size: int):
    def clean(table: pa.Table, both: pa.Table) -> pa.Table:
        kind = both["kind"].to_numpy()
        about_symbols, about_windows = both.filter(pa.array(kind == 0)), both.filter(pa.array(kind == 1))
        ids = _ids(table)
        found = list(_candidates(table, about_symbols, size))
        _, slots = np.unique(_all([h for _, _, h in found]), return_inverse=True)
        smallest = joined_answers(about_windows, "<i8")[slots]
        at, texts, counts, removed = 0, [], [], []
        for block, first, hashes in found:
            earlier = smallest[at : at + len(hashes)] < ids[block.first + block.owners[first]]
            at += len(hashes)
            edges = np.zeros(len(block.words) + 1, np.int64)
            np.add.at(edges, first[earlier], 1)
            np.add.at(edges, first[earlier] + size, -1)
            gone = np.cumsum(edges[:-1]) > 0
            per_text = np.append(0, np.cumsum(gone))[block.bounds]
            raw = block.data.tobytes()
            for i, (a, b) in enumerate(zip(block.bounds, block.bounds[1:])):
                words = raw[block.text_bounds[i] : block.text_bounds[i + 1]].split()
                n = int(per_text[i + 1] - per_text[i])
                if n:
                    words = [w for w, x in zip(words, gone[a:b]) if not x]
                texts.append(b" ".join(words))
                counts.append(b - a)
                removed.append(n)
        return pa.table({
            "id": table["id"].cast(pa.int64()), "kept_text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        })

    return clean


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by ``window`` words that a smaller id's text also has.

    Returns ``id``, ``kept_text`` (the words left, joined by one space), ``n_words`` and
    ``n_removed`` for each row.  Words are compared as they are; windows are judged on the
    input.  A null text has no words; a null id counts as larger than all others, and rows
    with the same id do not remove each other's words.  Windows need 50 words or more for
    the symbols in their middle to be comparable."""
    if window < WINDOW:
        raise ValueError(f"a window needs at least {WINDOW} words")
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    n = owners(spark)
    with Cells(rows, "substring-dedup") as cells:
        grouped = lambda: cells.table().groupBy("cell")
        names = session.materialized(
            answer_lists(grouped().applyInArrow(_send_symbols(n), LISTS), "V16", _in_two_documents), "shared-symbols"
        )
        lists = grouped().cogroup(names.groupBy("cell")).applyInArrow(_send_windows(n, window), LISTS)
        windows = session.materialized(answer_lists(lists, "<i8", _smallest), "smallest-documents")
        both = names.withColumn("kind", F.lit(0)).unionByName(windows.withColumn("kind", F.lit(1)))
        return session.materialized(
            grouped().cogroup(both.groupBy("cell")).applyInArrow(_clean(window), CLEANED), "without-repeats"
        )
