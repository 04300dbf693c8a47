"""Importance resampling: draw the documents that look most like a target collection.

A text's features are its words and pairs of neighbouring words, hashed into buckets.  A
bucket's gain is the log ratio of its share in the target to its share in the corpus, a
document's weight is the mean gain of its features, and documents are drawn without
replacement by weight plus Gumbel noise.

Words never span a newline, so texts are cut into lines and equal lines are one: the features
of a distinct line are computed and stored once, counted as often as the line occurs,
and summed up once when the gains are known.  Only the pairs that span two lines belong to
a document and are kept with it.  Lines are pre-aggregated before they are shuffled; what documents
and lines exchange afterwards are 16-byte keys.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accessflow import session
from accessflow.operators.positions import positions_within

BUCKETS = 10_000
"""Feature buckets; at most 65,536, because buckets are stored in two bytes."""
WORDS_AT_ONCE_BYTES = 4 << 20
"""A longer line is taken apart in pieces of this size, so that its words fit in memory."""

LINES = "key binary, times long, n_features long, buckets binary"
REFERENCES = "id long, keys array<struct<key:binary,times:long>>, n_features long, buckets binary"

_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_CLEAN = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)
"""Lower-cases ASCII letters and turns all bytes that are not part of words into spaces."""


def _pairs(first: list[bytes], second: list[bytes]) -> Iterator[int]:
    """Checksums of ``first second`` for words that stand next to each other."""
    return map(crc32, second, map(crc32, repeat(b" "), map(crc32, first)))


def _bucketed(checksums: list[int]) -> np.ndarray:
    return (np.array(checksums, np.uint32) % BUCKETS).astype("<u2")


def line_buckets(line: bytes) -> bytes:
    """The buckets of a line's words and word pairs, two bytes each."""
    clean, at, last, found = line.translate(_CLEAN), 0, [], []
    while at < len(clean):
        end = len(clean) if len(clean) - at <= WORDS_AT_ONCE_BYTES else clean.find(b" ", at + WORDS_AT_ONCE_BYTES)
        words = clean[at : end if end >= 0 else len(clean)].split()
        at = end if end >= 0 else len(clean)
        joined = last + words
        found.append(_bucketed([*map(crc32, words), *_pairs(joined[:-1], joined[1:])]))
        last = joined[-1:]
    return b"".join(x.tobytes() for x in found)


def seam_buckets(lines: list[bytes]) -> bytes:
    """The buckets of the pairs that the last word of a line makes with the next line's first."""
    full = [x for x in (line.translate(_CLEAN).strip() for line in lines) if x]
    last, first = [x.rsplit(None, 1)[-1] for x in full[:-1]], [x.split(None, 1)[0] for x in full[1:]]
    return _bucketed(list(_pairs(last, first))).tobytes()


def _key(line: bytes) -> bytes:
    return blake2b(line, digest_size=16).digest()


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [x.encode() for x in batch.column("line").to_pylist()]
        found = [line_buckets(x) for x in lines]
        yield pa.RecordBatch.from_arrays([
            pa.array(map(_key, lines), pa.binary()), batch.column("times"),
            pa.array([len(b) // 2 for b in found], pa.int64()), pa.array(found, pa.binary()),
        ], ["key", "times", "n_features", "buckets"])


def _refer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, seams = [], []
        for text in batch.column("text").to_pylist():
            lines = [x for x in text.encode().split(b"\n") if x]
            keys.append([{"key": k, "times": n} for k, n in Counter(map(_key, lines)).items()])
            seams.append(seam_buckets(lines))
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(keys, pa.list_(pa.struct({"key": pa.binary(), "times": pa.int64()}))),
            pa.array([len(b) // 2 for b in seams], pa.int64()), pa.array(seams, pa.binary()),
        ], ["id", "keys", "n_features", "buckets"])


def distinct_lines(texts: DataFrame) -> DataFrame:
    """Every different line of ``text`` with its occurrences and the buckets of its features."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")
    return lines.groupBy("line").agg(F.count("*").alias("times")).mapInArrow(_profile, LINES)


def references(texts: DataFrame) -> DataFrame:
    """For every row of ``id`` and ``text``, the keys of its lines and the pairs that span two."""
    return texts.select("id", "text").mapInArrow(_refer, REFERENCES)


def bucket_counts(rows: DataFrame) -> np.ndarray:
    """How often every bucket occurs in ``buckets``, each row counted ``times`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for times, found in zip(batch.column("times").to_pylist(), batch.column("buckets").to_pylist()):
                np.add.at(total, np.frombuffer(found, "<u2"), times)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    counted = rows.select("times", "buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of every bucket's share in the target and in the corpus, rounded
    down; every bucket counts once more than it occurs."""
    corpus_size, target_size = (float(x.sum() + BUCKETS) for x in (corpus, target))
    ratios = [(t + 1.0) * corpus_size / ((s + 1.0) * target_size) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([floor(1000 * log(r)) for r in ratios], np.int64)


def _with_gain(rows: DataFrame, gain: np.ndarray) -> DataFrame:
    """Replace ``buckets`` by ``gain``, the sum of their gains."""
    kept = [c for c in rows.columns if c != "buckets"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [int(gain[np.frombuffer(b, "<u2")].sum()) for b in batch.column("buckets").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(sums, pa.int64())], [*kept, "gain"])

    return rows.mapInArrow(add, rows.select(*kept).withColumn("gain", F.lit(0).cast("long")).schema)


def noise(id_text: Column, seed: int) -> Column:
    """1000 times a Gumbel-distributed number that depends on the id and the seed only."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_text), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Weigh every document by its likeness to ``target`` and draw ``percent`` of those with at
    least ``min_words`` words.

    Returns one row per row of ``docs``: ``id``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1
    for the best drawn document; null if not drawn).  Null texts count as empty, and texts without words have weight 0.
    Of equal scores the smaller id is drawn, null ids last.  An empty target leaves all
    documents with the weights that rare features give them."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    wanted = target.select(F.lit(None).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    lines = session.materialized(distinct_lines(texts), "distinct-lines")
    seams = session.materialized(references(texts).withColumn("row", F.monotonically_increasing_id()), "line-references")
    once = F.lit(1).cast("long").alias("times")
    gain = gains(
        bucket_counts(lines) + bucket_counts(seams.select(once, "buckets")),
        bucket_counts(distinct_lines(wanted)) + bucket_counts(references(wanted).select(once, "buckets")),
    )
    held = _with_gain(seams, gain).select("row", "id", "n_features", "gain", F.explode_outer("keys").alias("line"))
    known = _with_gain(lines.drop("times"), gain).select(
        "key", F.col("n_features").alias("line_features"), F.col("gain").alias("line_gain")
    )
    part = lambda c: F.coalesce(F.sum(F.col("line.times") * F.col(c)), F.lit(0))
    weighed = held.join(known, F.col("line.key") == F.col("key"), "left").groupBy("row", "id", "n_features", "gain").agg(
        part("line_features").alias("line_features"), part("line_gain").alias("line_gain")
    )
    n = F.col("n_features") + F.col("line_features")
    weighed = weighed.select("id", n.alias("n_features"), (F.col("gain") + F.col("line_gain")).alias("gain"))
    weight = F.when(F.col("n_features") > 0, F.floor(F.col("gain") / F.col("n_features"))).otherwise(0)
    scored = weighed.select(
        "id", "n_features", weight.alias("weight"), (F.col("n_features") >= 2 * min_words - 1).alias("eligible")
    ).withColumn("score", F.col("weight") + noise(F.coalesce(F.col("id").cast("string"), F.lit("")), seed))
    placed = positions_within(
        scored, [], [F.col("eligible").desc(), F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("n_features").asc()]
    )
    drawn = placed.where("eligible").count() * percent // 100
    rank = F.when(F.col("eligible") & (F.col("position") < drawn), F.col("position") + 1)
    return placed.select("id", "n_features", "weight", "score", rank.alias("rank"))
