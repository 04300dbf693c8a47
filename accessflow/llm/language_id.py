"""Language identification by compression.

A text compresses best with a dictionary of its own language.  For every language a
bounded sample of labelled texts becomes a raw-content zstandard dictionary; a text is
compressed with each, in pieces so that a long text does not teach the compressor its own
language, and the smallest total wins.  When the runner-up is almost as small the text
fits no language clearly and is rejected."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 96 << 10
"""Size of a language's dictionary."""
SAMPLE_TEXTS = 400
"""About this many different labelled texts of each language are sampled for its dictionary."""
SAMPLE_CHARS = 4000
"""Most characters that one sampled text gives to a dictionary; a longer one gives ``PARTS`` parts from all over it."""
PARTS = 8
FRAGMENT_WORDS = 3
"""Sampled texts are cut into fragments of this many words and mixed, so that a passage
quoted in texts of several languages gives only short matches."""
PIECE_BYTES = 4096
LEVEL = 6
NARROW = 0.01
"""A text is rejected when the runner-up needs less than this share more bytes."""
UNKNOWN = "und"

Model = dict[str, bytes]
"""Dictionary content by language, the most frequent language first."""


def dictionary(texts: list[str]) -> bytes:
    """Mix the fragments of sampled texts in the order of their checksums."""
    fragments = set()
    for text in texts:
        words = text.lower().split()
        fragments.update(" ".join(words[i : i + FRAGMENT_WORDS]) for i in range(0, len(words), FRAGMENT_WORDS))
    mixed = sorted(fragments, key=lambda f: (zlib.crc32(f.encode()), f))
    return "\n".join(mixed).encode()[:DICTIONARY_BYTES]


def _parts(text: Column) -> Column:
    """What a text gives to a dictionary."""
    size = SAMPLE_CHARS // PARTS
    spread = [F.substring(text, (F.length(text) * i / PARTS).cast("int") + 1, F.lit(size)) for i in range(PARTS)]
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(F.concat_ws(" ", *spread))


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Dictionaries from rows with a text and a language; other rows are skipped.

    Texts are sampled by the hash of the parts that a dictionary can use, at a rate that
    the number of different hashes in each language gives.  The sample is the same in every
    run and bounded however large the input is, and copies neither fill nor thin it."""
    rows = labelled.select(_parts(F.col(text_col)).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("lang is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    found = rows.groupBy("lang", "hash").count().groupBy("lang").agg(F.sum("count").alias("rows"), F.count("*").alias("texts")).collect()
    counts = {r.lang: r.rows for r in found}
    if not counts:
        return {}
    steps = 1 << 30
    rate = F.coalesce(
        *(F.when(F.col("lang") == r.lang, int(min(1, SAMPLE_TEXTS / r.texts) * steps)) for r in found)
    )
    sample = rows.where(F.pmod("hash", F.lit(steps)) < rate).select("lang", "text").distinct().collect()
    by_size = sorted(counts, key=lambda k: (-counts[k], k))
    model = {lang: dictionary([r.text for r in sample if r.lang == lang]) for lang in by_size}
    return {lang: content for lang, content in model.items() if len(content) >= 8}


def _classifier(model: Model):
    packers = {
        lang: zstandard.ZstdCompressor(level=LEVEL, dict_data=d, write_content_size=False)
        for lang, raw in model.items()
        for d in [zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)]
        if not d.precompute_compress(level=LEVEL)
    }

    def classify(text: str | None) -> tuple[str, float, float]:
        if not packers or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        raw = text.lower().encode()
        pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        sizes = {lang: sum(len(p.compress(x)) for x in pieces) for lang, p in packers.items()}
        lang = min(sizes, key=sizes.__getitem__)
        best = sizes.pop(lang)
        second = min(sizes.values(), default=len(raw))
        margin = max(0.0, second / best - 1)
        return lang, margin, margin / (margin + NARROW)

    return classify


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``.

    The score runs from 0 (no margin) towards 1 and is 0.5 at the rejection margin.  A
    text that is null or has no letters gets ``und``, score 0, and is rejected; of equally
    small languages the most frequent one is named.  Input columns with the names
    of new ones are replaced."""
    added = {"lang_pred": pa.string(), "lang_score": pa.float64(), "lang_accepted": pa.bool_()}
    kept = [c for c in docs.columns if c not in added]
    schema = docs.select(*kept).withColumns(
        {"lang_pred": F.lit(""), "lang_score": F.lit(0.0), "lang_accepted": F.lit(True)}
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _classifier(model)
        for batch in batches:
            found = [classify(t) for t in batch.column(text_col).to_pylist()]
            new = [
                pa.array([f[0] for f in found], pa.string()), pa.array([f[2] for f in found], pa.float64()),
                pa.array([f[0] != UNKNOWN and f[1] >= NARROW for f in found], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], [*kept, *added])

    return docs.select(*kept).mapInArrow(run, schema)
