"""Token ids of a corpus in compact binary files, in document order.

A file holds the documents of one range of ids as segments, each a header, the documents'
ids and lengths, the block offsets and the Simple-8b words of all their tokens:

    magic "TOK8", then per segment five little-endian unsigned 64-bit numbers
    (documents, tokens, blocks, words, 0), int64 document ids, uint64 token counts,
    uint32 block offsets (blocks + 1), uint64 words.

Documents are range-partitioned by id, so the files read one after the other hold the
corpus in ascending order of id."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm import shared_files, simple8b
from accessflow.llm.pieces import piece_ids

MAGIC = b"TOK8"
SEGMENT_TOKENS = 1 << 19
"""A segment holds at most this many tokens, or one document, which bounds a reader's memory."""
TEXT_BYTES = 1 << 24
"""Texts of about this size are encoded at a time (a longer text alone)."""
MISSING_ID = np.iinfo(np.int64).min
"""Stands for a null document id."""

FILES = "path string, part int, docs long, tokens long"


def segment(ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """One segment for documents whose tokens follow each other."""
    words, offsets = simple8b.pack(tokens)
    head = np.array([len(ids), len(tokens), len(offsets) - 1, len(words), 0], "<u8")
    columns = (ids.astype("<i8"), lengths.astype("<u8"), offsets.astype("<u4"), words.astype("<u8"))
    return b"".join(x.tobytes() for x in (head, *columns))


def _spans(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs that add up to at most ``most``, or hold one row."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        to = int(np.searchsorted(ends, most + (ends[at - 1] if at else 0), "right"))
        yield at, max(to, at + 1)
        at = max(to, at + 1)


def segments(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and all tokens of every segment of a file."""
    if stream.read(4) != MAGIC:
        raise ValueError("not a token file")
    while head := stream.read(40):
        docs, tokens, blocks, words, _ = (int(x) for x in np.frombuffer(head, "<u8"))
        ids = np.frombuffer(stream.read(8 * docs), "<i8")
        lengths = np.frombuffer(stream.read(8 * docs), "<u8").astype(np.int64)
        offsets = np.frombuffer(stream.read(4 * (blocks + 1)), "<u4")
        packed = np.frombuffer(stream.read(8 * words), "<u8")
        yield ids, lengths, simple8b.unpack(packed, offsets, tokens).astype("<u4")


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize every text, append ``end_id`` and write the files; returns one row a file.

    A null text has only the end id.  Rows with a null id come first; rows with equal ids
    lie next to each other, ordered by text."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_ids(tokenizer)
        written, total = 0, 0
        uri, out = shared_files.create(folder, "tok")
        with out:
            out.write(MAGIC)
            for whole in batches:
                for at, to in _spans(pc.binary_length(whole.column("text")).to_numpy(), TEXT_BYTES):
                    batch = whole.slice(at, to - at)
                    ids = batch.column("id").fill_null(MISSING_ID).to_numpy()
                    tokens, lengths = encoder.encode(batch.column("text"))
                    tokens, lengths = np.insert(tokens, np.cumsum(lengths), end_id), lengths + 1
                    bounds = np.append(0, np.cumsum(lengths))
                    for a, b in _spans(lengths, SEGMENT_TOKENS):
                        out.write(segment(ids[a:b], lengths[a:b], tokens[bounds[a] : bounds[b]]))
                    written, total = written + len(ids), total + len(tokens)
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({
            "path": pa.array([uri]), "part": pa.array([part], pa.int32()),
            "docs": pa.array([written], pa.int64()), "tokens": pa.array([total], pa.int64()),
        })

    return ordered.mapInArrow(run, FILES)


def read_tokens(files: DataFrame, with_tokens: bool = True) -> DataFrame:
    """Documents of written token files: ``id``, ``start`` (tokens of all documents
    before it), ``n_tokens``, ``ids_crc32`` and, if wanted, ``tokens``.

    ``files`` is what ``write_tokens`` returned, stored: one row for each file."""
    spark = files.sparkSession
    listed, before = [], 0
    for f in files.orderBy("part").collect():
        if f.docs:
            listed.append((f.path, before))
        before += f.tokens
    schema = "id long, start long, n_tokens long, ids_crc32 long" + ", tokens array<int>" * with_tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                with shared_files.open_stream(path) as stream:
                    for ids, lengths, tokens in segments(stream):
                        bounds = np.concatenate([[0], np.cumsum(lengths)])
                        raw = memoryview(tokens.tobytes())
                        crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
                        columns = {
                            "id": pa.array(ids, pa.int64(), mask=ids == MISSING_ID),
                            "start": pa.array(start + bounds[:-1], pa.int64()),
                            "n_tokens": pa.array(lengths, pa.int64()),
                            "ids_crc32": pa.array(crc, pa.int64()),
                        }
                        if with_tokens:
                            columns["tokens"] = pa.ListArray.from_arrays(
                                pa.array(bounds, pa.int32()), pa.array(tokens.astype(np.int32))
                            )
                        start += int(bounds[-1])
                        yield pa.RecordBatch.from_pydict(columns)

    rows = spark.createDataFrame(listed, "path string, start long")
    return rows.repartition(max(1, len(listed))).mapInArrow(run, schema)
