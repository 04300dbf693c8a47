"""Byte-pair encoding and decoding with reuse of content-defined chunks.

Texts are cut after white-space boundaries whose preceding bytes have a rolling hash with
its low bits zero.  The cuts depend on nearby content only, so a passage that many
documents share gives the same chunks in all of them, and each is encoded once per
worker.  Chunks are then joined: the words on both sides of a join are encoded together,
and where the result differs from the two words' own ids, the chunks are encoded as one
and the next join is tried, until all joins agree.

Tokenizer files are those of the tokenizers library.  Their vocabulary is handed to
tiktoken, which gives the same ids in a quarter of the time."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow.llm.pieces import id_bytes, load_tokenizer, shown_bytes

CHUNK_BITS = 6
"""One boundary in 2**CHUNK_BITS ends a chunk: chunks of about 64 words."""
WINDOW = 16
"""Bytes that the rolling hash covers."""
CHUNK_MEMORY = 32 << 20
"""Bytes of chunk text and ids that a worker remembers before it starts afresh."""
ROWS = 200
"""Texts decoded at a time."""

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level tokenizers split a text into words before any bytes are merged."""
_FIRST_WORD = re.compile(r"\s*\S*")

_spaces = np.zeros(256, bool)
_spaces[[0x20, 0x0A]] = True


def chunk_texts(text: str) -> list[str]:
    """Cut a text into chunks at content-defined white-space boundaries."""
    raw = text.encode()
    if len(raw) <= WINDOW:
        return [text]
    data = np.frombuffer(raw, np.uint8)
    space = _spaces[data]
    at = np.flatnonzero(space[1:] & (data[:-1] > 0x20) & (data[:-1] < 0x7F)) + 1
    at = at[at >= WINDOW]
    rolling = np.zeros(len(at), np.uint64)
    for back in range(1, WINDOW + 1):
        rolling = rolling * np.uint64(0x100000001B3) + data[at - back]
    cuts = at[(rolling * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CHUNK_BITS) == 0]
    bounds = [0, *cuts.tolist(), len(raw)]
    return [raw[a:b].decode() for a, b in zip(bounds, bounds[1:])]


class ByteLevelIds:
    """Ids of texts under a byte-level BPE file, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
        if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"] or merged != sorted(merged):
            raise ValueError(f"not a byte-level tokenizer with ids in the order of merges: {path}")
        byte = shown_bytes()
        self.path = path
        self.coding = tiktoken.Encoding(
            path, pat_str=WORDS,
            mergeable_ranks={bytes(byte[c] for c in token): i for token, i in vocabulary.items()},
            special_tokens={t["content"]: t["id"] for t in spec["added_tokens"]},
        )

    def encode(self, text: str) -> bytes:
        try:
            return self.coding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        except ValueError:
            # Its pattern gives up on a million blanks in a row; the other library's does not.
            return id_bytes(load_tokenizer(self.path).encode(text, add_special_tokens=False).ids)


class ChunkEncoder:
    """Encodes texts chunk by chunk; chunks and joins seen before are not encoded again."""

    def __init__(self, whole: ByteLevelIds):
        self.whole = whole
        self.known: dict[str, bytes] = {}
        self.joins: dict[tuple[str, str], bool] = {}
        self.size = 0

    def _learn(self, cut: list[list[str]]) -> None:
        """Encode the chunks and try the joins that are new in these texts."""
        for chunk in {c for chunks in cut for c in chunks} - self.known.keys():
            self.known[chunk] = ids = self.whole.encode(chunk)
            self.size += 2 * len(chunk) + len(ids)
        for seam in {_seam(a, b) for chunks in cut for a, b in zip(chunks, chunks[1:])} - self.joins.keys():
            self.joins[seam] = self.whole.encode("".join(seam)) == b"".join(map(self.whole.encode, seam))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit bytes."""
        if self.size > CHUNK_MEMORY:
            self.known.clear()
            self.joins.clear()
            self.size = 0
        cut = [chunk_texts(t) for t in texts]
        self._learn(cut)
        return [self._joined(chunks) for chunks in cut]

    def _joined(self, chunks: list[str]) -> bytes:
        if all(self.joins[_seam(a, b)] for a, b in zip(chunks, chunks[1:])):
            return b"".join(self.known[c] for c in chunks)
        done, ids = [chunks[0]], [self.known[chunks[0]]]
        for chunk in chunks[1:]:
            if self.joins[_seam(done[-1], chunk)]:
                done.append(chunk)
                ids.append(self.known[chunk])
            else:
                done[-1] += chunk
                ids[-1] = self.whole.encode(done[-1])
        return b"".join(ids)


def _seam(left: str, right: str) -> tuple[str, str]:
    """The last word before a join and the first one after it."""
    return left[max(left.rfind(" "), left.rfind("\n"), 0):], _FIRST_WORD.match(right)[0]


_encoders: dict[str, ChunkEncoder] = {}


def chunk_encoder(path: str) -> ChunkEncoder:
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(ByteLevelIds(path))
    return _encoders[path]


def encode_texts(docs: DataFrame, tokenizer: str, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (array of the tokenizer's ids) and ``decoded`` (the ids decoded again).

    ``tokenizer`` is the path of a byte-level BPE file that every executor can read.
    ``columns`` are kept beside them (default: all but the text; input columns named ``ids`` or
    ``decoded`` give way to the new ones).  A null text is the empty text: no ids."""
    kept = [c for c in columns or docs.columns if c not in ("ids", "decoded") and (columns or c != text_col)]
    text = "_" * (1 + max(map(len, kept), default=0))  # longer than any column's name
    rows = docs.select(*kept, F.col(text_col).alias(text))
    schema = rows.drop(text).withColumns({"ids": F.array(F.lit(0)), "decoded": F.lit("")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer)
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                coded = encoder.encode([t or "" for t in batch.column(text).to_pylist()])
                ids = np.frombuffer(b"".join(coded), "<u4").astype(np.int32)
                bounds = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
                array = pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids))
                decoded = [encoder.whole.coding.decode(i) for i in array.to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), array, pa.array(decoded, pa.string())], [*kept, "ids", "decoded"]
                )

    return rows.mapInArrow(run, schema)


def digests(coded: DataFrame) -> DataFrame:
    """Replace ``ids`` and ``decoded`` by ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256``."""
    kept = [c for c in coded.columns if c not in ("ids", "decoded")]
    added = {"n_tokens": F.lit(0).cast("long"), "ids_sha256": F.lit(""), "decoded_sha256": F.lit("")}
    schema = coded.select(*kept).withColumns(added).schema
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            bounds = ids.offsets.to_numpy()
            raw = memoryview(ids.values.to_numpy().astype("<u4").tobytes())
            new = [
                pa.array(np.diff(bounds), pa.int64()),
                pa.array([hashlib.sha256(raw[4 * a : 4 * b]).hexdigest() for a, b in zip(bounds, bounds[1:])]),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in batch.column("decoded").to_pylist()]),
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names)

    return coded.mapInArrow(run, schema)
