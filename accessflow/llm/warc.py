"""Web archives: write pages as WARC records and read archives record by record.

Each record is a gzip member of its own, so archives can be joined, cut at record bounds
and read with bounded memory.  The reader decompresses incrementally, takes exactly the
announced number of content bytes, and checks the payload against its digest."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessflow import session
from accessflow.llm import shared_files

READ_BYTES = 1 << 18
ID_PREFIX = "urn:page:"

RECORDS = (
    "id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
)


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A gzip member with a response, or with a revisit that leaves the payload out.

    A revisit keeps the HTTP headers, whose length field tells the full payload's size."""
    revisit = refers_to is not None
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if revisit else http + payload
    url = url and "".join(c for c in url if c.isprintable()).strip()
    head = _headers("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url or None,
        "WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


class _Inflated:
    """The decompressed bytes of consecutive gzip members, read piece by piece."""

    def __init__(self, stream):
        self.stream, self.rest, self.ready = stream, b"", bytearray()
        self.member = zlib.decompressobj(31)

    def more(self) -> bool:
        """Inflate up to READ_BYTES more; False at the end of the archive."""
        while True:
            if self.member.eof:
                self.rest, self.member = self.member.unused_data, zlib.decompressobj(31)
            if not self.rest:
                self.rest = self.stream.read(READ_BYTES)
                if not self.rest:
                    return False
            out = self.member.decompress(self.rest, READ_BYTES)
            self.rest = self.member.unconsumed_tail
            self.ready += out
            if out:
                return True

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and with ``mark``; None at the end of the archive."""
        seen = 0
        while (at := self.ready.find(mark, seen)) < 0:
            seen = max(0, len(self.ready) - len(mark))
            if not self.more():
                if self.ready.strip():
                    raise EOFError("the archive ends inside a record's headers")
                return None
        return self.exactly(at + len(mark))

    def exactly(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise EOFError("the archive ends inside a record")
        out = bytes(self.ready[:size])
        del self.ready[:size]
        return out


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def _page(value: str) -> int | None:
    number = value.strip("<>").removeprefix(ID_PREFIX)
    return int(number) if number else None


def read_records(stream) -> Iterator[dict]:
    """The response and revisit records of one gzip-compressed archive, in order.

    Raises ValueError when a response's payload does not have the announced digest."""
    source = _Inflated(stream)
    while (head := source.until(b"\r\n\r\n")) is not None:
        fields = _fields(head)
        block = source.exactly(int(fields["content-length"]))
        if source.exactly(4) != b"\r\n\r\n":
            raise ValueError("a record is longer than its announced length")
        if fields.get("warc-type") not in ("response", "revisit"):
            continue
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = fields["warc-type"] == "revisit"
        digest = fields["warc-payload-digest"].partition(":")[2]
        if not revisit and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its digest")
        yield {
            "id": _page(fields["warc-record-id"]), "record_type": fields["warc-type"],
            "refers_to": _page(fields["warc-refers-to"]) if revisit else None, "url": fields.get("warc-target-uri"),
            "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
            "payload_digest": digest, "payload": None if revisit else payload,
        }


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per page into archives under ``folder``; returns their paths.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id is stored and the others revisit it.  A null payload is empty; a page with
    a null id revisits if a page with an id has the same payload; pages that repeat the
    stored page's id are stored too."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"),
    )
    stored = rows.groupBy("digest", "size").agg(F.max("id").alias("stored_id"))
    refers = F.when((F.col("size") >= revisit_bytes) & ~F.col("id").eqNullSafe(F.col("stored_id")), F.col("stored_id"))
    linked = rows.join(stored, ["digest", "size"]).select("id", "url", "payload", "digest", refers.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, out = None, None
        for batch in batches:
            if len(batch) and out is None:
                uri, out = shared_files.create(folder, "warc.gz")
            for page, url, text, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                name = base64.b32encode(bytes.fromhex(digest)).decode()
                out.write(record(page, url, text.encode(), name, refers_to))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": pa.array([uri])})

    return session.materialized(linked.mapInArrow(run, "path string"), "archives")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archives given as rows with a ``path``; one task reads an archive.

    ``payloads=False`` checks the payloads but leaves them out of the result."""
    schema = RECORDS if payloads else RECORDS.rpartition(",")[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with shared_files.open_stream(path) as stream:
                    yield from _record_batches(read_records(stream), payloads)

    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(tasks, "path").mapInArrow(run, schema)


_TYPES = {
    "id": pa.int64(), "record_type": pa.string(), "refers_to": pa.int64(), "url": pa.string(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
}


def _record_batches(records: Iterator[dict], payloads: bool) -> Iterator[pa.RecordBatch]:
    names = [n for n in _TYPES if payloads or n != "payload"]
    rows: list[dict] = []
    size = 0
    for r in records:
        rows.append(r)
        size += 500 + (payloads and len(r["payload"] or b""))
        if size > 4 << 20:
            yield pa.RecordBatch.from_pydict({n: pa.array([x[n] for x in rows], _TYPES[n]) for n in names})
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pydict({n: pa.array([x[n] for x in rows], _TYPES[n]) for n in names})
