"""Web archives (WARC) written from and read into a chunked record table.

A payload travels as rows of one record number and ascending chunk numbers, each
with the number of bytes and the SHA-1 digest so far, so a payload of any size
passes through tasks in pieces and its last row carries the digest of the whole.
Archives are gzip files with one member for each record. The first of several
records with equal payloads is a ``response``, the others are ``revisit`` records
that refer to it and hold no payload.

Paths are URIs that pyarrow can open from every executor.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import Stager

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 64 << 20
CHUNKS = (
    "record long, page_id string, url string, chunk int, last boolean,"
    " data binary, bytes_so_far long, digest_so_far string"
)
READ = (
    "page_id string, record_type string, refers_to string, chunk int, last boolean,"
    " data binary, bytes_so_far long, digest_so_far string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


class _Rows:
    """Collects rows for Arrow batches of bounded size."""

    def __init__(self, schema: str, most_bytes: int) -> None:
        self.names = [c.split()[0] for c in schema.split(", ")]
        kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
        self.schema = pa.schema([(n, kinds[c.split()[1]]) for n, c in zip(self.names, schema.split(", "))])
        self.most, self.held, self.rows = most_bytes, 0, []

    def add(self, *row, size: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.held += size + 200
        if self.held >= self.most:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, t) for c, t in zip(zip(*self.rows), self.schema.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
        self.rows, self.held = [], 0


def chunk_records(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """The chunked record table of ``pages``; a null payload is one empty chunk.

    Record numbers are only stable once the table is written.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Rows(CHUNKS, 4 * chunk_bytes)
        for batch in batches:
            for record, page, address, value in zip(*batch.columns):
                content = memoryview(value.as_buffer() if value.is_valid else b"")  # no copy of the payload
                sha1 = hashlib.sha1()
                for n, start in enumerate(range(0, max(len(content), 1), chunk_bytes)):
                    data = bytes(content[start : start + chunk_bytes])
                    sha1.update(data)
                    end = start + len(data)
                    yield from out.add(
                        record.as_py(), page.as_py(), address.as_py(), n, end == len(content), data, end, base32(sha1),
                        size=len(data),
                    )
        yield from out.flush()

    rows = pages.select(
        F.monotonically_increasing_id(), F.col(page_id).cast("string"), F.col(url).cast("string"), F.col(payload).cast("binary")
    )
    return rows.toDF("record", "page_id", "url", "payload").mapInArrow(cut, CHUNKS)


def record_kinds(ends: DataFrame, page_order: str, least_bytes: int = 0) -> DataFrame:
    """``record, page_id, url, payload_bytes, digest, original`` from the last chunk of each record.

    ``original`` is null for a response, else the ``record`` and ``page_id`` of the
    response that holds the same payload: the one with the smallest page id.
    Payloads under ``least_bytes`` are always responses. A page without an id is
    an original only where no other page has the payload.
    """
    payloads = ends.select(
        "record", "page_id", "url", F.col("bytes_so_far").alias("payload_bytes"), F.col("digest_so_far").alias("digest")
    )
    order = F.struct(F.col("page_id").isNull().alias("unnamed"), F.col("page_id").cast(page_order).alias("id"), "record")
    firsts = payloads.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("digest").alias("of_digest"))
    firsts = firsts.agg(F.min(order).alias("first"))
    same = (F.col("digest") == F.col("of_digest")) & (F.col("payload_bytes") >= least_bytes)
    original = F.when(
        F.col("first.record") != F.col("record"),
        F.struct(F.col("first.record").alias("record"), F.col("first.id").cast("string").alias("page_id")),
    )
    return payloads.join(firsts, same, "left").select(*payloads.columns, original.alias("original"))


def record_uri(record: int, page_id: str | None) -> str:
    return f"<urn:page:{record}:{quote(page_id or '', safe='')}>"


def page_of(uri: str) -> str | None:
    return unquote(uri.strip("<>").rsplit(":", 1)[1]) or None


def record_head(row: dict, date: str) -> bytes:
    """The WARC header and the HTTP header that precede a payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    revisit = row["original"]
    address = quote(row["url"] or f"urn:page:{row['record']}", safe="%/:=&?~#+!$,;'@()*[]")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_uri(row['record'], row['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {address}",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
    ]
    if revisit:
        lines += [
            f"WARC-Profile: {_REVISIT_PROFILE}",
            f"WARC-Refers-To: {record_uri(revisit['record'], revisit['page_id'])}",
        ]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write_archives(
    pages: DataFrame,
    folder: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
    least_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Write a WARC record for every row of ``pages`` under ``folder``; the archives as ``path, records``.

    Archives hold about ``archive_bytes`` of payload. A repeated or retried task
    writes a file of its own, and only files in the returned table count.
    """
    stage = Stager(pages.sparkSession)
    made = chunk_records(pages, page_id, url, payload, chunk_bytes)
    made.write.option("compression", "zstd").parquet(f"{stage.root}/chunks")
    chunks = pages.sparkSession.read.schema(made.schema).parquet(f"{stage.root}/chunks")
    ends = chunks.where("last")
    kinds = stage(record_kinds(ends, dict(pages.dtypes)[page_id], least_bytes), "kinds")
    total = kinds.where("original is null").agg(F.sum("payload_bytes")).first()[0] or 0
    # A record's description comes as chunk -1, ahead of its payload.
    described = kinds.select("record", F.lit(-1).alias("chunk"), F.lit(None).cast("binary").alias("data"), F.struct(*kinds.columns).alias("kind"))
    stream = described.unionByName(chunks.select("record", "chunk", "data"), allowMissingColumns=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        records, member, revisit = 0, None, False
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for chunk, data, kind in zip(*(batch.column(c) for c in ("chunk", "data", "kind"))):
                    if chunk.as_py() < 0:
                        if member:
                            out.write(member.compress(b"\r\n\r\n") + member.flush())
                        member = zlib.compressobj(wbits=31)
                        row = kind.as_py()
                        revisit = row["original"] is not None
                        out.write(member.compress(record_head(row, date)))
                        records += 1
                    elif not revisit:
                        out.write(member.compress(data.as_py()))
            if member:
                out.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    archives = max(1, -(-total // archive_bytes))
    placed = stream.repartition(archives, "record").sortWithinPartitions("record", "chunk")
    return stage(placed.mapInArrow(write, "path string, records long").where("records > 0"), "archives")


class _Member:
    """Reads an archive as one unpacked stream, holding little more than what was asked for."""

    def __init__(self, stream, piece: int = 1 << 16) -> None:
        self.stream, self.piece = stream, piece
        self.unpack, self.packed, self.ready = zlib.decompressobj(wbits=31), b"", b""

    def _more(self) -> bool:
        if self.unpack.eof:
            self.packed, self.unpack = self.unpack.unused_data, zlib.decompressobj(wbits=31)
        if not self.packed:
            self.packed = self.stream.read(self.piece)
            if not self.packed:
                return False
        self.ready += self.unpack.decompress(self.packed, self.piece)
        self.packed = b"" if self.unpack.eof else self.unpack.unconsumed_tail
        return True

    def head(self) -> list[str] | None:
        """The lines up to the next empty one; None at the end of the archive."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.ready.strip():
                    raise ValueError("the archive ends within a record")
                return None
        lines, self.ready = self.ready[:end].decode().split("\r\n"), self.ready[end + 4 :]
        return lines

    def take(self, most: int) -> bytes:
        while len(self.ready) < most and self._more():
            pass
        data, self.ready = self.ready[:most], self.ready[most:]
        return data


def read_archives(archives: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of the archives in column ``path``.

    Every record has at least one row; the one marked ``last`` has the size and
    digest of the full payload, also for a revisit, which has no data of its own.
    Digests of responses are computed anew, and one that differs from its
    record's header is an error. Without ``with_data`` only last rows are returned,
    with null data.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = _Rows(READ, 4 * chunk_bytes)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            store, root = fs.FileSystem.from_uri(path)
            with store.open_input_stream(root, compression=None) as stream:
                archive = _Member(stream)
                while lines := archive.head():
                    head = dict(line.split(": ", 1) for line in lines[1:])
                    http = dict(line.split(": ", 1) for line in archive.head()[1:])
                    size, kind = int(http["Content-Length"]), head["WARC-Type"]
                    page, digest = page_of(head["WARC-Record-ID"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "revisit":
                        yield from out.add(page, kind, page_of(head["WARC-Refers-To"]), 0, True, None, size, digest)
                    else:
                        sha1 = hashlib.sha1()
                        for n, start in enumerate(range(0, max(size, 1), chunk_bytes)):
                            data = archive.take(min(chunk_bytes, size - start))
                            sha1.update(data)
                            end = start + len(data)
                            if end == size and base32(sha1) != digest or end < min(start + chunk_bytes, size):
                                raise ValueError(f"{path}: the payload of {head['WARC-Record-ID']} is damaged")
                            if with_data or end == size:
                                kept = data if with_data else None
                                yield from out.add(page, kind, None, n, end == size, kept, end, base32(sha1), size=len(data))
                    archive.take(4)
        yield from out.flush()

    # With a number of its own, Spark doesn't merge partitions that look small: a path stands for a whole archive.
    return archives.select("path").repartition(max(archives.count(), 1), "path").mapInArrow(read, READ)
