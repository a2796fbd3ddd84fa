"""Write web archives, and read them back even where they are damaged.

Archives are WARC files of one gzip member per record.  Pages with equal payloads
are stored once: the newest keeps its payload, the others become revisit records
that refer to it.

The reader checks every member and record.  Where a check fails it looks for the
next place at which a gzip member or a ``WARC/`` version line begins and is valid,
goes on from there, and reports the bytes between as a gap.  A damaged member is
searched in the same way as far as it unpacks; its good records come first, then a
gap for the rest.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.llm.batches import pieces
from riderisk.session import new_run_dir, table_path

ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 18
MOST_HEADER = 1 << 20  # bytes searched for a header's end where no member bounds it
GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = ("archive string, offset long, length long, kind string, record_id string, target_uri string, "
                 "payload_digest string, payload_bytes long, refers_to string, payload binary")


class Damaged(ValueError):
    """What stands at a position is no valid record."""


@dataclass
class Record:
    """A record, or a gap of unreadable bytes, which has the kind ``gap``."""

    offset: int
    length: int
    kind: str
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(kind: str, record_id: str, uri: str, payload: bytes, size: int, digest: str, refers_to: str | None) -> bytes:
    """One record as a gzip member.  A revisit has the HTTP header and no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Target-URI": uri,
               "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
               "Content-Length": str(len(block))}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _parse(read: Callable[[int, int], bytes], at: int, most_header: float = math.inf) -> tuple[dict[str, str], bytes, int]:
    """The record at a position of uncompressed bytes, and where it ends."""
    head = b""
    while (end := head.find(b"\r\n\r\n")) < 0:
        more = read(at + len(head), max(4096, len(head)))
        if not head and not more.startswith(VERSION) or not more or len(head) > most_header:
            raise Damaged("no record header")
        head += more
    headers = {}
    for line in head[:end].decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("a broken header line")
        headers[name.strip().lower()] = value.strip()
    if not headers.get("content-length", "").isdigit():
        raise Damaged("no length")
    start, size = at + end + 4, int(headers["content-length"])
    block = read(start, size + 4)
    if len(block) < size + 4 or block[size:] != b"\r\n\r\n":
        raise Damaged("a record of another length than it says")
    block = block[:size]
    digest = headers.get("warc-block-digest", "")
    if digest.lower().startswith("sha1:") and digest[5:].upper() != sha1_base32(block):
        raise Damaged("a block of another digest than it says")
    return headers, block, start + size + 4


def _member(read: Callable[[int, int], bytes], at: int) -> tuple[bytes, int, str]:
    """What the gzip member at a position unpacks to, where that ends, and whether it is whole, cut or damaged."""
    unpacker, parts, position = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            data = read(position, CHUNK)
            if not data:
                return b"".join(parts), position, "cut"
            parts.append(unpacker.decompress(data))
            position += len(data)
    except zlib.error:
        return b"".join(_until_damage(read, at, position)), position, "damaged"
    return b"".join(parts), position - len(unpacker.unused_data), "whole"


def _until_damage(read: Callable[[int, int], bytes], at: int, last: int) -> Iterator[bytes]:
    """Unpack a member again, the chunk that fails byte by byte."""
    unpacker = zlib.decompressobj(31)
    for position in range(at, last, CHUNK):
        yield unpacker.decompress(read(position, CHUNK))
    try:
        for byte in read(last, CHUNK):
            yield unpacker.decompress(bytes([byte]))
    except zlib.error:
        return


def _records_in(content: bytes, state: str) -> tuple[list[tuple[dict[str, str], bytes]], bool]:
    """The valid records of a member's content, and whether they are all of it.

    In a damaged member only a digest tells that a block is right.
    """
    found, place, complete = [], 0, state == "whole"
    while 0 <= place < len(content):
        try:
            headers, block, end = _parse(lambda start, n: content[start:start + n], place)
            if state == "damaged" and not headers.get("warc-block-digest", "").lower().startswith("sha1:"):
                raise Damaged("nothing to check the block by")
            found.append((headers, block))
            place = end
        except Damaged:
            complete = False
            place = content.find(VERSION, place + 1)
    return found, complete


def _next_start(read: Callable[[int, int], bytes], at: int, lines_from: int) -> int | None:
    """Where the next member, or from ``lines_from`` on a version line, may begin, or None."""
    while data := read(at, CHUNK):
        found = [i for i in (data.find(GZIP), data.find(VERSION, max(0, lines_from - at))) if i >= 0]
        if found:
            return at + min(found)
        if len(data) <= len(VERSION):
            return None
        at += len(data) - len(VERSION) + 1
    return None


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """All valid records of an archive in order, with a gap for each damaged stretch.

    Only one record, or one gzip member, is in memory at a time.
    """
    def read(at: int, size: int) -> bytes:
        archive.seek(at)
        return archive.read(size)

    at, gap, size = 0, None, archive.seek(0, 2) or archive.tell()
    while at < size:
        found, complete, state, end = [], False, "damaged", at
        if read(at, 3) == GZIP:
            content, end, state = _member(read, at)
            found, complete = _records_in(content, state)
        else:
            try:
                headers, block, end = _parse(read, at, MOST_HEADER)
                found, complete, state = [(headers, block)], True, "whole"
            except Damaged:
                pass
        if found and gap is not None:
            yield Record(gap, at - gap, "gap")
            gap = None
        for headers, block in found:
            yield Record(at, end - at, headers.get("warc-type", ""), headers, block)
        if not complete and gap is None:
            gap = at
        if state == "whole":
            if found and not complete:
                yield Record(gap, end - gap, "gap")
                gap = None
            at = end
        else:  # version lines in a member that gave records are those records' own
            later = _next_start(read, at + 1, end if found else at + 1)
            at = size if later is None else later
    if gap is not None:
        yield Record(gap, size - gap, "gap")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace(":", "://", 1))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> DataFrame:
    """Write a record for every page to archives in a shared folder; returns the list of archives.

    The payload is the html in UTF-8, NULL being empty.  Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest key is a
    response and the others revisit it; smaller ones are all responses, and so are
    pages without a key.  Repeated rows are written once each.
    """
    spark = pages.sparkSession
    payload = F.coalesce(pages[html].cast("string"), F.lit("")).cast("binary")
    rows = pages.select(pages[key].cast("bigint").alias("key"), F.coalesce(pages[url].cast("string"), F.lit("")).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    # Only keys and digests are compared, so copies of one page are never gathered.
    known = rows.where(F.col("key").isNotNull() & (F.length("payload") >= least_bytes))
    newest = known.groupBy("digest").agg(F.max("key").alias("newest"), F.min("key").alias("oldest")).where("newest > oldest")
    copies = known.select("key", "digest").distinct().join(newest.drop("oldest"), "digest").where("key < newest")
    planned = rows.join(copies, ["key", "digest"], "left").select("key", "url", "payload", "newest")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        context, number, out, written, records = TaskContext.get(), 0, None, 0, 0
        hidden, name = "", ""

        def close() -> pa.RecordBatch:
            out.close()
            system.move(hidden, f"{root}/{name}")  # a repeated task puts the same records in the same place
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([records]), pa.array([written])],
                                              ["archive", "records", "bytes"])

        for batch in batches:
            for piece in pieces(batch, "payload"):
                for row in piece.to_pylist():
                    if out is None:
                        name = f"pages-{context.partitionId():06d}-{number:04d}.warc.gz"
                        hidden = f"{root}/.{name}.{context.taskAttemptId()}-{uuid.uuid4().hex[:8]}"
                        out, written, records, number = system.open_output_stream(hidden, compression=None), 0, 0, number + 1
                    data, same = row["payload"], row["newest"]
                    digest = sha1_base32(data)
                    own = f"urn:page:{'' if row['key'] is None else row['key']}"
                    record = build_record("response" if same is None else "revisit", own, row["url"], data if same is None else b"",
                                          len(data), digest, None if same is None else f"urn:page:{same}")
                    out.write(record)
                    written, records = written + len(record), records + 1
                    if written >= ARCHIVE_BYTES:
                        yield close()
                        out = None
        if out is not None:
            yield close()

    open_folder(folder)[0].create_dir(open_folder(folder)[1], recursive=True)
    planned.mapInArrow(write, "archive string, records long, bytes long").write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, archive: str = "archive") -> DataFrame:
    """All records of the listed archives, damaged stretches among them as rows of kind ``gap``.

    An archive is read by one task, record by record.  ``payload_bytes`` is the
    length that the HTTP header gives, as a revisit has no payload of its own.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = open_folder(path)
                rows: list[tuple] = []
                held = 0
                with system.open_input_file(place) as source:
                    for record in read_records(source):
                        rows.append((path, *_columns(record)))
                        held += len(record.block)
                        if held >= 1 << 20:
                            yield _batch(rows)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows)

    listed = archives.select(F.col(archive).cast("string").alias("archive")).where("archive IS NOT NULL")
    return listed.repartition(F.col("archive")).mapInArrow(read, RECORD_SCHEMA)


def _columns(record: Record) -> tuple:
    if record.kind == "gap":
        return record.offset, record.length, "gap", None, None, None, None, None, None
    headers, (http, _, payload) = record.headers, record.block.partition(b"\r\n\r\n")
    size = len(payload)
    for line in http.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            size = int(value)
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or sha1_base32(payload)
    refers = headers.get("warc-refers-to")
    return (record.offset, record.length, record.kind, headers.get("warc-record-id", "").strip("<>"),
            headers.get("warc-target-uri"), digest, size, refers and refers.strip("<>"), payload)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary())
    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what the archives then say of each; fails if one can't be read back."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    records = read_archives(write_archives(pages, new_run_dir(spark, "page-archives")))
    number = lambda column: F.try_element_at(F.split(column, ":"), F.lit(3)).try_cast("bigint")
    unreadable = F.raise_error(F.concat(F.lit("unreadable bytes in "), "archive", F.lit(" at "), F.col("offset").cast("string")))
    return records.where(F.when(F.col("kind") != "gap", True).otherwise(unreadable.cast("boolean"))).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("kind").alias("record_type"),
        number(F.col("refers_to")).alias("refers_to"))
