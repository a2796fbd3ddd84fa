"""Read stored trip files - ZIP archives, nested to any depth, and bare CSV files -
into the line table that the ingest jobs read.

Every task opens its own files and gives out lines in bounded batches.  A member
is first read through to verify its checksum, so a damaged one gives no lines at
all.  What can't be read is reported beside the lines of everything else.  One
stored file is one value, so it must stay below 2 GB.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Entries whose path holds one of these are archive junk rather than data.
JUNK_PATH_PARTS = ("__MACOSX", "/._", ".DS_Store")

RECORD_SCHEMA = "source_file string, csv_path string, line_no bigint, line string, problem string"
LINE_COLUMNS = ("source_file", "csv_path", "line_no", "line")
BATCH_LINES = 20_000
CHUNK_BYTES = 1 << 20
UNREADABLE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error, EOFError, OSError, RuntimeError, ValueError)

# csv_path, line_no, line, problem
Record = tuple[str | None, int | None, str | None, str | None]


def member_records(path: str, stream) -> Iterator[Record]:
    number = 0
    for number, line in enumerate(io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="\n"), start=1):
        yield path, number, line[:-2] if line.endswith("\r\n") else line.removesuffix("\n"), None
    if not number:
        yield path, None, None, "no lines"


def _archive_records(content: bytes, path: str | None) -> Iterator[Record]:
    """Records of all members of an archive; ``path`` is its place in the archive around it."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except UNREADABLE as error:
        yield path, None, None, f"{type(error).__name__}: {error}"
        return
    for entry in archive.infolist():
        name = entry.filename
        ending = name[-4:].lower()
        if ending not in (".csv", ".zip") or any(part in name for part in JUNK_PATH_PARTS):
            continue
        try:
            if ending == ".zip":
                inner = archive.read(entry)
            else:
                with archive.open(entry) as stream:
                    while stream.read(CHUNK_BYTES):
                        pass
        except UNREADABLE as error:
            yield name, None, None, f"{type(error).__name__}: {error}"
            continue
        if ending == ".zip":
            yield from _archive_records(inner, name)
        else:
            yield from member_records(name, archive.open(entry))


def _file_records(name: str, content: bytes) -> Iterator[Record]:
    if name.lower().endswith(".zip"):
        return _archive_records(content, None)
    if name.lower().endswith(".csv"):
        return member_records(name, io.BytesIO(content))
    return iter(())


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())
    names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
    for batch in batches:
        for row in range(batch.num_rows):
            source = batch.column(0)[row].as_py() or ""
            records = _file_records(source, batch.column(1)[row].as_py() or b"")
            while chunk := [(source, *record) for record in islice(records, BATCH_LINES)]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), types)], names)


def stored_files(spark: SparkSession, location: str, pattern: str = "*.{zip,csv,ZIP,CSV}") -> DataFrame:
    """The files below a folder as ``source_file, content``."""
    name = F.udf(posixpath.basename, "string")
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
            .load(location).select(name("path").alias("source_file"), "content"))


def archive_records(files: DataFrame) -> DataFrame:
    """Every line of every member, and one row with a ``problem`` for each that gives none.

    Takes ``source_file, content``.  An archive that can't be opened is one row: its
    ``csv_path`` is NULL for a stored file and its own path for an inner archive.
    """
    return files.select("source_file", "content").mapInArrow(_unpack, RECORD_SCHEMA)


def archive_lines(files: DataFrame) -> DataFrame:
    """Every line of every readable member of ``source_file, content`` rows."""
    return archive_records(files).where(F.col("problem").isNull()).select(*LINE_COLUMNS)
