"""Read ZIP archives of any size where they lie in storage, many tasks to an archive.

``StoredArchives`` is a Spark data source.  It reads only the directories of the
archives to plan, and cuts each archive into runs of entries of about
``taskBytes`` packed bytes, of which every task reads one.  A task seeks to its
entries and unpacks them as a stream, so neither archives nor entries have to fit
into memory.  Inner archives belong to the task that has their entry.

Options: ``location``, a folder or a file, on any file system that Arrow can open;
``taskBytes``; and ``content``, which is

* ``lines`` for the lines of all CSV members, as ``sources.archives`` gives them, or
* ``audit`` for one row per entry that says whether it can be unpacked.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from riderisk.session import local_path
from riderisk.sources.archives import BATCH_LINES, CHUNK_BYTES, JUNK_PATH_PARTS, RECORD_SCHEMA, UNREADABLE, Record, member_records

AUDIT_SCHEMA = "source_file string, entry_path string, packed_bytes bigint, unpacked_bytes bigint, status string"
OK, DAMAGED, BROKEN = "ok", "damaged", "unreadable"
TASK_BYTES = 32 << 20
IN_MEMORY = 64 << 20  # inner archives up to this size are unpacked once; larger ones anew for each step back
DIRECTORY_READERS = 16

_ARROW = {"string": pa.string(), "bigint": pa.int64()}


@dataclass
class Entries(InputPartition):
    """A run of entries of one archive, in the order in which they are stored; none of an unreadable one."""

    path: str
    start: int
    stop: int


def located(location: str) -> tuple[fs.FileSystem, str]:
    path = local_path(location)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def _stored_order(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return sorted((entry for entry in archive.infolist() if not entry.is_dir()), key=lambda entry: entry.header_offset)


def _is_opened(name: str) -> bool:
    """Is this entry an inner archive, and no junk?"""
    return name.lower().endswith(".zip") and not any(part in name for part in JUNK_PATH_PARTS)


def _unpacks(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> str | None:
    """Read an entry to its end; say what is wrong with it, if anything is."""
    try:
        with archive.open(entry) as stream:
            size = 0
            while chunk := stream.read(CHUNK_BYTES):
                size += len(chunk)
    except UNREADABLE as error:
        return f"{type(error).__name__}: {error}"
    return None if size == entry.file_size else f"{size} bytes instead of {entry.file_size}"


def _inner(archive: zipfile.ZipFile, entry: zipfile.ZipInfo) -> zipfile.ZipFile:
    """Open an inner archive that is known to unpack."""
    return zipfile.ZipFile(io.BytesIO(archive.read(entry)) if entry.file_size <= IN_MEMORY else archive.open(entry))


def _audit(archive: zipfile.ZipFile, entries: list[zipfile.ZipInfo], above: str = "") -> Iterator[tuple]:
    for entry in entries:
        path, status, inner = above + entry.filename, OK if _unpacks(archive, entry) is None else DAMAGED, None
        if status == OK and _is_opened(entry.filename):
            try:
                inner = _inner(archive, entry)
            except UNREADABLE:
                status = BROKEN
        yield path, entry.compress_size, entry.file_size, status
        if inner:
            yield from _audit(inner, _stored_order(inner), path + "!/")


def _lines(archive: zipfile.ZipFile, entries: list[zipfile.ZipInfo]) -> Iterator[Record]:
    for entry in entries:
        name = entry.filename
        if _is_opened(name) or (name.lower().endswith(".csv") and not any(part in name for part in JUNK_PATH_PARTS)):
            problem = _unpacks(archive, entry)
            try:
                inner = _inner(archive, entry) if problem is None and _is_opened(name) else None
            except UNREADABLE as error:
                problem = f"{type(error).__name__}: {error}"
            if problem:
                yield name, None, None, problem
            elif inner:
                yield from _lines(inner, _stored_order(inner))
            else:
                yield from member_records(name, archive.open(entry))


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict, schema: str):
        self.location = options["location"]
        self.task_bytes = int(options.get("taskbytes", TASK_BYTES))  # Spark gives the names in lower case
        self.audits = options.get("content", "lines") == "audit"
        self.fields = [field.rsplit(" ", 1) for field in schema.split(", ")]

    def partitions(self) -> list[Entries]:
        files, path = located(self.location)
        found = files.get_file_info(path)
        if found.type == fs.FileType.NotFound:
            raise FileNotFoundError(self.location)
        every = files.get_file_info(fs.FileSelector(path, recursive=True)) if found.type == fs.FileType.Directory else [found]
        names = sorted(info.path for info in every if info.is_file and info.path.lower().endswith((".zip",) if self.audits else (".zip", ".csv")))
        with ThreadPoolExecutor(DIRECTORY_READERS) as readers:
            return [run for runs in readers.map(lambda name: self._runs(files, name), names) for run in runs]

    def _runs(self, files: fs.FileSystem, path: str) -> list[Entries]:
        if path.lower().endswith(".csv"):
            return [Entries(path, 0, 1)]
        try:
            with files.open_input_file(path) as stream, zipfile.ZipFile(stream) as archive:
                sizes = [entry.compress_size for entry in _stored_order(archive)]
        except UNREADABLE:
            return [Entries(path, 0, 0)]
        runs, start, total = [], 0, 0
        for stop, size in enumerate(sizes, 1):
            total += size
            if total >= self.task_bytes or stop == len(sizes):
                runs.append(Entries(path, start, stop))
                start, total = stop, 0
        return runs

    def read(self, run: Entries) -> Iterator[pa.RecordBatch]:
        files, _ = located(self.location)
        source = posixpath.basename(run.path)
        with files.open_input_file(run.path) as stream:
            rows = self._rows(stream, run)
            while chunk := [(source, *row) for row in islice(rows, BATCH_LINES)]:
                yield pa.RecordBatch.from_arrays([pa.array(column, _ARROW[kind]) for column, (_, kind) in zip(zip(*chunk), self.fields)],
                                                 [name for name, _ in self.fields])

    def _rows(self, stream, run: Entries) -> Iterator[tuple]:
        if run.path.lower().endswith(".csv"):
            return member_records(posixpath.basename(run.path), stream)
        try:
            archive = zipfile.ZipFile(stream)
        except UNREADABLE as error:
            return iter([(None, None, None, BROKEN if self.audits else f"{type(error).__name__}: {error}")])
        entries = _stored_order(archive)[run.start:run.stop]
        return _audit(archive, entries) if self.audits else _lines(archive, entries)


class StoredArchives(DataSource):
    @classmethod
    def name(cls) -> str:
        return "stored_archives"

    def schema(self) -> str:
        return AUDIT_SCHEMA if self.options.get("content") == "audit" else RECORD_SCHEMA

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(dict(self.options), self.schema())


def _read(spark: SparkSession, location: str, content: str, task_bytes: int) -> DataFrame:
    spark.dataSource.register(StoredArchives)
    return (spark.read.format(StoredArchives.name()).option("location", location).option("content", content)
            .option("taskBytes", task_bytes).load())


def stored_records(spark: SparkSession, location: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Every line of the archives and CSV files below a folder, as ``archives.archive_records`` gives them."""
    return _read(spark, location, "lines", task_bytes)


def archive_file_audit(spark: SparkSession, location: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """One row per entry of every archive below a folder: can it be unpacked?

    ``status`` is ``damaged`` if an entry does not unpack to its recorded size and
    checksum, ``unreadable`` if it does, but is an archive that can't be opened.
    Inner archives are opened to any depth; paths inside them follow theirs after
    ``!/``.  A file that is no archive at all has one row without a path.
    """
    return _read(spark, location, "audit", task_bytes)
