"""Readers for the raw input tables.

The ingest jobs receive their inputs as Parquet tables:

* ``trip_lines`` - trip archives, one row per physical CSV line
  (``source_file, csv_path, line_no, line``);
* ``crash_lines`` - the collision export, one row per physical CSV line
  (``source_file, line_no, line``);
* ``ingest_manifest`` - members loaded by earlier runs;
* ``archive_objects`` - stored trip files as bytes (``source_file, content``);
* ``object_listing`` - the storage listing of the source bucket;
* ``zip_areas`` - ZIP code to neighbourhood lookup.

Each reader selects only the columns the jobs use so that the Parquet scan
prunes everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.session import table_path

TRIP_LINE_COLUMNS = ("source_file", "csv_path", "line_no", "line")
CRASH_LINE_COLUMNS = ("source_file", "line_no", "line")
MANIFEST_COLUMNS = ("source_file", "csv_path", "table_name", "row_count", "ingested_at")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip archive lines: ``source_file, csv_path, line_no, line``."""
    return spread(read_table(spark, data_dir, "trip_lines").select(
        F.col("source_file").cast("string"), F.col("csv_path").cast("string"),
        F.col("line_no").cast("bigint"), F.col("line").cast("string")), "source_file", "csv_path", "line_no")


def crash_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision export lines: ``source_file, line_no, line``."""
    return spread(read_table(spark, data_dir, "crash_lines").select(
        F.col("source_file").cast("string"), F.col("line_no").cast("bigint"),
        F.col("line").cast("string")), "source_file", "line_no")


def ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members recorded by earlier ingest runs."""
    return read_table(spark, data_dir, "ingest_manifest").select(
        F.col("source_file").cast("string"), F.col("csv_path").cast("string"),
        F.col("table_name").cast("string"), F.col("row_count").cast("bigint"),
        F.col("ingested_at").cast("timestamp"))


def object_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage listing: ``key, size, last_modified, etag, storage_class``."""
    return read_table(spark, data_dir, "object_listing")


def zip_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ZIP code to neighbourhood lookup: ``zip, neighborhood``."""
    return read_table(spark, data_dir, "zip_areas").select(
        F.col("zip").cast("string"), F.col("neighborhood").cast("string"))


def archive_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored trip files as bytes: ``source_file, content``."""
    return spread(read_table(spark, data_dir, "archive_objects").select(
        F.col("source_file").cast("string"), "content"), "source_file")


def spread(scan: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of a table out to every core if its scan has fewer tasks.

    A large table has enough files and row groups and is returned untouched; a
    small one may be a single row group, which one task would parse alone.  The
    keys must tell rows apart, so that no value of theirs fills a task.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= cores else scan.repartition(cores, *keys)
