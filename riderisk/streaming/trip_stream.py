"""Incremental trip ingest driven by Structured Streaming.

Trip CSV members arrive as Parquet files of lines (``source_file, csv_path,
line_no, line``), each file holding whole members.  A file stream reads them
and every micro-batch goes through the same member loader as the batch
ingest (``plans.ingest.trip_archive_ingest``): members already in the
manifest are skipped, new members are stored in their own partitions and
their manifest rows are appended after the data.  A late file for an old
month simply adds its member to that month.

Restarts resume from the stream checkpoint.  A micro-batch replayed after a
crash finds its members either recorded (skipped) or not (their partitions
are overwritten), so nothing is stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.plans import ingest

LINES_SCHEMA = "source_file string, csv_path string, line_no bigint, line string"


def start_trip_stream(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream; with ``available_now`` it stops once all files are loaded."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)

    def load_batch(batch: DataFrame, _epoch: int) -> None:
        ingest.trip_archive_ingest(batch, store)

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_totals(spark: SparkSession, store: str, exclude: DataFrame | None = None) -> DataFrame:
    """Members and trips stored per (system, month), from the store's manifest.

    ``exclude`` lists members recorded before the stream started.
    """
    manifest = ingest.read_manifest(spark, store)
    if exclude is not None:
        manifest = manifest.join(exclude.select("source_file", "csv_path").distinct(),
                                 ["source_file", "csv_path"], "left_anti")
    parts = F.split(F.col("table_name"), "_", 2)
    return (manifest.groupBy(parts[0].alias("system"), parts[1].alias("yyyymm"))
            .agg(F.count(F.lit(1)).alias("members"), F.sum("row_count").cast("bigint").alias("trips"))
            .orderBy("system", "yyyymm"))


def run_trip_stream(spark: SparkSession, source_dir: str, store: str, checkpoint: str,
                    manifest: DataFrame | None = None, max_files_per_trigger: int | None = 4) -> DataFrame:
    """Seed the manifest, run the stream to the end and return per-month totals."""
    if manifest is not None and not ingest.path_exists(spark, f"{store}/manifest"):
        ingest.seed_manifest(spark, store, manifest)
    query = start_trip_stream(spark, source_dir, store, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    return stream_totals(spark, store, manifest)
