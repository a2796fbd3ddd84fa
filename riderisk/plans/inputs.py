"""The derived tables every analysis starts from, built from a data folder.

``trips`` and ``collisions`` are always derived from the raw line tables with
Spark, so each analysis reads the whole input and its work grows with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riderisk.plans import harmonize
from riderisk.sources import tables


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harmonised trip table of all systems (dated members only)."""
    return harmonize.trip_master(tables.trip_lines(spark, data_dir))


def nyc_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the main (``NYC``) system."""
    return harmonize.system_trips(trips(spark, data_dir), "NYC")


def collision_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed collision row, coordinates missing or not."""
    return harmonize.collision_records(tables.crash_lines(spark, data_dir))


def collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned collision table (rows with both coordinates)."""
    return harmonize.collisions(tables.crash_lines(spark, data_dir))
