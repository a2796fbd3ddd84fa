"""Trips stored by place, so that a map area is read from few files.

The bits of a start point's latitude and longitude take turns in one number.  Trips
with close numbers start near each other, so the files, each a range of these numbers,
cover small areas.  A table of the files' bounds tells which ones an area can need.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.plans import harmonize, inputs
from riderisk.session import job_dir, stored

LOG = logging.getLogger(__name__)
BITS = 20  # for each coordinate: steps of 0.0002 and 0.0004 degrees
AREA = (40.74, 40.76, -74.00, -73.98)  # south, north, west, east
COLUMNS = [c for c in harmonize.TRIP_MASTER_COLUMNS if c != "ride_id"]


def place_number(lat: Column, lng: Column) -> Column:
    """Interleaved bits of a position; NULL without one."""
    def steps(value: Column, low: float, width: float) -> Column:
        share = F.least(F.greatest((value - low) / width, F.lit(0.0)), F.lit(1.0))
        return F.floor(share * ((1 << BITS) - 1)).cast("bigint")

    number = F.lit(0).cast("bigint")
    for at, coordinate in enumerate((steps(lat, -90.0, 180.0), steps(lng, -180.0, 360.0))):
        for bit in range(BITS):
            number = number + F.shiftleft(F.shiftright(coordinate, bit).bitwiseAND(F.lit(1).cast("bigint")), 2 * bit + at)
    return number


def store_by_place(trips: DataFrame, store: str, files: int | None = None) -> None:
    """Store all trips by start point, replacing the previous ones, and the bounds of each file.

    Trips from one busy station are spread over several files by their lines.
    """
    spark = trips.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are drawn from a first pass over the rows, which would read all lines once more.
    keyed = stored(trips.select(*COLUMNS).withColumn("place", place_number(F.col("start_lat"), F.col("start_lng"))))
    (keyed.repartitionByRange(files, "place", "source_file", "csv_path", "line_no").sortWithinPartitions("place").drop("place")
     .write.mode("overwrite").parquet(f"{store}/trips_by_place"))
    (spark.read.parquet(f"{store}/trips_by_place").groupBy(F.col("_metadata.file_path").alias("file"))
     .agg(F.min("start_lat").alias("south"), F.max("start_lat").alias("north"), F.min("start_lng").alias("west"), F.max("start_lng").alias("east"))
     .write.mode("overwrite").parquet(f"{store}/place_files"))


def trips_in_area(spark: SparkSession, store: str, south: float, north: float, west: float, east: float) -> tuple[DataFrame, int, int]:
    """The stored trips that start in an area, bounds included, the number of files read for them and of all files."""
    bounds = spark.read.parquet(f"{store}/place_files")
    meets = (F.col("south") <= north) & (F.col("north") >= south) & (F.col("west") <= east) & (F.col("east") >= west)
    needed = [r["file"] for r in bounds.where(meets).select("file").collect()] if south <= north and west <= east else []
    total = bounds.count()
    LOG.info("trips in area: %d of %d files read", len(needed), total)
    schema = spark.read.parquet(f"{store}/trips_by_place").schema
    trips = spark.read.schema(schema).parquet(*needed) if needed else spark.createDataFrame([], schema)
    inside = F.col("start_lat").between(south, north) & F.col("start_lng").between(west, east)
    return trips.where(inside).select(*COLUMNS), len(needed), total


def run_trips_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all trips by place and return those that start in the default area."""
    store = job_dir(spark, "trips_in_area")
    store_by_place(inputs.trips(spark, data_dir), store)
    return trips_in_area(spark, store, *AREA)[0]
