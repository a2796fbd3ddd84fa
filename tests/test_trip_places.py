"""Trips read by area against a search through all trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from riderisk.plans import inputs, trip_places
from riderisk.session import stored


def test_area_equals_a_whole_search_and_reads_few_files(spark, sf001, tmp_path):
    trips = stored(inputs.trips(spark, sf001).select(*trip_places.COLUMNS))
    trip_places.store_by_place(trips, str(tmp_path), files=40)
    assert spark.read.parquet(f"{tmp_path}/trips_by_place").count() == trips.count()
    at = trips.where("start_lat > 40").orderBy("source_file", "csv_path", "line_no").first()
    block = (at["start_lat"] - .005, at["start_lat"] + .005, at["start_lng"] - .005, at["start_lng"] + .005)
    for south, north, west, east in (block, trip_places.AREA, (-90, 90, -180, 180), (40.8, 40.7, -74, -73), (0, 0, 0, 0)):
        found, read, total = trip_places.trips_in_area(spark, str(tmp_path), south, north, west, east)
        want = trips.where(F.col("start_lat").between(south, north) & F.col("start_lng").between(west, east))
        assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
        if (south, north, west, east) == block:
            assert not want.isEmpty() and 0 < read <= total / 2


def test_trips_are_read_once_to_store_them(spark, sf001, tmp_path):
    trips = stored(inputs.trips(spark, sf001).select(*trip_places.COLUMNS))
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    trip_places.store_by_place(trips.mapInArrow(counted, trips.schema), str(tmp_path), files=4)
    assert seen.value == trips.count()
