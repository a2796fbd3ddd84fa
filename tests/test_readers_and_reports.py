"""Odd inputs of the readers, and reports that account for every line."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from riderisk.functions.timeparse import crash_timestamp, parse_crash_date, parse_trip_timestamp
from riderisk.operators.range_join import points_in_boxes
from riderisk.plans import exposure, ingest, routes
from riderisk.sources import tables

NAMES = ("CRASH DATE,CRASH TIME,BOROUGH,ZIP CODE,LATITUDE,LONGITUDE,LOCATION,ON STREET NAME,NUMBER OF CYCLIST INJURED,"
         "NUMBER OF CYCLIST KILLED,CONTRIBUTING FACTOR VEHICLE 1,COLLISION_ID,VEHICLE TYPE CODE 1")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_are_wall_clocks_in_any_zone(spark, zone):
    texts = {"3/10/2019 2:30": dt.datetime(2019, 3, 10, 2, 30), "3/10/2019 02:30:05": dt.datetime(2019, 3, 10, 2, 30, 5),
             "2021-06-14 17:23:05.1234567": dt.datetime(2021, 6, 14, 17, 23, 5, 123456), "2019-03-10 02:30:00": dt.datetime(2019, 3, 10, 2, 30),
             "2021-6-4 7:3:5": None, "13/1/2019 1:00": None, "1/1/2019 25:00": None}
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_trip_timestamp(F.col("t")).alias("v")).collect()
        crash = spark.createDataFrame([("03/10/2019", "2:30")], "d string, t string").select(
            crash_timestamp(parse_crash_date(F.col("d")), F.col("t")).alias("v")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {r["t"]: r["v"] for r in rows} == texts
    assert crash["v"] == dt.datetime(2019, 3, 10, 2, 30)


def test_distant_points_are_joined(spark):
    points = spark.createDataFrame([(5e6, 5e6), (0.001, 0.001)], "lat double, lng double")
    boxes = spark.createDataFrame([(4e6, 6e6, 4e6, 6e6), (0.0, 0.002, 0.0, 0.002)], "min_lat double, max_lat double, min_lng double, max_lng double")
    assert points_in_boxes(points, boxes, lat="lat", lng="lng").count() == 2


def test_constant_sides_give_null(spark):
    slots = spark.createDataFrame([(5, 1), (5, 2), (5, 4)], "trip_count long, crash_count long")
    assert exposure.exposure_correlation(slots).first()["r"] is None
    assert tuple(exposure.exposure_regression(slots).first()) == (None, None, None)
    flat = slots.select(F.col("crash_count").alias("trip_count"), F.col("trip_count").alias("crash_count"))
    assert tuple(exposure.exposure_regression(flat).first()) == (0.0, 5.0, None)


def test_report_quotes_are_doubled(spark, tmp_path):
    routes.write_report_csv(spark.createDataFrame([('a "b", c', 1)], "name string, rank int"), f"{tmp_path}/report", ["rank"])
    part = next(p for p in (tmp_path / "report").iterdir() if p.suffix == ".csv")
    assert list(csv.reader(part.open())) == [["name", "rank"], ['a "b", c', "1"]]


def _crash_lines(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in lines]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def _crash(lat, key, injured=0):
    return f"01/02/2020,3:04,,,{lat},-73.9,,,{injured},0,,{key},"


def test_every_collision_line_is_accounted_for(spark, tmp_path):
    lines = _crash_lines(spark, {
        "a": [(1, NAMES), (2, _crash(40.7, 1)), (3, _crash("NaN", 2)), (4, _crash("", 3)), (5, "x,y"), (6, _crash(40.8, 1, 2)), (7, _crash(40.9, ""))],
        "headless": [(2, _crash(40.7, 9))], "only header": [(1, NAMES)]})
    report = [tuple(r) for r in ingest.collision_load_report(lines).collect()]
    assert report == [("a", 6, 1, 2, 3), ("headless", 1, 1, 0, 0), ("only header", 0, 0, 0, 0)]
    stored, dropped = ingest.collision_ingest(lines, f"{tmp_path}/store")
    assert (stored.count(), dropped) == (3, 2)
    current = {r["collision_id"]: (r["line_no"], r["cyclist_injured"], r["reports"]) for r in ingest.collision_current(stored).collect()}
    assert current == {1: (6, 2, 2), None: (7, 0, 1)}


def test_manifest_audit_lists_every_pair(spark, sf001):
    manifest, lines = tables.ingest_manifest(spark, sf001), tables.trip_lines(spark, sf001)
    audit = ingest.manifest_audit(manifest, lines).toPandas()
    recorded = {(r["source_file"], r["csv_path"]): r["row_count"] for r in manifest.collect()}
    stored = {(r["source_file"], r["csv_path"]): r["data_rows"] for r in ingest.archive_member_index(lines).collect()}
    assert len(audit) == len(recorded.keys() | stored.keys())
    for row in audit.itertuples():
        key = row.source_file, row.csv_path
        expected = ("missing" if key not in stored else "new" if key not in recorded else
                    "ok" if recorded[key] == stored[key] else "differs")
        assert row.status == expected


def test_months_stay_text(spark, sf001, tmp_path):
    master = ingest.trip_master_rebuild(tables.trip_lines(spark, sf001), f"{tmp_path}/master")
    assert dict(master.dtypes)["yyyymm"] == "string"
