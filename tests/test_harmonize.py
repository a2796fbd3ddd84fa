"""The JVM-side parse and harmonisation against a row-by-row Python parse."""

from __future__ import annotations

import csv
import math
import os
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from riderisk.functions.timeparse import parse_trip_timestamp
from riderisk.plans import harmonize
from riderisk.sources import tables
from riderisk.sources.csv_lines import split_record

TRIP_COLS = ("source_file", "csv_path", "line_no", "system", "yyyymm", "started_at", "ended_at",
             "start_station_name", "start_station_id", "end_station_name", "end_station_id",
             "start_lat", "start_lng", "end_lat", "end_lng", "member_casual", "duration_s")


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


def _compare(spark_rows, expected, key, cols):
    got = {tuple(r[k] for k in key): r for r in spark_rows}
    want = {tuple(r[k] for k in key): r for r in expected}
    assert set(got) == set(want)
    bad = [(k, c, got[k][c], want[k][c]) for k in want for c in cols if not _same(got[k][c], want[k][c])]
    assert not bad, bad[:10]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trip_master_matches_python_parse(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    lines = pd.read_parquet(os.path.join(path, "trip_lines.parquet"))
    expected = brute.trip_master(lines)
    got = [r.asDict() for r in harmonize.trip_master(tables.trip_lines(spark, path)).collect()]
    _compare(got, expected, ("source_file", "csv_path", "line_no"), TRIP_COLS)
    ids = [r["ride_id"] for r in got]
    assert len(set(ids)) == len(ids)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collision_records_match_python_parse(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    lines = pd.read_parquet(os.path.join(path, "crash_lines.parquet"))
    expected = brute.collision_records(lines)
    got = [r.asDict() for r in harmonize.collision_records(tables.crash_lines(spark, path)).collect()]
    _compare(got, expected, ("source_file", "line_no"), harmonize.COLLISION_COLUMNS)


def test_small_odd_member(spark):
    # Made-up member covering each rejection reason and each timestamp style.
    header = "tripduration,starttime,stoptime,start station id,start station name,start station latitude," \
             "start station longitude,end station id,end station name,end station latitude," \
             "end station longitude,bikeid,usertype,birth year,gender"
    good = '10,9/1/2014 00:00:25,1/2/2015 0:01,72.0,"A, B",40.7,-74.0,5329.03,C,NULL,-73.9,1,Customer,1990,1'
    rows = [(1, header), (2, good), (3, header), (4, ""), (5, '1,"open'), (6, '1,"a"b'), (7, "1,2")]
    df = spark.createDataFrame([("2014-x.zip", "d/201409-trips.csv", n, l) for n, l in rows],
                               "source_file string, csv_path string, line_no bigint, line string")
    kinds = {r["line_no"]: r["kind"] for r in harmonize.classified_trip_lines(df).collect()}
    assert kinds == {1: None, 2: "data", 3: "header", 4: "empty", 5: "fields", 6: "fields", 7: "fields"}
    trip = harmonize.trip_master(df).collect()[0]
    assert trip["start_station_id"] == "72" and trip["end_station_id"] == "5329.03"
    assert trip["start_station_name"] == "A, B" and trip["end_lat"] is None
    assert str(trip["started_at"]) == "2014-09-01 00:00:25" and str(trip["ended_at"]) == "2015-01-02 00:01:00"
    assert trip["system"] == "NYC" and trip["yyyymm"] == "201409"


def test_second_sixty_is_no_time(spark):
    texts = ["6/1/2015 10:15:60", "2015-06-01 10:15:60", "6/1/2015 10:15:59", "6/1/2015 10:15"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_trip_timestamp(F.col("t")).alias("t")).collect()
    assert [r["t"] for r in rows] == [None, None, datetime(2015, 6, 1, 10, 15, 59), datetime(2015, 6, 1, 10, 15)]


def test_us_times_are_split_from_one_reading_of_the_text(spark):
    assert str(parse_trip_timestamp(F.col("the_text"))).count("the_text") <= 4
    texts = {"7/1/2014 0:05": datetime(2014, 7, 1, 0, 5), "07/01/2014 13:05:09": datetime(2014, 7, 1, 13, 5, 9),
             "2/30/2014 1:05": None, "7/1/2014 13:05:60": None, "7/1/2014 24:00": None, "13/1/2014 1:00": None}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_trip_timestamp(F.col("t")).alias("at"))
    assert {r["t"]: r["at"] for r in found.collect()} == texts


def test_fully_quoted_lines_split_like_any_other(spark):
    """Made-up lines, some with commas or quotes inside their fields."""
    lines = ['"a","b"', '"a,b","","c"', '""', '"",""', '"a""b","c"', '"a,""b"', '"x",y,"z"', '"a"', '",",","']
    found = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string").select("i", split_record(F.col("line")).alias("f"))
    assert {r["i"]: r["f"] for r in found.collect()} == {i: next(csv.reader([line])) for i, line in enumerate(lines)}
