"""Station index and route risk against nested-loop computations in Python."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

import brute
from riderisk.operators.range_join import points_in_boxes
from riderisk.plans import inputs, models, routes, stations


@pytest.fixture(scope="module")
def parsed(data_root):
    path = os.path.join(data_root, "sf0.01")
    trips = brute.trip_master(pd.read_parquet(os.path.join(path, "trip_lines.parquet")))
    crashes = [c for c in brute.collision_records(pd.read_parquet(os.path.join(path, "crash_lines.parquet")))
               if c["latitude"] is not None and c["longitude"] is not None]
    return path, trips, crashes


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_station_index_matches_nested_loop(spark, parsed):
    path, trips, crashes = parsed
    want = brute.station_index(trips, crashes)
    got = {r["name"]: r.asDict() for r in stations.run_station_safety_index(spark, path).collect()}
    assert set(got) == set(want)
    for name, w in want.items():
        g = got[name]
        for col in ("trip_count", "crash_count", "injuries", "deaths", "borough", "zip_code"):
            assert g[col] == w[col], (name, col, g[col], w[col])
        for col in ("lat", "lng", "risk_index"):
            assert _close(g[col], w[col]), (name, col)


def test_grid_join_equals_nested_loop(spark):
    # Made-up boxes: edges, a point on two boxes, a huge box and NULL bounds.
    boxes = spark.createDataFrame(
        [("a", 40.0, 40.003, -74.0, -73.997), ("b", 40.003, 40.006, -74.0, -73.997),
         ("huge", 0.0, 41.0, -75.0, 0.0), ("null", None, 40.1, -74.0, -73.9)],
        "id string, min_lat double, max_lat double, min_lng double, max_lng double")
    pts = [(i, 40.0 + (i % 13) * 0.0005, -74.0 + (i % 7) * 0.0005) for i in range(200)]
    pts += [(1000, 40.003, -73.997), (1001, 0.0, 0.0), (1002, None, -74.0), (1003, float("nan"), -74.0)]
    points = spark.createDataFrame(pts, "pid int, lat double, lng double")
    got = sorted((r["id"], r["pid"]) for r in points_in_boxes(points, boxes, lat="lat", lng="lng",
                                                               cell_deg=0.001, max_cells=50).collect())
    want = sorted((b[0], p[0]) for b in map(tuple, boxes.collect()) for p in pts
                  if None not in b and p[1] is not None and not math.isnan(p[1])
                  and b[1] <= p[1] <= b[2] and b[3] <= p[2] <= b[4])
    assert got == want


def test_route_risk_matches_python(spark, parsed):
    path, trips, crashes = parsed
    nyc = [t for t in trips if t["system"] == "NYC"]
    volume = Counter((t["start_station_name"], t["end_station_name"]) for t in nyc
                     if t["start_station_name"] is not None and t["end_station_name"] is not None
                     and t["start_lat"] is not None and t["end_lat"] is not None)
    top = sorted(volume.items(), key=lambda kv: (-kv[1], kv[0][0].encode(), kv[0][1].encode()))[:500]
    got = {(r["source"], r["target"]): r.asDict() for r in routes.run_route_risk(spark, path).collect()}
    assert set(got) == {k for k, _ in top}
    sums = defaultdict(lambda: [[], [], [], []])
    for t in nyc:
        key = (t["start_station_name"], t["end_station_name"])
        if key in got:
            for i, c in enumerate(("start_lat", "start_lng", "end_lat", "end_lng")):
                if t[c] is not None:
                    sums[key][i].append(t[c])
    for key, vol in top:
        s_lat, s_lng, e_lat, e_lng = (math.fsum(v) / len(v) if v else None for v in sums[key])
        g = got[key]
        assert g["volume"] == vol
        lo_lat, hi_lat = (s_lat, e_lat) if s_lat < e_lat else (e_lat, s_lat)
        lo_lng, hi_lng = (s_lng, e_lng) if s_lng < e_lng else (e_lng, s_lng)
        hits = sum(1 for c in crashes if c["collision_id"] is not None
                   and lo_lat <= c["latitude"] <= hi_lat and lo_lng <= c["longitude"] <= hi_lng)
        assert g["path_accidents"] == hits, key
        dist = math.sqrt((s_lat - e_lat) ** 2 + (s_lng - e_lng) ** 2) or 1e-4
        assert _close(g["dist_deg"], dist), (key, g["dist_deg"], dist)
        assert _close(g["risk_ratio"], hits * 1000 / (vol * dist))


def test_round_trip_route_risk(spark):
    # Made-up trips: a round trip with a collision on its exact point.
    rows = [("f", "p", i, "NYC", "202101", "S", "S", 40.5, -74.0, 40.5, -74.0) for i in range(10)]
    trips = spark.createDataFrame(rows, "source_file string, csv_path string, line_no bigint, system string, "
                                        "yyyymm string, start_station_name string, end_station_name string, "
                                        "start_lat double, start_lng double, end_lat double, end_lng double")
    crashes = spark.createDataFrame([(1, 40.5, -74.0)], "collision_id bigint, latitude double, longitude double")
    r = routes.route_risk(trips, crashes).collect()[0]
    assert r["dist_deg"] == pytest.approx(1e-4) and r["risk_ratio"] == pytest.approx(1_000_000)


def test_station_pairs_count(spark, sf01):
    pairs = stations.run_station_crash_pairs(spark, sf01)
    index = stations.run_station_safety_index_unstored(spark, sf01)
    assert pairs.count() >= index.agg({"crash_count": "sum"}).first()[0]
    assert inputs.collisions(spark, sf01).count() > 0


def test_successors_and_index_changes(spark):
    """Made-up stations: one renamed in place, one far away, one still in use."""
    trips = spark.createDataFrame([("Old", "202001", 40.7, -74.0), ("Old", "202002", 40.7, -74.0), ("New", "202003", 40.701, -74.001),
                                   ("Far", "202003", 40.8, -74.0), ("Both", "202002", 40.7, -74.0), ("Nowhere", "202003", None, None)],
                                  "start_station_name string, yyyymm string, start_lat double, start_lng double")
    found = {tuple(r) for r in stations.station_successors(trips).collect()}
    assert found == {("Old", "New", "202002", "202003", 2, 1), ("Both", "New", "202002", "202003", 1, 1)}
    schema = "name string, trip_count long, risk_index double, insurance_tier string"
    before = spark.createDataFrame([("a", 1, 1.0, "Tier 1"), ("b", 2, 2.0, "Tier 1"), ("gone", 3, 3.0, "Tier 2")], schema)
    after = spark.createDataFrame([("a", 5, 1.0, "Tier 1"), ("b", 2, 5.0, "Tier 1"), ("new", 1, None, "Tier 1")], schema)
    changes = {r["name"]: r["index_change"] for r in models.station_index_changes(before, after).collect()}
    assert changes == {"b": 3.0, "gone": None, "new": None}
    assert models.station_index_changes(after, after).isEmpty()


def test_centrality_solves_its_equation(spark):
    """Made-up trips with a round trip, a repeated route and a station that nobody leaves."""
    steps = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "a"), ("b", "b"), ("c", "end"), ("a", "end"), (None, "a"), ("d", None)]
    trips = spark.createDataFrame(steps, "start_station_name string, end_station_name string")
    names = ["a", "b", "c", "end"]
    matrix = np.zeros((4, 4))
    for start, end in steps:
        if start and end:
            matrix[names.index(end), names.index(start)] += 1
    matrix[:, 3] = 1
    want = np.linalg.solve(np.eye(4) - 0.85 * matrix / matrix.sum(axis=0), np.full(4, 0.15 / 4))
    got = {r["name"]: r["centrality"] for r in routes.station_centrality(trips).collect()}
    assert got == pytest.approx(dict(zip(names, want)), rel=1e-9)
    assert routes.station_centrality(trips.limit(0)).isEmpty()


@pytest.mark.parametrize("counts, want", [
    ([(1, 0), (10, 3), (100, 4), (5000, 90)], None),
    ([(2, 9), (10, 3), (100, 1), (100, 0)], None),
    ([(5, 1), (5, 3)], [2, 2]),  # equal volumes: the mean
    ([(5, 0), (7, 0)], [0, 0]),
    ([(5, 0), (7, 0), (9, 2), (9, 4)], [0, 0, 3, 3]),  # collisions at the busiest only: the limit
])
def test_crash_model(spark, counts, want):
    index = spark.createDataFrame([(str(i), *c) for i, c in enumerate(counts)], "name string, trip_count long, crash_count long")
    found, coefficients = models.station_crash_model(index)
    rows = found.orderBy("name").collect()
    expected = [r["expected_crashes"] for r in rows]
    if want is None:  # the two equations that the highest likelihood solves
        a, b = coefficients.first()
        assert expected == pytest.approx([math.exp(a + b * math.log(n)) for n, _ in counts], rel=1e-9)
        assert sum(expected) == pytest.approx(sum(c for _, c in counts), rel=1e-9)
        assert sum(e * math.log(n) for e, (n, _) in zip(expected, counts)) == pytest.approx(sum(c * math.log(n) for n, c in counts), rel=1e-9)
    else:
        assert expected == want
    assert [r["crash_ratio"] for r in rows] == [c / e if e else None for e, (_, c) in zip(expected, counts)]
