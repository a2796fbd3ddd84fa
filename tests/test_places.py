"""Nearest places and points along lines against nested loops, on made-up coordinates."""

from __future__ import annotations

import math
import random

import pytest

from riderisk.operators.corridor import points_near_lines
from riderisk.operators.nearest import least_lines, nearest_place
from riderisk.plans import routes, stations


def _metres(a, b) -> float:
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def test_nearest_place_equals_nested_loop(spark):
    pick = random.Random(5)
    places = [(f"s{i}", 40.7 + pick.uniform(-.05, .05), -74 + pick.uniform(-.05, .05)) for i in range(60)]
    places += [("b", 10.0, 179.99), ("a", 10.0, 179.99), ("nowhere", None, 1.0)]
    points = [(40.7 + pick.uniform(-.2, .2), -74 + pick.uniform(-.2, .2)) for _ in range(150)]
    points += [(0.0, 0.0), (0.0, 0.0), (10.0, -179.99), (-90.0, 5.0), (places[0][1], places[0][2]), (None, 3.0)]
    frame = spark.createDataFrame(places, "name string, lat double, lng double")
    found = {(r["lat"], r["lng"]): r for r in nearest_place(spark.createDataFrame(points, "lat double, lng double"), frame).collect()}
    assert set(found) == {p for p in points if p[0] is not None}
    for point, row in found.items():
        distance, name = min((_metres(point, (lat, lng)), name) for name, lat, lng in places if lat is not None)
        assert row["distance_m"] == pytest.approx(distance, abs=1e-3) and row["name"] == name
    assert nearest_place(frame, frame.where("lat > 80")).isEmpty()


def test_nearest_place_sorts_no_pairs(spark):
    pairs = spark.range(9).selectExpr("1D lat", "2D lng", "0D x", "0D y", "0D z", "id + 3D to_x", "0D to_y", "0D to_z")
    least = least_lines(pairs)
    assert "Sort" not in least._jdf.queryExecution().executedPlan().toString()
    assert [r["least"] for r in least.collect()] == [9.0]


def test_every_collision_has_one_nearest_station(spark):
    trips = spark.createDataFrame([("A", 40.7, -74.0), ("B", 40.8, -74.0), (None, 40.7, -74.0)], "start_station_name string, start_lat double, start_lng double")
    crashes = spark.createDataFrame([("f", i, i, lat, -74.0) for i, lat in enumerate([40.71, 40.71, 40.79, 0.0])],
                                    "source_file string, line_no long, collision_id long, latitude double, longitude double")
    found = stations.collision_nearest_station(trips, crashes).orderBy("line_no").collect()
    assert [r["station"] for r in found] == ["A", "A", "B", "A"]
    found = stations.collision_nearest_station(trips.limit(0), crashes).collect()
    assert len(found) == 4 and {r["distance_m"] for r in found} == {None}


def _from_line(point, line) -> float:
    across = math.cos(math.radians((line[0] + line[2]) / 2))
    flat = [(math.radians(lng) * across * 6371000, math.radians(lat) * 6371000) for lat, lng in (point, line[:2], line[2:])]
    (x, y), (ax, ay), (bx, by) = flat
    length = (bx - ax) ** 2 + (by - ay) ** 2
    t = max(0, min(1, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length)) if length else 0
    return math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay))


def test_points_along_lines_equal_nested_loop(spark):
    pick = random.Random(6)
    spot = lambda: (40.7 + pick.uniform(-.02, .02), -74 + pick.uniform(-.02, .02))
    lines = [(i, *spot(), *spot()) for i in range(25)] + [(25, 40.7, -74.0, 40.7, -74.0), (26, 40.7, -74.0, 0.0, 0.0), (27, 40.7, None, 40.7, -74.0)]
    points = [(i, *spot()) for i in range(500)] + [(500, 40.7, -74.0), (501, 20.35, -37.0), (502, None, -74.0)]
    found = points_near_lines(spark.createDataFrame(points, "point long, lat double, lng double"),
                              spark.createDataFrame(lines, "line long, s_lat double, s_lng double, e_lat double, e_lng double"), 150.0)
    want = {(p[0], line[0]) for p in points for line in lines if None not in p and None not in line and _from_line(p[1:], line[1:]) <= 150}
    pairs = [(r["point"], r["line"]) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == want and (501, 26) in want


def test_corridor_leaves_the_box_corners_out(spark):
    route = spark.createDataFrame([("A", "B", 10, 40.70, -74.00, 40.72, -73.98, 0.028), ("C", "D", 5, None, None, 40.7, -74.0, None)],
                                  "source string, target string, volume long, s_lat double, s_lng double, e_lat double, e_lng double, dist_deg double")
    crashes = spark.createDataFrame([(1, 40.71, -73.99, 1, None), (1, 40.71, -73.99, 2, 1), (2, 40.70, -73.98, 5, 5), (None, 40.71, -73.99, 1, 1)],
                                    "collision_id long, latitude double, longitude double, cyclist_injured long, cyclist_killed long")
    rows = {r["source"]: r for r in routes.route_corridor_risk(route, crashes).collect()}
    assert [rows["A"][c] for c in ("corridor_accidents", "injuries", "deaths")] == [2, 3, 1]
    assert rows["A"]["risk_ratio"] == pytest.approx(2000 / 0.28)
    assert rows["C"]["corridor_accidents"] == 0 and rows["C"]["risk_ratio"] is None
