"""Places of any shape where points crowd together, found on a grid.

A point is dense if enough points lie within a radius, itself included.  Dense points
within the radius of each other belong to one spot, and so do chains of them; other
points belong to every spot that has a dense point within their radius.

Points at one position are added up first.  Positions on the unit sphere fall into cubes
whose diagonal is the radius, so all points in a cube are near each other: a cube with
enough points needs no comparison to know that they are dense, and its dense points
are one spot.  Only positions in thinner cubes are compared with their surroundings, and
only cubes, not points, are linked to spots.  The dearest case left is the search for a
near pair between two neighbouring cubes that hold very many different positions.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.geo import EARTH_RADIUS_KM, haversine_km
from riderisk.operators.components import connected_components
from riderisk.session import stored

_SIDE = 1 << 21  # numbers that a cube's coordinate can take


def _cube(lat: Column, lng: Column, edge: float) -> Column:
    """One number for a position's cube; neighbours differ by fixed amounts."""
    lat, lng = F.radians(lat), F.radians(lng)
    x, y, z = (F.floor(v / edge) + _SIDE // 2 for v in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)))
    return (x * _SIDE + y) * _SIDE + z


def _steps() -> list[int]:
    """Differences to all cubes that can hold points within the radius."""
    return [(x * _SIDE + y) * _SIDE + z for x, y, z in itertools.product(range(-2, 3), repeat=3)]


def dense_spots(points: DataFrame, radius_m: float, least: int) -> DataFrame:
    """The positions of all spots, as ``lat, lng, spot, dense``.

    ``points`` has ``lat`` and ``lng`` without NULLs; the radius is at least 20 metres.  A
    position that isn't dense has a row for every spot near it, and none if there is none.
    """
    edge = radius_m / 1000 / EARTH_RADIUS_KM / math.sqrt(3) * (1 - 1e-9)
    places = stored(points.groupBy("lat", "lng").agg(F.count(F.lit(1)).alias("points")).withColumn("cube", _cube(F.col("lat"), F.col("lng"), edge)))
    cubes = stored(places.groupBy("cube").agg(F.sum("points").alias("held")))
    around = cubes.select("cube", F.explode(F.array(*[F.col("cube") + F.lit(s) for s in _steps()])).alias("next"))
    around = stored(around.join(cubes.select(F.col("cube").alias("next")), "next"))

    def near(left: DataFrame, right: DataFrame, cubes_near: DataFrame = around) -> DataFrame:
        """Pairs within the radius; the right side's columns start with ``to_``."""
        right = right.select(*[F.col(c).alias("next" if c == "cube" else f"to_{c}") for c in right.columns])
        apart = haversine_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng")) * 1000
        return left.join(cubes_near, "cube").join(right, "next").where(apart <= radius_m)

    full = cubes.where(F.col("held") >= least).select("cube")
    thin = places.join(full, "cube", "left_anti").select("lat", "lng", "cube")
    counted = near(thin, places).groupBy("lat", "lng", "cube").agg(F.sum("to_points").alias("near")).where(F.col("near") >= least)
    columns = ["lat", "lng", "cube"]
    dense = stored(places.join(full, "cube", "left_semi").select(*columns).unionByName(counted.select(*columns)))
    links = near(dense, dense, around.where(F.col("cube") < F.col("next"))).select(F.col("cube").alias("a"), F.col("next").alias("b")).distinct()
    spots = connected_components(dense.select(F.col("cube").alias("node")).distinct(), links)
    dense = stored(dense.join(spots.select(F.col("node").alias("cube"), F.col("component").alias("spot")), "cube"))
    others = near(thin.join(dense, ["lat", "lng"], "left_anti"), dense).select("lat", "lng", F.col("to_spot").alias("spot")).distinct()
    return (dense.select("lat", "lng", "spot", F.lit(True).alias("dense"))
            .unionByName(others.withColumn("dense", F.lit(False))))
