"""Nearest place of every point on the sphere, without comparing all with all.

Places and points become points of the unit sphere in space, where a straight
line is shorter exactly if the way over the surface is.  A grid of cubes finds for
each point the places in its own and the neighbouring cubes; a place at most one
cube's edge away is then certainly the nearest.  Points that have none so near try
again with larger cubes, up to one that holds half the sphere, so empty areas cost
a few rounds and dense ones few comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.geo import haversine_km
from riderisk.session import stored

FIRST_EDGE = 4e-5  # 255 metres
GROWTH = 8
MOST_SENT = 500_000  # places in cubes that every task may get
SAME = 1e-12  # 6 micrometres: rounding can't part places that are equally near by more


def _in_space(lat: Column, lng: Column) -> tuple[Column, Column, Column]:
    lat, lng = F.radians(lat), F.radians(lng)
    return F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)


def _line() -> Column:
    """Square of the straight line between a position and a place."""
    return sum(((F.col(c) - F.col(f"to_{c}")) * (F.col(c) - F.col(f"to_{c}")) for c in "xyz"), F.lit(0.0))


def least_lines(pairs: DataFrame) -> DataFrame:
    """For every position the ``least`` square of its lines to places.

    A position can have thousands of places beside it.  The least of plain numbers is kept in
    a hash table as pairs are made; with names among them all pairs would be sorted first.
    """
    return pairs.groupBy("lat", "lng", *"xyz").agg(F.min(_line()).alias("least"))


def nearest_place(points: DataFrame, places: DataFrame, first_edge: float = FIRST_EDGE) -> DataFrame:
    """``lat, lng, name, distance_m`` for every different position among the points.

    Both tables have ``lat`` and ``lng``, the places a ``name`` too; rows without a
    position are left out.  Of equally near places the lowest name is taken, and
    without any place the result is empty.
    """
    def positions(frame: DataFrame, *names: str) -> DataFrame:
        kept = frame.where("lat IS NOT NULL AND lng IS NOT NULL").select("lat", "lng", *names).distinct()
        return stored(kept.withColumns(dict(zip("xyz", _in_space(F.col("lat"), F.col("lng"))))))

    places = positions(places, "name").select("name", *[F.col(c).alias(f"to_{c}") for c in ("lat", "lng", "x", "y", "z")])
    left, edge, done = positions(points), first_edge, []
    sent = F.broadcast if places.count() * 27 <= MOST_SENT else lambda frame: frame
    near = F.struct(haversine_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng")).alias("km"), "name")
    while not places.isEmpty():
        around = places
        for c in "xyz":
            cube = F.floor(F.col(f"to_{c}") / edge)
            around = around.withColumn(f"cube_{c}", F.explode(F.array(cube - 1, cube, cube + 1)))

        def beside(frame: DataFrame) -> DataFrame:
            own = frame.withColumns({f"cube_{c}": F.floor(F.col(c) / edge) for c in "xyz"})
            return own.join(sent(around), [f"cube_{c}" for c in "xyz"])

        least = stored(least_lines(beside(left)).where(F.lit(edge >= 2) | (F.col("least") <= (edge * (1 - 1e-6)) ** 2)))
        found = stored(beside(least).where(_line() <= F.pow(F.sqrt("least") + SAME, F.lit(2.0)))
                       .groupBy("lat", "lng").agg(F.min(near).alias("near")))
        done.append(found.select("lat", "lng", "near.name", (F.col("near.km") * 1000).alias("distance_m")))
        left = stored(left.join(found.select("lat", "lng"), ["lat", "lng"], "left_anti"))
        if edge >= 2 or left.isEmpty():
            break
        edge *= GROWTH
    if not done:
        return left.select("lat", "lng", F.lit(None).cast("string").alias("name"), F.lit(None).cast("double").alias("distance_m")).limit(0)
    whole = done[0]
    for more in done[1:]:
        whole = whole.union(more)
    return whole
