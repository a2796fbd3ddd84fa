"""Points within a given distance of straight lines on the map.

A line is cut into short pieces, and each piece asks for the grid cells that it can
reach; a diagonal line thus meets the cells along it and not those of its whole box.
An equi join on the cell finds the candidates, the distance to the line decides.
Long lines use a coarser grid, so no line asks for more than some thousand cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.geo import EARTH_RADIUS_KM
from riderisk.session import stored

CELL_DEG = 0.003
MOST_PIECES = 256
COARSER = 16
MOST_SENT = 500_000  # cells that every task may get

ENDS = ("s_lat", "s_lng", "e_lat", "e_lng")


def _metres_from_line(lat: Column, lng: Column) -> Column:
    """Distance from the line's nearest point on a flat map that is true at its middle latitude."""
    s_lat, s_lng, e_lat, e_lng = map(F.col, ENDS)
    across = F.cos(F.radians((s_lat + e_lat) / 2))
    dx, dy = F.radians(e_lng - s_lng) * across, F.radians(e_lat - s_lat)
    px, py = F.radians(lng - s_lng) * across, F.radians(lat - s_lat)
    along = F.coalesce(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.lit(EARTH_RADIUS_KM * 1000) * F.sqrt(F.pow(px - along * dx, 2) + F.pow(py - along * dy, 2))


def points_near_lines(points: DataFrame, lines: DataFrame, width_m: float) -> DataFrame:
    """Every (line, point) pair at most ``width_m`` metres apart.

    Points have ``lat`` and ``lng``; lines have ``s_lat, s_lng, e_lat, e_lng``, and
    the other columns' names differ.  Lines without an end match nothing.
    """
    s_lat, s_lng, e_lat, e_lng = map(F.col, ENDS)
    pad_lat = F.degrees(F.lit(width_m / (EARTH_RADIUS_KM * 1000))) * (1 + 1e-6)
    pad_lng = F.least(pad_lat / F.greatest(F.cos(F.radians((s_lat + e_lat) / 2)), F.lit(1e-3)), F.lit(360.0))
    reach = F.greatest(F.abs(e_lat - s_lat), F.abs(e_lng - s_lng), pad_lng)
    size = F.lit(CELL_DEG)
    for _ in range(4):
        size = F.when(reach > size * MOST_PIECES, size * COARSER).otherwise(size)
    whole = lines.where(" AND ".join(f"{end} IS NOT NULL" for end in ENDS))
    sized = stored(whole.withColumn("_size", size).withColumn("_line", F.monotonically_increasing_id()))
    pieces = F.ceil(F.greatest(F.abs(e_lat - s_lat), F.abs(e_lng - s_lng)) / F.col("_size")) + 1
    cut = sized.withColumn("_pieces", pieces).withColumn("_piece", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_pieces"))))
    for axis, start, end, pad in (("y", s_lat, e_lat, pad_lat), ("x", s_lng, e_lng, pad_lng)):
        a, b = (start + (end - start) * (F.col("_piece") - i) / F.col("_pieces") for i in (1, 0))
        cut = cut.withColumn(f"_{axis}", F.explode(F.sequence(F.floor((F.least(a, b) - pad) / F.col("_size")), F.floor((F.greatest(a, b) + pad) / F.col("_size")))))
    cells = stored(cut.select("_line", "_size", "_y", "_x").distinct())
    reached = cells.join(sized.drop("_size"), "_line")
    # One to five sizes are in use, and a point has one cell in each.
    sizes = [r["_size"] for r in sized.select("_size").distinct().collect()]
    located = (points.where("lat IS NOT NULL AND lng IS NOT NULL").withColumn("_size", F.explode(F.array(*map(F.lit, sizes)) if sizes else F.array().cast("array<double>")))
               .withColumn("_y", F.floor(F.col("lat") / F.col("_size"))).withColumn("_x", F.floor(F.col("lng") / F.col("_size"))))
    side = F.broadcast(reached) if cells.count() <= MOST_SENT else reached
    return (located.join(side, ["_size", "_y", "_x"]).where(_metres_from_line(F.col("lat"), F.col("lng")) <= width_m)
            .drop("_size", "_y", "_x", "_line"))
