"""Point-in-box join on latitude/longitude without a nested loop.

Spark plans a pure ``BETWEEN`` join as a nested loop, costing points times
boxes.  Here each point gets exactly one grid cell and each box is exploded
into the cells it covers; an equi join on the cell finds the candidates and the
exact inclusive bounds decide.  A point has one cell, so no pair is produced
twice.

Boxes covering more than ``max_cells`` cells (a route with one end far away)
would explode into too many rows; those boxes are joined again on a grid 16
times coarser, recursively, and the results are unioned.  The boxes side is
counted before it is broadcast; past ``broadcast_limit`` box cells the grid join
shuffles both sides on the cell and adaptive execution splits hot cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coordinates beyond this magnitude share the outermost cells.
_MAX_ABS_COORD = 1e6
# Box cells broadcast at most (a few tens of megabytes).
DEFAULT_BROADCAST_LIMIT = 500_000


def _is_number(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _cell(c: Column, width: float) -> Column:
    inside = F.least(F.greatest(c, F.lit(-_MAX_ABS_COORD)), F.lit(_MAX_ABS_COORD))
    return F.floor(inside / F.lit(width))


def points_in_boxes(points: DataFrame, boxes: DataFrame, *, lat: str, lng: str,
                    bounds: Sequence[str] = ("min_lat", "max_lat", "min_lng", "max_lng"),
                    cell_deg: float = 0.003, max_cells: int = 256,
                    broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Every (box, point) pair with the point inside the box, bounds included.

    ``points`` carries columns ``lat`` and ``lng``; ``boxes`` carries the four
    ``bounds`` columns.  The result has all columns of both sides (names must
    not clash).  Boxes with a NULL bound match nothing.  The boxes are read more
    than once, so pass them as a stored table if they are dear to derive.
    """
    min_lat, max_lat, min_lng, max_lng = (F.col(b) for b in bounds)
    p_lat, p_lng = F.col(lat), F.col(lng)

    valid = _is_number(min_lat) & _is_number(max_lat) & _is_number(min_lng) & _is_number(max_lng)
    rows = (_cell(max_lat, cell_deg) - _cell(min_lat, cell_deg) + 1)
    cols = (_cell(max_lng, cell_deg) - _cell(min_lng, cell_deg) + 1)
    sized = (boxes.where(valid & (min_lat <= max_lat) & (min_lng <= max_lng))
             .withColumn("_ncells", rows * cols))

    small_boxes = sized.where(F.col("_ncells") <= max_cells)
    large_boxes = sized.where(F.col("_ncells") > max_cells).drop("_ncells")
    counts = sized.agg(F.sum(F.when(F.col("_ncells") <= max_cells, F.col("_ncells"))).alias("cells"),
                       F.count_if(F.col("_ncells") > max_cells).alias("large")).first()
    n_cells, n_large = counts["cells"] or 0, counts["large"]

    cells = (small_boxes.drop("_ncells")
             .withColumn("_cy", F.explode(F.sequence(_cell(min_lat, cell_deg), _cell(max_lat, cell_deg))))
             .withColumn("_cx", F.explode(F.sequence(_cell(min_lng, cell_deg), _cell(max_lng, cell_deg)))))
    located = (points.where(_is_number(p_lat) & _is_number(p_lng))
               .withColumn("_cy", _cell(p_lat, cell_deg))
               .withColumn("_cx", _cell(p_lng, cell_deg)))

    inside = (p_lat >= min_lat) & (p_lat <= max_lat) & (p_lng >= min_lng) & (p_lng <= max_lng)
    box_side = F.broadcast(cells) if n_cells <= broadcast_limit else cells
    grid_pairs = located.join(box_side, ["_cy", "_cx"], "inner").where(inside).drop("_cy", "_cx")

    if n_large == 0:
        return grid_pairs
    coarser = cell_deg * 16
    if coarser < 360:
        # Oversized boxes go through a coarser grid of their own.
        wide_pairs = points_in_boxes(points, large_boxes, lat=lat, lng=lng, bounds=bounds,
                                     cell_deg=coarser, max_cells=max_cells,
                                     broadcast_limit=broadcast_limit)
    else:
        wide_pairs = (points.where(_is_number(p_lat) & _is_number(p_lng))
                      .join(F.broadcast(large_boxes), inside, "inner"))
    return grid_pairs.unionByName(wide_pairs)
