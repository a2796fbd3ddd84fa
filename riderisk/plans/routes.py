"""Route risk graph: the busiest directed station pairs and the collisions
inside each route's bounding box, scaled by volume and length.

    risk_ratio = path_accidents * 1000 / (volume * dist_deg)

Plan shape: route volumes are a grouped count with partial aggregation; the
top routes (a fixed ``top_n``, so their size is bounded) are broadcast to cut
the trip table down with a semi join before the coordinate means; the boxes
meet collisions through the grid join, and counts are aggregated before being
joined back so that routes without collisions keep a zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riderisk.functions.geo import degree_distance, inside_geofence
from riderisk.operators.corridor import points_near_lines
from riderisk.operators.range_join import points_in_boxes
from riderisk.plans import inputs
from riderisk.session import checkpoint_dir, job_dir, stored

TOP_ROUTES = 500
ROUTE_COLUMNS = ("source", "target", "volume", "s_lat", "s_lng", "e_lat", "e_lng", "min_lat", "max_lat",
                 "min_lng", "max_lng", "path_accidents", "dist_deg", "risk_ratio")
MAP_COLUMNS = ("source", "target", "s_lat", "s_lng", "e_lat", "e_lng", "risk_ratio", "risk_cap", "risk_clipped")
MARKER_SIZE = 10
CORRIDOR_M = 150.0


def top_routes(trips: DataFrame, top_n: int = TOP_ROUTES, min_volume: int | None = None) -> DataFrame:
    """The busiest directed (start name, end name) pairs; round trips count."""
    named = trips.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull()
                        & F.col("start_lat").isNotNull() & F.col("end_lat").isNotNull())
    volumes = (named.groupBy(F.col("start_station_name").alias("source"), F.col("end_station_name").alias("target"))
               .agg(F.count(F.lit(1)).alias("volume")))
    if min_volume is not None:
        volumes = volumes.where(F.col("volume") >= min_volume)
    return volumes.orderBy(F.col("volume").desc(), "source", "target").limit(top_n)


def route_coordinates(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Mean start and end coordinates of each route over all of its trips."""
    pairs = routes.select("source", "target")
    # ``routes`` is a top-n result, so broadcasting it is bounded by n.
    chosen = trips.join(F.broadcast(pairs), (trips["start_station_name"] == pairs["source"])
                        & (trips["end_station_name"] == pairs["target"]), "left_semi")
    return (chosen.groupBy(F.col("start_station_name").alias("source"), F.col("end_station_name").alias("target"))
            .agg(exact_mean("start_lat").alias("s_lat"), exact_mean("start_lng").alias("s_lng"),
                 exact_mean("end_lat").alias("e_lat"), exact_mean("end_lng").alias("e_lng")))


def exact_mean(column: str):
    """Mean with an exact decimal sum, so equal sets of values give equal means
    whatever their order (a round trip's start and end means then agree and
    its length is exactly zero)."""
    return F.avg(F.col(column).try_cast("decimal(38,18)")).cast("double")


def route_bounds(df: DataFrame) -> DataFrame:
    """Unpadded box spanned by a route's two ends (a NULL comparison takes the end)."""
    s_lat, e_lat, s_lng, e_lng = F.col("s_lat"), F.col("e_lat"), F.col("s_lng"), F.col("e_lng")
    return df.select("*",
                     F.when(s_lat < e_lat, s_lat).otherwise(e_lat).alias("min_lat"),
                     F.when(s_lat > e_lat, s_lat).otherwise(e_lat).alias("max_lat"),
                     F.when(s_lng < e_lng, s_lng).otherwise(e_lng).alias("min_lng"),
                     F.when(s_lng > e_lng, s_lng).otherwise(e_lng).alias("max_lng"))


def route_risk(trips: DataFrame, collisions: DataFrame, top_n: int = TOP_ROUTES,
               min_volume: int | None = None, cell_deg: float = 0.01) -> DataFrame:
    """Busy routes with the collisions inside their boxes and a risk ratio."""
    # Volumes and coordinate means both read the trips; keep the six columns
    # they need instead of deriving the trips twice.
    trips = stored(trips.select("start_station_name", "end_station_name", "start_lat", "start_lng", "end_lat", "end_lng"))
    routes = top_routes(trips, top_n, min_volume)
    coords = route_coordinates(trips, routes)
    boxed = stored(route_bounds(routes.join(coords, ["source", "target"], "inner")))
    # Collisions at one place lie in the same boxes: count them before the join.
    checkpoint_dir(trips.sparkSession)
    points = (collisions.where(F.col("collision_id").isNotNull())
              .groupBy(F.col("latitude").alias("_plat"), F.col("longitude").alias("_plng"))
              .agg(F.count(F.lit(1)).alias("_n")).checkpoint())
    boxes = boxed.select("source", "target", "min_lat", "max_lat", "min_lng", "max_lng")
    hits = (points_in_boxes(points, boxes, lat="_plat", lng="_plng", cell_deg=cell_deg)
            .groupBy("source", "target").agg(F.sum("_n").alias("_hits")))
    dist = degree_distance(F.col("s_lat"), F.col("s_lng"), F.col("e_lat"), F.col("e_lng"))
    accidents = F.coalesce(F.col("_hits"), F.lit(0)).cast("bigint")
    risk = F.col("path_accidents") * F.lit(1000.0) / (F.col("volume") * F.col("dist_deg"))
    return (boxed.join(hits, ["source", "target"], "left")
            .select("source", "target", "volume", "s_lat", "s_lng", "e_lat", "e_lng", "min_lat", "max_lat",
                    "min_lng", "max_lng", accidents.alias("path_accidents"), dist.alias("dist_deg"))
            .select(*ROUTE_COLUMNS[:-1], risk.alias("risk_ratio")))


def route_corridor_risk(routes: DataFrame, collisions: DataFrame, width_m: float = CORRIDOR_M) -> DataFrame:
    """Collisions within ``width_m`` metres of each route's straight line, and the risk ratio from them.

    A route's box also holds what is far from a diagonal line; its corridor does not.
    """
    places = (collisions.where(F.col("collision_id").isNotNull()).groupBy(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("cyclist_injured").alias("hurt"), F.sum("cyclist_killed").alias("killed")))
    near = (points_near_lines(places, routes.select("source", "target", "s_lat", "s_lng", "e_lat", "e_lng"), width_m)
            .groupBy("source", "target").agg(*[F.sum(c).alias(c) for c in ("n", "hurt", "killed")]))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (routes.join(near, ["source", "target"], "left")
            .select("source", "target", "volume", "dist_deg", count("n").alias("corridor_accidents"), count("hurt").alias("injuries"), count("killed").alias("deaths"))
            .withColumn("risk_ratio", F.col("corridor_accidents") * F.lit(1000.0) / (F.col("volume") * F.col("dist_deg"))))


def route_graph(routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The directed route graph as (vertices ``id``, edges ``src, dst, volume, risk_ratio``)."""
    vertices = routes.select(F.explode(F.array("source", "target")).alias("id")).distinct()
    edges = routes.select(F.col("source").alias("src"), F.col("target").alias("dst"), "volume", "risk_ratio")
    return vertices, edges


def station_centrality(trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """PageRank of every station over all trips between named stations.

    A trip is a step from its start to its end station; from a station where no
    trip starts, the next is any station.  Trips are counted per route first, so a
    round costs one join of the routes with the stations.  Rounds go on until the
    values change by less than ``tolerance`` in total.
    """
    checkpoint_dir(trips.sparkSession)
    counts = (trips.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
              .groupBy(F.col("start_station_name").alias("source"), F.col("end_station_name").alias("target"))
              .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    leaving = counts.groupBy("source").agg(F.sum("n").alias("leaving"))
    shares = counts.join(leaving, "source").select("source", "target", (F.col("n") / F.col("leaving")).alias("share")).checkpoint()
    names = (counts.select(F.explode(F.array("source", "target")).alias("name")).distinct()
             .join(leaving.select(F.col("source").alias("name"), F.lit(False).alias("is_end")), "name", "left")
             .select("name", F.coalesce("is_end", F.lit(True)).alias("is_end")).checkpoint())
    n = names.count()
    ranks = names.withColumns({"centrality": F.lit(1.0 / max(n, 1)), "change": F.lit(1.0)})
    while n:
        state = ranks.agg(F.sum("change").alias("change"), F.sum(F.when(F.col("is_end"), F.col("centrality"))).alias("ends")).first()
        if state["change"] < tolerance:
            break
        arriving = (shares.join(ranks.select(F.col("name").alias("source"), "centrality"), "source")
                    .groupBy(F.col("target").alias("name")).agg(F.sum(F.col("centrality") * F.col("share")).alias("arriving")))
        anywhere = (1 - damping + damping * (state["ends"] or 0.0)) / n
        value = F.lit(anywhere) + damping * F.coalesce("arriving", F.lit(0.0))
        ranks = (ranks.join(arriving, "name", "left")
                 .select("name", "is_end", value.alias("centrality"), F.abs(value - F.col("centrality")).alias("change")).checkpoint())
    return ranks.select("name", "centrality")


def network_summary(routes: DataFrame) -> DataFrame:
    """One-row summary of the route graph; no row without routes."""
    weighted = F.sum(F.when(F.col("risk_ratio").isNotNull(), F.col("risk_ratio") * F.col("volume")))
    return (routes.agg(F.sum("volume").cast("bigint").alias("total_volume"),
                       F.sum("path_accidents").cast("bigint").alias("total_accidents"),
                       F.avg("risk_ratio").alias("avg_risk"),
                       F.try_divide(weighted, F.sum("volume").cast("double")).alias("weighted_risk"),
                       F.count(F.lit(1)).alias("edges"))
            .where(F.col("edges") > 0))


def top_risky_routes(routes: DataFrame, top_n: int = 25) -> DataFrame:
    """Routes with the highest risk ratio, unrounded, ranked 1..n."""
    top = routes.orderBy(F.col("risk_ratio").desc_nulls_last(), "source", "target").limit(top_n)
    # A window without partitioning is fine here: it ranks at most ``top_n`` rows.
    order = Window.orderBy(F.col("risk_ratio").desc_nulls_last(), "source", "target")
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", *ROUTE_COLUMNS).orderBy("rank")


def route_map_layer(routes: DataFrame, cap_quantile: float = 0.95) -> DataFrame:
    """Geofenced route segments with their risk capped at a quantile."""
    inside = routes.where(inside_geofence(F.col("s_lat"), F.col("s_lng"))
                          & inside_geofence(F.col("e_lat"), F.col("e_lng")))
    cap = inside.agg(F.percentile("risk_ratio", F.lit(cap_quantile)).alias("risk_cap"))
    clipped = F.when(F.col("risk_ratio") > F.col("risk_cap"), F.col("risk_cap")).otherwise(F.col("risk_ratio"))
    return (inside.crossJoin(F.broadcast(cap))
            .select("source", "target", "s_lat", "s_lng", "e_lat", "e_lng", "risk_ratio", "risk_cap",
                    clipped.alias("risk_clipped")))


def route_station_nodes(map_layer: DataFrame) -> DataFrame:
    """Distinct route start points of the map layer, with a fixed marker size."""
    return (map_layer.select("source", "s_lat", "s_lng").distinct()
            .withColumn("marker_size", F.lit(MARKER_SIZE).cast("int")))


def write_report_csv(df: DataFrame, path: str, order_by) -> str:
    """Write a small ordered report as one CSV file with a header.

    Values are written as they are: no trimming of leading or trailing spaces,
    and a quote inside a value is doubled, as CSV readers expect.
    """
    (df.coalesce(1).sortWithinPartitions(*order_by).write.mode("overwrite")
     .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def store_route_graph(routes: DataFrame, folder: str) -> DataFrame:
    """Store the route table and its graph; return the stored route table."""
    spark = routes.sparkSession
    routes.write.mode("overwrite").parquet(f"{folder}/route_risk")
    routes = spark.read.parquet(f"{folder}/route_risk")
    vertices, edges = route_graph(routes)
    vertices.write.mode("overwrite").parquet(f"{folder}/route_vertices")
    edges.write.mode("overwrite").parquet(f"{folder}/route_edges")
    return routes


# ---------------------------------------------------------------- jobs

def _route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_risk(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))


def run_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes(inputs.nyc_trips(spark, data_dir))


def run_route_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route risk table and store it with its graph."""
    return store_route_graph(_route_risk(spark, data_dir), job_dir(spark, "route_risk"))


def run_route_corridor_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collisions along the line of each busy route."""
    collisions = inputs.collisions(spark, data_dir)
    return route_corridor_risk(stored(route_risk(inputs.nyc_trips(spark, data_dir), collisions)), collisions)


def run_station_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_centrality(inputs.nyc_trips(spark, data_dir))


def run_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return network_summary(_route_risk(spark, data_dir))


def run_top_risky_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 riskiest routes, also written as the report CSV."""
    report = stored(top_risky_routes(_route_risk(spark, data_dir))).orderBy("rank")
    folder = job_dir(spark, "top_risky_routes")
    write_report_csv(report, f"{folder}/top_risky_routes_csv", ["rank"])
    return report


def run_route_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_map_layer(_route_risk(spark, data_dir))


def run_route_station_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_station_nodes(route_map_layer(_route_risk(spark, data_dir)))
