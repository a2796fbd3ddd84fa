"""Station safety index: departures, nearby collisions and a risk score.

A station is a distinct start-station name; its position is the mean of its
trips' start coordinates.  A collision is *near* a station when it lies inside
the square of plus or minus ``radius_deg`` degrees around it, bounds included;
one collision can be near several stations and then counts for each.

    risk_index = (3 * injuries + 10 * deaths) * 10000 / trip_count

Plan shape: the station aggregate is grouped with map-side partial aggregation
(a hot station costs one row per task), the station squares are matched to
collisions with the grid join in ``operators.range_join`` (the station side is
size-checked before it is broadcast), and pair counts are aggregated before
the left join back to the stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.operators.nearest import nearest_place
from riderisk.operators.range_join import points_in_boxes
from riderisk.plans import harmonize, ingest, inputs
from riderisk.session import checkpoint_dir, job_dir, stored
from riderisk.sources import tables

STATION_RADIUS_DEG = 0.0015
INJURY_WEIGHT = 3
DEATH_WEIGHT = 10
PER_DEPARTURES = 10000

PAIR_COLUMNS = ("name", "lat", "lng", "crash_file", "crash_line", "collision_id", "latitude",
                "longitude", "borough", "zip_code", "cyclist_injured", "cyclist_killed")
INDEX_COLUMNS = ("name", "lat", "lng", "trip_count", "borough", "zip_code", "crash_count",
                 "injuries", "deaths", "risk_index")


def station_stats(trips: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL start station name: mean coordinates and departures."""
    return (trips.where(F.col("start_station_name").isNotNull())
            .groupBy(*keys, F.col("start_station_name").alias("name"))
            .agg(F.avg("start_lat").alias("lat"), F.avg("start_lng").alias("lng"),
                 F.count(F.lit(1)).alias("trip_count")))


def station_crash_pairs(stations: DataFrame, collisions: DataFrame,
                        radius_deg: float = STATION_RADIUS_DEG, keys: Sequence[str] = ()) -> DataFrame:
    """Every (station, collision row) with the collision inside the station square."""
    boxes = stations.select(
        *keys, "name", "lat", "lng",
        (F.col("lat") - F.lit(radius_deg)).alias("_min_lat"),
        (F.col("lat") + F.lit(radius_deg)).alias("_max_lat"),
        (F.col("lng") - F.lit(radius_deg)).alias("_min_lng"),
        (F.col("lng") + F.lit(radius_deg)).alias("_max_lng"))
    points = collisions.select(
        F.col("source_file").alias("crash_file"), F.col("line_no").alias("crash_line"),
        "collision_id", "latitude", "longitude", "borough", "zip_code",
        "cyclist_injured", "cyclist_killed")
    pairs = points_in_boxes(points, boxes, lat="latitude", lng="longitude",
                            bounds=("_min_lat", "_max_lat", "_min_lng", "_max_lng"),
                            cell_deg=2 * radius_deg)
    return pairs.select(*keys, *PAIR_COLUMNS)


def _first_by_collision(value: str):
    """Non-NULL value of the lowest collision id (ties: smallest value)."""
    order = F.struct(F.col("collision_id").isNull(), F.col("collision_id"), F.col(value))
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order))


def station_crash_stats(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per station over its pairs: crash count, injuries, deaths, borough, ZIP."""
    return (pairs.groupBy(*keys, "name")
            .agg(F.count("collision_id").alias("crash_count"),
                 F.sum("cyclist_injured").alias("injuries"),
                 F.sum("cyclist_killed").alias("deaths"),
                 _first_by_collision("borough").alias("borough"),
                 _first_by_collision("zip_code").alias("zip_code")))


def risk_index(injuries, deaths, trip_count):
    score = (F.lit(INJURY_WEIGHT) * injuries + F.lit(DEATH_WEIGHT) * deaths) * F.lit(PER_DEPARTURES)
    return F.try_divide(score.cast("double"), trip_count.cast("double"))


def station_safety_index(trips: DataFrame, collisions: DataFrame,
                         radius_deg: float = STATION_RADIUS_DEG, keys: Sequence[str] = ()) -> DataFrame:
    """Per start station: trips, nearby collisions, injuries, deaths and risk index."""
    return index_of_stations(station_stats(trips, keys), collisions, radius_deg, keys)


def index_of_stations(stations: DataFrame, collisions: DataFrame, radius_deg: float = STATION_RADIUS_DEG,
                      keys: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """The index of stations whose position and trips are known; their columns ``keep`` stay, at the end."""
    stations = stored(stations)
    pairs = station_crash_pairs(stations, collisions, radius_deg, keys)
    crash_stats = station_crash_stats(pairs, keys)
    joined = stations.join(crash_stats, [*keys, "name"], "left")
    injuries = F.coalesce(F.col("injuries"), F.lit(0)).cast("bigint")
    deaths = F.coalesce(F.col("deaths"), F.lit(0)).cast("bigint")
    return joined.select(
        *keys, "name", "lat", "lng", F.col("trip_count").cast("bigint").alias("trip_count"),
        "borough", "zip_code",
        F.coalesce(F.col("crash_count"), F.lit(0)).cast("bigint").alias("crash_count"),
        injuries.alias("injuries"), deaths.alias("deaths"),
        risk_index(injuries, deaths, F.col("trip_count")).alias("risk_index"), *keep)


def station_successors(trips: DataFrame, radius_deg: float = STATION_RADIUS_DEG) -> DataFrame:
    """Station names that went out of use, each with the names that later appeared at its place.

    Names are compared exactly, so another spelling of a name is a station of its own.
    """
    checkpoint_dir(trips.sparkSession)
    known = (trips.where(F.col("start_station_name").isNotNull()).groupBy("start_station_name")
             .agg(F.avg("start_lat").alias("lat"), F.avg("start_lng").alias("lng"), F.min("yyyymm").alias("first_month"),
                  F.max("yyyymm").alias("last_month"), F.count(F.lit(1)).alias("trips")).checkpoint())
    old = known.select(F.col("start_station_name").alias("old_name"), "last_month", F.col("trips").alias("old_trips"),
                       (F.col("lat") - radius_deg).alias("min_lat"), (F.col("lat") + radius_deg).alias("max_lat"),
                       (F.col("lng") - radius_deg).alias("min_lng"), (F.col("lng") + radius_deg).alias("max_lng"))
    new = known.select(F.col("start_station_name").alias("new_name"), "first_month", F.col("trips").alias("new_trips"), "lat", "lng")
    return (points_in_boxes(new, old, lat="lat", lng="lng", cell_deg=2 * radius_deg)
            .where(F.col("last_month") < F.col("first_month"))
            .select("old_name", "new_name", "last_month", "first_month", "old_trips", "new_trips"))


def collision_nearest_station(trips: DataFrame, collisions: DataFrame) -> DataFrame:
    """Each collision with the station nearest to it and the distance in metres, however far.

    Unlike the stations' squares this counts every collision exactly once.
    """
    found = nearest_place(collisions.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lng")), station_stats(trips))
    found = found.select(F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), F.col("name").alias("station"), "distance_m")
    return (collisions.join(found, ["latitude", "longitude"], "left")
            .select("source_file", "line_no", "collision_id", "station", "distance_m"))


def cyclist_collisions(collisions: DataFrame) -> DataFrame:
    """Collisions in which a cyclist was injured or killed (NULL does not count)."""
    hurt = (F.col("cyclist_injured") > 0) | (F.col("cyclist_killed") > 0)
    return collisions.where(F.coalesce(hurt, F.lit(False)))


def store_station_index(index: DataFrame, path: str) -> DataFrame:
    """Store the index as a table, replacing the previous one, and read it back."""
    index.write.mode("overwrite").parquet(path)
    return index.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- jobs

def run_station_crash_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collision-to-station matches over all main-system trips and collisions."""
    stations = stored(station_stats(inputs.nyc_trips(spark, data_dir)))
    return station_crash_pairs(stations, inputs.collisions(spark, data_dir))


def run_station_safety_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station safety index and store it as a table."""
    index = station_safety_index(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))
    return store_station_index(index, job_dir(spark, "station_safety_index") + "/station_safety_index")


def run_station_safety_index_unstored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station safety index as a lazy DataFrame (nothing stored)."""
    return station_safety_index(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))


def run_station_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_successors(inputs.nyc_trips(spark, data_dir))


def run_collision_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station of every collision's current record."""
    current = stored(ingest.collision_current(inputs.collisions(spark, data_dir)))
    return collision_nearest_station(inputs.nyc_trips(spark, data_dir), current)


def run_cyclist_station_safety_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station safety index counting only collisions that hurt a cyclist."""
    return station_safety_index(inputs.nyc_trips(spark, data_dir),
                                cyclist_collisions(inputs.collisions(spark, data_dir)))


def run_station_safety_index_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station safety index computed per bike-share system."""
    trips = harmonize.trip_master(tables.trip_lines(spark, data_dir))
    return station_safety_index(trips, inputs.collisions(spark, data_dir), keys=("system",))
