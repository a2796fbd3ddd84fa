"""Station safety index kept up to date with the trip members that arrive.

A store keeps what every member contributes to each station: its trips and the sums
behind the station's mean position.  An update parses the arriving members alone, adds
their contributions and builds the index from all that are kept.  A member delivered
again replaces what it gave before, as only its latest contributions count.

Storage layout under a store folder::

    contributions/update=3/   one row per member and station, and one per member without any
    updates/                  the updates that ended; what a broken one left doesn't count
    station_safety_index/     the index after the last update
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.plans import harmonize, ingest, inputs, stations
from riderisk.session import job_dir, path_exists
from riderisk.sources import tables

MEMBER_KEYS = harmonize.MEMBER_KEYS
CONTRIBUTION_SCHEMA = ("member string, name string, trip_count bigint, lat_sum double, lat_count bigint, "
                       "lng_sum double, lng_count bigint, update bigint")
HISTORY = 0  # the update that first filled the store
MOST_FILES = 1000  # file names handed to the scan as a filter


def member_contributions(trip_lines: DataFrame) -> DataFrame:
    """Per member and start station of the main system: trips and coordinate sums.

    A member that gives no trips has one row without a name, so that it is known.
    """
    trips = harmonize.system_trips(harmonize.trip_master(trip_lines)).where(F.col("start_station_name").isNotNull())
    sums = (trips.groupBy(ingest.member_id().alias("member"), F.col("start_station_name").alias("name"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 F.sum("start_lat").alias("lat_sum"), F.count("start_lat").alias("lat_count"),
                 F.sum("start_lng").alias("lng_sum"), F.count("start_lng").alias("lng_count")))
    members = trip_lines.select(*MEMBER_KEYS).distinct().select(ingest.member_id().alias("member"))
    return members.join(sums, "member", "left")


def ended_updates(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/updates"
    return spark.read.schema("update bigint").parquet(path) if path_exists(spark, path) else spark.createDataFrame([], "update bigint")


def keep_members(trip_lines: DataFrame, store: str) -> None:
    """Add the contributions of the given members to the store as its next update."""
    spark = trip_lines.sparkSession
    last = ended_updates(spark, store).agg(F.max("update")).first()[0]
    number = HISTORY if last is None else last + 1
    member_contributions(trip_lines).write.mode("overwrite").parquet(f"{store}/contributions/update={number}")
    spark.range(number, number + 1, 1, 1).toDF("update").write.mode("append").parquet(f"{store}/updates")


def kept_contributions(spark: SparkSession, store: str) -> DataFrame:
    """The latest contributions of every member, with the ``update`` that brought them."""
    every = (spark.read.schema(CONTRIBUTION_SCHEMA).parquet(f"{store}/contributions")
             .join(ended_updates(spark, store), "update", "left_semi"))
    latest = every.groupBy("member").agg(F.max("update").alias("update"))
    return every.join(latest, ["member", "update"], "left_semi")


def arrived_lines(trip_lines: DataFrame, store: str) -> DataFrame:
    """Lines of the members that the store doesn't know.

    Only the columns that name members are read of all lines; the names of the new
    files then go to the scan, which skips the others.
    """
    known = kept_contributions(trip_lines.sparkSession, store).select("member").distinct()
    members = (trip_lines.select(*MEMBER_KEYS).distinct().withColumn("member", ingest.member_id())
               .join(known, "member", "left_anti").select(*MEMBER_KEYS))
    return lines_of(trip_lines, members)


def lines_of(trip_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Lines of the given members."""
    files = [r[0] for r in members.select("source_file").distinct().limit(MOST_FILES + 1).collect()]
    if len(files) <= MOST_FILES:
        trip_lines = trip_lines.where(F.col("source_file").isin(files))
    return trip_lines.join(members.select(*MEMBER_KEYS).distinct(), list(MEMBER_KEYS), "left_semi")


def update_station_index(arrived: DataFrame, collisions: DataFrame, store: str) -> DataFrame:
    """Take in the lines of new or replaced members and store the index that follows.

    ``new_trips`` counts a station's trips from members that came after the store was
    first filled.  Apart from it the result equals an index built from all members.
    """
    spark = arrived.sparkSession
    keep_members(arrived, store)
    kept = kept_contributions(spark, store).where(F.col("name").isNotNull())
    known = kept.groupBy("name").agg(
        F.try_divide(F.sum("lat_sum"), F.sum("lat_count")).alias("lat"),
        F.try_divide(F.sum("lng_sum"), F.sum("lng_count")).alias("lng"),
        F.sum("trip_count").alias("trip_count"),
        F.sum(F.when(F.col("update") > HISTORY, F.col("trip_count")).otherwise(0)).alias("new_trips"))
    index = stations.index_of_stations(known, collisions, keep=("new_trips",))
    columns = list(stations.INDEX_COLUMNS)
    columns.insert(columns.index("trip_count") + 1, "new_trips")
    return stations.store_station_index(index.select(*columns), f"{store}/station_safety_index")


def run_station_index_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the job's store; a new store is first filled with the members of the manifest."""
    store = job_dir(spark, "station_index_update")
    lines = tables.trip_lines(spark, data_dir)
    if not path_exists(spark, f"{store}/updates"):
        keep_members(lines_of(lines, tables.ingest_manifest(spark, data_dir)), store)
    return update_station_index(arrived_lines(lines, store), inputs.collisions(spark, data_dir), store)
