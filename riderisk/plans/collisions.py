"""Collision analytics: data quality, severity by vehicle, time, place and cause.

Every analysis is a grouped aggregate over the cleaned collision table
(``harmonize.collisions``), so each is one partial-aggregate / shuffle /
final-aggregate plan whose shuffle carries one row per group per task.
Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a per-task
top-k followed by a k-row merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riderisk.functions.categories import vehicle_group
from riderisk.functions.timeparse import WEEKDAYS, weekday_name
from riderisk.operators.density import dense_spots
from riderisk.plans import ingest, inputs
from riderisk.session import stored
from riderisk.sources import tables

UNSPECIFIED = "Unspecified"
EXCLUDED_FACTORS = ("Unspecified", "Unknown")
UNKNOWN_NEIGHBORHOOD = "Unknown/Mixed"


def _pct(part, whole):
    return F.try_divide(F.lit(100.0) * part, whole.cast("double"))


def collision_quality(records: DataFrame) -> DataFrame:
    """Row count and percentages with no latitude, no borough or an unspecified cause."""
    total = F.count(F.lit(1))
    return records.agg(
        total.alias("total_records"),
        _pct(F.count_if(F.col("latitude").isNull()), total).alias("pct_missing_geo"),
        _pct(F.count_if(F.col("borough").isNull()), total).alias("pct_missing_borough"),
        _pct(F.count_if(F.col("factor_1") == UNSPECIFIED), total).alias("pct_unspecified_cause"))


def vehicle_lethality(collisions: DataFrame, min_crashes: int = 100) -> DataFrame:
    """Cyclist deaths per 10,000 collisions per vehicle class with enough collisions."""
    return (collisions.where(F.col("vehicle_1").isNotNull())
            .groupBy(vehicle_group(F.col("vehicle_1")).alias("vehicle_group"))
            .agg(F.count(F.lit(1)).alias("total_crashes"),
                 F.sum("cyclist_killed").cast("bigint").alias("total_deaths"))
            .where(F.col("total_crashes") > min_crashes)
            .select("vehicle_group", "total_crashes", "total_deaths",
                    F.try_divide(F.col("total_deaths") * F.lit(10000.0),
                                 F.col("total_crashes")).alias("lethality_index"))
            .orderBy(F.col("lethality_index").desc_nulls_last(), "vehicle_group"))


def day_type(date_col) -> F.Column:
    """``Weekend`` for Saturday and Sunday, else ``Weekday`` (NULL included)."""
    return F.when(F.dayofweek(date_col).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def daily_injury_rate(collisions: DataFrame, min_crashes: int = 5) -> DataFrame:
    """Injuries per collision for each date with more than ``min_crashes`` collisions."""
    return (collisions.groupBy("crash_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("cyclist_injured").alias("injured"))
            .where(F.col("n") > min_crashes)
            .select("crash_date", day_type(F.col("crash_date")).alias("day_type"),
                    F.try_divide(F.col("injured").cast("double"),
                                 F.col("n").cast("double")).alias("daily_injury_rate")))


def _weekday_grid(collisions: DataFrame, agg) -> DataFrame:
    return (collisions.where(F.col("crash_ts").isNotNull())
            .groupBy(F.hour("crash_ts").alias("hr"))
            .pivot("dow", list(WEEKDAYS))
            .agg(agg)
            .orderBy("hr"))


def _with_weekday(collisions: DataFrame) -> DataFrame:
    return collisions.withColumn("dow", weekday_name(F.col("crash_date")))


def severity_heatmap(collisions: DataFrame) -> DataFrame:
    """Mean cyclist injuries by hour (rows) and weekday (columns, Monday first)."""
    grid = _weekday_grid(_with_weekday(collisions), F.avg("cyclist_injured"))
    return grid.select("hr", *[F.col(d).cast("double").alias(d) for d in WEEKDAYS])


def crash_count_heatmap(collisions: DataFrame) -> DataFrame:
    """Collision counts by hour (rows) and weekday (columns); empty cells NULL."""
    grid = _weekday_grid(_with_weekday(collisions), F.count(F.lit(1)))
    return grid.select("hr", *[F.col(d).cast("bigint").alias(d) for d in WEEKDAYS])


def danger_streets(collisions: DataFrame, top_n: int = 10) -> DataFrame:
    """Streets with the most cyclist injuries, names folded to trimmed upper case."""
    street = F.trim(F.upper(F.col("on_street")))
    return (collisions.where(F.col("on_street").isNotNull())
            .select(street.alias("street_name"), "cyclist_injured")
            .where(F.col("street_name") != "")
            .groupBy("street_name")
            .agg(F.sum("cyclist_injured").cast("bigint").alias("total_injured"),
                 F.count(F.lit(1)).alias("total_crashes"))
            .orderBy(F.col("total_injured").desc_nulls_last(), "street_name")
            .limit(top_n)
            .select("street_name", "total_injured", "total_crashes",
                    F.try_divide(F.col("total_injured") * F.lit(100.0),
                                 F.col("total_crashes")).alias("injury_probability")))


def casualty_matrix(collisions: DataFrame) -> DataFrame:
    """Collisions with a cyclist hurt, by killed and injured counts, gaps as 0."""
    hurt = F.coalesce((F.col("cyclist_injured") > 0) | (F.col("cyclist_killed") > 0), F.lit(False))
    counts = (collisions.where(hurt)
              .groupBy("cyclist_killed", "cyclist_injured").agg(F.count(F.lit(1)).alias("n")))
    killed = counts.select(F.col("cyclist_killed").alias("k")).distinct()
    injured = counts.select(F.col("cyclist_injured").alias("i")).distinct()
    # Both axes hold the few distinct small counts that occur.
    grid = killed.crossJoin(F.broadcast(injured))
    cells = counts.select(F.col("cyclist_killed").alias("ck"), F.col("cyclist_injured").alias("ci"), "n")
    matched = grid.join(cells, F.col("k").eqNullSafe(F.col("ck")) & F.col("i").eqNullSafe(F.col("ci")), "left")
    return (matched.select(F.col("k").alias("cyclist_killed"), F.col("i").alias("cyclist_injured"),
                           F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
            .orderBy("cyclist_killed", "cyclist_injured"))


def hourly_crashes(collisions: DataFrame) -> DataFrame:
    """Collisions per hour of day; undated collisions form the NULL hour."""
    return (collisions.groupBy(F.hour("crash_ts").alias("hr"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("hr"))


def contributing_factors(collisions: DataFrame, top_n: int = 8) -> DataFrame:
    """Stated causes with the most cyclist injuries and their share of all injuries."""
    total = collisions.agg(F.sum("cyclist_injured").alias("all_injuries"))
    top = (collisions.where(F.col("factor_1").isNotNull() & ~F.col("factor_1").isin(*EXCLUDED_FACTORS))
           .groupBy("factor_1").agg(F.sum("cyclist_injured").cast("bigint").alias("injuries"))
           .orderBy(F.col("injuries").desc_nulls_last(), "factor_1")
           .limit(top_n))
    return (top.crossJoin(F.broadcast(total))
            .select("factor_1", "injuries",
                    F.try_divide(F.col("injuries") * F.lit(100.0), F.col("all_injuries")).alias("pct"))
            .orderBy(F.col("injuries").desc_nulls_last(), "factor_1"))


def borough_severity(collisions: DataFrame) -> DataFrame:
    """Mean injuries per collision by borough beside the city-wide mean."""
    per = (collisions.where(F.col("borough").isNotNull())
           .groupBy("borough")
           .agg(F.count(F.lit(1)).alias("n"),
                F.avg("cyclist_injured").alias("mean_injured"),
                F.sum("cyclist_injured").alias("_sum"),
                F.count("cyclist_injured").alias("_cnt"),
                F.avg(F.when(F.col("cyclist_injured") > 0, 1.0).otherwise(0.0)).alias("injury_share")))
    everything = Window.partitionBy()
    city = F.try_divide(F.sum("_sum").over(everything).cast("double"), F.sum("_cnt").over(everything))
    return per.select("borough", "n", "mean_injured", "injury_share", city.alias("city_mean")).orderBy("borough")


def seasonal_crashes(collisions: DataFrame) -> DataFrame:
    """Collisions per month of year, all years pooled."""
    return (collisions.groupBy(F.month("crash_date").alias("mo"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("mo"))


def vehicle_identified_severity(collisions: DataFrame) -> DataFrame:
    """Injury rate with an identified vehicle against hit-and-run (no vehicle)."""
    status = (F.when(F.col("vehicle_1").isNotNull(), F.lit("Vehicle Identified"))
              .otherwise(F.lit("Unidentified/Hit-Run")))
    return (collisions.groupBy(status.alias("status"))
            .agg((F.lit(100.0) * F.avg("cyclist_injured")).alias("injury_pct"))
            .orderBy("status"))


def zip_hotspots(collisions: DataFrame, zip_lookup: DataFrame, top_n: int = 15) -> DataFrame:
    """ZIP codes with the most collisions, named from a neighbourhood lookup."""
    top = (collisions.where(F.col("zip_code").isNotNull() & (F.col("zip_code") != "0"))
           .groupBy(F.col("zip_code").alias("zip")).agg(F.count(F.lit(1)).alias("count"))
           .orderBy(F.col("count").desc(), "zip").limit(top_n))
    names = zip_lookup.groupBy("zip").agg(F.min("neighborhood").alias("neighborhood"))
    hood = F.coalesce(F.col("neighborhood"), F.lit(UNKNOWN_NEIGHBORHOOD))
    return (top.join(names, "zip", "left")
            .select("zip", "count", hood.alias("neighborhood"),
                    F.concat(F.col("zip"), F.lit("\n("), hood, F.lit(")")).alias("label"))
            .orderBy(F.col("count").desc(), "zip"))


def collision_black_spots(collisions: DataFrame, radius_m: float = 100.0, least: int = 5, one_in: int = 2000) -> DataFrame:
    """Places of any shape where collisions crowd together, each named by its first dense collision.

    A collision is dense if ``least`` collisions, or one in ``one_in`` of all if that is more, lie
    within the radius.  Collisions at exactly (0, 0) have no known place and are left out.
    """
    placed = stored(collisions.where((F.col("latitude") != 0) | (F.col("longitude") != 0))
                    .withColumnsRenamed({"latitude": "lat", "longitude": "lng"}))
    least = max(least, -(-placed.count() // one_in))
    spots = dense_spots(placed.select("lat", "lng"), radius_m, least)
    # Per position before the join, so that a busy crossing is one row in it.
    here = placed.groupBy("lat", "lng").agg(
        F.min(F.struct("source_file", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("cyclist_injured", F.lit(0))).alias("injured"), F.sum(F.coalesce("cyclist_killed", F.lit(0))).alias("killed"))
    return (spots.join(here, ["lat", "lng"]).groupBy("spot")
            .agg(F.min(F.when(F.col("dense"), F.col("first"))).alias("first"),
                 F.sum(F.when(F.col("dense"), F.col("n"))).alias("dense"), F.sum("n").alias("collisions"),
                 F.sum("injured").alias("injuries"), F.sum("killed").alias("deaths"),
                 (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("lat"), (F.sum(F.col("lng") * F.col("n")) / F.sum("n")).alias("lng"))
            .select(F.col("first.source_file").alias("crash_file"), F.col("first.line_no").alias("crash_line"),
                    "dense", "collisions", "injuries", "deaths", "lat", "lng"))


# ---------------------------------------------------------------- jobs

def run_collision_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality audit over every parsed collision row, before coordinate cleaning."""
    return collision_quality(inputs.collision_records(spark, data_dir))


def run_vehicle_lethality(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_lethality(inputs.collisions(spark, data_dir))


def run_daily_injury_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_injury_rate(inputs.collisions(spark, data_dir))


def run_severity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_heatmap(inputs.collisions(spark, data_dir))


def run_crash_count_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_count_heatmap(inputs.collisions(spark, data_dir))


def run_danger_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    return danger_streets(inputs.collisions(spark, data_dir))


def run_casualty_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return casualty_matrix(inputs.collisions(spark, data_dir))


def run_hourly_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_crashes(inputs.collisions(spark, data_dir))


def run_contributing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return contributing_factors(inputs.collisions(spark, data_dir))


def run_borough_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_severity(inputs.collisions(spark, data_dir))


def run_seasonal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_crashes(inputs.collisions(spark, data_dir))


def run_vehicle_identified_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_identified_severity(inputs.collisions(spark, data_dir))


def run_zip_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return zip_hotspots(inputs.collisions(spark, data_dir), tables.zip_areas(spark, data_dir))


def run_collision_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Black spots among the current records of all collisions."""
    return collision_black_spots(ingest.collision_current(inputs.collisions(spark, data_dir)))
