"""Exposure against risk: collisions set beside the trips that were on the road.

Both sides are aggregated to small slot tables first (weekday x hour, hour,
calendar month, vehicle class, rider segment) and only those are joined, so no
trip row ever meets a collision row.  Slot tables hold at most a few hundred
rows; their statistics (medians, correlations, tests) run on them directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riderisk.functions.categories import rider_segment, vehicle_group
from riderisk.functions.stats import t_two_sided_p
from riderisk.functions.timeparse import month_start, weekday_name
from riderisk.operators import distributions
from riderisk.plans import collisions as crash_plans
from riderisk.plans import inputs, stations, trips as trip_plans
from riderisk.session import computed_once, stored

NIGHT_START_HOUR = 19
NIGHT_END_HOUR = 5


# ---------------------------------------------------------------- slots

def exposure_slots(trips: DataFrame, collisions: DataFrame) -> DataFrame:
    """Collisions, mean injuries and trips per weekday-hour slot present on both sides."""
    crash_side = (collisions.groupBy(weekday_name(F.col("crash_date")).alias("dow_name"),
                                     F.hour("crash_ts").alias("hr"))
                  .agg(F.count(F.lit(1)).alias("crash_count"),
                       F.avg("cyclist_injured").alias("severity_rate")))
    trip_side = (trips.groupBy(weekday_name(F.col("started_at")).alias("dow_name"),
                               F.hour("started_at").alias("hr"))
                 .agg(F.count(F.lit(1)).alias("trip_count")))
    return (crash_side.join(trip_side, ["dow_name", "hr"], "inner")
            .select("dow_name", F.col("hr").cast("int"), "crash_count", "severity_rate", "trip_count"))


def hourly_risk_rate(trips: DataFrame, collisions: DataFrame) -> DataFrame:
    """Collisions per 100,000 trips for each hour present on both sides."""
    crash_side = collisions.groupBy(F.hour("crash_ts").alias("hr")).agg(F.count(F.lit(1)).alias("crash_count"))
    trip_side = trips.groupBy(F.hour("started_at").alias("hr")).agg(F.count(F.lit(1)).alias("trip_count"))
    rate = F.col("crash_count").cast("double") / F.col("trip_count").cast("double") * F.lit(100000.0)
    return (crash_side.join(trip_side, "hr", "inner")
            .select(F.col("hr").cast("int"), rate.alias("risk_index")).orderBy("hr"))


def monthly_exposure_injuries(trips: DataFrame, collisions: DataFrame) -> DataFrame:
    """Trips in millions beside cyclist injuries per calendar month on both sides."""
    trip_side = trips.groupBy(month_start(F.col("started_at")).alias("mo")).agg(F.count(F.lit(1)).alias("trips"))
    crash_side = (collisions.groupBy(month_start(F.col("crash_date")).alias("mo"))
                  .agg(F.sum("cyclist_injured").cast("bigint").alias("injuries")))
    return (trip_side.join(crash_side, "mo", "inner")
            .select("mo", F.date_format("mo", "MMM yyyy").alias("mo_str"),
                    (F.col("trips") / F.lit(1e6)).alias("trips_millions"), "injuries")
            .orderBy("mo"))


def risk_quadrant(slots: DataFrame) -> DataFrame:
    """Slots by collision frequency per 1,000 trips against severity, quadrants labelled."""
    rated = slots.withColumn("frequency_rate",
                             F.col("crash_count").cast("double") / F.col("trip_count").cast("double") * 1000.0)
    medians = rated.agg(F.median("frequency_rate").alias("freq_median"),
                        F.median("severity_rate").alias("sev_median"))
    high_freq = F.col("frequency_rate") > F.col("freq_median")
    severe = F.col("severity_rate") > F.col("sev_median")
    quadrant = (F.when(high_freq & severe, F.lit("HIGH RISK"))
                .when((F.col("frequency_rate") <= F.col("freq_median")) & severe, F.lit("HIDDEN COST")))
    return (rated.crossJoin(F.broadcast(medians))
            .select("dow_name", "hr", "crash_count", "severity_rate", "trip_count", "frequency_rate",
                    "freq_median", "sev_median", quadrant.alias("quadrant")))


def segment_threat_matrix(trips: DataFrame, collisions: DataFrame) -> DataFrame:
    """Vehicle-class lethality times each rider segment's share of trips."""
    lethality = (collisions.where(F.col("vehicle_1").isNotNull())
                 .groupBy(vehicle_group(F.col("vehicle_1")).alias("vehicle_group"))
                 .agg((F.sum("cyclist_killed") * F.lit(10000.0) / F.count(F.lit(1))).alias("lethality")))
    seg = rider_segment(F.col("member_casual"))
    shares = trips.agg(
        F.try_divide(F.count_if(seg == "Member").cast("double"), F.count(F.lit(1)).cast("double")).alias("m"),
        F.try_divide(F.count_if(seg == "Casual").cast("double"), F.count(F.lit(1)).cast("double")).alias("c"),
        F.count_if(seg == "Member").alias("nm"), F.count_if(seg == "Casual").alias("nc"))
    member = F.when(F.col("nm") > 0, F.col("lethality") * F.col("m"))
    casual = F.when(F.col("nc") > 0, F.col("lethality") * F.col("c"))
    return (lethality.crossJoin(F.broadcast(shares))
            .select("vehicle_group", member.alias("Member"), casual.alias("Casual"))
            .orderBy("vehicle_group"))


def borough_exposure_gap(station_index: DataFrame) -> DataFrame:
    """Trips (thousands) against station-matched collisions per borough, busiest first."""
    return (station_index.where(F.col("borough").isNotNull())
            .groupBy("borough")
            .agg((F.sum("trip_count") / F.lit(1000.0)).alias("trips_k"),
                 F.sum("crash_count").cast("bigint").alias("total_crashes"))
            .orderBy(F.col("trips_k").desc(), "borough"))


# ---------------------------------------------------------------- statistics

def _correlation(x: Column, y: Column) -> Column:
    """Pearson correlation, NULL where a side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def exposure_correlation(slots: DataFrame) -> DataFrame:
    """Pearson correlation of trips and collisions across slots, two-sided p-value."""
    x, y = F.col("trip_count").cast("double"), F.col("crash_count").cast("double")
    agg = slots.agg(F.count(F.lit(1)).alias("n"), _correlation(x, y).alias("_r"))
    r = F.when(F.col("n") >= 3, F.col("_r"))
    dof = (F.col("n") - 2).cast("double")
    t = r * F.sqrt(dof / (F.lit(1.0) - r * r))
    p = F.when(r.isNull(), F.lit(None).cast("double")).when(F.abs(r) >= 1, F.lit(0.0)).otherwise(t_two_sided_p(t, dof))
    return agg.select(F.col("n").cast("bigint"), r.alias("r"), p.alias("p_value"))


def night_day_welch(slots: DataFrame) -> DataFrame:
    """Welch's t-test of slot severity, night slots minus day slots."""
    night = (F.col("hr") >= NIGHT_START_HOUR) | (F.col("hr") <= NIGHT_END_HOUR)
    sev = F.col("severity_rate")
    agg = slots.agg(
        F.count(F.lit(1)).alias("rows"), F.count(sev).alias("valued"),
        F.count(F.when(night, sev)).alias("na"), F.avg(F.when(night, sev)).alias("ma"),
        F.var_samp(F.when(night, sev)).alias("va"),
        F.count(F.when(~night, sev)).alias("nb"), F.avg(F.when(~night, sev)).alias("mb"),
        F.var_samp(F.when(~night, sev)).alias("vb"))
    sa = F.col("va") / F.col("na")
    sb = F.col("vb") / F.col("nb")
    ok = (F.col("rows") == F.col("valued")) & (F.col("na") >= 2) & (F.col("nb") >= 2)
    t = F.when(ok, F.try_divide(F.col("ma") - F.col("mb"), F.sqrt(sa + sb)))
    dof = F.when(ok, F.try_divide((sa + sb) * (sa + sb),
                                  sa * sa / (F.col("na") - 1) + sb * sb / (F.col("nb") - 1)))
    return agg.select(t.alias("t_stat"), dof.alias("dof")).select(
        "t_stat", "dof", t_two_sided_p(F.col("t_stat"), F.col("dof")).alias("p_value"))


def exposure_regression(slots: DataFrame) -> DataFrame:
    """Least squares of collisions on trips across slots, with R squared."""
    y = F.col("crash_count").cast("double")
    x = F.col("trip_count").cast("double")
    agg = slots.agg(F.count(F.lit(1)).alias("n"), F.var_pop(x).alias("vx"),
                    F.try_divide(F.covar_pop(x, y), F.var_pop(x)).alias("slope"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                    _correlation(x, y).alias("r"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0)
    agg = agg.withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))
    return agg.select(F.when(ok, F.col("slope")).alias("slope"),
                      F.when(ok, F.col("intercept")).alias("intercept"),
                      F.when(ok, F.col("r") * F.col("r")).alias("r2"))


def borough_severity_ci(collisions: DataFrame, z: float = 1.96) -> DataFrame:
    """Mean injuries per collision by borough with a normal 95% interval."""
    per = (collisions.where(F.col("borough").isNotNull() & F.col("cyclist_injured").isNotNull())
           .groupBy("borough")
           .agg(F.count(F.lit(1)).alias("n"), F.avg("cyclist_injured").alias("mean"),
                F.stddev_samp("cyclist_injured").alias("_sd")))
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    return per.select("borough", "n", "mean", (F.col("mean") - half).alias("ci_lo"),
                      (F.col("mean") + half).alias("ci_hi")).orderBy("borough")


def collision_bikes_on_road(trips: DataFrame, collisions: DataFrame) -> DataFrame:
    """For each collision the trips under way at that moment.

    Trips under way are those started by then less those ended by then.  Starts and ends
    are first added up per moment and per day, so the running sums go over one row for
    each day and, within a day, over its different moments, however many trips there are.
    """
    change = F.explode(F.array(F.struct(F.col("started_at").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))))
    changes = computed_once(trips, "started_at", "ended_at").where(F.col("started_at") < F.col("ended_at")).select(change.alias("c")).select("c.at", "c.change")
    asked = collisions.where(F.col("crash_ts").isNotNull()).select(F.col("crash_ts").alias("at"), F.lit(0).alias("change"))
    moments = stored(changes.unionByName(asked).groupBy("at").agg(F.sum("change").alias("change"))
                     .withColumn("day", F.to_date("at")))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("day").agg(F.sum("change").alias("change"))
            .select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")))
    until = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    under_way = (moments.withColumn("today", F.sum("change").over(until)).join(days, "day")
                 .select(F.col("at").alias("crash_ts"), (F.col("carried") + F.col("today")).cast("bigint").alias("trips_under_way")))
    return (collisions.join(under_way, "crash_ts", "left")
            .select("source_file", "line_no", "collision_id", "crash_ts", "trips_under_way"))


def day_type_quartiles(daily: DataFrame) -> DataFrame:
    """Quartiles of the daily injury rate per day type."""
    return (daily.groupBy("day_type")
            .agg(F.percentile("daily_injury_rate", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
            .select("day_type", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3"))
            .orderBy("day_type"))


def density_curve(trips: DataFrame, collisions: DataFrame) -> DataFrame:
    """Kernel density curves of trip minutes and of daily injury rate per day type."""
    minutes = trip_plans.trip_minutes(trips).select(F.lit("duration").alias("grp"), F.col("minutes").alias("value"))
    daily = crash_plans.daily_injury_rate(collisions).select(
        F.col("day_type").alias("grp"), F.col("daily_injury_rate").alias("value"))
    values = minutes.unionByName(daily)
    groups = ("duration", "Weekday", "Weekend")
    return distributions.gaussian_density(
        values, "grp", "value",
        bandwidth_factor={"duration": 1.0, "Weekday": 0.5, "Weekend": 0.5},
        points={"duration": 200, "Weekday": 100, "Weekend": 100},
        pad={g: (3.0 if g == "duration" else 2.0) for g in groups})


# ---------------------------------------------------------------- jobs

def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_slots(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))


def run_exposure_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slots(spark, data_dir).orderBy("dow_name", "hr")


def run_hourly_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_risk_rate(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))


def run_monthly_exposure_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_exposure_injuries(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))


def run_risk_quadrant(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_quadrant(_slots(spark, data_dir))


def run_segment_threat_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_threat_matrix(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))


def run_borough_exposure_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_exposure_gap(stations.run_station_safety_index_unstored(spark, data_dir))


def run_exposure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_correlation(_slots(spark, data_dir))


def run_night_day_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    return night_day_welch(_slots(spark, data_dir))


def run_exposure_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure_regression(_slots(spark, data_dir))


def run_borough_severity_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_severity_ci(inputs.collisions(spark, data_dir))


def run_day_type_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_type_quartiles(crash_plans.daily_injury_rate(inputs.collisions(spark, data_dir)))


def run_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_curve(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))


def run_collision_bikes_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_bikes_on_road(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))
