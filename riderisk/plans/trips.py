"""Trip analytics: demand over time, rider mix, busy corridors and stations,
trip length distributions and pickup density.

All analyses read the main-system (``NYC``) trips of the harmonised trip
table.  Each one is a grouped aggregate with map-side partial aggregation; the
few that compare a row with a total (shares, monthly means) apply a window over
the already-aggregated rows, never over trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riderisk.functions.categories import rider_segment, rider_type
from riderisk.functions.geo import haversine_km, web_mercator_x, web_mercator_y
from riderisk.functions.timeparse import month_start, weekday_name, whole_seconds_between
from riderisk.operators import distributions, sampling
from riderisk.plans import inputs
from riderisk.session import computed_once, stored

TRIP_KEYS = ("source_file", "csv_path", "line_no")
DEFAULT_SEED = 42


def _everything() -> Window:
    return Window.partitionBy()


def monthly_volume(trips: DataFrame) -> DataFrame:
    """Trips per calendar month with the mean monthly volume beside each month."""
    per = trips.groupBy(month_start(F.col("started_at")).alias("month")).agg(F.count(F.lit(1)).alias("rides"))
    return per.select("month", "rides", F.avg("rides").over(_everything()).alias("avg_rides")).orderBy("month")


def _segment_months(trips: DataFrame) -> DataFrame:
    seg = rider_segment(F.col("member_casual"))
    per = (trips.groupBy(month_start(F.col("started_at")).alias("month"))
           .agg(F.count_if(seg == "Member").alias("member"), F.count_if(seg == "Casual").alias("casual")))
    return per.select("month", F.col("member").cast("bigint"), F.col("casual").cast("bigint"))


def monthly_volume_by_segment(trips: DataFrame) -> DataFrame:
    """Monthly member and casual trips with the mean monthly total."""
    per = _segment_months(trips)
    combined = F.avg(F.col("member") + F.col("casual")).over(_everything())
    return per.select("month", "member", "casual", combined.alias("combined_avg")).orderBy("month")


def segment_baselines(trips: DataFrame) -> DataFrame:
    """Monthly member and casual trips, each beside its own monthly mean."""
    per = _segment_months(trips)
    return per.select("month", "member", "casual",
                      F.avg("member").over(_everything()).alias("member_avg"),
                      F.avg("casual").over(_everything()).alias("casual_avg")).orderBy("month")


def top_corridors(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """The most travelled corridors between two different named stations."""
    start, end = F.col("start_station_name"), F.col("end_station_name")
    return (trips.where(start.isNotNull() & end.isNotNull() & (start != end))
            .groupBy(F.concat(start, F.lit(" TO "), end).alias("corridor"))
            .agg(F.count(F.lit(1)).alias("trip_count"))
            .orderBy(F.col("trip_count").desc(), "corridor").limit(top_n))


def hourly_demand(trips: DataFrame) -> DataFrame:
    """Trips by hour of the start time (wall clock)."""
    return (trips.groupBy(F.hour("started_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rides")).orderBy("hour"))


def rider_composition(trips: DataFrame) -> DataFrame:
    """Share of trips by rider type."""
    per = trips.groupBy(rider_type(F.col("member_casual")).alias("user_type")).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(_everything())
    return per.select("user_type", "count", (F.lit(100.0) * F.col("count") / total).alias("pct"),
                      total.cast("bigint").alias("total")).orderBy(F.col("count").desc(), "user_type")


def trip_minutes(trips: DataFrame) -> DataFrame:
    """Whole-second trip durations in minutes, kept strictly between 1 and 60."""
    minutes = whole_seconds_between(F.col("started_at"), F.col("ended_at")).cast("double") / F.lit(60.0)
    return (computed_once(trips, *TRIP_KEYS, minutes.alias("minutes"))
            .where((F.col("minutes") > 1) & (F.col("minutes") < 60)))


def duration_histogram(trips: DataFrame, bins: int = 60, sample: float | None = None,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Histogram of trip minutes in equal bins over the observed range.

    With ``sample`` the qualifying trips are first sampled by key and seed.
    """
    minutes = trip_minutes(trips)
    if sample is not None:
        minutes = sampling.sample_fraction(minutes, sample, seed, TRIP_KEYS)
    return distributions.equal_width_histogram(minutes, "minutes", bins)


def weekday_demand(trips: DataFrame) -> DataFrame:
    """Trips by weekday, Monday first, weekends flagged."""
    day_no = ((F.dayofweek("started_at") + 5) % 7 + 1).cast("int")
    per = (trips.where(F.col("started_at").isNotNull())
           .groupBy(weekday_name(F.col("started_at")).alias("day"), day_no.alias("day_no"))
           .agg(F.count(F.lit(1)).alias("rides")))
    return per.select("day", "day_no", (F.col("day_no") >= 6).alias("is_weekend"), "rides").orderBy("day_no")


def top_start_stations(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Start stations with the most departures (NULL and empty names left out)."""
    name = F.col("start_station_name")
    return (trips.where(name.isNotNull() & (name != ""))
            .groupBy("start_station_name").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), "start_station_name").limit(top_n))


def trip_distances(trips: DataFrame, low_km: float = 0.1, high_km: float = 15.0) -> DataFrame:
    """Great-circle trip length per trip, kept strictly between the bounds."""
    dist = haversine_km(F.col("start_lat"), F.col("start_lng"), F.col("end_lat"), F.col("end_lng"))
    return (trips.select(*TRIP_KEYS, rider_segment(F.col("member_casual")).alias("user_type"),
                         dist.alias("distance_km"))
            .where((F.col("distance_km") > low_km) & (F.col("distance_km") < high_km)))


def distance_by_segment(trips: DataFrame, sample: float | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Letter-value quantiles of trip distance for members and casual riders."""
    dists = trip_distances(trips)
    if sample is not None:
        dists = sampling.sample_fraction(dists, sample, seed, TRIP_KEYS)
    q = distributions.letter_value_quantiles(dists, "user_type", "distance_km")
    return q.select("user_type", "p", F.col("q").alias("distance_km"))


def pickup_points(trips: DataFrame) -> DataFrame:
    """Trip start points projected to Web Mercator metres."""
    return (trips.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())
            .select(web_mercator_x(F.col("start_lng")).alias("x"), web_mercator_y(F.col("start_lat")).alias("y")))


def pickup_hexbins(trips: DataFrame, width_cells: int = 100) -> DataFrame:
    """Pickup counts in a hexagonal grid over the projected extent of start points."""
    return distributions.hexbin_counts(pickup_points(trips), "x", "y", width_cells)


def with_start_coordinates(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull())


def trip_sample_fraction(trips: DataFrame, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded percentage sample of trips, independent of partitioning."""
    return sampling.sample_fraction(trips, fraction, seed, TRIP_KEYS)


def trip_sample_rows(trips: DataFrame, n: int = 100_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fixed-size seeded sample of trips that have start coordinates."""
    return sampling.sample_rows(with_start_coordinates(trips), n, seed, TRIP_KEYS)


def trip_head_rows(trips: DataFrame, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` trips by start time (NULL times last), then by position, in any order."""
    # Several passes look for the last time that is kept, so the lines are read only once.
    kept = stored(trips.select(*TRIP_KEYS, "started_at", "start_station_name", "end_station_name", "start_lat", "end_lat"))
    # Microseconds since 1970 are exact in a double; the year 9999 stands for none.
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("started_at"))
    return sampling.smallest_rows(kept, n, F.coalesce(since.cast("double"), F.lit(2.5e17)), TRIP_KEYS)


# ---------------------------------------------------------------- jobs

def run_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_volume(inputs.nyc_trips(spark, data_dir))


def run_monthly_volume_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_volume_by_segment(inputs.nyc_trips(spark, data_dir))


def run_segment_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_baselines(inputs.nyc_trips(spark, data_dir))


def run_top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_corridors(inputs.nyc_trips(spark, data_dir))


def run_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand(inputs.nyc_trips(spark, data_dir))


def run_rider_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_composition(inputs.nyc_trips(spark, data_dir))


def run_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_histogram(inputs.nyc_trips(spark, data_dir))


def run_duration_histogram_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_histogram(inputs.nyc_trips(spark, data_dir), sample=0.01)


def run_weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_demand(inputs.nyc_trips(spark, data_dir))


def run_top_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_start_stations(inputs.nyc_trips(spark, data_dir))


def run_distance_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_by_segment(inputs.nyc_trips(spark, data_dir))


def run_distance_by_segment_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_by_segment(inputs.nyc_trips(spark, data_dir), sample=0.05)


def run_pickup_hexbins(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_hexbins(inputs.nyc_trips(spark, data_dir))


def run_pickup_hexbins_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_hexbins(trip_sample_rows(inputs.nyc_trips(spark, data_dir), 100_000))


def run_trip_sample_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_sample_fraction(inputs.nyc_trips(spark, data_dir))


def run_trip_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_sample_rows(inputs.nyc_trips(spark, data_dir))


def run_trip_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_head_rows(inputs.nyc_trips(spark, data_dir))

