"""Ad hoc SQL over the stored trip, collision and station tables.

The caller's SQL runs in Spark's dialect against three temporary views -
``trips``, ``collisions`` and ``station_safety_index`` - and the result's
column names are lower-cased.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riderisk.plans import inputs, stations

# A question an analyst asks of the three tables: collisions and cyclist
# injuries per borough beside the departures of that borough's stations.
EXAMPLE_SQL = """
SELECT c.borough AS Borough, COUNT(*) AS Collisions, SUM(c.cyclist_injured) AS Injured,
       MAX(s.departures) AS Departures
FROM collisions c
LEFT JOIN (SELECT borough, SUM(trip_count) AS departures
           FROM station_safety_index WHERE borough IS NOT NULL GROUP BY borough) s
  ON c.borough = s.borough
WHERE c.borough IS NOT NULL
GROUP BY c.borough
ORDER BY c.borough
"""


def register_views(trips: DataFrame, collisions: DataFrame, station_index: DataFrame) -> None:
    trips.createOrReplaceTempView("trips")
    collisions.createOrReplaceTempView("collisions")
    station_index.createOrReplaceTempView("station_safety_index")


def adhoc_sql(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over the registered views; lower-case the result's column names."""
    result = spark.sql(sql)
    return result.toDF(*[c.lower() for c in result.columns])


def run_adhoc_sql(spark: SparkSession, data_dir: str, sql: str = EXAMPLE_SQL) -> DataFrame:
    trips = inputs.trips(spark, data_dir)
    collisions = inputs.collisions(spark, data_dir)
    register_views(trips, collisions, stations.station_safety_index(
        trips.where("system = 'NYC'"), collisions))
    return adhoc_sql(spark, sql)
