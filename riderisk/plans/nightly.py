"""The nightly risk run: station index, tiers, classifier, liability watchlist,
route risk graph and reports, all over the same trips and collisions.

Trips and collisions are parsed once and checkpointed to the shared
checkpoint folder, so every branch reads the same rows and a lost executor
recomputes from the checkpoint instead of from the raw lines.  Each output
is stored under one run folder:

    station_safety_index/          the station index table
    route_risk/, route_vertices/, route_edges/
    watchlist_csv/                 watchlist, one CSV file with a header
    top_risky_routes_csv/          top 25 routes, unrounded, one CSV file
    classification_report/, network_summary/
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.plans import harmonize, models, routes, stations
from riderisk.session import checkpoint_dir, job_dir, stored
from riderisk.sources import tables

LOG = logging.getLogger(__name__)


def risk_analysis(trips: DataFrame, collisions: DataFrame, folder: str) -> DataFrame:
    """Run every risk step and return the liability watchlist."""
    spark = trips.sparkSession
    index = stations.store_station_index(stations.station_safety_index(trips, collisions),
                                         f"{folder}/station_safety_index")
    if index.isEmpty():
        return models.liability_watchlist(models.risk_tiers(index, index.select("name", F.lit(0).alias("cluster"))))
    tiers = models.risk_tiers(index, models.station_clusters(models.station_feature_scaling(index)))

    features = stored(models.high_risk_features(index))
    predictions = models.risk_classifier(features, models.train_test_split(features))
    if not predictions.isEmpty():
        report = models.classification_report(predictions)
        report.write.mode("overwrite").parquet(f"{folder}/classification_report")
        for row in spark.read.parquet(f"{folder}/classification_report").collect():
            LOG.info("classification %s precision=%.3f recall=%.3f f1=%.3f support=%d",
                     row["label"], row["precision"], row["recall"], row["f1"], row["support"])
    else:
        LOG.info("classifier skipped: fewer than two risk classes")

    watch = stored(models.liability_watchlist(tiers)).orderBy(F.col("est_liability").desc(), "name")
    routes.write_report_csv(watch, f"{folder}/watchlist_csv", [F.col("est_liability").desc(), "name"])

    stored_routes = routes.store_route_graph(routes.route_risk(trips, collisions), folder)
    summary = routes.network_summary(stored_routes)
    summary.write.mode("overwrite").parquet(f"{folder}/network_summary")
    for row in spark.read.parquet(f"{folder}/network_summary").collect():
        LOG.info("network summary %s", row.asDict())
    routes.write_report_csv(routes.top_risky_routes(stored_routes), f"{folder}/top_risky_routes_csv", ["rank"])
    return watch


def run_risk_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly risk run over a data folder; returns the watchlist."""
    checkpoint_dir(spark)
    trips = harmonize.system_trips(harmonize.trip_master(tables.trip_lines(spark, data_dir)), "NYC").checkpoint()
    collisions = harmonize.collisions(tables.crash_lines(spark, data_dir)).checkpoint()
    return risk_analysis(trips, collisions, job_dir(spark, "risk_analysis_run"))
