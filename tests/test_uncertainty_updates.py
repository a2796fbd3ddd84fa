"""Fair rates, resampled intervals, the updated station index and trips under way."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from riderisk.functions.stats import digamma, log_gamma, trigamma
from riderisk.plans import exposure, inputs, station_updates, stations, uncertainty
from riderisk.sources import tables

CRASH = "source_file string, line_no long, collision_id long, latitude double, longitude double, borough string, zip_code string, cyclist_injured int, cyclist_killed int"


def test_gamma_functions(spark):
    for row in spark.createDataFrame([(v,) for v in (0.001, 0.5, 1.0, 7.3, 400.0)], "x double").select(
            "x", log_gamma(F.col("x")).alias("l"), digamma(F.col("x")).alias("d"), digamma(F.col("x") + 1).alias("d1"),
            trigamma(F.col("x")).alias("t"), trigamma(F.col("x") + 1).alias("t1")).collect():
        assert row["l"] == pytest.approx(math.lgamma(row["x"]), abs=1e-9)
        assert row["d1"] - row["d"] == pytest.approx(1 / row["x"]) and row["t"] - row["t1"] == pytest.approx(row["x"] ** -2)
        if row["x"] == 1:
            assert row["d"] == pytest.approx(-0.5772156649015329) and row["t"] == pytest.approx(math.pi ** 2 / 6)


def test_prior_is_recovered_and_most_likely(spark):
    """Made-up stations whose rates come from a known gamma distribution."""
    rng = np.random.default_rng(3)
    trips = rng.integers(50, 60000, 3000)
    counts = rng.poisson(rng.gamma(2.5, 1 / 0.4, 3000) * trips / 10000)
    index = spark.createDataFrame([(f"s{i}", int(t), int(c)) for i, (t, c) in enumerate(zip(trips, counts))],
                                  "name string, trip_count long, crash_count long")
    rates, (a, b) = uncertainty.station_risk_credibility(index)
    assert a == pytest.approx(2.5, rel=.1) and b == pytest.approx(.4, rel=.1)

    def fit(a, b):
        return sum(math.lgamma(c + a) - math.lgamma(a) + a * math.log(b) - (a + c) * math.log(b + t / 10000) for t, c in zip(trips, counts))
    assert all(fit(a, b) >= fit(a * p, b * q) for p in (.999, 1, 1.001) for q in (.999, 1, 1.001))
    for row in rates.collect():
        low, high = sorted([row["crash_rate"], a / b])
        assert low - 1e-9 <= row["credible_rate"] <= high + 1e-9


def test_equal_or_no_collisions_have_the_overall_rate(spark):
    schema = "name string, trip_count long, crash_count long"
    for rows, overall in (([("a", 10000, 5), ("b", 20000, 10)], 5.0), ([("a", 10000, 0), ("b", 5, 0)], 0.0), ([], None)):
        rates, prior = uncertainty.station_risk_credibility(spark.createDataFrame(rows, schema))
        assert prior is None and [r["credible_rate"] for r in rates.collect()] == [pytest.approx(overall)] * len(rows)


def test_intervals_equal_resampled_rows(spark):
    """Made-up collisions; numpy draws whole rows with replacement for comparison."""
    rng = np.random.default_rng(4)
    rows = [("f", i, i, 40.7 if i % 3 else 40.8, -74.0, "QUEENS" if i % 2 else None, None, int(v) if v < 3 else None, int(v == 2))
            for i, v in enumerate(rng.integers(0, 4, 300))]
    trips = spark.createDataFrame([("A", 40.7, -74.0)] * 20 + [("B", 41.0, -74.0)], "start_station_name string, start_lat double, start_lng double")
    crashes = spark.createDataFrame(rows, CRASH)
    found = {r["name"]: r for r in uncertainty.risk_intervals(trips, crashes).collect()}
    again = {r["name"]: r for r in uncertainty.risk_intervals(trips, crashes.repartition(7)).collect()}
    assert found == again and set(found) == {"A", "B", "QUEENS"}
    assert (found["B"]["value"], found["B"]["ci_lo"], found["B"]["ci_hi"]) == (0, 0, 0)
    score = np.array([(3 * (r[7] or 0) + 10 * r[8]) * 500.0 if r[3] == 40.7 else 0 for r in rows])
    counted = np.array([r[5] is not None and r[7] is not None for r in rows])
    injured = np.array([r[7] or 0 for r in rows])
    drawn = rng.integers(0, 300, (20000, 300))
    for name, values in (("A", score[drawn].sum(1)), ("QUEENS", (injured * counted)[drawn].sum(1) / counted[drawn].sum(1))):
        row = found[name]
        assert .005 <= (values <= row["ci_lo"]).mean() and (values < row["ci_lo"]).mean() <= .05
        assert .005 <= (values >= row["ci_hi"]).mean() and (values > row["ci_hi"]).mean() <= .05
    assert found["A"]["value"] == pytest.approx(score.sum())


def test_updated_index_equals_a_rebuild(spark, sf001, tmp_path):
    """Members arrive in two updates, one comes again with fewer lines, and an update brings nothing."""
    lines, crashes = tables.trip_lines(spark, sf001), inputs.collisions(spark, sf001)
    part = F.pmod(F.xxhash64("source_file", "csv_path"), F.lit(3))
    again = lines.where(part == 0).groupBy("source_file", "csv_path").count().orderBy(F.desc("count"), "source_file").first()
    is_again = (F.col("source_file") == again["source_file"]) & (F.col("csv_path") == again["csv_path"])
    shorter = lines.where(is_again & (F.col("line_no") <= 5))
    store = str(tmp_path)
    station_updates.keep_members(lines.where(part == 0), store)
    station_updates.update_station_index(lines.where(part == 1), crashes, store)
    station_updates.update_station_index(shorter, crashes, store)
    arrived = station_updates.arrived_lines(lines, store)
    assert arrived.select("source_file", "csv_path").distinct().exceptAll(lines.where(part == 2).select("source_file", "csv_path").distinct()).isEmpty()
    first = station_updates.update_station_index(arrived, crashes, store).collect()
    second = station_updates.update_station_index(station_updates.arrived_lines(lines, store), crashes, store).collect()
    whole = lines.where(~is_again).unionByName(shorter)
    trips = inputs.harmonize.system_trips(inputs.harmonize.trip_master(whole))
    want = {r["name"]: r.asDict() for r in stations.station_safety_index(trips, crashes).collect()}
    new = {r[0]: r[1] for r in inputs.harmonize.system_trips(inputs.harmonize.trip_master(lines.where((part != 0)).unionByName(shorter)))
           .where("start_station_name IS NOT NULL").groupBy("start_station_name").count().collect()}
    for rows in (first, second):
        assert {r["name"] for r in rows} == set(want)
        for row in rows:
            assert row["new_trips"] == new.get(row["name"], 0)
            assert {c: row[c] for c in stations.INDEX_COLUMNS} == {c: pytest.approx(v) if isinstance(v, float) else v for c, v in want[row["name"]].items()}


def test_trips_under_way_equal_a_nested_loop(spark):
    start, rng = datetime(2021, 3, 1), np.random.default_rng(6)
    moment = lambda: start + timedelta(minutes=int(rng.integers(0, 6000)))
    trips = [(moment(), moment()) for _ in range(300)] + [(None, start), (start, None), (start, start), (start, start + timedelta(days=3))] * 2
    asked = [(("f"), i, i % 9, moment()) for i in range(200)] + [("f", 200, 1, None), ("f", 201, 1, start), ("f", 202, 1, start + timedelta(days=3))]
    crashes = spark.createDataFrame(asked, "source_file string, line_no long, collision_id long, crash_ts timestamp_ntz")
    rides = spark.createDataFrame(trips, "started_at timestamp_ntz, ended_at timestamp_ntz")
    found = {r["line_no"]: r["trips_under_way"] for r in exposure.collision_bikes_on_road(rides, crashes).collect()}
    assert found == {line: None if at is None else sum(None not in t and t[0] <= at < t[1] for t in trips) for _, line, _, at in asked}
    assert {r[0] for r in exposure.collision_bikes_on_road(rides.limit(0), crashes.where("crash_ts IS NOT NULL")).select("trips_under_way").collect()} == {0}
