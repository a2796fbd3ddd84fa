"""Statistical tails, sampling operators and hexagonal binning."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riderisk.functions.stats import t_two_sided_p
from riderisk.plans import exposure
from riderisk.plans import trips as trip_plans


@pytest.mark.parametrize("t,dof", [(0.5, 1.0), (3.0, 1.0), (1.0, 2.0), (4.0, 2.0), (0.0, 7.0)])
def test_t_tail_closed_forms(spark, t, dof):
    got = spark.range(1).select(t_two_sided_p(F.lit(t), F.lit(dof)).alias("p")).first()["p"]
    if dof == 1.0:
        want = 1 - 2 / math.pi * math.atan(abs(t))
    elif dof == 2.0:
        want = 1 - abs(t) / math.sqrt(2 + t * t)
    else:
        want = 1.0
    assert math.isclose(got, want, rel_tol=1e-7, abs_tol=1e-10)


@pytest.mark.parametrize("t,dof", [(2.228138852, 10.0), (12.70620474, 1.0), (1.959963985, 1e6), (2.570581836, 5.0)])
def test_t_tail_table_values(spark, t, dof):
    got = spark.range(1).select(t_two_sided_p(F.lit(t), F.lit(dof)).alias("p")).first()["p"]
    assert math.isclose(got, 0.05, rel_tol=1e-5)


def test_welch_small_slots(spark):
    # Made-up slots: three night values and three day values.
    data = [("Monday", h, 1, s, 10) for h, s in ((1, 1.0), (2, 2.0), (20, 3.0), (8, 0.5), (9, 0.7), (10, 0.9))]
    slots = spark.createDataFrame(data, "dow_name string, hr int, crash_count bigint, severity_rate double, trip_count bigint")
    r = exposure.night_day_welch(slots).first()
    va, vb = 1.0, 0.04  # sample variances of (1, 2, 3) and (0.5, 0.7, 0.9)
    t = (2.0 - 0.7) / math.sqrt(va / 3 + vb / 3)
    dof = (va / 3 + vb / 3) ** 2 / ((va / 3) ** 2 / 2 + (vb / 3) ** 2 / 2)
    assert math.isclose(r["t_stat"], t, rel_tol=1e-9) and math.isclose(r["dof"], dof, rel_tol=1e-9)
    assert 0 < r["p_value"] < 1


def test_exact_quantiles_small_windows(spark):
    import numpy as np
    from riderisk.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    # Made-up values: a heavy repeated value, a spread tail and a second group.
    a = np.concatenate([np.full(3000, 2.5), rng.exponential(3.0, 5000)])
    b = rng.normal(0, 1, 777)
    rows = [("a", float(v)) for v in a] + [("b", float(v)) for v in b]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = {"a": [0.0, 0.25, 0.5, 0.9, 0.999, 1.0], "b": [0.1, 0.5, 0.75]}
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "g", "v", probs, buckets=8, max_rows=50).collect()}
    for g, ps in probs.items():
        vals = a if g == "a" else b
        for p in ps:
            assert math.isclose(got[(g, p)], float(np.quantile(vals, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_smallest_rows_equal_a_sort(spark):
    """Made-up trips with ties at the cut-off and without a time."""
    rows = [("f", "m", i, None if i % 7 == 0 else dt.datetime(2020, 1, 1 + i % 5), "a", "b", 1.0, 2.0) for i in range(100)]
    trips = spark.createDataFrame(rows, "source_file string, csv_path string, line_no long, started_at timestamp_ntz, "
                                        "start_station_name string, end_station_name string, start_lat double, end_lat double")
    order = sorted(rows, key=lambda r: (r[3] is None, r[3] or dt.datetime.min, r[2]))
    for n in (0, 1, 30, 90, 100, 200):
        found = trip_plans.trip_head_rows(trips, n)
        assert {r["line_no"] for r in found.collect()} == {r[2] for r in order[:n]}
        assert found.count() == min(n, 100)


def test_first_trips_are_found_with_one_reading(spark):
    """Made-up trips, each counted whenever it is read."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    trips = spark.range(50).selectExpr("'f' source_file", "'m' csv_path", "id line_no", "timestamp_ntz'2020-01-01' + make_dt_interval(id) started_at",
                                       "'a' start_station_name", "'b' end_station_name", "1D start_lat", "2D end_lat")
    assert trip_plans.trip_head_rows(trips.mapInPandas(counted, trips.schema), 20).count() == 20
    assert seen.value == 50


def test_minutes_are_not_computed_again_to_filter_them(spark):
    trips = spark.range(3).selectExpr("'f' source_file", "'m' csv_path", "id line_no", "try_cast(concat('2020-01-01 00:0', id) AS timestamp_ntz) started_at",
                                      "timestamp_ntz'2020-01-01 00:04:00' ended_at")
    minutes = trip_plans.trip_minutes(trips)
    filters = [line for line in minutes._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("cast" in line for line in filters)
    assert sorted(r["minutes"] for r in minutes.collect()) == [2.0, 3.0, 4.0]
