"""Collision, trip and exposure analyses against pandas over the Python parse."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

import brute
from riderisk.plans import collisions as C
from riderisk.plans import exposure as X
from riderisk.plans import trips as T

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


@pytest.fixture(scope="module")
def frames(data_root):
    path = os.path.join(data_root, "sf0.01")
    trips = pd.DataFrame(brute.trip_master(pd.read_parquet(os.path.join(path, "trip_lines.parquet"))))
    records = pd.DataFrame(brute.collision_records(pd.read_parquet(os.path.join(path, "crash_lines.parquet"))))
    crashes = records[records.latitude.notna() & records.longitude.notna()].copy()
    return path, trips[trips.system == "NYC"].copy(), records, crashes


def rows(df):
    return [r.asDict() for r in df.collect()]


def approx(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_collision_quality(spark, frames):
    path, _, records, _ = frames
    got = rows(C.run_collision_quality(spark, path))[0]
    n = len(records)
    assert got["total_records"] == n
    assert approx(got["pct_missing_geo"], 100 * records.latitude.isna().sum() / n)
    assert approx(got["pct_missing_borough"], 100 * records.borough.isna().sum() / n)
    assert approx(got["pct_unspecified_cause"], 100 * (records.factor_1 == "Unspecified").sum() / n)


def test_vehicle_lethality_and_threshold(spark, frames):
    path, _, _, crashes = frames
    groups = {v: g for g, vs in {"SUV / Wagon": ("SPORT UTILITY / STATION WAGON", "SUV"),
                                  "Trucks & Vans": ("PICK-UP TRUCK", "VAN", "Box Truck"),
                                  "Passenger Car": ("PASSENGER VEHICLE", "Sedan"),
                                  "Taxi / Uber": ("TAXI", "Livery Vehicle"),
                                  "Bus / Heavy": ("Bus", "BUS")}.items() for v in vs}
    named = crashes[crashes.vehicle_1.notna()].copy()
    named["g"] = named.vehicle_1.map(lambda v: groups.get(v, "Other"))
    agg = named.groupby("g").agg(n=("g", "size"), d=("cyclist_killed", "sum"))
    want = {g: (r.n, r.d * 10000 / r.n) for g, r in agg.iterrows() if r.n > 100}
    got = {r["vehicle_group"]: (r["total_crashes"], r["lethality_index"]) for r in rows(C.run_vehicle_lethality(spark, path))}
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0] and approx(got[g][1], want[g][1])


def test_daily_injury_rate(spark, frames):
    path, _, _, crashes = frames
    per = crashes.groupby("crash_date", dropna=False).agg(n=("line_no", "size"), inj=("cyclist_injured", "sum"))
    want = {d: r.inj / r.n for d, r in per.iterrows() if r.n > 5}
    got = {r["crash_date"]: r for r in rows(C.run_daily_injury_rate(spark, path))}
    assert set(got) == set(want)
    for d, v in want.items():
        assert approx(got[d]["daily_injury_rate"], v)
        weekend = d is not None and not pd.isna(d) and d.weekday() >= 5
        assert got[d]["day_type"] == ("Weekend" if weekend else "Weekday")


def test_heatmaps(spark, frames):
    path, _, _, crashes = frames
    dated = crashes[crashes.crash_ts.notna()].copy()
    dated["hr"] = dated.crash_ts.map(lambda t: t.hour)
    dated["dow"] = dated.crash_date.map(lambda d: WEEKDAYS[d.weekday()])
    counts = dated.groupby(["hr", "dow"]).size()
    means = dated.groupby(["hr", "dow"]).cyclist_injured.mean()
    got_c = {r["hr"]: r for r in rows(C.run_crash_count_heatmap(spark, path))}
    got_m = {r["hr"]: r for r in rows(C.run_severity_heatmap(spark, path))}
    assert set(got_c) == set(dated.hr)
    for (hr, dow), n in counts.items():
        assert got_c[hr][dow] == n
        assert approx(got_m[hr][dow], means[(hr, dow)])


def test_danger_streets(spark, frames):
    path, _, _, crashes = frames
    s = crashes[crashes.on_street.notna()].copy()
    s["street"] = s.on_street.map(lambda x: x.upper().strip(" "))
    s = s[s.street != ""]
    agg = s.groupby("street").agg(inj=("cyclist_injured", "sum"), n=("street", "size")).reset_index()
    agg = agg.sort_values(["inj", "street"], ascending=[False, True]).head(10)
    got = rows(C.run_danger_streets(spark, path))
    assert [r["street_name"] for r in got] == list(agg.street)
    assert [r["total_injured"] for r in got] == list(agg.inj)


def test_contributing_factors_and_casualties(spark, frames):
    path, _, _, crashes = frames
    total = crashes.cyclist_injured.sum()
    f = crashes[crashes.factor_1.notna() & ~crashes.factor_1.isin(["Unspecified", "Unknown"])]
    agg = f.groupby("factor_1").cyclist_injured.sum().reset_index()
    agg = agg.sort_values(["cyclist_injured", "factor_1"], ascending=[False, True]).head(8)
    got = rows(C.run_contributing_factors(spark, path))
    assert [r["factor_1"] for r in got] == list(agg.factor_1)
    assert all(approx(r["pct"], 100 * v / total) for r, v in zip(got, agg.cyclist_injured))
    hurt = crashes[(crashes.cyclist_injured > 0) | (crashes.cyclist_killed > 0)]
    pairs = hurt.groupby(["cyclist_killed", "cyclist_injured"], dropna=False).size()
    got_m = {(r["cyclist_killed"], r["cyclist_injured"]): r["n"] for r in rows(C.run_casualty_matrix(spark, path))}
    ks = set(hurt.cyclist_killed.map(lambda v: None if pd.isna(v) else int(v)))
    is_ = set(hurt.cyclist_injured.map(lambda v: None if pd.isna(v) else int(v)))
    assert set(got_m) == {(k, i) for k in ks for i in is_}
    assert sum(got_m.values()) == len(hurt) == pairs.sum()


def test_zip_hotspots(spark, frames, sf01):
    path, _, _, crashes = frames
    z = crashes[crashes.zip_code.notna() & (crashes.zip_code != "0")]
    agg = z.groupby("zip_code").size().reset_index(name="n").sort_values(["n", "zip_code"], ascending=[False, True]).head(15)
    lookup = dict(pd.read_parquet(os.path.join(path, "zip_areas.parquet")).values)
    got = rows(C.run_zip_hotspots(spark, path))
    assert [r["zip"] for r in got] == list(agg.zip_code)
    for r in got:
        hood = lookup.get(r["zip"], "Unknown/Mixed")
        assert r["neighborhood"] == hood and r["label"] == f"{r['zip']}\n({hood})"


def test_trip_volumes(spark, frames):
    path, trips, _, _ = frames
    months = trips.started_at.map(lambda t: None if t is None or pd.isna(t) else t.date().replace(day=1))
    want = months.value_counts(dropna=False)
    got = {r["month"]: r for r in rows(T.run_monthly_volume(spark, path))}
    assert len(got) == len(want)
    assert approx(next(iter(got.values()))["avg_rides"], want.mean())
    hours = trips.started_at.map(lambda t: None if t is None or pd.isna(t) else t.hour).value_counts(dropna=False)
    got_h = {r["hour"]: r["rides"] for r in rows(T.run_hourly_demand(spark, path))}
    assert sum(got_h.values()) == len(trips) and len(got_h) == len(hours)
    comp = {r["user_type"]: r for r in rows(T.run_rider_composition(spark, path))}
    low = trips.member_casual.map(lambda v: v.lower() if isinstance(v, str) else None)
    assert comp["Annual Member"]["count"] == low.isin(["member", "subscriber"]).sum()
    assert comp["Casual Rider"]["count"] == low.isin(["casual", "customer"]).sum()
    assert sum(r["count"] for r in comp.values()) == len(trips)


def test_top_lists(spark, frames):
    path, trips, _, _ = frames
    named = trips[trips.start_station_name.notna() & trips.end_station_name.notna()
                  & (trips.start_station_name != trips.end_station_name)]
    corr = (named.start_station_name + " TO " + named.end_station_name).value_counts()
    corr = sorted(corr.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r["corridor"], r["trip_count"]) for r in rows(T.run_top_corridors(spark, path))] == corr
    st = trips[trips.start_station_name.notna() & (trips.start_station_name != "")].start_station_name.value_counts()
    st = sorted(st.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r["start_station_name"], r["count"]) for r in rows(T.run_top_start_stations(spark, path))] == st


def test_duration_histogram_matches_numpy(spark, frames):
    path, trips, _, _ = frames
    ok = trips[trips.started_at.notna() & trips.ended_at.notna()]
    secs = [(e.replace(microsecond=0) - s.replace(microsecond=0)).total_seconds() for s, e in zip(ok.started_at, ok.ended_at)]
    minutes = np.array([m for m in (s / 60 for s in secs) if 1 < m < 60])
    counts, edges = np.histogram(minutes, bins=60)
    got = rows(T.run_duration_histogram(spark, path))
    assert [r["n"] for r in got] == list(counts)
    assert approx(got[0]["lo"], edges[0]) and approx(got[-1]["hi"], edges[-1])


def test_distance_quantiles_match_numpy(spark, frames):
    path, trips, _, _ = frames
    t = trips.dropna(subset=["start_lat", "start_lng", "end_lat", "end_lng"])
    la1, lo1, la2, lo2 = (np.radians(t[c].astype(float)) for c in ("start_lat", "start_lng", "end_lat", "end_lng"))
    a = np.sin((la2 - la1) / 2) ** 2 + np.cos(la1) * np.cos(la2) * np.sin((lo2 - lo1) / 2) ** 2
    d = 2 * 6371 * np.arcsin(np.sqrt(a))
    seg = t.member_casual.map(lambda v: "Member" if isinstance(v, str) and v.lower() in ("member", "subscriber") else "Casual")
    frame = pd.DataFrame({"seg": seg.values, "d": d.values})
    frame = frame[(frame.d > 0.1) & (frame.d < 15)]
    got = rows(T.run_distance_by_segment(spark, path))
    for s, g in frame.groupby("seg"):
        k = max(1, int(math.floor(math.log2(len(g)))) - 3)
        ps = sorted({0.5} | {0.5 ** j for j in range(2, k + 2)} | {1 - 0.5 ** j for j in range(2, k + 2)})
        mine = {r["p"]: r["distance_km"] for r in got if r["user_type"] == s}
        assert sorted(mine) == ps
        for p in ps:
            assert math.isclose(mine[p], np.quantile(g.d.values, p), rel_tol=1e-9)


def test_exposure_slots_and_rates(spark, frames):
    path, trips, _, crashes = frames
    c = crashes[crashes.crash_ts.notna()].copy()
    c["key"] = [(WEEKDAYS[d.weekday()], ts.hour) for d, ts in zip(c.crash_date, c.crash_ts)]
    t = trips[trips.started_at.notna()].copy()
    t["key"] = [(WEEKDAYS[s.weekday()], s.hour) for s in t.started_at]
    cc, tc = c.groupby("key").size(), t.groupby("key").size()
    sev = c.groupby("key").cyclist_injured.mean()
    got = {(r["dow_name"], r["hr"]): r for r in rows(X.run_exposure_slots(spark, path))}
    assert set(got) == set(cc.index) & set(tc.index)
    for k, r in got.items():
        assert r["crash_count"] == cc[k] and r["trip_count"] == tc[k] and approx(r["severity_rate"], sev[k])
    x = np.array([got[k]["trip_count"] for k in got], float)
    y = np.array([got[k]["crash_count"] for k in got], float)
    corr = rows(X.run_exposure_correlation(spark, path))[0]
    assert approx(corr["r"], float(np.corrcoef(x, y)[0, 1]))
    reg = rows(X.run_exposure_regression(spark, path))[0]
    slope, intercept = np.polyfit(x, y, 1)
    assert math.isclose(reg["slope"], slope, rel_tol=1e-7) and math.isclose(reg["intercept"], intercept, rel_tol=1e-7)


def test_density_curve_matches_direct_sum(spark, frames):
    path, trips, _, _ = frames
    got = rows(X.run_density_curve(spark, path))
    dur = [r for r in got if r["grp"] == "duration"]
    assert len(dur) == 200 and [r["point"] for r in dur] == list(range(200))
    ok = trips[trips.started_at.notna() & trips.ended_at.notna()]
    secs = [(e.replace(microsecond=0) - s.replace(microsecond=0)).total_seconds() for s, e in zip(ok.started_at, ok.ended_at)]
    v = np.array([m for m in (s / 60 for s in secs) if 1 < m < 60])
    h = v.std(ddof=1) * len(v) ** (-0.2)
    for r in dur[::37]:
        want = np.exp(-((r["x"] - v) / h) ** 2 / 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert math.isclose(r["density"], want, rel_tol=1e-9)
    assert math.isclose(dur[0]["x"], v.min() - 3 * h, rel_tol=1e-12)
