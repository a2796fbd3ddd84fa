"""Ingest restarts and reruns, member index counts, and the station models' laws."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

import brute
from riderisk.plans import ingest, models, stations
from riderisk.session import stored
from riderisk.sources import tables
from riderisk.streaming.trip_stream import run_trip_stream


def _store() -> str:
    return tempfile.mkdtemp(prefix="riderisk-store-")


def test_member_index_counts(spark, sf01):
    lines = pd.read_parquet(os.path.join(sf01, "trip_lines.parquet"))
    lines = lines[lines.csv_path.map(brute.eligible)]
    want = {}
    for key, _, _, hfields, _, kind in brute.classify(lines, ("source_file", "csv_path")):
        d, m = want.setdefault(key, [0, 0])
        if kind == "data":
            want[key][0] += 1
        elif kind is not None:
            want[key][1] += 1
    got = {(r["source_file"], r["csv_path"]): [r["data_rows"], r["malformed"]]
           for r in ingest.run_archive_member_index(spark, sf01).collect()}
    assert got == want
    rejected = ingest.run_trip_rejected_lines(spark, sf01).groupBy("reason").count().collect()
    assert sum(r["count"] for r in rejected) == sum(v[1] for v in want.values())


def test_archive_ingest_rerun_adds_nothing(spark, sf01):
    store = _store()
    manifest = tables.ingest_manifest(spark, sf01)
    ingest.seed_manifest(spark, store, manifest)
    first = ingest.trip_archive_ingest(tables.trip_lines(spark, sf01), store).collect()
    assert first
    recorded = {(r["source_file"], r["csv_path"]) for r in manifest.collect()}
    assert not recorded & {(r["source_file"], r["csv_path"]) for r in first}
    stored = ingest.stored_trips(spark, store).count()
    again = ingest.trip_archive_ingest(tables.trip_lines(spark, sf01), store).collect()
    assert again == [] and ingest.stored_trips(spark, store).count() == stored
    assert stored == sum(r["row_count"] for r in first)


def test_more_members_take_no_more_batches(spark, monkeypatch):
    rows = [(f"{i:03}.zip", f"{i:03}-201607.csv", n, line) for i in range(50) for n, line in ((1, "starttime"), (2, "x"))]
    lines = spark.createDataFrame(rows, "source_file string, csv_path string, line_no long, line string")
    loaded = []
    monkeypatch.setattr(ingest, "load_members", lambda batch, *_, **__: loaded.append(sorted(r["source_file"] for r in batch.collect())))
    ingest.trip_archive_ingest(lines, _store(), batch_members=2)
    assert len(loaded) <= ingest.MOST_BATCHES
    assert sorted(name for batch in loaded for name in batch) == sorted(row[0] for row in rows)


def test_wide_rows_are_written_by_code_that_the_jvm_compiles(spark, monkeypatch, tmp_path):
    key, limits = "spark.sql.codegen.hugeMethodLimit", []
    before = spark.conf.get(key)
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (limits.append(spark.conf.get(key)), write(self, *a, **k))[1])
    lines = spark.createDataFrame([("a.zip", "201607.csv", 1, "starttime,stoptime"), ("a.zip", "201607.csv", 2, "2016-07-01 00:00:00,")],
                                  "source_file string, csv_path string, line_no long, line string")
    assert ingest.trip_master_rebuild(lines, f"{tmp_path}/master").count() == 1
    assert limits == ["8000"] and spark.conf.get(key) == before


def test_restart_equals_one_run(spark, sf01):
    lines, manifest = tables.trip_lines(spark, sf01), tables.ingest_manifest(spark, sf01)
    restarted = {r["table_name"]: (r["members"], r["data_rows"])
                 for r in ingest.trip_ingest_restart(lines, manifest, _store(), batch_members=10).collect()}
    store = _store()
    ingest.seed_manifest(spark, store, manifest)
    once = ingest.trip_archive_ingest(lines, store).toPandas()
    want = {t: (len(g), int(g.row_count.sum())) for t, g in once.groupby("table_name")}
    assert restarted == want
    rows = ingest.stored_trips(spark, store)
    assert rows.count() == rows.select("source_file", "csv_path", "line_no").distinct().count()


def test_stream_matches_batch(spark, sf01):
    run = _store()
    lines = tables.trip_lines(spark, sf01)
    # Made-up arrival order: the table cut into files that each hold whole members.
    lines.repartition(7, "source_file", "csv_path").write.parquet(f"{run}/arrivals")
    manifest = tables.ingest_manifest(spark, sf01)
    got = {(r["system"], r["yyyymm"]): (r["members"], r["trips"])
           for r in run_trip_stream(spark, f"{run}/arrivals", f"{run}/store", f"{run}/ckpt", manifest,
                                    max_files_per_trigger=2).collect()}
    store = _store()
    ingest.seed_manifest(spark, store, manifest)
    once = ingest.trip_archive_ingest(lines, store).toPandas()
    once["key"] = once.table_name.map(lambda t: tuple(t.split("_", 1)))
    want = {k: (len(g), int(g.row_count.sum())) for k, g in once.groupby("key")}
    assert got == want
    again = {(r["system"], r["yyyymm"]): (r["members"], r["trips"])
             for r in run_trip_stream(spark, f"{run}/arrivals", f"{run}/store", f"{run}/ckpt", manifest).collect()}
    assert again == got


def test_collision_ingest_drops_missing_coordinates(spark, sf01):
    stored, dropped = ingest.collision_ingest(tables.crash_lines(spark, sf01), _store())
    records = pd.DataFrame(brute.collision_records(pd.read_parquet(os.path.join(sf01, "crash_lines.parquet"))))
    assert dropped == int((records.latitude.isna() | records.longitude.isna()).sum())
    assert stored.count() == len(records) - dropped


@pytest.fixture(scope="module")
def index(spark, sf01):
    return stored(stations.run_station_safety_index_unstored(spark, sf01))


def test_clusters_laws(spark, index):
    feats = models.station_feature_scaling(index)
    clusters = models.station_clusters(feats)
    pdf = feats.join(clusters, "name").toPandas()
    assert set(pdf.cluster) == {0, 1, 2, 3}
    centres = pdf.groupby("cluster")[["z_trips", "z_risk"]].mean()
    for r in pdf.itertuples():
        d = ((centres.z_trips - r.z_trips) ** 2 + (centres.z_risk - r.z_risk) ** 2)
        assert d[r.cluster] <= d.min() + 1e-12
    tiers = models.risk_tiers(index, clusters).toPandas()
    means = tiers.groupby("insurance_tier").risk_index.mean().sort_index()
    assert list(means.index) == ["Tier 1", "Tier 2", "Tier 3", "Tier 4"]
    assert all(a <= b for a, b in zip(means, means[1:]))
    assert tiers.groupby("cluster").insurance_tier.nunique().max() == 1


def test_watchlist_and_split(spark, index):
    tiers = models.risk_tiers(index, models.station_clusters(models.station_feature_scaling(index)))
    watch = models.liability_watchlist(tiers).toPandas()
    full = index.toPandas()
    full["est"] = full.injuries.fillna(0) * 35000 + full.deaths.fillna(0) * 500000
    want = full.sort_values(["est", "name"], ascending=[False, True]).head(10)
    assert list(watch.name) == list(want.name)
    feats = models.high_risk_features(index)
    split = models.train_test_split(feats).toPandas()
    n = len(split)
    assert (split.split == "test").sum() == -(-n // 5)
    again = models.train_test_split(feats.repartition(3)).toPandas()
    assert dict(zip(split.name, split.split)) == dict(zip(again.name, again.split))


def test_classifier_learns_a_threshold(spark):
    # Made-up stations whose label is a threshold of trip volume.
    rows = [(f"s{i}", i * 10, "BROOKLYN", 2, float(i), int(i * 10 > 500)) for i in range(100)]
    feats = spark.createDataFrame(rows, "name string, trip_count bigint, borough string, b_code int, "
                                        "risk_index double, is_high_risk int")
    preds = models.risk_classifier(feats, models.train_test_split(feats)).toPandas()
    assert len(preds) == 20
    assert (preds.is_high_risk == preds.prediction).mean() >= 0.9
    report = {r["label"]: r for r in models.classification_report(
        spark.createDataFrame(preds)).collect()}
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert report["accuracy"]["support"] == 20
    assert report["accuracy"]["f1"] == pytest.approx((preds.is_high_risk == preds.prediction).mean())


def test_classifier_splits_between_any_two_volumes(spark):
    # Made-up stations whose risk changes with every fourth trip.
    rows = [(f"s{i}", i, 1, i // 4 % 2, "test" if i % 4 == 1 else "train") for i in range(400)]
    table = spark.createDataFrame(rows, "name string, trip_count long, b_code int, is_high_risk int, split string")
    found = models.risk_classifier(table.drop("split"), table.select("name", "split"), trees=20).collect()
    assert len(found) == 100 and sum(r["is_high_risk"] == r["prediction"] for r in found) > 90


def test_collision_load_stores_the_dropped_count(spark, sf001, tmp_path):
    lines = tables.crash_lines(spark, sf001)
    cleaned, dropped = ingest.collision_ingest(lines, str(tmp_path))
    report = ingest.collision_load_report(lines).toPandas()
    assert dropped == report.no_coordinates.sum() > 0
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/collision_load").collect()] == [(cleaned.count(), dropped)]
