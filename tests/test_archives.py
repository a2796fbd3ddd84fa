"""Reading archives written in the test into the line table, and ingesting them."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from riderisk.plans import harmonize, ingest
from riderisk.sources import tables
from riderisk.sources.archive_files import archive_file_audit, stored_records
from riderisk.sources.archives import archive_lines, archive_records, stored_files

HEADER = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name," \
         "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
# Made-up trip rows for the test.
ROW = "X1,classic_bike,2021-02-03 08:00:00,2021-02-03 08:10:00,\"A, St\",1.0,B,2,40.7,-74.0,40.71,-74.01,member"


def _zip(entries: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in entries.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_nested_archive_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="riderisk-archives-")
    text = (HEADER + "\r\n" + ROW + "\r\n" + ROW + "\r\n").encode()
    inner = _zip({"202102-part-2.csv": text})
    outer = _zip({"202102-part-1.CSV": text, "nested.zip": inner,
                  "__MACOSX/._202102-part-1.csv": b"\x00\x05junk", "notes.txt": b"x"})
    with open(os.path.join(folder, "JC-202102-b00.zip"), "wb") as f:
        f.write(outer)
    with open(os.path.join(folder, "202103-bare.csv"), "wb") as f:
        f.write(text.replace(b"2021-02-03", b"2021-03-03"))
    lines = archive_lines(stored_files(spark, folder))
    members = {(r["source_file"], r["csv_path"]) for r in lines.collect()}
    assert ("JC-202102-b00.zip", "202102-part-2.csv") in members
    assert ("202103-bare.csv", "202103-bare.csv") in members
    trips = harmonize.trip_master(lines).collect()
    assert len(trips) == 6
    assert {t["system"] for t in trips} == {"JC", "NYC"}
    assert all(t["start_station_name"] == "A, St" and t["start_station_id"] == "1" for t in trips)
    index = {(r["csv_path"]): r["data_rows"] for r in ingest.archive_member_index(lines).collect()}
    assert index == {"202102-part-1.CSV": 2, "202102-part-2.csv": 2, "202103-bare.csv": 2}


def test_damaged_files_do_not_stop_the_others(spark, tmp_path):
    """Made-up archives: sound, damaged inside, broken off, and without lines."""
    text = (HEADER + "\n" + ROW + "\n\n" + ROW).encode()
    damaged = bytearray(_zip({"202102-bad.csv": text, "202102-good.csv": text}))
    damaged[damaged.index(ROW.encode()) + 3] ^= 1
    files = spark.createDataFrame([
        ("a.zip", bytes(damaged)), ("b.zip", _zip({"202103.csv": text})[:-30]), ("c.zip", None),
        ("d.zip", _zip({"in/202104.ZIP": b"no archive", "202105.csv": b"", "in/._x.csv": text})), ("202106.csv", text), ("notes.txt", b"x")],
        "source_file string, content binary")
    store = str(tmp_path)
    ingest.seed_manifest(spark, store, spark.createDataFrame([("202106.csv", "202106.csv", "NYC_202106", 1, None)], ingest.MANIFEST_SCHEMA))
    broken = {("b.zip", None, None, "failed", None), ("c.zip", None, None, "failed", None),
              ("a.zip", "202102-bad.csv", "NYC_202102", "failed", None), ("d.zip", "in/202104.ZIP", "NYC_202104", "failed", None),
              ("d.zip", "202105.csv", "NYC_202105", "failed", None), ("202106.csv", "202106.csv", "NYC_202106", "known", None)}
    first = {tuple(r) for r in ingest.archive_load_run(files, store).collect()}
    assert first == broken | {("a.zip", "202102-good.csv", "NYC_202102", "loaded", 2)}
    again = {tuple(r) for r in ingest.archive_load_run(files, store).collect()}
    assert again == broken | {("a.zip", "202102-good.csv", "NYC_202102", "known", None)}
    assert ingest.stored_trips(spark, store).count() == 2
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_archives_hold_the_line_table(spark, sf01):
    """Every line of a file that is in both tables is the same in both."""
    held = ingest.run_archive_lines(spark, sf01)
    lines = tables.trip_lines(spark, sf01)
    lines = harmonize.eligible_lines(lines).join(tables.archive_objects(spark, sf01).select("source_file"), "source_file", "left_semi")
    known = held.join(lines.select("source_file").distinct(), "source_file", "left_semi")
    assert known.count() == lines.count() > 0
    assert known.exceptAll(lines.select(*known.columns)).isEmpty()


def test_archive_files_are_read_by_many_tasks(spark, tmp_path):
    """Made-up archives, one of them with a damaged entry, as files in a folder."""
    text = (HEADER + "\n" + ROW + "\n").encode()
    inner = _zip({"202103.csv": text, "deep.ZIP": b"no archive"})
    damaged = bytearray(_zip({f"2021{i:02d}.csv": text for i in range(1, 13)} | {"in.zip": inner, "notes.txt": b"x"}))
    damaged[damaged.index(ROW.encode()) + 3] ^= 1
    (tmp_path / "a.zip").write_bytes(damaged)
    (tmp_path / "b.zip").write_bytes(b"broken")
    (tmp_path / "202105.csv").write_bytes(text)
    records = stored_records(spark, str(tmp_path), task_bytes=1)
    assert records.rdd.getNumPartitions() == 14 + 2
    files = spark.createDataFrame([(f.name, f.read_bytes()) for f in tmp_path.iterdir()], "source_file string, content binary")
    order = lambda rows: sorted(map(str, rows))
    columns = ["source_file", "csv_path", "line_no", "line"]
    assert order(records.where("problem IS NULL").select(columns).collect()) == order(archive_records(files).where("problem IS NULL").select(columns).collect())
    audit = {(r["source_file"], r["entry_path"]): r["status"] for r in archive_file_audit(spark, str(tmp_path)).collect()}
    assert len(audit) == 14 + 2 + 1
    assert {k: v for k, v in audit.items() if v != "ok"} == {
        ("a.zip", "202101.csv"): "damaged", ("a.zip", "in.zip!/deep.ZIP"): "unreadable", ("b.zip", None): "unreadable"}


def test_repeated_lines_are_one_trip(spark, tmp_path):
    """Made-up members: one delivered twice under another name and month, and one of another system."""
    other = ROW.replace("X1", "x1")
    members = {("b.zip", "202102.csv"): [ROW, ROW, other], ("a.zip", "202103.csv"): [ROW], ("JC.zip", "202102.csv"): [ROW], ("c.zip", "x.csv"): [ROW]}
    lines = spark.createDataFrame([(*key, i, line) for key, rows in members.items() for i, line in enumerate([HEADER, *rows], 1)],
                                  "source_file string, csv_path string, line_no long, line string")
    found = ingest.trip_current(lines, str(tmp_path / "trips"))
    assert sorted((r["source_file"], r["line_no"], r["system"], r["yyyymm"], r["copies"]) for r in found.collect()) == [
        ("JC.zip", 2, "JC", "202102", 1), ("a.zip", 2, "NYC", "202103", 3), ("b.zip", 4, "NYC", "202102", 1)]


def test_repeated_lines_are_counted_without_a_sort(spark):
    lines = spark.createDataFrame([("a.zip", "202102.csv", i, line) for i, line in enumerate([HEADER, ROW, ROW], 1)],
                                  "source_file string, csv_path string, line_no long, line string")
    first = ingest.first_deliveries(harmonize.classified_trip_lines(lines))
    assert "SortAggregate(key=[system" not in first._jdf.queryExecution().executedPlan().toString()
    assert [(r["line_no"], r["copies"]) for r in first.collect()] == [(2, 2)]
