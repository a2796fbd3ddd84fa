"""Ingest jobs: catalogue stored sources, index and load trip archive members,
rebuild the trip master and load the collision export.

Storage layout under a store folder::

    trips/system=NYC/yyyymm=201607/member=<id>/part-*.parquet   loaded trip rows
    rejected/...                                                quarantined lines
    failed/                                                     members without a header, by run
    unpacked/, unreadable/                                      lines of stored archives, and what gave none
    manifest/                                                   one row per loaded member
    trip_master/system=.../yyyymm=.../                          rebuilt master
    collisions_raw/, collisions/, collision_rejects/            collision tables
    collision_load/                                             rows loaded and dropped by the last load

Loading is idempotent per member: member rows are written with dynamic
partition overwrite into their own ``member=<id>`` partition, and the manifest
row is appended only after the data is committed.  A run that stops between
the two leaves a member without a manifest row; the next run loads it again
and overwrites its partition, so no row is ever stored twice.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riderisk.plans import harmonize
from riderisk.session import compiled_in_parts, job_dir, new_run_dir, path_exists, stored
from riderisk.sources import archives, csv_lines, tables

LOG = logging.getLogger(__name__)
MEMBER_KEYS = harmonize.MEMBER_KEYS
MANIFEST_SCHEMA = "source_file string, csv_path string, table_name string, row_count bigint, ingested_at timestamp"
LINES_PER_FILE = 1_000_000
LINES_PER_SORT = 250_000
MOST_BATCHES = 8  # of one run
LINE_BITS = 40  # of a position; the others number the members
CATALOG_KINDS = (("zip", ".zip"), ("csv", ".csv"))


# ---------------------------------------------------------------- catalogue

def source_catalog(listing: DataFrame) -> DataFrame:
    """Stored objects that are trip archives or CSV files, with size and kind.

    Endings are matched case-sensitively, as the listing spells them.
    """
    key = F.col("key")
    kind = None
    for name, suffix in CATALOG_KINDS:
        kind = F.when(key.endswith(suffix), F.lit(name)) if kind is None else kind.when(key.endswith(suffix), F.lit(name))
    return (listing.select(key.alias("path"), F.col("size").cast("bigint").alias("length"), kind.alias("kind"),
                           F.col("last_modified").cast("timestamp").alias("last_modified"))
            .where(F.col("kind").isNotNull()))


def member_id():
    """Short stable identifier of a member, used as its storage partition."""
    digest = F.sha2(F.concat_ws("\u001f", F.col("source_file"), F.col("csv_path")), 256)
    return F.substr(digest, F.lit(1), F.lit(24))


# ---------------------------------------------------------------- members

def archive_member_index(trip_lines: DataFrame) -> DataFrame:
    """Every loadable member with routing, header layout, data and malformed counts."""
    classified = harmonize.classified_trip_lines(trip_lines)
    return (classified.groupBy(*MEMBER_KEYS, "system", "yyyymm", "table_name", "header_fields")
            .agg(F.count_if(F.col("kind") == csv_lines.DATA).alias("data_rows"),
                 F.count_if(F.col("kind").isNotNull() & (F.col("kind") != csv_lines.DATA)).alias("malformed"))
            .select(*MEMBER_KEYS, "system", "yyyymm", "table_name",
                    harmonize.layout_of(F.col("header_fields")).alias("layout"),
                    F.col("data_rows").cast("bigint"), F.col("malformed").cast("bigint"))
            .orderBy(*MEMBER_KEYS))


def trip_rejected_lines(trip_lines: DataFrame) -> DataFrame:
    """Lines after the header that are not data rows, with the reason."""
    return rejected_from(harmonize.classified_trip_lines(trip_lines))


def rejected_from(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("kind").isNotNull() & (F.col("kind") != csv_lines.DATA))
            .select(*MEMBER_KEYS, "line_no", "line", F.col("kind").alias("reason")))


def trip_master_rebuild(trip_lines: DataFrame, path: str | None = None) -> DataFrame:
    """Harmonise all dated members into one trip table; optionally store it.

    With ``path`` the master is written partitioned by system and month,
    replacing the previous master, and the stored table is returned.
    """
    if path is None:
        return harmonize.trip_master(trip_lines)
    master = harmonize.trip_master(gathered(trip_lines))
    with compiled_in_parts(master.sparkSession):
        (master.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("system", "yyyymm").parquet(path))
    kept = master.sparkSession.read.schema(master.schema).parquet(path)  # months stay text
    return kept.select(*harmonize.TRIP_MASTER_COLUMNS)


def first_deliveries(classified: DataFrame) -> DataFrame:
    """Each different data line of a system where it was first delivered, with its number of ``copies``.

    The first is the lowest by file, member and line.  That position is held in one
    number, so copies are counted in a hash table and no line is sorted.
    """
    order = Window.orderBy(*MEMBER_KEYS)
    members = stored(classified.select(*MEMBER_KEYS).distinct().withColumn("member_no", F.row_number().over(order).cast("bigint")))
    position = F.shiftleft("member_no", LINE_BITS) + F.col("line_no")
    first = (classified.where((F.col("kind") == csv_lines.DATA) & (F.col("yyyymm") != harmonize.UNKNOWN_MONTH))
             .join(F.broadcast(members), list(MEMBER_KEYS)).groupBy("system", "line")
             .agg(F.min(position).alias("position"), F.count(F.lit(1)).cast("bigint").alias("copies"))
             .withColumn("member_no", F.shiftright("position", LINE_BITS)))
    return (first.join(F.broadcast(members), "member_no")
            .select(*MEMBER_KEYS, (F.col("position") - F.shiftleft("member_no", LINE_BITS)).alias("line_no"), "line", "copies"))


def trip_current(trip_lines: DataFrame, path: str) -> DataFrame:
    """Store each trip once, however often its line was delivered, and return the stored table.

    Rows of one system with the same raw line are one trip, also across files and
    months.  The first by file, member and line stays; ``copies`` counts all.
    """
    columns = [c for c in harmonize.TRIP_MASTER_COLUMNS if c != "ride_id"]
    first = stored(first_deliveries(harmonize.classified_trip_lines(trip_lines)))
    # Each task sorts its trips by month to write them, so more trips get more tasks.
    tasks = max(int(trip_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), first.count() // LINES_PER_SORT)
    first = first.repartition(tasks, *MEMBER_KEYS, F.floor(F.col("line_no") / LINES_PER_SORT))
    headers = csv_lines.member_headers(harmonize.eligible_lines(trip_lines), MEMBER_KEYS, harmonize.TRIP_ALIASES)
    parsed = csv_lines.classify_lines(csv_lines.attach_headers(csv_lines.split_lines(first), headers, MEMBER_KEYS))
    trips = harmonize.harmonize_trips(harmonize.with_routing(parsed), "copies").select(*columns, "copies")
    with compiled_in_parts(trips.sparkSession):
        trips.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("system", "yyyymm").parquet(path)
    return trip_lines.sparkSession.read.schema(trips.schema).parquet(path).select(*columns, "copies")


# ---------------------------------------------------------------- incremental load

def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/manifest"
    if path_exists(spark, path):
        return spark.read.schema(MANIFEST_SCHEMA).parquet(path)
    return spark.createDataFrame([], MANIFEST_SCHEMA)


def seed_manifest(spark: SparkSession, store: str, manifest: DataFrame) -> None:
    """Start a store's manifest from an earlier run's records."""
    manifest.select("source_file", "csv_path", "table_name", F.col("row_count").cast("bigint"),
                    F.col("ingested_at").cast("timestamp")).write.mode("append").parquet(f"{store}/manifest")


def new_members(trip_lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of loadable members whose exact (file, path) pair is not in the manifest."""
    recorded = manifest.select(*MEMBER_KEYS).distinct()
    return harmonize.eligible_lines(trip_lines).join(recorded, list(MEMBER_KEYS), "left_anti")


def gathered(lines: DataFrame) -> DataFrame:
    """Bring the lines of a member together, so that it is written as one file.

    Every ``LINES_PER_FILE`` lines go to another task, so no member fills one.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(tasks, *MEMBER_KEYS, F.floor(F.col("line_no") / LINES_PER_FILE))


def load_members(lines: DataFrame, store: str, run_at, record: bool = True) -> None:
    """Store the data rows and rejected lines of the given members, then record them.

    Member partitions are overwritten, never appended.  A member without a header
    can't be read: it is listed in ``failed`` instead of the manifest, so the next
    run tries it again.  ``record=False`` leaves the manifest as it is.
    """
    # Three outputs read the classified lines; keep them once, without the
    # per-member header text and fields that the outputs do not need.
    classified = (harmonize.classified_trip_lines(gathered(lines)).drop("header", "header_fields")
                  .withColumn("member", member_id()).persist(StorageLevel.MEMORY_AND_DISK))
    rows = harmonize.harmonize_trips(classified).withColumn("member", member_id())
    with compiled_in_parts(rows.sparkSession):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("system", "yyyymm", "member").parquet(f"{store}/trips"))
    (rejected_from(classified).withColumn("member", member_id())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("member").parquet(f"{store}/rejected"))
    members = (classified.groupBy(*MEMBER_KEYS, "table_name")
               .agg(F.count_if(F.col("kind") == csv_lines.DATA).cast("bigint").alias("row_count"),
                    F.count("n_header").alias("readable"))
               .withColumn("ingested_at", F.lit(run_at).cast("timestamp")))
    if record:
        members.where("readable = 0").select(*MEMBER_KEYS, F.col("ingested_at").alias("tried_at")).write.mode("append").parquet(f"{store}/failed")
        members.where("readable > 0").drop("readable").select(
            *MEMBER_KEYS, "table_name", "row_count", "ingested_at").write.mode("append").parquet(f"{store}/manifest")
    classified.unpersist()


def trip_archive_ingest(trip_lines: DataFrame, store: str, batch_members: int | None = None,
                        stop_after_batches: int | None = None, stop_before_manifest: bool = False) -> DataFrame:
    """Load every member not yet in the store's manifest; return the new manifest rows.

    Members are loaded in batches of ``batch_members`` (all at once by
    default), or of more where that would take over ``MOST_BATCHES``: every batch
    has the same number of jobs, so their number must not grow with the members.
    For each batch the data is committed first and the manifest rows are appended
    after.  ``stop_after_batches`` and
    ``stop_before_manifest`` end the run early, as a crash would, so restarts
    can be exercised.
    """
    spark = trip_lines.sparkSession
    run_at = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    pending = new_members(trip_lines, read_manifest(spark, store))
    if batch_members is None:
        batches = [pending]
    else:
        # The member list is one row per file, like a storage listing.
        keys = pending.where(F.col("line_no") == 1).select(*MEMBER_KEYS).distinct().orderBy(*MEMBER_KEYS).collect()
        size = max(batch_members, -(-len(keys) // MOST_BATCHES))
        batches = []
        for group in (keys[i:i + size] for i in range(0, len(keys), size)):
            wanted = spark.createDataFrame([tuple(r) for r in group], "source_file string, csv_path string")
            # Members are in the order of their files, so the scan skips the files of other batches.
            files = pending.where(F.col("source_file").between(group[0]["source_file"], group[-1]["source_file"]))
            batches.append(files.join(F.broadcast(wanted), list(MEMBER_KEYS), "left_semi"))
    for number, batch in enumerate(batches, start=1):
        load_members(batch, store, run_at, record=not (stop_before_manifest and number == stop_after_batches))
        if stop_after_batches is not None and number >= stop_after_batches:
            break
    manifest = read_manifest(spark, store)
    return manifest.where(F.col("ingested_at") == F.lit(run_at).cast("timestamp")).orderBy(*MEMBER_KEYS)


def unpack_archives(files: DataFrame, store: str) -> DataFrame:
    """Store what the archives hold, and apart from it the members and archives that gave nothing.

    Returns the stored records (see ``sources.archives``).
    """
    spark = files.sparkSession
    archives.archive_records(files).write.mode("overwrite").parquet(f"{store}/unpacked")
    records = spark.read.parquet(f"{store}/unpacked")
    (records.where(F.col("problem").isNotNull()).select(*MEMBER_KEYS, "problem")
     .write.mode("overwrite").parquet(f"{store}/unreadable"))
    return records


def archive_load_run(files: DataFrame, store: str) -> DataFrame:
    """Load stored archives from their bytes and say what became of every member.

    ``outcome`` is ``known`` for members that the manifest already had, ``loaded``
    for new ones and ``failed`` for those that can't be read, which the next run
    tries again.
    """
    records = unpack_archives(files, store)
    lines = records.where(F.col("problem").isNull()).select(*archives.LINE_COLUMNS)
    loaded = trip_archive_ingest(lines, store).select(*MEMBER_KEYS, "row_count", F.lit(True).alias("new"))
    recorded = read_manifest(files.sparkSession, store).select(*MEMBER_KEYS).distinct().withColumn("known", F.lit(True))
    members = harmonize.with_routing(records.select(*MEMBER_KEYS).distinct())
    outcome = F.when(F.col("new"), "loaded").when(F.col("known"), "known").otherwise("failed")
    return (members.join(loaded, list(MEMBER_KEYS), "left").join(recorded, list(MEMBER_KEYS), "left")
            .select(*MEMBER_KEYS, "table_name", outcome.alias("outcome"), "row_count").orderBy(*MEMBER_KEYS))


def stored_trips(spark: SparkSession, store: str) -> DataFrame:
    """Trip rows stored by incremental loads."""
    return spark.read.parquet(f"{store}/trips")


def trip_ingest_restart(trip_lines: DataFrame, manifest: DataFrame, store: str,
                        batch_members: int = 25) -> DataFrame:
    """Load new members through an interrupted run and its restarts.

    The first run stops after one batch, between storing the batch's rows and
    writing its manifest rows; later runs continue until a run loads nothing.
    The result counts members and data rows per monthly table over the
    members that were not in the starting manifest, read back from storage.
    """
    spark = trip_lines.sparkSession
    seed_manifest(spark, store, manifest)
    trip_archive_ingest(trip_lines, store, batch_members, stop_after_batches=1, stop_before_manifest=True)
    trip_archive_ingest(trip_lines, store, batch_members, stop_after_batches=2)
    while not trip_archive_ingest(trip_lines, store, batch_members).isEmpty():
        pass
    data = stored_trips(spark, store)
    starting = manifest.select(*MEMBER_KEYS).distinct()
    new_rows = data.join(starting, list(MEMBER_KEYS), "left_anti")
    per_member = (new_rows.groupBy(*MEMBER_KEYS, F.concat("system", F.lit("_"), "yyyymm").alias("table_name"))
                  .agg(F.count(F.lit(1)).alias("n")))
    recorded = (read_manifest(spark, store).join(starting, list(MEMBER_KEYS), "left_anti")
                .select(*MEMBER_KEYS, "table_name"))
    members = recorded.join(per_member.drop("table_name"), list(MEMBER_KEYS), "left")
    return (members.groupBy("table_name")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("data_rows"))
            .orderBy("table_name"))


# ---------------------------------------------------------------- collisions

def raw_collision_table(crash_lines: DataFrame) -> DataFrame:
    """Every collision data row with each CSV column kept as text, named by the header."""
    # One header per export file; only the distinct header texts come back.
    headers = [r["header_fields"] for r in csv_lines.member_headers(crash_lines, harmonize.CRASH_KEYS)
               .select("header_fields").distinct().orderBy("header_fields").collect()]
    names = list(dict.fromkeys(name for fields in headers for name in fields))
    # A column's place is looked up once in each header, not in every line.
    places = {str(i): (name,) for i, name in enumerate(names)}
    data = csv_lines.parse_members(crash_lines, harmonize.CRASH_KEYS, places).where(F.col("kind") == csv_lines.DATA)
    return data.select("source_file", "line_no", *[csv_lines.field_value(F.col("fields"), F.col(f"pos_{i}")).alias(name)
                                                   for i, name in enumerate(names)])


def collision_ingest(crash_lines: DataFrame, store: str) -> tuple[DataFrame, int]:
    """Store raw and cleaned collision tables and quarantine malformed lines.

    Returns the stored cleaned table and the number of rows dropped for
    missing coordinates, which is also logged and stored as ``collision_load``.
    """
    spark = crash_lines.sparkSession
    raw = raw_collision_table(crash_lines)
    raw.write.mode("overwrite").parquet(f"{store}/collisions_raw")
    classified = harmonize.classified_crash_lines(crash_lines)
    (classified.where(F.col("kind").isNotNull() & (F.col("kind") != csv_lines.DATA))
     .select("source_file", "line_no", "line", F.col("kind").alias("reason"))
     .write.mode("overwrite").parquet(f"{store}/collision_rejects"))
    records = harmonize.collision_records(crash_lines)
    records.write.mode("overwrite").parquet(f"{store}/collision_records")
    stored_records = spark.read.parquet(f"{store}/collision_records")
    cleaned = stored_records.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cleaned.write.mode("overwrite").parquet(f"{store}/collisions")
    stored = spark.read.parquet(f"{store}/collisions")
    loaded = stored.count()
    dropped = stored_records.count() - loaded
    LOG.info("collisions: %d rows loaded, %d dropped without coordinates", loaded, dropped)
    (spark.createDataFrame([(loaded, dropped)], "loaded bigint, dropped bigint").coalesce(1)
     .write.mode("overwrite").parquet(f"{store}/collision_load"))
    return stored.select(*harmonize.COLLISION_COLUMNS), dropped


def collision_load_report(crash_lines: DataFrame) -> DataFrame:
    """What became of every line of each export file.

    A file without a header has only malformed lines; repeats count each time.
    """
    classified = harmonize.classified_crash_lines(crash_lines)
    data = F.col("kind") == csv_lines.DATA
    placed = harmonize.has_coordinates()
    return classified.groupBy("source_file").agg(
        F.count_if(F.col("kind").isNotNull()).cast("bigint").alias("total_lines"),
        F.count_if(F.col("kind").isNotNull() & ~data).cast("bigint").alias("malformed"),
        F.count_if(data & ~placed).cast("bigint").alias("no_coordinates"),
        F.count_if(data & placed).cast("bigint").alias("loaded")).orderBy("source_file")


def collision_current(collisions: DataFrame) -> DataFrame:
    """The last report of every collision, and how many reports it had.

    The last is the one with the highest file name, then line.  Rows without a
    collision id can't be matched and all stay.
    """
    order = ["source_file", "line_no", *[c for c in harmonize.COLLISION_COLUMNS if c not in ("source_file", "line_no")]]
    known = (collisions.where(F.col("collision_id").isNotNull()).groupBy(F.col("collision_id").alias("id"))
             .agg(F.max(F.struct(*order)).alias("last"), F.count(F.lit(1)).cast("bigint").alias("reports")))
    unknown = collisions.where(F.col("collision_id").isNull()).withColumn("reports", F.lit(1).cast("bigint"))
    columns = [*harmonize.COLLISION_COLUMNS, "reports"]
    return known.select("last.*", "reports").select(*columns).unionByName(unknown.select(*columns))


def manifest_audit(manifest: DataFrame, trip_lines: DataFrame) -> DataFrame:
    """Compare the manifest's latest row of each member with what is in storage."""
    recorded = manifest.groupBy(*MEMBER_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("loads"),
        F.max(F.struct("ingested_at", "row_count"))["row_count"].cast("bigint").alias("recorded_rows"))
    stored = archive_member_index(trip_lines).select(*MEMBER_KEYS, F.col("data_rows").alias("stored_rows"))
    loads = F.coalesce("loads", F.lit(0).cast("bigint"))
    status = (F.when(F.col("stored_rows").isNull(), "missing").when(loads == 0, "new")
              .when(~F.col("recorded_rows").eqNullSafe(F.col("stored_rows")), "differs").otherwise("ok"))
    return (recorded.join(stored, list(MEMBER_KEYS), "full")
            .select(*MEMBER_KEYS, loads.alias("loads"), "recorded_rows", "stored_rows", status.alias("status"))
            .orderBy(*MEMBER_KEYS))


# ---------------------------------------------------------------- whole ingest

def ingest_run(listing: DataFrame, trip_lines: DataFrame, manifest: DataFrame, crash_lines: DataFrame,
               store: str) -> DataFrame:
    """Catalogue sources, load new trip members, rebuild the master, load collisions.

    Returns rows stored per partition: trips per (system, month) and one
    collisions row.  Running it again on the same store loads nothing new
    and returns the same rows.
    """
    spark = trip_lines.sparkSession
    catalog = source_catalog(listing)
    if not path_exists(spark, f"{store}/manifest"):
        seed_manifest(spark, store, manifest)
    listed = catalog.select(F.col("path").alias("source_file")).distinct()
    trip_archive_ingest(trip_lines.join(F.broadcast(listed), "source_file", "left_semi")
                        if catalog.count() <= 1_000_000 else
                        trip_lines.join(listed, "source_file", "left_semi"), store)
    master = trip_master_rebuild(trip_lines, f"{store}/trip_master")
    collisions, _ = collision_ingest(crash_lines, store)
    trips_rows = (master.groupBy("system", "yyyymm").agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit("trips").alias("dataset"), "system", "yyyymm", "rows"))
    crash_rows = collisions.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("collisions").alias("dataset"), F.lit(None).cast("string").alias("system"),
        F.lit(None).cast("string").alias("yyyymm"), "rows")
    return trips_rows.unionByName(crash_rows).orderBy("dataset", "system", "yyyymm")


# ---------------------------------------------------------------- jobs

def run_source_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_catalog(tables.object_listing(spark, data_dir)).orderBy("path")


def run_archive_member_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_member_index(tables.trip_lines(spark, data_dir))


def run_trip_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_rejected_lines(tables.trip_lines(spark, data_dir))


def run_trip_master_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the trip master in a fresh store folder."""
    store = job_dir(spark, "trip_master_rebuild")
    return trip_master_rebuild(tables.trip_lines(spark, data_dir), f"{store}/trip_master")


def run_trip_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every trip once."""
    return trip_current(tables.trip_lines(spark, data_dir), job_dir(spark, "trip_current") + "/trips")


def run_trip_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new members into the job's store; a new store starts with the given manifest."""
    store = job_dir(spark, "trip_archive_ingest")
    if not path_exists(spark, f"{store}/manifest"):
        seed_manifest(spark, store, tables.ingest_manifest(spark, data_dir))
    return trip_archive_ingest(tables.trip_lines(spark, data_dir), store)


def run_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line table of all stored archives; what gave no lines is stored as ``unreadable``."""
    records = unpack_archives(tables.archive_objects(spark, data_dir), job_dir(spark, "archive_lines"))
    return records.where(F.col("problem").isNull()).select(*archives.LINE_COLUMNS)


def run_archive_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored archives into the job's store; a new store starts with the given manifest."""
    store = job_dir(spark, "archive_load_run")
    if not path_exists(spark, f"{store}/manifest"):
        seed_manifest(spark, store, tables.ingest_manifest(spark, data_dir))
    return archive_load_run(tables.archive_objects(spark, data_dir), store)


def run_trip_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    store = new_run_dir(spark, "trip_ingest_restart")
    return trip_ingest_restart(tables.trip_lines(spark, data_dir), tables.ingest_manifest(spark, data_dir), store)


def run_collision_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "collision_ingest")
    stored, _dropped = collision_ingest(tables.crash_lines(spark, data_dir), store)
    return stored


def run_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    store = job_dir(spark, "ingest_run")
    return ingest_run(tables.object_listing(spark, data_dir), tables.trip_lines(spark, data_dir),
                      tables.ingest_manifest(spark, data_dir), tables.crash_lines(spark, data_dir), store)


def run_collision_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_load_report(tables.crash_lines(spark, data_dir))


def run_collision_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current record of every collision, replacing the previous table."""
    store = job_dir(spark, "collision_current")
    collisions, _ = collision_ingest(tables.crash_lines(spark, data_dir), store)
    collision_current(collisions).write.mode("overwrite").parquet(f"{store}/collisions_current")
    return spark.read.parquet(f"{store}/collisions_current")


def run_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_audit(tables.ingest_manifest(spark, data_dir), tables.trip_lines(spark, data_dir))
