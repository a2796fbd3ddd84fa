"""Harmonise raw trip and collision CSV lines into typed tables.

Trip members come in three header layouts (legacy lower case, legacy title
case, modern).  Every output column takes the first of its aliases present in
the member's header; positions are resolved once per member, so per line the
work is one regex check, one split and array lookups - all JVM built-ins.

The collision export has one fixed header; its columns are looked up by name
the same way, so a reordered export still reads correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riderisk.functions.timeparse import (crash_timestamp, parse_crash_date,
                                          parse_trip_timestamp, seconds_between)
from riderisk.sources import csv_lines
from riderisk.sources.archives import JUNK_PATH_PARTS

MEMBER_KEYS = ("source_file", "csv_path")
CRASH_KEYS = ("source_file",)

# Output column -> header aliases, in priority order: legacy lower case,
# legacy title case, modern layout.
TRIP_ALIASES: dict[str, tuple[str, ...]] = {
    "started_at": ("starttime", "Start Time", "started_at"),
    "ended_at": ("stoptime", "Stop Time", "ended_at"),
    "start_station_name": ("start station name", "Start Station Name", "start_station_name"),
    "start_station_id": ("start station id", "Start Station ID", "start_station_id"),
    "end_station_name": ("end station name", "End Station Name", "end_station_name"),
    "end_station_id": ("end station id", "End Station ID", "end_station_id"),
    "start_lat": ("start station latitude", "Start Station Latitude", "start_lat"),
    "start_lng": ("start station longitude", "Start Station Longitude", "start_lng"),
    "end_lat": ("end station latitude", "End Station Latitude", "end_lat"),
    "end_lng": ("end station longitude", "End Station Longitude", "end_lng"),
    "member_casual": ("usertype", "User Type", "member_casual"),
}

# Header field that identifies each trip layout, checked in this order.
LAYOUT_MARKERS = (("legacy_lower", "starttime"), ("legacy_title", "Start Time"), ("modern", "started_at"))

# Collision output column -> CSV header name.
CRASH_COLUMNS: dict[str, str] = {
    "crash_date": "CRASH DATE",
    "crash_time": "CRASH TIME",
    "borough": "BOROUGH",
    "zip_code": "ZIP CODE",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "on_street": "ON STREET NAME",
    "cyclist_injured": "NUMBER OF CYCLIST INJURED",
    "cyclist_killed": "NUMBER OF CYCLIST KILLED",
    "factor_1": "CONTRIBUTING FACTOR VEHICLE 1",
    "collision_id": "COLLISION_ID",
    "vehicle_1": "VEHICLE TYPE CODE 1",
}

MONTH_PATTERN = r"(20\d{2})(\d{2})"
UNKNOWN_MONTH = "unknown"

TRIP_MASTER_COLUMNS = (
    "source_file", "csv_path", "line_no", "system", "yyyymm", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual", "duration_s", "ride_id")

COLLISION_COLUMNS = (
    "source_file", "line_no", "crash_date", "crash_ts", "borough", "zip_code", "latitude",
    "longitude", "on_street", "cyclist_injured", "cyclist_killed", "factor_1", "vehicle_1",
    "collision_id")


# ---------------------------------------------------------------- members

def is_eligible_member(csv_path: Column) -> Column:
    """A member is loaded when its path is a ``.csv`` (any case) and not junk."""
    ok = F.lower(csv_path).endswith(".csv")
    for part in JUNK_PATH_PARTS:
        ok = ok & ~csv_path.contains(part)
    return ok


def member_system(source_file: Column) -> Column:
    """``JC`` for archives whose name starts with ``JC``, else ``NYC``."""
    return F.when(source_file.startswith("JC"), F.lit("JC")).otherwise(F.lit("NYC"))


def member_month(csv_path: Column) -> Column:
    """First ``20yymm`` run in the member path, or ``unknown``; not validated."""
    found = F.regexp_extract(csv_path, MONTH_PATTERN, 0)
    return F.when(found == "", F.lit(UNKNOWN_MONTH)).otherwise(found)


def with_routing(df: DataFrame) -> DataFrame:
    """Add ``system``, ``yyyymm`` and ``table_name`` from the member keys."""
    system = member_system(F.col("source_file"))
    month = member_month(F.col("csv_path"))
    return df.select("*", system.alias("system"), month.alias("yyyymm"),
                     F.concat(system, F.lit("_"), month).alias("table_name"))


def eligible_lines(trip_lines: DataFrame) -> DataFrame:
    """Lines of loadable members only."""
    return trip_lines.where(is_eligible_member(F.col("csv_path")))


def layout_of(header_fields: Column) -> Column:
    """Header layout name from the marker field it contains."""
    expr = None
    for name, marker in LAYOUT_MARKERS:
        cond = F.array_contains(header_fields, F.lit(marker))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def classified_trip_lines(trip_lines: DataFrame, broadcast_limit: int = csv_lines.DEFAULT_HEADER_BROADCAST_LIMIT) -> DataFrame:
    """Every line of every eligible member, routed and classified.

    Columns: member keys, ``line_no``, ``line``, routing, header columns,
    ``pos_*`` alias positions, ``fields`` and ``kind`` (see ``csv_lines``).
    """
    parsed = csv_lines.parse_members(eligible_lines(trip_lines), MEMBER_KEYS, TRIP_ALIASES, broadcast_limit)
    return with_routing(parsed)


# ---------------------------------------------------------------- trips

def _text(name: str) -> Column:
    return csv_lines.field_value(F.col("fields"), F.col(f"pos_{name}"))


def _number(name: str) -> Column:
    """A field as a finite number; texts such as ``NaN`` are none."""
    value = _text(name).try_cast("double")
    return F.when(F.abs(value) < float("inf"), value)


def _station_id(name: str) -> Column:
    return F.regexp_replace(_text(name), r"\.0$", "")


def ride_id() -> Column:
    """Stable surrogate key of a trip row: a digest of its file position."""
    return F.sha2(F.concat_ws("\u001f", "source_file", "csv_path", F.col("line_no").cast("string")), 256)


def harmonize_trips(classified: DataFrame, *keep: str) -> DataFrame:
    """Typed trip rows (all months, ``unknown`` included) from classified lines, whose columns ``keep`` stay."""
    started = parse_trip_timestamp(_text("started_at"))
    ended = parse_trip_timestamp(_text("ended_at"))
    rows = classified.where(F.col("kind") == csv_lines.DATA).select(
        *keep, "source_file", "csv_path", "line_no", "system", "yyyymm",
        started.alias("started_at"), ended.alias("ended_at"),
        _text("start_station_name").alias("start_station_name"),
        _station_id("start_station_id").alias("start_station_id"),
        _text("end_station_name").alias("end_station_name"),
        _station_id("end_station_id").alias("end_station_id"),
        _number("start_lat").alias("start_lat"), _number("start_lng").alias("start_lng"),
        _number("end_lat").alias("end_lat"), _number("end_lng").alias("end_lng"),
        _text("member_casual").alias("member_casual"))
    return rows.select("*", seconds_between(F.col("started_at"), F.col("ended_at")).alias("duration_s"),
                       ride_id().alias("ride_id"))


def trip_master(trip_lines: DataFrame, broadcast_limit: int = csv_lines.DEFAULT_HEADER_BROADCAST_LIMIT) -> DataFrame:
    """The harmonised trip table: every data row of every dated member.

    Members without a month in their path are left out; repeated lines stay
    separate rows.
    """
    trips = harmonize_trips(classified_trip_lines(trip_lines, broadcast_limit))
    return trips.where(F.col("yyyymm") != UNKNOWN_MONTH).select(*TRIP_MASTER_COLUMNS)


def system_trips(trips: DataFrame, system: str = "NYC") -> DataFrame:
    """Trips of one bike-share system."""
    return trips.where(F.col("system") == system)


# ---------------------------------------------------------------- collisions

def classified_crash_lines(crash_lines: DataFrame) -> DataFrame:
    """Every collision export line classified against its file's header."""
    positions = {name: (header,) for name, header in CRASH_COLUMNS.items()}
    return csv_lines.parse_members(crash_lines, CRASH_KEYS, positions)


def _integer(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), F.trim(text).try_cast(type_name))


def collision_records(crash_lines: DataFrame) -> DataFrame:
    """Typed collision rows for every data row, coordinates missing or not."""
    data = classified_crash_lines(crash_lines).where(F.col("kind") == csv_lines.DATA)
    crash_date = parse_crash_date(_text("crash_date"))
    typed = data.select(
        "source_file", "line_no", crash_date.alias("crash_date"),
        crash_timestamp(crash_date, _text("crash_time")).alias("crash_ts"),
        _text("borough").alias("borough"), _text("zip_code").alias("zip_code"),
        _number("latitude").alias("latitude"), _number("longitude").alias("longitude"),
        _text("on_street").alias("on_street"),
        _integer(_text("cyclist_injured"), "int").alias("cyclist_injured"),
        _integer(_text("cyclist_killed"), "int").alias("cyclist_killed"),
        _text("factor_1").alias("factor_1"), _text("vehicle_1").alias("vehicle_1"),
        _integer(_text("collision_id"), "bigint").alias("collision_id"))
    return typed


def collisions(crash_lines: DataFrame) -> DataFrame:
    """The cleaned collision table: records whose coordinates both read as numbers."""
    return (collision_records(crash_lines)
            .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))


def has_coordinates() -> Column:
    """True for classified collision lines with a readable latitude and longitude."""
    return _number("latitude").isNotNull() & _number("longitude").isNotNull()
