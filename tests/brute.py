"""Plain-Python versions of the parsing and analyses, written row by row for
tests to compare against.  Slow and simple on purpose."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict
from datetime import datetime

import pandas as pd

JUNK = ("__MACOSX", "/._", ".DS_Store")
ALIASES = {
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


def parse_record(line: str):
    """Fields of one strict CSV record, or None when it is not one."""
    if line == "":
        return None
    try:
        rows = list(csv.reader([line], strict=True))
    except csv.Error:
        return None
    if len(rows) != 1:
        return None
    return rows[0]


def eligible(path: str) -> bool:
    return path.lower().endswith(".csv") and not any(j in path for j in JUNK)


def routing(source_file: str, csv_path: str):
    system = "JC" if source_file.startswith("JC") else "NYC"
    m = re.search(r"(20\d{2})(\d{2})", csv_path)
    month = m.group(0) if m else "unknown"
    return system, month


def classify(lines: pd.DataFrame, keys):
    """Yield (key, line_no, line, header_fields, fields, kind) for every line."""
    headers = {}
    for row in lines[lines.line_no == 1].itertuples(index=False):
        headers[tuple(getattr(row, k) for k in keys)] = row.line
    for row in lines.itertuples(index=False):
        key = tuple(getattr(row, k) for k in keys)
        if key not in headers:
            continue
        header = headers[key]
        hfields = parse_record(header) or []
        if row.line_no == 1:
            yield key, row.line_no, row.line, hfields, None, None
            continue
        if row.line == header:
            kind, fields = "header", None
        elif row.line == "":
            kind, fields = "empty", None
        else:
            fields = parse_record(row.line)
            kind = "data" if fields is not None and len(fields) == len(hfields) else "fields"
        yield key, row.line_no, row.line, hfields, fields, kind


def parse_ts(text):
    if text is None:
        return None
    if re.fullmatch(r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}(\.\d{1,6})?", text):
        fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    elif re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}", text):
        fmt = "%m/%d/%Y %H:%M:%S"
    elif re.fullmatch(r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}", text):
        fmt = "%m/%d/%Y %H:%M"
    else:
        return None
    try:
        return datetime.strptime(text, fmt)
    except ValueError:
        return None


def to_float(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def trip_master(lines: pd.DataFrame, include_unknown: bool = False) -> list[dict]:
    lines = lines[lines.csv_path.map(eligible)]
    out = []
    for key, line_no, line, hfields, fields, kind in classify(lines, ("source_file", "csv_path")):
        if kind != "data":
            continue
        system, month = routing(*key)
        if month == "unknown" and not include_unknown:
            continue

        def pick(col):
            for alias in ALIASES[col]:
                if alias in hfields:
                    value = fields[hfields.index(alias)]
                    return value if value != "" else None
            return None

        started, ended = parse_ts(pick("started_at")), parse_ts(pick("ended_at"))
        sid, eid = pick("start_station_id"), pick("end_station_id")
        out.append(dict(
            source_file=key[0], csv_path=key[1], line_no=line_no, system=system, yyyymm=month,
            started_at=started, ended_at=ended,
            start_station_name=pick("start_station_name"),
            start_station_id=re.sub(r"\.0$", "", sid) if sid is not None else None,
            end_station_name=pick("end_station_name"),
            end_station_id=re.sub(r"\.0$", "", eid) if eid is not None else None,
            start_lat=to_float(pick("start_lat")), start_lng=to_float(pick("start_lng")),
            end_lat=to_float(pick("end_lat")), end_lng=to_float(pick("end_lng")),
            member_casual=pick("member_casual"),
            duration_s=(ended - started).total_seconds() if started and ended else None))
    return out


def parse_date(text):
    if text is None:
        return None
    for pattern, fmt in ((r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"), (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d")):
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                return None
    return None


def to_int(text):
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text):
        return None
    return int(text)


def collision_records(lines: pd.DataFrame) -> list[dict]:
    names = {"crash_date": "CRASH DATE", "crash_time": "CRASH TIME", "borough": "BOROUGH",
             "zip_code": "ZIP CODE", "latitude": "LATITUDE", "longitude": "LONGITUDE",
             "on_street": "ON STREET NAME", "cyclist_injured": "NUMBER OF CYCLIST INJURED",
             "cyclist_killed": "NUMBER OF CYCLIST KILLED", "factor_1": "CONTRIBUTING FACTOR VEHICLE 1",
             "collision_id": "COLLISION_ID", "vehicle_1": "VEHICLE TYPE CODE 1"}
    out = []
    for key, line_no, line, hfields, fields, kind in classify(lines, ("source_file",)):
        if kind != "data":
            continue

        def pick(col):
            name = names[col]
            if name not in hfields:
                return None
            value = fields[hfields.index(name)]
            return value if value != "" else None

        d = parse_date(pick("crash_date"))
        t = pick("crash_time")
        ts = None
        if d is not None and t is not None and re.fullmatch(r"\d{1,2}:\d{1,2}", t):
            try:
                ts = datetime.strptime(f"{d.isoformat()} {t}", "%Y-%m-%d %H:%M")
            except ValueError:
                ts = None
        out.append(dict(source_file=key[0], line_no=line_no, crash_date=d, crash_ts=ts,
                        borough=pick("borough"), zip_code=pick("zip_code"),
                        latitude=to_float(pick("latitude")), longitude=to_float(pick("longitude")),
                        on_street=pick("on_street"), cyclist_injured=to_int(pick("cyclist_injured")),
                        cyclist_killed=to_int(pick("cyclist_killed")), factor_1=pick("factor_1"),
                        vehicle_1=pick("vehicle_1"), collision_id=to_int(pick("collision_id"))))
    return out


def station_index(trips: list[dict], collisions: list[dict], radius: float = 0.0015) -> dict:
    """Station safety index by nested loops over stations and collisions."""
    groups = defaultdict(list)
    for t in trips:
        if t["system"] == "NYC" and t["start_station_name"] is not None:
            groups[t["start_station_name"]].append(t)
    out = {}
    for name, rows in groups.items():
        lats = [r["start_lat"] for r in rows if r["start_lat"] is not None]
        lngs = [r["start_lng"] for r in rows if r["start_lng"] is not None]
        lat = math.fsum(lats) / len(lats) if lats else None
        lng = math.fsum(lngs) / len(lngs) if lngs else None
        pairs = []
        if lat is not None and lng is not None:
            pairs = [c for c in collisions
                     if lat - radius <= c["latitude"] <= lat + radius
                     and lng - radius <= c["longitude"] <= lng + radius]
        injuries = sum(c["cyclist_injured"] for c in pairs if c["cyclist_injured"] is not None)
        deaths = sum(c["cyclist_killed"] for c in pairs if c["cyclist_killed"] is not None)

        def first(col):
            cands = [(c["collision_id"] is None, c["collision_id"] or 0, c[col]) for c in pairs
                     if c[col] is not None]
            return min(cands)[2] if cands else None

        out[name] = dict(name=name, lat=lat, lng=lng, trip_count=len(rows),
                         crash_count=sum(1 for c in pairs if c["collision_id"] is not None),
                         injuries=injuries, deaths=deaths, borough=first("borough"),
                         zip_code=first("zip_code"),
                         risk_index=(3 * injuries + 10 * deaths) * 10000 / len(rows))
    return out

