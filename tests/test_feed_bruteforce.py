"""Feed parsing over the sample feed equals a line-by-line Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest
from conftest import data_dir

from ridelens.plans import reports
from ridelens.operators import feed as feed_ops
from ridelens.sources import tables

TEXT = ["user_id", "subscriber_type", "start_station_id", "zip_code", "end_station_id"]
TS = re.compile(r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?$")
NUM = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _object(line):
    try:
        value = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _text(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, str):
        return v
    return str(v)


def _duration(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM.match(v):
        return float(v)
    return None


def _time(v):
    if not isinstance(v, str):
        return None
    m = TS.match(v)
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typed_rows_and_quarantine_match_python(spark, scale):
    d = data_dir(scale)
    rows = duckdb.connect().execute(f"SELECT file_name, line_no, start_date, line FROM '{d}/trip_feed.parquet'").fetchall()
    want_typed, want_bad = [], []
    for f, n, day, line in rows:
        obj = _object(line) if line is not None else None
        if obj is None:
            reason = "empty" if line is None or line.strip() == "" else "malformed"
            want_bad.append((f, n, day, line, reason))
            continue
        want_typed.append((f, n, day, *[_text(obj.get(k)) for k in TEXT[:2]], _duration(obj.get("duration_sec")),
                           _text(obj.get("start_station_id")), _text(obj.get("zip_code")),
                           _text(obj.get("end_station_id")), _time(obj.get("start_timestamp"))))
    lines = tables.trip_feed(spark, d)
    got_typed = [tuple(r) for r in feed_ops.typed_trips(lines).collect()]
    got_bad = [tuple(r) for r in feed_ops.quarantine(lines).collect()]
    assert sorted(got_bad, key=repr) == sorted(want_bad, key=repr)
    assert sorted(got_typed, key=repr) == sorted(want_typed, key=repr)


def test_profile_matches_python(spark):
    d = data_dir("sf0.01")
    rows = duckdb.connect().execute(f"SELECT file_name, line FROM '{d}/trip_feed.parquet'").fetchall()
    want = {}
    for f, line in rows:
        p = want.setdefault(f, [0] * 8)
        p[0] += 1
        obj = _object(line) if line is not None else None
        if obj is None:
            p[1] += 1
            continue
        uid = obj.get("user_id")
        dur = obj.get("duration_sec")
        p[2] += uid is None
        p[3] += isinstance(uid, (int, float)) and not isinstance(uid, bool)
        p[4] += _duration(dur) is None
        p[5] += isinstance(dur, str) and bool(NUM.match(dur))
        p[6] += "zip_code" not in obj
        p[7] += _time(obj.get("start_timestamp")) is None
    got = {r.file_name: list(r)[1:] for r in reports.feed_profile(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bike_service_matches_python(spark, scale):
    d = data_dir(scale)
    rows = duckdb.connect().execute(f"SELECT DISTINCT start_date, line FROM '{d}/trip_feed.parquet'").fetchall()
    want = {}
    for _, line in rows:
        obj = _object(line) if line is not None else None
        bike = _text(obj.get("bike_id")) if obj else None
        if bike is None:
            continue
        p = want.setdefault(bike, [0, 0.0, 0, None, None])
        duration, start, place = _duration(obj.get("duration_sec")), _time(obj.get("start_timestamp")), _text(obj.get("end_station_id"))
        p[0] += 1
        p[1] += duration / 3600 if duration is not None and 0 < duration <= 86400 else 0
        p[2] += bool((_text(obj.get("note")) or "").strip(" "))
        if start and place is not None and (p[3] is None or start > p[3] or (start == p[3] and place < p[4])):
            p[3:] = start, place
    got = {r.bike_id: list(r)[1:] for r in reports.bike_service(spark, d).collect()}
    assert want and got == {k: [v[0], pytest.approx(v[1]), *v[2:]] for k, v in want.items()}
