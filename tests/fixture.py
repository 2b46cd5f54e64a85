"""A small hand-checked set of trips (made up for the tests) and helpers to store it."""

from __future__ import annotations

import datetime as dt
import json
import os

# start_date, user_id, subscriber_type, duration_sec, start_station_id, zip_code, end_station_id, start_timestamp
GOLDEN = [
    ("2024-02-29", "old", "Subscriber", 100, "1", "94107", "2", "2024-02-29 08:00:00"),
    ("2024-03-01", "old", "Subscriber", 200, "1", "94107", "2", "2024-03-01 08:00:00"),
    ("2024-03-01", "a", "Subscriber", 300, "1", "02139", "2", "2024-03-01 09:00:00"),
    ("2024-03-01", "a", "Subscriber", 600, "1", "02139", "2", "2024-03-01 10:00:00"),
    ("2024-03-01", "a", "Subscriber", None, "1", "02139", "2", "2024-03-01 11:00:00"),
    ("2024-03-01", "a", "Subscriber", 120, "2", "02139", "1", "2024-03-01 18:00:00"),
    ("2024-03-01", "b", "Customer", 900, "2", None, "3", "2024-03-01 23:59:59"),
    ("2024-03-01", "c", "Customer", None, "3", "94110", "3", "2024-03-01 12:00:00"),
    ("2024-03-01", "d", "Customer", 50, "3", "94110", "1", "2024-03-01 13:00:00"),
    ("2024-03-01", None, "Customer", 60, "1", None, "1", "2024-03-01 14:00:00"),
    ("2024-03-02", "a", "Subscriber", 310, "1", "02139", "2", "2024-03-02 09:00:00"),
    ("2024-03-02", "a", "Subscriber", 130, "2", "02139", "1", "2024-03-02 18:00:00"),
    ("2024-03-02", "b", "Customer", 800, "3", None, "2", "2024-03-02 00:00:01"),
    ("2024-03-02", "old", "Subscriber", 210, "1", "94107", "2", "2024-03-02 08:00:00"),
    ("2024-03-02", None, "Customer", 70, "1", None, "1", "2024-03-02 14:00:00"),
    ("2024-03-03", "d", "Customer", 55, "3", "94110", "1", "2024-03-03 13:00:00"),
    ("2024-03-04", "a", "Subscriber", 320, "1", "02139", "2", "2024-03-04 09:00:00"),
    ("2024-03-04", "c", "Customer", 400, "3", "94110", "1", "2024-03-04 12:00:00"),
    ("2024-03-08", "b", "Customer", 700, "2", None, "3", "2024-03-08 07:00:00"),
]

# Expected retention rows of cohort day 2024-03-01 after the day-1, day-3 and day-7 runs.
GOLDEN_RETENTION = [
    ("a", "Subscriber", "1", "2", "02139", 450.0, None, 1, 1, 0),
    ("a", "Subscriber", "2", "1", "02139", 120.0, None, 1, 1, 0),
    ("b", "Customer", "2", "3", None, 900.0, 7, 1, 0, 1),
    ("c", "Customer", "3", "3", "94110", None, None, 0, 1, 0),
    ("d", "Customer", "3", "1", "94110", 50.0, None, 0, 0, 0),
    ("old", "Subscriber", "1", "2", "94107", 200.0, None, 0, 0, 0),
    (None, "Customer", "1", "1", None, 60.0, None, 0, 0, 0),
]

# Expected registry snapshot for 2024-03-01 and every later day.
GOLDEN_USERS = [
    ("a", "2024-03-01 09:00:00"),
    ("b", "2024-03-01 23:59:59"),
    ("c", "2024-03-01 12:00:00"),
    ("d", "2024-03-01 13:00:00"),
    ("old", "2024-02-29 08:00:00"),
    (None, "2024-03-01 14:00:00"),
]

FIELDS = ["user_id", "subscriber_type", "duration_sec", "start_station_id", "zip_code", "end_station_id", "start_timestamp"]


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def day(text):
    return dt.date.fromisoformat(text)


def trips_frame(spark, rows=GOLDEN):
    from ridelens.schemas import TRIPS

    data = [
        (day(r[0]), r[1], r[2], None if r[3] is None else float(r[3]), r[4], r[5], r[6], ts(r[7]))
        for r in rows
    ]
    return spark.createDataFrame(data, TRIPS)


def write_json_partitions(root: str, rows=GOLDEN) -> None:
    """Store rows as JSON Lines under ``root/start_date=D/``; null fields are left out."""
    by_day: dict[str, list] = {}
    for r in rows:
        rec = {k: v for k, v in zip(FIELDS, r[1:]) if v is not None}
        by_day.setdefault(r[0], []).append(json.dumps(rec))
    for d, lines in by_day.items():
        folder = os.path.join(root, f"start_date={d}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-0.json"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
