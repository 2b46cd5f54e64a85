"""Reading and writing date partitions: absent, empty, malformed and odd JSON values."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from ridelens.plans import jobs
from ridelens.schemas import SUMMARY, TRIPS, USERS
from ridelens.sources import partitions


def _write_lines(root, day, lines):
    folder = os.path.join(root, f"start_date={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")


def test_absent_day_is_empty_but_keeps_columns(spark, scratch):
    df = partitions.read_days(spark, f"{scratch}/nothing", ["2025-01-01"], SUMMARY)
    assert df.count() == 0
    assert df.columns == SUMMARY.fieldNames() + ["start_date"]


def test_several_days_with_one_absent(spark, scratch):
    root = f"{scratch}/summary"
    rows = spark.createDataFrame([("u", "Customer", "1", "2", None, 5.0)], SUMMARY)
    partitions.write_day(rows, root, "2025-04-10")
    got = partitions.read_days(spark, root, ["2025-04-10", "2025-06-30"], SUMMARY)
    assert [r.start_date for r in got.collect()] == [dt.date(2025, 4, 10)]


def test_unreadable_partition_is_an_error(spark, scratch):
    root = f"{scratch}/broken"
    folder = os.path.join(root, "start_date=2025-04-10")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")  # deliberately corrupt, made up for the test
    with pytest.raises(Exception):
        partitions.read_days(spark, root, ["2025-04-10"], SUMMARY).collect()


def test_odd_json_trip_values(spark, scratch):
    # made-up raw lines: numeric id, quoted duration, no zip field, offset and junk times, a broken line
    lines = [
        json.dumps({"user_id": 123, "subscriber_type": "Customer", "duration_sec": "30",
                    "start_station_id": "1", "end_station_id": "2",
                    "start_timestamp": "2024-01-01T23:30:00-08:00"}),
        json.dumps({"user_id": "x", "duration_sec": 12.5, "zip_code": "02139",
                    "start_timestamp": "not a time"}),
        '{"user_id": "y", "duration',
    ]
    trips_root = f"{scratch}/trips"
    _write_lines(trips_root, "2024-01-01", lines)
    wh = jobs.Warehouse.under(f"{scratch}/out", trips_root, trips_format="json")
    rows = {r.user_id: r for r in jobs.read_trips_day(spark, wh, "2024-01-01").collect()}
    assert rows["123"].duration_sec == 30.0
    assert rows["123"].zip_code is None
    assert rows["123"].start_timestamp.date() == dt.date(2024, 1, 1)
    assert rows["x"].duration_sec == 12.5 and rows["x"].zip_code == "02139"
    assert rows["x"].start_timestamp is None
    assert None in rows  # the malformed line reads as an all-null row and is kept
    assert set(jobs.read_trips_day(spark, wh, "2024-01-01").columns) == set(TRIPS.fieldNames())


def test_missing_previous_snapshot_is_an_error_when_older_exist(spark, scratch):
    wh = jobs.Warehouse.under(f"{scratch}/out", f"{scratch}/trips")
    seed = spark.createDataFrame([("a", dt.datetime(2025, 1, 1, 8))], USERS)
    jobs.seed_registry(spark, wh, seed, "2025-03-30")
    with pytest.raises(jobs.MissingSnapshotError):
        jobs.run_registry(spark, wh, "2025-04-01")


def test_bootstrap_without_registry_location(spark, scratch):
    trips_root = f"{scratch}/trips"
    _write_lines(trips_root, "2025-04-01", [
        json.dumps({"user_id": "a", "start_timestamp": "2025-04-01 10:00:00"}),
        json.dumps({"user_id": "a", "start_timestamp": "2025-04-01 09:00:00"}),
        json.dumps({"user_id": "b"}),
    ])
    wh = jobs.Warehouse.under(f"{scratch}/out", trips_root, trips_format="json")
    jobs.run_registry(spark, wh, "2025-04-01")
    snap = dict(map(tuple, jobs.read_snapshot(spark, wh, "2025-04-01").collect()))
    assert snap == {"a": dt.datetime(2025, 4, 1, 9), "b": None}


def test_horizon_is_checked_before_any_read(spark, scratch):
    wh = jobs.Warehouse.under(f"{scratch}/never-created", f"{scratch}/never-created-trips")
    with pytest.raises(ValueError):
        jobs.run_retention(spark, wh, "2025-04-10", 2)
    assert not os.path.exists(f"{scratch}/never-created")


def test_write_partitioned_clears_days_that_became_empty(spark, scratch):
    root = f"{scratch}/backfill"
    rows = spark.createDataFrame(
        [("u", "C", "1", "2", None, 1.0, dt.date(2025, 4, 1)), ("v", "C", "1", "2", None, 2.0, dt.date(2025, 4, 2))],
        partitions.with_field(SUMMARY, "start_date", partitions.T.DateType()),
    )
    days = [dt.date(2025, 4, 1), dt.date(2025, 4, 2)]
    partitions.write_partitioned(rows, root, days, days)
    partitions.write_partitioned(rows.where("start_date = '2025-04-01'"), root, days, days[:1])
    got = partitions.read_range(spark, root, days[0], days[1], SUMMARY)
    assert [r.user_id for r in got.collect()] == ["u"]


def test_failfast_option_rejects_malformed_lines(spark, scratch):
    trips_root = f"{scratch}/trips"
    _write_lines(trips_root, "2024-01-01", ['{"user_id": "a"}', '{"user_id": "b", "dur'])  # made-up broken line
    wh = jobs.Warehouse.under(f"{scratch}/out", trips_root, trips_format="json", trips_options=(("mode", "FAILFAST"),))
    with pytest.raises(Exception):
        jobs.read_trips_day(spark, wh, "2024-01-01").collect()
