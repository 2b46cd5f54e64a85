"""Stored daily outputs: JSON Lines, the check of the registry, and the merged trip history."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import data_dir
from fixture import GOLDEN, trips_frame

from ridelens import schemas
from ridelens.operators import quality
from ridelens.plans import daily, job_runs, jobs
from ridelens.schemas import TRIPS, USERS
from ridelens.sources import tables


def test_json_lines_hold_exactly_the_rows(spark):
    tables_dir = data_dir("sf0.001")
    lines = job_runs.json_outputs(spark, tables_dir).collect()
    assert {r.output for r in lines} == {"summary", "registry", "retention_1", "retention_3", "retention_7"}
    got = [json.loads(r.line) for r in lines if r.output == "summary"]
    want = [{k: v for k, v in r.asDict().items() if v is not None} for r in daily.day_summary(spark, tables_dir, "2025-04-17").collect()]
    assert sorted(map(repr, (sorted(r.items()) for r in got))) == sorted(map(repr, (sorted(r.items()) for r in want)))
    times = [json.loads(r.line).get("first_timestamp") for r in lines if r.output == "registry"]
    assert all(dt.datetime.fromisoformat(t).tzinfo is None for t in times if t)


def test_a_bad_snapshot_is_reported(spark):
    trips, nobody = trips_frame(spark), spark.createDataFrame([], USERS)
    day = max(r[0] for r in GOLDEN)
    right = jobs.registry.update_registry(nobody, trips)
    assert job_runs.snapshot_violations(right, nobody, trips, day).count() == 0
    late = spark.createDataFrame([("a", dt.datetime(2030, 1, 1))], USERS)
    found = dict(map(tuple, job_runs.snapshot_violations(right.where("user_id not in ('a', 'b')").union(late), nobody, trips, day).collect()))
    assert found == {"a": "too_late", "b": "missing"}


def test_the_daily_run_stops_at_a_bad_snapshot(spark, scratch, monkeypatch):
    trips_frame(spark).write.partitionBy("start_date").parquet(f"{scratch}/trips")
    wh = jobs.Warehouse.under(f"{scratch}/out", f"{scratch}/trips")
    fold = jobs.registry.update_registry
    monkeypatch.setattr(jobs.registry, "update_registry", lambda *given: fold(*given).where("user_id != 'a'"))
    with pytest.raises(jobs.RegistryViolation):
        jobs.run_day(spark, wh, "2024-03-01")


def test_history_holds_each_trip_once(spark):
    start = dt.datetime(2025, 4, 3, 8)
    # made-up copies that differ in blanks and spelling only, and rows that stay apart
    rows = [
        (dt.date(2025, 4, 3), " a ", "CUSTOMER", 5.0, "1", "", "2", start),
        (dt.date(2025, 4, 3), "a", "Customer ", 5.0, "1", None, "2", start),
        (dt.date(2025, 4, 4), "a", "Customer", 5.0, "1", None, "2", start),
        (dt.date(2025, 4, 3), "A", "day pass", None, "1", "\t", "2", None),
    ]
    order = ["start_date", "user_id", "subscriber_type", "duration_sec", "start_station_id", "zip_code", "end_station_id", "start_timestamp"]
    given = spark.createDataFrame(rows, schemas.T.StructType([TRIPS[c] for c in order]))
    got = {tuple(r) for r in quality.clean_history(given).select(*order, "copies").collect()}
    assert got == {
        (rows[0][0], "a", "Customer", 5.0, "1", None, "2", start, 2),
        (rows[2][0], "a", "Customer", 5.0, "1", None, "2", start, 1),
        (rows[3][0], "A", "day pass", None, "1", "\t", "2", None, 1),
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_counts_every_source_row(spark, scale):
    tables_dir = data_dir(scale)
    history = job_runs.trip_history(spark, tables_dir)
    copies = history.groupBy().sum("copies").first()[0]
    assert copies == tables.trips(spark, tables_dir).count() + job_runs.feed_ingest(spark, tables_dir).count()
    assert history.count() == history.select(*TRIPS.fieldNames()).distinct().count()


def test_unknown_column_set(spark):
    with pytest.raises((KeyError, ValueError)):
        schemas.project(trips_frame(spark), "no such set")


def test_one_odd_duration_does_not_stop_the_stock_report(spark):
    from datetime import datetime

    from ridelens.operators.stations import stock_needs

    noon = datetime(2025, 4, 1, 12)
    rows = [("a", "b", noon, d) for d in (60.0, 1e13, float("nan"), float("inf"), -1.0, None)]
    trips = spark.createDataFrame(rows, "start_station_id string, end_station_id string, start_timestamp timestamp_ntz, duration_sec double")
    stations = spark.createDataFrame([("a", 3)], "station_id string, dock_count int")
    got = {tuple(r)[1:] for r in stock_needs(trips, stations).collect()}
    assert got == {("a", 1, 0, 3), ("b", 0, 1, None)}


def test_only_riders_with_trips_are_checked(spark):
    from ridelens.plans.job_runs import snapshot_violations

    trips = spark.createDataFrame([], "start_date date, user_id string, start_timestamp timestamp_ntz")
    carried = spark.createDataFrame([("quiet", None)], "user_id string, first_timestamp timestamp_ntz")
    assert snapshot_violations(carried.limit(0), carried, trips, "2025-04-17").count() == 0


def test_a_repeated_history_run_replaces_the_first(spark, scratch):
    from conftest import data_dir

    from ridelens.plans import job_runs

    first = sorted(map(str, job_runs.trip_history(spark, data_dir("sf0.001"), scratch).collect()))
    assert sorted(map(str, job_runs.trip_history(spark, data_dir("sf0.001"), scratch).collect())) == first
