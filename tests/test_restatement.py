"""Trips added to a past filing day: restated outputs equal those of a fresh run over all trips."""

from __future__ import annotations

from conftest import data_dir
from fixture import GOLDEN, trips_frame
from pyspark.sql import functions as F

from ridelens.functions.dates import as_date, date_range, shift
from ridelens.operators import registry, retention
from ridelens.plans import backfill, job_runs, jobs, restatement
from ridelens.schemas import HORIZONS, RETENTION, SUMMARY, TRIPS, USERS
from ridelens.sources import partitions, tables

FIRST, DAY, LAST = "2025-04-01", "2025-04-10", "2025-04-20"


def stored_rows(spark, wh) -> dict:
    """All rows of every stored partition of the range, averages rounded."""
    roots = [("summary", wh.summary, SUMMARY), ("registry", wh.registry, USERS)]
    roots += [(f"retention_{n}", wh.stage_root(n), RETENTION) for n in HORIZONS]
    out = {}
    for name, root, schema in roots:
        for row in partitions.read_range(spark, root, FIRST, LAST, schema).collect():
            values = [f"{v:.6f}" if isinstance(v, float) else str(v) for v in row]
            out.setdefault((name, row.start_date), []).append(tuple(values))
    return {key: sorted(rows) for key, rows in out.items()}


def test_restated_outputs_equal_a_fresh_run(spark):
    folder = data_dir("sf0.001")
    trips, carried = tables.trips(spark, folder), tables.carried_snapshot(spark, folder)

    daily = job_runs.fresh_warehouse(spark, folder, "daily")
    jobs.run_range(spark, daily, FIRST, LAST, carried=carried)
    before = stored_rows(spark, daily)
    at_once = job_runs.fresh_warehouse(spark, folder, "at-once")
    backfill.write_range(spark, at_once, trips, carried, FIRST, LAST)
    assert stored_rows(spark, at_once) == before

    report = job_runs.restate_from_feed(spark, folder, daily, DAY, FIRST, LAST).collect()
    after = stored_rows(spark, daily)

    fed, _ = job_runs.ingest_feed(tables.trip_feed(spark, folder).where(f"start_date = '{DAY}'"), f"{at_once.summary}-feed", [DAY])
    typed = job_runs._read_typed(spark, fed, [as_date(DAY)]).select(*TRIPS.fieldNames())
    assert typed.count() > 0
    fresh = job_runs.fresh_warehouse(spark, folder, "fresh")
    backfill.write_range(spark, fresh, trips.unionByName(typed), carried, FIRST, LAST)
    assert after == stored_rows(spark, fresh)

    changed = {key for key in after if after[key] != before.get(key)}
    assert {(r.output, r.partition_date) for r in report} == changed
    for r in report:
        rows = after[r.output, r.partition_date]
        assert r.row_count == len(rows) and r.changed_rows == len(set(rows) - set(before.get((r.output, r.partition_date), [])))
    assert [d for name, d in changed if name == "summary"] == [as_date(DAY)]
    assert all(d >= (as_date(DAY) if name == "registry" else shift(DAY, -7)) for name, d in changed)

    assert job_runs.restate_from_feed(spark, folder, daily, DAY, FIRST, LAST).count() == 0
    assert stored_rows(spark, daily) == after
    # the daily jobs see the added trips from now on
    assert jobs.read_trips_day(spark, daily, DAY).count() == trips.where(f"start_date = '{DAY}'").count() + typed.count()


def test_a_corrected_source_takes_its_earlier_trips_back(spark):
    folder = data_dir("sf0.001")
    trips, carried = tables.trips(spark, folder), tables.carried_snapshot(spark, folder)
    wh = job_runs.fresh_warehouse(spark, folder, "corrected")
    backfill.write_range(spark, wh, trips, carried, FIRST, LAST)
    before = stored_rows(spark, wh)
    job_runs.restate_from_feed(spark, folder, wh, DAY, FIRST, LAST)
    assert stored_rows(spark, wh) != before
    from ridelens.plans.restatement import restate_day

    restate_day(spark, wh, DAY, partitions.empty(spark, TRIPS), FIRST, LAST)
    assert stored_rows(spark, wh) == before


def test_delivered_trips_are_searched_once_for_all_outputs(spark, scratch, monkeypatch):
    """Rider ids of the delivered trips pass a counter on their way; the trips are made up for the test."""
    first, day, last = "2024-02-29", "2024-03-01", "2024-03-08"
    trips, carried = trips_frame(spark, GOLDEN), partitions.empty(spark, USERS)
    wh = jobs.Warehouse.under(scratch, f"{scratch}/trips", trips_partitioned=False)
    trips.write.parquet(wh.trips)
    backfill.write_range(spark, wh, trips, carried, first, last)

    seen, delivered = spark.sparkContext.accumulator(0), jobs.read_delivered

    def passed(rider):
        seen.add(1)
        return rider

    monkeypatch.setattr(jobs, "read_delivered", lambda *a: delivered(*a).withColumn("user_id", F.udf(passed)("user_id")))
    added = trips_frame(spark, [(day, rider, "Customer", 90, "5", None, "6", f"{day} 07:00:00") for rider in ("a", "late", None)])
    report = restatement.restate_day(spark, wh, day, added, first, last).collect()
    assert {r.output for r in report} == {"summary", "registry", "retention_1", "retention_3", "retention_7"}
    assert seen.value == len(GOLDEN)


def test_snapshots_are_picked_from_the_timeline_without_a_shuffle(spark, scratch):
    folder = data_dir("sf0.001")
    trips, carried = tables.trips(spark, folder).where(f"start_date <= '{LAST}'"), tables.carried_snapshot(spark, folder)
    retention.rider_days(trips, carried).write.parquet(f"{scratch}/timeline")
    timeline = spark.read.parquet(f"{scratch}/timeline")
    want = registry.daily_snapshots(carried, trips, FIRST, LAST).collect()
    for day in date_range(as_date(FIRST), as_date(LAST)):
        snapshot = registry.snapshot_on(timeline, day)
        assert "Exchange" not in snapshot._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, snapshot.collect())) == sorted(
            str(r) for r in spark.createDataFrame([x[1:] for x in want if x[0] == day], snapshot.schema).collect()
        )


def test_partitions_are_replaced_from_their_own_rows(spark, scratch):
    rows = [("a", DAY), ("b", DAY), ("c", LAST)]
    df = spark.createDataFrame(rows, "user_id string, start_date string").selectExpr("user_id", "date(start_date) start_date")
    partitions.write_partitioned(df, scratch, [DAY, LAST])
    kept = spark.read.parquet(scratch).where("user_id <> 'a'")
    partitions.write_partitioned(kept, scratch, [DAY, LAST], [DAY, LAST], gather=False)
    assert sorted(r.user_id for r in spark.read.parquet(scratch).collect()) == ["b", "c"]
