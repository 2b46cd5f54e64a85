"""The daily jobs replayed day by day through real files reproduce hand-checked rows."""

from __future__ import annotations

import datetime as dt

from fixture import GOLDEN_RETENTION, GOLDEN_USERS, day, trips_frame, ts, write_json_partitions
from pyspark.sql import functions as F

from ridelens.operators import retention
from ridelens.plans import jobs
from ridelens.schemas import USERS
from ridelens.sources import partitions


def _warehouse(scratch):
    trips_root = f"{scratch}/trips"
    write_json_partitions(trips_root)
    return jobs.Warehouse.under(f"{scratch}/out", trips_root, trips_format="json")


def test_range_replay_matches_golden_rows(spark, scratch):
    wh = _warehouse(scratch)
    report = jobs.run_range(spark, wh, "2024-02-29", "2024-03-08", validate=True)
    stage7 = jobs.read_stage(spark, wh, 7, "2024-03-01")
    got = sorted((tuple(r) for r in stage7.collect()), key=repr)
    assert got == sorted(GOLDEN_RETENTION, key=repr)
    expected_users = sorted((u, ts(t)) for u, t in GOLDEN_USERS if u) + [(None, ts("2024-03-01 14:00:00"))]
    for d in ["2024-03-01", "2024-03-05", "2024-03-08"]:
        snap = jobs.read_snapshot(spark, wh, d).collect()
        assert sorted((tuple(r) for r in snap if r[0]), key=repr) == sorted(expected_users[:-1], key=repr)
        assert [tuple(r) for r in snap if r[0] is None] == [expected_users[-1]]
    counts = {(r.output, r.partition_date): r.row_count for r in report.collect()}
    assert counts[("retention_7", day("2024-03-01"))] == 7
    assert counts[("summary", day("2024-03-05"))] == 0


def test_rerun_of_a_day_is_idempotent_and_empty_day_empties(spark, scratch):
    wh = _warehouse(scratch)
    jobs.run_range(spark, wh, "2024-02-29", "2024-03-04", validate=False)
    before = sorted(map(tuple, jobs.read_stage(spark, wh, 3, "2024-03-01").collect()), key=repr)
    jobs.run_day(spark, wh, "2024-03-04")
    after = sorted(map(tuple, jobs.read_stage(spark, wh, 3, "2024-03-01").collect()), key=repr)
    assert before == after
    # a day without trips writes an empty summary partition, replacing what was there
    jobs.run_summary(spark, wh, "2024-03-04")
    assert jobs.read_summary(spark, wh, "2024-03-04").count() == 2
    jobs.run_summary(spark, wh, "2024-03-05")
    assert partitions.stored_days(spark, wh.summary)[-1] == day("2024-03-05")
    assert jobs.read_summary(spark, wh, "2024-03-05").count() == 0


def test_stage_flags_never_drop(spark, scratch):
    wh = _warehouse(scratch)
    jobs.run_range(spark, wh, "2024-02-29", "2024-03-08", validate=False)
    s1 = jobs.read_stage(spark, wh, 1, "2024-03-01").alias("s1")
    s3 = jobs.read_stage(spark, wh, 3, "2024-03-01").alias("s3")
    s7 = jobs.read_stage(spark, wh, 7, "2024-03-01").alias("s7")
    assert s1.count() == s3.count() == s7.count() == 7
    keys = ["user_id", "subscriber_type", "start_station_id", "end_station_id", "zip_code"]
    cond = [F.col(f"s1.{k}").eqNullSafe(F.col(f"s3.{k}")) for k in keys]
    joined = s1.join(s3, cond)
    assert joined.where(F.col("s3.retention_1") < F.col("s1.retention_1")).count() == 0


def test_chain_and_backfill_agree_with_golden(spark):
    trips = trips_frame(spark)
    carried = spark.createDataFrame([], USERS)
    chain = retention.retention_chain(trips, carried, "2024-03-01")
    assert sorted(map(tuple, chain.collect()), key=repr) == sorted(GOLDEN_RETENTION, key=repr)
    back = retention.retention_backfill(trips, carried, "2024-02-29", "2024-03-08")
    rows = back.where(F.col("start_date") == F.lit(dt.date(2024, 3, 1))).drop("start_date")
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(GOLDEN_RETENTION, key=repr)


def test_cohort_rates_of_golden_cohort(spark):
    trips = trips_frame(spark)
    carried = spark.createDataFrame([], USERS)
    c = dt.date(2024, 3, 1)
    flags = retention.cohort_flags(trips, carried, c)
    members = flags.where(F.col("first_date") == F.lit(c)).withColumn("start_date", F.lit(c))
    days = spark.createDataFrame([(c,)], "start_date date")
    rates = retention.cohort_rates(members.select("user_id", "start_date"), members, days)
    got = {r.horizon: (r.cohort_size, r.returned, r.rate) for r in rates.collect()}
    assert got == {1: (4, 2, 0.5), 3: (4, 2, 0.5), 7: (4, 1, 0.25)}


def test_range_resumes_after_a_stop(spark, scratch):
    wh = _warehouse(scratch)
    jobs.run_range(spark, wh, "2024-02-29", "2024-03-08", stop_after="2024-03-03", validate=False)
    assert jobs.completed_days(spark, wh)[-1] == day("2024-03-03")
    resumed = jobs.run_range(spark, wh, "2024-02-29", "2024-03-08", validate=False)
    assert jobs.completed_days(spark, wh)[-1] == day("2024-03-08")
    other = jobs.Warehouse.under(f"{scratch}/other", wh.trips, trips_format="json")
    straight = jobs.run_range(spark, other, "2024-02-29", "2024-03-08", validate=False)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, straight.collect()))
    for n in (1, 3, 7):
        a = jobs.read_stage(spark, wh, n, "2024-03-01")
        b = jobs.read_stage(spark, other, n, "2024-03-01")
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
