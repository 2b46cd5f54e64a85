"""Approximate queries stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from conftest import data_dir
from pyspark.sql import functions as F

from ridelens.operators import sketches
from ridelens.plans import reports
from ridelens.sources import tables


def test_daily_distinct_riders_within_bound_and_mergeable(spark):
    d = data_dir("sf0.01")
    trips = tables.trips(spark, d)
    approx = {r.start_date: r.approx_riders for r in reports.approx_riders_by_day(spark, d).collect()}
    exact = {r.start_date: r.n for r in trips.groupBy("start_date").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k in exact:
        assert abs(approx[k] - exact[k]) <= 0.15 * exact[k]
    days = sorted(exact)[:2]
    sk = sketches.daily_rider_sketches(trips).where(F.col("start_date").isin(days))
    merged = sketches.estimate(sk.withColumn("g", F.lit(1)), ["g"]).first().approx_riders
    union = trips.where(F.col("start_date").isin(days)).agg(F.countDistinct("user_id")).first()[0]
    assert abs(merged - union) <= 0.15 * union


def test_distinct_riders_per_station_within_bound(spark):
    d = data_dir("sf0.01")
    trips = tables.trips(spark, d)
    approx = {r.start_station_id: r.approx_riders for r in reports.approx_riders_by_station(spark, d).collect()}
    exact = trips.where("start_station_id is not null").groupBy("start_station_id").agg(
        F.countDistinct("user_id").alias("n")
    )
    rows = exact.where("n > 0").collect()
    assert rows
    for r in rows:
        assert abs(approx[r.start_station_id] - r.n) <= 0.15 * r.n


def test_duration_quantile_ranks_within_one_percent(spark):
    d = data_dir("sf0.01")
    trips = tables.trips(spark, d).where(
        "start_station_id is not null and end_station_id is not null and duration_sec is not null"
    )
    approx = {(r.start_station_id, r.end_station_id): r for r in reports.approx_route_quantiles(spark, d).collect()}
    values = trips.groupBy("start_station_id", "end_station_id").agg(F.sort_array(F.collect_list("duration_sec")).alias("v"))
    for r in values.collect():
        a = approx[(r.start_station_id, r.end_station_id)]
        n = len(r.v)
        assert a.n_durations == n
        for p, got in ((0.5, a.p50), (0.9, a.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_routes_thresholds(spark):
    d = data_dir("sf0.01")
    trips = tables.trips(spark, d).where("start_station_id is not null and end_station_id is not null")
    total = trips.count()
    exact = {(r.start_station_id, r.end_station_id): r["count"] for r in trips.groupBy("start_station_id", "end_station_id").count().collect()}
    got = {(r.start_station_id, r.end_station_id): r.est_trips for r in reports.heavy_hitter_routes(spark, d).collect()}
    for route, n in exact.items():
        if n >= 0.01 * total:
            assert route in got
        if n < 0.009 * total:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.001 * total


def test_groups_with_only_null_riders_estimate_zero(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.date(2025, 4, 1), None, "5"), (dt.date(2025, 4, 1), None, "5"), (dt.date(2025, 4, 2), "a", "6")],
        "start_date date, user_id string, start_station_id string",
    )
    assert {r.start_date.day: r.approx_riders for r in sketches.approx_daily_riders(df).collect()} == {1: 0.0, 2: 1.0}
    assert {r.start_station_id: r.approx_riders for r in sketches.approx_riders_per_station(df).collect()} == {"5": 0.0, "6": 1.0}
