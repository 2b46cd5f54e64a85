"""Laws of the first-seen registry over the sample tables."""

from __future__ import annotations

import datetime as dt

from conftest import data_dir
from pyspark.sql import functions as F

from ridelens.functions.dates import date_range
from ridelens.operators import registry
from ridelens.plans import backfill
from ridelens.sources import tables


def test_fold_with_resume_equals_global_minimum(spark, scratch):
    d = data_dir("odd")
    trips = tables.trips(spark, d)
    carried = tables.carried_snapshot(spark, d)
    root = f"{scratch}/registry"
    first, last = dt.date(2025, 4, 1), dt.date(2025, 4, 20)
    # stop after the first chunk, then resume with the same arguments
    written = backfill.fold_registry(spark, root, carried, trips, first, last, chunk_days=7, stop_after=first)
    assert written == date_range(first, dt.date(2025, 4, 7))
    written = backfill.fold_registry(spark, root, carried, trips, first, last, chunk_days=7)
    assert written == date_range(dt.date(2025, 4, 8), last)
    snaps = backfill.read_snapshots(spark, root, first, last)
    for x in (first, dt.date(2025, 4, 9), last):
        got = snaps.where(F.col("snapshot_date") == F.lit(x)).drop("snapshot_date")
        want = registry.registry_as_of(carried, trips, x)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_snapshots_only_grow_and_times_never_rise(spark):
    d = data_dir("sf0.01")
    trips = tables.trips(spark, d)
    carried = tables.carried_snapshot(spark, d)
    snaps = registry.daily_snapshots(carried, trips, "2025-04-01", "2025-04-15")
    cur = snaps.select(
        F.col("snapshot_date").alias("day"), F.col("user_id").alias("uid"), F.col("first_timestamp").alias("now")
    )
    prev = snaps.where(F.col("snapshot_date") < F.lit("2025-04-15").cast("date")).select(
        F.date_add("snapshot_date", 1).alias("pday"), F.col("user_id").alias("puid"), F.col("first_timestamp").alias("before")
    )
    joined = prev.join(cur, (F.col("pday") == F.col("day")) & F.col("puid").eqNullSafe(F.col("uid")), "left")
    assert joined.where(F.col("day").isNull()).count() == 0
    assert joined.where(F.col("now") > F.col("before")).count() == 0


def test_update_is_idempotent(spark):
    d = data_dir("odd")
    trips = tables.trips_on(spark, d, "2025-04-05")
    base = registry.registry_as_of(tables.carried_snapshot(spark, d), tables.trips(spark, d), "2025-04-04")
    once = registry.update_registry(base, trips)
    twice = registry.update_registry(once, trips)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
