"""Properties on random trips: the one-plan range forms equal their day-by-day definitions."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridelens.operators import registry, retention
from ridelens.schemas import SUMMARY, TRIPS, USERS
from ridelens.sources import partitions

FIRST = dt.date(2024, 3, 1)
DAYS = 12

rider = st.sampled_from(["a", "b", "c", "d", " a", None])
trip = st.tuples(
    st.integers(0, DAYS - 1),          # filing day offset
    rider,
    st.sampled_from(["Subscriber", "Customer", None]),
    st.one_of(st.none(), st.integers(-5, 90000)),
    st.sampled_from(["1", "2", None]),
    st.sampled_from(["1", "3"]),
    st.integers(0, 3),                 # days late
    st.one_of(st.none(), st.integers(0, 86399)),  # second of the day
)


def _frame(spark, rows):
    data = []
    for off, user, kind, dur, start, end, late, sec in rows:
        filed = FIRST + dt.timedelta(days=off)
        started = None
        if sec is not None:
            started = dt.datetime.combine(filed - dt.timedelta(days=late), dt.time()) + dt.timedelta(seconds=sec)
        data.append((filed, user, kind, None if dur is None else float(dur), start, None, end, started))
    return spark.createDataFrame(data, TRIPS)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(trip, min_size=1, max_size=40))
def test_range_forms_equal_day_by_day(spark, rows):
    trips = _frame(spark, rows).cache()
    carried = spark.createDataFrame([("b", dt.datetime(2024, 2, 27, 9)), ("zz", None)], USERS)
    last = FIRST + dt.timedelta(days=DAYS - 1)
    back = retention.retention_backfill(trips, carried, FIRST, last).cache()
    for c in (FIRST, FIRST + dt.timedelta(days=2), FIRST + dt.timedelta(days=5)):
        one = retention.retention_chain(trips, carried, c)
        assert _same(back.where(F.col("start_date") == F.lit(c)).drop("start_date"), one)
    snaps = registry.daily_snapshots(carried, trips, FIRST, last).cache()
    for x in (FIRST, FIRST + dt.timedelta(days=4), last):
        assert _same(snaps.where(F.col("snapshot_date") == F.lit(x)).drop("snapshot_date"),
                     registry.registry_as_of(carried, trips, x))
    back.unpersist()
    snaps.unpersist()
    trips.unpersist()


def test_day_write_is_parallel(spark, scratch):
    rows = spark.range(4000).select(
        F.col("id").cast("string").alias("user_id"),
        F.lit("Customer").alias("subscriber_type"),
        F.lit("1").alias("start_station_id"),
        F.lit("2").alias("end_station_id"),
        F.lit(None).cast("string").alias("zip_code"),
        F.lit(1.0).alias("avg_duration_sec"),
    ).repartition(4)
    path = partitions.write_day(rows, f"{scratch}/summary", "2024-03-01")
    local = path[len("file:"):] if path.startswith("file:") else path
    parts = [n for n in os.listdir(local) if n.startswith("part-")]
    assert len(parts) == 4
    assert partitions.read_days(spark, f"{scratch}/summary", ["2024-03-01"], SUMMARY).count() == 4000
