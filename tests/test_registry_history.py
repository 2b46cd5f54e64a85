"""The registry as a history of changes, over made-up trips."""

from __future__ import annotations

from fixture import day, trips_frame, ts

from ridelens.operators import registry
from ridelens.plans import registry_history as history
from ridelens.schemas import USERS

DAYS = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"]
# day, rider, start: late filings, a rider without a time at first, a null id, a repeated row
TRIPS = [
    ("2024-03-01", "a", "2024-03-01 09:00:00"),
    ("2024-03-01", "timeless", None),
    ("2024-03-01", "old", "2024-03-01 08:00:00"),
    ("2024-03-02", "a", "2024-02-29 23:00:00"),
    ("2024-03-02", "a", "2024-02-29 23:00:00"),
    ("2024-03-02", None, "2024-03-02 10:00:00"),
    ("2024-03-04", "timeless", "2024-03-03 07:00:00"),
    ("2024-03-04", None, "2024-03-04 10:00:00"),
]


def inputs(spark):
    trips = trips_frame(spark, [(d, u, None, 60, "1", None, "2", t) for d, u, t in TRIPS])
    return spark.createDataFrame([("old", ts("2024-01-01 00:00:00")), ("blank", None)], USERS), trips


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_day_by_day_equals_one_run_and_a_rerun_changes_nothing(spark, scratch):
    carried, trips = inputs(spark)
    daily, ranged = f"{scratch}/daily", f"{scratch}/ranged"
    for root in (daily, ranged):
        history.start(carried, root, "2024-02-29")
    for d in DAYS:
        history.record(spark, daily, trips, d, d)
    history.record(spark, ranged, trips, DAYS[0], DAYS[-1])
    first = rows(history.versions(spark, daily, DAYS[-1]))
    assert first == rows(history.versions(spark, ranged, DAYS[-1]))
    history.record(spark, daily, trips, DAYS[1], DAYS[1])
    assert rows(history.versions(spark, daily, DAYS[-1])) == first
    assert [r for r in first if r[0] == "a"] == [
        ("a", ts("2024-02-29 23:00:00"), day("2024-03-02"), None),
        ("a", ts("2024-03-01 09:00:00"), day("2024-03-01"), day("2024-03-01")),
    ]


def test_snapshots_read_back_and_days_hold_only_changes(spark, scratch):
    carried, trips = inputs(spark)
    history.start(carried, scratch, "2024-02-29")
    history.record(spark, scratch, trips, DAYS[0], DAYS[-1])
    for d in DAYS:
        assert rows(history.snapshot(spark, scratch, d)) == rows(registry.registry_as_of(carried, trips, d))
    written = {d: {r.user_id for r in history.changes(spark, scratch, d).where(f"valid_from = '{d}'").collect()} for d in DAYS}
    assert written == dict(zip(DAYS, [{"a", "timeless"}, {"a", None}, set(), {"timeless"}]))
