"""Published trip counts, the report cube and the return curve on small made-up trips."""

from __future__ import annotations

import os
import random
from itertools import product

import pytest
from fixture import trips_frame

from ridelens.functions.dates import as_date
from ridelens.operators.cohorts import return_curve
from ridelens.operators.releases import publish, report_cube, safe_route_counts
from ridelens.schemas import REGISTRY_TABLE, STATIONS


def ride(rider, start, end, time="2024-03-05 08:00:00"):
    return (time[:10], rider, "Customer", 60, start, None, end, time)


def test_rare_routes_are_counted_more_coarsely_or_left_out(spark, scratch):
    rows = [ride(r, "1", "2") for r in "abc"] + [ride("a", "1", "3"), ride("b", "1", "4"), ride("c", "1", None)]
    rows += [ride("a", "2", "1"), ride("b", None, "1"), ride("c", "3", "1"), ride(None, "3", "1")]
    rows += [ride("a", "9", "9", "2024-03-12 08:00:00")] * 9
    counts = safe_route_counts(trips_frame(spark, rows), 3)
    release = publish(spark, counts, scratch, 3)
    monday = as_date("2024-03-04")
    assert {tuple(r) for r in release.collect()} == {(monday, "1", "2", 3), (monday, "1", None, 3), (monday, None, None, 4)}


def test_a_rider_of_several_rare_routes_counts_once(spark):
    rows = [ride("a", "1", "3"), ride("a", "1", "4"), ride("b", "1", "5"), ride(None, "1", "5"), ride("c", "2", "1"), ride("a", "2", None)]
    counts = safe_route_counts(trips_frame(spark, rows + rows[:2]), 3)
    assert [tuple(r) for r in counts.collect()] == [(as_date("2024-03-04"), None, None, 6, 3)]


def test_each_level_of_a_release_is_worked_out_once(spark):
    counts = safe_route_counts(trips_frame(spark, [ride("a", "1", "2"), ride("b", "1", "2")]), 2)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 3 and "Exchange" not in plan


def test_nothing_is_published_if_a_row_tells_too_much(spark, scratch):
    counts = safe_route_counts(trips_frame(spark, [ride("a", "1", "2"), ride("b", "1", "2")]), 2)
    target = os.path.join(scratch, "release")
    with pytest.raises(ValueError, match="fewer than 3"):
        publish(spark, counts, target, 3)
    assert not os.path.exists(target)


def test_a_new_release_replaces_the_weeks_of_the_old_one(spark, scratch):
    for time in ("2024-03-05 08:00:00", "2024-03-12 08:00:00"):
        counts = safe_route_counts(trips_frame(spark, [ride("a", "1", "2", time), ride("b", "1", "2", time)]), 2)
        found = publish(spark, counts, scratch, 2).collect()
    assert [tuple(r) for r in found] == [(as_date("2024-03-11"), "1", "2", 2)]
    assert publish(spark, counts.limit(0), scratch, 2).count() == 0


def test_empty_tables_have_no_totals(spark):
    none = trips_frame(spark, [])
    assert report_cube(none, spark.createDataFrame([], STATIONS)).count() == safe_route_counts(none).count() == 0


def test_every_total_counts_its_riders_once(spark):
    """Random made-up trips, riders and labels missing in some, against a count in plain Python."""
    draw = random.Random(3)
    days = ["2024-03-04", "2024-03-06", "2024-03-12", "2024-03-19"]
    kinds = {"Subscriber": "Subscriber", " customer ": "Customer", "guest": "other", None: "other"}
    cities = {"1": "Oslo", "2": "Bergen", "3": "Oslo", "9": "unknown", None: "unknown"}
    rows = [
        (draw.choice(days), draw.choice(["a", "b", "c", "d", None]), draw.choice([*kinds]), draw.choice([60, 90, None]), draw.choice([*cities]), None, "1", None)
        for _ in range(60)
    ]
    groups = {}
    for r, told in product(rows, product([True, False], repeat=3)):
        week = {"2024-03-06": "2024-03-04", "2024-03-12": "2024-03-11", "2024-03-19": "2024-03-18"}.get(r[0], r[0])
        labels = (as_date(week), cities[r[4]], kinds[r[2]])
        groups.setdefault(tuple(x if t else None for x, t in zip(labels, told)), []).append(r)
    want = {}
    for labels, own in groups.items():
        times = [r[3] for r in own if r[3] is not None]
        want[labels] = (len(own), len({r[1] for r in own} - {None}), pytest.approx(sum(times) / len(times)) if times else None)
    known = spark.createDataFrame([(s, s, c, 9, 0.0, 0.0) for s, c in cities.items() if c != "unknown"], STATIONS)
    found = report_cube(trips_frame(spark, rows), known).collect()
    assert len(found) == len(want) and {tuple(r)[:3]: tuple(r)[3:] for r in found} == want


def test_no_row_of_a_rider_is_repeated_for_the_totals(spark):
    cube = report_cube(trips_frame(spark, [ride("a", "1", "2")]), spark.createDataFrame([], STATIONS))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand" in line]
    assert repeated and not any("user_id" in line for line in repeated)


def test_return_curve_of_a_cohort_watched_in_part(spark):
    """Of four riders one returns after a day and one after two; the last started the day before the end."""
    days = {"a": [4, 5, 6], "b": [4, 6], "c": [4], "late": [6], "known": [4, 5]}
    rows = [ride(r, "1", "2", f"2024-03-0{d} 08:00:00") for r, own in days.items() for d in own]
    known = spark.createDataFrame([("known", None, None)], REGISTRY_TABLE)
    curve = return_curve(trips_frame(spark, rows), known, as_date("2024-03-07")).orderBy("age_days").collect()
    assert [tuple(r)[1:4] for r in curve] == [(1, 4, 1), (2, 2, 1), (3, 1, 0)]
    assert [r.returned_share for r in curve] == pytest.approx([1 / 4, 1 - 3 / 4 / 2, 1 - 3 / 4 / 2])
