"""Journeys and bikes in use against a plain computation over made-up trips."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from fixture import trips_frame

from ridelens.operators.journeys import bikes_out, journeys

PAUSE = dt.timedelta(minutes=30)


def made_up(seed: int) -> list[tuple]:
    """Random trips with one very busy rider, repeated rows, nulls and durations that do not count."""
    pick = random.Random(seed)
    rows = []
    for _ in range(400):
        start = dt.datetime(2024, 3, 9, 20) + dt.timedelta(seconds=pick.choice([pick.randrange(200_000), 3600 * pick.randrange(50)]))
        duration = pick.choice([0, -5, None, 0.5, 86400, 86401, 1800, 3600, *(pick.randrange(1, 5000) for _ in range(8))])
        rider = pick.choice(["busy", "busy", "a", "b", "c", "d", None])
        places = pick.choice(["1", "2", "10", None]), pick.choice(["1", "2", "10", None])
        rows.append(("2024-03-10", rider, None, duration, places[0], None, places[1], start.isoformat(" ")))
    return rows + rows[:40] + [("2024-03-10", "a", None, 60, "1", None, "2", None)]


def counted(rows: list[tuple]) -> list[tuple]:
    """Distinct trips that count, as rider, start, end, start station, end station."""
    found = []
    for _, rider, _, duration, origin, _, target, start in set(rows):
        if start and duration and 0 < duration <= 86400:
            begin = dt.datetime.fromisoformat(start)
            found.append((rider, begin, begin + dt.timedelta(seconds=int(duration)), origin, target))
    return found


def lowest(ids) -> str | None:
    return min((i for i in ids if i is not None), default=None)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_journeys_equal_a_plain_grouping(spark, seed):
    rows, groups = made_up(seed), defaultdict(list)
    for trip in sorted((t for t in counted(rows) if t[0]), key=lambda t: t[:2]):
        own = groups[trip[0]]
        if own and trip[1] <= max(t[2] for t in own[-1]) + PAUSE:
            own[-1].append(trip)
        else:
            own.append([trip])
    expected = set()
    for rider, own in groups.items():
        for trips in own:
            first, last = min(t[1] for t in trips), max(t[2] for t in trips)
            ends = lowest(t[3] for t in trips if t[1] == first), lowest(t[4] for t in trips if t[2] == last)
            expected.add((rider, first, last, *ends, len(trips)))
    assert {tuple(r) for r in journeys(trips_frame(spark, rows)).collect()} == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_bikes_out_equal_a_count_per_second(spark, zone):
    """The night of 10 March 2024 has a clock change in Los Angeles; trips keep their wall-clock times."""
    rows, out = made_up(4), defaultdict(int)
    for _, start, end, _, _ in counted(rows):
        for second in range(int((end - start).total_seconds())):
            out[start + dt.timedelta(seconds=second)] += 1
    hours = defaultdict(list)
    for second, bikes in out.items():
        hours[second.replace(minute=0, second=0)].append(bikes)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {r.hour: (r.avg_bikes, r.peak_bikes) for r in bikes_out(trips_frame(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == {h: (pytest.approx(sum(n) / 3600), max(n)) for h, n in hours.items()}


def test_no_trips_give_no_rows(spark):
    none = trips_frame(spark, [])
    assert journeys(none).count() == bikes_out(none).count() == 0
