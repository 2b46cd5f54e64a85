"""Station ranks against a direct solution of their equations."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import data_dir

from ridelens.operators.network import station_ranks
from ridelens.sources import tables


def solved(routes: dict) -> dict:
    """The ranks from the linear equations, solved at once."""
    names = sorted({name for pair in routes for name in pair})
    place, n = {name: i for i, name in enumerate(names)}, len(names)
    weights = np.zeros((n, n))
    for (a, b), trips in routes.items():
        weights[place[a], place[b]] = trips
    leaving = weights.sum(axis=1, keepdims=True)
    moves = np.where(leaving > 0, weights / np.maximum(leaving, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * moves.T, np.full(n, 0.15 / n))))


def assert_solved(found, routes):
    got, expected = {r.station_id: r["rank"] for r in found.collect()}, solved(routes)
    assert got.keys() == expected.keys() and sum(got.values()) == pytest.approx(1)
    assert all(got[k] == pytest.approx(expected[k], rel=1e-3) for k in expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ranks_of_the_sample_solve_the_equations(spark, scale):
    trips = tables.trips(spark, data_dir(scale))
    known = trips.dropna(subset=["start_station_id", "end_station_id"]).groupBy("start_station_id", "end_station_id").count()
    assert_solved(station_ranks(trips), {(r[0], r[1]): r[2] for r in known.collect()})


@pytest.mark.parametrize(
    "routes",
    [
        {("a", "a"): 3},
        {(f"s{i}", f"s{i + 1}"): i + 1 for i in range(30)},
        {**{(f"s{i}", f"s{(i + 1) % 9}"): 1 for i in range(9)}, ("x", "s0"): 5, ("s3", "end"): 2},
    ],
)
def test_dead_ends_rings_and_chains(spark, routes):
    rows = [(a, b) for (a, b), n in routes.items() for _ in range(n)] + [("a", None), (None, "b"), (None, None)]
    assert_solved(station_ranks(spark.createDataFrame(rows, "start_station_id string, end_station_id string")), routes)


def test_no_trips_have_no_ranks(spark):
    assert station_ranks(tables.trips(spark, data_dir("sf0.001")).limit(0)).count() == 0
