"""Tasks stay small and little is shuffled, however large the trips are."""

from __future__ import annotations

import pytest

from fixture import trips_frame
from ridelens.operators import durations, habits, quality
from ridelens.operators.tasks import dealt
from ridelens.plans import job_runs
from ridelens.sources import partitions


def before_first_shuffle(df) -> str:
    """The steps from the last shuffle in the plan's text down to the scan."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_tasks_grow_in_number_with_the_rows(spark):
    assert dealt(spark.range(9), 5_000_000, "id", per_task=50_000).rdd.getNumPartitions() == 100


@pytest.mark.parametrize(
    "aggregate", [quality.drop_repeats, quality.repeat_report, quality.clean_history, durations.average_duration_by_day]
)
def test_rows_are_dealt_before_they_are_combined(spark, aggregate):
    assert "Aggregate" not in before_first_shuffle(aggregate(trips_frame(spark)))


def test_counts_are_not_shuffled_once_per_window(spark):
    plan = habits.favourite_routes(trips_frame(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and plan.count("Exchange") == 2


def test_a_day_of_a_range_reads_its_own_trips(spark, tmp_path):
    trips = trips_frame(spark)
    trips.write.parquet(f"{tmp_path}/trips.parquet")
    day = trips.first().start_date
    wh = job_runs.fresh_warehouse(spark, str(tmp_path), "range")
    split = job_runs.split_by_day(spark, str(tmp_path), wh, day, day)
    assert split.trips_partitioned and partitions.stored_days(spark, split.trips) == [day]
