"""Each exact query equals an independent DuckDB statement of its result."""

from __future__ import annotations

import pytest

from conftest import data_dir
from compare import assert_same_rows, duck
from ridelens.plans import daily, job_runs, oracle, reports

CASES = [
    (daily.day_summary, oracle.DAY_SUMMARY_SQL),
    (daily.scan_trips_day, oracle.TRIPS_OF_DAY_SQL),
    (daily.scan_trips_range, oracle.TRIPS_OF_RANGE_SQL),
    (daily.scan_trips_days, oracle.TRIPS_OF_DAYS_SQL),
    (daily.scan_user_snapshot, oracle.CARRIED_SNAPSHOT_SQL),
    (daily.trip_columns, oracle.TRIP_COLUMN_SET_SQL),
    (daily.station_columns, oracle.STATION_COLUMN_SET_SQL),
    (daily.user_sightings, oracle.DAY_SIGHTINGS_SQL),
    (daily.stacked_sightings, oracle.STACKED_SIGHTINGS_SQL),
    (daily.first_seen_all, oracle.FIRST_SEEN_SQL),
    (daily.trips_with_first_seen, oracle.TRIPS_WITH_FIRST_SEEN_SQL),
    (daily.trips_with_age, oracle.TRIPS_WITH_AGE_SQL),
    (daily.trips_at_age, oracle.TRIPS_AT_AGE_ONE_SQL),
    (daily.returners, oracle.RETURNERS_AT_AGE_ONE_SQL),
    (daily.summary_with_returners, oracle.SUMMARY_WITH_RETURNERS_SQL),
    (daily.stage_row_count, oracle.STAGE_ROW_COUNT_SQL),
    (daily.stage_without_returners, oracle.STAGE_WITHOUT_RETURNERS_SQL),
    (daily.cohort_days, oracle.COHORT_DAYS_SQL),
    (daily.chain, oracle.RETENTION_CHAIN_SQL),
    (daily.cohort_rate, oracle.COHORT_RATE_SQL),
    (daily.cohort_rate_by_type, oracle.COHORT_RATE_BY_TYPE_SQL),
    (daily.cohort_rate_range, oracle.COHORT_RATE_RANGE_SQL),
    (job_runs.summary_job, oracle.DAY_SUMMARY_SQL),
    (job_runs.summary_sink, oracle.DAY_SUMMARY_WITH_DATE_SQL),
    (job_runs.registry_job, oracle.REGISTRY_AS_OF_SQL),
    (job_runs.registry_sink, oracle.REGISTRY_AS_OF_WITH_DATE_SQL),
    (job_runs.registry_bootstrap, oracle.REGISTRY_FROM_FIRST_DAY_SQL),
    (job_runs.registry_check, oracle.NO_VIOLATIONS_SQL),
    (job_runs.retention_day1, oracle.STAGE_ONE_SQL),
    (job_runs.retention_day3, oracle.STAGE_THREE_SQL),
    (job_runs.retention_day7, oracle.STAGE_SEVEN_SQL),
    (job_runs.retention_sink, oracle.STAGE_ONE_WITH_PARTITION_SQL),
    (job_runs.previous_stage_of, oracle.PREVIOUS_STAGE_OF_SUMMARY_SQL),
    (job_runs.daily_entry, oracle.DAILY_ENTRY_SQL),
    (job_runs.daily_range, oracle.DAILY_RANGE_REPORT_SQL),
    (job_runs.retention_backfill, oracle.RETENTION_RANGE_SQL),
    (job_runs.summary_backfill, oracle.SUMMARIES_ALL_DAYS_SQL),
    (job_runs.registry_fold, oracle.DAILY_SNAPSHOTS_SQL),
    (reports.daily_active, oracle.DAILY_ACTIVE_SQL),
    (reports.lateness, oracle.LATENESS_SQL),
    (reports.repeats, oracle.REPEATS_SQL),
    (reports.distinct_trips, oracle.DISTINCT_TRIPS_SQL),
    (reports.unknown_stations, oracle.UNKNOWN_STATIONS_SQL),
    (reports.named_summary, oracle.NAMED_SUMMARY_SQL),
    (reports.station_balance, oracle.STATION_BALANCE_SQL),
    (reports.busiest_routes, oracle.BUSIEST_ROUTES_SQL),
    (reports.route_percentiles, oracle.ROUTE_PERCENTILES_SQL),
    (reports.value_checks, oracle.VALUE_CHECKS_SQL),
    (reports.added_riders, oracle.REGISTRY_DIFF_SQL),
    (reports.new_rider_counts, oracle.NEW_RIDER_COUNTS_SQL),
    (reports.first_seen_revisions, oracle.LATE_REVISIONS_SQL),
    (reports.daily_cohort_curve, oracle.DAILY_COHORT_CURVE_SQL),
    (reports.weekly_cohort_curve, oracle.WEEKLY_COHORT_CURVE_SQL),
    (reports.station_utilisation, oracle.STATION_UTILISATION_SQL),
    (reports.subscriber_conversions, oracle.SUBSCRIBER_CONVERSIONS_SQL),
    (reports.rider_growth, oracle.RIDER_GROWTH_SQL),
    (reports.route_habits, oracle.ROUTE_HABITS_SQL),
    (reports.stock_needs, oracle.STOCK_NEEDS_SQL),
    (reports.rider_journeys, oracle.JOURNEYS_SQL),
    (reports.bikes_in_use, oracle.BIKES_OUT_SQL),
    (reports.first_returns, oracle.FIRST_RETURNS_SQL),
    (reports.report_cube, oracle.REPORT_CUBE_SQL),
    (reports.open_data, oracle.OPEN_DATA_SQL),
    (job_runs.registry_versions, oracle.REGISTRY_VERSIONS_SQL),
    (daily.cohort_rate_by_first_station, oracle.COHORT_RATE_BY_FIRST_STATION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    tables_dir = data_dir(scale)
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), sql)
