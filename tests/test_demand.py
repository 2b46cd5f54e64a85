"""The demand forecast against what happened, and against repeating the last week."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from ridelens.operators import demand
from ridelens.plans import reports
from ridelens.sources import tables

DAY = date(2025, 4, 29)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_week(spark, scale):
    folder = data_dir(scale)
    trips, stations = tables.trips(spark, folder), tables.stations(spark, folder)
    forecast = reports.demand_forecast(spark, folder, DAY).toPandas()
    assert len(forecast) == len(forecast.drop_duplicates(["station_id", "day", "hour"])) == stations.count() * 7 * 24
    assert forecast.expected_departures.between(0, 1e9).all()

    cell = ["station_id", "day", "hour"]
    true = demand.departures(trips, DAY, DAY + timedelta(6)).toPandas()
    known = demand.departures(trips.where(F.col("start_date") < F.lit(DAY)), DAY - timedelta(7), DAY - timedelta(1)).toPandas()
    known["day"] += timedelta(7)
    both = forecast.merge(true, "left", cell).merge(known.rename(columns={"trips": "repeated"}), "left", cell).fillna(0)
    error, plain = (((both[c] - both.trips) ** 2).mean() ** 0.5 for c in ("expected_departures", "repeated"))
    print("error", error, "repeating", plain, "sum", both.expected_departures.sum() / both.trips.sum())
    assert error <= 0.9 * plain
    assert both.expected_departures.sum() == pytest.approx(both.trips.sum(), rel=0.3)


def test_only_trips_filed_before_count_and_quiet_stations_get_a_little(spark):
    noon = datetime(2025, 4, 22, 12)  # a Tuesday
    rows = [(date(2025, 4, 22), "a", noon)] * 50 + [(DAY, "b", noon)] * 50 + [(date(2025, 4, 22), "unknown", noon), (date(2025, 4, 22), None, None)]
    trips = spark.createDataFrame(rows, "start_date date, start_station_id string, start_timestamp timestamp_ntz")
    stations = spark.createDataFrame([("a",), ("b",)], "station_id string")
    rates = {(r.station_id, r.weekday, r.hour): r.expected_departures for r in demand.fit(trips, stations, DAY).collect()}
    assert len(rates) == 2 * 7 * 24
    assert rates["a", 1, 12] > 20 * rates["b", 1, 12] > 0 and rates["a", 1, 11] == rates["a", 6, 12] == 0
    assert {r.expected_departures for r in demand.fit(trips.limit(0), stations, DAY).collect()} == {0.0}
    assert demand.fit(trips, stations.limit(0), DAY).count() == 0
