"""Expected departures per station and hour, learned from the trips of the last weeks.

Every station has a rate per weekday and hour. There are few such hours to learn from, so
each rate leans on what the whole network does in that hour, scaled to the station: as if
that had been seen for ``trust`` more weeks. How many are best is tried out on the last week
that is known. All rates then follow the level of the last week, as demand grows and falls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_range, shift

# Days of history that count.
HISTORY = 56

# Weeks for which the network's pattern may count, and the number taken if none can be tried.
TRUSTS, USUAL_TRUST = [1.0, 3.0, 10.0, 30.0, 100.0, 300.0], 10.0

CELL = ["station_id", "weekday", "hour"]


def departures(trips: DataFrame, first, last) -> DataFrame:
    """Trips per station, date and hour of their start: ``station_id, day, hour, trips``."""
    day = F.to_date("start_timestamp")
    return (
        trips.where(F.col("start_station_id").isNotNull() & day.between(F.lit(as_date(first)), F.lit(as_date(last))))
        .groupBy(F.col("start_station_id").alias("station_id"), day.alias("day"), F.hour("start_timestamp").alias("hour"))
        .agg(F.count("*").alias("trips"))
    )


def hourly_rates(counts: DataFrame, stations: DataFrame, first, last, trust: Column) -> DataFrame:
    """Expected departures of every station by weekday (0 is Monday) and hour.

    ``counts`` comes from ``departures``; ``first`` to ``last`` are the days it covers. Adds
    ``trust`` as a column. Stations without trips get a small share of the network's, and
    weekdays that were never seen get the network's mean day.
    """
    days = [sum(d.weekday() == weekday for d in date_range(first, last)) for weekday in range(7)]
    seen = F.element_at(F.array(*map(F.lit, map(float, days))), F.col("weekday") + 1)
    cells = F.array(*[F.struct(F.lit(w).alias("weekday"), F.lit(h).alias("hour")) for w in range(7) for h in range(24)])
    recent = F.when(F.col("day") > F.lit(shift(last, -7)), F.col("trips")).otherwise(0)
    known = counts.join(stations.select("station_id"), "station_id", "left_semi")
    own = known.groupBy("station_id", F.weekday("day").alias("weekday"), "hour").agg(F.sum("trips").alias("trips"), F.sum(recent).alias("recent"))
    network = own.groupBy("weekday", "hour").agg(F.sum("trips").alias("network"))
    mean_day = own.groupBy("hour").agg((F.sum("trips") / sum(days)).alias("mean_day"))
    size = own.groupBy("station_id").agg(F.sum("trips").alias("size"))
    # one row each: all trips, how the last week compares with a usual one, and the number of stations
    level = F.sum("recent") / F.sum(F.col("trips") / seen) if min(days) else F.lit(1.0)
    whole = own.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("whole"), F.coalesce(level, F.lit(1.0)).alias("level"))
    whole = whole.join(stations.agg(F.count("*").alias("stations")))
    share = (F.coalesce("size", F.lit(0)) + 1) / (F.col("whole") + F.col("stations"))
    usual = share * F.when(seen > 0, F.coalesce("network", F.lit(0)) / seen).otherwise(F.coalesce("mean_day", F.lit(0.0)))
    rate = (F.coalesce("trips", F.lit(0)) + F.col("trust") * usual) / (seen + F.col("trust"))
    return (
        stations.select("station_id", F.inline(cells))
        .join(own, CELL, "left")
        .join(network, ["weekday", "hour"], "left")
        .join(mean_day, "hour", "left")
        .join(size, "station_id", "left")
        .join(whole)
        .withColumn("trust", trust)
        .select(*CELL, "trust", (rate * F.col("level")).alias("expected_departures"))
    )


def best_trust(counts: DataFrame, stations: DataFrame, first, last) -> float:
    """The weeks of trust with the smallest squared error over the last known week."""
    before = shift(last, -7)
    if before <= as_date(first):
        return USUAL_TRUST
    tried = F.explode(F.array(*map(F.lit, TRUSTS)))
    rates = hourly_rates(counts.where(F.col("day") <= F.lit(before)), stations, first, before, tried)
    week = in_days(rates, date_range(shift(before, 1), last)).join(counts, ["station_id", "day", "hour"], "left")
    error = (F.col("expected_departures") - F.coalesce("trips", F.lit(0))) ** 2
    found = week.groupBy("trust").agg(F.sum(error).alias("error")).orderBy("error", "trust").first()
    return found.trust if found else USUAL_TRUST


def fit(trips: DataFrame, stations: DataFrame, day) -> DataFrame:
    """The demand model as of the morning of ``day``: expected departures by station, weekday and hour.

    Only trips filed before ``day`` are read; those with an unknown station or without a
    start time do not count.
    """
    filed = trips.where(F.col("start_date") < F.lit(as_date(day)))
    last = shift(day, -1)
    started = filed.where(F.to_date("start_timestamp") >= F.lit(shift(day, -HISTORY)))
    earliest = started.agg(F.min(F.to_date("start_timestamp"))).first()[0]
    first = min(earliest or last, last)
    counts = departures(filed, first, last)
    return hourly_rates(counts, stations, first, last, F.lit(best_trust(counts, stations, first, last))).drop("trust")


def in_days(rates: DataFrame, days: list) -> DataFrame:
    """The rates of each of ``days``: ``station_id, day, hour, expected_departures`` and any other columns."""
    dates = F.explode(F.filter(F.array(*map(F.lit, days)), lambda d: F.weekday(d) == F.col("weekday")))
    return rates.withColumn("day", dates).drop("weekday")


def forecast(model: DataFrame, first, days: int = 7) -> DataFrame:
    """Expected departures of every station for each hour of ``days`` dates from ``first``."""
    return in_days(model, date_range(first, shift(first, days - 1))).select("station_id", "day", "hour", "expected_departures")
