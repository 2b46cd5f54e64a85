"""Trips as spans of time: journeys of a rider, and bikes that are out at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import clock_micros

LONGEST_TRIP = 86400
HOUR = 3_600_000_000  # microseconds


def spans(trips: DataFrame) -> DataFrame:
    """Each distinct trip that has a start and lasts up to a day, with its end as ``end_timestamp``.

    A duration counts in whole seconds, rounded down.
    """
    timed = trips.where(F.col("start_timestamp").isNotNull() & (F.col("duration_sec") > 0) & (F.col("duration_sec") <= LONGEST_TRIP))
    ends = F.col("start_timestamp") + F.make_dt_interval(secs=F.floor("duration_sec"))
    return timed.distinct().withColumn("end_timestamp", ends)


def clock_hour(time: Column) -> Column:
    """The start of the hour that ``time`` lies in; no time zone plays a part."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def _linked(rows: DataFrame, keys: list[str], pause: Column) -> DataFrame:
    """Join spans of the same ``keys`` that lie at most ``pause`` apart."""
    by_start = Window.partitionBy(*keys).orderBy("journey_start")
    reached = F.max("journey_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("journey_start") <= reached + pause, 0).otherwise(1)
    numbered = rows.withColumn("_starts", starts).withColumn("_journey", F.sum("_starts").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_journey").agg(
        F.min_by("start_station_id", "journey_start").alias("start_station_id"),
        F.min("journey_start").alias("journey_start"),
        F.max("journey_end").alias("journey_end"),
        F.min("last").alias("last"),
        F.sum("trips").alias("trips"),
    )


def journeys(trips: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Trips of one rider that overlap or follow within ``pause_minutes``, joined into journeys.

    One row per journey: its span, its number of trips, where the first trip started and
    where the last one ended (of several at once, the lowest known station id).

    A rider may hold a large share of all trips. So trips that start in the same second
    become one row, and rows are linked within each hour first. What an hour leaves lies
    more than a pause apart, so only a few rows per rider and hour are linked across hours.
    """
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    # the smallest of these is the latest end, then a known station, then the lowest id
    last = F.struct((-clock_micros(F.col("end_timestamp"))).alias("until"), F.col("end_station_id").isNull().alias("unknown"), "end_station_id")
    seconds = (
        spans(trips.where(F.col("user_id").isNotNull()))
        .groupBy("user_id", F.col("start_timestamp").alias("journey_start"))
        .agg(
            F.min("start_station_id").alias("start_station_id"),
            F.max("end_timestamp").alias("journey_end"),
            F.min(last).alias("last"),
            F.count("*").alias("trips"),
        )
    )
    hourly = _linked(seconds.withColumn("_hour", clock_hour(F.col("journey_start"))), ["user_id", "_hour"], pause)
    return _linked(hourly.drop("_journey"), ["user_id"], pause).select(
        "user_id", "journey_start", "journey_end", "start_station_id", "last.end_station_id", "trips"
    )


def bikes_out(trips: DataFrame) -> DataFrame:
    """Per clock hour in which bikes are out: how many on average, and at most at one instant.

    A bike is back at the instant its trip ends. Trips are cut at full hours, so each hour
    is counted by itself; before the running balance, movements are added up per instant.
    """
    first = clock_hour(F.col("start_timestamp"))
    reach = clock_micros(F.col("end_timestamp")) - clock_micros(first) - 1
    cut = (
        spans(trips)
        .where(F.col("end_timestamp") > F.col("start_timestamp"))
        .withColumn("_n", F.explode(F.sequence(F.lit(0), F.floor(reach / HOUR).cast("int"))))
        .withColumn("hour", first + F.make_dt_interval(hours=F.col("_n")))
        .withColumn("_from", F.greatest("start_timestamp", "hour"))
        .withColumn("_to", F.least("end_timestamp", F.col("hour") + F.make_dt_interval(hours=F.lit(1))))
    )
    out = clock_micros(F.col("_to")) - clock_micros(F.col("_from"))
    taken = F.struct(F.col("_from").alias("at"), F.lit(1).alias("bikes"), out.alias("time_out"))
    back = F.struct(F.col("_to").alias("at"), F.lit(-1).alias("bikes"), F.lit(0).cast("long").alias("time_out"))
    moves = cut.select("hour", F.inline(F.array(taken, back))).groupBy("hour", "at").agg(
        F.sum("bikes").alias("bikes"), F.sum("time_out").alias("time_out")
    )
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (
        moves.withColumn("balance", F.sum("bikes").over(so_far))
        .groupBy("hour")
        .agg((F.sum("time_out") / HOUR).alias("avg_bikes"), F.max("balance").alias("peak_bikes"))
    )
