"""The first-seen registry: every rider seen so far with the earliest start time.

A snapshot ``(user_id, first_timestamp)`` holds one row per rider id (null is
an id of its own) with the earliest non-null start time known, null if none.
The daily fold adds one filing day of trips to yesterday's snapshot; the
timeline functions compute the snapshots of a whole range in one job, and
equal the fold day by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, shift


def sightings(trips: DataFrame) -> DataFrame:
    """Trips shaped like the registry: ``user_id, first_timestamp`` per trip."""
    return trips.select("user_id", F.col("start_timestamp").alias("first_timestamp"))


def union_sightings(previous: DataFrame, trips: DataFrame) -> DataFrame:
    """Stack a snapshot and a day's sightings by column name, keeping duplicates."""
    return previous.select("user_id", "first_timestamp").unionByName(sightings(trips))


def first_seen(rows: DataFrame) -> DataFrame:
    """Collapse ``user_id, first_timestamp`` rows to one row per id with the minimum.

    ``min`` skips nulls, so an id whose times are all null keeps a null time.
    Timestamps aggregate with a hash aggregate and combine map-side, so a
    rider holding a large share of the rows costs one partial row per task.
    """
    return rows.groupBy("user_id").agg(F.min("first_timestamp").alias("first_timestamp"))


def first_seen_from_trips(trips: DataFrame) -> DataFrame:
    """Earliest non-null trip start per rider over ``trips``."""
    return first_seen(sightings(trips))


def update_registry(previous: DataFrame, trips_day: DataFrame) -> DataFrame:
    """Fold one filing day of trips into the previous snapshot.

    No rider is removed, repeated trips change nothing, and folding the same
    day twice gives the same snapshot.
    """
    return first_seen(union_sightings(previous, trips_day))


def registry_as_of(carried: DataFrame, trips: DataFrame, day) -> DataFrame:
    """The snapshot as of ``day``: ``carried`` plus every trip filed up to ``day``."""
    upto = trips.where(F.col("start_date") <= F.lit(as_date(day)))
    return update_registry(carried, upto)


def _day_minimums(carried: DataFrame, trips: DataFrame, base_day) -> DataFrame:
    """Per rider and filing day, the earliest start time of that day.

    ``carried`` contributes its times on ``base_day``. The result has at most
    one row per rider and day, whatever the rider's trip count.
    """
    carried_rows = carried.select(
        "user_id",
        F.lit(as_date(base_day)).alias("start_date"),
        F.col("first_timestamp").alias("day_first"),
    )
    trip_rows = trips.select(
        "user_id", "start_date", F.col("start_timestamp").alias("day_first")
    )
    return (
        carried_rows.unionByName(trip_rows)
        .groupBy("user_id", "start_date")
        .agg(F.min("day_first").alias("day_first"))
    )


def registry_timeline(carried: DataFrame, trips: DataFrame, first, last) -> DataFrame:
    """Every change to the registry from ``first`` to ``last`` in one job.

    ``carried`` is the snapshot as of the day before ``first``; trips filed
    before ``first`` are folded into it too. One row per rider and change
    day: ``user_id, start_date`` (the day the rider gained a trip, or the day
    before ``first`` for the carried state), ``first_timestamp`` (the snapshot
    value from that day on), ``previous_first`` (the value the day before,
    null for a rider's first row) and ``next_change`` (the rider's next
    change day, null if none). The running minimum is a window per rider over
    at most one row per day, so a heavy rider costs no more than a light one.
    """
    a, b = as_date(first), as_date(last)
    base_day = shift(a, -1)
    before = trips.where(F.col("start_date") < F.lit(a))
    inside = trips.where(F.col("start_date").between(F.lit(a), F.lit(b)))
    carried_all = update_registry(carried, before)
    days = _day_minimums(carried_all, inside, base_day)
    w = Window.partitionBy("user_id").orderBy("start_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        days.withColumn("first_timestamp", F.min("day_first").over(running))
        .withColumn("previous_first", F.lag("first_timestamp").over(w))
        .withColumn("next_change", F.lead("start_date").over(w))
        .withColumn("is_new", F.lag("start_date").over(w).isNull() & (F.col("start_date") != F.lit(base_day)))
        .drop("day_first")
    )


def daily_snapshots(carried: DataFrame, trips: DataFrame, first, last) -> DataFrame:
    """Every daily snapshot from ``first`` to ``last``: ``snapshot_date, user_id, first_timestamp``.

    Equal to folding each filing day into the previous snapshot; days
    without trips repeat the previous snapshot.
    """
    a, b = as_date(first), as_date(last)
    t = registry_timeline(carried, trips, a, b)
    start = F.greatest(F.col("start_date"), F.lit(a))
    end = F.coalesce(F.date_sub(F.col("next_change"), 1), F.lit(b))
    # sequence() counts down when end < start; such rows cover no day
    days = F.when(end >= start, F.sequence(start, end))
    return t.select(
        F.explode(days).alias("snapshot_date"),
        "user_id",
        "first_timestamp",
    )


def snapshot_on(timeline: DataFrame, day) -> DataFrame:
    """The snapshot as of ``day`` from rows that each hold from ``start_date`` until ``next_change``.

    A missing ``start_date`` means from the beginning, a missing ``next_change`` for good.
    Nothing is shuffled: rows are only picked.
    """
    d = F.lit(as_date(day))
    begun = F.col("start_date").isNull() | (F.col("start_date") <= d)
    return timeline.where(begun & (F.col("next_change").isNull() | (F.col("next_change") > d))).select(
        "user_id", "first_timestamp"
    )


def registry_additions(carried: DataFrame, trips: DataFrame, first, last) -> DataFrame:
    """Riders added on each day from ``first`` to ``last``: ``day, user_id, first_timestamp``.

    A rider is added on the first filing day it appears on when it is not in
    the carried snapshot; ``first_timestamp`` is its value that day. A null
    id counts as an id.
    """
    t = registry_timeline(carried, trips, first, last)
    return t.where("is_new").select(
        F.col("start_date").alias("day"), "user_id", "first_timestamp"
    )


def late_revisions(carried: DataFrame, trips: DataFrame, first, last) -> DataFrame:
    """Riders whose first-seen time moved earlier on a day after they were registered.

    One row per day and rider already in the previous day's snapshot whose
    new time is non-null and either earlier than before or replaces a null.
    """
    t = registry_timeline(carried, trips, first, last)
    moved = (~F.col("is_new")) & (F.col("start_date") >= F.lit(as_date(first)))
    earlier = F.col("first_timestamp").isNotNull() & (
        F.col("previous_first").isNull() | (F.col("first_timestamp") < F.col("previous_first"))
    )
    return t.where(moved & earlier).select(
        F.col("start_date").alias("revision_day"),
        "user_id",
        F.col("previous_first").alias("previous_first"),
        F.col("first_timestamp").alias("new_first"),
    )
