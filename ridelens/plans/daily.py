"""Queries over a warehouse folder for the daily summary, registry and retention steps.

Each function takes a ``SparkSession`` and the folder holding the input
tables, plus the day(s) it is about, and returns a lazy DataFrame. Defaults
name a day inside the sample span so every query runs as-is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, check_horizon, cohort_day, date_range, iso_label, shift
from ..operators import durations, registry, retention
from ..schemas import HORIZONS, project
from ..sources import tables

COHORT_DAY = "2025-04-10"
PROCESS_DAY = "2025-04-11"
RANGE_FIRST = "2025-04-01"
RANGE_LAST = "2025-05-05"


# ---------------------------------------------------------------- scans


def scan_trips_day(spark: SparkSession, tables_dir: str, day=COHORT_DAY) -> DataFrame:
    """Every trip filed on ``day``, columns unchanged, repeats kept."""
    return tables.trips_on(spark, tables_dir, day)


def scan_trips_range(
    spark: SparkSession, tables_dir: str, first="2025-04-08", last="2025-04-14"
) -> DataFrame:
    """Every trip filed from ``first`` to ``last``, selected by filing day only."""
    return tables.trips_between(spark, tables_dir, first, last)


def scan_trips_days(
    spark: SparkSession, tables_dir: str, days=(COHORT_DAY, "2025-06-30")
) -> DataFrame:
    """Trips of several filing days; a day with nothing filed adds zero rows."""
    wanted = [F.lit(as_date(d)) for d in days]
    return tables.trips(spark, tables_dir).where(F.col("start_date").isin(wanted))


def scan_user_snapshot(spark: SparkSession, tables_dir: str, day="2025-03-31") -> DataFrame:
    """The stored registry snapshot for ``day`` (zero rows if none is stored)."""
    return tables.registry_table(spark, tables_dir).where(
        F.col("snapshot_date") == F.lit(as_date(day))
    )


# ---------------------------------------------------------- projections


def trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured trip column set over all trips."""
    return project(tables.trips(spark, tables_dir), "trip")


def station_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The configured station column set over the station table."""
    return project(tables.stations(spark, tables_dir), "station")


def user_sightings(spark: SparkSession, tables_dir: str, day=COHORT_DAY) -> DataFrame:
    """One filing day of trips shaped like the registry."""
    return registry.sightings(tables.trips_on(spark, tables_dir, day))


def stacked_sightings(spark: SparkSession, tables_dir: str, day=RANGE_FIRST) -> DataFrame:
    """The carried-in registry followed by one day's sightings, duplicates kept."""
    carried = tables.registry_table(spark, tables_dir)
    return registry.union_sightings(carried, tables.trips_on(spark, tables_dir, day))


# -------------------------------------------------------------- summary


def day_summary(spark: SparkSession, tables_dir: str, day=COHORT_DAY) -> DataFrame:
    """Average duration per rider and route for one filing day."""
    return durations.average_duration(tables.trips_on(spark, tables_dir, day))


# ------------------------------------------------------------- registry


def registry_on(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    """The registry as of ``day``: carried snapshot plus trips filed up to ``day``."""
    return registry.registry_as_of(
        tables.carried_snapshot(spark, tables_dir), tables.trips(spark, tables_dir), day
    )


def first_seen_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest trip start per rider over all trips."""
    return registry.first_seen_from_trips(tables.trips(spark, tables_dir))


# ------------------------------------------------------------ retention


def trips_with_first_seen(spark: SparkSession, tables_dir: str, day=PROCESS_DAY) -> DataFrame:
    """Each trip filed on ``day`` with its rider's first-seen time as of ``day``."""
    return retention.attach_first_seen(
        tables.trips_on(spark, tables_dir, day), registry_on(spark, tables_dir, day)
    )


def trips_with_age(spark: SparkSession, tables_dir: str, day=PROCESS_DAY) -> DataFrame:
    """Each trip filed on ``day`` with first-seen time and age in calendar days."""
    return retention.with_user_age(
        tables.trips_on(spark, tables_dir, day), registry_on(spark, tables_dir, day)
    )


def trips_at_age(spark: SparkSession, tables_dir: str, day=PROCESS_DAY, horizon: int = 1) -> DataFrame:
    """The trips of ``day`` whose rider age is exactly ``horizon``."""
    check_horizon(horizon)
    return retention.filter_user_age(trips_with_age(spark, tables_dir, day), horizon)


def returners(spark: SparkSession, tables_dir: str, day=PROCESS_DAY, horizon: int = 1) -> DataFrame:
    """Distinct riders riding on ``day`` at exactly ``horizon`` days of age."""
    check_horizon(horizon)
    return retention.returning_users(
        tables.trips_on(spark, tables_dir, day), registry_on(spark, tables_dir, day), horizon
    )


def summary_with_returners(
    spark: SparkSession, tables_dir: str, cohort=COHORT_DAY, horizon: int = 1
) -> DataFrame:
    """The cohort day's summary rows marked with the horizon where the rider returned."""
    check_horizon(horizon)
    summary = day_summary(spark, tables_dir, cohort)
    back = returners(spark, tables_dir, shift(cohort, horizon), horizon)
    return retention.mark_returners(summary, back, horizon)


def stage_without_returners(
    spark: SparkSession, tables_dir: str, cohort="2025-05-12", horizon: int = 7
) -> DataFrame:
    """A retention stage whose processing day has nobody returning.

    Runs the ordinary stage: with no returners every row keeps a null age
    and zero flags, with the same columns as any other stage.
    """
    check_horizon(horizon)
    summary = day_summary(spark, tables_dir, cohort)
    back = returners(spark, tables_dir, shift(cohort, horizon), horizon)
    return retention.retention_stage(summary, back, horizon)


def stage_row_count(
    spark: SparkSession, tables_dir: str, cohort=COHORT_DAY, horizon: int = 1
) -> DataFrame:
    """Rows of a cohort's stage input and how many carry a returner."""
    marked = summary_with_returners(spark, tables_dir, cohort, horizon)
    return marked.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("user_age_days").alias("n_returner_rows")
    )


def cohort_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each filing day and horizon, the cohort day it completes."""
    days = tables.trips(spark, tables_dir).select("start_date").distinct()
    h = days.select("start_date", F.explode(F.array(*[F.lit(n) for n in HORIZONS])).alias("horizon"))
    return h.select(
        "start_date",
        F.col("horizon").cast("int").alias("horizon"),
        cohort_day(F.col("start_date"), F.col("horizon")).alias("cohort_date"),
    ).withColumn("cohort_label", iso_label(F.col("cohort_date")))


def chain(spark: SparkSession, tables_dir: str, cohort=COHORT_DAY) -> DataFrame:
    """Day-1, day-3 and day-7 flags for every summary row of one cohort day."""
    return retention.retention_chain(
        tables.trips(spark, tables_dir), tables.carried_snapshot(spark, tables_dir), cohort
    )


def cohort_rate(spark: SparkSession, tables_dir: str, cohort=COHORT_DAY) -> DataFrame:
    """Share of the cohort day's new riders who came back 1, 3 and 7 days later.

    One global aggregate over the cohort's riders, so an empty cohort still
    gives its three rows (size 0, rate null).
    """
    c = as_date(cohort)
    flags = retention.cohort_flags(
        tables.trips(spark, tables_dir), tables.carried_snapshot(spark, tables_dir), c
    )
    members = flags.where(F.col("first_date") == F.lit(c))
    sizes = members.agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.coalesce(F.sum(f"hit_{n}"), F.lit(0)).alias(f"ret_{n}") for n in HORIZONS],
    )
    rows = sizes.select(
        "cohort_size",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("horizon"), F.col(f"ret_{n}").alias("returned")) for n in HORIZONS])
        ).alias("r"),
    )
    return rows.select(
        F.lit(c).alias("cohort_day"),
        F.col("r.horizon").cast("int").alias("horizon"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("r.returned").cast("bigint").alias("returned"),
        F.try_divide(F.col("r.returned").cast("double"), F.col("cohort_size").cast("double")).alias("rate"),
    )


def cohort_rate_by_type(spark: SparkSession, tables_dir: str, cohort=COHORT_DAY) -> DataFrame:
    """``cohort_rate`` split by every subscriber type a cohort rider sent on the day."""
    c = as_date(cohort)
    trips = tables.trips(spark, tables_dir)
    flags = retention.cohort_flags(trips, tables.carried_snapshot(spark, tables_dir), c)
    members = flags.where(F.col("first_date") == F.lit(c))
    types = (
        trips.where((F.col("start_date") == F.lit(c)) & F.col("user_id").isNotNull())
        .select("user_id", "subscriber_type")
        .distinct()
    )
    per = types.join(members, "user_id")
    agg = per.groupBy("subscriber_type").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(f"hit_{n}").alias(f"ret_{n}") for n in HORIZONS],
    )
    rows = agg.select(
        "subscriber_type",
        "cohort_size",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("horizon"), F.col(f"ret_{n}").alias("returned")) for n in HORIZONS])
        ).alias("r"),
    )
    return rows.select(
        "subscriber_type",
        F.col("r.horizon").cast("int").alias("horizon"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("r.returned").cast("bigint").alias("returned"),
        (F.col("r.returned") / F.col("cohort_size")).cast("double").alias("rate"),
    )


def cohort_rate_by_first_station(spark: SparkSession, tables_dir: str, cohort=COHORT_DAY) -> DataFrame:
    """``cohort_rate`` split by the start station of each new rider's first trip on the day.

    The first trip is the rider's earliest trip filed on the cohort day
    (trips without a time last; ties broken by the smaller station id, a
    missing id last); riders whose first trip has no start station form the
    null group.
    """
    c = as_date(cohort)
    trips = tables.trips(spark, tables_dir)
    flags = retention.cohort_flags(trips, tables.carried_snapshot(spark, tables_dir), c)
    members = flags.where(F.col("first_date") == F.lit(c))
    first_station = (
        trips.where((F.col("start_date") == F.lit(c)) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min_by(
                "start_station_id",
                F.struct(
                    F.col("start_timestamp").isNull(),
                    "start_timestamp",
                    F.col("start_station_id").isNull(),
                    "start_station_id",
                ),
            ).alias("first_station_id")
        )
    )
    per = members.join(first_station, "user_id")
    agg = per.groupBy("first_station_id").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.sum(f"hit_{n}").alias(f"ret_{n}") for n in HORIZONS],
    )
    rows = agg.select(
        "first_station_id",
        "cohort_size",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("horizon"), F.col(f"ret_{n}").alias("returned")) for n in HORIZONS])
        ).alias("r"),
    )
    return rows.select(
        "first_station_id",
        F.col("r.horizon").cast("int").alias("horizon"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("r.returned").cast("bigint").alias("returned"),
        (F.col("r.returned") / F.col("cohort_size")).cast("double").alias("rate"),
    )


def chain_range(
    spark: SparkSession, tables_dir: str, first=RANGE_FIRST, last=RANGE_LAST
) -> DataFrame:
    """``chain`` of every cohort day in the range in one plan, with ``start_date``."""
    return retention.retention_backfill(
        tables.trips(spark, tables_dir), tables.carried_snapshot(spark, tables_dir), first, last
    )


def cohort_rate_range(
    spark: SparkSession, tables_dir: str, first=RANGE_FIRST, last=RANGE_LAST
) -> DataFrame:
    """``cohort_rate`` for every cohort day of the range; empty cohorts give size 0."""
    trips = tables.trips(spark, tables_dir)
    carried = tables.carried_snapshot(spark, tables_dir)
    members = retention.cohort_membership(trips, carried, first, last)
    flags = retention.backfill_flags(trips, carried, first, last)
    days = spark.createDataFrame([(d,) for d in date_range(first, last)], "start_date date")
    return retention.cohort_rates(members, flags, days)


def summaries_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duration summary of every filing day, with ``start_date``."""
    return durations.average_duration_by_day(tables.trips(spark, tables_dir))


