"""Cohort curves of new riders by calendar day and by week.

A new rider is a non-null id absent from the carried-in registry; its cohort
is the date of its earliest non-null trip start over all trips. Activity is
the calendar date of a trip's start, whatever day the trip was filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def new_rider_activity(trips: DataFrame, carried_ids: DataFrame) -> DataFrame:
    """Per new rider and active date: ``user_id, first_day, active_day``.

    Trips collapse to distinct (rider, date) pairs before anything else, so
    the rider holding most trips adds one row per active date.
    """
    days = (
        trips.where(F.col("user_id").isNotNull() & F.col("start_timestamp").isNotNull())
        .select("user_id", F.to_date("start_timestamp").alias("active_day"))
        .distinct()
    )
    firsts = days.groupBy("user_id").agg(F.min("active_day").alias("first_day"))
    new = firsts.join(carried_ids.select("user_id"), "user_id", "left_anti")
    return days.join(new, "user_id").select("user_id", "first_day", "active_day")


def daily_curve(activity: DataFrame, first, last, max_age: int = 14) -> DataFrame:
    """Share of each day's cohort active at ages 0 to ``max_age`` days.

    Only cohorts from ``first`` to ``last`` with at least one rider appear;
    ages past the data still appear with 0 active.
    """
    a = activity.where(F.col("first_day").between(F.lit(first), F.lit(last)))
    # rows are distinct (rider, date) pairs: a rider counts once per age, and
    # every rider has exactly one row on its first day
    sizes = a.where(F.col("active_day") == F.col("first_day")).groupBy("first_day").agg(
        F.count(F.lit(1)).alias("cohort_size")
    )
    active = (
        a.withColumn("age_days", F.datediff("active_day", "first_day"))
        .where(F.col("age_days").between(0, max_age))
        .groupBy("first_day", "age_days")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    grid = sizes.select("first_day", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(max_age))).alias("age_days"))
    return grid.join(active, ["first_day", "age_days"], "left").select(
        F.col("first_day").alias("cohort_day"),
        F.col("age_days").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce(F.col("active"), F.lit(0)) / F.col("cohort_size")).cast("double").alias("share"),
    )


def weekly_curve(activity: DataFrame, max_offset: int = 5) -> DataFrame:
    """Monday-to-Sunday cohorts and the share active in each of the next weeks."""
    weeks = activity.select(
        "user_id",
        F.date_trunc("week", F.col("first_day")).cast("date").alias("cohort_week"),
        F.date_trunc("week", F.col("active_day")).cast("date").alias("active_week"),
    )
    sizes = (
        activity.where(F.col("active_day") == F.col("first_day"))
        .groupBy(F.date_trunc("week", F.col("first_day")).cast("date").alias("cohort_week"))
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    )
    active = (
        weeks.withColumn("week_offset", (F.datediff("active_week", "cohort_week") / 7).cast("int"))
        .where(F.col("week_offset").between(0, max_offset))
        .groupBy("cohort_week", "week_offset")
        .agg(F.countDistinct("user_id").alias("active"))
    )
    grid = sizes.select(
        "cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("week_offset")
    )
    return grid.join(active, ["cohort_week", "week_offset"], "left").select(
        "cohort_week",
        F.col("week_offset").cast("int"),
        F.col("cohort_size").cast("bigint"),
        F.coalesce(F.col("active"), F.lit(0)).cast("bigint").alias("active"),
        (F.coalesce(F.col("active"), F.lit(0)) / F.col("cohort_size")).cast("double").alias("share"),
    )


def return_curve(trips: DataFrame, carried_ids: DataFrame, last_day, max_age: int = 7) -> DataFrame:
    """Per weekly cohort of new riders, the share back within 1 to ``max_age`` days, as known on ``last_day``.

    Young cohorts have not been watched for all those days. So each age only counts riders
    who could be seen at it and had not returned before (``at_risk``), and the share
    multiplies up what each age lost (the Kaplan-Meier estimate). For a cohort watched in
    full it is the plain share. Riders are counted by fate before they spread over ages.
    """
    last = F.lit(last_day)
    known = trips.where((F.col("start_date") <= last) & (F.to_date("start_timestamp") <= last))
    days = new_rider_activity(known, carried_ids)
    later = F.when(F.col("active_day") > F.col("first_day"), F.datediff("active_day", "first_day"))
    fates = (
        days.groupBy("user_id", "first_day").agg(F.min(later).alias("age"))
        .groupBy(
            F.trunc("first_day", "week").alias("cohort_week"),
            F.least(F.lit(max_age), F.datediff(last, "first_day")).alias("watched"),
            F.when(F.col("age") <= max_age, F.col("age")).alias("age"),
        )
        .agg(F.count("*").alias("riders"))
    )
    ages = (
        fates.where("watched > 0")
        .withColumn("age_days", F.explode(F.sequence(F.lit(1), F.least("watched", "age"))))
        .groupBy("cohort_week", "age_days")
        .agg(
            F.sum("riders").alias("at_risk"),
            F.sum(F.when(F.col("age") == F.col("age_days"), F.col("riders")).otherwise(0)).alias("returned"),
        )
    )
    so_far = Window.partitionBy("cohort_week").orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0)
    return ages.withColumn("returned_share", 1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far))
