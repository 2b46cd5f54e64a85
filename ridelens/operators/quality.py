"""Data-quality views of the trips: repeats, lateness and values to flag.

None of these change the daily jobs' results; they describe the input so a
team can see re-deliveries, late filings and odd values per filing day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import TRIPS
from .joins import skew_aware_lookup
from .tasks import dealt

TRIP_ROW = TRIPS.fieldNames()

# Equal trips agree in these, and few others do.
TRIP_MARK = ["start_date", "user_id", "start_timestamp", "start_station_id", "end_station_id"]

# A trip longer than one day is flagged as suspicious.
SECONDS_PER_DAY = 86400


def drop_repeats(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row (all eight columns, nulls equal to nulls).

    Most rows are distinct, so they are dealt to tasks of bounded size first.
    """
    return dealt(trips.select(*TRIP_ROW), trips.count(), *TRIP_MARK).distinct()


def clean_history(trips: DataFrame) -> DataFrame:
    """Trips from any sources with text tidied, each distinct one once, and its number of ``copies``.

    Text loses blanks at its ends and is null if nothing is left; the two known rider
    types get one spelling. Everything else stays as it is.
    """
    columns = []
    for field in TRIPS.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            value = F.nullif(F.trim(value), F.lit(""))
        if field.name == "subscriber_type":
            for usual in ("Subscriber", "Customer"):
                value = F.when(F.lower(value) == usual.lower(), usual).otherwise(value)
        columns.append(value.alias(field.name))
    return dealt(trips.select(*columns), trips.count(), *TRIP_MARK).groupBy(*TRIP_ROW).agg(F.count("*").alias("copies"))


def repeat_report(trips: DataFrame) -> DataFrame:
    """Per filing day: rows, distinct rows and how many rows repeat another."""
    per_row = dealt(trips.select(*TRIP_ROW), trips.count(), *TRIP_MARK).groupBy(*TRIP_ROW).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("start_date")
        .agg(
            F.sum("copies").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        )
        .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
    )


def lateness_report(trips: DataFrame) -> DataFrame:
    """Per filing day and days late (filing day minus trip date), the trip count."""
    late = F.datediff(F.col("start_date"), F.to_date("start_timestamp")).alias("days_late")
    return trips.groupBy("start_date", late).agg(F.count(F.lit(1)).alias("n_trips"))


def active_riders(trips: DataFrame) -> DataFrame:
    """Per filing day: trips (repeats counted) and distinct non-null riders."""
    return trips.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("user_id").alias("active_riders"),
    )


def value_flags(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per filing day, counts of rows with values a daily job should flag.

    The station check joins the two station ids against the station table;
    that table is a dimension bounded by the size of the fleet, so Spark can
    broadcast it once its size is measured.
    """
    known = stations.select(F.col("station_id").alias("_sid"), F.lit(True).alias("_known"))
    s = known.select(F.col("_sid").alias("_start"), F.col("_known").alias("_start_known"))
    e = known.select(F.col("_sid").alias("_end"), F.col("_known").alias("_end_known"))
    flagged = (
        trips.join(s, trips["start_station_id"] == s["_start"], "left")
        .join(e, trips["end_station_id"] == e["_end"], "left")
    )
    unknown_start = F.col("start_station_id").isNotNull() & F.col("_start_known").isNull()
    unknown_end = F.col("end_station_id").isNotNull() & F.col("_end_known").isNull()
    d = F.col("duration_sec")

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return flagged.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n(F.col("user_id").isNull()).alias("n_null_user"),
        n(d.isNull()).alias("n_null_duration"),
        n(d <= 0).alias("n_nonpositive_duration"),
        n(d > SECONDS_PER_DAY).alias("n_over_day_duration"),
        n(F.col("start_timestamp").isNull()).alias("n_null_timestamp"),
        n(unknown_start | unknown_end).alias("n_unknown_station"),
        n(F.to_date("start_timestamp") < F.col("start_date")).alias("n_late"),
    )


def rider_kind(col: str = "subscriber_type"):
    """Subscriber type folded to ``subscriber`` / ``customer`` (trimmed, lower case)."""
    return F.lower(F.trim(F.col(col)))


def conversions(trips: DataFrame) -> DataFrame:
    """Riders who first rode as customers and later rode as subscribers.

    One row per converted rider: ``user_id``, ``first_customer`` (earliest
    trip start as a customer), ``converted_at`` (earliest subscriber trip
    start after it) and ``days_to_convert`` in calendar days. Type variants
    (case, trailing blanks) count as the same type. The first step is a
    per-rider minimum (combined map-side); the second joins only the
    subscriber trips to that one row per rider, spreading a very active
    rider's trips over several tasks.
    """
    kind = rider_kind()
    timed = trips.where(F.col("user_id").isNotNull() & F.col("start_timestamp").isNotNull())
    firsts = timed.groupBy("user_id").agg(
        F.min("start_timestamp").alias("first_trip"),
        F.min(F.when(kind == "customer", F.col("start_timestamp"))).alias("first_customer"),
    ).where(F.col("first_customer") == F.col("first_trip"))
    subs = timed.where(kind == "subscriber").select("user_id", "start_timestamp")
    later = skew_aware_lookup(subs, firsts.select("user_id", "first_customer"), "user_id", "inner").where(
        F.col("start_timestamp") > F.col("first_customer")
    )
    return later.groupBy("user_id", "first_customer").agg(
        F.min("start_timestamp").alias("converted_at")
    ).withColumn(
        "days_to_convert", F.datediff(F.to_date("converted_at"), F.to_date("first_customer"))
    )


def conversions_by_day(trips: DataFrame) -> DataFrame:
    """Per calendar day of conversion: riders converted and their mean days to convert."""
    return conversions(trips).groupBy(F.to_date("converted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("converted"),
        F.avg("days_to_convert").alias("avg_days_to_convert"),
    )
