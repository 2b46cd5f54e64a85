"""Average trip duration per rider and route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import KEYS
from .tasks import dealt

# Rows of one filing day that are averaged together, about.
ROWS_PER_PART = 250_000


def average_duration(trips: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per exact key combination with ``avg_duration_sec``.

    Keys compare exactly (case and blanks count) and null is a key value of
    its own. Null durations are skipped, so a group of only nulls averages to
    null; repeated rows count each time. Spark aggregates partially before
    the shuffle, so a rider with a huge share of the trips sends one partial
    row per input partition, not one per trip.
    """
    keys = list(KEYS if keys is None else keys)
    return trips.groupBy(*keys).agg(F.avg("duration_sec").alias("avg_duration_sec"))


def average_duration_by_day(trips: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``average_duration`` for every filing day at once, ``start_date`` last.

    A day is dealt to few tasks, so its rows can be written to few files as they are.
    """
    keys = list(KEYS if keys is None else keys)
    size, largest = trips.groupBy("start_date").count().agg(F.sum("count"), F.max("count")).first()
    part = F.pmod(F.xxhash64(*keys), F.lit(1 + (largest or 0) // ROWS_PER_PART)).alias("_part")
    rows = dealt(trips.select(*keys, "start_date", "duration_sec", part), size or 0, "start_date", "_part")
    return average_duration(rows, ["start_date", "_part"] + keys).select(
        *keys, "avg_duration_sec", "start_date"
    )
