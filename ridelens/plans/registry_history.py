"""The rider registry kept as changes: a day adds only riders who are new or first seen earlier than known.

Changes lie in one partition per day, ``valid_from=yyyy-MM-dd``. A rider's time only ever
moves earlier, so a day's snapshot is the earliest time per rider over all changes up to
that day, and no full copy per day is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_range, shift
from ..operators import registry
from ..schemas import USERS
from ..sources import partitions, storage
from .restatement import of_riders

VALID_FROM = "valid_from"


def start(carried: DataFrame, root: str, day) -> None:
    """Begin a history with the snapshot as of ``day``."""
    partitions.write_day(registry.first_seen(carried), root, day, partition_col=VALID_FROM)


def changes(spark: SparkSession, root: str, last) -> DataFrame:
    """Every stored change up to ``last``: ``user_id, first_timestamp, valid_from``."""
    return partitions.read_range(spark, root, "1970-01-01", last, USERS, partition_col=VALID_FROM)


def snapshot(spark: SparkSession, root: str, day) -> DataFrame:
    """The registry as of ``day``, read from the history."""
    return registry.first_seen(changes(spark, root, day))


def record(spark: SparkSession, root: str, trips: DataFrame, first, last) -> None:
    """Add the filing days from ``first`` to ``last``, in one job; a daily run passes the same day twice.

    Only riders of those days are looked up, and only new or changed entries are written.
    The days' own partitions are replaced and never read, so a repeated run changes nothing.
    Days are recorded in order: after a correction, record all later days again too.
    """
    a, b = as_date(first), as_date(last)
    filed = trips.where(F.col("start_date").between(F.lit(a), F.lit(b)))
    known = of_riders(snapshot(spark, root, shift(a, -1)), filed.select("user_id").distinct())
    timeline = registry.registry_timeline(known, filed, a, b).where(F.col("start_date") >= F.lit(a))
    moved = F.col("is_new") | ~F.col("first_timestamp").eqNullSafe(F.col("previous_first"))
    new = timeline.where(moved).select("user_id", "first_timestamp", F.col("start_date").alias(VALID_FROM))
    partitions.write_partitioned(
        storage.stored(spark, new, "registry-changes"), root, date_range(a, b), partition_col=VALID_FROM
    )


def versions(spark: SparkSession, root: str, last) -> DataFrame:
    """Each rider's successive times with the days they held: ``valid_to`` is null for the current one."""
    own = Window.partitionBy("user_id").orderBy(VALID_FROM)
    return changes(spark, root, last).select(
        "user_id", "first_timestamp", VALID_FROM, F.date_sub(F.lead(VALID_FROM).over(own), 1).alias("valid_to")
    )
