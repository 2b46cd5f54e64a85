"""Trip counts for dashboards and for the public."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import partitions, storage

ROUTE = ["start_station_id", "end_station_id"]


def report_cube(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips, riders and mean duration per week, city and rider type, with every subtotal.

    A label that a row sums over is null there. Trips first collapse to one row per rider
    and combination of labels. A total counts a rider in the first of the rider's rows that
    it covers, so totals are sums of the finest rows and no rider is held once per grouping.
    """
    city = stations.select(F.col("station_id").alias("start_station_id"), "city")
    kind = F.initcap(F.trim("subscriber_type"))
    labels = ["week", "city", "rider_type"]
    labelled = trips.join(city, "start_station_id", "left").select(
        F.trunc("start_date", "week").alias("week"),
        F.coalesce("city", F.lit("unknown")).alias("city"),
        F.when(kind.isin("Subscriber", "Customer"), kind).otherwise("other").alias("rider_type"),
        "user_id",
        "duration_sec",
    )
    riders = labelled.groupBy(*labels, "user_id").agg(
        F.count("*").alias("n"), F.sum("duration_sec").alias("seconds"), F.count("duration_sec").alias("timed")
    )
    # Sorted by the labels, a row that shares fewer than k leading labels with the rider's row
    # before it is the rider's first in the total of those k. Three orders cover all totals.
    counts = {0: F.count("user_id")}
    for i in range(len(labels)):
        order = labels[i:] + labels[:i]
        w = Window.partitionBy("user_id").orderBy(*order)
        differs = [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in order[:2]]
        shared = F.when(F.lag(F.lit(True)).over(w).isNull(), -1).when(differs[0], 0).when(differs[1], 1).otherwise(2)
        riders = riders.withColumn(f"shared_{i}", shared)
        for k in range(1 if i else 0, len(labels)):
            # as grouping_id() numbers it: a bit for each label that is left out
            total = int("".join("0" if c in order[:k] else "1" for c in labels), 2)
            counts[total] = F.count(F.when(F.col(f"shared_{i}") < k, F.col("user_id")))
    cells = riders.groupBy(*labels).agg(
        *[F.sum(c).alias(c) for c in ("n", "seconds", "timed")], *[n.alias(f"riders_{x}") for x, n in counts.items()]
    )
    return cells.cube(*labels).agg(
        F.sum("n").alias("trips"),
        F.coalesce(*[F.when(F.grouping_id() == x, F.sum(f"riders_{x}")) for x in counts]).alias("riders"),
        F.try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_duration_sec"),
    )


def safe_route_counts(trips: DataFrame, least_riders: int = 5) -> DataFrame:
    """Weekly trips per route, coarser where fewer than ``least_riders`` riders would stand behind a count.

    Trips of rare routes are counted by start station, what is then still rare for the week
    as a whole, and the rest is left out. A station that a row does not tell is null.
    ``riders`` is the number of riders behind each row. Every trip counts once at most.
    """
    week = F.trunc(F.to_date("start_timestamp"), "week").alias("week")
    timed = trips.where(F.col("start_timestamp").isNotNull()).distinct()
    rest = timed.groupBy(week, *ROUTE, "user_id").agg(F.count("*").alias("n"))
    levels = []
    for told in (ROUTE, ROUTE[:1], []):
        # one row per rider and group: riders can be counted as they are, and each level
        # starts from what the one before has left over instead of all trips
        rest = storage.stored(trips.sparkSession, rest, "group-riders")
        groups = rest.dropna(subset=told) if told else rest
        safe = groups.groupBy("week", *told).agg(F.sum("n").alias("trips"), F.count("user_id").alias("riders"))
        safe = storage.stored(trips.sparkSession, safe.where(F.col("riders") >= least_riders), "safe-groups")
        hidden = [F.lit(None).cast("string").alias(c) for c in ROUTE if c not in told]
        levels.append(safe.select("*", *hidden).select("week", *ROUTE, "trips", "riders"))
        left = rest.join(safe.select("week", *told), ["week", *told], "left_anti")
        rest = left.groupBy("week", *told[:-1], "user_id").agg(F.sum("n").alias("n"))
    return reduce(DataFrame.unionByName, levels)


def publish(spark: SparkSession, counts: DataFrame, root: str, least_riders: int = 5) -> DataFrame:
    """Write ``safe_route_counts`` as a release partitioned by week, and return what was written.

    Nothing is written if any row stands for fewer than ``least_riders`` riders. Weeks of an
    earlier release under ``root`` are replaced, also those that have no rows any more.
    """
    staged = storage.stored(spark, counts, "release")
    if not staged.where(F.coalesce(F.col("riders") < least_riders, F.lit(True))).isEmpty():
        raise ValueError(f"a row stands for fewer than {least_riders} riders; nothing was published")
    release = staged.drop("riders")
    weeks = [row[0] for row in release.select("week").distinct().collect()]
    earlier = partitions.stored_days(spark, root, "week")
    partitions.write_partitioned(release, root, {*weeks, *earlier}, weeks, partition_col="week")
    return spark.read.schema(release.schema).parquet(root).select(*release.columns) if weeks else release
