"""Approximate answers from mergeable sketches.

Distinct riders use HyperLogLog sketches (Spark's ``hll_sketch_agg``): each
day's sketch is a small binary value that merges with others by union, so a
week or a month of distinct riders comes from the stored daily sketches
without rereading trips. Quantiles use Spark's ``percentile_approx``
(Greenwald-Khanna summaries merged across tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stations import ROUTE, route_counts

# log2 of the number of HLL buckets; 12 gives about 1.6% standard error.
HLL_LG_K = 12


def daily_rider_sketches(trips: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per filing day, an HLL sketch of the distinct non-null rider ids.

    The sketch skips null ids, so a day with only null ids still has a row
    (an empty sketch, estimate 0).
    """
    return trips.groupBy("start_date").agg(F.hll_sketch_agg("user_id", lg_k).alias("riders_sketch"))


def estimate(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """Union the sketches of each group and estimate its distinct count."""
    merged = sketches.groupBy(*group_cols).agg(F.hll_union_agg("riders_sketch").alias("riders_sketch"))
    return merged.select(
        *group_cols, F.hll_sketch_estimate("riders_sketch").cast("double").alias("approx_riders")
    )


def approx_daily_riders(trips: DataFrame) -> DataFrame:
    """Approximate distinct riders per filing day."""
    return daily_rider_sketches(trips).select(
        "start_date", F.hll_sketch_estimate("riders_sketch").cast("double").alias("approx_riders")
    )


def approx_riders_per_station(trips: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct riders starting at each station over all trips."""
    return (
        trips.where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_riders"))
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per route.

    The rank error is at most ``1 / accuracy`` of the route's count; the
    count itself is exact.
    """
    q = F.percentile_approx("duration_sec", [0.5, 0.9], accuracy)
    return (
        trips.where(
            F.col("start_station_id").isNotNull()
            & F.col("end_station_id").isNotNull()
            & F.col("duration_sec").isNotNull()
        )
        .groupBy(*ROUTE)
        .agg(F.count(F.lit(1)).alias("n_durations"), q.alias("q"))
        .select(*ROUTE, "n_durations", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_routes(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all routed trips, with their counts.

    Route counts combine map-side, so the shuffle holds one row per route
    per task; the total is a scalar subquery evaluated once, not a join.
    """
    counts = route_counts(trips)
    total = counts.agg(F.sum("n_trips")).scalar()
    # compare n >= share * total in integers (share in ten-thousandths)
    scaled = int(round(share * 10000))
    return counts.where(F.col("n_trips") * F.lit(10000) >= F.lit(scaled) * total).select(
        *ROUTE, F.col("n_trips").cast("double").alias("est_trips")
    )
