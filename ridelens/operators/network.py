"""How much the network of trips depends on each station: a weighted PageRank.

With damping ``d`` the ranks are proportional to ``x = 1 + d P x``, where ``P`` sends a
station's weight along its trips. So ``x`` is a sum of ever smaller steps, each of which is
the last one sent on once more, and stations without departures need no special care. If
every station's step is between ``low`` and ``high`` times its last one, that holds for all
later steps, too. This bounds what is still missing, station by station, and ends the sum
early. In any network, all that is missing is at most ``d / (1 - d)`` times the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import stored

DAMPING = 0.85

# Largest relative error of a station's weight.
TOLERANCE = 2e-4

# Steps computed in one plan, between looks at the bounds.
STEPS = 12


def route_shares(trips: DataFrame) -> DataFrame:
    """``origin, target, share``: where a station's trips with two known ends go, as shares."""
    routes = (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("origin"), F.col("end_station_id").alias("target"))
        .count()
    )
    leaving = routes.groupBy("origin").agg(F.sum("count").alias("leaving"))
    return routes.join(leaving, "origin").select("origin", "target", (F.col("count") / F.col("leaving")).alias("share"))


def station_ranks(trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``station_id, rank`` for every station id at either end of a trip; ranks sum to one.

    Trips are first counted per route. All later work is on routes and stations, and the
    state between plans is kept in the shared checkpoint folder. No trips give no rows.
    """
    spark = trips.sparkSession
    shares = route_shares(trips).withColumn("own", F.lit(0.0))
    # a link of each station to itself carries along what the station has already
    both = shares.select(F.explode(F.array("origin", "target")).alias("origin")).distinct()
    itself = both.select("origin", F.col("origin").alias("target"), F.lit(0.0).alias("share"), F.lit(1.0).alias("own"))
    links = stored(spark, shares.unionByName(itself), "links")
    state = links.where("own = 1").select("origin", F.lit(1.0).alias("weight"), F.lit(1.0).alias("step"))
    while True:
        for _ in range(STEPS):
            sent = F.sum(F.col("step") * F.col("share")) * damping
            state = (
                links.join(state, "origin")
                .groupBy(F.col("target").alias("origin"))
                .agg((F.sum(F.col("weight") * F.col("own")) + sent).alias("weight"), sent.alias("step"), F.sum(F.col("step") * F.col("own")).alias("last"))
            )
        state = stored(spark, state, "ranks")
        # A station without a last step gets no later ones either.
        ratio = F.when(F.col("last") > 0, F.col("step") / F.col("last"))
        found = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("step") / F.col("weight")), F.sum("step")).first()
        low, high, largest, left = (value or 0.0 for value in found)
        least = most = low / (1 - low) if low < 1 else 0.0
        if high < 1 and (high / (1 - high) - least) * largest <= tolerance:
            most = high / (1 - high)
            break
        if left * damping / (1 - damping) <= tolerance:
            break
    whole = state.select(F.col("origin").alias("station_id"), (F.col("weight") + F.col("step") * (least + most) / 2).alias("weight"))
    total = whole.agg(F.sum("weight")).first()[0]
    return whole.select("station_id", (F.col("weight") / F.lit(total)).alias("rank"))
