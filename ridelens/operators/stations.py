"""Station and route views: names, unknown ids, flow balance, busiest routes, durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUTE = ["start_station_id", "end_station_id"]


def with_station_names(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Summary rows plus the start and end station names (null when unknown).

    Station ids are unique in the station table, so the joins never add rows.
    """
    names = stations.select("station_id", "name")
    s = names.select(F.col("station_id").alias("_s"), F.col("name").alias("start_station_name"))
    e = names.select(F.col("station_id").alias("_e"), F.col("name").alias("end_station_name"))
    cols = summary.columns
    return (
        summary.join(s, summary["start_station_id"] == s["_s"], "left")
        .join(e, summary["end_station_id"] == e["_e"], "left")
        .select(*cols, "start_station_name", "end_station_name")
    )


def unknown_station_use(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per non-null station id missing from the station table and role, its trip count.

    Trips are counted per (id, role) first, so the anti-join sees one row
    per distinct id instead of one per trip.
    """
    uses = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit("start").alias("role")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit("end").alias("role")),
            )
        ).alias("u")
    ).select("u.station_id", "u.role")
    counts = (
        uses.where(F.col("station_id").isNotNull())
        .groupBy("station_id", "role")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )
    return counts.join(stations.select("station_id"), "station_id", "left_anti")


def flow_balance(trips: DataFrame) -> DataFrame:
    """Per filing day and station: departures, arrivals and net bikes gained."""
    moves = trips.select(
        "start_date",
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("m"),
    ).select("start_date", "m.station_id", "m.dep", "m.arr")
    return (
        moves.where(F.col("station_id").isNotNull())
        .groupBy("start_date", "station_id")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def route_counts(trips: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trips per route (non-null start and end id), optionally per extra keys."""
    keys = list(by or []) + ROUTE
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def top_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest routes of each filing day, ranked without gaps.

    Ties break on the station ids in code-point order, so ranks are unique.
    The rank filter lets Spark keep only the top rows of each day per task
    before the window's shuffle.
    """
    counts = route_counts(trips, ["start_date"])
    w = Window.partitionBy("start_date").orderBy(
        F.col("n_trips").desc(), F.col("start_station_id").asc(), F.col("end_station_id").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("start_date", F.col("rank").cast("int"), *ROUTE, "n_trips")
    )


def duration_percentiles(trips: DataFrame, fractions=(0.5, 0.9)) -> DataFrame:
    """Exact nearest-rank percentiles of duration per route.

    The value at fraction ``p`` is the smallest duration ``v`` with at least
    ``p`` of the route's non-null durations at or below ``v``. Durations are
    first counted per distinct value, so a route with millions of trips
    becomes one row per distinct duration; a running count over those rows
    then finds each rank without sorting the raw trips.
    """
    routed = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    values = (
        routed.where(F.col("duration_sec").isNotNull())
        .groupBy(*ROUTE, "duration_sec")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    w = Window.partitionBy(*ROUTE).orderBy("duration_sec")
    totals = Window.partitionBy(*ROUTE)
    ranked = values.withColumn(
        "upto", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).withColumn("n", F.sum("c").over(totals))
    picks = []
    for p in fractions:
        pct = int(round(p * 100))
        # ceil(pct * n / 100) in integer arithmetic, free of float rounding
        need = F.expr(f"(n * {pct} + 99) div 100")
        picks.append(F.min(F.when(F.col("upto") >= need, F.col("duration_sec"))).alias(_pname(p)))
    per_route = ranked.groupBy(*ROUTE).agg(F.max("n").cast("bigint").alias("n_durations"), *picks)
    routes = routed.select(*ROUTE).distinct()
    return routes.join(per_route, ROUTE, "left").select(
        *ROUTE,
        F.coalesce(F.col("n_durations"), F.lit(0)).cast("bigint").alias("n_durations"),
        *[F.col(_pname(p)) for p in fractions],
    )


# Seconds from now to the end of the calendar (year 9999), about; no duration can be longer.
LONGEST = 2.5e11


def stock_needs(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Per date and station, bikes and free docks needed at midnight to serve every trip.

    Each trip takes a bike at its start and brings one when it ends, perhaps on a later
    date. Movements are added up per second before the running balance is taken, so a
    busy station has at most one row per second of the day. A trip whose duration is no
    number, or so long that its end lies beyond the calendar, is left out.
    """
    used = trips.dropna(subset=["start_timestamp", "start_station_id", "end_station_id"]).distinct()
    used = used.where(F.col("duration_sec").between(0, LONGEST))
    ends = F.col("start_timestamp") + F.make_dt_interval(secs=F.col("duration_sec"))
    taken = F.struct(F.col("start_station_id").alias("station_id"), F.col("start_timestamp").alias("at"), F.lit(-1).alias("bikes"))
    brought = F.struct(F.col("end_station_id").alias("station_id"), ends.alias("at"), F.lit(1).alias("bikes"))
    moves = used.select(F.inline(F.array(taken, brought))).groupBy("station_id", "at").agg(F.sum("bikes").alias("bikes"))
    so_far = Window.partitionBy("day", "station_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    balance = moves.withColumn("day", F.to_date("at")).withColumn("balance", F.sum("bikes").over(so_far))
    needs = balance.groupBy("day", "station_id").agg(
        F.greatest(F.lit(0), -F.min("balance")).alias("bikes_needed"),
        F.greatest(F.lit(0), F.max("balance")).alias("free_docks_needed"),
    )
    docks = stations.select("station_id", "dock_count")
    return needs.join(docks, "station_id", "left").select("day", "station_id", "bikes_needed", "free_docks_needed", "dock_count")


def _pname(p: float) -> str:
    return f"p{int(round(p * 100))}"


def utilisation(flow: DataFrame, stations: DataFrame) -> DataFrame:
    """Per filing day and known station: bike movements per dock.

    ``flow`` is ``flow_balance`` output. ``turnover`` is departures plus
    arrivals divided by the station's dock count (null for a station with no
    docks). Unknown station ids have no dock count and are left out.
    """
    docks = stations.select("station_id", "dock_count")
    return flow.join(docks, "station_id").select(
        "start_date",
        "station_id",
        "departures",
        "arrivals",
        F.col("dock_count").cast("int").alias("dock_count"),
        F.try_divide(
            (F.col("departures") + F.col("arrivals")).cast("double"), F.col("dock_count").cast("double")
        ).alias("turnover"),
    )
