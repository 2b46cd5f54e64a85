"""How riders come back and which routes they keep to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date
from .tasks import dealt

PERIOD_DAYS = 7
HABIT_DAYS = 28

# Filing days whose windows are worked out at once.
DAYS_AT_ONCE = 64

ROUTE = ["user_id", "start_station_id", "end_station_id"]
HABIT = "day date, user_id string, start_station_id string, end_station_id string, route_trips long, trips long, share double"


def growth(trips: DataFrame, known_riders: DataFrame, first_day) -> DataFrame:
    """Per seven-day period from ``first_day``: riders new, retained, resurrected and lost.

    A rider is active in a period if a trip of theirs started in it, whenever it was
    filed. New riders are not in ``known_riders`` and never rode before. Trips collapse to
    one row per rider and period before anything else, so busy riders weigh no more than others.
    """
    first = F.lit(as_date(first_day))
    period = F.floor(F.datediff(F.to_date("start_timestamp"), first) / PERIOD_DAYS).cast("int").alias("period")
    timed = trips.where(F.col("start_timestamp").isNotNull())
    active = timed.where(F.col("user_id").isNotNull()).select("user_id", period).distinct()
    known = known_riders.select("user_id", F.lit(True).alias("known")).distinct()
    own = Window.partitionBy("user_id").orderBy("period")
    marked = active.join(known, "user_id", "left").select(
        "period", "known", F.lag("period").over(own).alias("before"), F.lead("period").over(own).alias("after")
    )
    counts = marked.groupBy("period").agg(
        F.count("*").alias("active"),
        F.count_if(F.col("before").isNull() & F.col("known").isNull()).alias("new_riders"),
        F.count_if((F.col("before") == F.col("period") - 1) & (F.col("period") > 0)).alias("retained"),
        F.count_if(F.col("after").isNull() | (F.col("after") > F.col("period") + 1)).alias("leaving"),
    )
    lost = counts.where("period >= 0").select((F.col("period") + 1).alias("period"), F.col("leaving").alias("churned"))
    last = timed.agg(F.max(period).alias("last")).where("last >= 0")
    every = last.select(F.explode(F.sequence(F.lit(0), "last")).alias("period"))
    joined = every.join(counts, "period", "left").join(lost, "period", "left").na.fill(0)
    return joined.select(
        F.date_add(first, F.col("period") * PERIOD_DAYS).alias("period_start"),
        "active",
        "new_riders",
        "retained",
        (F.col("active") - F.col("new_riders") - F.col("retained")).alias("resurrected"),
        "churned",
    )


def daily_route_counts(trips: DataFrame) -> DataFrame:
    """Trips per filing day, rider and route; trips without a rider or a station are left out."""
    return trips.dropna(subset=ROUTE).groupBy("start_date", *ROUTE).agg(F.count("*").alias("n"))


def favourite_routes(trips: DataFrame, days: int = HABIT_DAYS) -> DataFrame:
    """Per filing day and rider, the most used route of the trailing ``days`` days and its share.

    Daily counts are added up, never the trips again. Ties go to the lower station ids.
    Only the counts are shuffled: a rider's stand together in one task, which adds them up
    for every window they are in.
    """
    filed = sorted(row[0] for row in trips.select("start_date").distinct().collect())
    counts = dealt(daily_route_counts(trips), trips.count(), "user_id").sortWithinPartitions(*ROUTE)
    ends = np.array(filed, "datetime64[D]").astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for riders in whole_riders(batches):
            for at in range(0, len(ends), DAYS_AT_ONCE):
                yield from habits_on(riders, ends[at : at + DAYS_AT_ONCE], days).to_batches()

    return counts.select(*ROUTE, F.unix_date("start_date").alias("filed"), "n").mapInArrow(run, HABIT)


def starts(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Positions where a row differs from the one before in any of ``columns``."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for name in columns:
        codes = table[name].combine_chunks().dictionary_encode().indices.to_numpy()
        new[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def whole_riders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by rider, in tables that end where a rider does."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held and held[-1]["user_id"][-1] == table["user_id"][-1]:
            held.append(table)
            continue
        last = starts(table, ["user_id"])[-1]
        if held or last:
            yield pa.concat_tables([*held, table.slice(0, last)])
        held = [table.slice(last)]
    if held:
        yield pa.concat_tables(held)


def habits_on(counts: pa.Table, ends: np.ndarray, days: int) -> pa.Table:
    """Favourite routes in the windows that end on ``ends``, from daily counts sorted by rider and route."""
    first = starts(counts, ROUTE)
    route = np.repeat(np.arange(len(first)), np.diff([*first, len(counts)]))
    filed, n = counts["filed"].to_numpy(), counts["n"].to_numpy()
    # a count enters with the first window that holds its day and leaves after the last
    used = np.zeros((len(first), len(ends) + 1), np.int64)
    np.add.at(used, (route, np.searchsorted(ends, filed)), n)
    np.subtract.at(used, (route, np.searchsorted(ends, filed + days)), n)
    used = used.cumsum(axis=1)[:, :-1]

    rider = np.searchsorted(first, starts(counts, ["user_id"]))
    trips = np.add.reduceat(used, rider)
    # the lower of two equally used routes has the higher rank
    best = np.maximum.reduceat(used * len(first) + np.arange(len(first))[::-1, None], rider)
    who, day = np.nonzero(trips)
    most, rest = np.divmod(best[who, day], len(first))
    trips = trips[who, day]
    names = counts.select(ROUTE).take(first[len(first) - 1 - rest])
    return pa.table(
        {
            "day": pa.array(ends[day].astype(np.int32)).cast(pa.date32()),
            **{name: names[name] for name in ROUTE},
            "route_trips": most,
            "trips": trips,
            "share": most / trips,
        }
    )
