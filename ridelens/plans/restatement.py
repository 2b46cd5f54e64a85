"""Trips that arrive for a day long past, and the stored outputs that change with them.

Only the riders of the added trips can have other rows than before: in the summary of
the day, in every registry snapshot from that day on, and in the retention of cohorts up
to seven days older. Their rows are worked out anew and compared with the stored ones.
A partition is written again only if a row of it changed; other riders' rows are copied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date, date_range, shift
from ..operators import durations, registry, retention
from ..schemas import HORIZONS, KEYS, RETENTION, SUMMARY, TRIPS, USERS
from ..sources import partitions, storage
from . import jobs

# Averages that differ by less than this share are equal: sums may add up in another order.
SAME_AVERAGE = 1e-9


def of_riders(rows: DataFrame, riders: DataFrame, inside: bool = True) -> DataFrame:
    """The rows whose rider is among ``riders``, or is not; a null id is an id like others."""
    named = riders.select(F.col("user_id").alias("_rider"))
    return rows.join(named, F.col("user_id").eqNullSafe(F.col("_rider")), "left_semi" if inside else "left_anti")


def changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``start_date`` with any difference: rows of ``new`` that ``old`` lacks (``changed_rows``), and growth.

    ``more_rows`` is by how many rows ``new`` is longer. ``keys`` and the day name a row on either side; nulls are equal to nulls.
    """
    values = [c for c in new.columns if c not in (*keys, "start_date")]

    def side(name: str):
        return F.max(F.when(F.col("_side") == name, F.struct(F.lit(True).alias("is_there"), *values))).alias(name)

    both = old.withColumn("_side", F.lit("old")).unionByName(new.withColumn("_side", F.lit("new")))
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in values if c != "avg_duration_sec"]
    if "avg_duration_sec" in values:
        a, b = F.col("old.avg_duration_sec"), F.col("new.avg_duration_sec")
        close = F.abs(a - b) <= SAME_AVERAGE * F.greatest(F.abs(a), F.abs(b))
        same.append(a.eqNullSafe(b) | F.coalesce(close, F.lit(False)))
    alike = reduce(lambda x, y: x & y, same, F.col("old").isNotNull() & F.col("new").isNotNull())
    return (
        both.groupBy("start_date", *keys).agg(side("old"), side("new"))
        .where(~alike)
        .groupBy("start_date")
        .agg(F.count("new").alias("changed_rows"), (F.count("new") - F.count("old")).alias("more_rows"))
    )


def replace_rows(stored: DataFrame, new: DataFrame, riders: DataFrame, root: str, sizes: dict, fmt: str) -> None:
    """Write the partitions of the days in ``sizes`` again: ``new`` for ``riders``, the stored rows for all others.

    ``sizes`` has the rows that each day will hold. Stored rows are copied file by file, not shuffled.
    """
    days = sorted(sizes)
    kept = of_riders(stored.where(F.col("start_date").isin(days)), riders, inside=False)
    rows = kept.unionByName(new.where(F.col("start_date").isin(days)).select(*kept.columns))
    partitions.write_partitioned(rows, root, days, [d for d in days if sizes[d]], fmt=fmt, gather=False)


def restate_day(spark: SparkSession, wh: jobs.Warehouse, day, added: DataFrame, first, last) -> DataFrame:
    """Add a second source's trips to filing day ``day`` and bring the outputs of ``first`` to ``last`` up to date.

    ``added`` has the trip columns. It replaces what an earlier run added for the day, so
    a repeated run adds nothing twice, and it is stored last, so a run that stopped can be
    started again. Returns one row per partition that changed: ``output``,
    ``partition_date``, ``row_count`` (its rows now) and ``changed_rows`` (those it did not
    hold before). The result is read from files and does not change with later runs.
    """
    d, a, b = as_date(day), as_date(first), as_date(last)
    oldest = max(a, shift(d, -max(HORIZONS)))
    added = added.select(*TRIPS.fieldNames()).where(F.col("start_date") == F.lit(d))
    earlier = jobs.read_added(spark, wh, [d])
    # the riders of one day's late trips are few beside the rows of all stored days, which
    # would otherwise be shuffled to meet them
    riders = F.broadcast(storage.stored(spark, added.select("user_id").union(earlier.select("user_id")).distinct(), "riders"))

    span = date_range(oldest, b)
    others = jobs.read_added(spark, wh, [x for x in span if x != d])
    delivered = jobs.read_delivered(spark, wh, oldest, b)
    # each of the five outputs needs these riders' trips, summaries and returns: every table
    # of the warehouse is searched for them once
    trips = storage.stored(spark, of_riders(delivered.unionByName(others).unionByName(added), riders), "rider-trips")

    def stored(root, schema, start):
        return partitions.read_range(spark, root, start, b, schema, fmt=wh.output_format)

    before = storage.stored(spark, of_riders(jobs.read_snapshot(spark, wh, shift(oldest, -1)), riders), "rider-snapshot")
    snapshots = registry.daily_snapshots(before, trips, oldest, b).withColumnRenamed("snapshot_date", "start_date")
    summary = durations.average_duration(trips.where(F.col("start_date") == F.lit(d))).withColumn("start_date", F.lit(d))
    summaries = of_riders(stored(wh.summary, SUMMARY, oldest).where(F.col("start_date") != F.lit(d)), riders).unionByName(summary)
    summaries = storage.stored(spark, summaries, "rider-summaries")
    flags = storage.stored(spark, retention.backfill_flags(trips, before, oldest, b), "rider-returns")
    outputs = [
        ("summary", wh.summary, SUMMARY, KEYS, d, summary),
        ("registry", wh.registry, USERS, ["user_id"], d, snapshots.where(F.col("start_date") >= F.lit(d))),
    ]
    for n in HORIZONS:
        cohorts = summaries.where(F.col("start_date") <= F.lit(shift(b, -n)))
        outputs.append((f"retention_{n}", wh.stage_root(n), RETENTION, KEYS, oldest, retention.stage_rows(cohorts, flags, n)))

    report = []
    for name, root, schema, keys, start, new in outputs:
        kept = storage.fresh_location(spark, f"new-{name}")
        new.select(*schema.fieldNames(), "start_date").write.parquet(kept)
        new, old = spark.read.parquet(kept), stored(root, schema, start)
        if name == "summary":
            old = old.where(F.col("start_date") == F.lit(d))
        changed = {r.start_date: r for r in changes(of_riders(old, riders), new, keys).collect()}
        if changed:
            held = dict(old.where(F.col("start_date").isin(sorted(changed))).groupBy("start_date").count().collect())
            sizes = {x: held.get(x, 0) + r.more_rows for x, r in changed.items()}
            replace_rows(old, new, riders, root, sizes, wh.output_format)
            report += [(name, x, sizes[x], changed[x].changed_rows) for x in sorted(changed)]
    staged = storage.fresh_location(spark, "added")
    added.write.parquet(staged)
    partitions.write_day(spark.read.schema(TRIPS).parquet(staged), wh.added, d)
    return spark.createDataFrame(report, "output string, partition_date date, row_count long, changed_rows long")
