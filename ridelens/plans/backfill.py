"""Range jobs: many days computed in one plan and written as date partitions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date, date_range, day_label, shift
from ..operators import durations, registry, retention
from ..schemas import HORIZONS, RETENTION, SUMMARY, USERS
from ..sources import files, partitions, storage
from .jobs import Warehouse, seed_registry

# Days written side by side where each day is a job of its own.
DAYS_AT_ONCE = 8


def _each_day(write, days: list) -> None:
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        list(pool.map(write, days))


def _filing_days(trips: DataFrame, first, last) -> list:
    """Filing days with trips in the range (one small row per day)."""
    rows = (
        trips.where(F.col("start_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
        .select("start_date")
        .distinct()
        .collect()
    )
    return [r[0] for r in rows]


def write_summaries(trips: DataFrame, root: str, first, last, fmt: str = "parquet") -> list[str]:
    """Write the duration summary of every filing day in the range, one partition each.

    One aggregation over the range keyed by the five keys and the filing
    day; partitions of days without trips are written empty.
    """
    a, b = as_date(first), as_date(last)
    inside = trips.where(F.col("start_date").between(F.lit(a), F.lit(b)))
    rows = durations.average_duration_by_day(inside)
    return partitions.write_partitioned(
        rows, root, date_range(a, b), _filing_days(trips, a, b), fmt=fmt, gather=False
    )


def write_retention(
    trips: DataFrame, carried: DataFrame, root: str, first, last, fmt: str = "parquet"
) -> list[str]:
    """Write retention flags for every cohort day of the range, one partition each.

    Equal to running the staged daily chain for each day; a rerun replaces
    the range's partitions and empties those of days that have no rows.
    """
    a, b = as_date(first), as_date(last)
    rows = retention.retention_backfill(trips, carried, a, b)
    return partitions.write_partitioned(
        rows, root, date_range(a, b), _filing_days(trips, a, b), fmt=fmt
    )


def write_stages(spark: SparkSession, wh: Warehouse, flags: DataFrame, first, last) -> None:
    """Write the retention stages that daily runs from ``first`` to ``last`` leave behind.

    Reads the stored summaries of the range; ``flags`` are those of ``retention.backfill_flags``.
    """
    a, b = as_date(first), as_date(last)

    def summary(day) -> DataFrame:
        return partitions.read_days(spark, wh.summary, [day], SUMMARY, fmt=wh.output_format)

    def stages(day) -> dict:
        return {n: wh.stage_root(n) for n in HORIZONS if shift(day, n) <= b}

    write_cohorts(spark, summary, flags, date_range(a, b), stages, fmt=wh.output_format)


def write_cohorts(spark: SparkSession, summary, flags: DataFrame, days: list, stages, fmt: str = "parquet") -> None:
    """Write retention stages of each cohort day: ``stages(day)`` gives the folder of each horizon.

    ``summary(day)`` gives the day's summary rows with ``start_date``. One cohort day has few
    returning riders, so its summary rows meet them where they lie.
    """
    root = storage.fresh_location(spark, "returns")
    partitions.write_partitioned(flags, root, [], [])
    kinds = T.StructType([f for f in flags.schema.fields if f.name != "start_date"])

    def write(cohort) -> None:
        rows = summary(cohort)
        hits = partitions.read_days(spark, root, [cohort], kinds)
        for n, folder in stages(cohort).items():
            partitions.write_day(retention.stage_rows(rows, hits, n), folder, cohort, fmt=fmt)

    _each_day(write, days)


def write_range(spark: SparkSession, wh: Warehouse, trips: DataFrame, carried: DataFrame, first, last) -> None:
    """Write every output that daily runs from ``first`` to ``last`` leave behind, many days at once.

    The trips are shuffled twice: for the summaries, and as one row per rider and day, from
    which both the registry snapshots and the returns are read.
    """
    a, b = as_date(first), as_date(last)
    write_summaries(trips, wh.summary, a, b, fmt=wh.output_format)
    seed_registry(spark, wh, carried, shift(a, -1))
    inside = trips.where(F.col("start_date").between(F.lit(a), F.lit(b)))
    timeline = storage.stored(spark, retention.rider_days(inside, carried), "rider-days")
    write_snapshots(timeline, wh.registry, date_range(a, b), fmt=wh.output_format)
    files.write_marker(spark, _chunk_marker(wh.registry, b), day_label(b))
    write_stages(spark, wh, retention.flags_of(timeline, a, b), a, b)


def write_snapshots(timeline: DataFrame, root: str, days: list, fmt: str = "parquet") -> None:
    """Write the registry snapshot of each of ``days`` from a stored timeline (see ``registry.snapshot_on``)."""
    _each_day(lambda day: partitions.write_day(registry.snapshot_on(timeline, day), root, day, fmt=fmt), days)


def _chunk_marker(root: str, day) -> str:
    return f"{root.rstrip('/')}/_progress/done-{day_label(day)}"


def fold_registry(
    spark: SparkSession,
    root: str,
    carried: DataFrame,
    trips: DataFrame,
    first,
    last,
    chunk_days: int = 14,
    fmt: str = "parquet",
    stop_after=None,
) -> list:
    """Write the full registry snapshot of every day from ``first`` to ``last``.

    Days are processed in chunks; each chunk starts from the last stored
    snapshot (``carried`` before the first chunk), folds the chunk's filing
    days into it in one plan, and writes one partition per day. A marker
    records each finished chunk, so a restart resumes after the last one
    instead of starting over. Reading the stored snapshot back also cuts the
    lineage between chunks. ``stop_after`` ends the run after the chunk
    holding that day (to rehearse a stop). Returns the days written.
    """
    a, b = as_date(first), as_date(last)
    done = sorted(
        as_date(n[len("done-"):])
        for n in files.child_names(spark, f"{root.rstrip('/')}/_progress")
        if n.startswith("done-")
    )
    start = a
    base = carried.select("user_id", "first_timestamp")
    if done and done[-1] >= a:
        start = shift(done[-1], 1)
        base = partitions.read_days(spark, root, [done[-1]], USERS, fmt=fmt).select(*USERS.fieldNames())
    written = []
    while start <= b:
        end = min(shift(start, chunk_days - 1), b)
        chunk = trips.where(F.col("start_date").between(F.lit(start), F.lit(end)))
        timeline = registry.registry_timeline(base, chunk, start, end).select(*USERS.fieldNames(), "start_date", "next_change")
        write_snapshots(storage.stored(spark, timeline, "registry-timeline"), root, date_range(start, end), fmt=fmt)
        files.write_marker(spark, _chunk_marker(root, end), day_label(end))
        written.extend(date_range(start, end))
        base = partitions.read_days(spark, root, [end], USERS, fmt=fmt).select(*USERS.fieldNames())
        if stop_after is not None and end >= as_date(stop_after):
            break
        start = shift(end, 1)
    return written


def read_snapshots(spark: SparkSession, root: str, first, last, fmt: str = "parquet") -> DataFrame:
    """Stored snapshots of the range as ``snapshot_date, user_id, first_timestamp``."""
    df = partitions.read_range(spark, root, first, last, USERS, fmt=fmt)
    return df.select(F.col("start_date").alias("snapshot_date"), "user_id", "first_timestamp")


def read_summaries(spark: SparkSession, root: str, first, last, fmt: str = "parquet") -> DataFrame:
    return partitions.read_range(spark, root, first, last, SUMMARY, fmt=fmt)


def read_retention(spark: SparkSession, root: str, first, last, fmt: str = "parquet") -> DataFrame:
    return partitions.read_range(spark, root, first, last, RETENTION, fmt=fmt)
