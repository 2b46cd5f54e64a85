"""The daily jobs: read date partitions, transform, replace one output partition.

Layout under a ``Warehouse``::

    <trips>/start_date=D/            trips filed on D (or one table with a start_date column)
    <registry>/start_date=D/         full first-seen snapshot as of D
    <summary>/start_date=D/          duration summary of D
    <retention>/horizon=N/start_date=C/   retention stage N of cohort day C = D - N

Each job reads with fixed schemas, writes exactly one partition (replacing
only it, in parallel), and is idempotent: a rerun of a day gives the same
partition. Jobs hand data to each other only through these files, which
also cuts lineage between days.
"""

from __future__ import annotations

import dataclasses
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date, check_horizon, date_range, day_label, shift
from ..operators import durations, registry, retention
from ..schemas import HORIZONS, RETENTION, SUMMARY, TRIPS, USERS, conform
from ..sources import files, partitions

TRIP_DATA = T.StructType([f for f in TRIPS.fields if f.name != "start_date"])

REPORT = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("row_count", T.LongType()),
    ]
)


class MissingSnapshotError(RuntimeError):
    """The previous registry snapshot is absent although older ones exist."""


class RegistryViolation(RuntimeError):
    """A written registry snapshot contradicts the trips it was built from."""


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """Locations and formats of the jobs' inputs and outputs."""

    trips: str
    registry: str
    summary: str
    retention: str
    trips_format: str = "parquet"
    trips_partitioned: bool = True
    output_format: str = "parquet"
    # trips that a second source added to a filing day later on, by day
    added: str = ""
    # reader options for the trips, e.g. {"mode": "FAILFAST"} to reject malformed JSON lines
    trips_options: tuple = ()

    @classmethod
    def under(cls, root: str, trips: str, **kwargs) -> "Warehouse":
        """Outputs in sibling folders of ``root``; ``trips`` read from its own path."""
        root = root.rstrip("/")
        return cls(
            trips=trips,
            registry=f"{root}/registry",
            summary=f"{root}/summary",
            retention=f"{root}/retention",
            added=f"{root}/added",
            **kwargs,
        )

    def stage_root(self, horizon: int) -> str:
        return f"{self.retention.rstrip('/')}/horizon={check_horizon(horizon)}"


# ------------------------------------------------------------------ reads


# JSON trips are read as text and cast afterwards: a typed JSON read would
# null a quoted number, and a numeric id must still become text.
TRIP_TEXT = T.StructType([T.StructField(f.name, T.StringType()) for f in TRIP_DATA.fields])


def typed_trips(raw: DataFrame) -> DataFrame:
    """Cast text trip columns to the trip schema; unreadable values become null."""
    cols = []
    for f in TRIPS.fields:
        c = F.col(f.name)
        cols.append((c if isinstance(f.dataType, (T.StringType, T.DateType)) else c.try_cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def read_delivered(spark: SparkSession, wh: Warehouse, first, last) -> DataFrame:
    """Trips as delivered for the filing days ``first`` to ``last``, with the fixed trip schema."""
    options = dict(wh.trips_options)
    if wh.trips_partitioned:
        days = date_range(as_date(first), as_date(last))
        if wh.trips_format == "json":
            raw = partitions.read_days(spark, wh.trips, days, TRIP_TEXT, fmt="json", options=options)
            return typed_trips(raw)
        df = partitions.read_days(spark, wh.trips, days, TRIP_DATA, fmt=wh.trips_format, options=options)
        return df.select(*TRIPS.fieldNames())
    df = spark.read.schema(TRIPS).format(wh.trips_format).options(**options).load(wh.trips)
    return df.where(F.col("start_date").between(F.lit(as_date(first)), F.lit(as_date(last))))


def read_added(spark: SparkSession, wh: Warehouse, days: list) -> DataFrame:
    """Trips that a second source added to ``days`` later on (zero rows if none)."""
    if not wh.added:
        return partitions.empty(spark, TRIPS)
    return partitions.read_days(spark, wh.added, days, TRIP_DATA).select(*TRIPS.fieldNames())


def read_trips_day(spark: SparkSession, wh: Warehouse, day) -> DataFrame:
    """Trips filed on ``day``, later additions included (zero rows if none)."""
    delivered = read_delivered(spark, wh, day, day)
    if wh.added and files.exists(spark, partitions.leaf(wh.added, day)):
        return delivered.unionByName(read_added(spark, wh, [day]))
    return delivered


def read_snapshot(spark: SparkSession, wh: Warehouse, day) -> DataFrame:
    """The stored registry snapshot of ``day``: ``user_id, first_timestamp``."""
    df = partitions.read_days(spark, wh.registry, [day], USERS, fmt=wh.output_format)
    return df.select(*USERS.fieldNames())


def read_summary(spark: SparkSession, wh: Warehouse, day) -> DataFrame:
    df = partitions.read_days(spark, wh.summary, [day], SUMMARY, fmt=wh.output_format)
    return df.select(*SUMMARY.fieldNames())


def read_stage(spark: SparkSession, wh: Warehouse, horizon: int, cohort) -> DataFrame:
    df = partitions.read_days(spark, wh.stage_root(horizon), [cohort], RETENTION, fmt=wh.output_format)
    return df.select(*RETENTION.fieldNames())


def previous_stage(spark: SparkSession, wh: Warehouse, horizon: int, cohort) -> DataFrame | None:
    """The stage a retention run builds on, or ``None`` if it was never written.

    Horizon 1 builds on the summary of the cohort day, horizon 3 on stage 1
    and horizon 7 on stage 3. Columns the stored stage lacks come back null.
    """
    check_horizon(horizon)
    if horizon == HORIZONS[0]:
        root = wh.summary
    else:
        root = wh.stage_root(HORIZONS[HORIZONS.index(horizon) - 1])
    if not files.exists(spark, partitions.leaf(root, cohort)):
        return None
    if horizon == HORIZONS[0]:
        return conform(read_summary(spark, wh, cohort), RETENTION)
    return read_stage(spark, wh, HORIZONS[HORIZONS.index(horizon) - 1], cohort)


def output_root(wh: Warehouse, output: str) -> str:
    """Folder of an output by its name in a run's report."""
    if output.startswith("retention_"):
        return wh.stage_root(int(output.removeprefix("retention_")))
    return {"summary": wh.summary, "registry": wh.registry}[output]


def read_lines(spark: SparkSession, wh: Warehouse, report: DataFrame) -> DataFrame:
    """The lines of the JSON partitions in a run's report: ``output``, ``partition_date``, ``line``."""
    parts = [
        spark.read.text(partitions.leaf(output_root(wh, r.output), r.partition_date)).select(
            F.lit(r.output).alias("output"), F.lit(r.partition_date).alias("partition_date"), F.col("value").alias("line")
        )
        for r in report.collect()
    ]
    return reduce(DataFrame.union, parts)


# ----------------------------------------------------------------- writes


def _write(df: DataFrame, root: str, day, fmt: str, name: str) -> tuple[str, Observation]:
    obs = Observation(name)
    partitions.write_day(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, day, fmt=fmt)
    return partitions.leaf(root, day), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0) or 0)


# ------------------------------------------------------------------- jobs


def run_summary(spark: SparkSession, wh: Warehouse, day) -> int:
    """Write the duration summary of ``day``; returns its row count."""
    summary = durations.average_duration(read_trips_day(spark, wh, day)).select(*SUMMARY.fieldNames())
    _, obs = _write(summary, wh.summary, day, wh.output_format, "summary")
    return _rows(obs)


def seed_registry(spark: SparkSession, wh: Warehouse, snapshot: DataFrame, day) -> int:
    """Store a carried-in snapshot as the registry partition of ``day``."""
    rows = registry.first_seen(snapshot.select("user_id", "first_timestamp"))
    _, obs = _write(rows, wh.registry, day, wh.output_format, "seed")
    return _rows(obs)


def previous_snapshot(spark: SparkSession, wh: Warehouse, day) -> DataFrame:
    """Snapshot ``day - 1``; empty when no snapshot exists at all.

    Only an absent registry counts as empty state. When older snapshots exist
    but ``day - 1`` does not, folding would forget riders, so it is an error.
    """
    prev = shift(day, -1)
    stored = partitions.stored_days(spark, wh.registry)
    if prev in stored:
        return read_snapshot(spark, wh, prev)
    if any(d < as_date(day) for d in stored):
        raise MissingSnapshotError(
            f"registry snapshot {day_label(prev)} is missing under {wh.registry}, "
            f"but older snapshots exist (latest {day_label(max(d for d in stored if d < as_date(day)))})"
        )
    return partitions.empty(spark, USERS)


def run_registry(spark: SparkSession, wh: Warehouse, day, validate: bool = False) -> int:
    """Fold the trips of ``day`` into snapshot ``day - 1`` and write snapshot ``day``."""
    prev = previous_snapshot(spark, wh, day)
    trips = read_trips_day(spark, wh, day)
    snapshot = registry.update_registry(prev, trips)
    _, obs = _write(snapshot, wh.registry, day, wh.output_format, "registry")
    if validate:
        check_snapshot_step(spark, wh, day)
    return _rows(obs)


def check_snapshot_step(spark: SparkSession, wh: Warehouse, day) -> None:
    """Fail when snapshot ``day`` contradicts snapshot ``day - 1`` or the day's trips.

    Every id of the previous snapshot and of the day's trips must be present,
    and no time may be later than the previous one or than the rider's
    earliest trip of the day. This checks one fold in O(snapshot) work.
    """
    inputs = registry.sightings(read_trips_day(spark, wh, day))
    prev = shift(day, -1)
    if prev in partitions.stored_days(spark, wh.registry):
        inputs = inputs.unionByName(read_snapshot(spark, wh, prev))
    written = read_snapshot(spark, wh, day).withColumn("written", F.lit(True))
    stored, expected = (F.min(F.when(c, F.col("first_timestamp"))) for c in (F.col("written"), F.col("written").isNull()))
    # one pass over both: what is stored and what should be meet in one aggregation per rider
    bad = (
        inputs.unionByName(written, allowMissingColumns=True)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("written").alias("present"), stored.alias("stored"), expected.alias("expected"))
        .where(
            F.col("present").isNull()
            | F.col("stored").isNull() & F.col("expected").isNotNull()
            | (F.col("stored") > F.col("expected"))
        )
    )
    if not bad.isEmpty():
        raise RegistryViolation(f"registry snapshot {day_label(day)} under {wh.registry} is inconsistent")


def run_retention(
    spark: SparkSession,
    wh: Warehouse,
    day,
    horizon: int,
    trips_day: DataFrame | None = None,
    snapshot: DataFrame | None = None,
    ages: DataFrame | None = None,
) -> tuple[object, int]:
    """Retention stage ``horizon`` for processing day ``day``; writes cohort day ``day - horizon``.

    Reads the previous stage of the cohort day, the trips of ``day`` and the
    registry snapshot of ``day`` (callers running several stages of one day
    may pass those frames in, or ``ages``, the day's riders already joined
    with the snapshot). If the previous stage was never written,
    the stage is written empty. Returns the cohort day and the row count.
    """
    check_horizon(horizon)
    cohort = shift(day, -horizon)
    previous = previous_stage(spark, wh, horizon, cohort)
    if previous is None:
        out = partitions.empty(spark, RETENTION)
    else:
        if ages is None:
            if snapshot is None:
                snapshot = read_snapshot(spark, wh, day)
            if trips_day is None:
                trips_day = read_trips_day(spark, wh, day)
            ages = retention.rider_ages(trips_day, snapshot)
        back = retention.returners_at(ages, horizon)
        out = retention.retention_stage(previous, back, horizon)
    _, obs = _write(out, wh.stage_root(horizon), cohort, wh.output_format, f"retention_{horizon}")
    return cohort, _rows(obs)


def run_day(
    spark: SparkSession,
    wh: Warehouse,
    day,
    first_cohort=None,
    validate: bool = True,
) -> DataFrame:
    """Run the summary, the registry and then the three retention stages of ``day``.

    Returns one row per written partition: ``output``, ``partition_date``
    and ``row_count``. Retention stages whose cohort day falls before
    ``first_cohort`` are skipped.
    """
    report = run_day_state(spark, wh, day, validate) + run_day_returns(spark, wh, day, first_cohort)
    return spark.createDataFrame(report, REPORT)


def run_day_state(spark: SparkSession, wh: Warehouse, day, validate: bool = True) -> list[tuple]:
    """Run the summary and the registry of ``day`` side by side; returns a report row for each."""
    d = as_date(day)
    with ThreadPoolExecutor(1) as pool:
        summary = pool.submit(run_summary, spark, wh, d)
        registered = run_registry(spark, wh, d, validate=validate)
        return [("summary", d, summary.result()), ("registry", d, registered)]


def run_day_returns(spark: SparkSession, wh: Warehouse, day, first_cohort=None) -> list[tuple]:
    """Run the retention stages of ``day``, which belong to different cohorts, side by side."""
    d = as_date(day)
    horizons = [n for n in HORIZONS if first_cohort is None or shift(d, -n) >= as_date(first_cohort)]
    # the day's riders are joined with snapshot D once for all three stages;
    # a lost cached block is recomputed from the stored files
    ages = retention.rider_ages(read_trips_day(spark, wh, d), read_snapshot(spark, wh, d))
    ages = ages.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(len(HORIZONS)) as pool:
            stages = list(pool.map(lambda n: run_retention(spark, wh, d, n, ages=ages), horizons))
    finally:
        ages.unpersist()
    return [(f"retention_{n}", cohort, rows) for n, (cohort, rows) in zip(horizons, stages)]


# --------------------------------------------------------------- ranges


def _progress_path(wh: Warehouse, day) -> str:
    return f"{wh.registry.rstrip('/')}/_progress/done-{day_label(day)}"


def completed_days(spark: SparkSession, wh: Warehouse) -> list:
    """Days whose daily run finished, from the durable progress markers."""
    names = files.child_names(spark, f"{wh.registry.rstrip('/')}/_progress")
    return sorted(as_date(n[len("done-"):]) for n in names if n.startswith("done-"))


def run_range(
    spark: SparkSession,
    wh: Warehouse,
    first,
    last,
    carried: DataFrame | None = None,
    stop_after=None,
    validate: bool = True,
) -> DataFrame:
    """Run every day from ``first`` to ``last`` in order, resuming after a stop.

    ``carried`` is the snapshot as of the day before ``first``; it is stored
    once as that day's registry partition. Each finished day leaves a
    durable marker, and a restart with the same arguments continues after
    the last marked day, so no day is skipped or repeated. ``stop_after``
    ends the run after that day (to rehearse a stop). Returns one row per
    partition the range is responsible for, with its row count at the end.
    """
    a, b = as_date(first), as_date(last)
    base = shift(a, -1)
    if carried is not None and base not in partitions.stored_days(spark, wh.registry):
        seed_registry(spark, wh, carried, base)
    done = set(completed_days(spark, wh))

    def complete(d) -> None:
        run_day_returns(spark, wh, d, first_cohort=a)
        files.write_marker(spark, _progress_path(wh, d), day_label(d))

    # a day's retention needs nothing from the next day, whose registry is folded meanwhile
    with ThreadPoolExecutor(1) as pool:
        completing = None
        for d in date_range(a, b):
            if d in done:
                continue
            run_day_state(spark, wh, d, validate)
            if completing:
                completing.result()
            completing = pool.submit(complete, d)
            if stop_after is not None and d >= as_date(stop_after):
                break
        if completing:
            completing.result()
    return range_report(spark, wh, a, b)


def range_report(spark: SparkSession, wh: Warehouse, first, last) -> DataFrame:
    """Row counts of every partition a range run is responsible for (0 if empty)."""
    a, b = as_date(first), as_date(last)
    expected = []
    for d in date_range(a, b):
        expected.append(("summary", d))
        expected.append(("registry", d))
        for n in HORIZONS:
            if shift(d, -n) >= a:
                expected.append((f"retention_{n}", shift(d, -n)))
    want = spark.createDataFrame(expected, "output string, partition_date date")
    sources = [
        ("summary", wh.summary, SUMMARY),
        ("registry", wh.registry, USERS),
    ] + [(f"retention_{n}", wh.stage_root(n), RETENTION) for n in HORIZONS]
    counts = None
    for name, root, schema in sources:
        part = partitions.read_range(spark, root, shift(a, -max(HORIZONS)), b, schema, fmt=wh.output_format)
        c = part.groupBy(F.col("start_date").alias("partition_date")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).withColumn("output", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    return want.join(counts, ["output", "partition_date"], "left").select(
        "output", "partition_date", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )
