"""The daily jobs run end to end over a warehouse folder's tables.

Each function builds a fresh job folder under the session's checkpoint
directory, brings it to the state the named day expects (earlier outputs
are produced by the same job code, or the registry as of a day is derived
from the tables), runs the job and returns what it wrote, read back with a
fixed schema. Trips are read straight from the ``trips`` table, filtered on
the filing day.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date, check_horizon, shift
from ..operators import quality, registry
from ..schemas import HORIZONS, RETENTION, SUMMARY, TRIPS, USERS, with_field
from ..sources import partitions, storage, tables
from . import backfill, jobs, registry_history, restatement

COHORT_DAY = "2025-04-10"
SPAN_FIRST = "2025-04-01"


def fresh_warehouse(spark: SparkSession, tables_dir: str, name: str) -> jobs.Warehouse:
    """A new job folder whose trips come from the ``trips`` table."""
    root = storage.fresh_location(spark, name)
    return jobs.Warehouse.under(
        root, tables.table_path(tables_dir, "trips"), trips_partitioned=False
    )


def _store_registry_as_of(spark: SparkSession, tables_dir: str, wh: jobs.Warehouse, day) -> None:
    """Store the registry as of ``day``, derived from the tables, as snapshot ``day``."""
    snap = registry.registry_as_of(
        tables.carried_snapshot(spark, tables_dir), tables.trips(spark, tables_dir), day
    )
    jobs.seed_registry(spark, wh, snap, day)


def _store_registries(spark: SparkSession, tables_dir: str, wh: jobs.Warehouse, days) -> None:
    """Store the registry as of each of ``days``, derived from the tables in one plan."""
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        return
    snaps = registry.daily_snapshots(
        tables.carried_snapshot(spark, tables_dir), tables.trips(spark, tables_dir), wanted[0], wanted[-1]
    ).where(F.col("snapshot_date").isin([F.lit(d) for d in wanted]))
    rows = snaps.select("user_id", "first_timestamp", F.col("snapshot_date").alias("start_date"))
    partitions.write_partitioned(rows, wh.registry, wanted, wanted, fmt=wh.output_format)


def _stage_days(cohort, horizon: int) -> list:
    """Processing days of stages 1.. ``horizon`` of ``cohort``."""
    return [shift(cohort, n) for n in HORIZONS if n <= horizon]


def _stage_upto(
    spark: SparkSession, tables_dir: str, wh: jobs.Warehouse, cohort, horizon: int, store: bool = True
) -> None:
    """Write the summary of ``cohort`` and retention stages 1.. ``horizon`` for it.

    The registry snapshots the stages read are stored first (unless the
    caller already stored them).
    """
    c = as_date(cohort)
    if store:
        _store_registries(spark, tables_dir, wh, _stage_days(c, horizon))
    jobs.run_summary(spark, wh, c)
    for d, n in zip(_stage_days(c, horizon), HORIZONS):
        jobs.run_retention(spark, wh, d, n)


# ---------------------------------------------------------------- summary


def summary_job(spark: SparkSession, tables_dir: str, day=COHORT_DAY) -> DataFrame:
    """Run the daily summary job for ``day`` and return the partition read back."""
    wh = fresh_warehouse(spark, tables_dir, "summary-job")
    jobs.run_summary(spark, wh, day)
    return jobs.read_summary(spark, wh, day)


def summary_sink(spark: SparkSession, tables_dir: str, day=COHORT_DAY) -> DataFrame:
    """Write the summary partition of ``day`` and read it back with ``start_date``."""
    wh = fresh_warehouse(spark, tables_dir, "summary-sink")
    jobs.run_summary(spark, wh, day)
    return partitions.read_days(spark, wh.summary, [day], SUMMARY)


# --------------------------------------------------------------- registry


def registry_job(spark: SparkSession, tables_dir: str, day="2025-04-17") -> DataFrame:
    """Fold ``day`` into snapshot ``day - 1`` and return snapshot ``day``."""
    wh = fresh_warehouse(spark, tables_dir, "registry-job")
    _store_registry_as_of(spark, tables_dir, wh, shift(day, -1))
    jobs.run_registry(spark, wh, day, validate=True)
    return jobs.read_snapshot(spark, wh, day)


def registry_sink(spark: SparkSession, tables_dir: str, day="2025-04-17") -> DataFrame:
    """Write snapshot ``day`` beside the older one and read it back with ``start_date``."""
    wh = fresh_warehouse(spark, tables_dir, "registry-sink")
    _store_registry_as_of(spark, tables_dir, wh, shift(day, -1))
    jobs.run_registry(spark, wh, day)
    return partitions.read_days(spark, wh.registry, [day], USERS)


def registry_bootstrap(spark: SparkSession, tables_dir: str, day=SPAN_FIRST) -> DataFrame:
    """First registry run with no snapshot location: snapshot ``day`` from its trips alone."""
    wh = fresh_warehouse(spark, tables_dir, "registry-bootstrap")
    jobs.run_registry(spark, wh, day)
    return jobs.read_snapshot(spark, wh, day)


def registry_check(spark: SparkSession, tables_dir: str, day="2025-04-17") -> DataFrame:
    """Violations of stored snapshot ``day`` against all trips filed up to ``day``.

    The snapshot is produced by the registry job (seeded with the registry as
    of the previous day). ``missing``: a rider of the trips absent from the
    snapshot; ``too_late``: a stored time that is null or later than one of
    the rider's non-null times. A correct snapshot gives no rows.
    """
    wh = fresh_warehouse(spark, tables_dir, "registry-check")
    _store_registry_as_of(spark, tables_dir, wh, shift(day, -1))
    jobs.run_registry(spark, wh, day)
    return snapshot_violations(
        jobs.read_snapshot(spark, wh, day),
        tables.carried_snapshot(spark, tables_dir),
        tables.trips(spark, tables_dir),
        day,
    )


def snapshot_violations(snapshot: DataFrame, carried: DataFrame, trips: DataFrame, day) -> DataFrame:
    """Rows ``user_id, issue`` where ``snapshot`` contradicts the inputs up to ``day``, for riders with trips."""
    seen = (
        trips.where((F.col("start_date") <= F.lit(as_date(day))) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("start_timestamp").alias("trip_first"))
    )
    stored = snapshot.select("user_id", F.col("first_timestamp").alias("stored"), F.lit(True).alias("present"))
    known = carried.select("user_id", F.col("first_timestamp").alias("carried_first"))
    joined = seen.join(stored, "user_id", "left").join(known, "user_id", "left")
    earliest = F.least("trip_first", "carried_first")
    late = earliest.isNotNull() & (F.col("stored").isNull() | (F.col("stored") > earliest))
    issue = F.when(F.col("present").isNull(), F.lit("missing")).when(late, F.lit("too_late"))
    return joined.select("user_id", issue.alias("issue")).where(F.col("issue").isNotNull())


# -------------------------------------------------------------- retention


def retention_job(spark: SparkSession, tables_dir: str, day, horizon: int) -> DataFrame:
    """Run retention stage ``horizon`` for processing ``day`` after its earlier stages."""
    check_horizon(horizon)
    wh = fresh_warehouse(spark, tables_dir, f"retention-{horizon}")
    cohort = shift(day, -horizon)
    _stage_upto(spark, tables_dir, wh, cohort, horizon)
    return jobs.read_stage(spark, wh, horizon, cohort)


def retention_day1(spark: SparkSession, tables_dir: str, day="2025-04-11") -> DataFrame:
    """Stage 1: flag riders of cohort ``day - 1`` who rode on ``day`` at age one."""
    return retention_job(spark, tables_dir, day, 1)


def retention_day3(spark: SparkSession, tables_dir: str, day="2025-04-13") -> DataFrame:
    """Stage 3: add the day-3 flag to stage 1 of cohort ``day - 3``."""
    return retention_job(spark, tables_dir, day, 3)


def retention_day7(spark: SparkSession, tables_dir: str, day="2025-04-17") -> DataFrame:
    """Stage 7: add the day-7 flag to stage 3 of cohort ``day - 7``."""
    return retention_job(spark, tables_dir, day, 7)


def retention_sink(spark: SparkSession, tables_dir: str, day="2025-04-11") -> DataFrame:
    """Write stage 1 under its cohort day and read it back with ``horizon`` and ``start_date``."""
    wh = fresh_warehouse(spark, tables_dir, "retention-sink")
    cohort = shift(day, -1)
    _stage_upto(spark, tables_dir, wh, cohort, 1)
    schema = with_field(with_field(RETENTION, "horizon", T.IntegerType()), "start_date", T.DateType())
    path = partitions.leaf(wh.stage_root(1), cohort)
    return spark.read.schema(schema).option("basePath", wh.retention).parquet(path)


def previous_stage_of(spark: SparkSession, tables_dir: str, cohort=COHORT_DAY, horizon: int = 1) -> DataFrame:
    """The stored stage a run of ``horizon`` builds on for ``cohort`` (empty if never written)."""
    check_horizon(horizon)
    wh = fresh_warehouse(spark, tables_dir, "previous-stage")
    earlier = [n for n in HORIZONS if n < horizon]
    _stage_upto(spark, tables_dir, wh, cohort, max(earlier) if earlier else 0)
    prev = jobs.previous_stage(spark, wh, horizon, cohort)
    return prev if prev is not None else partitions.empty(spark, RETENTION)


# ------------------------------------------------------------ daily entry


def daily_entry(spark: SparkSession, tables_dir: str, day="2025-04-17") -> DataFrame:
    """Run all five stages of ``day`` as if every earlier day had run.

    The state those earlier runs leave behind (snapshot ``day - 1``, the
    summary of ``day - 1``, stage 1 of ``day - 3`` and stage 3 of
    ``day - 7``) is produced first with the same job code.
    """
    return _run_entry(spark, tables_dir, fresh_warehouse(spark, tables_dir, "daily-entry"), day)


def json_outputs(spark: SparkSession, tables_dir: str, day="2025-04-17") -> DataFrame:
    """Run all five stages of ``day`` with JSON Lines as their format and return the lines written."""
    wh = dataclasses.replace(fresh_warehouse(spark, tables_dir, "daily-json"), output_format="json")
    return jobs.read_lines(spark, wh, _run_entry(spark, tables_dir, wh, day))


def _run_entry(spark: SparkSession, tables_dir: str, wh: jobs.Warehouse, day) -> DataFrame:
    d = as_date(day)
    plan = []
    for n in HORIZONS:
        earlier = [m for m in HORIZONS if m < n]
        plan.append((shift(d, -n), max(earlier) if earlier else 0))
    needed = [shift(d, -1)] + [day_ for c, h in plan for day_ in _stage_days(c, h)]
    _store_registries(spark, tables_dir, wh, needed)
    for c, h in plan:
        _stage_upto(spark, tables_dir, wh, c, h, store=False)
    return jobs.run_day(spark, wh, d)


def daily_range(
    spark: SparkSession, tables_dir: str, first=SPAN_FIRST, last="2025-05-16", stop_after=None
) -> DataFrame:
    """Run every day of the range in order from the carried snapshot, resuming after stops."""
    wh = split_by_day(spark, tables_dir, fresh_warehouse(spark, tables_dir, "daily-range"), first, last)
    return resume_range(spark, tables_dir, wh, first, last, stop_after)


def split_by_day(spark: SparkSession, tables_dir: str, wh: jobs.Warehouse, first, last) -> jobs.Warehouse:
    """``wh`` with the range's trips in one folder per filing day, so each day's jobs read that day only."""
    root = storage.fresh_location(spark, "trips-by-day")
    partitions.write_partitioned(tables.trips_between(spark, tables_dir, first, last), root, [], [])
    return dataclasses.replace(wh, trips=root, trips_partitioned=True)


def resume_range(spark: SparkSession, tables_dir: str, wh: jobs.Warehouse, first, last, stop_after=None) -> DataFrame:
    """``jobs.run_range`` over ``wh`` seeded with the carried snapshot."""
    carried = tables.carried_snapshot(spark, tables_dir)
    return jobs.run_range(spark, wh, first, last, carried=carried, stop_after=stop_after)


# -------------------------------------------------------------- backfills


def summary_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the summary of every filing day in one job and read them back."""
    root = storage.fresh_location(spark, "summary-backfill")
    trips = tables.trips(spark, tables_dir)
    first, last = trips.agg(F.min("start_date"), F.max("start_date")).first()
    backfill.write_summaries(trips, root, first, last)
    return backfill.read_summaries(spark, root, first, last)


def retention_backfill(spark: SparkSession, tables_dir: str, first=SPAN_FIRST, last="2025-05-05") -> DataFrame:
    """Write retention flags of every cohort day in the range and read them back."""
    root = storage.fresh_location(spark, "retention-backfill")
    trips = tables.trips(spark, tables_dir)
    backfill.write_retention(trips, tables.carried_snapshot(spark, tables_dir), root, first, last)
    return backfill.read_retention(spark, root, first, last)


def registry_fold(spark: SparkSession, tables_dir: str, first=SPAN_FIRST) -> DataFrame:
    """Write every daily snapshot from ``first`` to the last filing day and read them back."""
    root = storage.fresh_location(spark, "registry-fold")
    trips = tables.trips(spark, tables_dir)
    last = trips.agg(F.max("start_date")).first()[0]
    backfill.fold_registry(spark, root, tables.carried_snapshot(spark, tables_dir), trips, first, last)
    return backfill.read_snapshots(spark, root, first, last)


def registry_versions(spark: SparkSession, tables_dir: str, first=SPAN_FIRST) -> DataFrame:
    """Keep the registry as changes from the carried snapshot on; return every rider's versions."""
    root = storage.fresh_location(spark, "registry-history")
    trips = tables.trips(spark, tables_dir)
    last = trips.agg(F.max("start_date")).first()[0] or shift(first, -1)
    registry_history.start(tables.carried_snapshot(spark, tables_dir), root, shift(first, -1))
    registry_history.record(spark, root, trips, first, last)
    return registry_history.versions(spark, root, last)


# ------------------------------------------------------------------- feed


def ingest_feed(lines: DataFrame, root: str, days, fmt: str = "parquet") -> tuple[str, str]:
    """Parse raw feed lines into ``<root>/trips`` and ``<root>/quarantine``.

    Both outputs are partitioned by filing day, and each line lands in
    exactly one of them. ``days`` are the filing days this run is
    responsible for; their partitions are replaced, emptied ones included.
    """
    from ..operators import feed

    from pyspark import StorageLevel

    trips_root = f"{root.rstrip('/')}/trips"
    bad_root = f"{root.rstrip('/')}/quarantine"
    wanted = [as_date(d) for d in days]
    # each line is parsed once for both outputs; a lost cached block is
    # recomputed from the lines
    parsed = feed.classify(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        partitions.write_partitioned(feed.typed_trips(parsed), trips_root, wanted, fmt=fmt)
        partitions.write_partitioned(feed.quarantine(parsed), bad_root, wanted, fmt=fmt)
    finally:
        parsed.unpersist()
    return trips_root, bad_root


def _feed_days(lines: DataFrame) -> list:
    first, last = lines.agg(F.min("start_date"), F.max("start_date")).first()
    if first is None:
        return []
    from ..functions.dates import date_range

    return date_range(first, last)


def _read_typed(spark: SparkSession, root: str, days) -> DataFrame:
    from ..operators.feed import TYPED_COLUMNS

    data = T.StructType(
        [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + [f for f in TRIPS.fields if f.name != "start_date"]
    )
    if not days:
        return partitions.empty(spark, with_field(data, "start_date", T.DateType())).select(*TYPED_COLUMNS)
    return partitions.read_range(spark, root, min(days), max(days), data).select(*TYPED_COLUMNS)


def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every feed line; return the typed trips read back."""
    lines = tables.trip_feed(spark, tables_dir)
    days = _feed_days(lines)
    trips_root, _ = ingest_feed(lines, storage.fresh_location(spark, "feed-ingest"), days)
    return _read_typed(spark, trips_root, days)


def trip_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge trips and ingested feed lines into one history by filing day, each trip once.

    The history is kept under ``root`` (a new folder if not given), where a rerun replaces
    the days it writes. Lines that cannot be read go to the quarantine beside it.
    """
    lines, root = tables.trip_feed(spark, tables_dir), root or storage.fresh_location(spark, "trip-history")
    days = _feed_days(lines)
    fed, _ = ingest_feed(lines, root, days)
    columns = TRIPS.fieldNames()
    both = tables.trips(spark, tables_dir).unionByName(_read_typed(spark, fed, days).select(*columns))
    history = quality.clean_history(both)
    filed = [r[0] for r in both.select("start_date").distinct().collect()]
    partitions.write_partitioned(history, f"{root}/history", filed, filed)
    return spark.read.schema(history.schema).parquet(f"{root}/history").select(*history.columns) if filed else history


def feed_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest every feed line; return the quarantined lines read back."""
    lines = tables.trip_feed(spark, tables_dir)
    days = _feed_days(lines)
    _, bad_root = ingest_feed(lines, storage.fresh_location(spark, "feed-quarantine"), days)
    schema = T.StructType(
        [
            T.StructField("file_name", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    if not days:
        return partitions.empty(spark, with_field(schema, "start_date", T.DateType()))
    df = partitions.read_range(spark, bad_root, min(days), max(days), schema)
    return df.select("file_name", "line_no", "start_date", "line", "reason")


def feed_summary_job(spark: SparkSession, tables_dir: str, day=COHORT_DAY) -> DataFrame:
    """Parse one filing day of feed lines, then run the summary job on the typed trips."""
    d = as_date(day)
    lines = tables.trip_feed(spark, tables_dir).where(F.col("start_date") == F.lit(d))
    root = storage.fresh_location(spark, "feed-summary")
    trips_root, _ = ingest_feed(lines, root, [d])
    wh = jobs.Warehouse.under(root, trips_root, trips_partitioned=True)
    jobs.run_summary(spark, wh, d)
    return jobs.read_summary(spark, wh, d)


def day_restatement(
    spark: SparkSession, tables_dir: str, day=COHORT_DAY, first=SPAN_FIRST, last="2025-05-16"
) -> DataFrame:
    """Add the feed's trips of ``day`` to the stored outputs of the range; return the partitions that changed."""
    wh = fresh_warehouse(spark, tables_dir, "restatement")
    backfill.write_range(spark, wh, tables.trips(spark, tables_dir), tables.carried_snapshot(spark, tables_dir), first, last)
    return restate_from_feed(spark, tables_dir, wh, day, first, last)


def restate_from_feed(spark: SparkSession, tables_dir: str, wh: jobs.Warehouse, day, first, last) -> DataFrame:
    """Parse one filing day of feed lines and restate the outputs of ``wh`` with their trips."""
    d = as_date(day)
    lines = tables.trip_feed(spark, tables_dir).where(F.col("start_date") == F.lit(d))
    fed, _ = ingest_feed(lines, storage.fresh_location(spark, "restated-feed"), [d])
    return restatement.restate_day(spark, wh, d, _read_typed(spark, fed, [d]), first, last)
