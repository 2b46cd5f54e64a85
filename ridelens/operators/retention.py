"""Retention of new riders: did a rider come back exactly 1, 3 or 7 days later?

Age is counted in calendar days from the date of the rider's first-seen time
to the date of a trip's start. A rider "returns at horizon N" on processing
day ``D`` when one of its trips filed on ``D`` has age exactly ``N`` against
the registry as of ``D``. The flags are attached to the summary rows of the
cohort day ``C = D - N``; riders first seen before ``C`` can still carry a
flag of 0 (they ride, but are not ``N`` days old).

Every join here is on ``user_id`` with plain equality, so a null id never
matches. Trips are reduced map-side to a few rows per rider (distinct trip
dates per rider and filing day) before any join or window, so a rider with
a huge share of the trips adds only a few rows to each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, calendar_age, check_horizon, shift
from ..schemas import HORIZONS, RETENTION, RETENTION_COLUMNS, SUMMARY, conform
from .durations import average_duration, average_duration_by_day
from .joins import skew_aware_lookup, small_lookup
from .registry import first_seen

FLAG = {n: f"retention_{n}" for n in HORIZONS}


def attach_first_seen(trips_day: DataFrame, registry: DataFrame) -> DataFrame:
    """Each trip with its rider's ``first_timestamp`` from ``registry``.

    The trip's own ``user_id`` is kept even without a match. The registry is
    first narrowed to the day's riders, and the per-trip join spreads the
    trips of a very active rider over several tasks instead of one.
    """
    riders = trips_day.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    known = registry.select("user_id", "first_timestamp").join(riders, "user_id", "left_semi")
    trip_cols = [c for c in trips_day.columns if c != "first_timestamp"]
    return skew_aware_lookup(trips_day.select(*trip_cols), known, "user_id").select(*trip_cols, "first_timestamp")


def with_user_age(trips_day: DataFrame, registry: DataFrame) -> DataFrame:
    """``attach_first_seen`` plus ``user_age_days`` (null when either time is null)."""
    return attach_first_seen(trips_day, registry).withColumn(
        "user_age_days", calendar_age(F.col("first_timestamp"), F.col("start_timestamp"))
    )


def filter_user_age(aged: DataFrame, horizon: int) -> DataFrame:
    """Trips whose age is exactly ``horizon``; null ages never pass."""
    check_horizon(horizon)
    return aged.where(F.col("user_age_days") == F.lit(horizon))


def rider_trip_dates(trips_day: DataFrame) -> DataFrame:
    """Per non-null rider, the set of calendar dates its trips started on.

    The set is built map-side and holds a handful of dates per rider (a
    filing day only takes trips a few days late), so a rider with a huge
    share of the trips still costs one small row per task.
    """
    return (
        trips_day.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(F.to_date("start_timestamp")).alias("trip_dates"))
    )


def rider_ages(trips_day: DataFrame, registry: DataFrame) -> DataFrame:
    """Per rider of the day: its trip dates and first-seen date (``user_id, trip_dates, first_date``).

    This is the only join of a day's trips with the registry; every horizon
    of the day can be answered from it.
    """
    return rider_trip_dates(trips_day).join(
        registry.select("user_id", F.to_date("first_timestamp").alias("first_date")), "user_id"
    )


def returners_at(ages: DataFrame, horizon: int) -> DataFrame:
    """Riders of ``rider_ages`` with a trip exactly ``horizon`` days after their first-seen date."""
    check_horizon(horizon)
    hit = F.exists("trip_dates", lambda d: F.datediff(d, F.col("first_date")) == F.lit(horizon))
    return ages.where(hit).select("user_id", F.lit(horizon).cast("int").alias("user_age_days"))


def returning_users(trips_day: DataFrame, registry: DataFrame, horizon: int) -> DataFrame:
    """Distinct riders with a trip of age exactly ``horizon``: ``user_id, user_age_days``.

    One row per rider carries its trip dates into the join with the
    registry, so the result is distinct without another shuffle.
    """
    check_horizon(horizon)
    return returners_at(rider_ages(trips_day, registry), horizon)


def mark_returners(summary: DataFrame, returners: DataFrame, horizon: int) -> DataFrame:
    """Summary rows plus ``user_age_days = horizon`` for returners, else null.

    Returners are distinct, so no row is added or dropped. The rows of a rider
    with very many routes are spread over several tasks.
    """
    check_horizon(horizon)
    hits = returners.select("user_id", F.lit(True).alias("_returned"))
    cols = [c for c in summary.columns if c != "user_age_days"]
    return small_lookup(summary.select(*cols), hits, "user_id").select(
        *cols,
        F.when(F.col("_returned"), F.lit(horizon)).cast("int").alias("user_age_days"),
    )


def retention_stage(previous: DataFrame, returners: DataFrame, horizon: int) -> DataFrame:
    """One staged retention run: the previous stage's rows with this horizon's flag.

    ``previous`` is the summary (horizon 1) or the previous stage's rows; its
    earlier flags are carried forward, this horizon's flag becomes 1 for
    returners (and never goes from 1 to 0), and ``user_age_days`` is this
    horizon for returners, else null. Rows are never added or dropped.
    """
    check_horizon(horizon)
    prev = conform(previous, RETENTION)
    marked = mark_returners(prev, returners, horizon)
    flags = []
    for n in HORIZONS:
        carried = F.coalesce(F.col(FLAG[n]), F.lit(0))
        if n == horizon:
            hit = F.col("user_age_days").isNotNull().cast("int")
            flags.append(F.greatest(carried, hit).cast("int").alias(FLAG[n]))
        else:
            flags.append(carried.cast("int").alias(FLAG[n]))
    return marked.select(*SUMMARY.fieldNames(), "user_age_days", *flags)


def cohort_flags(trips: DataFrame, carried: DataFrame, cohort_day) -> DataFrame:
    """Per rider active on ``cohort_day``: its cohort date and the three flags.

    Columns: ``user_id``, ``first_date`` (date of the first-seen time in the
    registry as of the cohort day) and ``hit_1``, ``hit_3``, ``hit_7`` (1 when
    a trip filed on ``C + N`` has age exactly ``N`` against the registry as of
    ``C + N``). The four registries come from one aggregation over the
    history with conditional minimums, and only the cohort's riders are kept.
    """
    c = as_date(cohort_day)
    proc = {n: shift(c, n) for n in HORIZONS}
    last = proc[max(HORIZONS)]
    cohort = (
        trips.where((F.col("start_date") == F.lit(c)) & F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
    )
    history = trips.where(F.col("start_date") <= F.lit(last)).select(
        "user_id", "start_date", F.col("start_timestamp").alias("t")
    )
    carried_rows = carried.select(
        "user_id", F.lit(None).cast("date").alias("start_date"), F.col("first_timestamp").alias("t")
    )

    def upto(day):
        keep = F.col("start_date").isNull() | (F.col("start_date") <= F.lit(day))
        return F.min(F.when(keep, F.col("t")))

    registries = (
        history.unionByName(carried_rows)
        .groupBy("user_id")
        .agg(
            upto(c).alias("first_0"),
            *[upto(proc[n]).alias(f"first_{n}") for n in HORIZONS],
        )
        .join(cohort, "user_id", "left_semi")
    )
    # per rider, the set of trip dates filed on each processing day: built
    # map-side and a handful of dates per set, whatever the rider's trip count
    activity = (
        trips.where(F.col("start_date").isin([F.lit(d) for d in proc.values()]))
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *[
                F.collect_set(
                    F.when(F.col("start_date") == F.lit(proc[n]), F.to_date("start_timestamp"))
                ).alias(f"dates_{n}")
                for n in HORIZONS
            ]
        )
    )

    def hit(n):
        first = F.to_date(f"first_{n}")
        returned = F.exists(f"dates_{n}", lambda d: F.datediff(d, first) == F.lit(n))
        return F.coalesce(returned.cast("int"), F.lit(0)).alias(f"hit_{n}")

    return registries.join(activity, "user_id", "left").select(
        "user_id", F.to_date("first_0").alias("first_date"), *[hit(n) for n in HORIZONS]
    )


def retention_chain(trips: DataFrame, carried: DataFrame, cohort_day) -> DataFrame:
    """The cohort day's summary rows with all three flags, as after the staged runs.

    ``user_age_days`` is 7 where the day-7 flag is set (the last stage's
    horizon), else null. A rider's route rows share its flags.
    """
    c = as_date(cohort_day)
    summary = average_duration(trips.where(F.col("start_date") == F.lit(c)))
    flags = cohort_flags(trips, carried, c)
    return _attach_flags(summary, flags, ["user_id"])


def _attach_flags(summary: DataFrame, flags: DataFrame, keys: list[str]) -> DataFrame:
    # only riders who came back are looked up: few beside the summary's rows
    hits = [f"hit_{n}" for n in HORIZONS]
    joined = small_lookup(summary, flags.where(F.greatest(*hits) == 1).select(*keys, *hits), keys)
    last = max(HORIZONS)
    extra = [k for k in keys if k != "user_id"]
    return joined.select(
        *SUMMARY.fieldNames(),
        F.when(F.col(f"hit_{last}") == 1, F.lit(last)).cast("int").alias("user_age_days"),
        *[F.coalesce(F.col(f"hit_{n}"), F.lit(0)).cast("int").alias(FLAG[n]) for n in HORIZONS],
        *extra,
    )


def returns_timeline(trips: DataFrame, carried: DataFrame, first_cohort, last_cohort) -> DataFrame:
    """Per rider and filing day, each distinct trip date with the registry as of that day.

    Covers filing days up to ``last_cohort + 7``. Columns: ``user_id``,
    ``start_date``, ``trip_date`` and ``first_timestamp`` (registry as of
    ``start_date``: ``carried`` plus trips filed up to that day). Trips are
    pre-aggregated to distinct ``(rider, filing day, trip date)`` rows before
    the per-rider running minimum, which therefore spans at most a few rows
    per day whatever the rider's trip count.
    """
    last = shift(last_cohort, max(HORIZONS))
    days = rider_days(trips.where(F.col("start_date") <= F.lit(as_date(last))), carried)
    return days.where(F.col("start_date").isNotNull()).drop("next_change")


def rider_days(trips: DataFrame, carried: DataFrame) -> DataFrame:
    """``returns_timeline`` of all of ``trips``, from which every daily snapshot can be read too.

    Carried riders have a row without ``start_date``. ``next_change`` is the filing day of
    the rider's next row, null for the last: see ``registry.snapshot_on``.
    """
    day_rows = trips.groupBy(
        "user_id", "start_date", F.to_date("start_timestamp").alias("trip_date")
    ).agg(F.min("start_timestamp").alias("day_first"))
    carried_rows = (
        first_seen(carried.select("user_id", "first_timestamp"))
        .select(
            "user_id",
            F.lit(None).cast("date").alias("start_date"),
            F.lit(None).cast("date").alias("trip_date"),
            F.col("first_timestamp").alias("day_first"),
        )
    )
    w = Window.partitionBy("user_id").orderBy(F.col("start_date").asc_nulls_first())
    so_far = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        day_rows.unionByName(carried_rows)
        .withColumn("first_timestamp", F.min("day_first").over(so_far))
        .withColumn("next_change", F.lead("start_date").over(w))
        .drop("day_first")
    )


def backfill_flags(trips: DataFrame, carried: DataFrame, first_cohort, last_cohort) -> DataFrame:
    """Flags for every cohort day from ``first_cohort`` to ``last_cohort``.

    One row per rider and cohort day with any return: ``user_id, start_date``
    (the cohort day) and ``hit_1``, ``hit_3``, ``hit_7``. Each trip filed on
    ``P`` with age ``N`` in 1, 3, 7 against the registry as of ``P`` marks the
    cohort day ``P - N``, exactly as the staged daily runs would.
    """
    return flags_of(returns_timeline(trips, carried, first_cohort, last_cohort), first_cohort, last_cohort)


def flags_of(timeline: DataFrame, first_cohort, last_cohort) -> DataFrame:
    """``backfill_flags`` from the rows of ``returns_timeline`` or ``rider_days``."""
    a, b = as_date(first_cohort), as_date(last_cohort)
    t = timeline.where(F.col("user_id").isNotNull())
    age = F.datediff("trip_date", F.to_date("first_timestamp"))
    marks = t.select(
        "user_id", F.date_sub("start_date", age).alias("cohort"), age.alias("age")
    ).where(F.col("age").isin(list(HORIZONS)) & F.col("cohort").between(F.lit(a), F.lit(b)))
    return marks.groupBy("user_id", F.col("cohort").alias("start_date")).agg(
        *[F.max(F.when(F.col("age") == n, 1)).alias(f"hit_{n}") for n in HORIZONS]
    )


def retention_backfill(trips: DataFrame, carried: DataFrame, first_cohort, last_cohort) -> DataFrame:
    """``retention_chain`` of every cohort day in the range, with ``start_date`` added.

    One plan for the whole range: summaries of all days, one registry
    timeline, one join on ``(user_id, start_date)``.
    """
    a, b = as_date(first_cohort), as_date(last_cohort)
    summary = average_duration_by_day(
        trips.where(F.col("start_date").between(F.lit(a), F.lit(b)))
    )
    flags = backfill_flags(trips, carried, a, b)
    out = _attach_flags(summary, flags, ["user_id", "start_date"])
    return out.select(*RETENTION_COLUMNS, "start_date")


def stage_rows(summaries: DataFrame, flags: DataFrame, horizon: int) -> DataFrame:
    """Retention stage ``horizon`` of many cohort days: ``RETENTION`` columns and ``start_date``.

    ``summaries`` are summary rows with their day, ``flags`` those of ``backfill_flags``.
    Equal to the staged daily runs up to ``horizon``, whose later flags are still 0.
    """
    check_horizon(horizon)
    known = [n for n in HORIZONS if n <= horizon]
    hits = flags.select("user_id", "start_date", *[f"hit_{n}" for n in known]).where(F.greatest(*[F.coalesce(f"hit_{n}", F.lit(0)) for n in known], F.lit(0)) == 1)
    joined = summaries.select(*SUMMARY.fieldNames(), "start_date").join(hits, ["user_id", "start_date"], "left")
    return joined.select(
        *SUMMARY.fieldNames(),
        F.when(F.col(f"hit_{horizon}") == 1, F.lit(horizon)).cast("int").alias("user_age_days"),
        *[(F.coalesce(f"hit_{n}", F.lit(0)) if n in known else F.lit(0)).cast("int").alias(FLAG[n]) for n in HORIZONS],
        "start_date",
    )


def cohort_membership(trips: DataFrame, carried: DataFrame, first_cohort, last_cohort) -> DataFrame:
    """New riders of each cohort day in the range: ``user_id, start_date``.

    A rider belongs to cohort ``C`` when it has a trip filed on ``C`` and its
    first-seen time in the registry as of ``C`` falls on ``C``.
    """
    a, b = as_date(first_cohort), as_date(last_cohort)
    t = returns_timeline(trips, carried, a, b)
    return (
        t.where(F.col("user_id").isNotNull() & F.col("start_date").between(F.lit(a), F.lit(b)))
        .where(F.to_date("first_timestamp") == F.col("start_date"))
        .select("user_id", "start_date")
        .distinct()
    )


def cohort_rates(members: DataFrame, flags: DataFrame, days: DataFrame) -> DataFrame:
    """Retention rates per cohort day and horizon.

    ``members`` is ``user_id, start_date`` of each cohort; ``flags`` has
    ``user_id, start_date, hit_1, hit_3, hit_7``; ``days`` lists the cohort
    days to report (one column ``start_date``), so empty cohorts still give
    rows with size 0 and a null rate.
    """
    per_user = members.join(flags, ["user_id", "start_date"], "left")
    sizes = per_user.groupBy("start_date").agg(
        F.count("*").alias("cohort_size"),
        *[F.sum(F.coalesce(F.col(f"hit_{n}"), F.lit(0))).alias(f"ret_{n}") for n in HORIZONS],
    )
    stacked = days.join(sizes, "start_date", "left").select(
        F.col("start_date").alias("cohort_day"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("horizon"),
                        F.coalesce(F.col("cohort_size"), F.lit(0)).cast("bigint").alias("cohort_size"),
                        F.coalesce(F.col(f"ret_{n}"), F.lit(0)).cast("bigint").alias("returned"),
                    )
                    for n in HORIZONS
                ]
            )
        ).alias("r"),
    )
    return stacked.select(
        "cohort_day",
        F.col("r.horizon").alias("horizon"),
        F.col("r.cohort_size").alias("cohort_size"),
        F.col("r.returned").alias("returned"),
        F.try_divide(F.col("r.returned").cast("double"), F.col("r.cohort_size").cast("double")).alias("rate"),
    )
