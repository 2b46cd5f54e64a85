"""Report queries over a warehouse folder: trip quality, stations, routes, cohorts, sketches, feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..operators import cohorts, demand, durations, feed, habits, journeys, network, quality, registry, releases, sketches, stations
from ..sources import storage, tables

SPAN_FIRST = "2025-04-01"
SPAN_LAST = "2025-05-12"
COHORT_DAY = "2025-04-10"


# --------------------------------------------------------------- quality


def daily_active(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing day: trips and distinct active riders."""
    return quality.active_riders(tables.trips(spark, tables_dir))


def lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing day, trips by how many days after their start they were filed."""
    return quality.lateness_report(tables.trips(spark, tables_dir))


def repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing day, rows that repeat another row of that day."""
    return quality.repeat_report(tables.trips(spark, tables_dir))


def distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with re-delivered copies removed."""
    return quality.drop_repeats(tables.trips(spark, tables_dir))


def value_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing day, counts of rows with values to flag."""
    return quality.value_flags(tables.trips(spark, tables_dir), tables.stations(spark, tables_dir))


def subscriber_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, riders who started as customers and first rode as subscribers that day."""
    return quality.conversions_by_day(tables.trips(spark, tables_dir))


def rider_growth(spark: SparkSession, tables_dir: str, first_day=SPAN_FIRST) -> DataFrame:
    """Per week, riders new, retained, resurrected and lost."""
    return habits.growth(tables.trips(spark, tables_dir), tables.registry_table(spark, tables_dir), first_day)


def route_habits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing day and rider, the most used route of the trailing 28 days."""
    return habits.favourite_routes(tables.trips(spark, tables_dir))


def rider_journeys(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Trips a rider makes in quick succession, joined into journeys."""
    return journeys.journeys(tables.trips(spark, tables_dir), pause_minutes)


def bikes_in_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour, bikes out on average and at the peak."""
    return journeys.bikes_out(tables.trips(spark, tables_dir))


def report_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, riders and mean duration per week, city and rider type, with every subtotal."""
    return releases.report_cube(tables.trips(spark, tables_dir), tables.stations(spark, tables_dir))


def open_data(spark: SparkSession, tables_dir: str, least_riders: int = 5, root: str | None = None) -> DataFrame:
    """Publish weekly route counts that each stand for at least ``least_riders`` riders."""
    counts = releases.safe_route_counts(tables.trips(spark, tables_dir), least_riders)
    return releases.publish(spark, counts, root or storage.fresh_location(spark, "open-data"), least_riders)


# -------------------------------------------------------------- stations


def stock_needs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and station, bikes and free docks needed at midnight."""
    return stations.stock_needs(tables.trips(spark, tables_dir), tables.stations(spark, tables_dir))


def unknown_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per station id missing from the station table, by role."""
    return stations.unknown_station_use(tables.trips(spark, tables_dir), tables.stations(spark, tables_dir))


def named_summary(spark: SparkSession, tables_dir: str, day=COHORT_DAY) -> DataFrame:
    """A day's duration summary with station names attached."""
    summary = durations.average_duration(tables.trips_on(spark, tables_dir, day))
    return stations.with_station_names(summary, tables.stations(spark, tables_dir))


def station_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing day and station: departures, arrivals and net bikes."""
    return stations.flow_balance(tables.trips(spark, tables_dir))


def station_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per filing day and known station: departures, arrivals, docks and movements per dock."""
    flow = stations.flow_balance(tables.trips(spark, tables_dir))
    return stations.utilisation(flow, tables.stations(spark, tables_dir))


def busiest_routes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used routes of each filing day."""
    return stations.top_routes(tables.trips(spark, tables_dir), k)


def route_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile duration per route."""
    return stations.duration_percentiles(tables.trips(spark, tables_dir))


# --------------------------------------------------------------- cohorts


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.new_rider_activity(
        tables.trips(spark, tables_dir), tables.registry_table(spark, tables_dir)
    )


def daily_cohort_curve(
    spark: SparkSession, tables_dir: str, first=SPAN_FIRST, last=SPAN_LAST
) -> DataFrame:
    """Share of each day's new riders active 0 to 14 days later."""
    return cohorts.daily_curve(_activity(spark, tables_dir), as_date(first), as_date(last))


def weekly_cohort_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts and the share active in each following week."""
    return cohorts.weekly_curve(_activity(spark, tables_dir))


def first_returns(spark: SparkSession, tables_dir: str, day="2025-04-30") -> DataFrame:
    """Share of each week's new riders back within one to seven days, as known on ``day``."""
    return cohorts.return_curve(tables.trips(spark, tables_dir), tables.registry_table(spark, tables_dir), as_date(day))


def registry_changes(spark: SparkSession, tables_dir: str, first=SPAN_FIRST):
    """Carried snapshot, trips and the span's last day for the registry reports."""
    trips = tables.trips(spark, tables_dir)
    carried = tables.carried_snapshot(spark, tables_dir)
    last = trips.agg(F.max("start_date")).first()[0] or as_date(first)
    return carried, trips, last


def added_riders(spark: SparkSession, tables_dir: str, first=SPAN_FIRST) -> DataFrame:
    """Riders added to the registry on each day with their first-seen time."""
    carried, trips, last = registry_changes(spark, tables_dir, first)
    return registry.registry_additions(carried, trips, first, last)


def new_rider_counts(spark: SparkSession, tables_dir: str, first=SPAN_FIRST) -> DataFrame:
    """Number of non-null riders added to the registry on each day; 0 when none."""
    carried, trips, last = registry_changes(spark, tables_dir, first)
    added = registry.registry_additions(carried, trips, first, last)
    counts = added.where(F.col("user_id").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_riders")
    )
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(first)), F.lit(last))).alias("day")
    )
    return days.join(counts, "day", "left").select(
        "day", F.coalesce(F.col("new_riders"), F.lit(0)).cast("bigint").alias("new_riders")
    )


def first_seen_revisions(spark: SparkSession, tables_dir: str, first=SPAN_FIRST) -> DataFrame:
    """Riders whose first-seen time moved earlier after they were registered."""
    carried, trips, last = registry_changes(spark, tables_dir, first)
    return registry.late_revisions(carried, trips, first, last)


# -------------------------------------------------------------- sketches


def approx_riders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct riders per filing day from HLL sketches."""
    return sketches.approx_daily_riders(tables.trips(spark, tables_dir))


def approx_riders_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct riders per start station."""
    return sketches.approx_riders_per_station(tables.trips(spark, tables_dir))


def approx_route_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile duration per route."""
    return sketches.approx_duration_quantiles(tables.trips(spark, tables_dir))


def heavy_hitter_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes carrying at least one percent of all routed trips."""
    return sketches.heavy_routes(tables.trips(spark, tables_dir))


# ------------------------------------------------------------------ feed


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered feed file, counts of line and field problems."""
    return feed.field_profile(tables.trip_feed(spark, tables_dir))


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that are not one JSON object, with the reason."""
    return feed.quarantine(tables.trip_feed(spark, tables_dir))


def feed_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files delivered again under another name."""
    return feed.redelivered_files(tables.trip_feed(spark, tables_dir))


def bike_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bike of the feed, how much it was ridden, what riders noted and where it was left."""
    return feed.bike_service(tables.trip_feed(spark, tables_dir))


def station_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the network of trips depends on each station."""
    return network.station_ranks(tables.trips(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str, day="2025-04-29") -> DataFrame:
    """Store the demand model as of ``day`` and forecast each station's departures per hour for a week."""
    fitted = demand.fit(tables.trips(spark, tables_dir), tables.stations(spark, tables_dir), day)
    return demand.forecast(storage.stored(spark, fitted, "demand-model"), day)
