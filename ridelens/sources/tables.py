"""Readers for the input tables of a warehouse folder.

A warehouse folder holds one Parquet table per name (``trips.parquet``,
``rider_registry.parquet``, ``stations.parquet``, ``trip_feed.parquet``).
Each table is read with its fixed schema; day selections are filters on the
``start_date`` column, which Spark pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import as_date

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS,
    "rider_registry": schemas.REGISTRY_TABLE,
    "stations": schemas.STATIONS,
    "trip_feed": schemas.TRIP_FEED,
}

# Day of the registry snapshot carried in from before the trip span.
CARRIED_SNAPSHOT_DAY = "2025-03-31"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trips")


def trips_on(spark: SparkSession, tables_dir: str, day) -> DataFrame:
    """Trips filed on ``day``."""
    return trips(spark, tables_dir).where(F.col("start_date") == F.lit(as_date(day)))


def trips_between(spark: SparkSession, tables_dir: str, first, last) -> DataFrame:
    """Trips filed from ``first`` to ``last`` inclusive (by filing day only)."""
    return trips(spark, tables_dir).where(
        F.col("start_date").between(F.lit(as_date(first)), F.lit(as_date(last)))
    )


def trips_through(spark: SparkSession, tables_dir: str, last) -> DataFrame:
    """Trips filed on or before ``last``."""
    return trips(spark, tables_dir).where(F.col("start_date") <= F.lit(as_date(last)))


def registry_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rider_registry")


def carried_snapshot(spark: SparkSession, tables_dir: str, day=CARRIED_SNAPSHOT_DAY) -> DataFrame:
    """The stored first-seen snapshot for ``day``: ``user_id, first_timestamp``."""
    return (
        registry_table(spark, tables_dir)
        .where(F.col("snapshot_date") == F.lit(as_date(day)))
        .select("user_id", "first_timestamp")
    )


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stations")


def trip_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_feed")
