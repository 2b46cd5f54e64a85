"""Fixed schemas and the configured column sets.

Every reader in the library passes one of these schemas, so no job spends a
pass on schema inference and every output keeps its columns even when a
column is entirely null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The five columns that identify one summary row: a rider on one route.
KEYS = ["user_id", "subscriber_type", "start_station_id", "end_station_id", "zip_code"]

# The configured column sets: the user sightings pair, the seven trip columns
# and the station pair, each in its configured order.
COLUMN_SETS = {
    "user": ["user_id", "start_timestamp"],
    "trip": [
        "user_id",
        "subscriber_type",
        "duration_sec",
        "start_station_id",
        "zip_code",
        "end_station_id",
        "start_timestamp",
    ],
    "station": ["station_id", "name"],
}

# Horizons the retention stages support, in the order the stages run.
HORIZONS = (1, 3, 7)

TRIP_COLUMNS = COLUMN_SETS["trip"]

TRIPS = T.StructType(
    [
        T.StructField("start_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("subscriber_type", T.StringType()),
        T.StructField("duration_sec", T.DoubleType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("start_timestamp", T.TimestampNTZType()),
    ]
)

REGISTRY_TABLE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_timestamp", T.TimestampNTZType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("first_timestamp", T.TimestampNTZType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("dock_count", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

TRIP_FEED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("line", T.StringType()),
    ]
)

SUMMARY = T.StructType(
    [T.StructField(k, T.StringType()) for k in KEYS]
    + [T.StructField("avg_duration_sec", T.DoubleType())]
)

RETENTION = T.StructType(
    SUMMARY.fields
    + [
        T.StructField("user_age_days", T.IntegerType()),
        T.StructField("retention_1", T.IntegerType()),
        T.StructField("retention_3", T.IntegerType()),
        T.StructField("retention_7", T.IntegerType()),
    ]
)

RETENTION_COLUMNS = RETENTION.fieldNames()


def with_field(schema: T.StructType, name: str, data_type: T.DataType) -> T.StructType:
    """Return ``schema`` with one more nullable field appended."""
    return T.StructType(schema.fields + [T.StructField(name, data_type)])


def project(df: DataFrame, name: str) -> DataFrame:
    """Select a configured column set, in its configured order.

    An unknown set name is an error rather than an empty selection, so a typo
    in a job's configuration cannot silently produce column-less output.
    """
    if name not in COLUMN_SETS:
        raise KeyError(f"unknown column set {name!r}; configured sets: {sorted(COLUMN_SETS)}")
    return df.select(*COLUMN_SETS[name])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, casting each to its declared type.

    Columns missing from ``df`` become typed nulls, so a stage that never
    wrote a column (or a JSON file that omitted an all-null one) still reads
    back with the full schema.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
