"""Date-partitioned datasets: ``<root>/<partition_col>=yyyy-MM-dd/``.

Daily jobs address one day by its leaf folder, which also avoids listing a
root that holds years of partitions. Ranges read the root and filter on the
partition column, which Spark turns into partition pruning. Every read takes
a fixed schema; only an absent folder counts as "no rows" -- a folder that
exists but cannot be read is an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import as_date, day_label
from ..schemas import conform, with_field
from . import files

PARTITION_COL = "start_date"

# Full snapshots are kept for every day, so Parquet partitions are packed more tightly than by default.
PACKING = {"parquet": {"compression": "zstd"}}


def leaf(root: str, day, partition_col: str = PARTITION_COL) -> str:
    """Folder of one day's partition under ``root``."""
    return f"{root.rstrip('/')}/{partition_col}={day_label(day)}"


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Zero rows with ``schema``'s typed columns."""
    return spark.createDataFrame([], schema)


def _reader(spark: SparkSession, fmt: str, schema: T.StructType, options: dict | None):
    reader = spark.read.format(fmt).schema(schema)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def read_days(
    spark: SparkSession,
    root: str,
    days: Iterable,
    schema: T.StructType,
    *,
    partition_col: str = PARTITION_COL,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read the partitions of ``days``, with the day as a ``DATE`` column.

    ``schema`` describes the stored columns (without the partition column).
    Days without a folder contribute zero rows; the result keeps every
    column of ``schema`` even when the stored files lack some of them.
    """
    full = with_field(schema, partition_col, T.DateType())
    wanted = sorted({as_date(d) for d in days})
    present = [leaf(root, d, partition_col) for d in wanted if files.exists(spark, leaf(root, d, partition_col))]
    if not present:
        return empty(spark, full)
    df = _reader(spark, fmt, full, options).option("basePath", root).load(present)
    return conform(df, full)


def read_range(
    spark: SparkSession,
    root: str,
    first,
    last,
    schema: T.StructType,
    *,
    partition_col: str = PARTITION_COL,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read the partitions dated from ``first`` to ``last`` inclusive.

    The filter is on the partition column only, so Spark prunes the other
    folders without opening them. An absent root gives zero rows.
    """
    full = with_field(schema, partition_col, T.DateType())
    if not files.exists(spark, root):
        return empty(spark, full)
    df = _reader(spark, fmt, full, options).load(root)
    df = df.where(F.col(partition_col).between(F.lit(as_date(first)), F.lit(as_date(last))))
    return conform(df, full)


def stored_days(spark: SparkSession, root: str, partition_col: str = PARTITION_COL) -> list:
    """Dates of the partition folders present under ``root``, ascending."""
    prefix = f"{partition_col}="
    days = []
    for name in files.child_names(spark, root):
        if name.startswith(prefix):
            try:
                days.append(as_date(name[len(prefix):]))
            except ValueError:
                continue
    return sorted(days)


def write_day(
    df: DataFrame,
    root: str,
    day,
    *,
    partition_col: str = PARTITION_COL,
    fmt: str = "parquet",
    single_file: bool = False,
) -> str:
    """Replace the partition of ``day`` with ``df``'s rows and return its folder.

    Only that day's folder is overwritten; other partitions stay untouched.
    An empty ``df`` leaves the partition present but empty. The write runs
    in parallel, one file per task; ``single_file`` gathers the rows into one
    file for consumers that need it.
    """
    out = df.drop(partition_col) if partition_col in df.columns else df
    if single_file:
        out = out.repartition(1)
    path = leaf(root, day, partition_col)
    out.write.mode("overwrite").format(fmt).options(**PACKING.get(fmt, {})).save(path)
    return path


def write_partitioned(
    df: DataFrame,
    root: str,
    days: Iterable,
    produced_days: Iterable | None = None,
    *,
    partition_col: str = PARTITION_COL,
    fmt: str = "parquet",
    gather: bool = True,
) -> list[str]:
    """Replace the partitions of ``days`` with ``df``'s rows in one job.

    ``days`` are all the days the write is responsible for, and
    ``produced_days`` those among them that ``df`` has rows for (taken from the
    rows if not given). Each day goes to as few files as its size allows; without
    ``gather`` the rows are not shuffled for that, which suits rows whose tasks hold few
    days each. The rows are written with dynamic partition overwrite, so partitions outside
    ``days`` stay as they are and ``df`` may read the partitions it replaces; the other days
    of ``days`` are written empty, so a rerun clears a day whose result became empty.
    """
    wanted = sorted({as_date(d) for d in days})
    if produced_days is None:
        produced_days = [row[0] for row in df.select(partition_col).distinct().collect()]
    produced = {as_date(d) for d in produced_days}
    (
        (df.hint("rebalance", partition_col) if gather else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .options(**PACKING.get(fmt, {}))
        .save(root)
    )
    spark = df.sparkSession
    schema = T.StructType([f for f in df.schema.fields if f.name != partition_col])
    for day in wanted:
        if day not in produced:
            write_day(empty(spark, schema), root, day, partition_col=partition_col, fmt=fmt)
    return [leaf(root, day, partition_col) for day in wanted]
