"""Raw trip feed: JSON Lines delivered as files, one row per line.

``classify`` parses every line once; ``typed_trips`` and ``quarantine`` split
the lines into typed trip rows and lines that are not one JSON object, so
every line lands in exactly one of the two. ``field_profile`` and
``redelivered_files`` describe the delivered files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import feed as fx
from ..functions.dates import clock_micros

TYPED_COLUMNS = [
    "file_name",
    "line_no",
    "start_date",
    "user_id",
    "subscriber_type",
    "duration_sec",
    "start_station_id",
    "zip_code",
    "end_station_id",
    "start_timestamp",
]


def classify(lines: DataFrame) -> DataFrame:
    """Feed lines with the parsed value ``_v`` and ``_ok`` (line is one JSON object).

    Lines already classified are passed through unchanged.
    """
    if "_v" in lines.columns and "_ok" in lines.columns:
        return lines
    v = fx.parsed(F.col("line"))
    return lines.withColumn("_v", v).withColumn("_ok", fx.is_object_line(F.col("line"), F.col("_v")))


def typed_trips(lines: DataFrame) -> DataFrame:
    """One typed trip row per line that is a single JSON object."""
    c = classify(lines).where("_ok")
    v = F.col("_v")
    return c.select(
        "file_name",
        "line_no",
        "start_date",
        fx.text_value(v, "user_id").alias("user_id"),
        fx.text_value(v, "subscriber_type").alias("subscriber_type"),
        fx.duration_value(v).alias("duration_sec"),
        fx.text_value(v, "start_station_id").alias("start_station_id"),
        fx.text_value(v, "zip_code").alias("zip_code"),
        fx.text_value(v, "end_station_id").alias("end_station_id"),
        fx.timestamp_value(v).alias("start_timestamp"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with ``reason`` empty or malformed."""
    c = classify(lines).where(~F.col("_ok"))
    reason = F.when(fx.is_blank(F.col("line")), F.lit("empty")).otherwise(F.lit("malformed"))
    return c.select("file_name", "line_no", "start_date", "line", reason.alias("reason"))


def field_profile(lines: DataFrame) -> DataFrame:
    """Per file: line count and counts of malformed lines and field problems."""
    c = classify(lines)
    v = F.col("_v")
    ok = F.col("_ok")

    def n(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    bad_duration = fx.is_missing(v, "duration_sec") | ~(
        fx.is_number(v, "duration_sec") | fx.quoted_number(v, "duration_sec")
    )
    return c.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        n(~ok).alias("n_malformed"),
        n(ok & fx.is_missing(v, "user_id")).alias("n_no_user"),
        n(ok & fx.is_number(v, "user_id")).alias("n_numeric_user"),
        n(ok & bad_duration).alias("n_bad_duration"),
        n(ok & fx.quoted_number(v, "duration_sec")).alias("n_quoted_duration"),
        n(ok & fx.is_absent(v, "zip_code")).alias("n_no_zip_field"),
        n(ok & fx.timestamp_value(v).isNull()).alias("n_bad_timestamp"),
    )


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier-named file exactly: ``file_name, copy_of, n_lines``.

    Each file gets a fingerprint: its line count and two order-free sums of
    64-bit hashes of ``(line_no, line)``. Files sharing a fingerprint form a
    candidate group whose first name is the original; every other member is
    then checked line by line against that original alone, so the check is
    exact and linear in the lines, never pairwise within a group.
    """
    lines = lines.select("file_name", "line_no", "line").distinct()
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line", "line_no").cast("decimal(38,0)")
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )
    originals = prints.groupBy("n_lines", "h1", "h2").agg(F.min("file_name").alias("copy_of"))
    candidates = prints.join(originals, ["n_lines", "h1", "h2"]).where(
        F.col("file_name") != F.col("copy_of")
    ).select("file_name", "copy_of", "n_lines")
    mine = lines.join(
        candidates.select("file_name", "copy_of"), "file_name"
    )
    theirs = lines.select(
        F.col("file_name").alias("copy_of"), "line_no", F.col("line").alias("original_line")
    )
    matched = (
        mine.join(theirs, ["copy_of", "line_no"])
        .where(F.col("line") == F.col("original_line"))
        .groupBy("file_name", "copy_of")
        .agg(F.count(F.lit(1)).alias("n_equal"))
    )
    return (
        candidates.join(matched, ["file_name", "copy_of"])
        .where(F.col("n_equal") == F.col("n_lines"))
        .select("file_name", "copy_of", F.col("n_lines").cast("bigint"))
    )


def bike_service(lines: DataFrame) -> DataFrame:
    """Per bike: trips, hours ridden, trips with a note, and where and when it was last taken out.

    Equal lines of one filing day are one trip, so a file delivered twice changes nothing;
    they are dropped before any line is parsed. ``last_station_id`` is where the latest trip
    with a known time and end station ended (of several at once, the lowest id).
    """
    read = classify(lines.select("start_date", "line").distinct()).where("_ok")
    v = F.col("_v")
    trips = read.select(
        fx.text_value(v, "bike_id").alias("bike_id"),
        fx.text_value(v, "note").alias("note"),
        fx.duration_value(v).alias("seconds"),
        fx.timestamp_value(v).alias("last_start"),
        fx.text_value(v, "end_station_id").alias("last_station_id"),
    ).where(F.col("bike_id").isNotNull())
    # the smallest of these is the latest start, then the lowest station id
    placed = F.col("last_start").isNotNull() & F.col("last_station_id").isNotNull()
    last = F.when(placed, F.struct((-clock_micros(F.col("last_start"))).alias("until"), "last_station_id", "last_start"))
    ridden = F.when((F.col("seconds") > 0) & (F.col("seconds") <= 86400), F.col("seconds") / 3600)
    return trips.groupBy("bike_id").agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum(ridden), F.lit(0.0)).alias("hours_ridden"),
        F.count_if(F.trim("note") != "").alias("notes"),
        F.min(last).alias("last"),
    ).select("bike_id", "trips", "hours_ridden", "notes", "last.last_start", "last.last_station_id")
