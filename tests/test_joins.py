"""The skew-aware lookup join equals a plain join and spreads a hot key's rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridelens.operators import joins, retention


def test_equals_plain_join_with_a_hot_key(spark):
    # made-up rows: rider "fleet" holds most trips, one row has no rider
    rows = [("fleet", i % 7, dt.datetime(2025, 4, 1, 8) + dt.timedelta(minutes=i)) for i in range(3000)]
    rows += [(f"r{i}", i, dt.datetime(2025, 4, 1, 9)) for i in range(50)] + [(None, 1, None)]
    big = spark.createDataFrame(rows, "user_id string, station int, t timestamp_ntz")
    lookup = spark.createDataFrame(
        [("fleet", 1.0)] + [(f"r{i}", float(i)) for i in range(0, 50, 2)], "user_id string, score double"
    )
    hot = [r.user_id for r in joins.hot_keys(big, "user_id", 0.05).collect()]
    assert hot == ["fleet"]
    got = joins.skew_aware_lookup(big, lookup, "user_id", hot_share=0.05, buckets=8)
    want = big.join(lookup, "user_id", "left")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    spread = (
        big.join(F.broadcast(joins.hot_keys(big, "user_id", 0.05)), "user_id")
        .select(F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(8)).alias("s"))
        .distinct()
        .count()
    )
    assert spread == 8
    inner = joins.skew_aware_lookup(big, lookup, "user_id", "inner", hot_share=0.05, buckets=8)
    assert inner.count() == big.join(lookup, "user_id").count()


def test_several_keys_equal_a_plain_join(spark):
    # made-up rows: one rider and day hold most rows, some keys are null in part
    rows = [("fleet", 1, i) for i in range(500)] + [("fleet", 2, 1), ("a", 1, 1), ("a", None, 2), (None, 1, 3)]
    big = spark.createDataFrame(rows, "user_id string, day int, n int")
    lookup = spark.createDataFrame([("fleet", 1, "x"), ("a", 1, "y"), ("a", None, "z")], "user_id string, day int, v string")
    keys = ["user_id", "day"]
    assert [tuple(r)[:2] for r in joins.hot_keys(big, keys, 0.05).collect()] == [("fleet", 1)]
    got = joins.skew_aware_lookup(big, lookup, keys, hot_share=0.05, buckets=8)
    want = big.join(lookup, keys, "left")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_summary_rows_of_a_hot_rider_reach_several_tasks(spark):
    # made-up summary: rider "fleet" has most routes
    rows = [("fleet", str(i), 1.5) for i in range(400)] + [(f"r{i}", "1", 2.0) for i in range(40)] + [(None, "1", 2.0)]
    summary = spark.createDataFrame(rows, "user_id string, start_station_id string, avg_duration_sec double")
    returners = spark.createDataFrame([("fleet",), ("r1",)], "user_id string")
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in plain}
    try:
        for name, value in plain.items():
            spark.conf.set(name, value)
        marked = retention.mark_returners(summary, returners, 3).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(marked) == len(rows)
    assert {r.user_id for r in marked if r.user_age_days == 3} == {"fleet", "r1"}
    assert len({r.task for r in marked if r.user_id == "fleet"}) > 1
