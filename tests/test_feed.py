"""Raw feed lines: parsing rules, quarantine, per-file profile and re-delivered files."""

from __future__ import annotations

import datetime as dt
import json

from ridelens.operators import feed
from ridelens.plans import job_runs
from ridelens.schemas import TRIP_FEED

D = dt.date(2025, 4, 3)

# made-up feed lines covering each parsing rule
LINES = [
    json.dumps({"user_id": "  42 ", "subscriber_type": "Customer", "duration_sec": 409, "start_station_id": 7,
                "zip_code": "02139", "end_station_id": "8", "start_timestamp": "2025-04-03 08:01:22", "bike_id": 9}),
    json.dumps({"user_id": 10042700496, "duration_sec": "30", "start_timestamp": "2025-04-03T08:01:22-07:00"}),
    json.dumps({"user_id": None, "duration_sec": "about ten", "zip_code": None, "start_timestamp": "2025-04-03T08:01:22Z"}),
    json.dumps({"subscriber_type": "subscriber", "start_timestamp": "2025/04/03 08:01"}),
    json.dumps({"user_id": "z", "start_timestamp": "not recorded", "note": "x" * 300}),
    '{"user_id": "t", "durat',
    "",
    "   ",
    "[1, 2]",
    '{"user_id": "q"} trailing',
    "\t \t",
]


def _lines(spark, name="trips/2025-04-03/feed-00-0.jsonl", lines=LINES):
    return spark.createDataFrame([(name, i + 1, D, text) for i, text in enumerate(lines)], TRIP_FEED)


def test_typed_rows_follow_the_field_rules(spark):
    rows = {r.line_no: r for r in feed.typed_trips(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    r1 = rows[1]
    assert (r1.user_id, r1.duration_sec, r1.start_station_id, r1.end_station_id) == ("  42 ", 409.0, "7", "8")
    assert r1.start_timestamp == dt.datetime(2025, 4, 3, 8, 1, 22)
    assert rows[2].user_id == "10042700496" and rows[2].duration_sec == 30.0
    assert rows[2].start_timestamp == dt.datetime(2025, 4, 3, 8, 1, 22)
    assert rows[3].user_id is None and rows[3].duration_sec is None and rows[3].zip_code is None
    assert rows[3].start_timestamp == dt.datetime(2025, 4, 3, 8, 1, 22)
    assert rows[4].start_timestamp is None and rows[4].subscriber_type == "subscriber"
    assert rows[5].start_timestamp is None


def test_quarantine_and_typed_rows_partition_the_lines(spark):
    lines = _lines(spark)
    bad = {r.line_no: r.reason for r in feed.quarantine(lines).collect()}
    assert bad == {6: "malformed", 7: "empty", 8: "empty", 9: "malformed", 10: "malformed", 11: "empty"}
    good = {r.line_no for r in feed.typed_trips(lines).collect()}
    assert good.isdisjoint(bad) and good | set(bad) == set(range(1, len(LINES) + 1))


def test_field_profile_counts(spark):
    p = feed.field_profile(_lines(spark)).collect()[0].asDict()
    assert p["n_lines"] == 11 and p["n_malformed"] == 6
    assert p["n_no_user"] == 2 and p["n_numeric_user"] == 1
    assert p["n_bad_duration"] == 3 and p["n_quoted_duration"] == 1
    assert p["n_no_zip_field"] == 3 and p["n_bad_timestamp"] == 2


def test_redelivered_files_match_a_brute_force_check(spark):
    a = ["l1", "l2", "l3"]
    files = {
        "trips/d/feed-00-0.jsonl": a,
        "trips/d/feed-00-0.jsonl.retry": a,
        "trips/d/feed-01-0.jsonl": ["l1", "l2"],
        "trips/d/feed-02-0.jsonl": ["l1", "l3", "l2"],
        "trips/d/feed-03-0.jsonl": a,
    }
    rows = [(name, i + 1, D, text) for name, ls in files.items() for i, text in enumerate(ls)]
    got = {(r.file_name, r.copy_of, r.n_lines) for r in feed.redelivered_files(spark.createDataFrame(rows, TRIP_FEED)).collect()}
    expected = set()
    names = sorted(files)
    for n in names:
        original = next(m for m in names if files[m] == files[n])
        if original != n:
            expected.add((n, original, len(files[n])))
    assert got == expected


def test_only_single_objects_count_as_trips(spark):
    # made-up lines that begin with a whole object but hold more than that
    lines = ['{"user_id":"a"}{"user_id":"b"}', '{"user_id":"a"} junk}', '{"user_id":"a"}}', '{"user_id":"a"},{"user_id":"b"}', ' {"user_id":"a"} ']
    bad = {r.line_no for r in feed.quarantine(_lines(spark, lines=lines)).collect()}
    assert bad == {1, 2, 3, 4}
    assert [r.user_id for r in feed.typed_trips(_lines(spark, lines=lines)).collect()] == ["a"]


def test_a_corrected_feed_leaves_nothing_stale(spark, scratch):
    # a made-up broken line, mended in the second delivery, and a good one that is broken there
    for line, trips, quarantined in (('{"user_id": "a"', 0, 1), ('{"user_id": "a"}', 1, 0), ("{", 0, 1)):
        good, bad = job_runs.ingest_feed(_lines(spark, lines=[line]), scratch, [D])
        assert spark.read.schema("user_id string").parquet(good).count() == trips
        assert spark.read.schema("line string").parquet(bad).count() == quarantined
