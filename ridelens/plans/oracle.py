"""DuckDB SQL that states the expected result of the queries, for testing.

Each constant is plain SQL over views named like the input tables
(``trips``, ``rider_registry``, ``stations``, ``trip_feed``) and uses the
same default days as the query functions. The SQL is written independently
of the Spark plans (correlated ``EXISTS``, per-day recomputation, window
ranks) so that agreement means something.
"""

from __future__ import annotations

KEYS = "user_id, subscriber_type, start_station_id, end_station_id, zip_code"


def _registry_as_of(day: str) -> str:
    """Registry as of ``day``: carried snapshot plus trips filed up to ``day``."""
    return f"""(SELECT user_id, min(t) AS first_timestamp FROM (
        SELECT user_id, first_timestamp AS t FROM rider_registry WHERE snapshot_date = DATE '2025-03-31'
        UNION ALL
        SELECT user_id, start_timestamp AS t FROM trips WHERE start_date <= DATE '{day}'
    ) GROUP BY user_id)"""


def _summary(day: str) -> str:
    return f"""(SELECT {KEYS}, avg(duration_sec) AS avg_duration_sec
        FROM trips WHERE start_date = DATE '{day}' GROUP BY ALL)"""


def _returned_on(user: str, process_day: str, n: int) -> str:
    return f"""EXISTS (SELECT 1 FROM trips t JOIN {_registry_as_of(process_day)} r
        ON t.user_id = r.user_id WHERE t.user_id = {user}
        AND t.start_date = DATE '{process_day}'
        AND date_diff('day', CAST(r.first_timestamp AS DATE), CAST(t.start_timestamp AS DATE)) = {n})"""


def _plus(day: str, n: int) -> str:
    import datetime as dt

    return (dt.date.fromisoformat(day) + dt.timedelta(days=n)).isoformat()


DAY_SUMMARY_SQL = f"SELECT * FROM {_summary('2025-04-10')}"

DAY_SUMMARY_WITH_DATE_SQL = f"SELECT *, DATE '2025-04-10' AS start_date FROM {_summary('2025-04-10')}"

TRIPS_OF_DAY_SQL = "SELECT * FROM trips WHERE start_date = DATE '2025-04-10'"

TRIPS_OF_RANGE_SQL = "SELECT * FROM trips WHERE start_date BETWEEN DATE '2025-04-08' AND DATE '2025-04-14'"

TRIPS_OF_DAYS_SQL = "SELECT * FROM trips WHERE start_date IN (DATE '2025-04-10', DATE '2025-06-30')"

CARRIED_SNAPSHOT_SQL = (
    "SELECT user_id, first_timestamp, snapshot_date FROM rider_registry "
    "WHERE snapshot_date = DATE '2025-03-31'"
)

TRIP_COLUMN_SET_SQL = (
    "SELECT user_id, subscriber_type, duration_sec, start_station_id, zip_code, "
    "end_station_id, start_timestamp FROM trips"
)

STATION_COLUMN_SET_SQL = "SELECT station_id, name FROM stations"

DAY_SIGHTINGS_SQL = (
    "SELECT user_id, start_timestamp AS first_timestamp FROM trips WHERE start_date = DATE '2025-04-10'"
)

STACKED_SIGHTINGS_SQL = """
SELECT user_id, first_timestamp FROM rider_registry
UNION ALL
SELECT user_id, start_timestamp FROM trips WHERE start_date = DATE '2025-04-01'
"""

FIRST_SEEN_SQL = "SELECT user_id, min(start_timestamp) AS first_timestamp FROM trips GROUP BY user_id"

TRIPS_WITH_FIRST_SEEN_SQL = f"""
SELECT t.*, r.first_timestamp FROM trips t LEFT JOIN {_registry_as_of('2025-04-11')} r
ON t.user_id = r.user_id WHERE t.start_date = DATE '2025-04-11'
"""

TRIPS_WITH_AGE_SQL = f"""
SELECT t.*, r.first_timestamp,
  CAST(date_diff('day', CAST(r.first_timestamp AS DATE), CAST(t.start_timestamp AS DATE)) AS INTEGER) AS user_age_days
FROM trips t LEFT JOIN {_registry_as_of('2025-04-11')} r
ON t.user_id = r.user_id WHERE t.start_date = DATE '2025-04-11'
"""

TRIPS_AT_AGE_ONE_SQL = f"SELECT * FROM ({TRIPS_WITH_AGE_SQL}) WHERE user_age_days = 1"

RETURNERS_AT_AGE_ONE_SQL = f"""
SELECT DISTINCT user_id, CAST(1 AS INTEGER) AS user_age_days
FROM ({TRIPS_WITH_AGE_SQL}) WHERE user_age_days = 1 AND user_id IS NOT NULL
"""

SUMMARY_WITH_RETURNERS_SQL = f"""
SELECT s.*, CASE WHEN {_returned_on('s.user_id', '2025-04-11', 1)} THEN 1 END::INTEGER AS user_age_days
FROM {_summary('2025-04-10')} s
"""

STAGE_ROW_COUNT_SQL = f"""
SELECT count(*) AS n_rows, count(user_age_days) AS n_returner_rows FROM ({SUMMARY_WITH_RETURNERS_SQL})
"""

STAGE_WITHOUT_RETURNERS_SQL = f"""
SELECT s.*,
  CASE WHEN {_returned_on('s.user_id', '2025-05-19', 7)} THEN 7 END::INTEGER AS user_age_days,
  0::INTEGER AS retention_1, 0::INTEGER AS retention_3,
  CAST({_returned_on('s.user_id', '2025-05-19', 7)} AS INTEGER) AS retention_7
FROM {_summary('2025-05-12')} s
"""

COHORT_DAYS_SQL = """
SELECT d.start_date, h.horizon::INTEGER AS horizon, CAST(d.start_date - h.horizon AS DATE) AS cohort_date,
  strftime(CAST(d.start_date - h.horizon AS DATE), '%Y-%m-%d') AS cohort_label
FROM (SELECT DISTINCT start_date FROM trips) d, (VALUES (1), (3), (7)) h(horizon)
"""


def _chain(cohort: str, with_date: bool = False) -> str:
    d1, d3, d7 = _plus(cohort, 1), _plus(cohort, 3), _plus(cohort, 7)
    tail = f", DATE '{cohort}' AS start_date" if with_date else ""
    return f"""
SELECT s.*,
  CASE WHEN {_returned_on('s.user_id', d7, 7)} THEN 7 END::INTEGER AS user_age_days,
  CAST({_returned_on('s.user_id', d1, 1)} AS INTEGER) AS retention_1,
  CAST({_returned_on('s.user_id', d3, 3)} AS INTEGER) AS retention_3,
  CAST({_returned_on('s.user_id', d7, 7)} AS INTEGER) AS retention_7{tail}
FROM {_summary(cohort)} s
"""


RETENTION_CHAIN_SQL = _chain("2025-04-10")

STAGE_ONE_SQL = f"""
SELECT s.*,
  CASE WHEN {_returned_on('s.user_id', '2025-04-11', 1)} THEN 1 END::INTEGER AS user_age_days,
  CAST({_returned_on('s.user_id', '2025-04-11', 1)} AS INTEGER) AS retention_1,
  0::INTEGER AS retention_3, 0::INTEGER AS retention_7
FROM {_summary('2025-04-10')} s
"""

STAGE_ONE_WITH_PARTITION_SQL = f"SELECT *, 1::INTEGER AS horizon, DATE '2025-04-10' AS start_date FROM ({STAGE_ONE_SQL})"

STAGE_THREE_SQL = f"""
SELECT s.*,
  CASE WHEN {_returned_on('s.user_id', '2025-04-13', 3)} THEN 3 END::INTEGER AS user_age_days,
  CAST({_returned_on('s.user_id', '2025-04-11', 1)} AS INTEGER) AS retention_1,
  CAST({_returned_on('s.user_id', '2025-04-13', 3)} AS INTEGER) AS retention_3,
  0::INTEGER AS retention_7
FROM {_summary('2025-04-10')} s
"""

STAGE_SEVEN_SQL = f"""
SELECT s.*,
  CASE WHEN {_returned_on('s.user_id', '2025-04-17', 7)} THEN 7 END::INTEGER AS user_age_days,
  CAST({_returned_on('s.user_id', '2025-04-11', 1)} AS INTEGER) AS retention_1,
  CAST({_returned_on('s.user_id', '2025-04-13', 3)} AS INTEGER) AS retention_3,
  CAST({_returned_on('s.user_id', '2025-04-17', 7)} AS INTEGER) AS retention_7
FROM {_summary('2025-04-10')} s
"""

PREVIOUS_STAGE_OF_SUMMARY_SQL = f"""
SELECT s.*, NULL::INTEGER AS user_age_days, NULL::INTEGER AS retention_1,
  NULL::INTEGER AS retention_3, NULL::INTEGER AS retention_7
FROM {_summary('2025-04-10')} s
"""


def _cohort_members(cohort: str) -> str:
    return f"""(SELECT DISTINCT t.user_id FROM trips t JOIN {_registry_as_of(cohort)} r ON t.user_id = r.user_id
        WHERE t.start_date = DATE '{cohort}' AND CAST(r.first_timestamp AS DATE) = DATE '{cohort}')"""


def _rate(cohort: str) -> str:
    parts = []
    for n in (1, 3, 7):
        parts.append(
            f"""SELECT DATE '{cohort}' AS cohort_day, {n}::INTEGER AS horizon, count(*)::BIGINT AS cohort_size,
  count(*) FILTER (WHERE {_returned_on('m.user_id', _plus(cohort, n), n)})::BIGINT AS returned,
  CAST(count(*) FILTER (WHERE {_returned_on('m.user_id', _plus(cohort, n), n)}) AS DOUBLE) / NULLIF(count(*), 0) AS rate
FROM {_cohort_members(cohort)} m"""
        )
    return "\nUNION ALL\n".join(parts)


COHORT_RATE_SQL = _rate("2025-04-10")

COHORT_RATE_BY_TYPE_SQL = "\nUNION ALL\n".join(
    f"""SELECT ty.subscriber_type, {n}::INTEGER AS horizon, count(*)::BIGINT AS cohort_size,
  count(*) FILTER (WHERE {_returned_on('m.user_id', _plus('2025-04-10', n), n)})::BIGINT AS returned,
  CAST(count(*) FILTER (WHERE {_returned_on('m.user_id', _plus('2025-04-10', n), n)}) AS DOUBLE) / count(*) AS rate
FROM {_cohort_members('2025-04-10')} m
JOIN (SELECT DISTINCT user_id, subscriber_type FROM trips WHERE start_date = DATE '2025-04-10') ty
  ON ty.user_id = m.user_id
GROUP BY ty.subscriber_type"""
    for n in (1, 3, 7)
)

DAILY_ACTIVE_SQL = """
SELECT start_date, count(*) AS trips, count(DISTINCT user_id) AS active_riders FROM trips GROUP BY start_date
"""

LATENESS_SQL = """
SELECT start_date, CAST(date_diff('day', CAST(start_timestamp AS DATE), start_date) AS INTEGER) AS days_late,
  count(*) AS n_trips FROM trips GROUP BY ALL
"""

REPEATS_SQL = """
SELECT start_date, count(*) AS n_rows, count(DISTINCT (user_id, subscriber_type, duration_sec, start_station_id,
  zip_code, end_station_id, start_timestamp)) AS n_distinct,
  count(*) - count(DISTINCT (user_id, subscriber_type, duration_sec, start_station_id, zip_code, end_station_id,
  start_timestamp)) AS n_repeated
FROM trips GROUP BY start_date
"""

DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM trips"

UNKNOWN_STATIONS_SQL = """
SELECT start_station_id AS station_id, 'start' AS role, count(*) AS n_trips FROM trips
WHERE start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM stations) GROUP BY 1
UNION ALL
SELECT end_station_id, 'end', count(*) FROM trips
WHERE end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM stations) GROUP BY 1
"""

NAMED_SUMMARY_SQL = f"""
SELECT s.*, a.name AS start_station_name, b.name AS end_station_name
FROM {_summary('2025-04-10')} s
LEFT JOIN stations a ON a.station_id = s.start_station_id
LEFT JOIN stations b ON b.station_id = s.end_station_id
"""

STATION_BALANCE_SQL = """
WITH m AS (
  SELECT start_date, start_station_id AS station_id, 1 AS dep, 0 AS arr FROM trips WHERE start_station_id IS NOT NULL
  UNION ALL
  SELECT start_date, end_station_id, 0, 1 FROM trips WHERE end_station_id IS NOT NULL
)
SELECT start_date, station_id, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
  (sum(arr) - sum(dep))::BIGINT AS net FROM m GROUP BY ALL
"""

BUSIEST_ROUTES_SQL = """
SELECT start_date, rank::INTEGER AS rank, start_station_id, end_station_id, n_trips FROM (
  SELECT *, row_number() OVER (PARTITION BY start_date ORDER BY n_trips DESC,
      start_station_id COLLATE "C", end_station_id COLLATE "C") AS rank
  FROM (SELECT start_date, start_station_id, end_station_id, count(*) AS n_trips
        FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
        GROUP BY start_date, start_station_id, end_station_id)
) WHERE rank <= 10
"""

ROUTE_PERCENTILES_SQL = """
WITH v AS (
  SELECT start_station_id, end_station_id, duration_sec,
    row_number() OVER (PARTITION BY start_station_id, end_station_id ORDER BY duration_sec) AS pos,
    count(*) OVER (PARTITION BY start_station_id, end_station_id) AS n
  FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND duration_sec IS NOT NULL
), r AS (SELECT DISTINCT start_station_id, end_station_id FROM trips
         WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL)
SELECT r.start_station_id, r.end_station_id, coalesce(max(v.n), 0)::BIGINT AS n_durations,
  max(v.duration_sec) FILTER (WHERE v.pos = (v.n * 50 + 99) // 100) AS p50,
  max(v.duration_sec) FILTER (WHERE v.pos = (v.n * 90 + 99) // 100) AS p90
FROM r LEFT JOIN v USING (start_station_id, end_station_id) GROUP BY ALL
"""

VALUE_CHECKS_SQL = """
SELECT start_date, count(*) AS n_rows,
  count(*) FILTER (WHERE user_id IS NULL) AS n_null_user,
  count(*) FILTER (WHERE duration_sec IS NULL) AS n_null_duration,
  count(*) FILTER (WHERE duration_sec <= 0) AS n_nonpositive_duration,
  count(*) FILTER (WHERE duration_sec > 86400) AS n_over_day_duration,
  count(*) FILTER (WHERE start_timestamp IS NULL) AS n_null_timestamp,
  count(*) FILTER (WHERE (start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT station_id FROM stations))
                      OR (end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT station_id FROM stations)))
    AS n_unknown_station,
  count(*) FILTER (WHERE CAST(start_timestamp AS DATE) < start_date) AS n_late
FROM trips GROUP BY start_date
"""

_DAYS_OF_SPAN = """(SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-04-01',
    (SELECT max(start_date) FROM trips) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))"""


def _registry_at_day() -> str:
    """Registry per day X of the span (X - 1 for the previous snapshot), recomputed per day."""
    return f"""(SELECT x.day, u.user_id, min(u.t) AS first_timestamp
  FROM (SELECT day FROM {_DAYS_OF_SPAN} UNION ALL SELECT DATE '2025-03-31') x
  JOIN (SELECT user_id, first_timestamp AS t, DATE '2025-03-31' AS filed FROM rider_registry
        UNION ALL SELECT user_id, start_timestamp, start_date FROM trips) u ON u.filed <= x.day
  GROUP BY x.day, u.user_id)"""


REGISTRY_DIFF_SQL = f"""
WITH reg AS {_registry_at_day()}
SELECT cur.day, cur.user_id, cur.first_timestamp FROM reg cur
WHERE cur.day >= DATE '2025-04-01' AND NOT EXISTS (
  SELECT 1 FROM reg prev WHERE prev.day = cur.day - 1 AND prev.user_id IS NOT DISTINCT FROM cur.user_id)
"""

NEW_RIDER_COUNTS_SQL = f"""
SELECT d.day, count(a.user_id)::BIGINT AS new_riders FROM {_DAYS_OF_SPAN} d
LEFT JOIN ({REGISTRY_DIFF_SQL}) a ON a.day = d.day GROUP BY d.day
"""

LATE_REVISIONS_SQL = f"""
WITH reg AS {_registry_at_day()}
SELECT cur.day AS revision_day, cur.user_id, prev.first_timestamp AS previous_first, cur.first_timestamp AS new_first
FROM reg cur JOIN reg prev ON prev.day = cur.day - 1 AND prev.user_id IS NOT DISTINCT FROM cur.user_id
WHERE cur.day >= DATE '2025-04-01' AND cur.first_timestamp IS NOT NULL
  AND (prev.first_timestamp IS NULL OR cur.first_timestamp < prev.first_timestamp)
"""

DAILY_SNAPSHOTS_SQL = f"""
WITH reg AS {_registry_at_day()}
SELECT day AS snapshot_date, user_id, first_timestamp FROM reg WHERE day >= DATE '2025-04-01'
"""

_NEW_RIDERS = """(SELECT f.user_id, f.first_day FROM (
    SELECT user_id, CAST(min(start_timestamp) AS DATE) AS first_day FROM trips
    WHERE user_id IS NOT NULL GROUP BY user_id) f
  WHERE f.first_day IS NOT NULL AND f.user_id NOT IN (SELECT user_id FROM rider_registry WHERE user_id IS NOT NULL))"""

DAILY_COHORT_CURVE_SQL = f"""
WITH n AS {_NEW_RIDERS}, sizes AS (
  SELECT first_day, count(*) AS cohort_size FROM n
  WHERE first_day BETWEEN DATE '2025-04-01' AND DATE '2025-05-12' GROUP BY first_day
), ages AS (SELECT range::INTEGER AS age_days FROM range(0, 15))
SELECT *, CAST(active AS DOUBLE) / cohort_size AS share FROM (
SELECT s.first_day AS cohort_day, a.age_days, s.cohort_size::BIGINT AS cohort_size,
  (SELECT count(*) FROM n WHERE n.first_day = s.first_day AND EXISTS (
     SELECT 1 FROM trips t WHERE t.user_id = n.user_id
     AND CAST(t.start_timestamp AS DATE) = s.first_day + a.age_days))::BIGINT AS active
FROM sizes s, ages a)
"""

WEEKLY_COHORT_CURVE_SQL = f"""
WITH n AS (SELECT user_id, CAST(date_trunc('week', first_day) AS DATE) AS cohort_week FROM {_NEW_RIDERS}),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM n GROUP BY cohort_week),
offs AS (SELECT range::INTEGER AS week_offset FROM range(0, 6))
SELECT *, CAST(active AS DOUBLE) / cohort_size AS share FROM (
SELECT s.cohort_week, o.week_offset, s.cohort_size::BIGINT AS cohort_size,
  (SELECT count(*) FROM n WHERE n.cohort_week = s.cohort_week AND EXISTS (
     SELECT 1 FROM trips t WHERE t.user_id = n.user_id
     AND CAST(t.start_timestamp AS DATE) BETWEEN s.cohort_week + 7 * o.week_offset
                                           AND s.cohort_week + 7 * o.week_offset + 6))::BIGINT AS active
FROM sizes s, offs o)
"""

REGISTRY_AS_OF_SQL = f"SELECT * FROM {_registry_as_of('2025-04-17')}"

REGISTRY_AS_OF_WITH_DATE_SQL = f"SELECT *, DATE '2025-04-17' AS start_date FROM {_registry_as_of('2025-04-17')}"

REGISTRY_FROM_FIRST_DAY_SQL = """
SELECT user_id, min(start_timestamp) AS first_timestamp FROM trips WHERE start_date = DATE '2025-04-01' GROUP BY user_id
"""

NO_VIOLATIONS_SQL = "SELECT CAST(NULL AS VARCHAR) AS user_id, CAST(NULL AS VARCHAR) AS issue WHERE false"

SUMMARIES_ALL_DAYS_SQL = f"""
SELECT {KEYS}, avg(duration_sec) AS avg_duration_sec, start_date FROM trips GROUP BY ALL
"""

DAILY_ENTRY_SQL = f"""
SELECT 'summary' AS output, DATE '2025-04-17' AS partition_date, (SELECT count(*) FROM {_summary('2025-04-17')}) AS row_count
UNION ALL SELECT 'registry', DATE '2025-04-17', (SELECT count(*) FROM {_registry_as_of('2025-04-17')})
UNION ALL SELECT 'retention_1', DATE '2025-04-16', (SELECT count(*) FROM {_summary('2025-04-16')})
UNION ALL SELECT 'retention_3', DATE '2025-04-14', (SELECT count(*) FROM {_summary('2025-04-14')})
UNION ALL SELECT 'retention_7', DATE '2025-04-10', (SELECT count(*) FROM {_summary('2025-04-10')})
"""


def _days(first: str, last: str) -> list[str]:
    import datetime as dt

    a, b = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


RETENTION_RANGE_SQL = "\nUNION ALL\n".join(_chain(d, with_date=True) for d in _days("2025-04-01", "2025-05-05"))

COHORT_RATE_RANGE_SQL = "\nUNION ALL\n".join(_rate(d) for d in _days("2025-04-01", "2025-05-05"))

STATION_UTILISATION_SQL = f"""
SELECT b.start_date, b.station_id, b.departures, b.arrivals, s.dock_count,
  CAST(b.departures + b.arrivals AS DOUBLE) / NULLIF(s.dock_count, 0) AS turnover
FROM ({STATION_BALANCE_SQL}) b JOIN stations s ON s.station_id = b.station_id
"""

COHORT_RATE_BY_FIRST_STATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT fs.first_station_id, {n}::INTEGER AS horizon, count(*)::BIGINT AS cohort_size,
  count(*) FILTER (WHERE {_returned_on('m.user_id', _plus('2025-04-10', n), n)})::BIGINT AS returned,
  CAST(count(*) FILTER (WHERE {_returned_on('m.user_id', _plus('2025-04-10', n), n)}) AS DOUBLE) / count(*) AS rate
FROM {_cohort_members('2025-04-10')} m
JOIN (SELECT user_id, arg_min_null(start_station_id, (start_timestamp IS NULL, start_timestamp, start_station_id IS NULL, start_station_id)) AS first_station_id
      FROM trips WHERE start_date = DATE '2025-04-10' AND user_id IS NOT NULL GROUP BY user_id) fs
  ON fs.user_id = m.user_id
GROUP BY fs.first_station_id"""
    for n in (1, 3, 7)
)


def _range_report(first: str, last: str) -> str:
    parts = []
    days = _days(first, last)
    for d in days:
        parts.append(f"SELECT 'summary' AS output, DATE '{d}' AS partition_date, "
                     f"(SELECT count(*) FROM {_summary(d)}) AS row_count")
        parts.append(f"SELECT 'registry', DATE '{d}', (SELECT count(*) FROM {_registry_as_of(d)})")
        for n in (1, 3, 7):
            c = _plus(d, -n)
            if c >= first:
                parts.append(f"SELECT 'retention_{n}', DATE '{c}', (SELECT count(*) FROM {_summary(c)})")
    return "\nUNION ALL\n".join(parts)


DAILY_RANGE_REPORT_SQL = _range_report("2025-04-01", "2025-05-16")

SUBSCRIBER_CONVERSIONS_SQL = """
WITH t AS (
  SELECT user_id, start_timestamp, lower(trim(subscriber_type)) AS kind FROM trips
  WHERE user_id IS NOT NULL AND start_timestamp IS NOT NULL
), f AS (
  SELECT user_id, min(start_timestamp) AS first_trip,
    min(start_timestamp) FILTER (WHERE kind = 'customer') AS first_customer
  FROM t GROUP BY user_id
), c AS (
  SELECT f.user_id, f.first_customer,
    (SELECT min(s.start_timestamp) FROM t s WHERE s.user_id = f.user_id AND s.kind = 'subscriber'
       AND s.start_timestamp > f.first_customer) AS converted_at
  FROM f WHERE f.first_customer = f.first_trip
)
SELECT CAST(converted_at AS DATE) AS day, count(*) AS converted,
  avg(CAST(date_diff('day', CAST(first_customer AS DATE), CAST(converted_at AS DATE)) AS INTEGER)) AS avg_days_to_convert
FROM c WHERE converted_at IS NOT NULL GROUP BY 1
"""

RIDER_GROWTH_SQL = """
WITH t AS (
  SELECT DISTINCT user_id, CAST(floor(date_diff('day', DATE '2025-04-01', CAST(start_timestamp AS DATE)) / 7.0) AS INTEGER) AS p
  FROM trips WHERE user_id IS NOT NULL AND start_timestamp IS NOT NULL
), periods AS (
  SELECT unnest(range(0, (SELECT max(date_diff('day', DATE '2025-04-01', CAST(start_timestamp AS DATE))) FROM trips) // 7 + 1)) AS p
), f AS (
  SELECT t.p,
    NOT EXISTS (SELECT 1 FROM t o WHERE o.user_id = t.user_id AND o.p < t.p)
      AND NOT EXISTS (SELECT 1 FROM rider_registry r WHERE r.user_id = t.user_id) AS is_new,
    t.p > 0 AND EXISTS (SELECT 1 FROM t o WHERE o.user_id = t.user_id AND o.p = t.p - 1) AS stayed
  FROM t
), c AS (
  SELECT p, count(*) AS active, count(*) FILTER (WHERE is_new) AS new_riders, count(*) FILTER (WHERE stayed) AS retained
  FROM f GROUP BY p
)
SELECT DATE '2025-04-01' + CAST(7 * periods.p AS INTEGER) AS period_start, coalesce(c.active, 0) AS active,
  coalesce(c.new_riders, 0) AS new_riders, coalesce(c.retained, 0) AS retained,
  coalesce(c.active - c.new_riders - c.retained, 0) AS resurrected,
  CASE WHEN periods.p = 0 THEN 0 ELSE coalesce(b.active, 0) - coalesce(c.retained, 0) END AS churned
FROM periods LEFT JOIN c ON c.p = periods.p LEFT JOIN c b ON b.p = periods.p - 1
"""

ROUTE_HABITS_SQL = """
WITH days AS (SELECT DISTINCT start_date AS day FROM trips), r AS (
  SELECT d.day, t.user_id, t.start_station_id, t.end_station_id, count(*) AS n
  FROM days d JOIN trips t ON t.start_date BETWEEN d.day - 27 AND d.day
  WHERE t.user_id IS NOT NULL AND t.start_station_id IS NOT NULL AND t.end_station_id IS NOT NULL GROUP BY ALL
), k AS (
  SELECT *, CAST(sum(n) OVER (PARTITION BY day, user_id) AS BIGINT) AS trips,
    row_number() OVER (PARTITION BY day, user_id ORDER BY n DESC, start_station_id, end_station_id) AS place
  FROM r
)
SELECT day, user_id, start_station_id, end_station_id, n AS route_trips, trips, n / trips AS share FROM k WHERE place = 1
"""

STOCK_NEEDS_SQL = """
WITH u AS (
  SELECT DISTINCT * FROM trips WHERE start_timestamp IS NOT NULL AND start_station_id IS NOT NULL
    AND end_station_id IS NOT NULL AND duration_sec >= 0
), m AS (
  SELECT start_station_id AS station_id, start_timestamp AS moment, -1 AS d FROM u
  UNION ALL
  SELECT end_station_id, start_timestamp + to_microseconds(CAST(duration_sec * 1000000 AS BIGINT)), 1 FROM u
), b AS (
  SELECT CAST(moment AS DATE) AS day, station_id,
    sum(d) OVER (PARTITION BY CAST(moment AS DATE), station_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS balance
  FROM m
)
SELECT day, b.station_id, greatest(0, -min(balance)) AS bikes_needed, greatest(0, max(balance)) AS free_docks_needed,
  any_value(s.dock_count) AS dock_count
FROM b LEFT JOIN stations s ON s.station_id = b.station_id GROUP BY day, b.station_id
"""

_SPANS = """s AS (
  SELECT *, start_timestamp + to_seconds(CAST(floor(duration_sec) AS BIGINT)) AS ends FROM (SELECT DISTINCT * FROM trips)
  WHERE start_timestamp IS NOT NULL AND duration_sec > 0 AND duration_sec <= 86400
)"""

JOURNEYS_SQL = f"""
WITH {_SPANS}, r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_timestamp) AS place FROM s WHERE user_id IS NOT NULL
), g AS (
  SELECT *, max(ends) OVER (PARTITION BY user_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM r
), j AS (
  SELECT *, count(*) FILTER (WHERE reached IS NULL OR start_timestamp > reached + INTERVAL 30 MINUTE)
    OVER (PARTITION BY user_id ORDER BY place) AS journey FROM g
), b AS (
  SELECT user_id, journey, min(start_timestamp) AS journey_start, max(ends) AS journey_end, count(*) AS trips FROM j GROUP BY ALL
)
SELECT b.user_id, journey_start, journey_end,
  min(start_station_id) FILTER (WHERE start_timestamp = journey_start) AS start_station_id,
  min(end_station_id) FILTER (WHERE ends = journey_end) AS end_station_id, trips
FROM b JOIN j ON j.user_id = b.user_id AND j.journey = b.journey GROUP BY ALL
"""

BIKES_OUT_SQL = f"""
WITH {_SPANS}, h AS (
  SELECT unnest(generate_series(date_trunc('hour', start_timestamp), ends - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour,
    start_timestamp, ends FROM s WHERE ends > start_timestamp
), c AS (
  SELECT hour, greatest(start_timestamp, hour) AS a, least(ends, hour + INTERVAL 1 HOUR) AS b FROM h
), p AS (
  SELECT x.hour, x.a, count(*) AS out FROM (SELECT DISTINCT hour, a FROM c) x
  JOIN c y ON y.hour = x.hour AND y.a <= x.a AND y.b > x.a GROUP BY ALL
)
SELECT c.hour, sum(date_diff('second', a, b)) / 3600 AS avg_bikes, any_value(peak) AS peak_bikes
FROM c JOIN (SELECT hour, max(out) AS peak FROM p GROUP BY hour) m ON m.hour = c.hour GROUP BY c.hour
"""

FIRST_RETURNS_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, CAST(start_timestamp AS DATE) AS day FROM trips
  WHERE user_id IS NOT NULL AND start_date <= DATE '2025-04-30' AND CAST(start_timestamp AS DATE) <= DATE '2025-04-30'
    AND NOT EXISTS (SELECT 1 FROM rider_registry r WHERE r.user_id = trips.user_id)
), n AS (
  SELECT first_day, (SELECT min(day) FROM d WHERE d.user_id = f.user_id AND d.day > f.first_day) - first_day AS age
  FROM (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id) f
), k AS (
  SELECT CAST(date_trunc('week', first_day) AS DATE) AS cohort_week, CAST(k AS INTEGER) AS age_days,
    count(*) AS at_risk, count(*) FILTER (WHERE age = k) AS returned
  FROM n, range(1, 8) AS ages(k) WHERE first_day + CAST(k AS INTEGER) <= DATE '2025-04-30' AND (age IS NULL OR age >= k)
  GROUP BY ALL
)
SELECT a.cohort_week, a.age_days, a.at_risk, a.returned, 1 - product(1 - b.returned / b.at_risk) AS returned_share
FROM k a JOIN k b ON b.cohort_week = a.cohort_week AND b.age_days <= a.age_days GROUP BY ALL
"""

REPORT_CUBE_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('week', start_date) AS DATE) AS week,
    coalesce((SELECT any_value(city) FROM stations s WHERE s.station_id = start_station_id), 'unknown') AS city,
    CASE lower(trim(subscriber_type, ' ')) WHEN 'subscriber' THEN 'Subscriber' WHEN 'customer' THEN 'Customer' ELSE 'other' END AS rider_type,
    user_id, duration_sec
  FROM trips
)
SELECT week, city, rider_type, count(*) AS trips, count(DISTINCT user_id) AS riders, avg(duration_sec) AS avg_duration_sec
FROM t GROUP BY CUBE (week, city, rider_type)
"""

OPEN_DATA_SQL = """
WITH t AS (
  SELECT *, CAST(date_trunc('week', start_timestamp) AS DATE) AS week FROM (SELECT DISTINCT * FROM trips) WHERE start_timestamp IS NOT NULL
), pairs AS (
  SELECT week, start_station_id, end_station_id, count(*) AS trips FROM t
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT user_id) >= 5
), t2 AS (
  SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM pairs p
    WHERE p.week = t.week AND p.start_station_id = t.start_station_id AND p.end_station_id = t.end_station_id)
), starts AS (
  SELECT week, start_station_id, NULL AS end_station_id, count(*) AS trips FROM t2
  WHERE start_station_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT user_id) >= 5
), t3 AS (
  SELECT * FROM t2 WHERE NOT EXISTS (SELECT 1 FROM starts s WHERE s.week = t2.week AND s.start_station_id = t2.start_station_id)
)
SELECT * FROM pairs UNION ALL SELECT * FROM starts
UNION ALL SELECT week, NULL, NULL, count(*) FROM t3 GROUP BY week HAVING count(DISTINCT user_id) >= 5
"""

REGISTRY_VERSIONS_SQL = """
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2025-03-31', (SELECT max(start_date) FROM trips), INTERVAL 1 DAY)) AS DATE) AS day
), e AS (
  SELECT user_id, first_timestamp AS t, DATE '2025-03-31' AS seen FROM rider_registry
  UNION ALL SELECT user_id, start_timestamp, start_date FROM trips
), snapshots AS (
  SELECT day, user_id, min(t) AS first_timestamp FROM days JOIN e ON seen <= day GROUP BY ALL
)
SELECT user_id, first_timestamp, min(day) AS valid_from,
  CASE WHEN max(day) < (SELECT max(start_date) FROM trips) THEN max(day) END AS valid_to
FROM snapshots GROUP BY user_id, first_timestamp
"""
