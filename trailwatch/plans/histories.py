"""Jobs that follow each user through the activity log.

The ``*_SQL`` constants state the same results in DuckDB SQL; the test suite compares the two."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailwatch.operators import histories
from trailwatch.plans.activity import clean_activity_log
from trailwatch.plans.sql_fragments import CLEAN_ACTIVITY
from trailwatch.tables import load


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions, with events, failures and volume."""
    return histories.user_sessions(clean_activity_log(spark, tables_dir))


USER_SESSIONS_SQL = f"""
WITH c AS ({CLEAN_ACTIVITY}),
o AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") <= INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS opens FROM c),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS session FROM o)
SELECT user_id, MIN("timestamp") AS session_start, MAX("timestamp") AS session_end, CAST(COUNT(*) AS BIGINT) AS events,
       CAST(COUNT(*) FILTER (status = 'failed') AS BIGINT) AS failed_events,
       CAST(SUM(CAST(data_volume_mb AS DECIMAL(38,9))) AS DOUBLE) AS volume_mb,
       round(CAST(SUM(CAST(data_volume_mb AS DECIMAL(38,9))) AS DOUBLE), 6) > 500 AS is_large
FROM s GROUP BY user_id, session
"""


def unusual_action_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each session's order of actions is for its user."""
    return histories.unusual_action_sequences(clean_activity_log(spark, tables_dir))


UNUSUAL_ACTION_SEQUENCES_SQL = f"""
WITH c AS ({CLEAN_ACTIVITY}),
o AS (SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp") <= INTERVAL 30 MINUTE
                     THEN 0 ELSE 1 END AS opens FROM c),
s AS (SELECT *, SUM(opens) OVER (PARTITION BY user_id ORDER BY "timestamp") AS session FROM o),
e AS (SELECT user_id, session, action AS a, lead(action) OVER w AS b, row_number() OVER w AS place, MIN("timestamp") OVER (PARTITION BY user_id, session) AS session_start
      FROM s WINDOW w AS (PARTITION BY user_id, session ORDER BY "timestamp", action)),
t AS (SELECT * FROM e WHERE b IS NOT NULL),
p AS (SELECT *, (COUNT(*) OVER (PARTITION BY user_id, a, b) + 10.0::DOUBLE * (COUNT(*) OVER (PARTITION BY a, b))::DOUBLE / COUNT(*) OVER (PARTITION BY a))
                / (COUNT(*) OVER (PARTITION BY user_id, a) + 10.0::DOUBLE) AS p FROM t),
m AS (SELECT *, MIN(p) OVER (PARTITION BY user_id, session) AS lowest FROM p)
SELECT user_id, session_start, CAST(COUNT(*) AS BIGINT) AS steps, AVG(-log2(p)) AS surprise,
       arg_min(a, place) FILTER (p <= lowest + 1e-9) AS rarest_from, arg_min(b, place) FILTER (p <= lowest + 1e-9) AS rarest_to
FROM m GROUP BY user_id, session_start
"""


def lasting_volume_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each user began to move lastingly more or less data a day."""
    return histories.lasting_volume_shifts(clean_activity_log(spark, tables_dir))


LASTING_VOLUME_SHIFTS_SQL = f"""
WITH d AS (SELECT user_id, CAST("timestamp" AS DATE) AS day, round(CAST(SUM(CAST(data_volume_mb AS DECIMAL(38,9))) AS DOUBLE), 6) AS v
           FROM ({CLEAN_ACTIVITY}) GROUP BY 1, 2),
b AS (SELECT s.user_id, s.day, CAST(SUM(sign(y.v - x.v)) AS BIGINT) AS balance
      FROM d s JOIN d x ON x.user_id = s.user_id AND x.day < s.day JOIN d y ON y.user_id = s.user_id AND y.day >= s.day GROUP BY 1, 2),
k AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY abs(balance) DESC, day) = 1),
m AS (SELECT user_id, CAST(COUNT(*) AS BIGINT) AS days, k.day AS shift_date, balance, median(v) FILTER (d.day < k.day) AS median_before,
             median(v) FILTER (d.day >= k.day) AS median_after FROM d JOIN k USING (user_id) GROUP BY user_id, k.day, balance),
c AS (SELECT *, least(1.0::DOUBLE, 2 * exp(-6.0::DOUBLE * balance * balance / (days * days * days + days * days))) AS chance FROM m)
SELECT *, chance <= 0.01 AS is_lasting FROM c
"""


def rapid_location_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users seen in two different places within an hour."""
    return histories.rapid_location_changes(clean_activity_log(spark, tables_dir))


RAPID_LOCATION_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, "timestamp", location FROM ({CLEAN_ACTIVITY}) WHERE user_id <> 'unknown' AND location <> 'unknown'),
b AS (SELECT user_id, "timestamp" AS to_time, location AS to_location, lag("timestamp") OVER w AS from_time, lag(location) OVER w AS from_location
      FROM p WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", location))
SELECT * FROM b WHERE from_location <> to_location AND to_time - from_time <= INTERVAL 60 MINUTE
"""


def successes_after_repeated_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of five or more failures of a user that end in a success."""
    return histories.successes_after_failures(clean_activity_log(spark, tables_dir))


def successes_after_failures_sql(least_failures: int) -> str:
    return f"""
WITH n AS (SELECT *, MIN(CASE WHEN status = 'success' THEN "timestamp" END) OVER (
             PARTITION BY user_id ORDER BY "timestamp" RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS success_at
           FROM ({CLEAN_ACTIVITY}))
SELECT user_id, success_at, MIN("timestamp") AS first_failure, MAX("timestamp") AS last_failure, CAST(COUNT(*) AS BIGINT) AS failures
FROM n WHERE status = 'failed' AND success_at IS NOT NULL GROUP BY user_id, success_at HAVING COUNT(*) >= {least_failures}
"""


SUCCESSES_AFTER_REPEATED_FAILURES_SQL = successes_after_failures_sql(5)


def hops_from_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared addresses of failed events separate each user from the watchlist."""
    return histories.hops_from_watchlist(clean_activity_log(spark, tables_dir), load(spark, tables_dir, "watchlist"))


HOPS_FROM_WATCHLIST_SQL = f"""
WITH RECURSIVE u AS (SELECT DISTINCT user_id, ip_address FROM ({CLEAN_ACTIVITY})
                     WHERE status = 'failed' AND user_id <> 'unknown' AND ip_address <> 'unknown'),
r AS (SELECT DISTINCT user_id, 0 AS hops FROM watchlist
      UNION SELECT b.user_id, r.hops + 1 FROM r JOIN u a USING (user_id) JOIN u b ON a.ip_address = b.ip_address WHERE r.hops < 12)
SELECT user_id, CAST(MIN(hops) AS INTEGER) AS hops FROM (SELECT * FROM r UNION ALL SELECT user_id, NULL FROM u) GROUP BY user_id
"""
