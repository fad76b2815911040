"""The cleaning rules written as DuckDB SQL, shared by the DuckDB statements of several
jobs (the test suite compares each job with its statement). Tables are addressed by
their names."""

from trailwatch.schema import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_WS = (r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_TIME = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
         r"(\.[0-9]{1,6})?Z?")


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _unknown(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('', 'nan', 'None') THEN 'unknown' ELSE {c} END"


def _parse(c: str) -> str:
    t = _strip(c)
    return (f"CASE WHEN regexp_full_match({t}, '{_TIME}') THEN "
            f"TRY_CAST(replace(regexp_replace({t}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END")


# Rows of the activity log after every cleaning step except de-duplication; rows whose
# time fails to parse keep a NULL timestamp.
NORMALIZED_ACTIVITY = f"""
SELECT {_unknown(_strip(_tok('user_id')))} AS user_id,
       {_parse(_tok('"timestamp"'))} AS "timestamp",
       {_unknown('lower(' + _strip(_tok('action')) + ')')} AS action,
       {_unknown(_strip(_tok('resource')))} AS resource,
       {_unknown(_strip(_tok('ip_address')))} AS ip_address,
       {_unknown('lower(' + _strip(_tok('location')) + ')')} AS location,
       CASE WHEN data_volume_mb IS NULL OR isnan(data_volume_mb) THEN 0.0
            ELSE data_volume_mb END AS data_volume_mb,
       {_unknown('lower(' + _strip(_tok('status')) + ')')} AS status,
       collected_at
FROM activity_log
"""

CLEAN_ACTIVITY = f"""
SELECT DISTINCT * FROM ({NORMALIZED_ACTIVITY}) WHERE "timestamp" IS NOT NULL
"""

TRUSTED_CITY_LIST = ("'mumbai', 'delhi', 'bangalore', 'chennai', 'hyderabad', 'pune', 'kolkata', "
                     "'ahmedabad', 'jaipur', 'lucknow'")

# Cleaned rows with the time, location and failure flags and the exact per-user figures.
ENGINEERED_ACTIVITY = f"""
WITH c AS ({CLEAN_ACTIVITY}),
u AS (
  SELECT user_id, COUNT(*) AS n,
         CAST(SUM(CAST(data_volume_mb AS DECIMAL(38,9))) AS DOUBLE) AS vol,
         SUM(CASE WHEN status = 'failed' THEN 1 ELSE 0 END) AS fails
  FROM c GROUP BY user_id)
SELECT c.*,
       CAST(hour(c."timestamp") AS INTEGER) AS hour_of_day,
       CAST(isodow(c."timestamp") - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN hour(c."timestamp") >= 22 OR hour(c."timestamp") <= 5 THEN 1 ELSE 0 END AS INTEGER)
         AS is_night_login,
       CAST(CASE WHEN c.location IN ({TRUSTED_CITY_LIST}) THEN 0 ELSE 1 END AS INTEGER) AS is_foreign_location,
       CAST(CASE WHEN c.status = 'failed' THEN 1 ELSE 0 END AS INTEGER) AS is_failed,
       CAST(u.n AS BIGINT) AS actions_per_user,
       u.vol / u.n AS avg_data_volume_per_user,
       CAST(u.fails AS BIGINT) AS failed_attempts_per_user
FROM c JOIN u USING (user_id)
"""
