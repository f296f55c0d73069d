"""Queries on login security and the watchlists derived from it."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.logins import warn_failure_pairs, warn_failure_runs
from footfall.plans import logins, risk
from footfall.queries import sql
from footfall.queries.ads import CLICK_BLACKLIST_SQL
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import AD_CLICKS, FEED_LINES, LOGIN_EVENTS, USER_SNAPSHOTS
from footfall.storage import create_scratch_path
from footfall.streaming.logins import stream_login_alerts

_LOGINS = sql.timed("login_events", "user_id")
_USER_WINDOW_CLAUSE = "WINDOW by_user AS (PARTITION BY user_id ORDER BY t, seq)"
_SHARED_IP_EDGES = """(
    WITH addresses AS (
        SELECT DISTINCT user_id, ip FROM login_events
        WHERE login_state = 'success' AND user_id IS NOT NULL AND ip <> '')
    SELECT DISTINCT a.user_id, b.user_id AS other_id FROM addresses a JOIN addresses b USING (ip))"""


def _failure_runs_sql(attempts: str, num_failures: int, duration_condition: str) -> str:
    return f"""(
    SELECT seq, user_id, {sql.micros_to_timestamp("first_t")} AS first_fail_ts, {sql.TS} AS last_fail_ts
    FROM (
        SELECT *, lag(t, {num_failures - 1}) OVER by_user AS first_t,
            count(*) FILTER (login_state = 'fail') OVER (by_user ROWS {num_failures - 1} PRECEDING) AS failed
        FROM {attempts} {_USER_WINDOW_CLAUSE})
    WHERE failed = {num_failures} AND t - first_t {duration_condition})"""


def _failure_pairs_sql(attempts: str) -> str:
    return _failure_runs_sql(attempts, 2, f"<= {2 * sql.SECOND}")


def _failure_triples_sql(attempts: str) -> str:
    return _failure_runs_sql(attempts, 3, f"< {5 * sql.SECOND}")


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag two consecutive failures by a user within two seconds, from raw login lines."""
    return warn_failure_pairs(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark)
    )


RAW_FAILURE_PAIRS_SQL = (
    f"SELECT *, 'login fail  2 times' AS msg FROM {_failure_pairs_sql(sql.LOGIN_LINES)}"
)


def login_fail_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag three consecutive failures by a user in under five seconds, from raw login lines, ignoring late events."""
    return warn_failure_runs(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark)
    )


RAW_FAILURE_RUNS_SQL = f"""
WITH timely AS (SELECT * FROM {sql.LOGIN_LINES} QUALIFY coalesce({sql.MAX_PRIOR_EVENT_TIME} - t, 0) <= {3 * sql.SECOND})
SELECT *, 'login fail 3 times' AS msg FROM {_failure_triples_sql("timely")}"""


def stream_login_fail_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for both two and three consecutive failures, from the login stream."""
    return stream_login_alerts(
        spark, LOGIN_EVENTS.path(data_dir), create_scratch_path(spark), **REPLAY_OPTIONS
    )


FAILURE_ALERTS_SQL = f"""
SELECT seq, 2 AS failures, * EXCLUDE (seq) FROM {_failure_pairs_sql(_LOGINS)}
UNION ALL SELECT seq, 3, * EXCLUDE (seq) FROM {_failure_triples_sql(_LOGINS)}"""


def login_fail_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rapid consecutive login failures into incidents, flagging those that end in a successful login."""
    return logins.failure_incidents(LOGIN_EVENTS.load(spark, data_dir))


FAILURE_INCIDENTS_SQL = f"""
WITH marked AS (
    SELECT *,
        login_state = 'fail' AND lag(login_state) OVER by_user = 'fail'
            AND t - lag(t) OVER by_user <= {2 * sql.SECOND} AS continues,
        lead(login_state) OVER by_user = 'success' AND lead(t) OVER by_user - t <= {sql.MINUTE} AS succeeds_next
    FROM {_LOGINS} {_USER_WINDOW_CLAUSE}
), numbered AS (SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER by_user AS run FROM marked {_USER_WINDOW_CLAUSE})
SELECT first(seq ORDER BY t, seq) AS first_seq, user_id, min({sql.TS}) AS first_fail_ts,
    max({sql.TS}) AS last_fail_ts, count(*) AS failures, count(DISTINCT ip) AS ips,
    last(succeeds_next ORDER BY t, seq) IS TRUE AS then_success
FROM numbered GROUP BY user_id, run HAVING count(*) > 1"""


def login_ip_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP addresses with failed logins on at least five distinct accounts within ten minutes."""
    return logins.ip_spraying(LOGIN_EVENTS.load(spark, data_dir))


IP_SPRAYING_SQL = f"""
SELECT {sql.micros_to_timestamp("end_t")} AS window_end, ip, count(DISTINCT user_id) AS accounts, count(*) AS failures
FROM (
    SELECT *, {sql.explode_window_ends(10 * sql.MINUTE, sql.MINUTE)} AS end_t
    FROM {_LOGINS} WHERE login_state = 'fail' AND ip <> '')
GROUP BY ALL HAVING accounts >= 5"""


def login_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared login IP addresses."""
    return logins.account_rings(LOGIN_EVENTS.load(spark, data_dir))


ACCOUNT_RINGS_SQL = f"""
WITH RECURSIVE links AS {_SHARED_IP_EDGES},
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM links GROUP BY user_id HAVING user_id = min(other_id)
    UNION SELECT other_id, origin FROM reached JOIN links USING (user_id) WHERE other_id > origin)
SELECT user_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reached GROUP BY user_id"""


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts linked to the click blacklist through shared login IP addresses, over any number of hops."""
    return risk.blacklist_proximity(
        AD_CLICKS.load(spark, data_dir), LOGIN_EVENTS.load(spark, data_dir)
    )


def user_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watchlist of users with login or click warnings, including their current names."""
    return risk.risk_summary(
        *[
            table.load(spark, data_dir)
            for table in (LOGIN_EVENTS, AD_CLICKS, USER_SNAPSHOTS)
        ]
    )


RISK_SUMMARY_SQL = f"""
SELECT user_id, user_name, coalesce(l.warnings, 0) AS login_warnings, coalesce(c.warnings, 0) AS click_warnings
FROM (SELECT user_id, count(*) AS warnings FROM {_failure_pairs_sql(_LOGINS)} GROUP BY ALL) l
FULL JOIN (SELECT user_id, count(*) AS warnings FROM ({CLICK_BLACKLIST_SQL}) GROUP BY ALL) c USING (user_id)
LEFT JOIN (FROM {sql.USER_RECORDS} WHERE {sql.IS_LATEST_POLL}) ON user_key = user_id::VARCHAR"""
