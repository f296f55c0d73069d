"""Queries on the user table, the score table, and the streams that are enriched from them."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.users import refresh_scores, snapshot_users, upsert_users
from footfall.plans.persons import age_running_counts
from footfall.plans.users import diff_polls
from footfall.queries import sql
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import (
    PERSON_EVENTS,
    STUDENT_SCORES,
    TOPIC_MESSAGES,
    USER_SNAPSHOTS,
)
from footfall.storage import create_scratch_path
from footfall.streaming.messages import (
    stream_user_directory,
    stream_user_lookups,
    stream_user_updates,
)
from footfall.streaming.persons import stream_age_counts, stream_scores
from footfall.streaming.runtime import FINISHED

_LOOKUP_RECORDS = f"""(
    SELECT polled_at, user_key, user_name, coalesce(age, 0) AS age,
        '{{' || coalesce('"name":' || to_json(user_name) || ',', '') || '"age":' || coalesce(age, 0) || '}}'
            AS user_json
    FROM {sql.USER_RECORDS})"""


def user_dimension_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with one record per user key from the latest user snapshot."""
    return snapshot_users(
        spark, USER_SNAPSHOTS.path(data_dir), create_scratch_path(spark)
    )


USER_LOOKUP_SQL = (
    f"SELECT * EXCLUDE (polled_at) FROM {_LOOKUP_RECORDS} WHERE {sql.IS_LATEST_POLL}"
)


def user_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each user key on the lookup topics with its user record as of the message's arrival time."""
    input_paths = TOPIC_MESSAGES.path(data_dir), USER_SNAPSHOTS.path(data_dir)
    return stream_user_lookups(
        spark, *input_paths, create_scratch_path(spark), pace=FINISHED
    )


ENRICHED_MESSAGES_SQL = f"""
SELECT m.seq, m.payload AS user_key, {sql.micros_to_timestamp("epoch_us(p.polled_at)")} AS polled_at,
    r.user_key IS NOT NULL AS found, r.user_name, r.age, r.user_json
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic IN ('lookup_app', 'lookup_web')) m
ASOF LEFT JOIN (SELECT DISTINCT polled_at FROM user_snapshots) p ON m.arrived_at >= p.polled_at
LEFT JOIN {_LOOKUP_RECORDS} r ON r.polled_at = p.polled_at AND r.user_key = m.payload"""


def user_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup records added, changed or removed between consecutive user snapshots."""
    return diff_polls(USER_SNAPSHOTS.load(spark, data_dir))


POLL_CHANGES_SQL = f"""
WITH steps AS (
    SELECT polled_at AS later, lag(polled_at) OVER (ORDER BY polled_at) AS earlier
    FROM (SELECT DISTINCT polled_at FROM user_snapshots) QUALIFY earlier IS NOT NULL)
SELECT {sql.micros_to_timestamp("epoch_us(later)")} AS polled_at, user_key,
    CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.user_name AS old_name, o.age AS old_age, n.user_name AS new_name, n.age AS new_age
FROM (FROM steps JOIN {sql.USER_RECORDS} ON polled_at = earlier) o
FULL JOIN (FROM steps JOIN {sql.USER_RECORDS} ON polled_at = later) n USING (later, user_key)
WHERE o.seq IS NULL OR n.seq IS NULL OR o.user_name IS DISTINCT FROM n.user_name OR o.age IS DISTINCT FROM n.age"""


def stream_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of JSON user records into a keyed user table and return the table."""
    return stream_user_updates(
        spark, TOPIC_MESSAGES.path(data_dir), create_scratch_path(spark), pace=FINISHED
    )


_VALID_UPDATES = """
SELECT record ->> 'username' AS user_name, TRY_CAST(record ->> 'age' AS INTEGER) AS age, seq AS last_seq
FROM (
    SELECT DISTINCT seq, CASE WHEN json_valid(payload) THEN payload END AS record
    FROM topic_messages WHERE topic = 'user_updates')
WHERE json_type(record, 'username') = 'VARCHAR' AND user_name <> '' AND (
    coalesce(json_type(record, 'age'), 'NULL') = 'NULL'
    OR json_type(record, 'age') IN ('BIGINT', 'UBIGINT') AND age IS NOT NULL)"""
LATEST_UPDATES_SQL = (
    f"{_VALID_UPDATES} QUALIFY seq = max(seq) OVER (PARTITION BY user_name)"
)


def user_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each streamed lookup against a plain user table maintained by the update stream."""
    messages_path = TOPIC_MESSAGES.path(data_dir)
    snapshots_path = USER_SNAPSHOTS.path(data_dir)
    return stream_user_directory(
        spark,
        messages_path,
        create_scratch_path(spark),
        start_from=snapshots_path,
        pace=FINISHED,
    )


DIRECTORY_LOOKUP_SQL = f"""
SELECT m.seq, m.payload AS user_key, r.user_key IS NOT NULL AS found, r.user_name,
    CASE WHEN r.user_key IS NOT NULL THEN coalesce(if(u.last_seq IS NULL, r.age, u.age), 0) END AS age
FROM (SELECT DISTINCT seq, payload FROM topic_messages WHERE topic IN ('lookup_app', 'lookup_web')) m
LEFT JOIN (FROM {sql.USER_RECORDS} WHERE polled_at = (SELECT min(polled_at) FROM user_snapshots)) r
    ON r.user_key = m.payload
LEFT JOIN ({_VALID_UPDATES}) u ON u.user_name = r.user_name AND u.last_seq < m.seq
QUALIFY row_number() OVER (PARTITION BY m.seq ORDER BY u.last_seq DESC) = 1"""


def user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the JSON user records into the latest user snapshot, keyed by name."""
    snapshots_path = USER_SNAPSHOTS.path(data_dir)
    return upsert_users(
        spark,
        TOPIC_MESSAGES.path(data_dir),
        create_scratch_path(spark),
        start_from=snapshots_path,
    )


MERGED_USERS_SQL = f"""
WITH stored AS (
    SELECT * FROM user_snapshots WHERE {sql.IS_LATEST_POLL} AND user_name IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY user_name)
), updates AS ({LATEST_UPDATES_SQL})
SELECT user_name, if(u.last_seq IS NULL, s.age, u.age) AS age,
    CASE WHEN u.last_seq IS NULL THEN 'kept' WHEN s.seq IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM stored s FULL JOIN updates u USING (user_name)"""


def active_score_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the name-to-score lookup table, excluding soft-deleted rows."""
    return refresh_scores(
        spark, STUDENT_SCORES.path(data_dir), create_scratch_path(spark), once=True
    )


SCORE_LOOKUP_SQL = """
SELECT student_name, student_id, coalesce(score, 0) AS score
FROM student_scores WHERE is_delete = 0 AND student_name IS NOT NULL
QUALIFY student_id = max(student_id) OVER (PARTITION BY student_name)"""


def stream_score_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each record in the person stream with its active score, joined on name."""
    input_paths = PERSON_EVENTS.path(data_dir), STUDENT_SCORES.path(data_dir)
    return stream_scores(spark, *input_paths, create_scratch_path(spark), pace=FINISHED)


SCORED_PERSONS_SQL = f"""
SELECT seq, person_name, score FROM person_events LEFT JOIN ({SCORE_LOOKUP_SQL}) ON person_name = student_name"""


def age_running_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count per age on the person stream, resetting after 15 seconds of inactivity."""
    return stream_age_counts(
        spark,
        PERSON_EVENTS.path(data_dir),
        create_scratch_path(spark),
        **REPLAY_OPTIONS,
    )


def age_running_count_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running counts per age in batch, for backfills without streaming state."""
    return age_running_counts(PERSON_EVENTS.load(spark, data_dir))


AGE_RUNNING_COUNTS_SQL = f"""
WITH paused AS (
    SELECT *, t - lag(t) OVER (PARTITION BY age ORDER BY t, seq) >= {15 * sql.SECOND} AS after_pause
    FROM (SELECT *, epoch_us(arrived_at) AS t FROM person_events WHERE age IS NOT NULL)
), numbered AS (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY age ORDER BY t, seq) AS run FROM paused)
SELECT seq, age, row_number() OVER (PARTITION BY age, run ORDER BY t, seq) AS cnt FROM numbered"""
