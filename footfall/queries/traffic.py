"""Queries on site traffic: page views, visitors, sessions and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import traffic as jobs
from footfall.plans import traffic
from footfall.queries import sql
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.feeds import BEHAVIOR
from footfall.sources.lines import read_lines
from footfall.sources.tables import FEED_LINES, USER_BEHAVIORS, USER_SNAPSHOTS
from footfall.storage import create_scratch_path
from footfall.streaming import traffic as streams

_PAGE_VIEWS = f"(SELECT * FROM {sql.timed('user_behaviors')} WHERE behavior = 'pv')"
_KNOWN_USER_VIEWS = f"(SELECT * FROM {_PAGE_VIEWS} WHERE user_id IS NOT NULL)"
_BITMAP_OFFSET = """list_reduce(
    list_prepend(0::BIGINT, [unicode(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')]),
    lambda h, code: (h * 61 + code) % bitmap_bits)"""


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views from raw behavior lines."""
    return jobs.count_page_views(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark)
    )


RAW_PAGE_VIEWS_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, count(*) AS cnt FROM {sql.BEHAVIOR_LINES} WHERE behavior = 'pv' GROUP BY ALL"""


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly unique visitors from raw behavior lines with a bitmap and publish them to a keyed store."""
    return jobs.count_visitors(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark)
    )


RAW_BITMAP_VISITORS_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, count(DISTINCT {_BITMAP_OFFSET}) AS cnt
FROM (SELECT *, 536870912 AS bitmap_bits FROM {sql.BEHAVIOR_LINES} WHERE behavior = 'pv') GROUP BY 1"""


def visitor_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new visitors each raw behavior file adds per hour, ingesting the files in two incremental runs."""
    lines_path = FEED_LINES.path(data_dir)
    output_path = create_scratch_path(spark)
    # Pick an arbitrary file as the cutoff for the first run.
    (cutoff_file,) = (
        read_lines(spark, lines_path, BEHAVIOR.name)
        .agg(F.min_by("file_name", F.xxhash64("file_name")))
        .first()
    )
    jobs.add_visitor_files(spark, lines_path, output_path, last_file=cutoff_file)
    return jobs.add_visitor_files(
        spark, lines_path, output_path, after_file=cutoff_file
    )


VISITOR_DELIVERIES_SQL = f"""
WITH marks AS (
    SELECT DISTINCT file_name, {sql.HOUR_END} AS window_end, {_BITMAP_OFFSET} AS bit
    FROM (SELECT *, 536870912 AS bitmap_bits FROM {sql.BEHAVIOR_FILE_LINES} WHERE behavior = 'pv'))
SELECT file_name, window_end, count(*) FILTER (is_first) AS added,
    (sum(added) OVER (PARTITION BY window_end ORDER BY file_name))::BIGINT AS cnt
FROM (SELECT *, file_name = min(file_name) OVER (PARTITION BY window_end, bit) AS is_first FROM marks)
GROUP BY file_name, window_end"""


def traffic_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw behavior lines into the loaded history and return the stored hourly traffic."""
    history_path = USER_BEHAVIORS.path(data_dir)
    return jobs.backfill_traffic(
        spark,
        FEED_LINES.path(data_dir),
        create_scratch_path(spark),
        history=history_path,
    )


MERGED_TRAFFIC_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, count(*) AS page_views, count(DISTINCT user_id) AS visitors,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END AS outcome
FROM (
    SELECT t, user_id, false AS is_new FROM {_PAGE_VIEWS}
    UNION ALL SELECT t, user_id, true FROM {sql.BEHAVIOR_LINES} WHERE behavior = 'pv')
GROUP BY 1"""


def page_views_salted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views across ten even salt buckets, with the hourly total on each row."""
    return traffic.salted_page_views(USER_BEHAVIORS.load(spark, data_dir))


def stream_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly page views on the behavior stream, writing each window when it closes."""
    return streams.stream_page_views(
        spark,
        USER_BEHAVIORS.path(data_dir),
        create_scratch_path(spark),
        **REPLAY_OPTIONS,
    )


PAGE_VIEWS_SQL = f"SELECT {sql.HOUR_END} AS window_end, count(*) AS cnt FROM {_PAGE_VIEWS} GROUP BY ALL"


def unique_visitors_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct visitors per hour."""
    return traffic.unique_visitors(USER_BEHAVIORS.load(spark, data_dir))


def stream_published_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly visitor counts that the behavior stream publishes to its keyed store."""
    return streams.stream_visitors(
        spark,
        USER_BEHAVIORS.path(data_dir),
        create_scratch_path(spark),
        **REPLAY_OPTIONS,
    )


UNIQUE_VISITORS_SQL = f"SELECT {sql.HOUR_END} AS window_end, count(DISTINCT user_id) AS cnt FROM {_KNOWN_USER_VIEWS} GROUP BY ALL"


def stream_dedupe_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the behavior stream and count events per hour and behavior."""
    behaviors_path = USER_BEHAVIORS.path(data_dir)
    return streams.stream_distinct_behaviors(
        spark, behaviors_path, create_scratch_path(spark), **REPLAY_OPTIONS
    )


DISTINCT_BEHAVIORS_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, behavior, count(*) AS cnt
FROM (SELECT DISTINCT * EXCLUDE (seq) FROM {sql.timed("user_behaviors")}) GROUP BY ALL"""


def running_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running visitor count within each hour, with one row for each visitor's first view."""
    return traffic.running_visitor_counts(USER_BEHAVIORS.load(spark, data_dir))


RUNNING_VISITORS_SQL = f"""
SELECT window_end, user_id, {sql.TS} AS ts, row_number() OVER (PARTITION BY window_end ORDER BY t, seq) AS cnt
FROM (
    SELECT *, {sql.HOUR_END} AS window_end FROM {_KNOWN_USER_VIEWS}
    QUALIFY row_number() OVER (PARTITION BY window_end, user_id ORDER BY t, seq) = 1)"""


def visitor_bitmap_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bitmap and exact hourly visitor counts to show the undercount at several bitmap sizes."""
    return traffic.compare_bitmap_sizes(USER_BEHAVIORS.load(spark, data_dir))


BITMAP_SIZING_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, bitmap_bits,
    count(DISTINCT {_BITMAP_OFFSET}) AS bitmap_cnt, count(DISTINCT user_id) AS exact_cnt
FROM (SELECT *, unnest([1024, 65536, 4194304, 536870912])::BIGINT AS bitmap_bits FROM {_KNOWN_USER_VIEWS}) GROUP BY 1, 2"""


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, visitors, first-time visitors and purchases per hour."""
    return traffic.hourly_summary(USER_BEHAVIORS.load(spark, data_dir))


HOURLY_SUMMARY_SQL = f"""
SELECT {sql.HOUR_END} AS window_end,
    count(*) FILTER (behavior = 'pv') AS page_views,
    count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
    count(DISTINCT user_id) FILTER (behavior = 'pv' AND t = first_t) AS new_visitors,
    count(*) FILTER (behavior = 'buy') AS buys,
    count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers,
    page_views / nullif(visitors, 0) AS views_per_visitor
FROM {sql.timed("user_behaviors")}
LEFT JOIN (SELECT user_id, min(t) AS first_t FROM {_KNOWN_USER_VIEWS} GROUP BY ALL) USING (user_id)
WHERE behavior IN ('pv', 'buy') GROUP BY 1"""


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity gap."""
    return traffic.visitor_sessions(USER_BEHAVIORS.load(spark, data_dir))


SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) >= {30 * sql.MINUTE} AS after_pause
    FROM {sql.timed("user_behaviors", "user_id")}
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY t, seq) AS visit FROM paused)
SELECT user_id, min({sql.TS}) AS start_ts, max({sql.TS}) AS end_ts, count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS page_views, count(*) FILTER (behavior = 'buy') AS buys
FROM numbered GROUP BY user_id, visit"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of visitors grouped by the day of their first view."""
    return traffic.retention(USER_BEHAVIORS.load(spark, data_dir))


RETENTION_SQL = f"""
WITH user_days AS (SELECT DISTINCT user_id, {sql.LOCAL_DAY} AS local_day FROM {_KNOWN_USER_VIEWS}),
cohorts AS (SELECT user_id, min(local_day) AS cohort_day FROM user_days GROUP BY ALL),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_day, (local_day - cohort_day)::INTEGER AS days_later, count(*) AS visitors, cohort_size,
    count(*) / cohort_size AS retention
FROM user_days JOIN cohorts USING (user_id) JOIN sizes USING (cohort_day) GROUP BY 1, 2, 4"""


def traffic_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily page views and visitors by age, using an as-of join to the user snapshots."""
    return traffic.traffic_by_age(
        USER_BEHAVIORS.load(spark, data_dir), USER_SNAPSHOTS.load(spark, data_dir)
    )


TRAFFIC_BY_AGE_SQL = f"""
SELECT {sql.LOCAL_DAY} AS local_day, CASE WHEN r.seq IS NOT NULL THEN coalesce(r.age, 0) END AS age,
    count(*) AS page_views, count(DISTINCT user_id) AS visitors
FROM {_KNOWN_USER_VIEWS} v
ASOF LEFT JOIN (SELECT DISTINCT polled_at FROM user_snapshots) p ON v.t >= epoch_us(p.polled_at)
LEFT JOIN {sql.USER_RECORDS} r ON r.polled_at = p.polled_at AND r.user_key = v.user_id::VARCHAR
GROUP BY 1, 2"""
