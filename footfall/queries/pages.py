"""Queries on web page traffic and navigation."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.traffic import rank_pages
from footfall.plans import pages
from footfall.queries import sql
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import FEED_LINES, WEB_REQUESTS
from footfall.storage import create_scratch_path
from footfall.streaming import pages as streams
from footfall.streaming.runtime import FINISHED

_REQUESTS = sql.timed("web_requests")
_IS_PAGE = r"http_method = 'GET' AND NOT regexp_matches(url, '\.(css|js|png|ico)$')"
_IS_WINDOW_OPEN = f"watermark IS NULL OR end_t + {sql.MINUTE} > watermark"


def _page_requests_sql(requests: str) -> str:
    return f"(FROM (SELECT *, {sql.MAX_PRIOR_EVENT_TIME} - {sql.MINUTE} AS watermark FROM {requests}) WHERE {_IS_PAGE})"


def _page_counts_sql(
    requests: str, condition: str = "true", extra_columns: str = ""
) -> str:
    return f"""
SELECT {sql.micros_to_timestamp("end_t")} AS window_end, url, count(*) AS cnt{extra_columns}
FROM (SELECT *, {sql.explode_window_ends(10 * sql.MINUTE, 5 * sql.SECOND)} AS end_t FROM {_page_requests_sql(requests)})
WHERE {condition} GROUP BY ALL"""


def _hot_pages_sql(counts: str) -> str:
    return f"SELECT window_end, rank, url, cnt FROM {sql.top(f'({counts})', 'window_end', 'url', 10)}"


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested pages per sliding window, from raw log lines within the allowed lateness."""
    return rank_pages(spark, FEED_LINES.path(data_dir), create_scratch_path(spark))


RAW_HOT_PAGES_SQL = _hot_pages_sql(_page_counts_sql(sql.WEB_LOG_LINES, _IS_WINDOW_OPEN))


def live_hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages per sliding window of the raw log stream, after all updates for late requests."""
    return streams.stream_revised_hot_pages(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), pace=FINISHED
    )


_REVISED_COUNTS = _page_counts_sql(
    sql.WEB_LOG_LINES,
    _IS_WINDOW_OPEN,
    ", count(*) FILTER (watermark >= end_t) AS late_cnt",
)
REVISED_HOT_PAGES_SQL = f"""
SELECT window_end, rank, url, cnt, late_cnt FROM {sql.top(f"({_REVISED_COUNTS})", "window_end", "url", 10)}"""


def page_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per page in each ten-minute sliding window."""
    return pages.page_counts(WEB_REQUESTS.load(spark, data_dir))


PAGE_COUNTS_SQL = _page_counts_sql(_REQUESTS)


def stream_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pages per sliding window of the request stream."""
    return streams.stream_hot_pages(
        spark, WEB_REQUESTS.path(data_dir), create_scratch_path(spark), **REPLAY_OPTIONS
    )


HOT_PAGES_SQL = _hot_pages_sql(PAGE_COUNTS_SQL)


def hot_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top ten pages of each sliding window as a text leaderboard."""
    return pages.format_leaderboard(pages.hot_pages(WEB_REQUESTS.load(spark, data_dir)))


LEADERBOARD_SQL = f"""
SELECT window_end, 'window endTime' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || chr(10)
    || string_agg('no' || rank || ':id =' || url || 'hot:' || cnt, chr(10) ORDER BY rank) AS report
FROM ({HOT_PAGES_SQL}) GROUP BY window_end"""


def late_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page requests that arrived after all of their sliding windows had closed."""
    return pages.late_requests(
        pages.assign_open_windows(WEB_REQUESTS.load(spark, data_dir))
    )


LATE_REQUESTS_SQL = f"""
SELECT seq, ip, url, {sql.TS} AS ts, {sql.micros_to_timestamp("r.watermark")} AS watermark FROM {_page_requests_sql(_REQUESTS)} r
WHERE {sql.floor_to_interval(5 * sql.SECOND)} + {11 * sql.MINUTE} <= r.watermark"""


def stream_page_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page counts per sliding window of the request stream, after all updates for late requests."""
    return streams.stream_page_counts(
        spark, WEB_REQUESTS.path(data_dir), create_scratch_path(spark), pace=FINISHED
    )


REVISED_PAGE_COUNTS_SQL = _page_counts_sql(_REQUESTS, _IS_WINDOW_OPEN)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions within sessions, with each one's share of the source page's total."""
    return pages.page_transitions(WEB_REQUESTS.load(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
SELECT from_url, url AS to_url, count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY from_url) AS share
FROM (
    SELECT url, lag(url) OVER visit AS from_url, t - lag(t) OVER visit AS pause
    FROM {_REQUESTS} WHERE {_IS_PAGE} AND ip <> '' WINDOW visit AS (PARTITION BY ip ORDER BY t, seq))
WHERE from_url <> url AND pause < {30 * sql.MINUTE} GROUP BY from_url, url"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by their centrality in the graph of visitor page transitions."""
    return pages.page_importance(WEB_REQUESTS.load(spark, data_dir))
