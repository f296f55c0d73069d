"""Queries on item popularity and conversion."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.traffic import rank_items
from footfall.plans import items
from footfall.queries import sql
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import FEED_LINES, USER_BEHAVIORS
from footfall.storage import create_scratch_path
from footfall.streaming import traffic as streams

_BEHAVIORS = sql.timed("user_behaviors", "item_id")


def _item_counts_sql(behaviors: str) -> str:
    return f"""
SELECT {sql.micros_to_timestamp("end_t")} AS window_end, item_id, count(*) AS cnt
FROM (SELECT *, {sql.explode_window_ends(sql.HOUR, 5 * sql.MINUTE)} AS end_t FROM {behaviors} WHERE behavior = 'pv')
GROUP BY ALL"""


def _hot_items_sql(counts: str) -> str:
    return f"SELECT window_end, rank, item_id, cnt FROM {sql.top(f'({counts})', 'window_end', 'item_id', 5)}"


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per one-hour sliding window, from raw behaviour lines."""
    return rank_items(spark, FEED_LINES.path(data_dir), create_scratch_path(spark))


RAW_HOT_ITEMS_SQL = _hot_items_sql(_item_counts_sql(sql.BEHAVIOR_LINES))


def item_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item in each one-hour sliding window."""
    return items.item_view_counts(USER_BEHAVIORS.load(spark, data_dir))


ITEM_COUNTS_SQL = _item_counts_sql(_BEHAVIORS)


def stream_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per sliding window of the behaviour stream."""
    return streams.stream_hot_items(
        spark,
        USER_BEHAVIORS.path(data_dir),
        create_scratch_path(spark),
        **REPLAY_OPTIONS,
    )


HOT_ITEMS_SQL = _hot_items_sql(ITEM_COUNTS_SQL)


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and day, with distinct visitor counts."""
    return items.hot_items_by_category(USER_BEHAVIORS.load(spark, data_dir))


CATEGORY_HOT_ITEMS_SQL = f"""
WITH counts AS (
    SELECT {sql.LOCAL_DAY} AS local_day, category_id, item_id, count(*) AS cnt, count(DISTINCT user_id) AS visitors
    FROM {_BEHAVIORS} WHERE behavior = 'pv' AND category_id IS NOT NULL GROUP BY ALL)
SELECT local_day, category_id, rank, item_id, cnt, visitors
FROM {sql.top("counts", "local_day, category_id", "item_id", 5)}"""


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour increase in views, per hour."""
    return items.trending_items(USER_BEHAVIORS.load(spark, data_dir))


TRENDING_ITEMS_SQL = f"""
WITH counts AS (
    SELECT {sql.HOUR_END} AS window_end, item_id, count(*) AS cnt FROM {_BEHAVIORS} WHERE behavior = 'pv' GROUP BY ALL
), rising AS (
    SELECT c.*, coalesce(p.cnt, 0) AS previous_cnt
    FROM counts c LEFT JOIN counts p ON p.item_id = c.item_id AND p.window_end = c.window_end - INTERVAL 1 HOUR
    WHERE c.cnt > previous_cnt)
SELECT window_end, rank, item_id, cnt, previous_cnt
FROM {sql.top("rising", "window_end", "item_id", 5, by="cnt - previous_cnt")}"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user-item pairs per category at each funnel stage: view, then cart or favourite, then purchase."""
    return items.purchase_funnel(USER_BEHAVIORS.load(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
WITH events AS (SELECT *, row_number() OVER (ORDER BY t, seq) AS n FROM {_BEHAVIORS} WHERE user_id IS NOT NULL),
viewed AS (SELECT user_id, item_id, min(n) AS view_n FROM events WHERE behavior = 'pv' GROUP BY ALL),
picked AS (
    SELECT user_id, item_id, min(n) AS pick_n FROM events JOIN viewed USING (user_id, item_id)
    WHERE behavior IN ('cart', 'fav') AND n > view_n GROUP BY ALL
), bought AS (
    SELECT user_id, item_id, min(n) AS buy_n FROM events JOIN picked USING (user_id, item_id)
    WHERE behavior = 'buy' AND n > pick_n GROUP BY ALL)
SELECT category_id, count(*) AS viewed, count(pick_n) AS picked, count(buy_n) AS bought
FROM viewed LEFT JOIN picked USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id)
JOIN events ON n = view_n GROUP BY ALL"""
