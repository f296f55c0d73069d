"""Queries on app marketing."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import marketing
from footfall.queries import sql
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import MARKETING_EVENTS
from footfall.storage import create_scratch_path
from footfall.streaming.marketing import stream_channel_counts, stream_marketing_totals

_IS_PROMOTION = "behavior IS DISTINCT FROM 'UNINSTALL'"
_USER_EVENTS = sql.timed("marketing_events", "user_id")


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed marketing events per channel and behaviour in 20-second tumbling windows of arrival time."""
    return stream_channel_counts(
        spark,
        MARKETING_EVENTS.path(data_dir),
        create_scratch_path(spark),
        **REPLAY_OPTIONS,
    )


ARRIVAL_COUNTS_SQL = f"""
SELECT {sql.window_end(20 * sql.SECOND, "epoch_us(arrived_at)")} AS window_end, channel, behavior, count(*) AS cnt
FROM marketing_events WHERE {_IS_PROMOTION} GROUP BY ALL"""


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed marketing events in one-hour windows sliding every five seconds, excluding uninstalls."""
    return stream_marketing_totals(
        spark,
        MARKETING_EVENTS.path(data_dir),
        create_scratch_path(spark),
        **REPLAY_OPTIONS,
    )


def marketing_total_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the same totals as `marketing_total_job` in one batch pass, for backfills without streaming state."""
    return marketing.marketing_totals(MARKETING_EVENTS.load(spark, data_dir))


MARKETING_TOTALS_SQL = f"""
SELECT {sql.micros_to_timestamp("end_t")} AS window_end, 'total' AS channel, 'total' AS behavior, count(*) AS cnt
FROM (
    SELECT {sql.explode_window_ends(sql.HOUR, 5 * sql.SECOND)} AS end_t
    FROM {sql.timed("marketing_events")} WHERE {_IS_PROMOTION})
GROUP BY end_t"""


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marketing events per channel and behaviour in hourly event-time windows, excluding uninstalls."""
    return marketing.channel_counts(MARKETING_EVENTS.load(spark, data_dir))


CHANNEL_COUNTS_SQL = f"""
SELECT {sql.HOUR_END} AS window_end, channel, behavior, count(*) AS cnt
FROM {sql.timed("marketing_events")} WHERE {_IS_PROMOTION} GROUP BY ALL"""


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per first-click channel at each funnel stage: click, download, install and uninstall."""
    return marketing.channel_funnel(MARKETING_EVENTS.load(spark, data_dir))


CHANNEL_FUNNEL_SQL = f"""
WITH events AS (SELECT *, row_number() OVER (ORDER BY t, seq) AS n FROM {_USER_EVENTS}),
clicks AS (SELECT user_id, min(n) AS click_n FROM events WHERE behavior = 'CLICK' GROUP BY ALL),
downloads AS (
    SELECT user_id, min(n) AS download_n FROM events JOIN clicks USING (user_id)
    WHERE behavior = 'DOWNLOAD' AND n > click_n GROUP BY ALL
), installs AS (
    SELECT user_id, min(n) AS install_n FROM events JOIN downloads USING (user_id)
    WHERE behavior = 'INSTALL' AND n > download_n GROUP BY ALL
), uninstalls AS (
    SELECT user_id, min(n) AS uninstall_n FROM events JOIN installs USING (user_id)
    WHERE behavior = 'UNINSTALL' AND n > install_n GROUP BY ALL)
SELECT channel, count(*) AS clicked, count(download_n) AS downloaded, count(install_n) AS installed,
    count(uninstall_n) AS uninstalled
FROM clicks LEFT JOIN downloads USING (user_id) LEFT JOIN installs USING (user_id)
LEFT JOIN uninstalls USING (user_id) JOIN events ON n = click_n GROUP BY ALL"""


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each app install to the user's last click in the preceding 24 hours."""
    return marketing.install_attribution(MARKETING_EVENTS.load(spark, data_dir))


INSTALL_ATTRIBUTION_SQL = f"""
SELECT i.seq, i.user_id, {sql.micros_to_timestamp("i.t")} AS install_ts,
    c.seq AS click_seq, {sql.micros_to_timestamp("c.t")} AS click_ts, c.channel AS click_channel
FROM (FROM {_USER_EVENTS} WHERE behavior = 'INSTALL') i
LEFT JOIN (FROM {_USER_EVENTS} WHERE behavior = 'CLICK') c
    ON c.user_id = i.user_id AND c.t BETWEEN i.t - {sql.DAY} AND i.t
QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY c.t DESC, c.seq DESC) = 1"""
