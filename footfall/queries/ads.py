"""Queries on ad clicks and click fraud."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.ads import cap_clicks_for_good, count_ad_clicks
from footfall.plans import ads
from footfall.queries import sql
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import AD_CLICKS, FEED_LINES, USER_BEHAVIORS
from footfall.storage import create_scratch_path
from footfall.streaming.ads import stream_ad_clicks


def _numbered_clicks_sql(clicks: str) -> str:
    return f"""(
    SELECT *, {sql.LOCAL_DAY} AS local_day,
        row_number() OVER (PARTITION BY user_id, ad_id, {sql.LOCAL_DAY} ORDER BY t, seq) AS n
    FROM {clicks})"""


def _province_counts_sql(numbered_clicks: str) -> str:
    return f"""
SELECT {sql.micros_to_timestamp("end_t")} AS window_end, province, count(*) AS cnt
FROM (SELECT province, {sql.explode_window_ends(sql.HOUR, 5 * sql.MINUTE)} AS end_t FROM {numbered_clicks} WHERE n <= 10)
GROUP BY ALL"""


_NUMBERED_CLICKS = _numbered_clicks_sql(sql.timed("ad_clicks", "user_id", "ad_id"))
_CLICKS_WITHIN_CAP = f"(FROM {_NUMBERED_CLICKS} WHERE n <= 10)"


def ad_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks within the daily cap per province and sliding window, from raw ad click lines."""
    return count_ad_clicks(spark, FEED_LINES.path(data_dir), create_scratch_path(spark))


RAW_PROVINCE_COUNTS_SQL = _province_counts_sql(_numbered_clicks_sql(sql.AD_CLICK_LINES))


def stream_ad_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks within the daily cap per province and sliding window, from the click stream."""
    return stream_ad_clicks(
        spark, AD_CLICKS.path(data_dir), create_scratch_path(spark), **REPLAY_OPTIONS
    )


PROVINCE_COUNTS_SQL = _province_counts_sql(_NUMBERED_CLICKS)


def capped_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks that pass fraud filtering: at most ten per user, ad and local day."""
    return ads.filter_clicks_within_cap(AD_CLICKS.load(spark, data_dir)).drop(
        "local_day"
    )


CAPPED_CLICKS_SQL = f"SELECT seq, user_id, ad_id, province, city, {sql.TS} AS ts FROM {_CLICKS_WITHIN_CAP}"


def click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning for each user, ad and local day with more than ten clicks."""
    return ads.click_blacklist(AD_CLICKS.load(spark, data_dir))


CLICK_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, local_day, {sql.TS} AS ts, 'click over10' AS msg FROM {_NUMBERED_CLICKS} WHERE n = 11"""


def standing_blacklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the blacklist for a lifetime click cap by replaying the click history, then the raw click lines."""
    output_path = create_scratch_path(spark)
    cap_clicks_for_good(
        spark, AD_CLICKS.path(data_dir), output_path, run_no=1, typed=True
    )
    return cap_clicks_for_good(spark, FEED_LINES.path(data_dir), output_path, run_no=2)


PERSISTENT_BLACKLIST_SQL = f"""
SELECT user_id, ad_id, run_no, {sql.TS} AS ts, count(*) OVER pair - 10 AS dropped, 'click over10' AS msg
FROM (
    SELECT 1 AS run_no, seq, user_id, ad_id, t FROM {sql.timed("ad_clicks", "user_id", "ad_id")}
    UNION ALL SELECT 2, seq, user_id, ad_id, t FROM {sql.AD_CLICK_LINES})
WINDOW pair AS (PARTITION BY user_id, ad_id) QUALIFY row_number() OVER (pair ORDER BY run_no, seq) = 11"""


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks dropped by the cap and the users who exceeded it, per ad and day."""
    return ads.fraud_impact(AD_CLICKS.load(spark, data_dir))


FRAUD_IMPACT_SQL = f"""
SELECT local_day, ad_id, count(*) FILTER (n <= 10) AS passed, count(*) FILTER (n > 10) AS dropped,
    count(DISTINCT user_id) AS clickers, count(DISTINCT user_id) FILTER (n > 10) AS blacklisted,
    dropped / count(*) AS dropped_share
FROM {_NUMBERED_CLICKS} GROUP BY local_day, ad_id"""


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most clicked ads per province and day, after fraud filtering."""
    return ads.top_ads_by_province(AD_CLICKS.load(spark, data_dir))


TOP_ADS_SQL = f"""
WITH counts AS (
    SELECT local_day, province, ad_id, count(*) AS cnt, cnt / sum(cnt) OVER (PARTITION BY local_day, province) AS share
    FROM {_CLICKS_WITHIN_CAP} WHERE province IS NOT NULL GROUP BY local_day, province, ad_id)
SELECT local_day, province, rank, ad_id, cnt, share FROM {sql.top("counts", "local_day, province", "ad_id", 3)}"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchases per ad using last-click attribution with a one-hour lookback, ignoring clicks over the cap."""
    return ads.purchase_attribution(
        AD_CLICKS.load(spark, data_dir), USER_BEHAVIORS.load(spark, data_dir)
    )


PURCHASE_ATTRIBUTION_SQL = f"""
WITH passed AS {_CLICKS_WITHIN_CAP},
credits AS (
    SELECT c.seq AS click_seq, b.user_id AS buyer
    FROM {sql.timed("user_behaviors")} b
    JOIN passed c ON c.user_id = b.user_id AND c.t BETWEEN b.t - {sql.HOUR} AND b.t
    WHERE behavior = 'buy' QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.t DESC, c.seq DESC) = 1)
SELECT ad_id, count(DISTINCT seq) AS passed, count(DISTINCT click_seq) AS converting_clicks,
    count(click_seq) AS purchases, count(DISTINCT buyer) AS buyers
FROM passed LEFT JOIN credits ON click_seq = seq GROUP BY ad_id"""


def click_farm_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that repeatedly click the same ads, even if each stays under the daily cap."""
    return ads.click_farm_core(AD_CLICKS.load(spark, data_dir))
