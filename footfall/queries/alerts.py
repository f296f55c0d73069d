"""Queries for alerts raised directly from the raw streaming feeds."""

from pyspark.sql import DataFrame, SparkSession

from footfall.queries import sql
from footfall.queries.logins import RAW_FAILURE_PAIRS_SQL
from footfall.queries.orders import RAW_ORDER_OUTCOMES_SQL
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import FEED_LINES
from footfall.storage import create_scratch_path
from footfall.streaming.alerts import stream_alerts


def live_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for repeated login failures, unpaid orders and click fraud, from the stream of raw lines."""
    return stream_alerts(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), **REPLAY_OPTIONS
    )


LIVE_ALERTS_SQL = f"""
SELECT seq, 'login_fail' AS alert, user_id AS subject_id, last_fail_ts AS alert_ts FROM ({RAW_FAILURE_PAIRS_SQL})
UNION ALL SELECT seq, 'order_timeout', order_id, result_ts FROM ({RAW_ORDER_OUTCOMES_SQL}) WHERE status = 'timeout'
UNION ALL (
    SELECT seq, 'click_fraud', user_id, {sql.TS} FROM {sql.AD_CLICK_LINES}
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, {sql.LOCAL_DAY} ORDER BY t, seq) = 11)"""
