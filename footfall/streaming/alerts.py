"""End-to-end streaming job that generates alerts from raw login, order and ad click lines."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE
from footfall.plans.ads import DAILY_CAP, ClickCap
from footfall.plans.logins import PAIR_RULE, FailureRule
from footfall.plans.orders import PAYMENT_TIMEOUT, TIMED_OUT, creates_and_pays
from footfall.sources.feeds import AD_CLICK, LOGIN, ORDER
from footfall.streaming.ads import ClickCounters
from footfall.streaming.feeds import foreach_parsed_batch
from footfall.streaming.logins import RecentLogins
from footfall.streaming.orders import OpenOrders
from footfall.streaming.runtime import LIVE, MicroBatch, TriggerConfig, StreamJob
from footfall.streaming.settling import WatermarkBuffer

ALERT_WATERMARK_DELAY = MINUTE
ALERTS_SCHEMA = "seq bigint, alert string, subject_id bigint, alert_ts timestamp"


def stream_alerts(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    failures: FailureRule = PAIR_RULE,
    pay_limit: timedelta = PAYMENT_TIMEOUT,
    cap: ClickCap = DAILY_CAP,
    delay: timedelta = ALERT_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Generate alerts for repeated login failures, unpaid orders and click fraud from a stream of raw lines.

    Writes `alerts`, `quarantine`, and one late-events table per feed, such as `login_late_events`. Each feed
    has its own watermark, advanced by all of its valid lines, so an idle feed does not block the others.
    """
    job = StreamJob(spark, output, pace, show)
    feeds = (LOGIN, ORDER, AD_CLICK)
    login_buffer, order_buffer, click_buffer = (
        WatermarkBuffer(job, feed.schema, delay, f"{feed.name}_") for feed in feeds
    )
    recent_logins = RecentLogins(job, [failures])
    open_orders = OpenOrders(job, pay_limit)
    counters = ClickCounters(job, cap)

    def write_alerts(
        batch: MicroBatch, logins: DataFrame, orders: DataFrame, clicks: DataFrame
    ) -> None:
        login_failures = recent_logins.alerts(
            login_buffer.settle(batch, [logins], logins)
        )
        with (
            open_orders.decided(
                order_buffer.settle(batch, [orders], creates_and_pays(orders))
            ) as outcomes,
            counters.ranked(
                click_buffer.settle(batch, [clicks], clicks)
            ) as ranked_clicks,
        ):
            alerts = [
                _to_alerts(login_failures, "login_fail", "user_id", "last_fail_ts"),
                _to_alerts(
                    outcomes.filter(F.col("status") == TIMED_OUT),
                    "order_timeout",
                    "order_id",
                    "result_ts",
                ),
                _to_alerts(
                    ranked_clicks.filter(F.col("rank") == cap.limit + 1),
                    "click_fraud",
                    "user_id",
                    "ts",
                ),
            ]
            batch.outputs.write("alerts", reduce(DataFrame.union, alerts))

    foreach_parsed_batch(job, lines, feeds, write_alerts)
    return job.outputs.read("alerts", ALERTS_SCHEMA)


def _to_alerts(
    df: DataFrame, alert_type: str, subject_col: str, ts_col: str
) -> DataFrame:
    return df.select("seq", F.lit(alert_type), subject_col, ts_col).toDF(
        "seq", "alert", "subject_id", "alert_ts"
    )
