"""Streaming aggregations over app marketing events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.functions.time import MINUTE, window_end
from footfall.operators.sliding import SlidingWindows, sliding_counts
from footfall.plans.marketing import (
    ARRIVAL_WINDOW,
    TOTAL_WINDOWS,
    is_promotion_event,
    add_total_labels,
    promotions,
)
from footfall.sources.tables import MARKETING_EVENTS
from footfall.streaming.runtime import (
    ARRIVAL_DELAY,
    EVENT_TIME,
    LIVE,
    MicroBatch,
    TriggerConfig,
    StreamJob,
    format_interval,
    with_arrival_time,
)
from footfall.streaming.settling import foreach_closed_window_batch

MARKETING_WATERMARK_DELAY = MINUTE
TOTALS_SCHEMA = "window_end timestamp, channel string, behavior string, cnt bigint"


def stream_channel_counts(
    spark: SparkSession,
    events: str,
    output: str,
    *,
    size: timedelta = ARRIVAL_WINDOW,
    delay: timedelta = ARRIVAL_DELAY,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Count events per channel and behaviour in tumbling arrival-time windows, excluding uninstalls.

    A missing arrival time defaults to processing time. Writes each closed window to `channel_counts`.
    """
    job = StreamJob(spark, output, pace)
    events_df = with_arrival_time(job.read_table(events, MARKETING_EVENTS.schema))
    watermarked_df = job.timed(
        events_df.select(F.col("arrived_at").alias("ts"), "channel", "behavior"),
        is_promotion_event(),
        delay,
    )
    grouped = watermarked_df.groupBy(
        F.window(EVENT_TIME, format_interval(size)),
        window_end("ts", size),
        "channel",
        "behavior",
    )
    return job.append(
        "channel_counts", grouped.agg(F.count("*").alias("cnt")).drop("window")
    )


def stream_marketing_totals(
    spark: SparkSession,
    events: str,
    output: str,
    *,
    windows: SlidingWindows = TOTAL_WINDOWS,
    delay: timedelta = MARKETING_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Count events in sliding windows, excluding uninstalls.

    Writes each window to `totals` when it closes, and late rows to `late_events`.
    """
    job = StreamJob(spark, output, pace, show)

    def write_totals(batch: MicroBatch) -> None:
        batch.outputs.write(
            "totals", add_total_labels(sliding_counts(batch.rows, [], windows))
        )

    events_df = (
        job.read_table(events, MARKETING_EVENTS.schema)
        .filter(all_not_null("ts"))
        .select("seq", "behavior", "ts")
    )
    foreach_closed_window_batch(
        job, events_df, promotions, [], windows, delay, write_totals
    )
    return job.outputs.read("totals", TOTALS_SCHEMA)
