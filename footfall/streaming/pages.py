"""Streaming page counts and rankings from web requests."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import timestamp_lit, shift_timestamp
from footfall.operators.lateness import with_high_water_mark, with_open_window_range
from footfall.operators.sliding import (
    SlidingWindows,
    count_by_span,
    sliding_counts,
    sliding_top_n,
)
from footfall.plans import pages
from footfall.session import cached
from footfall.sinks.stores import open_store
from footfall.sources.feeds import WEB_LOG
from footfall.sources.lines import arrival_partition_columns
from footfall.sources.tables import WEB_REQUESTS
from footfall.streaming.feeds import foreach_parsed_batch
from footfall.streaming.runtime import LIVE, MicroBatch, TriggerConfig, StreamJob
from footfall.streaming.settling import (
    EventTimeTracker,
    OpenSpans,
    EventTimeProgress,
    foreach_closed_window_batch,
)

HOT_PAGES_SCHEMA = "window_end timestamp, rank bigint, url string, cnt bigint"
REVISED_HOT_PAGES_SCHEMA = f"{HOT_PAGES_SCHEMA}, late_cnt bigint"
PAGE_COUNTS_SCHEMA = "window_end timestamp, url string, cnt bigint"


def stream_hot_pages(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    windows: SlidingWindows = pages.PAGE_WINDOWS,
    top: int = pages.TOP_PAGES,
    delay: timedelta = pages.LOG_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Rank the most requested pages in each sliding window.

    Writes each window to `hot_pages` when it closes, and late rows to `late_events`.
    """
    job = StreamJob(spark, output, pace, show)

    def write_rankings(batch: MicroBatch) -> None:
        batch.outputs.write("hot_pages", sliding_top_n(batch.rows, "url", windows, top))

    requests_df = job.read_table(requests, WEB_REQUESTS.schema).drop("ip", "user_id")
    foreach_closed_window_batch(
        job, requests_df, pages.page_requests, ["url"], windows, delay, write_rankings
    )
    return job.outputs.read("hot_pages", HOT_PAGES_SCHEMA)


def stream_page_counts(
    spark: SparkSession,
    requests: str,
    output: str,
    *,
    store: str | None = None,
    windows: SlidingWindows = pages.PAGE_WINDOWS,
    delay: timedelta = pages.LOG_WATERMARK_DELAY,
    lateness: timedelta = pages.LOG_ALLOWED_LATENESS,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Publish sliding-window page counts immediately, and update them within the allowed lateness.

    Upserts into a store keyed by `window_end` and `url` (default: `page_counts`), and writes
    requests too late for any window to `late_requests`. Files must arrive in `seq` order.
    Lateness is evaluated per row, so results do not depend on batch boundaries.
    """
    job = StreamJob(spark, output, pace)
    counts_store = open_store(
        spark,
        store or f"{output}/page_counts",
        PAGE_COUNTS_SCHEMA,
        ["window_end", "url"],
    )
    time_tracker = EventTimeTracker(job)
    open_spans = OpenSpans(job, windows, "url string, cnt bigint")

    def upsert_counts(batch: MicroBatch) -> None:
        progress = time_tracker.advance(batch, [batch.rows])
        lateness_cutoff = shift_timestamp(
            timestamp_lit(progress.after), -delay - lateness
        )
        with cached(
            with_open_window_range(
                _get_page_requests_with_high_water_mark(batch.rows, progress),
                windows,
                delay,
                lateness,
            )
        ) as windowed_df:
            batch.outputs.write("late_requests", pages.late_requests(windowed_df))
            new_spans_df = pages.count_on_time_spans(windowed_df)
            spans_df = open_spans.add(new_spans_df, batch.id, lateness_cutoff)
            affected_spans_df = spans_df.join(
                new_spans_df.select("url").distinct(), "url", "left_semi"
            )
            counts_store.upsert(sliding_counts(affected_spans_df, ["url"], windows))

    job.for_each_batch(
        job.read_table(requests, WEB_REQUESTS.schema).drop("user_id"), upsert_counts
    )
    return counts_store.read()


def stream_revised_hot_pages(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    store: str | None = None,
    windows: SlidingWindows = pages.PAGE_WINDOWS,
    delay: timedelta = pages.LOG_WATERMARK_DELAY,
    lateness: timedelta = pages.LOG_ALLOWED_LATENESS,
    top: int = pages.TOP_PAGES,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Rank pages from a stream of raw web log lines, and update each ranking within the allowed lateness.

    Once the watermark reaches a window's end, its ranking is upserted into a store keyed by `window_end`
    and `rank` (default: `hot_pages`). `late_cnt` is the portion of `cnt` that arrived after that point.
    Malformed lines go to `quarantine`, and requests too late for any window to `late_requests`. Lateness
    is evaluated per line, so results do not depend on batch boundaries.
    """
    job = StreamJob(spark, output, pace)
    rankings_store = open_store(
        spark,
        store or f"{output}/hot_pages",
        REVISED_HOT_PAGES_SCHEMA,
        ["window_end", "rank"],
    )
    time_tracker = EventTimeTracker(job)
    open_spans = OpenSpans(job, windows, "url string, late_until bigint, cnt bigint")
    partition_cols = arrival_partition_columns(lines)

    def upsert_rankings(batch: MicroBatch, requests_df: DataFrame) -> None:
        progress = time_tracker.advance(batch, [requests_df])
        watermark = shift_timestamp(timestamp_lit(progress.after), -delay)
        with cached(
            with_open_window_range(
                _get_page_requests_with_high_water_mark(
                    requests_df, progress, partition_cols
                ),
                windows,
                delay,
                lateness,
            )
        ) as windowed_df:
            batch.outputs.write("late_requests", pages.late_requests(windowed_df))
            last_published_window = windows.first("watermark") - 1
            late_until = F.when(
                last_published_window >= F.col("first_window"),
                F.least(last_published_window, "last_window"),
            )
            accepted_df = windowed_df.filter(~F.col("is_late")).withColumn(
                "late_until", late_until
            )
            spans_df = open_spans.add(
                count_by_span(accepted_df, ["url", "late_until"]),
                batch.id,
                shift_timestamp(watermark, -lateness),
            )
            ended_spans_df = windows.ended_by(spans_df, watermark)
            late_spans_df = ended_spans_df.withColumn(
                "last_window", F.col("late_until")
            ).filter("first_window <= last_window")
            late_counts_df = sliding_counts(
                late_spans_df, ["url"], windows
            ).withColumnRenamed("cnt", "late_cnt")
            rankings_df = sliding_top_n(ended_spans_df, "url", windows, top).join(
                late_counts_df, ["window_end", "url"], "left"
            )
            rankings_store.upsert(rankings_df.fillna({"late_cnt": 0}))

    foreach_parsed_batch(job, lines, [WEB_LOG], upsert_rankings, keep=partition_cols)
    return rankings_store.read()


def _get_page_requests_with_high_water_mark(
    requests: DataFrame, progress: EventTimeProgress, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a batch's page requests with `high_water` computed over all earlier requests, including prior batches."""
    high_water = F.greatest("high_water", timestamp_lit(progress.before))
    return pages.page_requests(
        with_high_water_mark(requests, partition_cols).withColumn(
            "high_water", high_water
        )
    )
