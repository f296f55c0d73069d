"""Streaming traffic metrics computed from user behavior events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.hashing import bitmap_offset
from footfall.functions.presence import all_not_null
from footfall.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_lit,
    to_micros,
    window_end,
)
from footfall.jobs.traffic import VISITOR_COUNTS_SCHEMA
from footfall.operators.sliding import (
    SlidingWindows,
    count_by_span,
    explode_window_numbers,
    sliding_counts,
    sliding_top_n,
)
from footfall.plans.items import ITEM_WINDOWS, TOP_ITEMS
from footfall.plans.sketches import estimate_merged_visitors, visitor_sketch
from footfall.plans.traffic import VIEW, views
from footfall.session import cached
from footfall.sinks.stores import open_store
from footfall.sources.tables import USER_BEHAVIORS
from footfall.streaming.runtime import (
    EVENT_TIME,
    LIVE,
    MicroBatch,
    TriggerConfig,
    StreamJob,
    format_interval,
)
from footfall.streaming.settling import (
    LATE_EVENTS,
    EventTimeTracker,
    OpenSpans,
    FinalizedBatch,
    foreach_closed_window_batch,
    foreach_finalized_batch,
)

BEHAVIOR_DELAY = MINUTE
ROLLING_WINDOWS = SlidingWindows(size=DAY, slide=HOUR)
PAGE_VIEWS_SCHEMA = "window_end timestamp, cnt bigint"
BEHAVIOR_COUNTS_SCHEMA = "window_end timestamp, behavior string, cnt bigint"
ROLLING_VISITORS_SCHEMA = "window_end timestamp, visitors bigint"
HOT_ITEMS_SCHEMA = "window_end timestamp, rank bigint, item_id bigint, cnt bigint"


def stream_page_views(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    size: timedelta = HOUR,
    delay: timedelta = BEHAVIOR_DELAY,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Count page views per tumbling window.

    Each window is written to `page_views` once, when it closes. Views that arrive after that are
    written to `late_events`.
    """
    job = StreamJob(spark, output, pace)
    windows = SlidingWindows(size, size)

    def write_counts(batch: MicroBatch) -> None:
        batch.outputs.write("page_views", sliding_counts(batch.rows, [], windows))

    foreach_closed_window_batch(
        job, _read_behaviors(job, behaviors), views, [], windows, delay, write_counts
    )
    return job.outputs.read("page_views", PAGE_VIEWS_SCHEMA)


def stream_distinct_behaviors(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    size: timedelta = HOUR,
    delay: timedelta = BEHAVIOR_DELAY,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Count deduplicated events per window and behavior.

    An event stays in state for as long as a duplicate could arrive on time. Writes `behavior_counts`
    and `late_events`.
    """
    job = StreamJob(spark, output, pace)
    windows = SlidingWindows(size, size)
    open_spans = OpenSpans(job, windows, "behavior string, cnt bigint")

    def write_counts(batch: FinalizedBatch) -> None:
        # Duplicates share a timestamp, so they are finalized in the same batch.
        spans = count_by_span(
            windows.with_span(batch.rows.drop("seq").distinct()), ["behavior"]
        )
        with cached(spans):
            closed_spans = open_spans.advance(spans, batch.id, batch.watermark)
            batch.outputs.write(
                "behavior_counts", sliding_counts(closed_spans, ["behavior"], windows)
            )

    stream = job.read_table(behaviors, USER_BEHAVIORS.schema)
    foreach_finalized_batch(
        job, [stream], lambda df: df.filter(all_not_null("ts")), delay, write_counts
    )
    return job.outputs.read("behavior_counts", BEHAVIOR_COUNTS_SCHEMA)


def stream_visitors(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    store: str | None = None,
    size: timedelta = HOUR,
    bits: int | None = None,
    delay: timedelta = BEHAVIOR_DELAY,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Publish each window's distinct visitor count while the window is still open.

    Every batch upserts the changed counts into a store keyed by `window_end`, by default `visitors`.
    A window's visitors are evicted from state when it closes, and later views go to `late_events`.
    The count is exact unless `bits` is set, which bounds the state to the size of a bitmap. Users who
    map to the same bit then count once.
    """
    job = StreamJob(spark, output, pace)
    sink = open_store(
        spark, store or f"{output}/visitors", VISITOR_COUNTS_SCHEMA, ["window_end"]
    )
    stream = _read_behaviors(job, behaviors, "user_id")
    visits = job.timed(
        stream, (F.col("behavior") == VIEW) & all_not_null("user_id"), delay
    )
    if bits is not None:
        visits = visits.withColumn("user_id", bitmap_offset(F.col("user_id"), bits))
    # Unlike `dropDuplicates`, an aggregation combines a hot user's views before the shuffle. A visitor
    # is new only in the batch where their first-seen and last-seen batch timestamps are equal.
    visitor_updates = (
        visits.withColumn("batch_time", F.current_timestamp())
        .groupBy(
            F.window(EVENT_TIME, format_interval(size)),
            window_end("ts", size),
            "user_id",
        )
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    totals_state = job.carried("visitor_totals", VISITOR_COUNTS_SCHEMA, ["window_end"])
    tracker = EventTimeTracker(job)

    def upsert_counts(batch: MicroBatch) -> None:
        # Spark does not expose the rows it drops. The tracker never lags Spark's watermark, so it decides what is late.
        progress = tracker.advance(batch, [batch.rows])
        prev_watermark = progress.before - to_micros(delay)
        if progress.earliest < prev_watermark:
            late_views = views(batch.rows, "user_id").filter(
                window_end("ts", size) < timestamp_lit(prev_watermark)
            )
            batch.outputs.write(LATE_EVENTS, late_views.select(stream.columns))
        new_visitors = batch.rows.filter(
            F.col("is_new") & (F.col("window_end") >= timestamp_lit(prev_watermark))
        )
        with cached(
            new_visitors.groupBy("window_end").agg(F.count("*").alias("cnt"))
        ) as increments:
            if increments.count():
                prev_totals = totals_state.read(before=batch.id, matching=increments)
                updated_totals = (
                    increments.union(prev_totals)
                    .groupBy("window_end")
                    .agg(F.sum("cnt").alias("cnt"))
                )
                totals_state.upsert(updated_totals, batch.id)
                sink.upsert(updated_totals)

    combined_stream = visitor_updates.select("window_end", "is_new").unionByName(
        stream, allowMissingColumns=True
    )
    job.for_each_batch(combined_stream, upsert_counts, output_mode="update")
    return sink.read()


def stream_rolling_visitors(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    windows: SlidingWindows = ROLLING_WINDOWS,
    delay: timedelta = BEHAVIOR_DELAY,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Estimate distinct visitors per sliding window, using constant memory per window.

    Each view is added only to the sketch for its slide, and those sketches are merged per window.
    Writes `rolling_visitors` and `late_events`.
    """
    job = StreamJob(spark, output, pace)

    def write_estimates(batch: MicroBatch) -> None:
        by_window = batch.rows.select(explode_window_numbers(), "sketch").groupBy(
            windows.end(F.col("window_number"))
        )
        batch.outputs.write(
            "rolling_visitors", by_window.agg(estimate_merged_visitors())
        )

    stream = _read_behaviors(job, behaviors, "user_id")
    foreach_closed_window_batch(
        job,
        stream,
        lambda df: views(df, "user_id"),
        [],
        windows,
        delay,
        write_estimates,
        visitor_sketch(),
    )
    return job.outputs.read("rolling_visitors", ROLLING_VISITORS_SCHEMA)


def stream_hot_items(
    spark: SparkSession,
    behaviors: str,
    output: str,
    *,
    windows: SlidingWindows = ITEM_WINDOWS,
    top: int = TOP_ITEMS,
    delay: timedelta = BEHAVIOR_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Rank the most viewed items in each sliding window.

    Each window is written to `hot_items` when it closes. Late views are written to `late_events`.
    """
    job = StreamJob(spark, output, pace, show)

    def write_top_items(batch: MicroBatch) -> None:
        batch.outputs.write(
            "hot_items", sliding_top_n(batch.rows, "item_id", windows, top)
        )

    stream = _read_behaviors(job, behaviors, "item_id")
    foreach_closed_window_batch(
        job,
        stream,
        lambda df: views(df, "item_id"),
        ["item_id"],
        windows,
        delay,
        write_top_items,
    )
    return job.outputs.read("hot_items", HOT_ITEMS_SCHEMA)


def _read_behaviors(job: StreamJob, path: str, *columns: str) -> DataFrame:
    return job.read_table(path, USER_BEHAVIORS.schema).select(
        "seq", *columns, "behavior", "ts"
    )
