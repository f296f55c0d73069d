"""Traffic jobs: page views, unique visitors, top pages and top items from raw lines."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.hashing import BITMAP_BITS, BITMAP_MULTIPLIER
from footfall.functions.time import HOUR, to_micros, utc_day
from footfall.jobs.feeds import open_feed
from footfall.operators.counting import merge_words
from footfall.operators.joins import broadcast_if_small, look_up
from footfall.operators.sliding import SlidingWindows, sliding_top_n
from footfall.plans import items, pages, sketches, traffic
from footfall.session import cached, run_concurrently
from footfall.sinks.folder_store import FolderStore
from footfall.sinks.outputs import Outputs
from footfall.sinks.stores import open_store
from footfall.sources.database import read_table
from footfall.sources.feeds import BEHAVIOR, WEB_LOG
from footfall.sources.lines import arrival_partition_columns, read_lines
from footfall.sources.tables import USER_BEHAVIORS

VISITOR_COUNTS_SCHEMA = "window_end timestamp, cnt bigint"
HOURLY_TRAFFIC_SCHEMA = (
    "window_end timestamp, page_views bigint, visitors bigint, outcome string"
)
CONTRIBUTIONS_SCHEMA = "window_end timestamp, file_name string, user_id bigint, page_views bigint, utc_day date"
BITMAPS_SCHEMA = "window_end timestamp, word_number bigint, word bigint, utc_day date"
DELIVERIES_SCHEMA = "file_name string, window_end timestamp, added bigint, cnt bigint"

_VISIT_FIELDS = ("user_id", "behavior", "ts")


def count_page_views(
    spark: SparkSession, lines: str, output: str, *, size: timedelta = HOUR
) -> DataFrame:
    """Count the site's page views per window from raw behaviour lines.

    Writes `page_views` and `quarantine`.
    """
    outputs = Outputs(spark, output)
    with open_feed(outputs, lines, BEHAVIOR, ["behavior", "ts"]) as behaviors:
        return outputs.write("page_views", traffic.page_views(behaviors, size))


def count_visitors(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    store: str | None = None,
    size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = BITMAP_MULTIPLIER,
) -> DataFrame:
    """Count unique visitors per window using a fixed-size bitmap, and publish the counts.

    Bitmaps persist across runs, so batches accumulate and reprocessing one is idempotent. Upserts
    into a store keyed by `window_end` (default: `visitors`), and writes `quarantine`.
    """
    outputs = Outputs(spark, output)
    bitmap_store = _VisitorBitmapStore(outputs, store, size, bits, multiplier)
    with (
        open_feed(outputs, lines, BEHAVIOR, _VISIT_FIELDS) as behaviors,
        bitmap_store.of(behaviors) as (incoming, existing),
    ):
        bitmap_store.save(incoming, existing)
    return bitmap_store.published.read()


def add_visitor_files(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    after_file: str | None = None,
    last_file: str | None = None,
    store: str | None = None,
    size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = BITMAP_MULTIPLIER,
) -> DataFrame:
    """Merge behaviour files into the persisted visitor bitmaps, and report the new visitors per file.

    Extends `count-visitors` by adding one row per file and window to the `deliveries` store.
    Files are processed in name order, optionally bounded by `after_file` (exclusive) and `last_file`
    (inclusive). Reprocessing a file leaves its report rows unchanged.
    """
    outputs = Outputs(spark, output)
    selected_lines = read_lines(spark, lines, BEHAVIOR.name)
    if after_file is not None:
        selected_lines = selected_lines.filter(F.col("file_name") > after_file)
    if last_file is not None:
        selected_lines = selected_lines.filter(F.col("file_name") <= last_file)
    bitmap_store = _VisitorBitmapStore(outputs, store, size, bits, multiplier)
    report = FolderStore(
        outputs.root / "deliveries", DELIVERIES_SCHEMA, ["file_name", "window_end"]
    )
    with (
        open_feed(
            outputs, selected_lines, BEHAVIOR, _VISIT_FIELDS, ["file_name"]
        ) as behaviors,
        bitmap_store.of(behaviors, "file_name") as (incoming, existing),
    ):
        # The report is committed first, so on retry its files count as processed even if their bitmaps were not saved.
        reported_files = report.read().select("file_name").distinct()
        new_bitmaps, replayed_bitmaps = (
            look_up(incoming, reported_files, ["file_name"], how)
            for how in ("left_anti", "left_semi")
        )
        baseline = merge_words(
            existing.unionByName(replayed_bitmaps.drop("file_name")), ["window_end"]
        )
        report.upsert(traffic.bitmap_deltas(new_bitmaps, baseline))
        bitmap_store.save(incoming.drop("file_name"), existing)
    return report.read()


class _VisitorBitmapStore:
    """Persisted visitor bitmaps and their published counts.

    Bitmaps with a different window size, bit count or multiplier cannot be merged, so they are stored separately.
    """

    def __init__(
        self,
        outputs: Outputs,
        store: str | None,
        size: timedelta,
        bits: int,
        multiplier: int,
    ):
        self._make = size, bits, multiplier
        bitmap_dir = (
            outputs.root / f"visitor_bitmaps/{to_micros(size)}-{bits}-{multiplier}"
        )
        self._stored = FolderStore(
            bitmap_dir, BITMAPS_SCHEMA, ["utc_day", "window_end", "word_number"]
        )
        location = store or (outputs.root / "visitors").path
        self.published = open_store(
            outputs.spark, location, VISITOR_COUNTS_SCHEMA, ["window_end"]
        )

    @contextmanager
    def of(
        self, behaviors: DataFrame, *group_cols: str
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the cached bitmaps built from `behaviors`, and the stored bitmaps for the same windows."""
        with cached(
            traffic.visitor_bitmaps(behaviors, *self._make, group_cols)
        ) as incoming:
            affected_windows = incoming.select("window_end", utc_day("window_end"))
            yield incoming, _read_affected_windows(self._stored, affected_windows).drop(
                "utc_day"
            )

    def save(self, incoming: DataFrame, existing: DataFrame) -> None:
        """Upsert the merged bitmaps and their counts. Both derive only from the bits, so a rerun repairs either write."""
        merged = merge_words(incoming.unionByName(existing), ["window_end"])
        run_concurrently(
            incoming.sparkSession,
            lambda: self._stored.upsert(
                merged.select("*", utc_day("window_end")).sortWithinPartitions(
                    "window_end"
                )
            ),
            lambda: self.published.upsert(traffic.bitmap_visitor_counts(merged)),
        )


def _read_affected_windows(store: FolderStore, incoming: DataFrame) -> DataFrame:
    """Read the stored rows whose `utc_day` and `window_end` appear in `incoming`."""
    if store.changed_at() is None:
        return store.read()
    # Epoch seconds have at most ten digits, which bounds the number of days collected to the driver.
    days = [day for (day,) in incoming.select("utc_day").distinct().collect()]
    windows = broadcast_if_small(incoming.select("window_end").distinct())
    return look_up(
        store.read().filter(F.col("utc_day").isin(days)),
        windows,
        ["window_end"],
        "left_semi",
    )


def rank_items(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    windows: SlidingWindows = items.ITEM_WINDOWS,
    top: int = items.TOP_ITEMS,
) -> DataFrame:
    """Rank the most viewed items per sliding window from raw behaviour lines.

    Writes `hot_items` and `quarantine`.
    """
    outputs = Outputs(spark, output)
    with open_feed(
        outputs, lines, BEHAVIOR, ["item_id", "behavior", "ts"]
    ) as behaviors:
        return outputs.write("hot_items", items.hot_items(behaviors, windows, top))


def rank_pages(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    windows: SlidingWindows = pages.PAGE_WINDOWS,
    delay: timedelta = pages.LOG_WATERMARK_DELAY,
    lateness: timedelta = pages.LOG_ALLOWED_LATENESS,
    top: int = pages.TOP_PAGES,
) -> DataFrame:
    """Rank the most requested pages per sliding window from raw web log lines.

    A request counts only in the windows that were still open when it arrived. Writes `hot_pages`,
    `late_requests` (requests whose windows had all closed) and `quarantine`.
    """
    outputs = Outputs(spark, output)
    partition_cols = arrival_partition_columns(lines)
    with (
        open_feed(
            outputs, lines, WEB_LOG, ["ip", "ts", "http_method", "url"], partition_cols
        ) as requests,
        cached(
            pages.assign_open_windows(
                requests, windows, delay, lateness, partition_cols
            )
        ) as windowed_requests,
    ):
        outputs.write("late_requests", pages.late_requests(windowed_requests))
        return outputs.write(
            "hot_pages",
            sliding_top_n(
                pages.count_on_time_spans(windowed_requests), "url", windows, top
            ),
        )


def backfill_traffic(
    spark: SparkSession, lines: str, output: str, *, history: str | None = None
) -> DataFrame:
    """Merge new behaviour files into the stored hourly page view and visitor counts.

    Upserts the affected hours into the `hourly_traffic` store, which the first run seeds from the
    typed table `history`. Distinct visitor counts are not additive, so the `contributions` store
    tracks page views per hour, file and user. This makes merging the same file again idempotent.
    """
    outputs = Outputs(spark, output)
    hourly_store = FolderStore(
        outputs.root / "hourly_traffic", HOURLY_TRAFFIC_SCHEMA, ["window_end"]
    )
    contributions = FolderStore(
        outputs.root / "contributions",
        CONTRIBUTIONS_SCHEMA,
        ["utc_day", "window_end", "file_name", "user_id"],
        partition_by=["utc_day"],
    )
    if history is not None and hourly_store.changed_at() is None:
        history_df = read_table(spark, history, USER_BEHAVIORS.schema).withColumn(
            "file_name", F.lit(None).cast("string")
        )
        contributions.replace(traffic.page_views_by_file(history_df))
        hourly_store.replace(traffic.hourly_totals(contributions.read()))
    with (
        open_feed(outputs, lines, BEHAVIOR, _VISIT_FIELDS, ["file_name"]) as behaviors,
        cached(traffic.page_views_by_file(behaviors)) as incoming,
    ):
        contributions.upsert(incoming)
        hourly_store.upsert(
            traffic.hourly_totals(_read_affected_windows(contributions, incoming))
        )
    return hourly_store.read()


def roll_up_visitors(spark: SparkSession, behaviors: str, output: str) -> DataFrame:
    """Store a visitor sketch per day and category, and roll the sketches up into coarser totals.

    Reads a typed table of behaviours and writes `visitor_summaries`.
    """
    summaries = sketches.visitor_summaries(
        read_table(spark, behaviors, USER_BEHAVIORS.schema)
    )
    return sketches.visitor_rollup(
        Outputs(spark, output).write("visitor_summaries", summaries)
    )
