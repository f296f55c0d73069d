"""Streaming click fraud filtering and ad statistics."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE, local_day
from footfall.operators.sliding import SlidingWindows, sliding_counts
from footfall.plans.ads import (
    CAP_KEYS,
    DAILY_CAP,
    PROVINCE_WINDOWS,
    ClickCap,
    count_province_spans,
)
from footfall.session import cached
from footfall.sources.tables import AD_CLICKS
from footfall.streaming.runtime import LIVE, TriggerConfig, StreamJob
from footfall.streaming.settling import (
    OpenSpans,
    FinalizedBatch,
    foreach_finalized_batch,
)

CLICK_WATERMARK_DELAY = MINUTE
PROVINCE_COUNTS_SCHEMA = "window_end timestamp, province string, cnt bigint"
COUNTERS_SCHEMA = (
    "user_id bigint, ad_id bigint, local_day date, clicks bigint, part int"
)

_COUNTER_PARTITIONS = 32


class ClickCounters:
    """The current day's click counts per user and ad, hash-partitioned by user to allow partition pruning."""

    def __init__(self, job: StreamJob, cap: ClickCap):
        self._cap = cap
        self._carried = job.carried(
            "click_counters",
            COUNTERS_SCHEMA,
            ["part", *CAP_KEYS],
            partition_by=["part"],
        )

    @contextmanager
    def ranked(self, batch: FinalizedBatch) -> Iterator[DataFrame]:
        """Yield the batch's clicks with their cumulative daily `rank`, and save the updated counts on exit."""
        partition_id = F.pmod(F.hash("user_id"), F.lit(_COUNTER_PARTITIONS))
        clicks = self._cap.dated(batch.rows).withColumn("part", partition_id)
        prev_counts = self._carried.read(before=batch.id, matching=clicks)
        if batch.id > 0:
            affected_partitions = [
                row.part for row in clicks.select("part").distinct().collect()
            ]
            prev_counts = prev_counts.filter(F.col("part").isin(affected_partitions))
        joined = (
            self._cap.rank(batch.rows)
            .withColumn("part", partition_id)
            .join(prev_counts, self._carried.keys, "left")
        )
        with cached(
            joined.withColumn("rank", F.col("rank") + F.coalesce("clicks", F.lit(0)))
        ) as ranked:
            yield ranked
            is_today = F.col("local_day") == local_day(
                batch.watermark, self._cap.utc_offset
            )
            updated_counts = (
                ranked.filter(is_today)
                .groupBy(self._carried.keys)
                .agg(F.max("rank").alias("clicks"))
            )
            # The state only holds one day's counts, so overwrite it when the day rolls over.
            save = (
                self._carried.upsert
                if self._carried.contains(is_today, before=batch.id)
                else self._carried.replace
            )
            save(updated_counts, batch.id)


def stream_ad_clicks(
    spark: SparkSession,
    clicks: str,
    output: str,
    *,
    cap: ClickCap = DAILY_CAP,
    windows: SlidingWindows = PROVINCE_WINDOWS,
    delay: timedelta = CLICK_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Cap daily clicks per user and ad, and count the accepted clicks per province in sliding windows.

    Writes closed windows to `province_counts`, one warning for each user, ad and day that exceeds the
    cap to `blacklist`, and late clicks to `late_events`.
    """
    job = StreamJob(spark, output, pace, show)
    counters = ClickCounters(job, cap)
    open_spans = OpenSpans(job, windows, "province string, cnt bigint")

    def filter_and_count(batch: FinalizedBatch) -> None:
        with counters.ranked(batch) as ranked:
            batch.outputs.write("blacklist", cap.warnings(ranked))
            closed = open_spans.advance(
                count_province_spans(cap.passed(ranked), windows),
                batch.id,
                batch.watermark,
            )
            batch.outputs.write(
                "province_counts", sliding_counts(closed, ["province"], windows)
            )

    stream = job.read_table(clicks, AD_CLICKS.schema).drop("fraud_label")
    foreach_finalized_batch(job, [stream], cap.dated, delay, filter_and_count)
    return job.outputs.read("province_counts", PROVINCE_COUNTS_SCHEMA)
