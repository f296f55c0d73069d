"""Counts and rankings over heavily overlapping sliding windows.

Spark's `window` copies every event into each of its windows: 720 times for an hour that slides by
five seconds. This module instead represents an event as a *span*, the range of window numbers that
contain it. Identical spans are aggregated before the first shuffle, a running sum over their endpoints
gives each key's count, and rows are exploded only for the result. The idea of sharing partial counts
between windows is from Li et al., "No Pane, No Gain" (SIGMOD Record, 2005).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.functions.time import period_number, period_start, shift_timestamp
from footfall.operators.joins import look_up
from footfall.operators.ranking import top_n_per_group
from footfall.session import get_shuffle_partitions

# Block size in span lengths. A span is shuffled once per block it overlaps; at this size, few overlap two.
_SPANS_PER_BLOCK = 16


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of length `size`. Window `n` ends (exclusive) `n` slides after the epoch."""

    size: timedelta
    slide: timedelta

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.size:
            raise ValueError(
                f"the slide must be positive and at most the size, got {self}"
            )

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain a single timestamp."""
        return -(-self.size // self.slide)

    def first(self, ts: Column | str) -> Column:
        """Return the number of the first window that ends after `ts`."""
        return period_number(ts, self.slide) + 1

    def last(self, ts: Column | str) -> Column:
        """Return the number of the last window that contains `ts`."""
        return period_number(shift_timestamp(ts, self.size), self.slide)

    def end(self, window_number: Column) -> Column:
        """Return the end timestamp of the given window as `window_end`."""
        return period_start(window_number, self.slide).alias("window_end")

    def with_span(self, events: DataFrame) -> DataFrame:
        """Add `first_window` and `last_window`: the range of windows that contain each row's `ts`."""
        return events.withColumns(
            {"first_window": self.first("ts"), "last_window": self.last("ts")}
        )

    def ending_after(self, spans: DataFrame, cutoff: Column) -> DataFrame:
        """Clip spans to the windows that end after `cutoff`."""
        overlapping = spans.filter(F.col("last_window") >= self.first(cutoff))
        return overlapping.withColumn(
            "first_window", F.greatest("first_window", self.first(cutoff))
        )

    def ended_by(self, spans: DataFrame, cutoff: Column) -> DataFrame:
        """Clip spans to the windows that end at or before `cutoff`."""
        overlapping = spans.filter(F.col("first_window") < self.first(cutoff))
        return overlapping.withColumn(
            "last_window", F.least("last_window", self.first(cutoff) - 1)
        )


def explode_window_numbers() -> Column:
    """Explode a span into one row per `window_number`."""
    return F.explode(F.sequence("first_window", "last_window")).alias("window_number")


def count_by_span(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count events per key and span as `cnt`."""
    return events.groupBy(*keys, "first_window", "last_window").agg(
        F.count("*").alias("cnt")
    )


def sliding_counts(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Convert span counts into one row per window and key: `window_end`, the keys and `cnt`."""
    if windows.overlap == 1:
        return spans.groupBy(windows.end(F.col("first_window")), *keys).agg(
            F.sum("cnt").alias("cnt")
        )
    counts = _constant_count_ranges(
        spans, keys, _SPANS_PER_BLOCK * windows.overlap
    ).select(explode_window_numbers(), *keys, "cnt")
    return counts.select(windows.end(F.col("window_number")), *keys, "cnt")


def sliding_top_n(
    spans: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Return the top `n` keys by count per window, ties broken by key: `window_end`, `rank`, the key and `cnt`.

    Keys are first ranked by their minimum count in each block of windows. Anything ranked below the `n`th cannot
    be in the top `n` in that block, so this threshold prunes the long tail before the explode without changing the result.
    """
    count_ranges = _constant_count_ranges(spans, [key], windows.overlap)
    min_counts = count_ranges.groupBy(key, "block").agg(
        F.min("cnt").alias("cnt"),
        F.sum(F.col("last_window") - F.col("first_window") + 1).alias("covered"),
    )
    top_min_counts = top_n_per_group(
        min_counts.filter(F.col("covered") == windows.overlap),
        ["block"],
        [F.desc("cnt"), key],
        n,
    )
    sort_key = F.struct((-F.col("cnt")).alias("negated_cnt"), key)
    thresholds = top_min_counts.filter(F.col("rank") == n).select(
        "block", sort_key.alias("bar")
    )
    candidates = look_up(count_ranges, thresholds, ["block"], "left").filter(
        F.col("bar").isNull() | (sort_key <= F.col("bar"))
    )
    counts = candidates.select(explode_window_numbers(), key, "cnt")
    ranked = top_n_per_group(counts, ["window_number"], [F.desc("cnt"), key], n)
    return ranked.select(windows.end(F.col("window_number")), "rank", key, "cnt")


def _constant_count_ranges(
    spans: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """Return the ranges of windows over which a key's count is constant and positive.

    Windows are processed in blocks of `block_size`. Each running sum covers one key in one block,
    so its length is bounded regardless of the key's traffic or the time range of the data.
    """
    first, last, block, count = (
        F.col(name) for name in ("first_window", "last_window", "block", "cnt")
    )
    increment = F.struct(
        F.greatest(first, block * block_size).alias("at"), count.alias("step")
    )
    decrement = F.struct(
        F.least(last + 1, (block + 1) * block_size).alias("at"), (-count).alias("step")
    )
    deltas = (
        spans.withColumn(
            "block",
            F.explode(
                F.sequence(floor_div(first, block_size), floor_div(last, block_size))
            ),
        )
        # Pin the partition count: AQE would coalesce these small partitions, unaware that they are exploded later.
        .repartition(get_shuffle_partitions(spans.sparkSession), *keys, "block")
        .select(*keys, "block", F.inline(F.array(increment, decrement)))
        .groupBy(*keys, "block", "at")
        .agg(F.sum("step").alias("step"))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    return deltas.select(
        *keys,
        "block",
        F.col("at").alias("first_window"),
        (F.lead("at").over(block_window) - 1).alias("last_window"),
        F.sum("step")
        .over(block_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("cnt"),
    ).filter(count > 0)
