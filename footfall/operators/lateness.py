"""Per-row watermarks and late event detection, evaluated in arrival order.

Structured Streaming advances its watermark once per micro-batch, so which rows are late depends on
the batch boundaries. These operators use the arrival sequence number `seq`, so they are deterministic.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.functions.time import (
    MILLISECOND,
    SECOND,
    to_micros,
    micros_between,
    shift_timestamp,
)
from footfall.operators.ordered import OrderedRows, max_before
from footfall.operators.search import MAX_BROADCAST_VALUES, with_step_value
from footfall.operators.sliding import SlidingWindows

# Broadcasting the distinct timestamps pays off once they average this many rows each.
_MIN_ROWS_PER_TIME = 16
_MAX_BROADCAST_TIMES = MAX_BROADCAST_VALUES // 2


def with_high_water_mark(
    events: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `high_water`, the maximum `ts` among the rows that arrived earlier, or null if there is none.

    Only the first row with each timestamp can advance it. A high-volume feed has many rows per timestamp,
    so those first rows are broadcast and the events are not shuffled. Other feeds are sorted by arrival
    order in chunks. With `partition_cols`, the high-water mark is tracked separately per partition.
    """
    if partition_cols:
        return (
            OrderedRows.of(events, partition_cols, ["seq"])
            .with_scans(high_water=max_before(F.col("ts")))
            .rows
        )
    row_count, distinct_ts_count = events.agg(
        F.count("*"), F.approx_count_distinct("ts")
    ).first()
    if distinct_ts_count <= min(row_count // _MIN_ROWS_PER_TIME, _MAX_BROADCAST_TIMES):
        first_arrivals = events.groupBy("ts").agg(F.min("seq").alias("seq"))
        updates = first_arrivals.select(
            F.try_add("seq", F.lit(1)).alias("from_seq"),
            F.unix_micros("ts").alias("time"),
        ).dropna()
        collected = (
            updates.limit(_MAX_BROADCAST_TIMES + 1).toArrow().sort_by("from_seq")
        )
        if collected.num_rows <= _MAX_BROADCAST_TIMES:
            steps = np.column_stack(
                [
                    collected["from_seq"].to_numpy(),
                    np.maximum.accumulate(collected["time"].to_numpy()),
                ]
            )
            with_high_water = with_step_value(
                events, "high_water", [F.col("seq")], steps
            )
            return with_high_water.withColumn(
                "high_water", F.timestamp_micros("high_water")
            )
    return (
        OrderedRows.of(events, [], ["seq"], row_count)
        .with_scans(high_water=max_before(F.col("ts")))
        .rows
    )


def mark_late(
    events: DataFrame, delay: timedelta, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `is_late`: whether a row's `ts` is more than `delay` behind the high-water mark."""
    is_late = micros_between("ts", "high_water") > to_micros(delay)
    return (
        with_high_water_mark(events, partition_cols)
        .withColumn("is_late", is_late.eqNullSafe(True))
        .drop("high_water")
    )


def with_open_window_range(
    events: DataFrame,
    windows: SlidingWindows,
    delay: timedelta,
    allowed_lateness: timedelta,
) -> DataFrame:
    """Add the range of each row's windows that were still open when it arrived. Requires a `high_water` column.

    A row's `watermark` is its high-water mark minus `delay`, and a window accepts rows until the
    watermark is `allowed_lateness` past its end. `is_late` flags the rows that missed all their windows.
    """
    first_open = windows.first(shift_timestamp("watermark", -allowed_lateness))
    return (
        windows.with_span(events)
        .withColumn("watermark", shift_timestamp("high_water", -delay))
        .withColumn("first_window", F.greatest("first_window", first_open))
        .withColumn("is_late", F.col("first_window") > F.col("last_window"))
    )


def disorder_profile(events: DataFrame, feed: str) -> DataFrame:
    """Summarise how many rows of a feed arrived out of order, and by how much.

    Use the result to choose a watermark delay with which a streaming job drops few or no rows.
    """
    with_high_water = with_high_water_mark(events.filter(F.col("ts").isNotNull()))
    lag = F.greatest(micros_between("ts", "high_water"), F.lit(0))
    return with_high_water.groupBy(F.lit(feed).alias("feed")).agg(
        F.count("*").alias("timed_rows"),
        F.count_if(lag > 0).alias("behind"),
        F.count_if(lag > to_micros(3 * SECOND)).alias("behind_3s"),
        F.count_if(lag > to_micros(60 * SECOND)).alias("behind_60s"),
        floor_div(F.max(lag), to_micros(MILLISECOND)).alias("max_lag_ms"),
    )
