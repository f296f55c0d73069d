"""Watermark-based event buffering and window finalization.

Event time advances with every input row, including rows the job filters out. Rows that arrive behind
the watermark go to a late-events output. Each micro-batch emits the rows it finalizes immediately, so
a backlog is never written to state.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import timestamp_lit, to_micros
from footfall.operators.sliding import SlidingWindows
from footfall.streaming.runtime import END_OF_INPUT_TIME, MicroBatch, StreamJob

LATE_EVENTS = "late_events"


@dataclass(frozen=True, kw_only=True)
class FinalizedBatch(MicroBatch):
    """Rows that the `watermark` has just passed. Later batches contain no events at or before it."""

    watermark: Column


@dataclass(frozen=True)
class EventTimeProgress:
    """Event-time progress of a micro-batch, in epoch microseconds.

    `before` and `after` are the slowest input's high-water mark before and after the batch.
    `earliest` is the minimum event time in the batch.
    """

    before: int
    after: int
    earliest: int


class EventTimeTracker:
    """Tracks the maximum `ts` seen on each input. The last batch advances every input to `END_OF_INPUT_TIME`."""

    def __init__(self, job: StreamJob, name: str = "clock"):
        self._carried = job.carried(name, "high_waters array<bigint>")

    def advance(
        self, batch: MicroBatch, inputs: Sequence[DataFrame]
    ) -> EventTimeProgress:
        (before,) = self._carried.read(before=batch.id).first() or (
            [-END_OF_INPUT_TIME] * len(inputs),
        )
        after = [END_OF_INPUT_TIME] * len(inputs) if batch.is_last else list(before)
        earliest = END_OF_INPUT_TIME
        # Skip the scan if the batch is both first and last: no row can be late and every row is finalized.
        if batch.id > 0 or not batch.is_last:
            input_times = [
                df.select(F.lit(index), F.unix_micros("ts"))
                for index, df in enumerate(inputs)
            ]
            event_times = (
                reduce(DataFrame.union, input_times).toDF("input", "time").dropna()
            )
            for index, min_time, max_time in (
                event_times.groupBy("input").agg(F.min("time"), F.max("time")).collect()
            ):
                after[index], earliest = max(after[index], max_time), min(
                    earliest, min_time
                )
        high_water_marks = F.lit(after).cast("array<bigint>").alias("high_waters")
        self._carried.replace(
            batch.rows.sparkSession.range(0, 1, 1, 1).select(high_water_marks), batch.id
        )
        return EventTimeProgress(min(before), min(after), earliest)


class WatermarkBuffer:
    """Buffers events until the slowest input is more than `delay` past them.

    `prefix` namespaces the state tables and late-events output when a job has multiple buffers.
    """

    def __init__(self, job: StreamJob, schema: str, delay: timedelta, prefix: str = ""):
        self._clock = EventTimeTracker(job, f"{prefix}clock")
        self._waiting = job.carried(f"{prefix}unsettled", schema)
        self._late_output = prefix + LATE_EVENTS
        self._lag = to_micros(delay) + 1

    def settle(
        self, batch: MicroBatch, inputs: Sequence[DataFrame], events: DataFrame
    ) -> FinalizedBatch:
        """Advance the watermark using all rows of `inputs`, buffer `events`, and return the finalized rows."""
        progress = self._clock.advance(batch, inputs)
        if progress.earliest <= progress.before - self._lag:
            is_late = F.col("ts") <= timestamp_lit(progress.before - self._lag)
            batch.outputs.write(self._late_output, events.filter(is_late))
            events = events.filter(~is_late)
        watermark = timestamp_lit(progress.after - self._lag)
        pending = events.unionByName(self._waiting.read(before=batch.id))
        self._waiting.replace(pending.filter(F.col("ts") > watermark), batch.id)
        return FinalizedBatch(
            batch.id,
            pending.filter(F.col("ts") <= watermark),
            batch.outputs,
            watermark=watermark,
        )


def foreach_finalized_batch(
    job: StreamJob,
    inputs: Sequence[DataFrame],
    select_events: Callable[..., DataFrame],
    delay: timedelta,
    process_batch: Callable[[FinalizedBatch], None],
) -> None:
    """Call `process_batch` on the rows that `select_events` selects from `inputs`, as they are finalized.

    Batches cover consecutive event-time ranges. Late rows are written to `late_events`.
    """
    buffer = WatermarkBuffer(
        job, select_events(*inputs).schema.toNullable().toDDL(), delay
    )
    tagged_inputs = [
        df.withColumn("input", F.lit(index)) for index, df in enumerate(inputs)
    ]

    def on_batch(batch: MicroBatch) -> None:
        batch_inputs = [
            batch.rows.filter(F.col("input") == index).select(df.columns)
            for index, df in enumerate(inputs)
        ]
        process_batch(buffer.settle(batch, batch_inputs, select_events(*batch_inputs)))

    job.for_each_batch_to_end(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_inputs),
        on_batch,
    )


class OpenSpans:
    """State for spans that still have open sliding windows. `schema` describes their key and aggregate columns."""

    def __init__(self, job: StreamJob, windows: SlidingWindows, schema: str):
        self._windows = windows
        self._carried = job.carried(
            "open_spans", f"{schema}, first_window bigint, last_window bigint"
        )

    def add(self, spans: DataFrame, batch_id: int, watermark: Column) -> DataFrame:
        """Return the union of new and stored spans, and keep their windows that end after `watermark` in state."""
        all_spans = spans.unionByName(self._carried.read(before=batch_id))
        self._carried.replace(
            self._windows.ending_after(all_spans, watermark), batch_id
        )
        return all_spans

    def advance(self, spans: DataFrame, batch_id: int, watermark: Column) -> DataFrame:
        """Add new spans, and return all spans clipped to the newly closed windows."""
        return self._windows.ended_by(self.add(spans, batch_id, watermark), watermark)


def foreach_closed_window_batch(
    job: StreamJob,
    stream: DataFrame,
    select_events: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    windows: SlidingWindows,
    delay: timedelta,
    process_batch: Callable[[MicroBatch], None],
    agg_expr: Column | None = None,
) -> None:
    """Aggregate events by key and window span, and call `process_batch` on the newly closed windows.

    `agg_expr` defaults to a row count named `cnt`. State holds aggregates per key and slide rather than
    per key and overlapping window. An event that arrives after any of its windows has closed is written
    to `late_events`, and still counts toward its open windows.
    """
    agg_expr = F.count("*").alias("cnt") if agg_expr is None else agg_expr
    tracker = EventTimeTracker(job)
    lag = to_micros(delay) + 1
    open_spans = OpenSpans(
        job,
        windows,
        select_events(stream).groupBy(*keys).agg(agg_expr).schema.toNullable().toDDL(),
    )

    def on_batch(batch: MicroBatch) -> None:
        progress = tracker.advance(batch, [batch.rows])
        events = select_events(batch.rows)
        prev_watermark = timestamp_lit(progress.before - lag)
        if progress.earliest <= progress.before - lag:
            batch.outputs.write(
                LATE_EVENTS,
                events.filter(windows.first("ts") < windows.first(prev_watermark)),
            )
        open_window_events = windows.ending_after(
            windows.with_span(events), prev_watermark
        )
        spans = open_window_events.groupBy(*keys, "first_window", "last_window").agg(
            agg_expr
        )
        process_batch(
            MicroBatch(
                batch.id,
                open_spans.advance(
                    spans, batch.id, timestamp_lit(progress.after - lag)
                ),
                batch.outputs,
            )
        )

    job.for_each_batch_to_end(stream, on_batch)
