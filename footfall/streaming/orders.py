"""Streaming jobs for order timeouts and payment reconciliation."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.presence import is_non_empty
from footfall.functions.time import HOUR, MINUTE, shift_timestamp
from footfall.operators.joins import interval_join
from footfall.operators.sequences import match_one_to_one
from footfall.operators.sliding import SlidingWindows, sliding_counts
from footfall.plans import payments
from footfall.plans.orders import (
    CREATE,
    OUTCOME_OUTPUTS,
    PAYMENT_TIMEOUT,
    creates_and_pays,
    order_outcomes,
)
from footfall.session import cached
from footfall.sources.tables import ORDER_EVENTS, PAY_RECEIPTS
from footfall.streaming.joins import stream_interval_join
from footfall.streaming.runtime import LIVE, TriggerConfig, StreamJob
from footfall.streaming.settling import (
    OpenSpans,
    FinalizedBatch,
    foreach_finalized_batch,
)

ORDER_WATERMARK_DELAY = MINUTE
OPEN_ORDERS_SCHEMA = "seq bigint, order_id bigint, event_type string, ts timestamp"
OUTCOMES_SCHEMA = "seq bigint, order_id bigint, create_ts timestamp, status string, result_ts timestamp"
RECONCILED_SCHEMA = (
    "status string, tx_id string, pay_seq bigint, order_id bigint, pay_ts timestamp, "
    "receipt_seq bigint, pay_channel string, receipt_ts timestamp"
)
RECENT_ENTRIES_SCHEMA = (
    "tx_id string, ts timestamp, side int, pay_channel string, copies bigint"
)
CONFIRMATION_COUNTS_SCHEMA = "window_end timestamp, pay_channel string, cnt bigint"


class OpenOrders:
    """State holding the create events of orders that have not yet been paid or timed out."""

    def __init__(self, job: StreamJob, limit: timedelta):
        self._limit = limit
        self._carried = job.carried("open_orders", OPEN_ORDERS_SCHEMA)

    @contextmanager
    def decided(self, batch: FinalizedBatch) -> Iterator[DataFrame]:
        """Yield the outcomes finalized by the batch's events or watermark, then save the orders still open."""
        open_orders_df = self._carried.read(before=batch.id)
        is_final = F.col("result_ts") <= batch.watermark
        with cached(
            order_outcomes(
                batch.rows.select(open_orders_df.columns).union(open_orders_df),
                self._limit,
            )
        ) as outcomes_df:
            yield outcomes_df.filter(is_final)
            create_events_df = outcomes_df.withColumns(
                {"event_type": F.lit(CREATE), "ts": F.col("create_ts")}
            )
            self._carried.replace(create_events_df.filter(~is_final), batch.id)


def stream_order_outcomes(
    spark: SparkSession,
    orders: str,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    delay: timedelta = ORDER_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Classify each order as paid, or as timed out once the watermark passes its payment deadline.

    Writes `paid`, `timed_out` and `late_events`. All event types advance the watermark, and only
    open orders are kept in state.
    """
    job = StreamJob(spark, output, pace, show)
    open_orders = OpenOrders(job, limit)

    def write_outcomes(batch: FinalizedBatch) -> None:
        with open_orders.decided(batch) as outcomes_df:
            batch.outputs.route(outcomes_df, F.col("status"), OUTCOME_OUTPUTS)

    foreach_finalized_batch(
        job,
        [job.read_table(orders, ORDER_EVENTS.schema)],
        creates_and_pays,
        delay,
        write_outcomes,
    )
    return job.outputs.read_all(OUTCOME_OUTPUTS.values(), OUTCOMES_SCHEMA)


def stream_reconciliation(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    wait: timedelta = payments.RECEIPT_TIMEOUT,
    delay: timedelta = ORDER_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Match payments to receipts one-to-one, and emit unmatched records once `wait` expires.

    Writes `matched`, `unmatched_pays`, `unmatched_receipts` and `late_events`.
    """
    job = StreamJob(spark, output, pace, show)
    pending_state = job.carried("waiting", payments.LEDGER_SCHEMA)

    def reconcile_batch(batch: FinalizedBatch) -> None:
        ledger_df = batch.rows.unionByName(pending_state.read(before=batch.id))
        is_pending = (
            F.col("is_single")
            & F.col("is_last")
            & (shift_timestamp("ts", wait) >= batch.watermark)
        )
        with cached(
            match_one_to_one(ledger_df, ["tx_id"], payments.PAYMENTS_FIRST_ORDER, wait)
        ) as match_results_df:
            finalized_df = payments.to_reconciliation_rows(
                match_results_df.filter(~is_pending)
            )
            batch.outputs.route(
                finalized_df, F.col("status"), payments.RECONCILED_OUTPUTS
            )
            pending_state.replace(match_results_df.filter(is_pending), batch.id)

    foreach_finalized_batch(
        job,
        _read_orders_and_receipts(job, orders, receipts),
        payments.ledger,
        delay,
        reconcile_batch,
    )
    return job.outputs.read_all(payments.RECONCILED_OUTPUTS.values(), RECONCILED_SCHEMA)


def stream_confirmations(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    before: timedelta = payments.CONFIRM_BEFORE,
    after: timedelta = payments.CONFIRM_AFTER,
    delay: timedelta = ORDER_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Interval-join payments to receipts on `tx_id`, writing each match to `pairs` as soon as both sides arrive."""
    job = StreamJob(spark, output, pace)
    order_stream, receipt_stream = (
        job.timed(df, is_non_empty("tx_id"), delay)
        for df in _read_orders_and_receipts(job, orders, receipts)
    )
    payments_df = order_stream.withColumnsRenamed({"seq": "pay_seq", "ts": "pay_ts"})
    receipts_df = receipt_stream.withColumnsRenamed(
        {"seq": "receipt_seq", "ts": "receipt_ts"}
    )
    pairs_df = stream_interval_join(
        payments_df, receipts_df, "tx_id", ("pay_ts", "receipt_ts"), -before, after
    )
    return job.append("pairs", pairs_df.select(*payments.PAIR_COLUMNS))


def stream_confirmation_counts(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    *,
    before: timedelta = payments.CONFIRM_BEFORE,
    after: timedelta = payments.CONFIRM_AFTER,
    size: timedelta = HOUR,
    delay: timedelta = ORDER_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Count interval-joined payment and receipt pairs per provider and payment-time window.

    Writes each closed window to `confirmation_counts`, and late rows to `late_events`. Identical
    rows are pre-aggregated and the join key includes a time bucket, so a hot transaction id causes
    neither a row explosion nor a skewed partition.
    """
    job = StreamJob(spark, output, pace)
    windows = SlidingWindows(size, size)
    join_state = job.carried("recent_entries", RECENT_ENTRIES_SCHEMA)
    open_spans = OpenSpans(job, windows, "pay_channel string, cnt bigint")

    def count_confirmations(batch: FinalizedBatch) -> None:
        new_df = batch.rows.groupBy("tx_id", "ts", "side", "pay_channel").agg(
            F.count("*").alias("copies")
        )
        previous_df = join_state.read(before=batch.id).withColumn(
            "is_new", F.lit(False)
        )
        with cached(
            new_df.withColumn("is_new", F.lit(True)).unionByName(previous_df)
        ) as combined_df:
            payments_df = combined_df.filter(F.col("side") == payments.PAY_SIDE).drop(
                "side", "pay_channel"
            )
            rename_map = {
                name: f"receipt_{name}" for name in ("ts", "copies", "is_new")
            }
            receipts_df = combined_df.filter(
                F.col("side") == payments.RECEIPT_SIDE
            ).withColumnsRenamed(rename_map)
            pairs_df = interval_join(
                payments_df, receipts_df, "tx_id", ("ts", "receipt_ts"), -before, after
            )
            new_pairs_df = windows.with_span(
                pairs_df.filter(F.col("is_new") | F.col("receipt_is_new"))
            )
            pair_count = F.sum(F.col("copies") * F.col("receipt_copies")).alias("cnt")
            spans_df = new_pairs_df.groupBy(
                "pay_channel", "first_window", "last_window"
            ).agg(pair_count)
            closed_spans_df = open_spans.advance(
                spans_df,
                batch.id,
                shift_timestamp(batch.watermark, -max(after, timedelta(0))),
            )
            batch.outputs.write(
                "confirmation_counts",
                sliding_counts(closed_spans_df, ["pay_channel"], windows),
            )
            join_state.replace(
                combined_df.filter(
                    shift_timestamp("ts", max(before, after)) > batch.watermark
                ),
                batch.id,
            )

    foreach_finalized_batch(
        job,
        _read_orders_and_receipts(job, orders, receipts),
        payments.ledger,
        delay,
        count_confirmations,
    )
    return job.outputs.read("confirmation_counts", CONFIRMATION_COUNTS_SCHEMA)


def _read_orders_and_receipts(
    job: StreamJob, orders: str, receipts: str
) -> list[DataFrame]:
    return [
        job.read_table(orders, ORDER_EVENTS.schema),
        job.read_table(receipts, PAY_RECEIPTS.schema),
    ]
