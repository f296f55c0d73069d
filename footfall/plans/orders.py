"""Orders: payment outcomes, settlement, payment anomalies and the open-order backlog."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null, is_non_empty
from footfall.functions.time import (
    MICROSECOND,
    MINUTE,
    to_micros,
    micros_between,
    shift_timestamp,
)
from footfall.operators.joins import as_of_join
from footfall.operators.ordered import OrderedRows, max_before, min_after, min_before
from footfall.operators.sequences import build_funnel
from footfall.operators.sliding import SlidingWindows, explode_window_numbers
from footfall.plans.payments import RECEIPT_TIMEOUT, filter_matchable_events
from footfall.storage import materialise

# Relevant `event_type` values.
CREATE, PAY = "create", "pay"

# Order statuses, spelt as consumers expect them, and the output each is routed to.
PAID, TIMED_OUT = "payed", "timeout"
OUTCOME_OUTPUTS = {PAID: "paid", TIMED_OUT: "timed_out"}

PAYMENT_TIMEOUT = 15 * MINUTE


def creates_and_pays(orders: DataFrame) -> DataFrame:
    """Return create and pay events with a non-null `order_id` and `ts`."""
    return orders.filter(
        all_not_null("order_id", "ts") & F.col("event_type").isin(CREATE, PAY)
    )


def order_outcomes(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Mark each create event as paid if the order's next payment is less than `timeout` later, else timed out.

    `result_ts` is the payment time, or the deadline if the order timed out.
    """
    events = creates_and_pays(orders).select(
        "seq", "order_id", "ts", (F.col("event_type") == PAY).alias("is_pay")
    )
    pay_ts = F.when(F.col("is_pay"), F.col("ts"))
    scanned = (
        OrderedRows.of(events, ["order_id"])
        .with_scans(next_pay_ts=min_after(pay_ts))
        .rows
    )
    deadline = shift_timestamp("ts", timeout)
    return scanned.filter(~F.col("is_pay")).select(
        "seq",
        "order_id",
        F.col("ts").alias("create_ts"),
        F.when(F.col("next_pay_ts") < deadline, PAID)
        .otherwise(TIMED_OUT)
        .alias("status"),
        F.least("next_pay_ts", deadline).alias("result_ts"),
    )


def first_payments(orders: DataFrame) -> DataFrame:
    """Return each order's first create event and first subsequent payment as `created` and `paid` structs."""
    stages = {
        "created": F.col("event_type") == CREATE,
        "paid": F.col("event_type") == PAY,
    }
    return build_funnel(
        creates_and_pays(orders), ["order_id"], stages, fields=["tx_id"]
    )


def order_settlement(
    orders: DataFrame,
    receipts: DataFrame,
    timeout: timedelta = PAYMENT_TIMEOUT,
    tolerance: timedelta = RECEIPT_TIMEOUT,
) -> DataFrame:
    """Return each order's settlement status, on-time payment and earliest receipt within `tolerance` of it."""
    payment = F.when(
        micros_between("created.ts", "paid.ts") < to_micros(timeout), F.col("paid")
    )
    order_payments = first_payments(orders).select(
        "order_id",
        F.col("created.seq").alias("seq"),
        F.col("created.ts").alias("create_ts"),
        payment["ts"].alias("pay_ts"),
        payment["tx_id"].alias("tx_id"),
        # Start the as-of lookup just before the earliest allowed receipt timestamp.
        shift_timestamp(
            F.coalesce(payment["ts"], "created.ts"), -tolerance - MICROSECOND
        ).alias("ts"),
    )
    materialised = materialise(order_payments, "payments").rows
    joined = as_of_join(
        materialised,
        filter_matchable_events(receipts),
        ["tx_id"],
        upcoming=F.struct("ts", "seq", "pay_channel"),
    )
    receipt = F.when(
        micros_between("pay_ts", "upcoming.ts") <= to_micros(tolerance),
        F.col("upcoming"),
    )
    status = (
        F.when(F.col("pay_ts").isNull(), TIMED_OUT)
        .when(receipt.isNull(), "no_receipt")
        .otherwise("settled")
    )
    return joined.select(
        "order_id",
        "create_ts",
        status.alias("status"),
        "pay_ts",
        "tx_id",
        receipt["ts"].alias("receipt_ts"),
        receipt["pay_channel"].alias("pay_channel"),
    )


def payment_anomalies(
    orders: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Find payments that have no prior create event, repeat a charge under another `tx_id`, or are late."""
    is_pay = F.col("event_type") == PAY
    pay_tx_id = F.when(is_pay & is_non_empty("tx_id"), F.col("tx_id"))
    # An earlier `tx_id` differs from the current one if and only if the running min or max does.
    scanned = OrderedRows.of(creates_and_pays(orders), ["order_id"]).with_scans(
        created_at=max_before(F.when(~is_pay, F.col("ts"))),
        least_charged=min_before(pay_tx_id),
        greatest_charged=max_before(pay_tx_id),
    )
    anomaly = (
        F.when(F.col("created_at").isNull(), "no_create")
        .when(
            (pay_tx_id != F.col("least_charged"))
            | (pay_tx_id != F.col("greatest_charged")),
            "paid_twice",
        )
        .when(micros_between("created_at", "ts") >= to_micros(timeout), "after_timeout")
    )
    classified = scanned.rows.filter(is_pay).select(
        "seq", "order_id", "tx_id", "ts", anomaly.alias("anomaly")
    )
    return classified.filter(all_not_null("anomaly"))


def open_order_backlog(
    orders: DataFrame,
    timeout: timedelta = PAYMENT_TIMEOUT,
    window_size: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Count the orders created, paid and timed out in each window, and those still open at its end.

    An order stays open for at most `timeout`, so it is exploded into only the few windows it overlaps.
    This avoids a global running total.
    """
    windows = SlidingWindows(window_size, window_size)
    by_window_range = order_outcomes(orders, timeout).groupBy(
        windows.first("create_ts").alias("first_window"),
        windows.first("result_ts").alias("last_window"),
        "status",
    )
    is_first_window = F.col("window_number") == F.col("first_window")
    is_last_window = F.col("window_number") == F.col("last_window")
    count_conditions = {
        "created": is_first_window,
        "paid": is_last_window & (F.col("status") == PAID),
        "timed_out": is_last_window & (F.col("status") == TIMED_OUT),
        "still_open": ~is_last_window,
    }
    return (
        by_window_range.count()
        .select("*", explode_window_numbers())
        .groupBy(windows.end(F.col("window_number")))
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
