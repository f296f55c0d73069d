"""Payment timeout and reconciliation jobs over raw order and receipt lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.feeds import open_feed
from footfall.plans import payments
from footfall.plans.orders import OUTCOME_OUTPUTS, PAYMENT_TIMEOUT, order_outcomes
from footfall.sinks.outputs import Outputs
from footfall.sources.feeds import ORDER, RECEIPT


def time_out_orders(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    limit: timedelta = PAYMENT_TIMEOUT,
    show: bool = False,
) -> DataFrame:
    """Classify each created order as paid within the time limit or timed out.

    Writes `paid`, `timed_out` and `quarantine`.
    """
    outputs = Outputs(spark, output, show)
    with open_feed(outputs, lines, ORDER) as events:
        return outputs.route(
            order_outcomes(events, limit), F.col("status"), OUTCOME_OUTPUTS
        )


def reconcile_payments(
    spark: SparkSession,
    order_lines: str,
    receipt_lines: str,
    output: str,
    *,
    wait: timedelta = payments.RECEIPT_TIMEOUT,
    show: bool = False,
) -> DataFrame:
    """Match payments to receipts one-to-one, and report unmatched records on both sides.

    Writes `matched`, `unmatched_pays`, `unmatched_receipts` and `quarantine`.
    """
    outputs = Outputs(spark, output, show)
    with open_feed(outputs, order_lines, ORDER) as orders, open_feed(
        outputs, receipt_lines, RECEIPT
    ) as receipts:
        outcomes = payments.reconcile(orders, receipts, wait)
        return outputs.route(outcomes, F.col("status"), payments.RECONCILED_OUTPUTS)


def confirm_payments(
    spark: SparkSession,
    order_lines: str,
    receipt_lines: str,
    output: str,
    *,
    before: timedelta = payments.CONFIRM_BEFORE,
    after: timedelta = payments.CONFIRM_AFTER,
    show: bool = False,
) -> DataFrame:
    """Interval-join each payment to all receipts of the same transaction within the given time bounds.

    Writes `pairs` and `quarantine`.
    """
    outputs = Outputs(spark, output, show)
    with open_feed(outputs, order_lines, ORDER) as orders, open_feed(
        outputs, receipt_lines, RECEIPT
    ) as receipts:
        return outputs.write(
            "pairs", payments.confirmed_pairs(orders, receipts, before, after)
        )
