"""Reconciliation of the shop's payments against payment provider receipts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null, is_non_empty
from footfall.functions.time import SECOND, to_micros, micros_between, seconds_between
from footfall.operators.joins import as_of_join, interval_join
from footfall.operators.sequences import match_one_to_one
from footfall.session import to_struct_type

# Reconciliation statuses, and the output each is routed to.
MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
RECONCILED_OUTPUTS = {
    MATCHED: "matched",
    UNMATCHED_PAY: "unmatched_pays",
    UNMATCHED_RECEIPT: "unmatched_receipts",
}

# Maximum time between a payment and its receipt, in either direction, when reconciling.
RECEIPT_TIMEOUT = 5 * SECOND

# Interval join bounds: how long before or after a payment a receipt can occur and still confirm it.
CONFIRM_BEFORE = 3 * SECOND
CONFIRM_AFTER = 5 * SECOND

PAY_SIDE, RECEIPT_SIDE = 0, 1
LEDGER_SCHEMA = "tx_id string, ts timestamp, side int, seq bigint, order_id bigint, pay_channel string"

# Ledger sort keys: the first for sides that share one `seq` sequence, the second for independent sequences.
ARRIVAL_ORDER = ("ts", "seq", "side")
PAYMENTS_FIRST_ORDER = ("ts", "side", "seq")

PAIR_COLUMNS = (
    "tx_id",
    "pay_seq",
    "order_id",
    "pay_ts",
    "receipt_seq",
    "pay_channel",
    "receipt_ts",
)


def filter_matchable_events(events: DataFrame) -> DataFrame:
    """Return rows with a non-empty `tx_id` and non-null `ts`. Such order events count as payments, regardless of type."""
    return events.filter(is_non_empty("tx_id") & all_not_null("ts"))


def confirmed_pairs(
    orders: DataFrame,
    receipts: DataFrame,
    before: timedelta = CONFIRM_BEFORE,
    after: timedelta = CONFIRM_AFTER,
) -> DataFrame:
    """Join each payment on `tx_id` to every receipt in the interval [`pay_ts` - `before`, `pay_ts` + `after`]."""
    time_cols = ("pay_ts", "receipt_ts")
    pairs = interval_join(
        _select_payment_columns(orders),
        _select_receipt_columns(receipts),
        "tx_id",
        time_cols,
        -before,
        after,
    )
    return pairs.select(*PAIR_COLUMNS)


def reconcile_all_pairs(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = RECEIPT_TIMEOUT
) -> DataFrame:
    """Return all payment-receipt pairs at most `tolerance` apart, plus the unmatched rows from both sides."""
    payment_rows = _select_payment_columns(orders)
    receipt_rows = _select_receipt_columns(receipts)
    anti_joins = {
        UNMATCHED_PAY: (payment_rows, receipt_rows, "tx_id", ("pay_ts", "receipt_ts")),
        UNMATCHED_RECEIPT: (
            receipt_rows,
            payment_rows,
            "tx_id",
            ("receipt_ts", "pay_ts"),
        ),
    }
    result = confirmed_pairs(orders, receipts, tolerance, tolerance).withColumn(
        "status", F.lit(MATCHED)
    )
    for status, join_args in anti_joins.items():
        unmatched = interval_join(
            *join_args, -tolerance, tolerance, how="left_anti"
        ).withColumn("status", F.lit(status))
        result = result.unionByName(unmatched, allowMissingColumns=True)
    return result.select("status", *PAIR_COLUMNS)


def ledger(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union payments and timestamped receipts into a common schema, with `side` identifying the source."""
    payment_rows = filter_matchable_events(orders).withColumns(
        {"side": F.lit(PAY_SIDE), "pay_channel": F.lit(None).cast("string")}
    )
    receipt_rows = receipts.filter(all_not_null("ts")).withColumns(
        {"side": F.lit(RECEIPT_SIDE), "order_id": F.lit(None).cast("bigint")}
    )
    columns = to_struct_type(LEDGER_SCHEMA).names
    return payment_rows.select(*columns).union(receipt_rows.select(*columns))


def reconcile(
    orders: DataFrame,
    receipts: DataFrame,
    tolerance: timedelta = RECEIPT_TIMEOUT,
    order: tuple[str, ...] = ARRIVAL_ORDER,
) -> DataFrame:
    """Match payments and receipts one-to-one, so that each appears exactly once in the output."""
    return to_reconciliation_rows(
        match_one_to_one(ledger(orders, receipts), ["tx_id"], order, tolerance)
    )


def to_reconciliation_rows(matched_ledger: DataFrame) -> DataFrame:
    """Convert a matched ledger to one row per matched pair and one per unmatched entry."""

    def get_side_field(side: int, name: str) -> Column:
        return F.when(F.col("side") == side, F.col(name)).otherwise(
            F.col(f"partner.{name}")
        )

    is_match = F.col("partner").isNotNull()
    status = (
        F.when(is_match, MATCHED)
        .when(F.col("side") == PAY_SIDE, UNMATCHED_PAY)
        .otherwise(UNMATCHED_RECEIPT)
    )
    return matched_ledger.filter(is_match | F.col("is_single")).select(
        status.alias("status"),
        "tx_id",
        get_side_field(PAY_SIDE, "seq").alias("pay_seq"),
        get_side_field(PAY_SIDE, "order_id").alias("order_id"),
        get_side_field(PAY_SIDE, "ts").alias("pay_ts"),
        get_side_field(RECEIPT_SIDE, "seq").alias("receipt_seq"),
        get_side_field(RECEIPT_SIDE, "pay_channel").alias("pay_channel"),
        get_side_field(RECEIPT_SIDE, "ts").alias("receipt_ts"),
    )


def diagnose_unmatched(
    orders: DataFrame, receipts: DataFrame, tolerance: timedelta = RECEIPT_TIMEOUT
) -> DataFrame:
    """Report a reason and the nearest receipt, if any, for each payment with no receipt within `tolerance`.

    Ties are broken by the earlier receipt timestamp, then by arrival order.
    """
    joined = as_of_join(
        filter_matchable_events(orders).select("seq", "tx_id", "ts"),
        filter_matchable_events(receipts),
        ["tx_id"],
        latest=F.struct(
            "ts", F.bitwise_not("seq").alias("preference"), "seq", "pay_channel"
        ),
        upcoming=F.struct("ts", F.col("seq").alias("preference"), "seq", "pay_channel"),
    )
    upcoming_is_nearer = micros_between("ts", "upcoming.ts") < micros_between(
        "latest.ts", "ts"
    )
    nearest = F.when(upcoming_is_nearer, F.col("upcoming")).otherwise(
        F.coalesce("latest", "upcoming")
    )
    gap = micros_between("ts", "nearest.ts")
    return (
        joined.withColumn("nearest", nearest)
        .filter(gap.isNull() | (F.abs(gap) > to_micros(tolerance)))
        .select(
            F.col("seq").alias("pay_seq"),
            "tx_id",
            F.col("ts").alias("pay_ts"),
            F.when(gap < 0, "receipt_early")
            .when(gap > 0, "receipt_late")
            .otherwise("no_receipt")
            .alias("reason"),
            F.col("nearest.seq").alias("receipt_seq"),
            F.col("nearest.pay_channel").alias("pay_channel"),
            seconds_between("ts", "nearest.ts").alias("gap_s"),
        )
    )


def _select_payment_columns(orders: DataFrame) -> DataFrame:
    return filter_matchable_events(orders).select(
        "tx_id", F.col("seq").alias("pay_seq"), "order_id", F.col("ts").alias("pay_ts")
    )


def _select_receipt_columns(receipts: DataFrame) -> DataFrame:
    return receipts.select(
        "tx_id",
        F.col("seq").alias("receipt_seq"),
        "pay_channel",
        F.col("ts").alias("receipt_ts"),
    )
