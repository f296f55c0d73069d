"""Queries that reconcile payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.orders import confirm_payments, reconcile_payments
from footfall.plans import payments
from footfall.queries import sql
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import FEED_LINES, ORDER_EVENTS, PAY_RECEIPTS
from footfall.storage import create_scratch_path
from footfall.streaming.orders import stream_confirmation_counts, stream_reconciliation

_PAYMENTS = f"(FROM {sql.timed('order_events')} WHERE tx_id <> '')"
_RAW_PAYMENTS = f"(FROM {sql.ORDER_LINES} WHERE tx_id <> '')"
_RECEIPTS = sql.timed("pay_receipts")
_RECEIPT_JOIN_CONDITION = f"r.tx_id = p.tx_id AND r.t BETWEEN p.t - {3 * sql.SECOND} AND p.t + {5 * sql.SECOND}"
_MATCH_STATUS = "CASE WHEN r.seq IS NULL THEN 'unmatched_pay' WHEN p.seq IS NULL THEN 'unmatched_receipt' ELSE 'matched' END"
_PAIR_COLUMNS = f"""coalesce(p.tx_id, r.tx_id) AS tx_id, p.seq AS pay_seq, p.order_id, {sql.micros_to_timestamp("p.t")} AS pay_ts,
    r.seq AS receipt_seq, r.pay_channel, {sql.micros_to_timestamp("r.t")} AS receipt_ts"""


def _one_to_one_match_sql(payments_sql: str, receipts_sql: str, order_by: str) -> str:
    """Build a recursive query that scans each transaction in order, matching entries to the pending previous one."""
    return f"""
WITH RECURSIVE ledger AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY tx_id, {order_by}) AS n,
        row_number() OVER (PARTITION BY tx_id ORDER BY {order_by}) = 1 OR tx_id IS NULL AS is_first
    FROM (SELECT *, 0 AS side FROM {payments_sql} UNION ALL BY NAME SELECT *, 1 AS side FROM {receipts_sql})
), walk AS (
    SELECT n, tx_id, side, t, false AS takes FROM ledger WHERE is_first
    UNION ALL
    SELECT l.n, l.tx_id, l.side, l.t, NOT w.takes AND l.side <> w.side AND l.t - w.t <= {5 * sql.SECOND}
    FROM walk w JOIN ledger l ON l.n = w.n + 1 AND l.tx_id = w.tx_id
), entries AS (SELECT ledger.*, n - takes::INTEGER AS pair FROM ledger JOIN walk USING (n))
SELECT {_MATCH_STATUS} AS status, {_PAIR_COLUMNS}
FROM (FROM entries WHERE side = 0) p FULL JOIN (FROM entries WHERE side = 1) r USING (pair)"""


def tx_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments to receipts one-to-one from raw lines, keeping unmatched rows."""
    lines_path = FEED_LINES.path(data_dir)
    return reconcile_payments(spark, lines_path, lines_path, create_scratch_path(spark))


RAW_RECONCILIATION_SQL = _one_to_one_match_sql(
    _RAW_PAYMENTS, sql.RECEIPT_LINES, "t, seq"
)


def stream_tx_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the payment and receipt streams one-to-one, keeping unmatched rows."""
    input_paths = ORDER_EVENTS.path(data_dir), PAY_RECEIPTS.path(data_dir)
    return stream_reconciliation(
        spark, *input_paths, create_scratch_path(spark), **REPLAY_OPTIONS
    )


def tx_reconcile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the one-to-one reconciliation in batch, including rows that arrived too late for the streaming job."""
    input_dfs = ORDER_EVENTS.load(spark, data_dir), PAY_RECEIPTS.load(spark, data_dir)
    return payments.reconcile(*input_dfs, order=payments.PAYMENTS_FIRST_ORDER)


RECONCILIATION_SQL = _one_to_one_match_sql(_PAYMENTS, _RECEIPTS, "t, side, seq")


def tx_interval_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join payments and receipts from raw lines on transaction ID."""
    lines_path = FEED_LINES.path(data_dir)
    return confirm_payments(spark, lines_path, lines_path, create_scratch_path(spark))


RAW_CONFIRMED_PAIRS_SQL = f"SELECT {_PAIR_COLUMNS} FROM {_RAW_PAYMENTS} p JOIN {sql.RECEIPT_LINES} r ON {_RECEIPT_JOIN_CONDITION}"


def stream_tx_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join the payment and receipt streams and count matches per payment channel and hour."""
    input_paths = ORDER_EVENTS.path(data_dir), PAY_RECEIPTS.path(data_dir)
    return stream_confirmation_counts(
        spark, *input_paths, create_scratch_path(spark), **REPLAY_OPTIONS
    )


CONFIRMATION_COUNTS_SQL = f"""
SELECT {sql.window_end(sql.HOUR, "p.t")} AS window_end, pay_channel, count(*) AS cnt
FROM {_PAYMENTS} p JOIN {_RECEIPTS} r ON {_RECEIPT_JOIN_CONDITION} GROUP BY ALL"""


def tx_reconcile_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's payment-receipt pairs at most five seconds apart, plus unmatched rows."""
    return payments.reconcile_all_pairs(
        ORDER_EVENTS.load(spark, data_dir), PAY_RECEIPTS.load(spark, data_dir)
    )


ALL_PAIRS_RECONCILIATION_SQL = f"""
SELECT {_MATCH_STATUS} AS status, {_PAIR_COLUMNS}
FROM {_PAYMENTS} p FULL JOIN (SELECT *, epoch_us(ts) AS t FROM pay_receipts) r
    ON r.tx_id = p.tx_id AND r.t BETWEEN p.t - {5 * sql.SECOND} AND p.t + {5 * sql.SECOND}"""


def unmatched_tx_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unmatched payment by whether its receipt was early, late or missing."""
    return payments.diagnose_unmatched(
        ORDER_EVENTS.load(spark, data_dir), PAY_RECEIPTS.load(spark, data_dir)
    )


UNMATCHED_DIAGNOSIS_SQL = f"""
SELECT pay_seq, tx_id, pay_ts,
    CASE WHEN gap_s < 0 THEN 'receipt_early' WHEN gap_s > 0 THEN 'receipt_late' ELSE 'no_receipt' END AS reason,
    receipt_seq, pay_channel, gap_s
FROM (
    SELECT {_PAIR_COLUMNS}, (r.t - p.t) / {sql.SECOND} AS gap_s
    FROM {_PAYMENTS} p LEFT JOIN {_RECEIPTS} r ON r.tx_id = p.tx_id
    QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY abs(r.t - p.t), r.t, r.seq) = 1)
WHERE gap_s IS NULL OR abs(gap_s) > 5"""
