"""Queries on the order lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.orders import time_out_orders
from footfall.plans import orders
from footfall.queries import sql
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources.tables import FEED_LINES, ORDER_EVENTS, PAY_RECEIPTS
from footfall.storage import create_scratch_path
from footfall.streaming.orders import stream_order_outcomes

_ORDERS = sql.timed("order_events", "order_id")
_PAYMENT_TIMEOUT = 15 * sql.MINUTE
_IS_PAID_IN_TIME = f"p.order_id = c.order_id AND (p.t, p.seq) > (c.t, c.seq) AND p.t < c.t + {_PAYMENT_TIMEOUT}"


def _order_outcomes_sql(events: str) -> str:
    return f"""
WITH events AS {events}
SELECT c.seq, c.order_id, {sql.micros_to_timestamp("c.t")} AS create_ts, if(count(p.seq) > 0, 'payed', 'timeout') AS status,
    {sql.micros_to_timestamp(f"coalesce(min(p.t), c.t + {_PAYMENT_TIMEOUT})")} AS result_ts
FROM (FROM events WHERE event_type = 'create') c LEFT JOIN (FROM events WHERE event_type = 'pay') p ON {_IS_PAID_IN_TIME}
GROUP BY c.seq, c.order_id, c.t"""


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each created order as paid within fifteen minutes or timed out, from raw order lines."""
    return time_out_orders(spark, FEED_LINES.path(data_dir), create_scratch_path(spark))


RAW_ORDER_OUTCOMES_SQL = _order_outcomes_sql(sql.ORDER_LINES)


def stream_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each created order as paid within fifteen minutes or timed out, from the order stream."""
    return stream_order_outcomes(
        spark, ORDER_EVENTS.path(data_dir), create_scratch_path(spark), **REPLAY_OPTIONS
    )


def order_outcome_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order outcomes in one batch pass, including late events that the streaming job would drop."""
    return orders.order_outcomes(ORDER_EVENTS.load(spark, data_dir))


ORDER_OUTCOMES_SQL = _order_outcomes_sql(_ORDERS)


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its payment and the provider's receipt to determine its settlement status."""
    return orders.order_settlement(
        ORDER_EVENTS.load(spark, data_dir), PAY_RECEIPTS.load(spark, data_dir)
    )


ORDER_SETTLEMENT_SQL = f"""
WITH creates AS (
    SELECT * FROM {_ORDERS} WHERE event_type = 'create'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY t, seq) = 1
), paid AS (
    SELECT c.order_id, c.t AS create_t, p.t AS pay_t, p.tx_id
    FROM creates c LEFT JOIN (FROM {_ORDERS} WHERE event_type = 'pay') p ON {_IS_PAID_IN_TIME}
    QUALIFY row_number() OVER (PARTITION BY c.order_id ORDER BY p.t, p.seq) = 1)
SELECT order_id, {sql.micros_to_timestamp("create_t")} AS create_ts,
    CASE WHEN pay_t IS NULL THEN 'timeout' WHEN r.seq IS NULL THEN 'no_receipt' ELSE 'settled' END AS status,
    {sql.micros_to_timestamp("pay_t")} AS pay_ts, paid.tx_id, {sql.micros_to_timestamp("r.t")} AS receipt_ts, pay_channel
FROM paid LEFT JOIN (FROM {sql.timed("pay_receipts")} WHERE tx_id <> '') r
    ON r.tx_id = paid.tx_id AND r.t BETWEEN pay_t - {5 * sql.SECOND} AND pay_t + {5 * sql.SECOND}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY r.t, r.seq) = 1"""


def order_payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that need a refund or review: no prior order, a duplicate charge, or paid after the timeout."""
    return orders.payment_anomalies(ORDER_EVENTS.load(spark, data_dir))


PAYMENT_ANOMALIES_SQL = f"""
SELECT p.seq, p.order_id, p.tx_id, {sql.micros_to_timestamp("p.t")} AS ts, CASE
    WHEN count(*) FILTER (e.event_type = 'create') = 0 THEN 'no_create'
    WHEN bool_or(e.event_type = 'pay' AND e.tx_id <> p.tx_id AND e.tx_id <> '' AND p.tx_id <> '') THEN 'paid_twice'
    WHEN p.t - max(e.t) FILTER (e.event_type = 'create') >= {_PAYMENT_TIMEOUT} THEN 'after_timeout' END AS anomaly
FROM {_ORDERS} p LEFT JOIN {_ORDERS} e ON e.order_id = p.order_id AND (e.t, e.seq) < (p.t, p.seq)
WHERE p.event_type = 'pay' GROUP BY p.seq, p.order_id, p.tx_id, p.t HAVING anomaly IS NOT NULL"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders created, paid, timed out and still awaiting payment in each five-minute window."""
    return orders.open_order_backlog(ORDER_EVENTS.load(spark, data_dir))


ORDER_BACKLOG_SQL = f"""
WITH lives AS (SELECT status, epoch_us(create_ts) AS t, epoch_us(result_ts) AS close_t FROM ({ORDER_OUTCOMES_SQL})),
touched AS (SELECT *, {sql.explode_window_ends(20 * sql.MINUTE, 5 * sql.MINUTE)} AS end_t FROM lives)
SELECT {sql.micros_to_timestamp("end_t")} AS window_end, count(*) FILTER (t >= end_t - {5 * sql.MINUTE}) AS created,
    count(*) FILTER (close_t < end_t AND status = 'payed') AS paid,
    count(*) FILTER (close_t < end_t AND status = 'timeout') AS timed_out,
    count(*) FILTER (close_t >= end_t) AS still_open
FROM touched WHERE close_t >= end_t - {5 * sql.MINUTE} GROUP BY end_t"""
