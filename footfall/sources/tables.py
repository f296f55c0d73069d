"""The shop's source tables and their schemas.

`seq` is a row's arrival sequence number: unique within its table and monotonically increasing. It is
the tiebreaker for equal timestamps. `ts` is the event time and `arrived_at` is the ingestion time.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as `<name>.parquet` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


USER_BEHAVIORS = Table(
    "user_behaviors",
    "seq bigint, user_id bigint, item_id bigint, category_id bigint, behavior string, ts timestamp",
)
WEB_REQUESTS = Table(
    "web_requests",
    "seq bigint, ip string, user_id string, http_method string, url string, ts timestamp",
)
LOGIN_EVENTS = Table(
    "login_events",
    "seq bigint, user_id bigint, ip string, login_state string, ts timestamp",
)
ORDER_EVENTS = Table(
    "order_events",
    "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp",
)
PAY_RECEIPTS = Table(
    "pay_receipts",
    "seq bigint, tx_id string, pay_channel string, ts timestamp",
)
AD_CLICKS = Table(
    "ad_clicks",
    "seq bigint, user_id bigint, ad_id bigint, province string, city string, fraud_label int, ts timestamp",
)
MARKETING_EVENTS = Table(
    "marketing_events",
    "seq bigint, user_id bigint, behavior string, channel string, ts timestamp, arrived_at timestamp",
)
PERSON_EVENTS = Table(
    "person_events",
    "seq bigint, age int, person_name string, arrived_at timestamp",
)
FEED_LINES = Table(
    "feed_lines",
    "seq bigint, feed string, file_name string, line string",
)
# `topic` comes last so that it can be either a data column or a partition column.
TOPIC_MESSAGES = Table(
    "topic_messages",
    "seq bigint, shard_no int, offset_no bigint, record_key string, payload string, arrived_at timestamp, "
    "topic string",
)
USER_SNAPSHOTS = Table(
    "user_snapshots",
    "seq bigint, polled_at timestamp, user_name string, age int, user_key string",
)
STUDENT_SCORES = Table(
    "student_scores",
    "student_id bigint, student_name string, score int, is_delete int",
)

# Tables with an event-time column.
EVENT_TABLES = (
    USER_BEHAVIORS,
    WEB_REQUESTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    PAY_RECEIPTS,
    AD_CLICKS,
    MARKETING_EVENTS,
)
