"""Queries that ingest, validate and publish raw feed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs import feeds
from footfall.queries import sql
from footfall.sources.tables import FEED_LINES
from footfall.sources.topics import read_topics
from footfall.storage import create_scratch_path
from footfall.streaming.feeds import stream_feeds
from footfall.streaming.runtime import FINISHED


def ingest_behaviors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw behaviour lines into a typed table."""
    return feeds.ingest_feed(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), "behavior"
    )


TYPED_BEHAVIORS_SQL = f"SELECT * EXCLUDE (t), {sql.TS} AS ts FROM {sql.BEHAVIOR_LINES}"


def ingest_web_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw web log lines into a typed table, parsing their formatted dates."""
    return feeds.ingest_feed(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), "web_log"
    )


TYPED_WEB_LOG_SQL = f"SELECT seq, ip, user_id, {sql.TS} AS ts, http_method, url FROM {sql.WEB_LOG_LINES}"


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw login lines into a typed table."""
    return feeds.ingest_feed(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), "login"
    )


TYPED_LOGINS_SQL = f"SELECT * EXCLUDE (t), {sql.TS} AS ts FROM {sql.LOGIN_LINES}"


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw order lines into a typed table, preserving empty transaction IDs."""
    return feeds.ingest_feed(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), "order"
    )


TYPED_ORDER_EVENTS_SQL = f"SELECT * EXCLUDE (t), {sql.TS} AS ts FROM {sql.ORDER_LINES}"


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw receipt lines into a typed table."""
    return feeds.ingest_feed(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), "receipt"
    )


TYPED_RECEIPTS_SQL = f"SELECT * EXCLUDE (t), {sql.TS} AS ts FROM {sql.RECEIPT_LINES}"


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw ad click lines into a typed table."""
    return feeds.ingest_feed(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), "ad_click"
    )


TYPED_AD_CLICKS_SQL = f"SELECT * EXCLUDE (t), {sql.TS} AS ts FROM {sql.AD_CLICK_LINES}"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines from all feeds, with their source file and rejection reason."""
    return feeds.quarantine_lines(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark)
    )


REJECTED_LINES_SQL = f"SELECT seq, feed, file_name, line, reason FROM {sql.VALIDATED_LINES} WHERE reason IS NOT NULL"


def strict_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each raw file only if all of its lines are valid, and return the load report."""
    return feeds.ingest_whole_files(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark)
    )


FILE_LOAD_REPORT_SQL = f"""
SELECT feed, file_name, count(*) AS line_count, count(reason) AS bad_lines,
    min(seq) FILTER (reason IS NOT NULL) AS first_bad_seq,
    if(bad_lines = 0, 'loaded', 'refused') AS status, if(bad_lines = 0, line_count, 0) AS loaded_rows
FROM {sql.VALIDATED_LINES} GROUP BY feed, file_name"""


def publish_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each raw line to its feed's topic with a null key, then read the records back."""
    broker_path = create_scratch_path(spark)
    feeds.publish_lines(spark, FEED_LINES.path(data_dir), broker_path)
    return read_topics(spark, broker_path).select(
        "topic", "record_key", F.col("payload").alias("record_value")
    )


PUBLISHED_RECORDS_SQL = "SELECT feed AS topic, NULL::VARCHAR AS record_key, line AS record_value FROM feed_lines"


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw lines into the typed and quarantine tables, and return a load summary per feed and day."""
    return stream_feeds(
        spark, FEED_LINES.path(data_dir), create_scratch_path(spark), pace=FINISHED
    )


LOAD_SUMMARY_SQL = f"""
SELECT feed, ts::DATE AS utc_day, count(*) AS line_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT feed, CASE WHEN reason IS NULL THEN {sql.TS} END AS ts FROM {sql.VALIDATED_LINES}) GROUP BY ALL"""
