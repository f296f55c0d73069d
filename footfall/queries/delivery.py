"""Queries on data delivery: out-of-order events and duplicate messages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.lateness import disorder_profile
from footfall.queries import sql
from footfall.session import run_concurrently
from footfall.sources import tables
from footfall.storage import create_scratch_path
from footfall.streaming.messages import summarise_archive, stream_archive
from footfall.streaming.runtime import FINISHED


def feed_disorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile out-of-order arrival in each event table, to help choose watermark delays for its streaming jobs."""
    profile_tasks = [
        partial(disorder_profile, table.load(spark, data_dir), table.name)
        for table in tables.EVENT_TABLES
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *profile_tasks))


DISORDER_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table.name}' AS feed, count(*) AS timed_rows, count(*) FILTER (behind_by > 0) AS behind,
    count(*) FILTER (behind_by > {3 * sql.SECOND}) AS behind_3s,
    count(*) FILTER (behind_by > {sql.MINUTE}) AS behind_60s, max(behind_by) // 1000 AS max_lag_ms
FROM (SELECT greatest({sql.MAX_PRIOR_EVENT_TIME} - t, 0) AS behind_by FROM {sql.timed(table.name)}) HAVING count(*) > 0"""
    for table in tables.EVENT_TABLES
)


def stream_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every message exactly once and summarise the archive per topic and shard."""
    broker_path = tables.TOPIC_MESSAGES.path(data_dir)
    return summarise_archive(
        stream_archive(spark, broker_path, create_scratch_path(spark), pace=FINISHED)
    )


ARCHIVE_SUMMARY_SQL = """
SELECT topic, shard_no, count(*) AS messages, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    count(*) FILTER (payload IS NULL) AS null_payloads, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic IN ('lookup_app', 'lookup_web', 'user_updates'))
GROUP BY ALL"""
