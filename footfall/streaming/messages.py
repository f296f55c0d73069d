"""Streaming jobs that consume message topics: archiving, user lookups and user updates."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE
from footfall.lookups import PolledUsers
from footfall.plans import users
from footfall.session import cached
from footfall.sinks.directory import open_user_directory
from footfall.sinks.stores import open_store
from footfall.sources.tables import TOPIC_MESSAGES
from footfall.sources.users import read_user_polls
from footfall.streaming.redelivery import foreach_deduplicated_batch
from footfall.streaming.runtime import LIVE, MicroBatch, TriggerConfig, StreamJob

USER_REFRESH_INTERVAL = 30 * MINUTE
ENRICHED_SCHEMA = "seq bigint, user_key string, polled_at timestamp, found boolean, user_name string, age int, user_json string"
LOOKUP_RESULTS_SCHEMA = (
    "seq bigint, user_key string, found boolean, user_name string, age int"
)
CURRENT_USERS_SCHEMA = "user_name string, age int, last_seq bigint"


def stream_archive(
    spark: SparkSession,
    broker: str,
    output: str,
    *,
    topics: tuple[str, ...] = (*users.LOOKUP_TOPICS, users.UPDATE_TOPIC),
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Write every message from `topics` to `archive` exactly once, partitioned by topic."""
    job = StreamJob(spark, output, pace)
    partition_paths = {topic: f"archive/topic={topic}" for topic in topics}

    def archive_batch(batch: MicroBatch) -> None:
        batch.outputs.route(batch.rows, F.col("topic"), partition_paths)

    foreach_deduplicated_batch(job, broker, topics, archive_batch)
    return job.outputs.read("archive", TOPIC_MESSAGES.schema)


def summarise_archive(archive_df: DataFrame) -> DataFrame:
    """Return metrics per topic and shard for reconciling the archive with its broker."""
    return archive_df.groupBy("topic", "shard_no").agg(
        F.count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"),
    )


def stream_user_lookups(
    spark: SparkSession,
    broker: str,
    user_table: str,
    output: str,
    *,
    topics: tuple[str, ...] = users.LOOKUP_TOPICS,
    refresh: timedelta = USER_REFRESH_INTERVAL,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Enrich messages containing a user key with the user's record as of their arrival time.

    `user_table` is either a directory of polled snapshots or a database table that the job polls
    every `refresh`. Each snapshot fully replaces the lookup table, so deleted keys no longer match.
    Writes `enriched`.
    """
    job = StreamJob(spark, output, pace, show)
    polled_users = PolledUsers(job.outputs, user_table, refresh)

    def enrich_batch(batch: MicroBatch) -> None:
        (min_arrival_micros,) = batch.rows.agg(
            F.unix_micros(F.min("arrived_at"))
        ).first()
        if min_arrival_micros is not None:
            with polled_users.since(min_arrival_micros) as (snapshots_df, poll_times):
                batch.outputs.write(
                    "enriched",
                    users.enrich_lookup_messages(batch.rows, snapshots_df, poll_times),
                )

    foreach_deduplicated_batch(job, broker, topics, enrich_batch)
    return job.outputs.read("enriched", ENRICHED_SCHEMA)


def stream_user_updates(
    spark: SparkSession,
    broker: str,
    output: str,
    *,
    topic: str = users.UPDATE_TOPIC,
    target: str | None = None,
    pace: TriggerConfig = LIVE,
) -> DataFrame:
    """Upsert JSON user records from a topic into a user table.

    `target` is a database table or a path, and defaults to the `users` store. An update never
    overwrites a newer one, so redeliveries and replays are idempotent. Each invalid payload is
    written to `rejected_updates` once.
    """
    job = StreamJob(spark, output, pace)
    user_store = open_store(
        spark,
        target or f"{output}/users",
        CURRENT_USERS_SCHEMA,
        ["user_name"],
        "last_seq",
    )

    def upsert_batch(batch: MicroBatch) -> None:
        with cached(users.validate_updates(batch.rows)) as validated_df:
            batch.outputs.write(
                "rejected_updates", users.rejected_updates(validated_df)
            )
            user_store.upsert(users.get_latest_updates(validated_df))

    foreach_deduplicated_batch(job, broker, [topic], upsert_batch)
    return user_store.read()


def stream_user_directory(
    spark: SparkSession,
    broker: str,
    output: str,
    *,
    lookup_topics: tuple[str, ...] = users.LOOKUP_TOPICS,
    update_topic: str = users.UPDATE_TOPIC,
    target: str | None = None,
    start_from: str | None = None,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Apply updates to an unversioned user table, and resolve each lookup against its state at that point.

    `target` is a database table or a path, and defaults to the `directory` store. It has three columns:
    name, age and key. If empty, it is seeded from the oldest snapshot at `start_from`. An update sets
    the age on every row with a matching name. Writes `answers` and `rejected_updates`.
    """
    job = StreamJob(spark, output, pace, show)
    directory = open_user_directory(spark, target or f"{output}/directory")
    if start_from is not None and directory.read().isEmpty():
        directory.add(users.get_initial_users(read_user_polls(spark, start_from)))

    def process_batch(batch: MicroBatch) -> None:
        is_update = F.col("topic") == update_topic
        keys_df = batch.rows.filter(~is_update).select(
            "seq", F.col("payload").alias("user_key")
        )
        with (
            cached(
                users.validate_updates(batch.rows.filter(is_update))
            ) as validated_df,
            cached(
                users.lookup_users(keys_df, directory.read(keys_df.select("user_key")))
            ) as lookups_df,
        ):
            # Write results before updating the table: a replay keeps them, and reapplying the updates is idempotent.
            results_df = users.apply_age_updates(lookups_df, validated_df)
            batch.outputs.write_all(
                {
                    "answers": results_df,
                    "rejected_updates": users.rejected_updates(validated_df),
                }
            )
            directory.set_ages(users.get_latest_updates(validated_df))

    foreach_deduplicated_batch(
        job, broker, [*lookup_topics, update_topic], process_batch
    )
    return job.outputs.read("answers", LOOKUP_RESULTS_SCHEMA)
