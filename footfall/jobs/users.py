"""Jobs that keep the user table and its lookups up to date."""

import time
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.lookups import RefreshingLookup
from footfall.plans import persons, users
from footfall.session import cached
from footfall.sinks.folder_store import FolderStore
from footfall.sinks.outputs import Outputs
from footfall.sinks.stores import open_store
from footfall.sources.database import read_table
from footfall.sources.tables import STUDENT_SCORES
from footfall.sources.topics import read_topics
from footfall.sources.users import read_user_polls
from footfall.storage import Folder, materialise

USER_LOOKUP_SCHEMA = "user_key string, user_name string, age int, user_json string"
USER_TABLE_SCHEMA = "user_name string, age int"


def snapshot_users(spark: SparkSession, user_table: str, output: str) -> DataFrame:
    """Build a lookup with one record per user key from the latest full snapshot of the user table.

    Overwrites the `user_lookup` store atomically, so readers see either the old lookup or the new one.
    """
    store = FolderStore(
        Folder(spark, output) / "user_lookup", USER_LOOKUP_SCHEMA, ["user_key"]
    )
    store.replace(users.user_lookup(read_user_polls(spark, user_table)))
    return store.read()


def open_score_lookup(
    spark: SparkSession, score_table: str, output: str, refresh: timedelta
) -> RefreshingLookup:
    """Return the lookup from name to live score, backed by the `score_lookup` store under `output`."""

    def build_lookup() -> DataFrame:
        return persons.score_lookup(
            read_table(spark, score_table, STUDENT_SCORES.schema)
        )

    store = FolderStore(
        Folder(spark, output) / "score_lookup",
        persons.SCORE_LOOKUP_SCHEMA,
        ["student_name"],
    )
    return RefreshingLookup(store, build_lookup, refresh)


def refresh_scores(
    spark: SparkSession,
    score_table: str,
    output: str,
    *,
    refresh: timedelta = persons.SCORE_REFRESH_INTERVAL,
    once: bool = False,
) -> DataFrame:
    """Rebuild the lookup from name to live score periodically, or a single time if `once` is set.

    Overwrites the entire `score_lookup` store. A failed refresh keeps the last good lookup.
    """
    lookup = open_score_lookup(spark, score_table, output, refresh)
    lookup.refresh()
    while not once:
        time.sleep(refresh.total_seconds())
        lookup.refresh()
    return lookup.store.read()


def upsert_users(
    spark: SparkSession,
    broker: str,
    output: str,
    *,
    topic: str = users.UPDATE_TOPIC,
    target: str | None = None,
    start_from: str | None = None,
) -> DataFrame:
    """Upsert a topic's JSON user records into the user table, keyed by user name.

    The target is a database table or a folder, and defaults to the `users` store. An empty target is
    first seeded from the polls at `start_from`, if given. Writes `rejected_updates` and `merged_names`,
    and returns the target table with the merge outcome for each name.
    """
    outputs = Outputs(spark, output)
    target_store = open_store(
        spark, target or f"{output}/users", USER_TABLE_SCHEMA, ["user_name"]
    )
    if start_from is not None and target_store.read().isEmpty():
        target_store.upsert(
            users.get_latest_users_by_name(read_user_polls(spark, start_from))
        )
    with cached(
        users.validate_updates(read_topics(spark, broker, [topic]))
    ) as validated_df:
        updates_df = users.get_latest_updates(validated_df)
        existing_df = target_store.read().select(
            "user_name", F.lit("updated").alias("outcome")
        )
        # Materialise the outcomes before the upsert changes the target, and write them only after it succeeds.
        staged = materialise(
            updates_df.join(existing_df, "user_name", "left").fillna(
                {"outcome": "inserted"}
            ),
            "updates",
        )
        target_store.upsert(staged.rows)
        outcomes_df = staged.rows.select("user_name", "outcome")
        merged_df, _ = outputs.write_all(
            {
                "merged_names": outcomes_df,
                "rejected_updates": users.rejected_updates(validated_df),
            }
        )
        staged.discard()
    return (
        target_store.read()
        .join(merged_df, "user_name", "left")
        .fillna({"outcome": "kept"})
    )
