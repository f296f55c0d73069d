"""Lookups, change detection and updates over polled snapshots of the user table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.payloads import (
    is_json_null,
    json_int,
    parse_json_object,
    json_string,
)
from footfall.functions.presence import all_not_null, is_non_empty
from footfall.functions.time import MICROSECOND, shift_timestamp
from footfall.operators.joins import broadcast_if_small, look_up, with_version_time
from footfall.operators.ordered import OrderedRows, max_before
from footfall.operators.ranking import latest_per_key

LOOKUP_TOPICS = ("lookup_app", "lookup_web")
UPDATE_TOPIC = "user_updates"


def get_latest_poll(polls: DataFrame) -> DataFrame:
    """Return the rows from the latest poll of the user table."""
    return polls.filter(F.col("polled_at") == polls.select(F.max("polled_at")).scalar())


def build_user_records(polls: DataFrame) -> DataFrame:
    """Build one record per poll and user key, including its JSON form. A null age defaults to 0."""
    users = _deduplicate_by_user_key(polls).withColumn(
        "age", F.coalesce("age", F.lit(0))
    )
    record = F.struct(F.col("user_name").alias("name"), "age")
    return users.withColumn(
        "user_json", F.to_json(record, {"ignoreNullFields": "true"})
    )


def user_lookup(polls: DataFrame) -> DataFrame:
    """Return one record per user key in the latest poll. Keys found only in earlier polls are excluded."""
    return build_user_records(get_latest_poll(polls)).drop("polled_at")


def enrich_lookup_messages(
    messages: DataFrame, polls: DataFrame, poll_times: DataFrame
) -> DataFrame:
    """Join each message to its user record as of its arrival time, using the payload as the user key."""
    keys = messages.select(
        "seq", F.col("payload").alias("user_key"), F.col("arrived_at").alias("ts")
    )
    requests = with_version_time(keys, poll_times, "polled_at")
    # Semi-join on the requested keys first, so a small batch of messages does not shuffle the whole user table.
    requested_users = look_up(
        polls, keys.select("user_key").distinct(), ["user_key"], "left_semi"
    )
    enriched = look_up(
        requests, build_user_records(requested_users), ["polled_at", "user_key"], "left"
    )
    found = F.col("user_json").isNotNull().alias("found")
    return enriched.select(
        "seq", "user_key", "polled_at", found, "user_name", "age", "user_json"
    )


def diff_polls(polls: DataFrame) -> DataFrame:
    """Return the records added, changed or removed in each poll relative to the previous poll."""

    def prefixed_columns(prefix: str) -> list[Column]:
        values = {
            "name": F.col("user_name"),
            "age": F.col("age"),
            "is_listed": F.lit(True),
        }
        return [value.alias(f"{prefix}_{name}") for name, value in values.items()]

    poll_times = polls.select(F.col("polled_at").alias("next_poll")).distinct()
    as_of_times = poll_times.withColumns(
        {
            "ts": shift_timestamp("next_poll", -MICROSECOND),
            "seq": F.lit(0).cast("bigint"),
        }
    )
    poll_pairs = (
        with_version_time(as_of_times, polls, "polled_at")
        .select("polled_at", "next_poll")
        .dropna()
    )
    records = _deduplicate_by_user_key(polls)
    old = records.join(broadcast_if_small(poll_pairs), "polled_at").select(
        "next_poll", "user_key", *prefixed_columns("old")
    )
    new = records.select(
        F.col("polled_at").alias("next_poll"), "user_key", *prefixed_columns("new")
    )
    is_unchanged = F.col("old_name").eqNullSafe(F.col("new_name")) & F.col(
        "old_age"
    ).eqNullSafe(F.col("new_age"))
    change_type = (
        F.when(F.col("old_is_listed").isNull(), "added")
        .when(F.col("new_is_listed").isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    first_poll_time = polls.select(F.min("polled_at")).scalar()
    return (
        old.join(
            new.filter(F.col("next_poll") > first_poll_time),
            ["next_poll", "user_key"],
            "full",
        )
        .withColumns({"polled_at": F.col("next_poll"), "change_type": change_type})
        .filter(all_not_null("change_type"))
        .select(
            "polled_at",
            "user_key",
            "change_type",
            "old_name",
            "old_age",
            "new_name",
            "new_age",
        )
    )


def get_latest_users_by_name(polls: DataFrame) -> DataFrame:
    """Return `user_name` and `age` from the latest poll, deduplicated by name."""
    named_users = (
        get_latest_poll(polls)
        .filter(all_not_null("user_name"))
        .select("user_name", "age", "seq")
    )
    return latest_per_key(named_users, ["user_name"], ["seq"]).drop("seq")


def get_initial_users(polls: DataFrame) -> DataFrame:
    """Return `user_name`, `age` and `user_key` for each key in the earliest poll."""
    earliest_poll = polls.filter(
        F.col("polled_at") == polls.select(F.min("polled_at")).scalar()
    )
    return _deduplicate_by_user_key(earliest_poll).select(
        "user_name", "age", "user_key"
    )


def lookup_users(keys: DataFrame, users: DataFrame) -> DataFrame:
    """Left join `keys` to `users` on `user_key`, flagging matches in a `found` column."""
    records = latest_per_key(users, ["user_key"], ["user_name", "age"]).withColumn(
        "found", F.lit(True)
    )
    return look_up(keys, records, ["user_key"], "left").fillna({"found": False})


def apply_age_updates(requests: DataFrame, validated_updates: DataFrame) -> DataFrame:
    """Apply the latest preceding valid update to each found user, matching by name. A null age defaults to 0."""
    updates = validated_updates.filter(F.col("reason").isNull()).select(
        "user_name", "seq", F.struct("seq", "age").alias("update")
    )
    timeline = OrderedRows.of(
        requests.unionByName(updates, allowMissingColumns=True), ["user_name"], ["seq"]
    )
    enriched = timeline.with_scans(latest=max_before(F.col("update"))).rows.filter(
        F.col("update").isNull()
    )
    age = F.when(F.col("latest").isNull(), F.col("age")).otherwise(F.col("latest.age"))
    resolved_age = F.when(F.col("found"), F.coalesce(age, F.lit(0))).alias("age")
    return enriched.select("seq", "user_key", "found", "user_name", resolved_age)


def validate_updates(messages: DataFrame) -> DataFrame:
    """Parse `user_name` and `age` from each message's JSON payload, setting `reason` on invalid messages.

    A valid payload is an object with a non-empty string `username`, and an `age` that is absent,
    null or a 32-bit integer. Other fields are ignored.
    """
    parsed = messages.withColumn(
        "record", parse_json_object(F.col("payload"), ["username", "age"])
    ).withColumns(
        {
            "user_name": json_string(F.col("record.username")),
            "age": json_int(F.col("record.age")),
        }
    )
    reason = (
        F.when(F.col("record").isNull(), "not_an_object")
        .when(~is_non_empty("user_name"), "bad_username")
        .when(F.col("age").isNull() & ~is_json_null(F.col("record.age")), "bad_age")
    )
    return parsed.select("seq", "payload", "user_name", "age", reason.alias("reason"))


def rejected_updates(validated_updates: DataFrame) -> DataFrame:
    """Return the deduplicated messages that failed validation."""
    return (
        validated_updates.filter(all_not_null("reason"))
        .select("seq", "payload", "reason")
        .distinct()
    )


def get_latest_updates(validated_updates: DataFrame) -> DataFrame:
    """Return the latest valid update per name as `user_name`, `age` and `last_seq`."""
    valid_updates = validated_updates.filter(F.col("reason").isNull()).select(
        "user_name", "age", F.col("seq").alias("last_seq")
    )
    return latest_per_key(valid_updates, ["user_name"], ["last_seq"])


def _deduplicate_by_user_key(polls: DataFrame) -> DataFrame:
    """Keep the row with the highest `seq` per poll and user key, dropping null keys."""
    latest = latest_per_key(
        polls.filter(all_not_null("user_key")), ["polled_at", "user_key"], ["seq"]
    )
    return latest.select("polled_at", "user_key", "user_name", "age")
