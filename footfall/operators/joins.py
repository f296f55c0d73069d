"""Skew-resistant lookup, interval and as-of joins."""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.evaluation import with_pushdown_barrier
from footfall.functions.time import (
    SECOND,
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from footfall.operators.ordered import MAX_RANGES, OrderedRows, max_before, min_after
from footfall.operators.search import with_step_value
from footfall.session import get_min_chunk_rows

# Row limit for broadcasting a narrow table. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows.

    Spark would also detect a small table at runtime, but only after starting to shuffle the other side of the join.
    """
    return F.broadcast(rows) if rows.count() <= MAX_BROADCAST_ROWS else rows


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have hot keys, to a lookup `table` with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    A table just aggregated by the join keys needs no shuffle, which would leave each hot key in one task.
    Re-deriving a key column forces that shuffle. A small table is still broadcast.
    """
    return rows.join(
        table.withColumn(keys[0], with_pushdown_barrier(F.col(keys[0]))),
        list(keys),
        how,
    )


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    total_rows: int,
) -> DataFrame:
    """Inner join `rows` to a lookup `table`, salting each hot key in proportion to its row count.

    `key_counts` has the `count` of `rows` for each key, summing to `total_rows`. A key is hot only above a fixed
    fraction of that total, which bounds the broadcast list of hot keys. The salt is a hash of `seq`.
    """
    rows_per_salt = max(
        get_min_chunk_rows(rows.sparkSession), -(-total_rows // MAX_RANGES)
    )
    num_salts = F.ceil(F.col("count") / rows_per_salt).alias("_shares")
    hot_keys = F.broadcast(
        key_counts.filter(F.col("count") > rows_per_salt).select(*keys, num_salts)
    )
    left, right = (
        side.join(hot_keys, list(keys), "left").fillna({"_shares": 1})
        for side in (rows, table)
    )
    salted = left.withColumn("_salt", F.pmod(F.xxhash64("seq"), "_shares"))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    return salted.join(replicated.drop("_shares"), [*keys, "_salt"]).drop(
        "_shares", "_salt"
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
    how: str = "inner",
) -> DataFrame:
    """Join on `key` where the right time minus the left time is between `lower` and `upper`, inclusive.

    `time_cols` names the left and right time columns, and `how` is `inner`, `left`, `left_semi` or
    `left_anti`. The time bucket is part of the join key, so a hot key is spread across tasks and
    each row is compared only with rows close in time, rather than with every row of its key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if lower > upper:
        raise ValueError(f"the lower bound {lower} lies above the upper bound {upper}")
    left_time, right_time = time_cols
    if how in ("left_semi", "left_anti"):
        # Spark cannot split skew on the right side of these joins, but deduplicating it leaves the result unchanged.
        right = right.select(key, right_time).distinct()
    # Buckets are at least as wide as the interval, so a right row's matches span at most two of them.
    bucket_width = max(upper - lower, SECOND)
    first_bucket, last_bucket = (
        period_number(shift_timestamp(right_time, -bound), bucket_width)
        for bound in (upper, lower)
    )
    bucketed = right.withColumnRenamed(key, "_key").withColumn(
        "_bucket", F.explode(F.sequence(first_bucket, last_bucket))
    )
    conditions = [
        F.col(key) == F.col("_key"),
        period_number(left_time, bucket_width) == F.col("_bucket"),
        micros_between(left_time, right_time).between(
            to_micros(lower), to_micros(upper)
        ),
    ]
    return left.join(bucketed, conditions, how).drop("_key", "_bucket")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    latest: Column | None = None,
    upcoming: Column | None = None,
) -> DataFrame:
    """Add values from the nearest `right` row with the same key to each `left` row, without a pairwise join.

    Both DataFrames must have `ts` and `seq`. `latest` and `upcoming` are expressions over `right`,
    usually structs that begin with `ts` and a tie-breaker, and become columns of the same names:

    - `latest` is the maximum value among the right rows at or before the left row's time;
    - `upcoming` is the minimum value among the right rows strictly after it.
    """
    values, scans = {}, {}
    for name, value, scan in (
        ("latest", latest, max_before),
        ("upcoming", upcoming, min_after),
    ):
        if value is not None:
            values[name], scans[name] = value, scan(F.col(name))
    right_values = right.withColumns(values).select(
        *keys, "ts", "seq", *values, F.lit(0).alias("_is_probe")
    )
    timeline = left.withColumn("_is_probe", F.lit(1)).unionByName(
        right_values, allowMissingColumns=True
    )
    scanned = OrderedRows.of(timeline, keys, ["ts", "_is_probe", "seq"]).with_scans(
        **scans
    )
    return scanned.rows.filter(F.col("_is_probe") == 1).drop("_is_probe")


def with_version_time(
    events: DataFrame,
    versions: DataFrame,
    time_col: str,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add `time_col`: the latest value of `versions[time_col]` at or before each event's `ts`, or null.

    In the common case of few versions, this is a projection and the events are not shuffled.
    """
    version_times = (
        versions.select(F.unix_micros(time_col).alias("seq")).dropna().distinct()
    )
    collected_times = [time for (time,) in version_times.take(max_broadcast_rows + 1)]
    if len(collected_times) <= max_broadcast_rows:
        steps = np.array(
            [(time, time) for time in sorted(collected_times)], dtype=np.int64
        )
        return with_step_value(
            events, time_col, [F.unix_micros("ts")], steps
        ).withColumn(time_col, F.timestamp_micros(time_col))
    candidates = version_times.withColumn("ts", F.timestamp_micros("seq"))
    return as_of_join(events, candidates, [], latest=F.col("ts")).withColumnRenamed(
        "latest", time_col
    )
