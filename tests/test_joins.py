"""Tests that temporal joins match brute-force results and that lookup joins split skewed keys."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.operators.joins import (
    as_of_join,
    interval_join,
    look_up,
    salted_lookup_join,
    with_version_time,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows, setting

SCHEMA = "key string, ts timestamp, seq bigint"


def generate_events(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice(["hot", "hot", "a", "b", None]), rng.randrange(-100, 300) / 2, seq)
        for seq in range(200)
    ]


@pytest.mark.parametrize(
    ("lower", "upper"), [(-3, 5), (0, 0), (2, 4), (-9, -1), (-0.5, 0)]
)
def test_interval_join(spark, lower, upper):
    left = generate_events(1)
    right = generate_events(2)
    expected_pairs = [
        (a[2], b[2])
        for a in left
        for b in right
        if a[0] and a[0] == b[0] and lower <= b[1] - a[1] <= upper
    ]
    input_dfs = create_df(spark, SCHEMA, left), create_df(spark, SCHEMA, right).toDF(
        "key", "right_ts", "right_seq"
    )
    join_args = *input_dfs, "key", ("ts", "right_ts"), lower * SECOND, upper * SECOND
    assert_same_rows(
        collect_sorted_rows(interval_join(*join_args), "seq", "right_seq"),
        expected_pairs,
    )
    expected_unmatched = [
        (seq,) for _, _, seq in left if seq not in dict(expected_pairs)
    ]
    assert_same_rows(
        collect_sorted_rows(interval_join(*join_args, how="left_anti"), "seq"),
        expected_unmatched,
    )


def test_as_of_join(spark, tiny_pieces):
    probes = generate_events(3)
    candidates = generate_events(4)
    expected = []
    for key, ts, seq in probes:
        key_matches = [candidate[1:] for candidate in candidates if candidate[0] == key]
        previous_match = max(
            (match for match in key_matches if match[0] <= ts), default=(None, None)
        )
        next_match = min(
            (match for match in key_matches if match[0] > ts), default=(None, None)
        )
        expected.append((seq, previous_match[1], next_match[1]))
    value_col = F.struct("ts", "seq")
    input_dfs = create_df(spark, SCHEMA, probes), create_df(spark, SCHEMA, candidates)
    joined_df = as_of_join(*input_dfs, ["key"], latest=value_col, upcoming=value_col)
    assert_same_rows(
        collect_sorted_rows(
            joined_df.selectExpr(
                "seq", "latest.seq AS earlier", "upcoming.seq AS later"
            )
        ),
        expected,
    )


@pytest.mark.parametrize("max_broadcast", [10_000, 0])
@pytest.mark.parametrize(
    "versions", [[], [7], [-20, 0, 0, 7.5], [step / 32 for step in range(5000)]]
)
def test_version_time_with_broadcast_and_shuffle(spark, versions, max_broadcast):
    events = generate_events(5)
    versions_df = create_df(
        spark, "valid_from timestamp", [(version,) for version in versions]
    )
    result_df = with_version_time(
        create_df(spark, SCHEMA, events), versions_df, "valid_from", max_broadcast
    )
    expected = [
        (seq, max((version for version in versions if version <= ts), default=None))
        for _, ts, seq in events
    ]
    assert_same_rows(collect_sorted_rows(result_df, "seq", "valid_from"), expected)
    assert result_df.filter("valid_from IS NOT NULL").count() == sum(
        valid_from is not None for _, valid_from in expected
    )


@pytest.mark.parametrize(
    ("join", "is_split"), [(look_up, True), (lambda df, *args: df.join(*args), False)]
)
def test_lookup_splits_skewed_key_unlike_plain_join(spark, join, is_split):
    skewed_df = spark.range(0, 300_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS filling"
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"),
    ):
        joined_df = join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("count"), F.max("filling"))
            .collect()
        )
    _, partition_sizes, max_key_counts, _ = zip(*partition_stats)
    assert (sum(partition_sizes), max(max_key_counts)) == (300_000, 150_000)
    assert (max(partition_sizes) < 60_000) == is_split


def test_salted_lookup_join_distributes_skewed_key_without_aqe(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, id % 99, 0) AS key", "id AS seq"
    )
    lookup_df = spark.range(90).selectExpr("id AS key", "-id AS value")
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.footfall.minPieceRows", "500"),
    ):
        joined_df = salted_lookup_join(
            skewed_df, lookup_df, ["key"], skewed_df.groupBy("key").count(), 30_000
        )
        actual = collect_sorted_rows(
            joined_df.select("seq", "value", F.spark_partition_id())
        )
    assert [row[:2] for row in actual] == [
        (seq, -key)
        for seq, key in collect_sorted_rows(skewed_df, "seq", "key")
        if key < 90
    ]
    assert max(
        Counter(partition_id for _, _, partition_id in actual).values()
    ) < 0.3 * len(actual)
