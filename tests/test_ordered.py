"""Test that window functions over chunked keys match a sequential per-key scan and spread hot keys across tasks."""

import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.operators.ordered import (
    OrderedRows,
    max_before,
    min_after,
    min_before,
    sum_before,
)
from footfall.operators.sequences import (
    running_count_with_idle_reset,
    first_n_events,
    match_one_to_one,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows, setting

SCHEMA = "key string, ts timestamp, seq bigint, side int, value bigint"


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return skewed events: two hot keys (one null) with many tied timestamps, plus a few rare keys."""
    rng = random.Random(3)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghij")
    rows = [
        (
            rng.choice(keys),
            rng.randrange(-50, 300),
            seq,
            rng.randrange(2),
            rng.choice([None] * 20 + [seq]),
        )
        for seq in rng.sample(range(-1000, 1000), 600)
    ]
    return rows + [("alone", 5, 5000, 0, 1)]


def group_sorted_events(events: list[tuple]) -> list[list[tuple]]:
    by_key = defaultdict(list)
    for event in sorted(events, key=lambda event: event[1:3]):
        by_key[event[0]].append(event)
    return list(by_key.values())


@pytest.fixture(params=["whole", "cut", "cut at every row"])
def ordered(request, spark, events) -> OrderedRows:
    if request.param != "whole":
        request.getfixturevalue("tiny_pieces")
    df = create_df(spark, SCHEMA, events)
    ordered_rows = OrderedRows.of(df, ["key"])
    assert bool(ordered_rows.cuts) == (request.param != "whole")
    if request.param == "cut at every row":
        split_points = collect_sorted_rows(
            df.select(F.xxhash64("key"), F.unix_micros("ts"), "seq")
        )
        return replace(ordered_rows, cuts=tuple(split_points)).for_subset(df)
    return ordered_rows


def test_scans_match_sequential_aggregates(ordered, events):
    value = F.col("value")
    scanned = ordered.with_scans(
        high=max_before(value), low=min_before(value), ahead=min_after(value)
    )
    expected = []
    for rows in group_sorted_events(events):
        for index, row in enumerate(rows):
            preceding = [other[4] for other in rows[:index] if other[4] is not None]
            following = [
                other[4] for other in rows[index + 1 :] if other[4] is not None
            ]
            extremes = (
                max(preceding, default=None),
                min(preceding, default=None),
                min(following, default=None),
            )
            expected.append((*row, *extremes, sum(preceding)))
    assert_same_rows(
        collect_sorted_rows(scanned.with_scans(total=sum_before(value)).rows), expected
    )


def test_neighbours_match_lag_and_lead(ordered, events):
    offsets = {"far_back": -3, "previous": -1, "far_ahead": 2}
    result_df = ordered.with_neighbours(["seq"], **offsets).rows
    expected = [
        (
            row[2],
            *[
                rows[index + offset][2] if 0 <= index + offset < len(rows) else None
                for offset in offsets.values()
            ],
        )
        for rows in group_sorted_events(events)
        for index, row in enumerate(rows)
    ]
    assert_same_rows(
        collect_sorted_rows(
            result_df.select(
                "seq", *[F.col(name)["seq"].alias(name) for name in offsets]
            )
        ),
        expected,
    )


def test_hot_key_with_single_timestamp_is_spread_across_partitions(spark):
    skewed_df = spark.range(400_000).select(
        F.lit("hot").alias("key"),
        F.timestamp_seconds(F.lit(0)).alias("ts"),
        F.col("id").alias("seq"),
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with setting(spark, "spark.footfall.minPieceRows", "10000"):
            counts_df = (
                OrderedRows.of(skewed_df, ["key"])
                .with_scans(earlier=sum_before(F.lit(1)))
                .rows
            )
        partition_stats = counts_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count_if(F.col("earlier") != F.col("seq"))
        )
        _, partition_sizes, mismatch_counts = zip(*partition_stats.collect())
    assert sum(mismatch_counts) == 0
    assert max(partition_sizes) < 400_000 * 0.4


def test_running_count_resets_after_idle_gap(spark, tiny_pieces, events):
    expected = []
    for rows in group_sorted_events(events):
        count = 0
        for index, row in enumerate(rows):
            count = count + 1 if index and row[1] - rows[index - 1][1] < 5 else 1
            expected.append((row[2], count))
    counts_df = running_count_with_idle_reset(
        create_df(spark, SCHEMA, events), ["key"], 5 * SECOND
    )
    assert_same_rows(collect_sorted_rows(counts_df, "seq", "cnt"), expected)


def test_one_to_one_matching_equals_sequential_scan_with_one_pending_event(
    spark, tiny_pieces, events
):
    expected_pairs = []
    for rows in group_sorted_events(events):
        pending = None
        for row in rows:
            if pending and pending[3] != row[3] and row[1] - pending[1] <= 2:
                expected_pairs.append((pending[2], row[2]))
                pending = None
            else:
                pending = row
    result_df = match_one_to_one(
        create_df(spark, SCHEMA, events), ["key"], ["ts", "seq"], 2 * SECOND
    )
    actual = collect_sorted_rows(
        result_df.select(F.col("partner.seq").alias("partner"), "seq", "is_single")
    )
    assert_same_rows([row[:2] for row in actual if row[0] is not None], expected_pairs)
    matched_seqs = {seq for pair in expected_pairs for seq in pair}
    assert all(is_single == (seq not in matched_seqs) for _, seq, is_single in actual)


@pytest.mark.parametrize("largest_map_side_limit", ["1000", "2"])
def test_first_n_events_per_key(spark, tiny_pieces, events, largest_map_side_limit):
    with setting(
        spark, "spark.sql.optimizer.windowGroupLimitThreshold", largest_map_side_limit
    ):
        actual = collect_sorted_rows(
            first_n_events(create_df(spark, SCHEMA, events), ["key"], 50), "seq", "rank"
        )
    assert_same_rows(
        actual,
        [
            (row[2], rank)
            for rows in group_sorted_events(events)
            for rank, row in enumerate(rows[:50], 1)
        ],
    )
