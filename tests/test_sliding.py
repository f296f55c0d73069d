"""Test that sliding window counts and rankings match a brute-force count of every event in each of its windows."""

import random
import re
from collections import Counter, defaultdict

import pytest

from footfall.functions.time import SECOND
from footfall.operators.sliding import (
    SlidingWindows,
    count_by_span,
    sliding_counts,
    sliding_top_n,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows

parametrize_windows = pytest.mark.parametrize(
    ("size", "slide"), [(60, 5), (10, 10), (17, 5)]
)


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    """Return events with steady keys that often tie, a long tail, and one key that briefly spikes to the top."""
    rng = random.Random(5)
    steady_events = [
        (min(rng.randrange(30), rng.randrange(30)), rng.randrange(-400, 800) / 4)
        for _ in range(1500)
    ]
    return [*steady_events, *[(99, 100)] * 50, (1, 10**6)]


def brute_force_window_counts(events: list[tuple], size: int, slide: int) -> Counter:
    return Counter(
        (end, key)
        for key, ts in events
        for end in range(int(ts // slide) * slide, int(ts) + size + slide, slide)
        if end - size <= ts < end
    )


def compute_span_counts(spark, events, windows):
    return count_by_span(
        windows.with_span(create_df(spark, "key int, ts timestamp", events)), ["key"]
    )


@parametrize_windows
def test_sliding_counts_match_brute_force(spark, events, size, slide):
    windows = SlidingWindows(size * SECOND, slide * SECOND)
    counts = sliding_counts(
        compute_span_counts(spark, events, windows), ["key"], windows
    )
    assert_same_rows(
        collect_sorted_rows(counts),
        [
            (*window_key, n)
            for window_key, n in brute_force_window_counts(events, size, slide).items()
        ],
    )


@parametrize_windows
def test_counts_null_keys_and_duplicates_across_block_boundaries(spark, size, slide):
    events = [(key, ts) for key in (None, 1, 1) for ts in range(-2100, 2100, 7)]
    windows = SlidingWindows(size * SECOND, slide * SECOND)
    counts = sliding_counts(
        compute_span_counts(spark, events, windows), ["key"], windows
    )
    assert_same_rows(
        collect_sorted_rows(counts),
        [
            (*window_key, n)
            for window_key, n in brute_force_window_counts(events, size, slide).items()
        ],
    )
    assert sliding_counts(
        compute_span_counts(spark, [], windows), ["key"], windows
    ).isEmpty()


def test_shuffle_size_stays_close_to_distinct_span_count(spark, capsys):
    distinct_events = [(key, ts) for key in range(3) for ts in range(0, 10_000, 35)]
    windows = SlidingWindows(60 * SECOND, 5 * SECOND)
    counts = sliding_counts(
        compute_span_counts(spark, [*sorted(distinct_events * 10), (1, None)], windows),
        ["key"],
        windows,
    )
    assert (
        sum(row.cnt for row in counts.collect())
        == 10 * len(distinct_events) * windows.overlap
    )
    counts.explain("formatted")
    shuffle_row_counts = map(
        float,
        re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out),
    )
    assert len(distinct_events) <= max(shuffle_row_counts) < 1.2 * len(distinct_events)


@parametrize_windows
@pytest.mark.parametrize("top", [1, 4, 100])
def test_pruning_preserves_top_n_ranking(spark, events, size, slide, top):
    by_window = defaultdict(list)
    for (end, key), count in brute_force_window_counts(events, size, slide).items():
        by_window[end].append((-count, key))
    expected = [
        (end, rank, key, -negated_count)
        for end, entries in by_window.items()
        for rank, (negated_count, key) in enumerate(sorted(entries)[:top], 1)
    ]
    windows = SlidingWindows(size * SECOND, slide * SECOND)
    assert_same_rows(
        collect_sorted_rows(
            sliding_top_n(
                compute_span_counts(spark, events, windows), "key", windows, top
            )
        ),
        expected,
    )


@pytest.mark.parametrize(("size", "slide"), [(5, 0), (5, 6), (-5, -5)])
def test_rejects_invalid_window_size_or_slide(size, slide):
    with pytest.raises(ValueError, match="slide"):
        SlidingWindows(size * SECOND, slide * SECOND)
