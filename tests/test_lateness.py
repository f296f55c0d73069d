"""Tests for a feed's high-water mark and the step function lookup that assigns it to rows."""

import random
from bisect import bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.lateness import with_high_water_mark
from footfall.operators.search import with_step_value
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("length", [0, 1, 127, 128, 129, 20_000])
def test_step_lookup_with_single_page_and_multilevel_index(spark, length):
    rng = random.Random(length)
    positions = sorted(
        divmod(number, 1000) for number in rng.sample(range(-30_000, 30_000), length)
    )
    steps = np.array(
        [(*position, value) for value, position in enumerate(positions, 1)],
        dtype=np.int64,
    )
    lookup_keys = sorted(
        {divmod(rng.randrange(-31_000, 31_000), 1000) for _ in range(2000)}
        | {*positions[::64]}
    )
    keys_df = create_df(spark, "high bigint, low bigint", lookup_keys)
    result_df = with_step_value(keys_df, "value", [F.col("high"), F.col("low")], steps)
    assert collect_sorted_rows(result_df) == [
        (*position, bisect_right(positions, position) or None)
        for position in lookup_keys
    ]


@pytest.mark.parametrize(("rows_per_second", "is_shuffled"), [(1, True), (40, False)])
def test_high_water_mark_at_low_and_high_event_rates(
    spark, capsys, rows_per_second, is_shuffled
):
    rng = random.Random(6)
    arrival_seqs = [-(2**63), *sorted(rng.sample(range(10**12), 12_000)), 2**63 - 1]
    event_times = [
        rng.choice([None, *[index // rows_per_second - lag for lag in range(9)]])
        for index in range(12_000)
    ]
    expected, high_water_mark = [], None
    for seq, ts in zip(arrival_seqs, [None, *event_times, 10**6]):
        expected.append((seq, ts, high_water_mark))
        high_water_mark = max(
            (time for time in (high_water_mark, ts) if time is not None), default=None
        )
    result_df = with_high_water_mark(
        create_df(spark, "seq bigint, ts timestamp", expected)
    )
    assert collect_sorted_rows(result_df) == expected
    result_df.explain()
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == is_shuffled
