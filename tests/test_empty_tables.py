"""Tests that every query returns an empty result, rather than failing, on empty input tables."""

import pytest

from footfall.cli import discover_queries
from tests.odd_shop import write_table


@pytest.fixture(scope="module")
def empty_dir(odd_shop, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty_shop"))
    for table in odd_shop:
        write_table(table, [], table.path(data_dir))
    return data_dir


@pytest.mark.parametrize("query", discover_queries().values())
def test_empty_input_returns_empty_result(spark, few_partitions, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
