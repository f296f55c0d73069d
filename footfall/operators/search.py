"""Step function lookups by binary search, without a shuffle and within Spark's generated code.

A step function is a sorted table of 64-bit integers. Each row holds a key of one or more integers,
followed by the value that applies from that key up to the next.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.evaluation import with_pushdown_barrier

# Maximum number of integers in a step function, which limits the broadcast to 64 MiB.
MAX_BROADCAST_VALUES = 2**23

_STEPS_PER_PAGE = 2**7 - 1


def with_step_value(
    df: DataFrame, name: str, search_key: Sequence[Column], steps: np.ndarray
) -> DataFrame:
    """Add the column `name` with the value of the last step at or before each row's `search_key`, or null.

    A single page of steps is embedded as a literal. Multiple pages are broadcast, and each row finds
    its page by recursively searching an index with one step per page.
    """
    if steps.size > MAX_BROADCAST_VALUES:
        raise ValueError(
            f"a step function holds at most {MAX_BROADCAST_VALUES} numbers, got {steps.size}"
        )
    key_cols = {f"_sought_{index}": column for index, column in enumerate(search_key)}
    return (
        _add_search_value(df.withColumns(key_cols), list(key_cols), steps)
        .withColumnRenamed("_found", name)
        .drop(*key_cols)
    )


def _add_search_value(
    df: DataFrame, key_cols: Sequence[str], steps: np.ndarray
) -> DataFrame:
    """Look up each row's step value and add it as `_found`."""
    if len(steps) <= _STEPS_PER_PAGE:
        # Spark constant-folds this into a literal; building it from JSON takes one call regardless of length.
        page = F.from_json(F.lit(json.dumps(steps.ravel().tolist())), "array<bigint>")
        return _binary_search_page(df, key_cols, page, len(steps))
    page_starts = np.arange(0, len(steps), _STEPS_PER_PAGE)
    page_arrays = pa.ListArray.from_arrays(
        np.append(page_starts, len(steps)) * steps.shape[1], steps.ravel()
    )
    pages = df.sparkSession.createDataFrame(
        pa.table({"_found": page_starts, "_page": page_arrays})
    )
    indexed = _add_search_value(
        df, key_cols, np.column_stack([steps[page_starts, :-1], page_starts])
    )
    joined = indexed.join(F.broadcast(pages), "_found", "left")
    return _binary_search_page(
        joined, key_cols, F.col("_page"), _STEPS_PER_PAGE
    ).select(*indexed.columns)


def _binary_search_page(
    df: DataFrame, key_cols: Sequence[str], page: Column, num_steps: int
) -> DataFrame:
    """Binary search up to `num_steps` steps, stored in row-major order in the flat array `page`."""
    stride = len(key_cols) + 1
    offset = F.col("_found")
    df = df.withColumn("_found", F.lit(-stride))
    for power in reversed(range(num_steps.bit_length())):
        probe = offset + stride * 2**power
        is_at_or_before = F.get(page, probe + stride - 2) <= F.col(key_cols[-1])
        for index in reversed(range(len(key_cols) - 1)):
            step_key = F.get(page, probe + index)
            row_key = F.col(key_cols[index])
            is_at_or_before = (step_key < row_key) | (
                (step_key == row_key) & is_at_or_before
            )
        df = df.withColumn("_found", F.when(is_at_or_before, probe).otherwise(offset))
    # Without the barrier, a filter or join on the result makes the optimiser inline each iteration into the next.
    return df.withColumn(
        "_found", with_pushdown_barrier(F.get(page, offset + stride - 1))
    )
