"""Tumbling-window counts and bitmap-based distinct counts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.hashing import salt
from footfall.functions.numbers import floor_div
from footfall.functions.time import window_end

_WORD_BITS = 64


def tumbling_counts(
    events: DataFrame, window_size: timedelta, keys: Sequence[str] = ()
) -> DataFrame:
    """Count events per key and tumbling window of `ts`, returning `window_end`, the keys and `cnt`."""
    return events.groupBy(window_end("ts", window_size), *keys).agg(
        F.count("*").alias("cnt")
    )


def salted_counts(
    events: DataFrame, window_size: timedelta, num_buckets: int
) -> DataFrame:
    """Count each window's events in `num_buckets` salt buckets, then merge the partial counts.

    Every non-empty window has one row per bucket, including empty buckets: `window_end`, `salt`, `cnt`
    and the window's `total`. The salt depends only on `seq`, so no user or item can skew it.
    """
    partial_counts = tumbling_counts(
        events.withColumn("salt", salt("seq", num_buckets)), window_size, ["salt"]
    )
    merged = partial_counts.groupBy("window_end").agg(
        F.map_from_entries(F.collect_list(F.struct("salt", "cnt"))).alias("shares"),
        F.sum("cnt").alias("total"),
    )
    return merged.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    ).select(
        "window_end",
        "salt",
        F.coalesce(F.try_element_at("shares", "salt"), F.lit(0)).alias("cnt"),
        "total",
    )


def word_and_bit(offset: Column) -> dict[str, Column]:
    """Map a bit `offset` to its `word_number` and a 64-bit mask, `word`, with only that bit set.

    Bitmaps are stored as one row per non-zero word, so they are compact when sparse, bounded in
    size, and distributed across tasks.
    """
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (offset % _WORD_BITS).cast("int")
    )
    return {"word_number": floor_div(offset, _WORD_BITS), "word": mask}


def merge_words(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one bitmap per group by taking the bitwise OR of `word` for each `word_number`."""
    return words.groupBy(*keys, "word_number").agg(F.bit_or("word").alias("word"))


def count_set_bits(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bitmap of the `offset` values in each group, and return its `set_bits` and `row_count`."""
    words = (
        df.withColumns(word_and_bit(F.col("offset")))
        .groupBy(*keys, "word_number")
        .agg(F.bit_or("word").alias("word"), F.count("*").alias("row_count"))
    )
    return words.groupBy(*keys).agg(
        F.sum(F.bit_count("word")).alias("set_bits"),
        F.sum("row_count").alias("row_count"),
    )
