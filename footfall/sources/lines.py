"""Readers for raw lines stored in a Parquet table or in text files.

In both cases, each line has an arrival sequence number `seq`, a `feed` and a `file_name`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.operators.joins import broadcast_if_small
from footfall.session import get_min_split_bytes
from footfall.sources.tables import FEED_LINES

TEXT_PREFIX = "text:"

# `monotonically_increasing_id` stores the row index within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def arrival_partition_columns(location: str) -> list[str]:
    """Return the partition columns within which `seq` reflects the true arrival order for `location`.

    Multiple collectors write text files concurrently, so lateness is only defined within a single file.
    """
    return ["file_name"] if location.startswith(TEXT_PREFIX) else []


def read_lines(
    spark: SparkSession, location: str, feed: str | None = None, after_seq: int = -1
) -> DataFrame:
    """Read the raw lines of one feed, or of all feeds.

    `location` is a Parquet table of lines, or `text:` followed by a file, directory or glob. Text
    files are assigned to `feed`, which defaults to the file name prefix before the first `-` or `.`.
    Their lines are numbered in file path order, with `seq` values greater than `after_seq`.
    """
    if not location.startswith(TEXT_PREFIX):
        lines = spark.read.schema(FEED_LINES.schema).parquet(location)
        return lines if feed is None else lines.filter(F.col("feed") == feed)
    path = location.removeprefix(TEXT_PREFIX)
    files = spark.read.format("binaryFile").load(path).select(*_file_metadata_columns())
    return assign_line_seq(
        add_file_metadata(spark.read.text(path), feed),
        assign_block_ranges(files, after_seq // _ROWS_PER_TASK + 1),
    )


def add_file_metadata(text_df: DataFrame, feed: str | None = None) -> DataFrame:
    """Add the feed, file metadata and the split's starting block to each row of a batch or streaming text scan."""
    feed_col = (
        F.regexp_extract("_metadata.file_name", r"\A[^-.]*", 0)
        if feed is None
        else F.lit(feed)
    )
    block = floor_div(
        F.col("_metadata.file_block_start"), get_min_split_bytes(text_df.sparkSession)
    )
    return text_df.select(
        feed_col.alias("feed"),
        *_file_metadata_columns(),
        block.alias("block"),
        F.col("value").alias("line")
    )


def assign_block_ranges(files: DataFrame, start_block: int = 0) -> DataFrame:
    """Assign each file a block range [`first_block`, `end_block`), in file name order.

    The block size is the session's minimum split size, so no two splits start in the same block.
    The file names are sorted in a single task, which is safe because Spark already lists them on the driver.
    """
    num_blocks = (
        floor_div(F.col("file_size"), get_min_split_bytes(files.sparkSession)) + 1
    )
    end_block = F.sum(num_blocks).over(Window.orderBy("file_name")) + start_block
    distinct_files = files.select("file_name", "file_size").distinct()
    return distinct_files.select(
        "file_name",
        (end_block - num_blocks).alias("first_block"),
        end_block.alias("end_block"),
    )


def assign_line_seq(lines: DataFrame, block_ranges: DataFrame) -> DataFrame:
    """Assign lines from `add_file_metadata` a `seq` that increases within and across files.

    `seq` combines the starting block of the line's split with the line's row index within its task,
    so each task numbers its own lines without a shuffle.
    """
    indexed = lines.withColumn(
        "place", F.monotonically_increasing_id() % _ROWS_PER_TASK
    )
    seq = (F.col("first_block") + F.col("block")) * _ROWS_PER_TASK + F.col("place")
    return indexed.join(broadcast_if_small(block_ranges), "file_name").select(
        seq.alias("seq"), "feed", "file_name", "line"
    )


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
    ]
