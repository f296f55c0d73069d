"""Corpus table definitions and column expressions for text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.cluster import store_bucketed, stored
from footfall.sources.tables import Table
from footfall.storage import ScratchTable

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")

# Words are delimited by ASCII whitespace: space, and tab through carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: `doc_id` and `quality` (1 or 0)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def content_digest(content: Column) -> Column:
    """Return the SHA-256 digest of a text. Unlike an id, it is never null and never shared by different texts."""
    return F.unhex(F.sha2(content, 256))


def total_bytes(column: str) -> Column:
    return F.coalesce(F.sum(F.octet_length(column)), F.lit(0))


def deduplicate_texts(docs: DataFrame, in_buckets: bool = False) -> ScratchTable:
    """Store each distinct `text` with its `digest`, number of `copies`, minimum `doc_id` and a generated `text_id`.

    Duplicates are aggregated map-side, so a group of any size shuffles one row per task. The total text size
    is recorded as the `bytes` metric. With `in_buckets`, joins on `digest` do not reshuffle the texts.
    """
    grouped = docs.groupBy(content_digest(F.col("text")).alias("digest"))
    deduped_df = grouped.agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
    )
    texts_df = deduped_df.withColumn("text_id", F.monotonically_increasing_id())
    text_bytes = total_bytes("text")
    return (
        store_bucketed(texts_df, "texts", "digest", bytes=text_bytes)
        if in_buckets
        else stored(texts_df, "texts", bytes=text_bytes)
    )
