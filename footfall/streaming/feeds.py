"""Streaming ingestion of raw lines: read and parse them for a job, or load all feeds into typed tables."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import utc_day
from footfall.session import cached
from footfall.sinks.outputs import Outputs
from footfall.sources.feeds import (
    FEEDS,
    REJECTED_SCHEMA,
    Feed,
    rejected,
    validate_lines,
)
from footfall.sources.lines import (
    TEXT_PREFIX,
    assign_block_ranges,
    add_file_metadata,
    assign_line_seq,
)
from footfall.sources.tables import FEED_LINES
from footfall.sources.topics import is_kafka_location, lines_from_messages
from footfall.streaming.redelivery import foreach_deduplicated_batch
from footfall.streaming.runtime import LIVE, MicroBatch, TriggerConfig, StreamJob


def foreach_line_batch(
    job: StreamJob,
    lines: str,
    feed_names: Sequence[str],
    batch_fn: Callable[[MicroBatch], None],
    from_topics: bool = False,
) -> None:
    """Call `batch_fn` on each micro-batch of raw lines.

    The source is a Parquet directory, `text:` files, or the topics named in `feed_names`. A text
    file's feed is inferred from its file name prefix, unless only one feed is requested.
    """
    if lines.startswith(TEXT_PREFIX):
        _foreach_text_batch(
            job,
            lines.removeprefix(TEXT_PREFIX),
            feed_names[0] if len(feed_names) == 1 else None,
            batch_fn,
        )
    elif from_topics or is_kafka_location(lines):

        def process_messages(batch: MicroBatch) -> None:
            batch_fn(replace(batch, rows=lines_from_messages(batch.rows)))

        foreach_deduplicated_batch(job, lines, feed_names, process_messages)
    else:
        job.for_each_batch_to_end(job.read_table(lines, FEED_LINES.schema), batch_fn)


def foreach_parsed_batch(
    job: StreamJob,
    lines: str,
    feeds: Sequence[Feed],
    batch_fn: Callable[..., None],
    keep: Sequence[str] = (),
) -> None:
    """Call `batch_fn` with each micro-batch and one parsed DataFrame per feed in `feeds`.

    The raw line columns listed in `keep` are retained. Malformed lines are written to `quarantine`.
    """

    def parse_batch(batch: MicroBatch) -> None:
        with ExitStack() as stack:
            validated_dfs = [
                stack.enter_context(cached(feed.check(batch.rows))) for feed in feeds
            ]
            batch.outputs.write(
                "quarantine", reduce(DataFrame.union, map(rejected, validated_dfs))
            )
            batch_fn(
                batch,
                *(feed.accepted(df, *keep) for feed, df in zip(feeds, validated_dfs))
            )

    foreach_line_batch(job, lines, [feed.name for feed in feeds], parse_batch)


def stream_feeds(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    from_topics: bool = False,
    pace: TriggerConfig = LIVE
) -> DataFrame:
    """Stream raw lines into one typed table per feed, and malformed lines into `quarantine`.

    The source is a Parquet directory, `text:` files, or topics named after the feeds. The other
    streaming jobs can use the typed tables as input. Returns a summary of the loaded data.
    """
    job = StreamJob(spark, output, pace)
    foreach_line_batch(job, lines, list(FEEDS), _write_tables, from_topics)
    return summarise_load(job.outputs)


def summarise_load(outputs: Outputs) -> DataFrame:
    """Return the line count and time range per feed and UTC date. Quarantined lines have a null date."""
    parsed_dfs = [
        outputs.read(name, feed.schema).select(F.lit(name).alias("feed"), "ts")
        for name, feed in FEEDS.items()
    ]
    quarantined_df = outputs.read("quarantine", REJECTED_SCHEMA).select(
        "feed", F.lit(None).cast("timestamp")
    )
    return (
        reduce(DataFrame.union, [*parsed_dfs, quarantined_df])
        .groupBy("feed", utc_day("ts"))
        .agg(
            F.count("*").alias("line_count"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def _write_tables(batch: MicroBatch) -> None:
    parsed_by_feed = {name: feed.parse(batch.rows) for name, feed in FEEDS.items()}
    batch.outputs.write_all(
        {**parsed_by_feed, "quarantine": rejected(validate_lines(batch.rows))}
    )


def _foreach_text_batch(
    job: StreamJob,
    path: str,
    feed_name: str | None,
    batch_fn: Callable[[MicroBatch], None],
) -> None:
    """Call `batch_fn` on each micro-batch of text lines, after assigning `seq`.

    Each batch's block ranges start where the previous batch's ended, keeping `seq` unique and increasing.
    """
    end_block_state = job.carried("layout_end", "end_block bigint")

    def process_batch(batch: MicroBatch) -> None:
        (start_block,) = end_block_state.read(before=batch.id).first() or (0,)
        with cached(assign_block_ranges(batch.rows, start_block)) as files_df, cached(
            assign_line_seq(batch.rows, files_df)
        ) as lines_df:
            batch_fn(replace(batch, rows=lines_df))
            end_block = F.coalesce(F.max("end_block"), F.lit(start_block)).alias(
                "end_block"
            )
            end_block_state.replace(files_df.agg(end_block), batch.id)

    job.for_each_batch_to_end(
        add_file_metadata(job.read_text(path), feed_name), process_batch
    )
