"""Deduplicated topic consumption: each message is processed once and has a unique sequence number."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.session import cached
from footfall.sources.topics import is_kafka_location, messages_from_kafka
from footfall.streaming.runtime import MicroBatch, StreamJob

# Number of offsets that fit in one Spark bitmap.
_OFFSETS_PER_PAGE = 32_768
_PAGE_KEY_COLUMNS = ["topic", "shard_no", "page"]
_SEEN_OFFSETS_SCHEMA = "topic string, shard_no int, page bigint, offsets binary, last_seq bigint, last_arrival timestamp"


def foreach_deduplicated_batch(
    job: StreamJob,
    broker: str,
    topics: Sequence[str],
    batch_fn: Callable[[MicroBatch], None],
) -> None:
    """Call `batch_fn` on each micro-batch from `topics`, keeping only the first delivery of each message."""
    if is_kafka_location(broker):
        foreach_kafka_batch(job, job.read_kafka(broker, topics), batch_fn)
    else:
        _deduplicate_messages(job, job.read_topic_folder(broker, topics), batch_fn)


def foreach_kafka_batch(
    job: StreamJob, records_df: DataFrame, batch_fn: Callable[[MicroBatch], None]
) -> None:
    """Call `batch_fn` on each micro-batch of Kafka messages, continuing `seq` across batches.

    Spark reads each Kafka offset once, so no deduplication state is needed.
    """
    next_seq_state = job.carried("next_seq", "seq bigint")

    def process_batch(batch: MicroBatch) -> None:
        (start_seq,) = next_seq_state.read(before=batch.id).first() or (0,)
        with cached(messages_from_kafka(batch.rows, start_seq)) as messages_df:
            batch_fn(replace(batch, rows=messages_df))
        next_seq_state.replace(
            batch.rows.agg((F.count("*") + start_seq).alias("seq")), batch.id
        )

    job.for_each_batch_to_end(records_df, process_batch)


def _deduplicate_messages(
    job: StreamJob, messages_df: DataFrame, batch_fn: Callable[[MicroBatch], None]
) -> None:
    """Deduplicate messages by tracking each shard's seen offsets, in one bitmap row per page of 32,768.

    Watermark-based deduplication would drop messages from a shard that lags too far behind. A message
    newer than everything in its page is not a duplicate even if its offset was seen before: it means
    the shard's offsets were reset.
    """
    seen_offsets_state = job.carried(
        "seen_offsets", _SEEN_OFFSETS_SCHEMA, _PAGE_KEY_COLUMNS
    )
    bit_position = F.pmod("offset_no", F.lit(_OFFSETS_PER_PAGE)).cast("int")
    bitmap_byte = F.conv(
        F.hex(F.substring("offsets", F.shiftright(bit_position, 3) + 1, 1)), 16, 10
    ).cast("int")
    is_old = (F.col("seq") <= F.col("last_seq")) & (
        F.col("arrived_at") <= F.col("last_arrival")
    )
    is_duplicate = ((F.getbit(bitmap_byte, bit_position % 8) == 1) & is_old).eqNullSafe(
        True
    )

    def process_batch(batch: MicroBatch) -> None:
        paged_df = batch.rows.withColumn(
            "page", floor_div(F.col("offset_no"), _OFFSETS_PER_PAGE)
        )
        seen_offsets_df = seen_offsets_state.read(before=batch.id, matching=paged_df)
        with cached(
            paged_df.distinct()
            .join(seen_offsets_df, _PAGE_KEY_COLUMNS, "left")
            .filter(~is_duplicate)
            .select(messages_df.columns)
        ) as deduplicated_df:
            batch_fn(replace(batch, rows=deduplicated_df))
        batch_offsets_df = paged_df.groupBy(*_PAGE_KEY_COLUMNS).agg(
            F.bitmap_construct_agg(bit_position), F.max("seq"), F.max("arrived_at")
        )
        max_exprs = [F.max(name).alias(name) for name in ("last_seq", "last_arrival")]
        merged_df = (
            seen_offsets_df.union(batch_offsets_df)
            .groupBy(*_PAGE_KEY_COLUMNS)
            .agg(F.bitmap_or_agg("offsets").alias("offsets"), *max_exprs)
        )
        seen_offsets_state.upsert(merged_df, batch.id)

    job.for_each_batch_to_end(messages_df, process_batch)
