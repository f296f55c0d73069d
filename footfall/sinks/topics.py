"""Sink for publishing raw lines to message topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.topics import is_kafka_location, kafka_options


def to_kafka_records(lines: DataFrame, topic: str | None = None) -> DataFrame:
    """Convert lines to the Kafka sink schema. The key is null and the topic defaults to the feed name."""
    return lines.select(
        "seq",
        (F.col("feed") if topic is None else F.lit(topic)).alias("topic"),
        F.lit(None).cast("string").alias("key"),
        F.col("line").alias("value"),
    )


def send_records(records: DataFrame, location: str) -> None:
    """Append records to their topics in parallel from the executors, with at-least-once delivery."""
    if is_kafka_location(location):
        records.drop("seq").write.format("kafka").options(
            **kafka_options(location)
        ).save()
        return
    messages = records.select(
        "seq",
        F.lit(0).alias("shard_no"),
        F.col("seq").alias("offset_no"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        F.current_timestamp().alias("arrived_at"),
        "topic",
    )
    messages.write.mode("append").parquet(location)
