"""Readers for message topics on a Kafka cluster or in a Parquet directory that emulates one.

A location is either `kafka:` followed by the bootstrap servers, or a directory path. Kafka requires
the `spark-sql-kafka` package. Extra connector options follow a `#` in query string format, for
example `kafka:broker:9092#kafka.group.id=reports&maxOffsetsPerTrigger=1000000`.
"""

from collections.abc import Sequence
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.ordered import OrderedRows, sum_before
from footfall.sources.tables import TOPIC_MESSAGES
from footfall.storage import materialise

KAFKA_PREFIX = "kafka:"


def is_kafka_location(location: str) -> bool:
    return location.startswith(KAFKA_PREFIX)


def kafka_options(location: str, topics: Sequence[str] = ()) -> dict[str, str]:
    """Build the connector options for writing to a Kafka location, or for reading `topics` from it."""
    servers, _, query_string = location.removeprefix(KAFKA_PREFIX).partition("#")
    read_options = (
        {"subscribe": ",".join(topics), "startingOffsets": "earliest"} if topics else {}
    )
    return {
        "kafka.bootstrap.servers": servers,
        **read_options,
        **dict(parse_qsl(query_string)),
    }


def messages_from_kafka(records: DataFrame, start_seq: int = 0) -> DataFrame:
    """Convert a batch of Kafka records to the `TOPIC_MESSAGES` schema.

    Kafka has no global sequence number, and timestamp, topic, partition and offset do not fit in one bigint.
    Records are therefore numbered from `start_seq` in that sort order, which makes `seq` unique.
    """
    hashed = records.withColumn("topic_hash", F.xxhash64("topic"))
    ordered = OrderedRows.of(
        hashed, [], ["timestamp", "topic_hash", "partition", "offset"]
    )
    return ordered.with_scans(earlier=sum_before(F.lit(1))).rows.select(
        (F.col("earlier") + start_seq).alias("seq"),
        F.col("partition").alias("shard_no"),
        F.col("offset").alias("offset_no"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("arrived_at"),
        "topic",
    )


def lines_from_messages(messages: DataFrame) -> DataFrame:
    """Convert messages to raw lines, using the topic as `feed` and the topic partition as `file_name`."""
    return messages.select(
        "seq",
        F.col("topic").alias("feed"),
        F.concat_ws("-", "topic", "shard_no").alias("file_name"),
        F.col("payload").alias("line"),
    )


def read_topics(
    spark: SparkSession, location: str, topics: Sequence[str] = ()
) -> DataFrame:
    """Read all messages currently in `topics`. `topics` may be omitted only for a Parquet directory."""
    if is_kafka_location(location):
        # Assigning `seq` scans the records twice, so materialise them to give both scans the same data.
        records = (
            spark.read.format("kafka").options(**kafka_options(location, topics)).load()
        )
        return messages_from_kafka(materialise(records, "records").rows)
    messages = spark.read.schema(TOPIC_MESSAGES.schema).parquet(location)
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages
