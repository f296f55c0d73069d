"""Jobs that ingest raw lines into typed tables, quarantine malformed lines, and publish lines to topics."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import utc_day
from footfall.operators.joins import broadcast_if_small
from footfall.session import cached
from footfall.sinks.folder_store import FolderStore
from footfall.sinks.outputs import Outputs
from footfall.sinks.topics import to_kafka_records, send_records
from footfall.sources.feeds import FEEDS, LINE_COLUMNS, Feed, rejected, validate_lines
from footfall.sources.lines import TEXT_PREFIX, read_lines

FeedName = Literal["behavior", "web_log", "login", "order", "receipt", "ad_click"]
OnError = Literal["set_aside", "fail"]

LOADED, REFUSED = "loaded", "refused"
LOAD_REPORT_SCHEMA = (
    "feed string, file_name string, line_count bigint, bad_lines bigint, first_bad_seq bigint, "
    "status string, loaded_rows bigint"
)

LOADED_FILES_SCHEMA = "file_name string, last_seq bigint"

_FILE_KEYS = ["feed", "file_name"]


class MalformedLineError(ValueError):
    """Raised when a line does not match its feed's format and `on_error` is `fail`."""


@contextmanager
def open_feed(
    outputs: Outputs,
    lines: str | DataFrame,
    feed: Feed,
    fields: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Parse and cache a feed, yielding its valid rows with `seq`, `fields` (default: all) and the line columns in `keep`.

    `lines` is an input location or a DataFrame of raw lines. Malformed lines are written to `quarantine`.
    """
    fields = fields or feed.columns
    validated = feed.check(
        read_lines(outputs.spark, lines, feed.name) if isinstance(lines, str) else lines
    )
    with cached(validated.select(*LINE_COLUMNS, "reason", *fields)) as projected:
        outputs.write(f"quarantine/feed={feed.name}", rejected(projected).drop("feed"))
        yield projected.filter(F.col("reason").isNull()).select("seq", *fields, *keep)


def ingest_feed(
    spark: SparkSession,
    lines: str,
    output: str,
    feed: FeedName,
    *,
    on_error: OnError = "set_aside",
) -> DataFrame:
    """Incrementally load one feed's raw lines into a typed table partitioned by UTC date.

    Appends to a table named after the feed, and to `quarantine`. If `on_error` is `fail`, a malformed
    line raises before anything is written. Previously loaded lines are skipped, so reruns are
    idempotent. Returns the full table.
    """
    if on_error not in ("set_aside", "fail"):
        raise ValueError(f"on_error must be 'set_aside' or 'fail', got {on_error!r}")
    outputs = Outputs(spark, output)
    feed_spec = FEEDS[feed]
    manifest = FolderStore(
        outputs.root / f"loaded_files/{feed}", LOADED_FILES_SCHEMA, ["file_name"]
    )
    # The manifest is committed last, so an interrupted run is retried with the same load ID.
    load_id = manifest.next_version()
    new_lines = (
        read_lines(spark, lines, feed)
        if load_id == 1
        else _read_new_lines(spark, lines, feed, manifest.read())
    )
    with cached(feed_spec.check(new_lines)) as validated:
        if (
            on_error == "fail"
            and (first_error := rejected(validated).orderBy("seq").first()) is not None
        ):
            raise MalformedLineError(
                f"{first_error.reason} in {first_error.file_name}: {first_error.line!r}"
            )
        if load_id == 1 or not validated.isEmpty():
            outputs.write(
                f"quarantine/feed={feed}/load={load_id}",
                rejected(validated).drop("feed"),
            )
            outputs.write(
                f"{feed}/load={load_id}",
                feed_spec.accepted(validated).select("*", utc_day("ts")),
                ["utc_day"],
            )
            manifest.upsert(
                validated.groupBy("file_name").agg(F.max("seq").alias("last_seq")),
                load_id,
            )
    return outputs.read(feed, feed_spec.schema)


def _read_new_lines(
    spark: SparkSession, lines: str, feed: str, loaded_files: DataFrame
) -> DataFrame:
    """Read the lines that have not been loaded yet.

    Text files are loaded in full, with `seq` continuing from earlier loads. Files in a table may
    still grow, so their lines are filtered by each file's `last_seq` high-water mark.
    """
    if lines.startswith(TEXT_PREFIX):
        (last_seq,) = loaded_files.agg(F.coalesce(F.max("last_seq"), F.lit(-1))).first()
        return read_lines(spark, lines, feed, last_seq).join(
            broadcast_if_small(loaded_files), "file_name", "left_anti"
        )
    joined = read_lines(spark, lines, feed).join(
        broadcast_if_small(loaded_files), "file_name", "left"
    )
    return joined.filter(~(F.col("seq") <= F.col("last_seq")).eqNullSafe(True)).drop(
        "last_seq"
    )


def quarantine_lines(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Validate the raw lines of all feeds, and quarantine malformed ones with their file and rejection reason.

    Writes `quarantine`, partitioned by feed.
    """
    malformed = rejected(validate_lines(read_lines(spark, lines))).withColumnRenamed(
        "feed", "given_feed"
    )
    # Unknown feed names are arbitrary input, so they must not be used as partition directory names.
    partition_value = F.when(
        F.col("given_feed").isin(*FEEDS), F.col("given_feed")
    ).otherwise("unknown")
    quarantine = Outputs(spark, output).write(
        "quarantine", malformed.withColumn("feed", partition_value), ["feed"]
    )
    return quarantine.drop("feed").withColumnRenamed("given_feed", "feed")


def ingest_whole_files(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Load each raw file all-or-nothing: a single malformed line rejects the entire file.

    Appends to one typed table per feed, and upserts into the `load_report` store. Files that the
    report lists as loaded are skipped, while rejected files can be resubmitted.
    """
    outputs = Outputs(spark, output)
    report = FolderStore(outputs.root / "load_report", LOAD_REPORT_SCHEMA, _FILE_KEYS)
    is_loaded = F.col("status") == LOADED
    # The report is committed last, so an interrupted run is retried with the same load ID.
    load_id = report.next_version()
    new_lines = read_lines(spark, lines).join(
        report.read().filter(is_loaded), _FILE_KEYS, "left_anti"
    )
    with cached(validate_lines(new_lines)) as validated, cached(
        _summarize_file_validation(validated)
    ) as file_statuses:
        accepted_lines = validated.join(
            broadcast_if_small(file_statuses.filter(is_loaded)), _FILE_KEYS, "left_semi"
        )
        tables = outputs.write_all(
            {
                f"{name}/load={load_id}": feed.parse(accepted_lines, *_FILE_KEYS)
                for name, feed in FEEDS.items()
            }
        )
        written_rows = reduce(
            DataFrame.union, [table.select(*_FILE_KEYS) for table in tables]
        )
        row_counts = written_rows.groupBy(*_FILE_KEYS).agg(
            F.count("*").alias("loaded_rows")
        )
        report.upsert(
            file_statuses.join(row_counts, _FILE_KEYS, "left").fillna(
                {"loaded_rows": 0}
            ),
            load_id,
        )
    return report.read()


def _summarize_file_validation(validated: DataFrame) -> DataFrame:
    return validated.groupBy(*_FILE_KEYS).agg(
        F.count("*").alias("line_count"),
        F.count("reason").alias("bad_lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("seq"))).alias("first_bad_seq"),
        F.when(F.count("reason") == 0, LOADED).otherwise(REFUSED).alias("status"),
    )


def publish_lines(
    spark: SparkSession, lines: str, broker: str, *, topic: str | None = None
) -> None:
    """Publish every raw line to a message topic, unmodified and without a key.

    Unless a topic is given, each line goes to the topic named after its feed.
    """
    send_records(to_kafka_records(read_lines(spark, lines), topic), broker)
