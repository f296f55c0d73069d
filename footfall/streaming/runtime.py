"""Shared runtime for streaming jobs: sources, checkpointing and triggers."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import NumericType, StringType

from footfall.functions.time import MILLISECOND, SECOND, timestamp_lit, to_micros
from footfall.session import (
    cached,
    empty_dataframe,
    session_defaults,
    get_shuffle_partitions,
)
from footfall.sinks.folder_store import FolderStore
from footfall.sinks.outputs import BatchOutputTables, Outputs
from footfall.sources.tables import TOPIC_MESSAGES
from footfall.sources.topics import kafka_options
from footfall.storage import Folder, scratch_scope

log = logging.getLogger(__name__)

# Name of the watermarked copy of the `ts` column.
EVENT_TIME = "event_time"

# Watermark delay for arrival times, which are ordered except for clock skew between collectors.
ARRIVAL_DELAY = 5 * SECOND

# Sentinel time, in epoch microseconds, that advances the watermark past every real event at end of input.
END_OF_INPUT_TIME = 2 * 10**18

# Config key for the maximum files per micro-batch, used when `TriggerConfig.files_per_batch` is unset.
FILES_PER_BATCH_SETTING = "spark.footfall.filesPerBatch"

_REPORT_INTERVAL_SECONDS = 60

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

RunMode = Literal["stopped", "caught_up", "finished"]


@dataclass(frozen=True)
class TriggerConfig:
    """Run mode, trigger interval and micro-batch size of a streaming job.

    `until` selects the run mode:

    - `stopped`: run until stopped, with a micro-batch every `trigger`.
    - `caught_up`: process the available input and return. Open windows stay in state for the next run.
    - `finished`: treat the input as complete. Process the remaining input, close every window and return.
    """

    until: RunMode = "stopped"
    trigger: timedelta = 5 * SECOND
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.until not in get_args(RunMode):
            raise ValueError(
                f"until must be one of {get_args(RunMode)}, got {self.until!r}"
            )


LIVE = TriggerConfig("stopped")
CAUGHT_UP = TriggerConfig("caught_up")
FINISHED = TriggerConfig("finished")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ID, cached rows, output tables and end-of-input flag."""

    id: int
    rows: DataFrame
    outputs: BatchOutputTables
    is_last: bool = False


def format_interval(duration: timedelta) -> str:
    """Format `duration` as a Spark interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def with_arrival_time(events: DataFrame) -> DataFrame:
    """Fill null `arrived_at` values with the batch timestamp. A replayed batch keeps its original timestamp."""
    return events.withColumn(
        "arrived_at", F.coalesce("arrived_at", F.current_timestamp())
    )


class StreamJob:
    """A single streaming query and its output directory.

    The checkpoint is stored in the same directory, under `_checkpoint`. Keep the two together: the
    outputs are exactly-once only with the checkpoint that produced them.
    """

    def __init__(
        self, spark: SparkSession, output: str, pace: TriggerConfig, show: bool = False
    ):
        self.spark = spark
        self.pace = pace
        self.outputs = Outputs(spark, output, show)
        self._checkpoint = self.outputs.root / "_checkpoint"
        self._end_marks = self._checkpoint / "end_of_input"
        has_ended = bool(self._end_marks.numbered("mark"))
        if has_ended and pace.until != "finished":
            raise ValueError(
                f"the stream that writes {output} was finished; all further input would be late"
            )
        files_per_batch = pace.files_per_batch or spark.conf.get(
            FILES_PER_BATCH_SETTING, None
        )
        self._files_per_batch = None if has_ended else files_per_batch
        self._reads_in_portions = self._files_per_batch is not None

    def read_table(self, path: str, schema: str) -> DataFrame:
        """Stream Parquet files from `path` and its subdirectories."""
        return self._load(
            self.spark.readStream.schema(schema).option("recursiveFileLookup", True),
            "parquet",
            path,
        )

    def read_text(self, path: str) -> DataFrame:
        """Stream lines from the text files in `path`."""
        return self._load(self.spark.readStream, "text", path)

    def read_kafka(self, broker: str, topics: Sequence[str]) -> DataFrame:
        """Stream records from the given Kafka `topics`."""
        self._reads_in_portions = True
        return (
            self.spark.readStream.format("kafka")
            .options(**kafka_options(broker, topics))
            .load()
        )

    def read_topic_folder(self, path: str, topics: Sequence[str]) -> DataFrame:
        """Stream messages for `topics` from a directory that emulates a broker."""
        messages = self._load(
            self.spark.readStream.schema(TOPIC_MESSAGES.schema), "parquet", path
        )
        return messages.filter(F.col("topic").isin(*topics))

    def timed(self, df: DataFrame, condition: Column, delay: timedelta) -> DataFrame:
        """Apply a watermark on `ts` with the given `delay`, then filter by `condition`.

        The watermark is computed from all rows, including those filtered out. An end-of-input marker
        advances it past every event and is then dropped.
        """
        end_of_input_ts = timestamp_lit(END_OF_INPUT_TIME)
        # Nulls in the marker row would change the state schema and let a join filter it out too early.
        placeholder_cols = [
            F.lit(0).cast(field.dataType).alias(field.name)
            for field in df.schema
            if isinstance(field.dataType, StringType | NumericType)
        ]
        markers = self._read_end_marks().select(
            end_of_input_ts.alias("ts"), *placeholder_cols
        )
        # Spark drops rows at or before its watermark, which starts at the epoch, so clamp older rows to
        # just after the epoch and set the watermark delay to just over `delay`. The final filter must be
        # a single predicate on the event time, as any other would be pushed down below the watermark.
        return (
            df.filter(F.col("ts").isNotNull())
            .unionByName(markers, allowMissingColumns=True)
            .withColumn(
                EVENT_TIME, F.greatest("ts", timestamp_lit(to_micros(MILLISECOND)))
            )
            .withWatermark(EVENT_TIME, format_interval(delay + MILLISECOND))
            .filter(F.col(EVENT_TIME) < F.when(condition, end_of_input_ts))
        )

    def carried(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> FolderStore:
        """Return a state table that persists across micro-batches, versioned by batch ID."""
        return FolderStore(
            self._checkpoint / "carried" / name, schema, keys, partition_by=partition_by
        )

    def append(self, name: str, stream: DataFrame) -> DataFrame:
        """Append the stream to the output table `name`, and return that table once the query ends."""
        path = (self.outputs.root / name).path
        self._run(stream.writeStream.format("parquet").option("path", path))
        return self.outputs.read(name, stream.schema)

    def for_each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> None:
        """Call `process_batch` on each micro-batch. The last batch may be replayed after a restart."""

        def on_batch(df: DataFrame, batch_id: int) -> None:
            # A stateful query's own session disables adaptive query execution, and with it skew
            # handling. The union rebinds the DataFrame to the job's session.
            with scratch_scope(), cached(
                empty_dataframe(self.spark, df.schema).union(df)
            ) as batch_df:
                process_batch(
                    MicroBatch(
                        batch_id, batch_df, BatchOutputTables(self.outputs, batch_id)
                    )
                )

        self._run(stream.writeStream.outputMode(output_mode).foreachBatch(on_batch))

    def for_each_batch_to_end(
        self, stream: DataFrame, process_batch: Callable[[MicroBatch], None]
    ) -> None:
        """Like `for_each_batch`, but `finished` mode ends with a possibly empty batch that has `is_last` set."""

        def on_batch(batch: MicroBatch) -> None:
            is_last = self.pace.until == "finished" and bool(
                batch.rows.filter("is_mark").collect()
            )
            process_batch(
                replace(
                    batch,
                    rows=batch.rows.filter(F.col("is_mark").isNull()).drop("is_mark"),
                    is_last=is_last,
                )
            )

        markers = self._read_end_marks().select(F.lit(True).alias("is_mark"))
        self.for_each_batch(
            stream.unionByName(markers, allowMissingColumns=True), on_batch
        )

    def _read_end_marks(self) -> DataFrame:
        """Stream the end-of-input marker files, which are needed because Spark has no end-of-stream signal."""
        self._end_marks.make()
        return self.spark.readStream.text(self._end_marks.path)

    def _load(self, reader: DataStreamReader, file_format: str, path: str) -> DataFrame:
        if self._files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self._files_per_batch)
        if Folder(self.spark, path).is_file():
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent, separator, filename = path.rpartition("/")
            path = f"{parent}{separator}{{{filename}}}"
        return reader.format(file_format).load(path)

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", (self._checkpoint / "query").path)
        if self.pace.until == "stopped":
            self._run_to_end(
                writer.trigger(processingTime=format_interval(self.pace.trigger))
            )
            return
        writer = writer.trigger(availableNow=True)
        if self.pace.until == "finished":
            # The marker may share a batch with the last events but must not precede any,
            # so drain rate-limited sources first.
            if self._reads_in_portions:
                self._run_to_end(writer)
            self._add_end_mark()
        self._run_to_end(writer)

    def _add_end_mark(self) -> None:
        """Write an end-of-input marker.

        Each attempt to finish needs a new marker, as Spark runs no batch after a restart without new input.
        """
        marker = self._checkpoint.new_child("mark")
        marker.write_text("end of input\n")
        marker.move_to(
            self._end_marks / f"mark={len(self._end_marks.numbered('mark'))}"
        )

    def _run_to_end(self, writer: DataStreamWriter) -> None:
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark))
        }
        with session_defaults(self.spark, _STATE_STORE_SETTINGS | shuffle_conf):
            query = writer.start()
        try:
            next_batch_id, terminated = 0, False
            while not terminated:
                terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
                next_batch_id = self._report_late_rows(query, next_batch_id)
        finally:
            query.stop()

    def _report_late_rows(self, query: StreamingQuery, next_batch_id: int) -> int:
        """Warn about late rows dropped from batch `next_batch_id` onward, and return the batch ID to resume from."""
        for progress in query.recentProgress:
            num_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if num_dropped and progress.batchId >= next_batch_id:
                next_batch_id = progress.batchId + 1
                log.warning(
                    "%s: at least %d rows came later than the delay allows",
                    self.outputs.root.path,
                    num_dropped,
                )
        return next_batch_id
