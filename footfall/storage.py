"""Directories on the cluster's shared file system, and scratch tables for truncating long lineages."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import is_local, session_defaults, get_shuffle_partitions

_scoped_folders: ContextVar[list[OwnedFolder]] = ContextVar("scoped_folders")


class Folder:
    """A path on any Hadoop-compatible file system.

    PySpark has no file system API, so all calls to the Hadoop FileSystem API go through this class.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def modified_at(self) -> float:
        """Return the last modification time in seconds since the Unix epoch."""
        return self._files.getFileStatus(self._handle).getModificationTime() / 1000

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._handle).getLength()

    def numbered(self, label: str) -> list[int]:
        """Return the integer `n` of each entry named `<label>=<n>`, in ascending order."""
        entries = self._files.globStatus((self / f"{label}=*")._handle) or []
        return sorted(
            int(entry.getPath().getName().partition("=")[2]) for entry in entries
        )

    def make(self) -> None:
        self._files.mkdirs(self._handle)

    def move_to(self, target: Folder) -> Self:
        """Rename this folder to `target`, which must not exist, and return the renamed folder."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not rename {self.path} to {target.path}")
        return type(self)(self.spark, target.path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        stream = self._files.create(self._handle, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        """Read the small file at this path as text."""
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_table(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def new_child(self, label: str) -> OwnedFolder:
        """Return a child path with a unique name that cannot collide with another run."""
        return OwnedFolder(self.spark, f"{self.path}/{label}-{uuid.uuid4().hex}")


class OwnedFolder(Folder):
    """A uniquely named folder created by the current job. Jobs may delete only folders of this type."""

    def write_table(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        rows.write.partitionBy(*partition_by).parquet(self.path)

    def discard(self) -> None:
        self._files.delete(self._handle, True)


def create_scratch_folder(spark: SparkSession, label: str) -> OwnedFolder:
    """A fresh folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
        root = sc.getCheckpointDir()
    return (Folder(spark, root) / "footfall").new_child(label)


def create_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, for a job whose outputs are temporary."""
    return create_scratch_folder(spark, "run").path


@dataclass(frozen=True)
class ScratchTable:
    """A DataFrame materialised to shared storage, with the metrics observed during the write."""

    rows: DataFrame
    row_count: int
    measures: dict
    folder: OwnedFolder

    def discard(self) -> None:
        """Delete the table's files. Call only once nothing reads the table any more."""
        self.folder.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every scratch table that the current thread materialised inside the block."""
    token = _scoped_folders.set(folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def materialise(rows: DataFrame, label: str, **measures: Column) -> ScratchTable:
    """Write `rows` to a scratch folder and read them back.

    The result survives executor loss, has no lineage, and gives the optimiser accurate size statistics.
    `measures` are aggregate expressions computed in the same pass.
    """
    folder = create_scratch_folder(rows.sparkSession, label)
    _scoped_folders.get([]).append(folder)
    observation = Observation()
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    folder.write_table(
        rows.observe(observation, F.count("*").alias("row_count"), *agg_exprs)
    )
    metrics = dict(observation.get)
    return ScratchTable(
        folder.read_table(rows.schema), metrics.pop("row_count"), metrics, folder
    )


def materialise_bucketed(
    rows: DataFrame, label: str, key: str, **measures: Column
) -> ScratchTable:
    """Like `materialise`, but bucket by `key` so that joins and aggregations on it do not shuffle the table.

    `rows` should come from a shuffle on `key`. With one bucket per shuffle partition, each task then writes
    a single file, and no read task gets more rows than it would from another shuffle.
    """
    spark = rows.sparkSession
    num_buckets = max(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    bucketing_conf = {
        "spark.sql.shuffle.partitions": str(num_buckets),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Skip the sort by bucket ID, which is redundant when each task writes a single bucket.
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }
    folder = create_scratch_folder(spark, label)
    table_name = f"footfall_{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(folder)
    observation = Observation()
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    writer = rows.observe(
        observation, F.count("*").alias("row_count"), *agg_exprs
    ).write.bucketBy(num_buckets, key)
    with session_defaults(spark, bucketing_conf):
        writer.saveAsTable(table_name, "parquet", path=folder.uri)
    # Spark only reads bucket specs from the catalog. The DataFrame keeps the spec; DROP leaves external files intact.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    metrics = dict(observation.get)
    return ScratchTable(bucketed_df, metrics.pop("row_count"), metrics, folder)
