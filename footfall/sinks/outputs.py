"""A job's output directory: named Parquet tables that are published atomically.

Each table is written under `_staging` and then renamed to its final path, so a job that fails
midway never exposes partial output to readers. A rerun overwrites each table instead of appending
to it. Output from earlier runs is never deleted; it is archived under `_replaced`.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.session import to_struct_type, run_concurrently, empty_dataframe
from footfall.storage import Folder, OwnedFolder


class Outputs:
    """Output tables under the `root` directory. If `show` is set, each table is also printed with its name."""

    def __init__(self, spark: SparkSession, root: str, show: bool = False):
        self.spark = spark
        self.root = Folder(spark, root)
        self.show = show

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table `name` with `df` and return the data read back from storage."""
        return self._publish(self._stage(df, partition_by), name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write several tables concurrently so that small writes do not leave the cluster idle.

        If `show` is set, the tables are written sequentially.
        """
        writes = [partial(self.write, name, df) for name, df in tables.items()]
        return (
            [write() for write in writes]
            if self.show
            else run_concurrently(self.spark, *writes)
        )

    def route(
        self, df: DataFrame, route_key: Column, table_names: Mapping[object, str]
    ) -> DataFrame:
        """Split `df` into several tables in a single pass and return their union, read back from storage.

        `table_names` must map every possible value of `route_key` to a table name.
        """
        destination = F.raise_error(
            F.concat_ws(" ", F.lit("no output is named for"), route_key.cast("string"))
        )
        for index, value in enumerate(table_names):
            destination = F.when(route_key == value, index).otherwise(destination)
        staging_dir = self._stage(
            df.withColumn("destination", destination), ["destination"]
        )
        tables = []
        for index, name in enumerate(table_names.values()):
            partition_dir = staging_dir / f"destination={index}"
            if not partition_dir.exists():
                partition_dir = self._stage(empty_dataframe(self.spark, df.schema))
            tables.append(self._publish(partition_dir, name, df.schema))
        staging_dir.discard()
        return reduce(DataFrame.unionByName, tables)

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the table `name`, or return an empty DataFrame if it has not been written yet."""
        return _read_table(self.root / name, schema)

    def read_all(self, names: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read and union several tables that share a schema."""
        return reduce(DataFrame.union, [self.read(name, schema) for name in names])

    def _stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> OwnedFolder:
        staging_dir = (self.root / "_staging").new_child("table")
        staging_dir.write_table(df, partition_by)
        return staging_dir

    def _publish(
        self, staging_dir: OwnedFolder, name: str, schema: StructType
    ) -> DataFrame:
        published_df = _read_table(
            self._move_into_place(staging_dir, name, schema), schema
        )
        if self.show:
            print_labelled(name, published_df)
        return published_df

    def _move_into_place(
        self, staging_dir: OwnedFolder, name: str, schema: StructType
    ) -> Folder:
        target_dir = self.root / name
        if target_dir.exists():
            target_dir.move_to((self.root / "_replaced").new_child(name))
        staging_dir.move_to(target_dir)
        return target_dir


class BatchOutputTables(Outputs):
    """Writes one micro-batch's partition of each output table.

    Writes are idempotent: a replayed batch skips partitions that are already committed. An empty
    partition is kept only if it is the table's first, so that readers can infer the schema.
    """

    def __init__(self, outputs: Outputs, batch_id: int):
        super().__init__(outputs.spark, outputs.root.path, outputs.show)
        self.batch_id = batch_id

    def _move_into_place(
        self, staging_dir: OwnedFolder, name: str, schema: StructType
    ) -> Folder:
        table_dir = self.root / name
        target_dir = table_dir / f"batch_id={self.batch_id}"
        if target_dir.exists() or (
            table_dir.exists() and staging_dir.read_table(schema).isEmpty()
        ):
            staging_dir.discard()
        else:
            staging_dir.move_to(target_dir)
        return target_dir


def print_labelled(label: str, df: DataFrame) -> None:
    """Print `label`, then each row of `df` as JSON. Fetches one partition at a time to the driver."""
    print(f"{label}>")
    json_df = df.select(
        F.to_json(F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"})
    )
    for (line,) in json_df.toLocalIterator():
        print(line)


def _read_table(folder: Folder, schema: StructType | str) -> DataFrame:
    if not folder.exists():
        return empty_dataframe(folder.spark, schema)
    return folder.read_table(schema).select(*to_struct_type(schema).names)
