"""Helpers for building small test DataFrames and comparing results."""

import os
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.database import DatabaseTable
from footfall.sources.tables import Table

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(schema: str, rows: Sequence[Sequence]) -> pa.Table:
    """Create an Arrow table from rows. Timestamps are given as epoch seconds."""
    columns = {}
    for index, (name, sql_type) in enumerate(
        field.split() for field in schema.split(",")
    ):
        values = [row[index] for row in rows]
        if sql_type == "timestamp":
            values = [
                None if seconds is None else round(seconds * 1_000_000)
                for seconds in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. Timestamps are given as epoch seconds."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_df_with_seq(
    spark: SparkSession, table: Table, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a DataFrame with the table's schema, prepending each row's index as `seq`."""
    return create_df(spark, table.schema, [(seq, *row) for seq, row in enumerate(rows)])


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a result as sorted tuples, nulls last, with timestamps as epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        [_normalize_value(value) for value in table[name].to_pylist()]
        for name in columns or table.column_names
    ]
    return sorted(
        zip(*values), key=lambda row: [(value is None, value) for value in row]
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return (
            (value if value.tzinfo else value.replace(tzinfo=UTC)) - EPOCH
        ) / timedelta(seconds=1)
    return value


def read_output_rows(
    spark: SparkSession, output_dir: Path, *columns: str
) -> list[tuple]:
    """Read an output directory as plain Parquet and return its sorted rows."""
    return collect_sorted_rows(spark.read.parquet(str(output_dir)), *columns)


def write_text_files(base_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files to the `in` subdirectory and return its `text:` location."""
    (base_dir / "in").mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (base_dir / "in" / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return f"text:{base_dir / 'in'}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for file_name in os.listdir(data_dir):
        if file_name.endswith(".parquet"):
            connection.execute(
                f"CREATE VIEW {file_name.removesuffix('.parquet')} AS FROM '{data_dir}/{file_name}'"
            )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query and return its rows in the same format as `collect_sorted_rows`."""
    return collect_sorted_rows(pa.table(connect_duckdb(data_dir).sql(sql)))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query; return the row count."""
    connection = connect_duckdb(data_dir)
    actual = result_df.toArrow()
    connection.register("actual", actual)
    connection.execute(f"CREATE TABLE expected AS {sql}")
    assert result_df.columns == connection.table("expected").columns
    templates = {"timestamp": 'epoch_us("{}")', "double": 'round("{}", 9)'}
    columns = ", ".join(
        templates.get(sql_type, '"{}"').format(name)
        for name, sql_type in result_df.dtypes
    )
    unexpected, missing = (
        connection.sql(
            f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right} LIMIT 5"
        ).fetchall()
        for left, right in (("actual", "expected"), ("expected", "actual"))
    )
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected}\nmissing rows: {missing}"
    return actual.num_rows


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    assert Counter(actual) == Counter(expected)


def create_database_table(spark: SparkSession, columns: str) -> str:
    """Create an empty table in an in-memory Derby database in the test JVM and return its location."""
    location = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true#dbtable=entries"
    DatabaseTable.at(spark, location).execute([f"CREATE TABLE entries ({columns})"])
    return location


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
