"""JDBC access to relational database tables.

A location is a JDBC URL followed by `#` and Spark JDBC options in query string format:
`jdbc:postgresql://db/shop#dbtable=users&partitionColumn=seq`. Credentials come from the session
configs `spark.footfall.jdbc.user` and `spark.footfall.jdbc.password`, which Spark redacts from logs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from footfall.session import to_struct_type

JDBC_PREFIX = "jdbc:"

# Number of parallel JDBC connections, unless the location sets `numPartitions`.
DEFAULT_CONNECTIONS = 16

_CREDENTIAL_OPTIONS = ("user", "password")


def is_jdbc_location(location: str) -> bool:
    return location.startswith(JDBC_PREFIX)


@dataclass(frozen=True)
class DatabaseTable:
    """A database table and the Spark JDBC options used to access it."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> DatabaseTable:
        url, _, query_string = location.partition("#")
        options = {
            "url": url,
            "numPartitions": str(DEFAULT_CONNECTIONS),
            "fetchsize": "10000",
        }
        for name in _CREDENTIAL_OPTIONS:
            if (
                value := spark.conf.get(f"spark.footfall.jdbc.{name}", None)
            ) is not None:
                options[name] = value
        options.update(parse_qsl(query_string))
        if "dbtable" not in options:
            raise ValueError("a database location must end in #dbtable=<table>")
        return cls(spark, options)

    @property
    def name(self) -> str:
        return self.options["dbtable"]

    def sibling(self, name: str) -> DatabaseTable:
        """Return another table or subquery in the same database, without the partition column and bounds."""
        partition_options = ("partitionColumn", "lowerBound", "upperBound")
        base_options = {
            option: value
            for option, value in self.options.items()
            if option not in partition_options
        }
        return replace(self, options={**base_options, "dbtable": name})

    def read(self, schema: str) -> DataFrame:
        """Read the `schema` columns, range-partitioned on `partitionColumn` or else on a leading bigint ID."""
        columns = to_struct_type(schema)
        id_column = (
            columns[0].name if isinstance(columns[0].dataType, LongType) else None
        )
        df = self.load(id_column)
        return df.select(
            *[
                F.col(column.name).cast(column.dataType).alias(column.name)
                for column in columns
            ]
        )

    def load(self, fallback_column: str | None = None) -> DataFrame:
        """Load all columns without casting, range-partitioned on `partitionColumn` or else on `fallback_column`."""
        return self._split_by(
            self.options.get("partitionColumn", fallback_column)
        )._load()

    def append(self, df: DataFrame) -> None:
        """Batch-insert `df` from the executors."""
        df.write.format("jdbc").options(**self.sibling(self.name).options).mode(
            "append"
        ).save()

    def execute(self, statements: Sequence[str]) -> None:
        """Execute SQL statements on the database in a single transaction."""
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name in _CREDENTIAL_OPTIONS:
            if name in self.options:
                properties.setProperty(name, self.options[name])
        connection = jvm.java.sql.DriverManager.getConnection(
            self.options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _load(self) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self.options).load()

    def _split_by(self, column: str | None) -> DatabaseTable:
        """Configure a partitioned read on `column`, querying its bounds unless the location provides them."""
        if column is None or "lowerBound" in self.options:
            return self
        bounds_query = f"(SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {self.name}) extremes"
        lower_bound, upper_bound = self.sibling(bounds_query)._load().first()
        if lower_bound is None:
            return self.sibling(self.name)
        partition_options = {
            "partitionColumn": column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
        return replace(self, options={**self.options, **partition_options})


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a table from a JDBC location or a Parquet directory."""
    if is_jdbc_location(location):
        return DatabaseTable.at(spark, location).read(schema)
    return (
        spark.read.schema(schema)
        .parquet(location)
        .select(*to_struct_type(schema).names)
    )
