"""Readers for the polled user table. Each poll is a full snapshot, timestamped with `polled_at`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import to_struct_type
from footfall.sources.database import DatabaseTable, is_jdbc_location, read_table
from footfall.sources.tables import USER_SNAPSHOTS

USER_COLUMNS = ("user_name", "age", "user_key")
USERS_SCHEMA = "user_name string, age int, user_key string"
# A database user table may have a `seq` column. For duplicate keys, the row with the highest `seq` wins.
DATABASE_USERS_SCHEMA = f"seq bigint, {USERS_SCHEMA}"


def select_user_columns_by_position(users: DataFrame) -> DataFrame:
    """Select the first three columns as `user_name`, `age` and `user_key`, regardless of their source names."""
    fields = enumerate(to_struct_type(USERS_SCHEMA))
    return users.select(
        *(
            users[index].cast(field.dataType).alias(field.name)
            for index, field in fields
        )
    )


def read_user_polls(spark: SparkSession, location: str) -> DataFrame:
    """Read all snapshots stored in a directory, or take a new snapshot of a database table.

    If the table has no `seq` column, its columns are mapped by position and `seq` is generated in read order.
    """
    if is_jdbc_location(location):
        table = DatabaseTable.at(spark, location)
        if "seq" in map(str.lower, (raw_df := table.load()).columns):
            users = table.read(DATABASE_USERS_SCHEMA)
        else:
            users = select_user_columns_by_position(raw_df).withColumn(
                "seq", F.monotonically_increasing_id()
            )
        # Add a sentinel row with a null key so that an empty snapshot still replaces the previous one.
        sentinel = spark.range(1).select(F.col("id").alias("seq"))
        return users.unionByName(sentinel, allowMissingColumns=True).withColumn(
            "polled_at", F.lit(datetime.now(UTC))
        )
    return read_table(spark, location, USER_SNAPSHOTS.schema)
