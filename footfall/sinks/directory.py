"""A plain user table whose three columns (name, age and key) are resolved by position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import look_up
from footfall.session import to_struct_type
from footfall.sinks.database_store import DatabaseStore
from footfall.sinks.folder_store import FolderStore
from footfall.sources.database import DatabaseTable, is_jdbc_location
from footfall.sources.users import (
    USER_COLUMNS,
    USERS_SCHEMA,
    select_user_columns_by_position,
)
from footfall.storage import Folder


class FolderUserDirectory:
    """A user table backed by a `FolderStore`, with a composite key of user name and user key."""

    def __init__(self, folder: Folder):
        schema = (
            FolderStore.existing(folder).schema
            if folder.numbered("version")
            else USERS_SCHEMA
        )
        self._columns = name_col, _, key_col = to_struct_type(schema).names
        self._store = FolderStore(folder, schema, [name_col, key_col])

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read users, optionally filtered by `matching`, which has a single `user_name` or `user_key` column."""
        if matching is not None:
            matching = matching.toDF(
                self._columns[USER_COLUMNS.index(*matching.columns)]
            )
        return select_user_columns_by_position(self._store.read(matching=matching))

    def add(self, users_df: DataFrame) -> None:
        self._store.upsert(users_df.select(*USER_COLUMNS).toDF(*self._columns))

    def set_ages(self, updates_df: DataFrame) -> None:
        """Update `age` on all rows with a matching `user_name`. New names are inserted with a null key."""
        ages_df = updates_df.select("user_name", "age")
        updated_df = look_up(
            self.read(ages_df.select("user_name")).drop("age"), ages_df, ["user_name"]
        )
        new_users_df = ages_df.join(
            updated_df.select("user_name").distinct(), "user_name", "left_anti"
        )
        self.add(
            updated_df.unionByName(
                new_users_df.withColumn("user_key", F.lit(None).cast("string"))
            )
        )


class DatabaseUserDirectory:
    """A user table backed by a database table, which must already exist."""

    def __init__(self, table: DatabaseTable):
        self._table = table
        self._columns = table.load().columns[: len(USER_COLUMNS)]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read users, optionally filtered by `matching`, which has a single `user_name` or `user_key` column."""
        users_df = select_user_columns_by_position(self._table.load())
        return (
            users_df
            if matching is None
            else look_up(users_df, matching.distinct(), matching.columns, "left_semi")
        )

    def add(self, users_df: DataFrame) -> None:
        name_col, age_col, key_col = self._columns
        store = DatabaseStore(
            self._table,
            f"{name_col} string, {age_col} int, {key_col} string",
            [key_col],
        )
        store.upsert(users_df.select(*USER_COLUMNS).toDF(*self._columns))

    def set_ages(self, updates_df: DataFrame) -> None:
        """Update `age` on all rows with a matching `user_name`. New names are inserted with a null key."""
        name_col, age_col, _ = self._columns
        store = DatabaseStore(
            self._table, f"{name_col} string, {age_col} int", [name_col]
        )
        store.upsert(updates_df.select("user_name", "age").toDF(name_col, age_col))


def open_user_directory(
    spark: SparkSession, location: str
) -> FolderUserDirectory | DatabaseUserDirectory:
    """Open the user table at a JDBC location or folder path. Each write to it is atomic."""
    if is_jdbc_location(location):
        return DatabaseUserDirectory(DatabaseTable.at(spark, location))
    return FolderUserDirectory(Folder(spark, location))
