"""Keyed tables (one row per key) that support upserts, backed by a directory or a database.

Upserts are atomic and idempotent.
"""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from footfall.sinks.database_store import DatabaseStore
from footfall.sinks.folder_store import FolderStore
from footfall.sources.database import DatabaseTable, is_jdbc_location
from footfall.storage import Folder


class KeyedStore(Protocol):
    def read(self) -> DataFrame:
        """Return the current row for each key."""

    def upsert(self, df: DataFrame) -> None:
        """Update existing keys and insert new ones. `df` must not contain duplicate keys."""


def open_store(
    spark: SparkSession,
    location: str,
    schema: str,
    keys: Sequence[str],
    newest_by: str | None = None,
) -> KeyedStore:
    """Open the keyed store at a JDBC location or directory path.

    If `newest_by` is set, a row never overwrites one with a greater value in that column.
    """
    if is_jdbc_location(location):
        return DatabaseStore(DatabaseTable.at(spark, location), schema, keys, newest_by)
    return FolderStore(Folder(spark, location), schema, keys, newest_by)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of an existing directory-backed store."""
    return FolderStore.existing(Folder(spark, path)).read()
