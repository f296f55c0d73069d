"""A keyed store backed by a relational database table."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from footfall.session import to_struct_type
from footfall.sources.database import DatabaseTable

# Per-dialect expression that must also be equal for two strings to match exactly. Derby ignores trailing
# spaces, and the usual collations of MySQL, MariaDB and SQL Server are case-insensitive as well.
_EXACT_MATCH_TEMPLATES = {
    "derby": "LENGTH({})",
    "mariadb": "CAST({} AS BINARY)",
    "mysql": "CAST({} AS BINARY)",
    "postgresql": "CONVERT_TO({}, 'UTF8')",
    "sqlserver": "CAST({} AS VARBINARY(MAX))",
}


class DatabaseStore:
    """A keyed store over an existing table. Rows are staged in parallel and then merged inside the database.

    String keys are compared exactly, regardless of collation. If a unique constraint treats two distinct keys
    as duplicates, the database rejects the upsert and the table is left unchanged.
    """

    def __init__(
        self,
        table: DatabaseTable,
        schema: str,
        keys: Sequence[str],
        newest_by: str | None = None,
    ):
        self.table = table
        self.schema = schema
        self.keys = keys
        self.newest_by = newest_by
        struct_type = to_struct_type(schema)
        self._columns = struct_type.names
        self._text_keys = [
            key for key in keys if isinstance(struct_type[key].dataType, StringType)
        ]
        self._kind = table.options["url"].split(":")[1]
        if self._text_keys and self._kind not in _EXACT_MATCH_TEMPLATES:
            raise ValueError(
                f"text keys can be compared exactly only in {', '.join(_EXACT_MATCH_TEMPLATES)}, not {self._kind}"
            )

    def read(self) -> DataFrame:
        return self.table.read(self.schema)

    def upsert(self, df: DataFrame) -> None:
        staging_table = self.table.sibling(f"{self.table.name}_{uuid.uuid4().hex[:12]}")
        self.table.execute(self._staging_statements(staging_table.name))
        try:
            staging_table.append(df.select(*self._columns))
            self.table.execute(self._merge_statements(staging_table.name))
        finally:
            self.table.execute([f"DROP TABLE {staging_table.name}"])

    def _staging_statements(self, staging_name: str) -> list[str]:
        """Build the DDL for an empty staging table with the target's column types and an index on the keys."""
        no_data_clause = "WITH NO DATA" if self._kind == "derby" else "WHERE 1 = 0"
        return [
            f"CREATE TABLE {staging_name} AS SELECT {', '.join(self._columns)} FROM {self.table.name} {no_data_clause}",
            f"CREATE INDEX {staging_name.rpartition('.')[2]}_key ON {staging_name} ({', '.join(self.keys)})",
        ]

    def _merge_statements(self, staging_name: str) -> list[str]:
        """Build the upsert as standard UPDATE and INSERT, since MERGE varies by dialect and MySQL lacks it.

        DISTINCT removes duplicate rows staged by a task that was retried after executor loss.
        """
        target_name = self.table.name
        columns = ", ".join(self._columns)
        join_condition = " AND ".join(
            map(" = ".join, zip(self._exact_key("s"), self._exact_key(target_name)))
        )
        key_projection = ", ".join(
            f"{expr} AS key_part_{i}"
            for i, expr in enumerate(self._exact_key(staging_name))
        )
        recency_filter = (
            f" AND s.{self.newest_by} >= {target_name}.{self.newest_by}"
            if self.newest_by
            else ""
        )
        assignments = ", ".join(
            f"{name} = (SELECT DISTINCT s.{name} FROM {staging_name} s WHERE {join_condition})"
            for name in self._columns
            if name not in self.keys
        )
        return [
            f"UPDATE {target_name} SET {assignments} "
            f"WHERE EXISTS (SELECT 1 FROM {staging_name} s WHERE {join_condition}{recency_filter})",
            f"INSERT INTO {target_name} ({columns}) SELECT {columns} "
            f"FROM (SELECT DISTINCT {columns}, {key_projection} FROM {staging_name}) s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {target_name} WHERE {join_condition})",
        ]

    def _exact_key(self, table_name: str) -> list[str]:
        """Return the key columns, which can use an index, followed by exact-match expressions for string keys."""
        exact_match_exprs = [
            _EXACT_MATCH_TEMPLATES[self._kind].format(f"{table_name}.{key}")
            for key in self._text_keys
        ]
        return [f"{table_name}.{key}" for key in self.keys] + exact_match_exprs
