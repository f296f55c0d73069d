"""A file-based keyed store for deployments without a database or table format that supports upserts."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.ranking import latest_per_key
from footfall.session import to_struct_type, empty_dataframe
from footfall.storage import Folder, OwnedFolder

# Per-version file that records the store's layout and the older versions it depends on, newest first.
_MANIFEST = "_manifest.json"


class FolderStore:
    """A merge-on-read keyed table stored as versioned Parquet folders (`version=1`, `version=2`, ...).

    An upsert writes only its own rows, and reads resolve each key to its latest version. Upserts
    periodically compact recent versions so that a read never scans more than `max_versions` folders.

    A streaming job can use its batch IDs as versions to make writes idempotent. A replayed batch
    skips the version it already committed and can still read the table's previous state.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str] = (),
        newest_by: str | None = None,
        partition_by: Sequence[str] = (),
        max_versions: int = 32,
    ):
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.newest_by = newest_by
        self.partition_by = partition_by
        self.max_versions = max_versions
        self._columns = to_struct_type(schema).names
        self._written: dict[int, OwnedFolder] = {}

    @classmethod
    def existing(cls, folder: Folder) -> FolderStore:
        """Open an existing store using the layout recorded in its latest manifest."""
        versions = folder.numbered("version")
        if not versions:
            raise FileNotFoundError(f"{folder.path} holds no store")
        return cls(folder, **_manifest(folder, versions[-1])["layout"])

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table or its state prior to version `before`, optionally semi-joined to `matching` by key."""
        live_versions = self._live_versions(before)
        df = self._read_versions(live_versions)
        if matching is not None:
            join_keys = [key for key in self.keys if key in matching.columns]
            df = df.join(matching.select(*join_keys).distinct(), join_keys, "left_semi")
        return (self._merged(df) if len(live_versions) > 1 else df).select(
            *self._columns
        )

    def contains(self, key_condition: Column, before: int | None = None) -> bool:
        """Return whether any key satisfies `key_condition`. The scan stops at the first match."""
        return (
            not self._read_versions(self._live_versions(before))
            .filter(key_condition)
            .isEmpty()
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert `rows`, committing them as `version` (the next version by default)."""
        self._commit(rows, version, keeps_others=True)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with `rows`, committing them as `version` (the next version by default)."""
        self._commit(rows, version, keeps_others=False)

    def next_version(self) -> int:
        return max(self.folder.numbered("version"), default=0) + 1

    def changed_at(self) -> float | None:
        """Return the latest version's modification time in epoch seconds, or None if there are no versions."""
        versions = self.folder.numbered("version")
        return (
            _version_folder(self.folder, versions[-1]).modified_at()
            if versions
            else None
        )

    def _live_versions(self, before: int | None) -> list[int]:
        """Return the latest version and the versions it depends on, newest first."""
        versions = [
            version
            for version in self.folder.numbered("version")
            if before is None or version < before
        ]
        return (
            [versions[-1], *_manifest(self.folder, versions[-1])["builds_on"]]
            if versions
            else []
        )

    def _read_versions(self, versions: Sequence[int]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, version bigint"
        if not versions:
            return empty_dataframe(spark, schema)
        paths = [_version_folder(self.folder, version).path for version in versions]
        return (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(
            rows,
            self.keys,
            [self.newest_by, "version"] if self.newest_by else ["version"],
        )

    def _worth_folding(self, live_versions: list[int]) -> list[int]:
        """Select the versions to compact once `max_versions` is reached.

        Takes the newer half, then adds older versions while each is no larger than all newer ones combined.
        A large old version is therefore rewritten only after at least as much data has been added since.
        """
        if len(live_versions) < self.max_versions:
            return []
        sizes = [
            _version_folder(self.folder, version).size() for version in live_versions
        ]
        count = (len(live_versions) + 1) // 2
        while count < len(live_versions) and sizes[count] <= sum(sizes[:count]):
            count += 1
        return live_versions[:count]

    def _commit(self, rows: DataFrame, version: int | None, keeps_others: bool) -> None:
        if version is None:
            version = self.next_version()
        elif _version_folder(self.folder, version).exists():
            return
        live_versions = self._live_versions(version)
        versions_to_compact = self._worth_folding(live_versions) if keeps_others else []
        rows = rows.select(*self._columns)
        if versions_to_compact:
            combined_df = self._read_versions(versions_to_compact).unionByName(
                rows.withColumn("version", F.lit(version))
            )
            # Sort by key so that filters on the leading keys can skip most files of a large version.
            rows = self._merged(combined_df).select(*self._columns).orderBy(*self.keys)
        elif self.partition_by:
            rows = rows.hint("rebalance", *self.partition_by)
        staging_folder = self._stage(
            rows,
            builds_on=live_versions[len(versions_to_compact) :] if keeps_others else [],
        )
        self._written[version] = staging_folder.move_to(
            _version_folder(self.folder, version)
        )

        # Retain the previous table state for batch replays and in-flight readers. Older versions
        # are deleted only if this instance wrote them.
        for stale_version in self._written.keys() - {version, *live_versions}:
            self._written.pop(stale_version).discard()

    def _stage(self, rows: DataFrame, builds_on: list[int]) -> OwnedFolder:
        staging_folder = (self.folder / "_staging").new_child("version")
        staging_folder.write_table(rows, self.partition_by)
        layout = {"schema": self.schema, "keys": self.keys, "newest_by": self.newest_by}
        manifest = {
            "layout": layout | {"partition_by": self.partition_by},
            "builds_on": builds_on,
        }
        (staging_folder / _MANIFEST).write_text(json.dumps(manifest))
        return staging_folder


def _version_folder(folder: Folder, version: int) -> Folder:
    return folder / f"version={version}"


def _manifest(folder: Folder, version: int) -> dict:
    return json.loads((_version_folder(folder, version) / _MANIFEST).read_text())
