"""Lookup tables that refresh periodically and fall back to the last good version if their source fails."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import timestamp_lit
from footfall.session import cached
from footfall.sinks.folder_store import FolderStore
from footfall.sinks.outputs import Outputs
from footfall.sources.database import is_jdbc_location
from footfall.sources.users import read_user_polls

log = logging.getLogger(__name__)

# Exceptions that Spark raises when a source is missing, unreachable or unreadable.
READ_ERRORS = (PySparkException, Py4JJavaError)

_POLLS_NAME = "user_polls"


@dataclass(frozen=True)
class RefreshingLookup:
    """A lookup table persisted in `store` and fully rebuilt by `build()` once it is `max_age` old."""

    store: FolderStore
    build: Callable[[], DataFrame]
    max_age: timedelta

    def refresh(self) -> None:
        """Rebuild the lookup now. On failure, keep the last good version, or raise if there is none."""
        try:
            self.store.replace(self.build())
        except READ_ERRORS:
            if self.store.changed_at() is None:
                raise
            log.warning(
                "Refreshing a lookup failed; the last good one stays in use.",
                exc_info=True,
            )

    def current(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the lookup, refreshing it first if missing or stale. Optionally filter to the keys in `matching`."""
        changed_at = self.store.changed_at()
        if changed_at is None or _is_stale(changed_at, self.max_age):
            self.refresh()
        return self.store.read(matching=matching)


class PolledUsers:
    """Polled snapshots of the user table for a long-running job.

    A directory source is re-listed on every read, so new snapshots are visible immediately. A database is
    polled at startup and whenever the latest snapshot is `refresh` old; its snapshots are written to `user_polls`.
    """

    def __init__(self, outputs: Outputs, location: str, refresh: timedelta):
        self._outputs = outputs
        self._location = location
        self._refresh = refresh
        self._last_used: int | None = None
        self._poll_if_due()

    @contextmanager
    def since(self, as_of_micros: int) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the snapshot that was current at `as_of_micros` (epoch microseconds) and all later ones.

        The result is a pair of the snapshot rows and their distinct poll times, which are cached to be read only once.
        """
        self._poll_if_due()
        polls_path = (
            (self._outputs.root / _POLLS_NAME).path
            if is_jdbc_location(self._location)
            else self._location
        )
        polls = read_user_polls(self._outputs.spark, polls_path)
        # Filtering from the last used snapshot onwards lets the scan skip the files of all older ones.
        if self._last_used is not None and self._last_used <= as_of_micros:
            polls = polls.filter(F.col("polled_at") >= timestamp_lit(self._last_used))
        with cached(polls.select("polled_at").distinct()) as poll_times:
            earlier_times = poll_times.filter(
                F.col("polled_at") <= timestamp_lit(as_of_micros)
            )
            (self._last_used,) = earlier_times.agg(
                F.unix_micros(F.max("polled_at"))
            ).first()
            if self._last_used is not None:
                polls = polls.filter(
                    F.col("polled_at") >= timestamp_lit(self._last_used)
                )
            yield polls, poll_times

    def _poll_if_due(self) -> None:
        if not is_jdbc_location(self._location):
            return
        polls_dir = self._outputs.root / _POLLS_NAME
        last_poll_id = max(polls_dir.numbered("poll"), default=0)
        if last_poll_id and not _is_stale(
            (polls_dir / f"poll={last_poll_id}").modified_at(), self._refresh
        ):
            return
        try:
            self._outputs.write(
                f"{_POLLS_NAME}/poll={last_poll_id + 1}",
                read_user_polls(self._outputs.spark, self._location),
            )
        except READ_ERRORS:
            if not last_poll_id:
                raise
            log.warning(
                "Polling the user table failed; the last poll stays in use.",
                exc_info=True,
            )


def _is_stale(changed_at: float, max_age: timedelta) -> bool:
    return time.time() - changed_at >= max_age.total_seconds()
