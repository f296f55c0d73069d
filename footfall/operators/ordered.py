"""Skew-resistant window functions over ordered rows, with exact results for keys of any size.

`Window.partitionBy(key)` sorts all rows of a key in one task, which stalls on hot keys such as a
guest account or a crawler. `OrderedRows` splits those keys into ranges of consecutive rows, runs the
window within each range, and broadcasts the small amount of state that crosses range boundaries.
Other keys are not split, so without hot keys the plan is a plain window with a single shuffle.

Each operation reads the split rows twice. When chaining operations, use `apart` to materialise the hot
keys' rows separately, so that all other keys use a plain window and the input is not repeatedly recomputed.

Range boundaries come from a sample, but are fixed before the query runs. They only affect load balancing:
any boundaries give the same result, and a retried task assigns each row to the same range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from footfall.operators.search import with_step_value
from footfall.session import get_min_chunk_rows, get_shuffle_partitions
from footfall.storage import materialise

# The target range size is at least 1 / MAX_RANGES of all rows. This bounds the sample, the number of
# boundaries and everything this module broadcasts, regardless of input size.
MAX_RANGES = 25_000

_RANGES_PER_TASK = 2
_SAMPLES_PER_RANGE = 32

# The column holding the 1-based range ID, and its value for keys that are not split.
_RANGE_COLUMN = "_piece"
_UNSPLIT_RANGE_ID = 0


@dataclass(frozen=True)
class Scan:
    """A running aggregate of `value` over the rows strictly before, or strictly after, each row."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum non-null `value` in the key's preceding rows, or null if there is none."""
    return Scan(value, F.max, F.greatest)


def min_before(value: Column) -> Scan:
    """Return a scan for the minimum non-null `value` in the key's preceding rows, or null if there is none."""
    return Scan(value, F.min, F.least)


def min_after(value: Column) -> Scan:
    """Return a scan for the minimum non-null `value` in the key's following rows, or null if there is none."""
    return Scan(value, F.min, F.least, looks_ahead=True)


def sum_before(value: Column) -> Scan:
    """Return a scan for the sum of `value` over the key's preceding rows, or 0 for its first row."""
    return Scan(
        value,
        F.sum,
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame with a row order defined within each key. Create one with `OrderedRows.of`."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[tuple[int, ...], ...] = ()
    _ordinary: OrderedRows | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("ts", "seq"),
        row_count: int | None = None,
    ) -> OrderedRows:
        """Order `df` within each key, or globally if `keys` is empty.

        The `order` columns must be non-null integers or timestamps that together are unique within a
        key. Range boundaries are computed eagerly: this counts the rows, unless `row_count` is given,
        and samples the key and order columns. Cache or materialise `df` if it is expensive to compute.
        """
        unsplit = cls(df, tuple(keys), tuple(order))
        boundaries = unsplit._choose_cuts(
            df.count() if row_count is None else row_count
        )
        return replace(unsplit, cuts=boundaries).for_subset(df)

    def for_subset(self, df: DataFrame) -> OrderedRows:
        """Reuse the range boundaries for `df`, to avoid sampling a subset that is expensive to compute."""
        if self.cuts:
            df = with_step_value(
                df, _RANGE_COLUMN, self._position(), _build_range_steps(self.cuts)
            )
        return replace(self, _rows=df)

    def apart(self) -> OrderedRows:
        """Process hot and unsplit keys separately, materialising the hot keys' rows before each operation."""
        if not self.cuts:
            return self
        is_unsplit = (
            F.coalesce(_RANGE_COLUMN, F.lit(_UNSPLIT_RANGE_ID)) == _UNSPLIT_RANGE_ID
        )
        unsplit = OrderedRows(
            self._rows.filter(is_unsplit).drop(_RANGE_COLUMN), self.keys, self.order
        )
        return replace(self, _rows=self._cut_rows(), _ordinary=unsplit)

    @property
    def rows(self) -> DataFrame:
        """The resulting DataFrame, including all added columns."""
        df = self._rows.drop(_RANGE_COLUMN)
        return df if self._ordinary is None else self._ordinary.rows.unionByName(df)

    def with_scans(self, **scans: Scan) -> OrderedRows:
        """Add one column per scan, for example `latest=max_before(F.col("ts"))`."""
        if self._ordinary is not None:
            return self._on_both_paths(lambda branch: branch.with_scans(**scans))

        def apply_scan(
            scan: Scan, value: Column, partition_by: Sequence[str], order: Sequence[str]
        ) -> Column:
            window = _build_window_spec(
                partition_by, order, descending=scan.looks_ahead
            )
            return scan.aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        df, carry_cols = self._rows, dict.fromkeys(scans, F.lit(None))
        if self.cuts:
            range_totals = (
                self._cut_rows()
                .groupBy(*self._piece_keys)
                .agg(
                    *[
                        scan.aggregate(scan.value).alias(name)
                        for name, scan in scans.items()
                    ]
                )
            )
            cross_range = {
                name: apply_scan(scan, F.col(name), self.keys, [_RANGE_COLUMN])
                for name, scan in scans.items()
            }
            df, carry_cols = self._hand_on(range_totals, self._piece_keys, cross_range)
        columns = {
            name: scan.merge(
                apply_scan(scan, scan.value, self._piece_keys, self.order),
                carry_cols[name],
            )
            for name, scan in scans.items()
        }
        return self._with_only(df, columns)

    def with_neighbours(self, fields: Sequence[str], **offsets: int) -> OrderedRows:
        """Add lag and lead rows as structs of `fields`, for example `previous=-1, following=1`.

        The struct is null where the key has no row at that offset.
        """
        if self._ordinary is not None:
            return self._on_both_paths(
                lambda branch: branch.with_neighbours(fields, **offsets)
            )

        def build_offset_cols(window: WindowSpec) -> dict[str, Column]:
            return {
                name: _at_offset(F.struct(*fields), offset).over(window)
                for name, offset in offsets.items()
            }

        range_window = _build_window_spec(self._piece_keys, self.order)
        df, columns = self._rows, build_offset_cols(range_window)
        if self.cuts:
            # Only rows within this offset of a range boundary can have a neighbour in another range.
            max_offset = max(abs(offset) for offset in offsets.values())
            near_start, near_end = (
                _at_offset(F.col(_RANGE_COLUMN), offset).over(range_window).isNull()
                for offset in (-max_offset, max_offset)
            )
            flagged = self._cut_rows().withColumn("_is_edge", near_start | near_end)
            required_cols = dict.fromkeys([*self.keys, *self.order, *fields])
            boundary_rows = materialise(
                flagged.filter("_is_edge").select(*required_cols), "edges"
            ).rows
            cross_range = build_offset_cols(_build_window_spec(self.keys, self.order))
            df, carry_cols = self._hand_on(
                boundary_rows, [*self.keys, *self.order], cross_range
            )
            columns = {
                name: F.coalesce(local, carry_cols[name])
                for name, local in columns.items()
            }
        return self._with_only(df, columns)

    def with_run_length(
        self, name: str, continues_run: Column, weight: Column | None = None
    ) -> OrderedRows:
        """Add the length of the current run up to and including each row.

        A new run starts wherever `continues_run` is false or null, which must be the case for a key's
        first row. Each row contributes its `weight`, by default 1.
        """
        weight = F.lit(1) if weight is None else weight
        run_start = F.when(~continues_run.eqNullSafe(True), F.col("_before"))
        scanned = self.with_scans(_before=sum_before(weight)).with_scans(
            _run_start=max_before(run_start)
        )
        length = F.col("_before") - F.coalesce(run_start, "_run_start") + weight
        unsplit = self._ordinary and self._ordinary._with_only(
            scanned._ordinary._rows, {name: length}
        )
        return replace(
            self._with_only(scanned._rows, {name: length}), _ordinary=unsplit
        )

    def _on_both_paths(
        self, transform: Callable[[OrderedRows], OrderedRows]
    ) -> OrderedRows:
        hot = replace(
            self, _rows=materialise(self._rows, "pieces").rows, _ordinary=None
        )
        return replace(transform(hot), _ordinary=transform(self._ordinary))

    @property
    def _piece_keys(self) -> tuple[str, ...]:
        return (*self.keys, _RANGE_COLUMN) if self.cuts else self.keys

    def _position(self) -> list[Column]:
        """Return the composite sort key: the key hash followed by the order columns, all as 64-bit integers."""
        sort_key = [F.xxhash64(*self.keys) if self.keys else F.lit(0).cast("bigint")]
        for name in self.order:
            is_timestamp = isinstance(self._rows.schema[name].dataType, TimestampType)
            sort_key.append(
                F.unix_micros(name) if is_timestamp else F.col(name).cast("bigint")
            )
        return sort_key

    def _choose_cuts(self, row_count: int) -> tuple[tuple[int, ...], ...]:
        """Pick range boundaries at a fixed stride through each key's sampled rows, leaving small keys unsplit."""
        spark = self._rows.sparkSession
        min_range_rows = get_min_chunk_rows(spark)
        if not self.keys:
            # Without keys, ranges are the only source of parallelism, so split even a fairly small table.
            min_range_rows = min(min_range_rows, _SAMPLES_PER_RANGE)
        num_ranges = min(_RANGES_PER_TASK * get_shuffle_partitions(spark), MAX_RANGES)
        rows_per_range = max(min_range_rows, -(-row_count // num_ranges), 1)
        if row_count <= rows_per_range:
            return ()
        stride = min(_SAMPLES_PER_RANGE, rows_per_range)
        sample = (
            self._rows.select(*self._position())
            .sample(stride / rows_per_range, seed=0)
            .collect()
        )
        by_key = groupby(sorted(map(tuple, sample)), key=itemgetter(0))
        return tuple(
            boundary
            for _, sort_keys in by_key
            for boundary in islice(sort_keys, stride, None, stride)
        )

    def _cut_rows(self) -> DataFrame:
        return self._rows.filter(F.col(_RANGE_COLUMN) != _UNSPLIT_RANGE_ID)

    def _hand_on(
        self, source: DataFrame, join_keys: Sequence[str], values: dict[str, Column]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Compute `values` on `source` and attach them with a null-safe left join on `join_keys`.

        `source` is safe to broadcast: it has a fixed number of rows per range, and at most two ranges per boundary.
        """
        carry_df = source.select(
            *[F.col(name).alias(f"_on_{name}") for name in join_keys],
            *[value.alias(f"_handed_{name}") for name, value in values.items()],
        )
        join_condition = [
            F.col(name).eqNullSafe(F.col(f"_on_{name}")) for name in join_keys
        ]
        joined = self._rows.join(F.broadcast(carry_df), join_condition, "left")
        return joined, {name: F.col(f"_handed_{name}") for name in values}

    def _with_only(self, df: DataFrame, columns: dict[str, Column]) -> OrderedRows:
        """Return a copy that selects the current columns plus `columns` from `df`, dropping temporary columns."""
        existing_cols = [name for name in self._rows.columns if name not in columns]
        return replace(
            self,
            _rows=df.select(
                *existing_cols, *[expr.alias(name) for name, expr in columns.items()]
            ),
        )


def _build_range_steps(boundaries: Sequence[tuple[int, ...]]) -> np.ndarray:
    """Build the step function that maps a row's sort key to its range ID."""
    limits = np.iinfo(np.int64)
    min_order = [limits.min] * (len(boundaries[0]) - 1)
    key_hashes = {boundary[0] for boundary in boundaries}
    steps = {
        (key_hash + 1, *min_order): _UNSPLIT_RANGE_ID
        for key_hash in key_hashes - {limits.max}
    }
    range_starts = sorted(
        {*boundaries, *[(key_hash, *min_order) for key_hash in key_hashes]}
    )
    steps.update(
        {sort_key: range_id for range_id, sort_key in enumerate(range_starts, 1)}
    )
    return np.array(
        [(*sort_key, range_id) for sort_key, range_id in sorted(steps.items())],
        dtype=np.int64,
    )


def _build_window_spec(
    partition_by: Sequence[str], order: Sequence[str], descending: bool = False
) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(
        *map(F.desc if descending else F.asc, order)
    )


def _at_offset(value: Column, offset: int) -> Column:
    return F.lead(value, offset) if offset > 0 else F.lag(value, -offset)
