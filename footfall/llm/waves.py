"""Shuffle more records than fit on disk by processing one hash range of keys (a wave) at a time.

In their original order, adjacent records are similar and compress to a fraction of their size. Once
hash-partitioned, they do not. Records are therefore staged in compressed form, and only one wave is
in shuffle files at a time. Equal keys always fall in the same wave.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.cluster import stored
from footfall.llm.packets import PACKET_SCHEMA, ShuffleRouter, bucket_count, hop_count
from footfall.storage import ScratchTable

COMPRESSED_SCHEMA = "n_records bigint, records binary"
# Minimum shuffle budget in bytes; smaller shuffles are not worth splitting into waves.
MIN_ROOM = 1 << 27

_RECORDS_PER_BATCH = 500_000


@dataclass(frozen=True)
class Wave:
    """One of `count` equal ranges of the 64-bit hash space."""

    number: int
    count: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        # The high bits are nearly independent of the bucket, so every wave spreads across all buckets.
        return ((hashes >> np.uint64(32)) * np.uint64(self.count)) >> np.uint64(
            32
        ) == self.number


def plan_waves(records: float, layout: np.dtype, room: int) -> list[Wave]:
    """Return the fewest waves that each fit in `room` bytes, counting one copy of the records per shuffle hop."""
    size_to_budget_ratio = records * layout.itemsize / max(room, MIN_ROOM)
    num_waves = max(math.ceil(size_to_budget_ratio), 1)
    while (
        size_to_budget_ratio * hop_count(bucket_count(records / num_waves)) > num_waves
    ):
        num_waves += 1
    return [Wave(index, num_waves) for index in range(num_waves)]


def compress(records: np.ndarray) -> pa.Table:
    """Compress records of 64-bit fields into one row, using delta encoding, byte shuffling and zstd."""
    values = records.view("<u8").reshape(len(records), len(records.dtype))
    byte_planes = (
        np.diff(values, axis=0, prepend=np.uint64(0)).view(np.uint8).T.tobytes()
    )
    return pa.table(
        {
            "n_records": [len(records)],
            "records": [pa.compress(byte_planes, "zstd", asbytes=True)],
        }
    )


def decompress_records(
    rows: pa.Table | pa.RecordBatch, layout: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the record array of each row produced by `compress`."""
    for count, payload in zip(rows["n_records"].to_pylist(), rows["records"]):
        byte_planes = np.frombuffer(
            pa.decompress(payload.as_buffer(), count * layout.itemsize, "zstd"),
            np.uint8,
        )
        deltas = byte_planes.reshape(layout.itemsize, count).T.copy().view("<u8")
        yield np.cumsum(deltas, axis=0, out=deltas).ravel().view(layout)


def store_records(rows: DataFrame, label: str) -> ScratchTable:
    """Store the non-empty compressed rows, with the total record count as the `records` measure."""
    return stored(
        rows.filter(F.col("n_records") > 0),
        label,
        records=F.coalesce(F.sum("n_records"), F.lit(0)),
    )


def union_tables(tables: Iterable[ScratchTable]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right), (table.rows for table in tables)
    )


def in_waves(
    staged_tables: Sequence[ScratchTable],
    layout: np.dtype,
    hash_fn: Callable[[np.ndarray], np.ndarray],
    room: int,
) -> Iterator[tuple[ShuffleRouter, DataFrame]]:
    """Yield the router and packets for each wave of `store_records` output. Store a wave's result to free its shuffle files."""
    num_records = sum(table.measures["records"] for table in staged_tables)
    for wave in plan_waves(num_records, layout, room):
        router = ShuffleRouter(layout, hash_fn, bucket_count(num_records / wave.count))
        yield router, union_tables(staged_tables).mapInArrow(
            partial(_route_wave_records, wave, router), PACKET_SCHEMA
        )


def _route_wave_records(
    wave: Wave, route: ShuffleRouter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, num_buffered = [], 0
    for batch in batches:
        for records in decompress_records(batch, route.layout):
            buffer.append(records.compress(wave.holds(route.address(records))))
            num_buffered += len(buffer[-1])
            if num_buffered >= _RECORDS_PER_BATCH:
                yield from route.pack(np.concatenate(buffer)).to_batches()
                buffer, num_buffered = [], 0
    if num_buffered:
        yield from route.pack(np.concatenate(buffer)).to_batches()
