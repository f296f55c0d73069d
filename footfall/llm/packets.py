"""Shuffle large numbers of small records by batching them into binary packets.

Spark's per-row shuffle and sort overhead far exceeds the cost of the few numbers in a record. Each task
therefore packs all records for the same bucket into a single binary row. Spark groups these packets by
bucket, and each bucket is unpacked as one NumPy array.

The number of buckets grows with the data to bound the memory per bucket, which would eventually shrink
packets to single records. To prevent this, no task writes to more than `FAN_OUT` destinations: beyond
that, records are first shuffled to a range of buckets and then repartitioned within that range.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import to_binary_array, mix64, get_bytes_and_offsets, find_runs

PACKET_SCHEMA = "bucket bigint, records binary"
BUCKET_RECORDS = 800_000
FAN_OUT = 1024


def bucket_count(records: float) -> int:
    """Return the number of buckets needed for an estimated record count."""
    return max(math.ceil(records / BUCKET_RECORDS), 1)


def hop_count(num_buckets: int) -> int:
    """Return the number of shuffles needed to route a record to one of `num_buckets` buckets."""
    return (
        1 if num_buckets <= FAN_OUT else 1 + hop_count(math.ceil(num_buckets / FAN_OUT))
    )


def records_of(layout: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one column per field. All columns but the first may be scalars."""
    records = np.empty(len(columns[0]), layout)
    for name, column in zip(layout.names, columns, strict=True):
        records[name] = column
    return records


def unpack_records(packets: pa.Table, layout: np.dtype) -> np.ndarray:
    return np.frombuffer(
        get_bytes_and_offsets(packets["records"].combine_chunks())[0], layout
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes each record of dtype `layout` to the bucket given by its partition key (`address`) modulo `buckets`."""

    layout: np.dtype
    address: Callable[[np.ndarray], np.ndarray]
    buckets: int
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    def pack(self, records: np.ndarray) -> pa.Table:
        """Pack `records` into packets for the first shuffle."""
        return self._pack(records, self._spans()[0])

    def delivered(self, packets: DataFrame) -> DataFrame:
        """Run the intermediate shuffles until each packet holds records for a single bucket."""
        for span in self._spans()[1:]:
            packets = self._apply(
                packets, partial(self._pack, span=span), PACKET_SCHEMA
            )
        return packets

    def per_bucket(
        self, packets: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Route packets to their final buckets and apply `func` to all records of each bucket."""
        return self._apply(self.delivered(packets), func, schema)

    def _apply(
        self, packets: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        return packets.groupBy("bucket").applyInArrow(
            lambda bucket: func(unpack_records(bucket, self.layout)), schema
        )

    def _spans(self) -> list[int]:
        """Return the number of buckets per destination for each hop."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _pack(self, records: np.ndarray, span: int) -> pa.Table:
        partition_keys = self.address(records).astype(np.uint64, copy=False)
        # Use the narrowest dtype, since it sorts fastest.
        range_ids = (
            partition_keys % np.uint64(self.buckets) // np.uint64(span)
        ).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(range_ids, kind="stable")
        starts, _ = find_runs(range_ids[order])
        payloads = to_binary_array(
            records.take(order).view(np.uint8),
            np.append(starts, len(order)) * records.itemsize,
        )
        # Any bucket in a range can be its intermediate destination. The choice must not depend on record order,
        # which may differ when a task is retried.
        relay_offset = int(mix64(partition_keys).sum()) % span if span > 1 else 0
        return pa.table(
            {
                "bucket": range_ids[order[starts]].astype(np.int64) * span
                + relay_offset,
                "records": payloads,
            }
        )
