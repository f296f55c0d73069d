"""Tests that record compression round-trips and that waves partition the hash space within the shuffle budget."""

import numpy as np
import pytest

from footfall.llm.arrays import mix64
from footfall.llm.packets import bucket_count, hop_count, records_of
from footfall.llm.waves import compress, decompress_records, plan_waves

RECORD_DTYPE = np.dtype([("hash", "<u8"), ("number", "<i8")])


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_compression_round_trip(count):
    numbers = np.resize([-(2**63), 2**63 - 1, 0, -1, 7], count)
    records = records_of(
        RECORD_DTYPE, mix64(np.arange(count, dtype=np.uint64)), numbers
    )
    (decompressed,) = decompress_records(compress(records), RECORD_DTYPE)
    assert decompressed.tolist() == records.tolist()


@pytest.mark.parametrize("records", [0, 10**8, 10**10, 10**13])
def test_waves_partition_hashes_and_fit_shuffle_budget_across_all_hops(records):
    waves = plan_waves(records, RECORD_DTYPE, room=5 * records)
    records_per_wave = records / len(waves)
    assert (
        records_per_wave
        * RECORD_DTYPE.itemsize
        * hop_count(bucket_count(records_per_wave))
        <= 5 * records
    )
    hashes = np.append(mix64(np.arange(100_000, dtype=np.uint64)), np.uint64(2**64 - 1))
    wave_masks = np.array([wave.holds(hashes) for wave in waves])
    assert (wave_masks.sum(axis=0) == 1).all()
    assert wave_masks.mean(axis=1) == pytest.approx(1 / len(waves), rel=0.1)
