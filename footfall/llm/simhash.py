"""SimHash fingerprints of sliding windows, and an exact search for fingerprints within a Hamming radius."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np

from footfall.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_weight

NUM_BLOCKS = 4
_BLOCK_CARDINALITY = 1 << 16
# Batch sizes small enough for the working arrays to fit in the CPU cache.
_COMPARISONS_AT_ONCE = 16_000
_VOTES_AT_ONCE = 4096


class SlidingSimHash:
    """Per-bit prefix sums of feature hashes, which give the SimHash of any window in constant time.

    The 64 counters are packed into lanes of machine words. Lanes overflow into each other, but the
    difference between prefix sums at most `max_length` features apart is exact.
    """

    def __init__(self, hashes: np.ndarray, max_length: int):
        self._lane = np.min_scalar_type(max_length)
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .astype(self._lane, copy=False)
            .reshape(-1, 64)
            .view(np.uint64)
        )
        self._totals = np.zeros((len(hashes) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=self._totals[1:])

    def windows(self, length: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of every window of `length` consecutive features."""
        bit_counts = (self._totals[length:] - self._totals[:-length]).view(self._lane)
        return np.packbits(bit_counts > length // 2).view(np.uint64)


def window_fingerprints(
    hashes: np.ndarray, lengths: Collection[int]
) -> dict[int, np.ndarray]:
    """Return the SimHash of every sliding window, keyed by window length. `hashes` must not be empty."""
    max_length = max(lengths)
    chunks = {length: [] for length in lengths}
    for start in range(0, len(hashes), _VOTES_AT_ONCE):
        simhash = SlidingSimHash(
            hashes[start : start + _VOTES_AT_ONCE + max_length - 1], max_length
        )
        for length in lengths:
            chunks[length].append(simhash.windows(length)[:_VOTES_AT_ONCE])
    return {length: np.concatenate(chunks[length]) for length in lengths}


@cache
def block_errors(radius: int) -> tuple[np.ndarray, ...]:
    """Return XOR masks for each 16-bit block, such that fingerprints within `radius` match on at least one block.

    By the pigeonhole principle, if every block exceeded its allowed bit flips, the total would exceed `radius`
    (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", CVPR 2012).
    """
    block_radius, remainder = divmod(radius, NUM_BLOCKS)
    masks = np.arange(_BLOCK_CARDINALITY, dtype=np.uint16)
    popcounts = np.bitwise_count(masks).astype(int)
    return tuple(
        masks[popcounts <= block_radius - (block > remainder)]
        for block in range(NUM_BLOCKS)
    )


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hash table of fingerprints, keyed by each block and its variants within the allowed bit flips."""

    fingerprints: np.ndarray
    radius: int
    offsets: tuple[np.ndarray, ...]
    entries: tuple[np.ndarray, ...]
    sizes: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> Self:
        tables = []
        for keys, masks in zip(_split_into_blocks(fingerprints), block_errors(radius)):
            variants = (keys[:, None] ^ masks).ravel()
            counts = np.bincount(variants, minlength=_BLOCK_CARDINALITY)
            entries = np.argsort(variants, kind="stable") // max(len(masks), 1)
            tables.append(
                (
                    lengths_to_offsets(counts).astype(np.int32),
                    _downcast(entries),
                    _downcast(counts),
                )
            )
        return cls(fingerprints, radius, *zip(*tables))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. May contain duplicate pairs."""
        pairs = [np.empty((2, 0), np.int64)]
        for keys, offsets, entries, sizes in zip(
            _split_into_blocks(queries), self.offsets, self.entries, self.sizes
        ):
            counts = sizes.take(keys)
            hits = np.flatnonzero(counts != 0)
            counts = counts.take(hits).astype(np.intp)
            for batch in slice_by_weight(counts, _COMPARISONS_AT_ONCE):
                query_idx, lengths = hits[batch], counts[batch]
                candidate_idx = entries.take(
                    concat_ranges(offsets.take(keys.take(query_idx)), lengths)
                )
                diff_bits = self.fingerprints.take(candidate_idx)
                diff_bits ^= np.repeat(queries.take(query_idx), lengths)
                if len(
                    matches := np.flatnonzero(
                        np.bitwise_count(diff_bits) <= self.radius
                    )
                ):
                    pairs.append(
                        np.stack(
                            [
                                query_idx[
                                    np.searchsorted(lengths.cumsum(), matches, "right")
                                ],
                                candidate_idx[matches],
                            ]
                        )
                    )
        return tuple(np.concatenate(pairs, axis=1))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints.view(np.uint16).reshape(-1, NUM_BLOCKS).T)
