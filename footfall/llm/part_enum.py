"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", VLDB 2006).

Sufficiently similar sets fall in the same or adjacent size bands, so each set generates signatures for
its own band and the one below. Within a band, two similar sets differ in at most `k` elements. The
domain is hash-partitioned into parts, and each part into subparts. Every combination of all but a few
subparts of a part yields one signature: a hash of the set's elements in those subparts. With enough
parts, `k` differences cannot change every signature.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from footfall.llm.arrays import mix64, lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard `threshold`. Each signature excludes `omitted` of a part's `subparts`."""

    threshold: Fraction
    subparts: int = 3
    omitted: int = 1

    def bands(self, max_size: int) -> tuple[np.ndarray, ...]:
        """Return the upper size bound, part count and spare signature count of each band up to `max_size`.

        A part with `d` differences keeps at least `omitted + 1 - d` matching signatures. Bands get more
        parts than strictly needed, so that similar sets share at least `spare + 1` signatures. Each set can
        then drop `spare` of its signatures, provided all sets use the same ordering to choose them.
        """
        rows, upper_bound = [], 0
        while upper_bound < max_size:
            upper_bound = int((upper_bound + 1) / self.threshold)
            max_differences = int(
                (upper_bound + int(upper_bound / self.threshold))
                * (1 - self.threshold)
                / (1 + self.threshold)
            )
            num_parts = (max_differences + (max_differences + 2) // 6) // (
                self.omitted + 1
            ) + 1
            rows.append(
                (
                    upper_bound,
                    num_parts,
                    num_parts * (self.omitted + 1) - max_differences - 1,
                )
            )
        return tuple(np.array(rows, np.int64).reshape(-1, 3).T)

    def signatures(
        self, elements: np.ndarray, sizes: np.ndarray, parity: int
    ) -> tuple[np.ndarray, ...]:
        """Compute signatures for concatenated sets of 64-bit hashes, in whichever of each set's two bands matches `parity`.

        Returns the set index, the signature and the band's spare count, with one entry per signature.
        """
        upper_bounds, part_counts, spare_counts = self.bands(int(sizes.max(initial=1)))
        own_bands = np.searchsorted(upper_bounds, sizes)
        bands = own_bands - (own_bands + parity) % 2
        has_signatures = (bands >= 0) & (sizes > 0)
        elements = elements[np.repeat(has_signatures, sizes)]
        sizes = sizes * has_signatures
        part_counts = part_counts[bands] * has_signatures

        subpart_counts = part_counts * self.subparts
        subpart_indices = (elements >> np.uint64(33)).view(np.int64) * np.repeat(
            subpart_counts, sizes
        ) >> 31
        subpart_sums = np.zeros(subpart_counts.sum(), np.uint64)
        np.add.at(
            subpart_sums,
            subpart_indices + np.repeat(lengths_to_offsets(subpart_counts)[:-1], sizes),
            elements,
        )
        subpart_sums = subpart_sums.reshape(-1, self.subparts).T
        subsets = list(combinations(range(self.subparts), self.subparts - self.omitted))
        content_hashes = np.column_stack(
            [sum(subpart_sums[subpart] for subpart in subset) for subset in subsets]
        ).ravel()

        signature_counts = part_counts * len(subsets)
        set_indices = np.repeat(np.arange(len(sizes)), signature_counts)
        slot_ids = concat_ranges(bands << 32, signature_counts).view(np.uint64)
        return (
            set_indices,
            mix64(slot_ids) + content_hashes,
            spare_counts[bands][set_indices],
        )
