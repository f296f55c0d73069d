"""Word tokenization and shingling for batches of texts, using flat arrays."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.arrays import mix64, lengths_to_offsets, concat_ranges, segment_sums

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. The words of text `i` are `distinct[codes[offsets[i] : offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters and split on ASCII whitespace. `texts` must not contain nulls."""
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = pc.dictionary_encode(tokens.values)
        non_empty = pc.binary_length(tokens.values).to_numpy() > 0
        counts = segment_sums(non_empty, tokens.offsets.to_numpy())
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty],
            lengths_to_offsets(counts),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return hash_strings(self.distinct)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of `size` consecutive hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, size):
        combined *= _ODD_MULTIPLIER
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)


def shingle_sets(words: TokenizedTexts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, sorted within the text, and their count per text.

    A text with fewer than `size` words yields one shingle, and a text without words yields none.
    """
    word_counts = words.counts
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], size - 1), 0)
    window_counts = np.minimum(word_counts, np.maximum(word_counts - size + 1, 1))
    shingles = window_hashes(padded, size)[
        concat_ranges(lengths_to_offsets(word_counts + size - 1)[:-1], window_counts)
    ]
    offsets = lengths_to_offsets(window_counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][window_counts > 0]] = True
    return shingles[is_first], segment_sums(is_first, offsets)
