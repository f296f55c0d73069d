"""Find documents that contain a benchmark item, allowing for differences in case or punctuation and minor edits.

Each item-sized window of a document is fingerprinted with a SimHash of its word shingles. Multi-index hashing
finds all item fingerprints within a Hamming radius, and candidates are verified by exact weighted similarity.

Window sizes grow geometrically, by about 25% per step, so a few sizes cover any number of item lengths.
Each item is indexed by all of its windows of the largest size that fits in it, so a verbatim copy is
always found. Documents are only scanned, never shuffled.
"""

import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)
from footfall.llm.cluster import prepare_workers, stored
from footfall.llm.corpus import sanitize_text
from footfall.llm.simhash import HammingIndex, block_errors, window_fingerprints
from footfall.llm.words import TokenizedTexts, hash_strings, window_hashes

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_WINDOWS_PER_BATCH = 1 << 16
_ITEMS_PER_INDEX = 256
# Inserted or deleted words shift an item relative to the matching window, so try this many offsets on each side.
_MAX_DRIFT = 3

_LEAKS_SCHEMA = "array<struct<item_id: bigint, similarity: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("similarity", pa.float64())])
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and limits for leak detection.

    A window within `radius` bits of an item is a leak if their similarity is at least `min_similarity`.
    Similarity is the weighted Dice coefficient: the weight of the shared shingles divided by the mean weight
    of the two passages. Shingles are weighted by the length of their words, so short words contribute little.
    Passages with a similarity of 0.8 differ by 13 bits on average, and only one of a leak's many windows
    has to fall within the radius. Items shorter than `min_item_words` are skipped because they would match
    by chance. At most `max_index_bytes` of the benchmark are broadcast at a time; a larger benchmark takes
    multiple passes and gives the same result.
    """

    shingle_words: int = 2
    radius: int = 13
    min_similarity: float = 0.8
    min_item_words: int = 5
    max_index_bytes: int = 64 << 20


@dataclass(frozen=True)
class _ShingleSequence:
    """The hashes and weights of a passage's word shingles, in order."""

    hashes: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    def __getitem__(self, key: slice) -> Self:
        return type(self)(self.hashes[key], self.weights[key])

    def similarity(self, other: Self) -> float:
        self_counts, other_counts = (
            Counter(zip(seq.hashes.tolist(), seq.weights.tolist()))
            for seq in (self, other)
        )
        shared_weight = sum(
            weight * count
            for (_, weight), count in (self_counts & other_counts).items()
        )
        return 2 * shared_weight / int(self.weights.sum() + other.weights.sum())

    def best_fit(self, text: Self, start: int) -> float:
        """Return the highest similarity to an equal-length passage of `text` that begins near `start`."""

        def similarity_at(position: int) -> float:
            return self.similarity(
                text[max(position, 0) : max(position + len(self), 0)]
            )

        score = similarity_at(start)
        return (
            score
            if score in (0, 1)
            else max(
                map(similarity_at, range(start - _MAX_DRIFT, start + _MAX_DRIFT + 1))
            )
        )


def _shingle_texts(
    texts: pa.Array, shingle_size: int
) -> tuple[_ShingleSequence, np.ndarray, np.ndarray]:
    """Return one shingle sequence for all texts, ignoring case and punctuation, and each text's start and end in it."""
    data, offsets = get_bytes_and_offsets(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    )
    cleaned_bytes = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    words = TokenizedTexts.of(to_binary_array(cleaned_bytes, offsets).view(pa.string()))
    casefolded = pc.replace_substring(
        pc.utf8_lower(pc.utf8_upper(words.distinct)), "ß", "ss"
    )
    word_offsets = lengths_to_offsets(
        pc.binary_length(casefolded).to_numpy()[words.codes]
    )
    shingles = _ShingleSequence(
        window_hashes(hash_strings(casefolded)[words.codes], shingle_size),
        word_offsets[shingle_size:] - word_offsets[:-shingle_size],
    )
    starts = words.offsets[:-1]
    return shingles, starts, np.maximum(words.offsets[1:] - shingle_size + 1, starts)


def window_size(num_shingles: int) -> int:
    """Return the largest window size that fits in `num_shingles`. Sizes are odd, so SimHash bit votes never tie."""
    size = 1
    while (next_size := max(size + 2, size * 5 // 4 | 1)) <= num_shingles:
        size = next_size
    return size


class _BenchmarkIndex:
    """A subset of the benchmark items, with their window fingerprints indexed by window size."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, _ShingleSequence]],
        config: LeakSearchConfig,
    ):
        self._search, self._items = config, items
        fingerprints_by_size = defaultdict(dict)
        for item_idx, (_, shingles) in enumerate(items):
            size = window_size(len(shingles))
            fingerprints_by_size[size][item_idx] = window_fingerprints(
                shingles.hashes, [size]
            )[size]
        self._sizes = {}
        for size, fingerprints in fingerprints_by_size.items():
            window_counts = np.array(
                [len(windows) for windows in fingerprints.values()]
            )
            index = HammingIndex.of(
                np.concatenate(list(fingerprints.values())), config.radius
            )
            self._sizes[size] = (
                index,
                np.repeat(list(fingerprints), window_counts),
                concat_ranges(0, window_counts),
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the items found in each text, each with the similarity of its best-matching passage."""
        corpus, starts, ends = _shingle_texts(texts, self._search.shingle_words)
        best_scores = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start in self._candidates(corpus, starts, ends):
            item_id, item = self._items[item_idx]
            if best_scores[text_idx].get(item_id) != 1:
                similarity = item.best_fit(
                    corpus[starts[text_idx] : ends[text_idx]], start - starts[text_idx]
                )
                if similarity >= best_scores[text_idx].get(
                    item_id, self._search.min_similarity
                ):
                    best_scores[text_idx][item_id] = similarity
        return pa.array(
            [list(scores.items()) for scores in best_scores], _LEAKS_ARROW_TYPE
        )

    def _candidates(
        self, corpus: _ShingleSequence, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, implied item start) for windows within the Hamming radius of an item's."""
        max_size = max(self._sizes)
        for batch_start in range(0, len(corpus), _WINDOWS_PER_BATCH):
            fingerprints = window_fingerprints(
                corpus.hashes[
                    batch_start : batch_start + _WINDOWS_PER_BATCH + max_size - 1
                ],
                self._sizes,
            )
            for size, (index, item_indices, window_offsets) in self._sizes.items():
                positions, entries = index.search(
                    fingerprints[size][:_WINDOWS_PER_BATCH]
                )
                if len(positions):
                    positions += batch_start
                    text_indices = np.searchsorted(starts, positions, "right") - 1
                    candidates = np.column_stack(
                        [
                            text_indices,
                            item_indices[entries],
                            positions - window_offsets[entries],
                        ]
                    )
                    yield from set(
                        map(
                            tuple,
                            candidates[positions + size <= ends[text_indices]].tolist(),
                        )
                    )


def _build_indexes(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_BenchmarkIndex]:
    """Split the benchmark into indexes of bounded size, building them lazily one at a time."""
    window_bytes = 4 * sum(map(len, block_errors(config.radius))) + 24
    min_shingles = max(config.min_item_words - config.shingle_words + 1, 1)
    rows = (
        benchmark.select(F.col("item_id").cast("long"), sanitize_text().alias("text"))
        .distinct()
        .toLocalIterator()
    )
    items, index_bytes = [], 0
    for batch in batched(rows, _ITEMS_PER_INDEX):
        shingles, starts, ends = _shingle_texts(
            pa.array([row.text for row in batch]), config.shingle_words
        )
        for row, start, end in zip(batch, starts.tolist(), ends.tolist()):
            if (length := end - start) < min_shingles:
                continue
            item_bytes = 16 * length + window_bytes * (length - window_size(length) + 1)
            if items and index_bytes + item_bytes > config.max_index_bytes:
                yield _BenchmarkIndex(items, config)
                items, index_bytes = [], 0
            items.append((row.item_id, shingles[start:end]))
            index_bytes += item_bytes
    if items:
        yield _BenchmarkIndex(items, config)


def _match_leaks(spark: SparkSession, index: _BenchmarkIndex, text: Column) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)

    @F.arrow_udf(_LEAKS_SCHEMA)
    def find_leaks_udf(texts: pa.Array) -> pa.Array:
        return broadcast_index.value.leaks(texts)

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a filter on its result.
    return find_leaks_udf.asNondeterministic()(text)


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Wrap each row of `docs` in a `row` struct and add a `leaks` column."""
    prepare_workers(docs.sparkSession)
    df = docs.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_SCHEMA).alias("leaks")
    )
    previous_checkpoint = None
    for pass_idx, index in enumerate(_build_indexes(benchmark, config)):
        if pass_idx:
            checkpoint = stored(df, "leaks")
            if previous_checkpoint:
                previous_checkpoint.discard()
            df = checkpoint.rows
            previous_checkpoint = checkpoint
        df = df.withColumn(
            "leaks",
            F.concat(
                "leaks",
                _match_leaks(docs.sparkSession, index, sanitize_text("row.text")),
            ),
        )
    return df


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id` and `leaks`, an array of (`item_id`, `similarity`), for each row of `doc_id` and `text`.

    `benchmark` has the columns `item_id` and `text`. Its rows are deduplicated, and an item without an id is
    reported with a null `item_id`. Null or empty texts never match on either side, and an empty benchmark
    produces only empty arrays. Rows are processed independently, so their ids may be null or duplicated.
    The similarity threshold is inclusive.
    """
    leaks_df = _with_leaks(docs.select("doc_id", "text"), benchmark, config)
    return leaks_df.select("row.doc_id", F.sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` for which `find_leaks` reports a leak, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, config)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )
