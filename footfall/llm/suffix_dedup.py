"""Exact byte-level substring deduplication: remove passages that also occur in an earlier document.

Duplicates are adjacent in the suffix array, which `prefix_doubling` sorts up to the minimum duplicate length.
Sorting one row per corpus byte is too expensive, so text that cannot be duplicated is filtered out first.
Each window selects an anchor based only on its own content. Equal windows therefore have equal anchors,
and only the text around anchors shared by several texts needs sorting. The filter has no false negatives.

Texts and the fragments extracted from them are each shuffled once into bucketed tables. Later joins
shuffle only the other, narrow side.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.llm.arrays import mix64, get_bytes_and_offsets, find_runs
from footfall.llm.cluster import store_bucketed, prepare_workers, stored
from footfall.llm.corpus import content_digest, deduplicate_texts
from footfall.llm.packets import records_of
from footfall.llm.prefix_doubling import StringBlock, find_first_documents
from footfall.llm.shared_keys import FINGERPRINT_DTYPE, by_text, find_shared_keys
from footfall.llm.waves import (
    COMPRESSED_SCHEMA,
    Wave,
    compress,
    in_waves,
    plan_waves,
    store_records,
    union_tables,
)
from footfall.operators.joins import look_up
from footfall.operators.ordered import OrderedRows, sum_before
from footfall.storage import ScratchTable

SHORTEST_REPEAT, LONGEST_REPEAT = 16, 1024

_SEED_BYTES, _PERIODS = 6, 3
_SEED_MULTIPLIER = np.uint64((0x9E3779B97F4A7C15 << 8 * (8 - _SEED_BYTES)) % 2**64)
_WINDOWS_PER_BATCH = 1 << 15
# The block size of the suffix sort, and the maximum byte range covered by the anchors of one fragment.
_BLOCK_BYTES, _FRAGMENT_BYTES = 1 << 18, 2048

_ANCHOR_DTYPE = np.dtype([("text_id", "<i8"), ("place", "<i8"), ("likeness", "<i8")])
_SPANS_ARROW_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class AnchorSampler:
    """Selects, for each window of `window` bytes, an anchor that starts in its first `reach` bytes.

    This is the mod-minimizer (Groot Koerkamp and Pibiri, WABI 2024): take the position of the short seed with
    the minimum hash, modulo `reach`. Adjacent windows usually select the same anchor, so anchors are sparse.
    """

    window: int

    @property
    def reach(self) -> int:
        return (self.window - _SEED_BYTES + 1) // _PERIODS

    @property
    def length(self) -> int:
        return self.window - self.reach + 1

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and byte position of every anchor."""
        data, offsets = get_bytes_and_offsets(texts)
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        words64 = np.ndarray(len(data), "<u8", padded, strides=(1,))
        is_anchor = np.zeros(len(data), bool)
        num_windows = len(data) - self.window + 1
        for start in range(0, num_windows, _WINDOWS_PER_BATCH):
            batch_size = min(_WINDOWS_PER_BATCH, num_windows - start)
            is_anchor[start:][
                self._choose(
                    words64[start : start + batch_size + _PERIODS * self.reach - 1]
                )
            ] = True

        positions = np.flatnonzero(is_anchor)
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(positions, offsets))
        )
        in_bounds = positions + self.length <= offsets[1:][text_idx]
        positions = positions[in_bounds]
        text_idx = text_idx[in_bounds]
        hashes = np.zeros(len(positions), np.uint64)
        for shift in (*range(0, self.length - 8, 8), self.length - 8):
            hashes = mix64(hashes + words64[positions + shift])
        return text_idx, hashes, positions - offsets[text_idx]

    def _choose(self, words64: np.ndarray) -> np.ndarray:
        # Pack each seed's hash into the high 32 bits and its position into the low 32, so one minimum gives both.
        minima = words64 * _SEED_MULTIPLIER
        minima.view("<u4")[::2] = np.arange(len(minima))
        covered = 1
        while step := min(covered, _PERIODS * self.reach - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        seed_positions = minima.astype(np.int32)
        return (
            seed_positions
            - (seed_positions - np.arange(len(seed_positions), dtype=np.int32))
            // self.reach
            * self.reach
        )


def remove_duplicate_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of `min_length` bytes that also occurs in a document with a smaller id.

    Takes rows of `doc_id` and `text`. Returns, for each row, `doc_id`, the UTF-8 length `n_bytes`, the
    maximal removed `spans` (`start`, and `end` exclusive), and the `kept` bytes, which may split a multi-byte
    character. Substrings are matched against the original input and never cross document boundaries.

    A null text is treated as empty. Rows with equal ids are not deduplicated against each other, nor are
    repeats within one text. A row with a null id is excluded from matching, and its text is kept in full.
    """
    if not SHORTEST_REPEAT <= min_length <= LONGEST_REPEAT:
        raise ValueError(
            f"min_length must lie between {SHORTEST_REPEAT} and {LONGEST_REPEAT} bytes"
        )
    prepare_workers(docs.sparkSession)
    doc_id = F.col("doc_id")
    first_id = F.col("first_id")
    n_bytes = F.length("text").cast("long")
    binary_docs = docs.select(
        doc_id.cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    is_eligible = doc_id.isNotNull() & (n_bytes >= min_length)
    texts = deduplicate_texts(binary_docs.filter(is_eligible), in_buckets=True)
    removals = _find_spans_to_remove(texts, min_length)

    # Carry the text inline only for rows that are excluded from the bucketed table.
    inline_text = F.when(~is_eligible, F.col("text")).alias("whole")
    doc_digests = binary_docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        content_digest(F.col("text")).alias("digest"),
        inline_text,
    )
    annotated = stored(
        look_up(doc_digests, removals.rows, ["digest"], "left"), "marked"
    ).rows
    removals.discard()

    # Later exact duplicates need no text, so they skip the join and cannot skew the bucket that holds it.
    is_duplicate = F.coalesce(doc_id > first_id, F.lit(False))
    is_first = F.col("whole").isNull() & ~is_duplicate
    first_docs = annotated.filter(is_first).join(
        texts.rows.select("digest", "text"), "digest"
    )
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))
    )
    spans = F.when(is_duplicate, full_span).otherwise(F.array())
    kept_bytes = F.coalesce("whole", F.lit(b""))
    other_docs = annotated.filter(~is_first).select(
        "doc_id", "n_bytes", spans.alias("spans"), kept_bytes.alias("kept")
    )
    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    return (
        first_docs.select("doc_id", "text", "spans")
        .mapInArrow(_remove_spans, schema)
        .unionByName(other_docs)
    )


def _find_spans_to_remove(texts: ScratchTable, min_length: int) -> ScratchTable:
    """Return the `digest`, `first_id` and `spans` to remove for each text with duplicate substrings or exact copies."""
    duplicated_texts = stored(
        texts.rows.filter(F.col("copies") > 1).select("digest", "doc_id"), "copied"
    )
    # Cap each shuffle of anchors or pairs at the size of the texts themselves.
    shuffle_budget = texts.measures["bytes"]
    sampler = AnchorSampler(min_length)
    region_tables = _find_candidate_regions(texts, sampler, shuffle_budget)
    fragments_df = _extract_fragments(
        union_tables(region_tables), texts.rows, min_length
    )
    fragments = store_bucketed(fragments_df.repartition("block"), "fragments", "block")
    for table in region_tables:
        table.discard()

    first_doc_tables = find_first_documents(
        fragments.rows, min_length, shuffle_budget, sampler, sampler.reach
    )
    blocks = fragments.rows.groupBy("block").cogroup(
        union_tables(first_doc_tables).groupBy("block")
    )
    schema = "digest binary, doc_id bigint, start bigint, end bigint"
    repeats = blocks.applyInArrow(partial(_find_repeated_spans, min_length), schema)
    repeated_spans = repeats.select(
        "digest", "doc_id", F.struct("start", "end").alias("span")
    )
    by_digest = repeated_spans.unionByName(
        duplicated_texts.rows, allowMissingColumns=True
    ).groupBy("digest")
    spans = F.sort_array(F.collect_list("span")).alias("spans")
    removals = stored(by_digest.agg(F.min("doc_id").alias("first_id"), spans), "cuts")
    for table in (duplicated_texts, fragments, *first_doc_tables):
        table.discard()
    return removals


def _find_candidate_regions(
    texts: ScratchTable, anchors: AnchorSampler, room: int
) -> list[ScratchTable]:
    """Return the `start` and `length` of the regions of each text that cover all windows with a shared anchor."""
    expected_anchors = (
        texts.measures["bytes"] / anchors.reach * (_PERIODS + 1) / _PERIODS
    )
    anchor_tables = []
    # Hashes are incompressible, so each wave recomputes its anchors from the texts.
    for wave in plan_waves(expected_anchors, FINGERPRINT_DTYPE, room):
        shared_anchors = find_shared_keys(
            texts.rows,
            partial(_sample_wave_anchors, wave, anchors),
            expected_anchors / wave.count,
            _compress_anchors,
            COMPRESSED_SCHEMA,
        )
        anchor_tables.append(store_records(shared_anchors, "anchors"))
    schema = "text_id bigint, start int, length int, likeness bigint"
    region_tables = [
        stored(
            router.per_bucket(
                packets, partial(_merge_anchors_into_regions, anchors), schema
            ),
            "stretches",
        )
        for router, packets in in_waves(anchor_tables, _ANCHOR_DTYPE, by_text, room)
    ]
    for table in anchor_tables:
        table.discard()
    return region_tables


def _sample_wave_anchors(
    wave: Wave, anchors: AnchorSampler, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text_idx, hashes, positions = anchors(texts)
    in_wave = np.flatnonzero(wave.holds(hashes))
    return text_idx[in_wave], hashes[in_wave], positions[in_wave]


def _compress_anchors(shared: np.ndarray) -> pa.Table:
    """Compress shared anchors. Hashes are truncated to 32 bits, since later steps only use them to co-locate similar regions."""
    shared = shared.take(np.argsort(shared["text_id"].copy()))
    return compress(
        records_of(
            _ANCHOR_DTYPE, shared["text_id"], shared["detail"], shared["key"] >> 32
        )
    )


def _merge_anchors_into_regions(anchors: AnchorSampler, shared: np.ndarray) -> pa.Table:
    shared = shared.take(np.lexsort((shared["place"], shared["text_id"])))
    positions = shared["place"].astype(np.int32)
    after_gap = np.diff(positions, prepend=0) > anchors.window
    run_starts, run_lengths = find_runs(
        shared["text_id"], positions // _FRAGMENT_BYTES, np.cumsum(after_gap)
    )
    region_starts = np.maximum(positions[run_starts] - (anchors.reach - 1), 0)
    return pa.table(
        {
            "text_id": shared["text_id"][run_starts],
            "start": region_starts,
            "length": positions[run_starts + run_lengths - 1]
            + anchors.window
            - region_starts,
            "likeness": np.minimum.reduceat(shared["likeness"], run_starts),
        }
    )


def _extract_fragments(
    regions: DataFrame, texts: DataFrame, min_length: int
) -> DataFrame:
    """Extract each region's bytes into blocks, co-locating similar regions by their minimum anchor hash."""
    ordered = OrderedRows.of(regions, [], ["likeness", "text_id", "start"])
    with_ids = ordered.with_scans(string_id=sum_before(F.col("length"))).rows
    block = floor_div(F.col("string_id"), _BLOCK_BYTES).alias("block")
    content = F.col("text").substr(F.col("start") + 1, F.col("length")).alias("bytes")
    with_text = with_ids.join(texts.select("text_id", "digest"), "text_id").join(
        texts.drop("text_id"), "digest"
    )
    fragments = with_text.select(
        block, "string_id", "digest", "doc_id", "start", content
    )
    return fragments.filter(F.length("bytes") >= min_length)


def _find_repeated_spans(length: int, strings: pa.Table, replies: pa.Table) -> pa.Table:
    """Return the spans in a block covered by runs of windows that also occur in an earlier document."""
    block = StringBlock(strings)
    windows = block.prefixes(length)
    prefix_ids, first_doc_ids = windows.answered(replies)
    windows.first_docs[prefix_ids] = first_doc_ids
    is_repeated = windows.first_docs[windows.numbers] < block.doc_ids[windows.strings]
    positions = windows.places[is_repeated]
    string_idx = windows.strings[is_repeated]
    run_starts, run_lengths = find_runs(positions - np.arange(len(positions)))
    fragments = block.strings.select(["digest", "doc_id", "start"]).take(
        string_idx[run_starts]
    )
    starts = (
        fragments["start"].to_numpy()
        + positions[run_starts]
        - block.offsets[string_idx[run_starts]]
    )
    ends = starts + run_lengths + length - 1
    return pa.table(
        {
            "digest": fragments["digest"],
            "doc_id": fragments["doc_id"],
            "start": starts,
            "end": ends,
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        removed_spans = [_merged(spans or []) for spans in batch["spans"].to_pylist()]
        kept_bytes = [
            b"".join(
                text[start:end]
                for (_, start), (end, _) in zip(
                    [(0, 0), *spans], [*spans, (len(text), 0)]
                )
            )
            for text, spans in zip(texts, removed_spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(removed_spans, _SPANS_ARROW_TYPE),
                "kept": pa.array(kept_bytes, pa.binary()),
            }
        )


def _merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping spans. The input must be sorted by start."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged
