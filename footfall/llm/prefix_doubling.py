"""Distributed suffix ranking for byte strings by prefix doubling (Manber and Myers, SODA 1990).

A suffix's initial rank is its first eight bytes. Each pass pairs that rank with the rank at a growing
offset, shuffles and sorts all pairs, and assigns equal pairs their minimum position as the new rank.
Two ranks are therefore equal exactly when their prefixes are, which is all that duplicate detection
needs. A suffix whose prefix occurs in only one block is discarded, along with every suffix that
would be paired with it (Dementiev et al., "Better external memory suffix array construction",
2008). Iteration stops when no suffixes remain or the ranks cover the requested depth.

Strings are partitioned into blocks of bounded size. Equal prefixes are deduplicated within a block, so
even a passage repeated in a third of the corpus yields only one pair per block. A block receives replies
only for pairs that also occur in another block. A pair is many times larger than the byte it represents,
so pairs and replies are stored compressed per block and shuffled in waves. For the same reason, blocks
compare their sparse anchors first, and only suffixes near a shared anchor enter the first pass.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    find_runs,
)
from footfall.llm.packets import PACKET_SCHEMA, ShuffleRouter, records_of
from footfall.llm.shared_keys import Fingerprinter
from footfall.llm.waves import (
    COMPRESSED_SCHEMA,
    compress,
    decompress_records,
    in_waves,
    store_records,
    union_tables,
)
from footfall.storage import ScratchTable

FIRST_DEPTH = 8
# A position stores the block id in its high bits and the byte offset within the block in this many low bits.
POSITION_BITS = 21

_PAIR_DTYPE = np.dtype([("left", "<u8"), ("right", "<u8"), ("position", "<i8")])
_FINAL_PAIR_DTYPE = np.dtype([*_PAIR_DTYPE.descr, ("doc_id", "<i8")])
_REPLY_DTYPE = np.dtype([("position", "<i8"), ("label", "<i8")])
_REPLIES_SCHEMA = f"block bigint, {COMPRESSED_SCHEMA}"


@dataclass(frozen=True)
class Prefixes:
    """The prefixes of a given length in one block.

    Per occurrence of a full-length prefix: its byte offset (`places`), string index (`strings`) and distinct
    prefix id (`numbers`). Per distinct prefix: its first offset (`first_places`) and minimum `doc_id` (`first_docs`).
    """

    places: np.ndarray
    strings: np.ndarray
    numbers: np.ndarray
    first_places: np.ndarray
    first_docs: np.ndarray

    def answered(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and labels of the distinct prefixes that a pass also found in other blocks."""
        byte_offsets, labels = _read_replies(replies)
        return np.searchsorted(self.first_places, byte_offsets), labels


class StringBlock:
    """The strings of one block, concatenated in `string_id` order."""

    def __init__(self, strings: pa.Table):
        self.strings = strings.sort_by("string_id").combine_chunks()
        self.data, self.offsets = get_bytes_and_offsets(self.strings["bytes"].chunk(0))
        self.doc_ids = self.strings["doc_id"].to_numpy()
        self.origin = np.int64(self.strings["block"][0].as_py() << POSITION_BITS)

    def substrings(self, length: int, starts: np.ndarray) -> np.ndarray:
        return np.ndarray(
            len(self.data) - length + 1, f"V{length}", self.data, strides=(1,)
        )[starts]

    def anchors(self, fingerprinter: Fingerprinter) -> tuple[np.ndarray, np.ndarray]:
        """Return the anchor hashes and their byte offsets within the block."""
        string_indices, hashes, local_offsets = fingerprinter(
            self.strings["bytes"].chunk(0)
        )
        return hashes, self.offsets[string_indices] + local_offsets

    def prefixes(self, length: int) -> Prefixes:
        counts = np.diff(self.offsets) - length + 1
        starts = concat_ranges(self.offsets[:-1], counts)
        string_indices = np.repeat(np.arange(len(counts)), counts)
        buffer = pa.py_buffer(self.substrings(length, starts).view(np.uint8))
        prefixes = pa.Array.from_buffers(pa.binary(length), len(starts), [None, buffer])
        # Dictionary encoding assigns prefix ids in order of first occurrence.
        prefix_ids = pc.dictionary_encode(prefixes).indices.to_numpy().astype(np.intp)
        first_indices, _ = find_runs(np.maximum.accumulate(prefix_ids))
        doc_ids = self.doc_ids[string_indices]
        min_doc_ids = doc_ids[first_indices]
        other_doc_indices = np.flatnonzero(doc_ids != min_doc_ids[prefix_ids])
        np.minimum.at(
            min_doc_ids, prefix_ids[other_doc_indices], doc_ids[other_doc_indices]
        )
        return Prefixes(
            starts, string_indices, prefix_ids, starts[first_indices], min_doc_ids
        )


def find_first_documents(
    strings: DataFrame, depth: int, room: int, anchors: Fingerprinter, reach: int
) -> list[ScratchTable]:
    """Find the minimum `doc_id` for every prefix of `depth` bytes that occurs in multiple blocks.

    `strings` has `block`, a unique `string_id`, `doc_id`, and `bytes` of length at least `depth`. Each wave shuffles
    about `room` bytes of pairs. Result rows are keyed by `block`; use `Prefixes.answered` to decode the document ids.

    `anchors` must return the anchor of each such prefix, ordered by offset. An anchor must depend only on the
    content of its prefix and start within the first `reach` bytes.
    """
    blocks = strings.select("block", "string_id", "doc_id", "bytes").groupBy("block")
    pairs = store_records(
        blocks.applyInArrow(
            lambda block: _build_anchor_pairs(anchors, block), COMPRESSED_SCHEMA
        ),
        "pairs",
    )
    results, reached = _sort_pairs(pairs, _PAIR_DTYPE, "position", room), FIRST_DEPTH
    while reached < depth and any(table.row_count for table in results):
        offset = min(reached, depth - reached)
        layout, label = (
            (_FINAL_PAIR_DTYPE, "doc_id")
            if reached + offset == depth
            else (_PAIR_DTYPE, "position")
        )
        if reached == FIRST_DEPTH:
            build_pairs = partial(
                _build_initial_pairs, anchors, reach, depth, offset, layout
            )
        else:
            build_pairs = partial(_build_rank_pairs, reached, offset, layout)
        cogrouped = blocks.cogroup(union_tables(results).groupBy("block"))
        pairs = store_records(
            cogrouped.applyInArrow(build_pairs, COMPRESSED_SCHEMA), "pairs"
        )
        for table in results:
            table.discard()
        results, reached = _sort_pairs(pairs, layout, label, room), reached + offset
    return results


def _sort_pairs(
    pairs: ScratchTable, layout: np.dtype, label: str, room: int
) -> list[ScratchTable]:
    """Sort the stored pairs in waves, discard them, and return one table of replies per wave."""
    results = [
        _compute_wave_replies(out, packets, label)
        for out, packets in in_waves([pairs], layout, _hash_pairs, room)
    ]
    pairs.discard()
    return results


def _compute_wave_replies(
    out: ShuffleRouter, pairs: DataFrame, label: str
) -> ScratchTable:
    """Sort one wave of pairs and store the replies grouped by block."""
    reply_router = ShuffleRouter(_REPLY_DTYPE, _get_block_ids, out.buckets)
    reranked_df = out.per_bucket(
        pairs, partial(_rerank, label, reply_router), PACKET_SCHEMA
    )
    return store_records(
        reply_router.per_bucket(reranked_df, _group_by_block, _REPLIES_SCHEMA), "ranks"
    )


def _read_replies(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's replies into byte offsets within the block and their labels."""
    records = np.concatenate(
        [np.empty(0, _REPLY_DTYPE), *decompress_records(replies, _REPLY_DTYPE)]
    )
    return records["position"] % (1 << POSITION_BITS), records["label"]


def _get_block_ids(records: np.ndarray) -> np.ndarray:
    return records["position"] >> POSITION_BITS


def _group_by_block(replies: np.ndarray) -> pa.Table:
    replies = replies.take(np.argsort(replies["position"].copy()))
    starts, _ = find_runs(_get_block_ids(replies))
    compressed = pa.concat_tables(map(compress, np.split(replies, starts[1:])))
    return compressed.add_column(
        0, "block", pa.array(_get_block_ids(replies[starts]))
    ).combine_chunks()


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    return mix64(mix64(pairs["left"]) + pairs["right"])


def _build_anchor_pairs(anchors: Fingerprinter, strings: pa.Table) -> pa.Table:
    """Build a `(hash, 0)` pair for each distinct anchor in a block."""
    block = StringBlock(strings)
    hashes, anchor_offsets = block.anchors(anchors)
    first_indices = np.sort(np.unique(hashes, return_index=True)[1])
    return compress(
        records_of(
            _PAIR_DTYPE,
            hashes[first_indices],
            0,
            block.origin + anchor_offsets[first_indices],
        )
    )


def _build_initial_pairs(
    anchors: Fingerprinter,
    reach: int,
    depth: int,
    offset: int,
    layout: np.dtype,
    strings: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Build a pair for each distinct short prefix that may lie in a `depth`-byte window with a shared anchor."""
    block = StringBlock(strings)
    length = FIRST_DEPTH + offset
    hashes, anchor_offsets = block.anchors(anchors)
    shared_offsets = anchor_offsets[
        np.isin(
            hashes, hashes[np.searchsorted(anchor_offsets, _read_replies(replies)[0])]
        )
    ]
    prefixes = block.prefixes(length)
    near_anchor = np.searchsorted(
        shared_offsets, prefixes.places + length - depth
    ) < np.searchsorted(shared_offsets, prefixes.places + reach)
    candidates = np.flatnonzero(np.bincount(prefixes.numbers[near_anchor]))
    left, right = (
        block.substrings(FIRST_DEPTH, prefixes.first_places[candidates] + shift).view(
            "<u8"
        )
        for shift in (0, offset)
    )
    return _encode_pairs(
        layout,
        left,
        right,
        block.origin + prefixes.first_places[candidates],
        prefixes.first_docs[candidates],
    )


def _build_rank_pairs(
    reached: int, offset: int, layout: np.dtype, strings: pa.Table, replies: pa.Table
) -> pa.Table:
    """Build a rank pair for each distinct `reached + offset`-byte prefix whose two parts both occur in other blocks."""
    block = StringBlock(strings)
    current = block.prefixes(reached)
    extended = block.prefixes(reached + offset)
    ranks = np.full(len(current.first_places), -1)
    prefix_ids, labels = current.answered(replies)
    ranks[prefix_ids] = labels
    rank_by_offset = np.full(len(block.data), -1)
    rank_by_offset[current.places] = ranks[current.numbers]
    left = rank_by_offset[extended.first_places]
    right = rank_by_offset[extended.first_places + offset]
    candidates = np.flatnonzero((left >= 0) & (right >= 0))
    return _encode_pairs(
        layout,
        left[candidates],
        right[candidates],
        block.origin + extended.first_places[candidates],
        extended.first_docs[candidates],
    )


def _encode_pairs(
    layout: np.dtype,
    left: np.ndarray,
    right: np.ndarray,
    position: np.ndarray,
    doc_id: np.ndarray,
) -> pa.Table:
    fields = {"left": left, "right": right, "position": position, "doc_id": doc_id}
    return compress(records_of(layout, *(fields[name] for name in layout.names)))


def _rerank(label: str, back: ShuffleRouter, pairs: np.ndarray) -> pa.Table:
    """Assign each group of duplicate pairs in a bucket its minimum `label`: `position`, or `doc_id` on the last pass."""
    # Dense-rank each half first so that the pairs can be sorted on a single integer key.
    left, right = (
        np.unique(pairs[half], return_inverse=True)[1] for half in ("left", "right")
    )
    sort_keys = left * len(pairs) + right
    order = np.argsort(sort_keys)
    _, run_lengths = find_runs(sort_keys[order])
    pairs, run_lengths = (
        pairs.take(order[np.repeat(run_lengths > 1, run_lengths)]),
        run_lengths[run_lengths > 1],
    )
    min_labels = np.minimum.reduceat(pairs[label], lengths_to_offsets(run_lengths)[:-1])
    return back.pack(
        records_of(_REPLY_DTYPE, pairs["position"], np.repeat(min_labels, run_lengths))
    )
