"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

`tokenize_and_chunk` splits documents into chunks of tokens, `pack_pieces` assigns each chunk a sequence
and offset, and `assemble_sequences` builds the padded sequences. Only documents longer than a sequence
are split. Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from footfall.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from footfall.llm.cluster import prepare_workers, stored
from footfall.llm.corpus import sanitize_text
from footfall.llm.vocabularies import TextEncoder

SEQUENCE_LENGTH = 2048
# sequence_id = group number * SEQUENCES_PER_GROUP + index of the sequence within its group.
SEQUENCES_PER_GROUP = 1 << 24


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split the ids into chunks of `capacity` tokens plus any remainder.

    Returns `doc_id`, the chunk's `start` and `length`, the document's `doc_tokens`, and the token `ids`.
    A null or empty text yields one chunk containing only `end_id`. Document ids are passed through, so
    they may be null, and duplicate rows are each chunked.
    """
    prepare_workers(docs.sparkSession)
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        partial(_chunk_batches, tokenizer_path, end_id, capacity), schema
    )


def _chunk_batches(
    path: str, end_id: int, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(path)
        ids, offsets = encoder.encode(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(doc_tokens)), chunk_counts)
        starts = concat_ranges(0, chunk_counts) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        terminated_ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": to_binary_array(terminated_ids, lengths_to_offsets(lengths)),
            }
        )


def pack_pieces(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, so that each sequence is filled contiguously from 0.

    `chunks` has `doc_id`, `start` and a `length` of at most `capacity`. Other columns are passed through,
    except that any existing `sequence_id` and `offset` are replaced. Chunks are randomly partitioned,
    regardless of their ids, into groups of about `group_size`. Each group is an unbiased sample of the
    lengths and is packed independently. Chunks of equal length are placed in order of `doc_id` and `start`.
    """
    prepare_workers(chunks.sparkSession)
    random_key = F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)).alias("lot")
    # Materialise the random keys so that a retried task assigns its chunks to the same groups.
    randomized = stored(
        chunks.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"), random_key
        ),
        "pieces",
    )
    group = F.pmod("lot", F.lit(max(math.ceil(randomized.row_count / group_size), 1)))
    keyed = randomized.rows.select(
        group.alias("group"), "piece", "piece.length", "piece.doc_id", "piece.start"
    )
    schema = (
        StructType([keyed.schema["piece"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    packed = keyed.groupBy("group").applyInArrow(
        lambda rows: _pack_group(rows, capacity), schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def _pack_group(rows: pa.Table, capacity: int) -> pa.Table:
    rows = rows.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
    )
    bins, offsets = np.array(
        first_fit(rows["length"].to_pylist(), capacity), np.int64
    ).T
    sequence_ids = rows["group"][0].as_py() * SEQUENCES_PER_GROUP + bins
    return pa.table(
        {"piece": rows["piece"], "sequence_id": sequence_ids, "offset": offsets}
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Place each item, in order, into the first bin with enough free space, and return its bin and offset.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so finding a bin and updating it both take logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    placements = []
    for length in lengths:
        if not 0 <= length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        placements.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return placements


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, `ids` padded to `capacity`, and its chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(
            concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
        ).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
