"""Find fingerprints shared by multiple texts when the vast majority are unique.

A group-by followed by a join would shuffle every fingerprint twice; this module shuffles them once. To
avoid skew, the fingerprints of a key that a task already knows to be shared are partitioned by text id
instead of by key, and a single marker record is sent to the key's bucket to match fingerprints from other
tasks. A hot key found in a third of the corpus thus sends its bucket one record per million fingerprints.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import mix64, find_runs
from footfall.llm.packets import PACKET_SCHEMA, ShuffleRouter, bucket_count, records_of

# Maps a batch of texts to three aligned arrays: the text index, a 64-bit key, and an integer payload.
Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, ...]]

FINGERPRINT_DTYPE = np.dtype(
    [("key", "<i8"), ("text_id", "<i8"), ("known", "?"), ("detail", "<i4")]
)

_MARKER_TEXT_ID = -1
_FINGERPRINTS_PER_BATCH = 1_000_000


def _to_arrow_table(shared: np.ndarray) -> pa.Table:
    return pa.table(
        {name: shared[name].copy() for name in ("key", "text_id", "detail")}
    )


def find_shared_keys(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    expected_count: float,
    postprocess: Callable[[np.ndarray], pa.Table] = _to_arrow_table,
    schema: str = "key bigint, text_id bigint, detail int",
) -> DataFrame:
    """Return every fingerprint whose key also occurs in another text, converted to rows by `postprocess`.

    `texts` must have a unique, non-negative `text_id` and a non-null `text`. `expected_count` is the
    estimated total number of fingerprints.
    """
    router = ShuffleRouter(
        FINGERPRINT_DTYPE, _get_shuffle_addresses, bucket_count(expected_count)
    )
    packets_df = texts.select("text_id", "text").mapInArrow(
        partial(_route_fingerprints, fingerprinter, router), PACKET_SCHEMA
    )
    return router.per_bucket(
        packets_df, lambda prints: postprocess(_filter_shared(prints)), schema
    )


def by_text(prints: np.ndarray) -> np.ndarray:
    """Hash `text_id` into a shuffle address that sends all fingerprints of a text to the same bucket."""
    return mix64(prints["text_id"].astype(np.uint64))


def _get_shuffle_addresses(prints: np.ndarray) -> np.ndarray:
    addresses = prints["key"].astype(np.uint64)
    shared_indices = np.flatnonzero(prints["known"])
    addresses[shared_indices] = by_text(prints.take(shared_indices))
    return addresses


def _route_fingerprints(
    fingerprinter: Fingerprinter,
    route: ShuffleRouter,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for prints in _iter_fingerprints(fingerprinter, batches):
        shared_indices, shared_keys = _find_shared(prints)
        prints["known"][shared_indices] = True
        markers = records_of(FINGERPRINT_DTYPE, shared_keys, _MARKER_TEXT_ID, False, 0)
        yield from route.pack(np.concatenate([prints, markers])).to_batches()


def _iter_fingerprints(
    fingerprinter: Fingerprinter, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        text_indices, keys, details = fingerprinter(batch["text"])
        text_ids = batch["text_id"].to_numpy()[text_indices]
        buffer.append(
            records_of(FINGERPRINT_DTYPE, keys.view(np.int64), text_ids, False, details)
        )
        if sum(map(len, buffer)) >= _FINGERPRINTS_PER_BATCH:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _filter_shared(prints: np.ndarray) -> np.ndarray:
    is_shared = prints["known"].copy()
    is_shared[_find_shared(prints)[0]] = True
    return prints.compress(is_shared & (prints["text_id"] != _MARKER_TEXT_ID))


def _find_shared(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distinct keys of fingerprints shared by multiple texts. A marker counts as a text."""
    keys = prints["key"].copy()
    order = np.argsort(keys)
    keys = keys[order]
    text_ids = prints["text_id"][order]
    starts, lengths = find_runs(keys)
    differs_from_first = text_ids != np.repeat(text_ids[starts], lengths)
    is_shared = np.zeros(len(starts), bool)
    is_shared[
        np.searchsorted(starts, np.flatnonzero(differs_from_first), "right") - 1
    ] = True
    return order[np.repeat(is_shared, lengths)], keys[starts[is_shared]]
