"""Exact self-join of documents on the Jaccard similarity of their word shingles, and the resulting groups.

1. Exact duplicates are removed, and PartEnum signatures are computed for each distinct text.
2. Texts that share a signature are candidates. Each text drops as many of its most frequent
   signatures as the scheme allows, which removes those that come from boilerplate.
3. Candidates are grouped by hub (a representative text), so that every candidate pair shares at least
   one hub. Pairs are never materialised as rows: a task compares all texts of a hub exactly and
   emits the links of a spanning forest.
4. A hub with too many texts for one task is split into blocks. Texts found to be connected to the
   hub need no further comparison with each other, so a huge group of near-duplicates takes linear
   work. Only the candidates that are not connected to the hub are then compared with every block.
5. The connected components of the links form the groups.

Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import find_runs
from footfall.llm.cluster import prepare_workers, stored
from footfall.llm.corpus import (
    WORD_PATTERN,
    content_digest,
    deduplicate_texts,
    sanitize_text,
)
from footfall.llm.part_enum import PartEnum
from footfall.llm.shared_keys import find_shared_keys
from footfall.llm.words import TokenizedTexts, shingle_sets
from footfall.operators.counting import merge_words, word_and_bit
from footfall.operators.graph import find_connected_components
from footfall.operators.joins import MAX_BROADCAST_ROWS, look_up
from footfall.storage import ScratchTable

# Bytes added to each text's length when sizing blocks. This bounds the number of texts in a task.
_TEXT_OVERHEAD = 2048
_MAX_MATRIX_CELLS = 4_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two texts are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. Each task compares two blocks of about `block_bytes` of text; the block size
    affects the execution plan but not the resulting groups.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_bytes: int = 1_500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie above 0 and at most at 1, and a shingle needs a word"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return shingle_sets(TokenizedTexts.of(texts), self.shingle_words)


@dataclass(frozen=True)
class SimilarityJoinResult:
    """Result of the similarity join over distinct texts.

    `links` has `doc_id`, `partner_id` and `similarity`, with each distinct text represented by its first
    document. It holds enough edges to connect every group. `members` has the `digest` of each text with
    duplicates or links, the `component_id` of its group, and `leads`, which marks the group's representative.
    """

    links: DataFrame
    members: DataFrame


def join_similar(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Self-join rows of `doc_id` and `text` on Jaccard similarity. See `group_similar` for the matching rules."""
    prepare_workers(docs.sparkSession)
    nonempty = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter(F.col("text").rlike(WORD_PATTERN))
    texts = deduplicate_texts(nonempty)
    buckets = _build_candidate_buckets(texts, similarity)
    assignments = _assign_hubs(buckets.rows)
    candidates = stored(_attach_texts(assignments.rows, texts.rows), "gathered")
    links = _verify_candidates(candidates.rows, similarity)
    members = stored(_assign_components(texts.rows, links), "members")
    for table in (texts, buckets, assignments, candidates):
        table.discard()
    return SimilarityJoinResult(
        links.select("doc_id", "partner_id", "similarity").distinct(), members.rows
    )


def group_similar(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Words are compared after ASCII lowercasing. A text with fewer words than a shingle forms a single shingle.
    A null text, or one without words, has no shingles and matches nothing. The threshold is inclusive.
    Every row is treated as a separate document, even if its id is duplicated. A row with a null id is
    matched like any other; a group in which all ids are null has a null `component_id`.
    """
    members = join_similar(docs, similarity).members
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    keyed = texts.withColumn("digest", content_digest(F.col("text")))
    shingle_counts = keyed.mapInArrow(
        partial(_count_shingles, similarity),
        "doc_id bigint, digest binary, n_shingles bigint",
    )
    grouped = look_up(shingle_counts, members, ["digest"], "left")
    return grouped.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each `group_similar` group, with all its columns. Ties are broken arbitrarily."""
    near_duplicates = join_similar(docs, similarity).members.filter(~F.col("leads"))
    has_words = sanitize_text().rlike(WORD_PATTERN)
    keyed = docs.filter(has_words).select(
        content_digest(sanitize_text()).alias("digest"),
        "doc_id",
        F.struct("*").alias("row"),
    )
    deduplicated = keyed.groupBy("digest").agg(
        F.min_by("row", _doc_sort_key()).alias("row")
    )
    return (
        deduplicated.join(near_duplicates, "digest", "left_anti")
        .select("row.*")
        .union(docs.filter(~has_words))
    )


def _doc_sort_key(*tie_breakers: str) -> Column:
    """Return a sort key that orders rows by `doc_id`, nulls last."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", *tie_breakers)


def _count_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.drop_columns("text").append_column(
            "n_shingles", pa.array(similarity.sets(batch["text"])[1])
        )


def _compute_signatures(
    similarity: SimilarityConfig, parity: int, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    return PartEnum(similarity.fraction).signatures(*similarity.sets(texts), parity)


def _build_candidate_buckets(
    texts: ScratchTable, similarity: SimilarityConfig
) -> ScratchTable:
    """Return the shared signatures (`key`) of each `text_id` that survive pruning, and its centrality (`central`)."""
    # A word takes a few bytes, and a band has about two signatures for each difference that it allows.
    expected_signatures = (
        texts.measures["bytes"] / 3 * (1 / similarity.threshold - 1)
        + 3 * texts.row_count
    )
    # Even and odd bands never share signatures, and processing them separately halves the largest shuffle.
    signature_fns = [
        partial(_compute_signatures, similarity, parity) for parity in (0, 1)
    ]
    parity_tables = [
        stored(find_shared_keys(texts.rows, fn, expected_signatures), "signatures")
        for fn in signature_fns
    ]
    even, odd = (
        table.rows.withColumn("parity", F.lit(parity))
        for parity, table in enumerate(parity_tables)
    )
    shared = even.union(odd).withColumnRenamed("detail", "spare")
    with_counts = look_up(
        shared, shared.groupBy("key").agg(F.count("*").alias("holders")), ["key"]
    )
    frequency_window = Window.partitionBy("text_id", "parity").orderBy(
        F.desc("holders"), "key"
    )
    with_centrality = with_counts.withColumn(
        "central", F.sum("holders").over(Window.partitionBy("text_id"))
    )
    retained = with_centrality.withColumn(
        "place", F.row_number().over(frequency_window)
    ).filter(F.col("place") > F.col("spare"))
    buckets = stored(retained.select("key", "text_id", "central"), "buckets")
    for table in parity_tables:
        table.discard()
    return buckets


def _assign_hubs(buckets: DataFrame) -> ScratchTable:
    """Return `hub` and `text_id` rows such that any two texts in a bucket share a hub, which includes its own text.

    A bucket's hub is its most central text, and a text's primary hub (`home`) is the most central hub of its buckets.
    Near-duplicates share dozens of buckets but have the same primary hub, so they are compared only once.
    """
    hubs = buckets.groupBy("key").agg(
        F.max(F.struct("central", "text_id")).alias("hub"), F.count("*").alias("size")
    )
    joined = look_up(buckets.drop("central"), hubs.filter(F.col("size") > 1), ["key"])
    primary_hub = F.max("hub").over(Window.partitionBy("text_id"))["text_id"]
    primary_hubs = stored(
        joined.select(
            "key",
            "text_id",
            F.col("hub.text_id").alias("hub"),
            primary_hub.alias("home"),
        ),
        "homes",
    )
    mixed_buckets = (
        primary_hubs.rows.groupBy("key")
        .agg((F.min("home") < F.max("home")).alias("mixed"))
        .filter("mixed")
    )
    secondary_hubs = look_up(
        primary_hubs.rows, mixed_buckets, ["key"], "left_semi"
    ).select("hub", "text_id")
    assignments = stored(
        secondary_hubs.union(primary_hubs.rows.select("home", "text_id")).distinct(),
        "seats",
    )
    primary_hubs.discard()
    return assignments


def _attach_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each hub assignment to its `doc_id` and `text`.

    Most texts have no hub. If a bitmap of the assigned text ids is small enough to broadcast, it is used to
    filter out the unassigned texts before the shuffle.
    """
    text_rows = texts.select("text_id", "doc_id", "text")
    bit_columns = word_and_bit(F.col("text_id"))
    bitmap = merge_words(assignments.withColumns(bit_columns), [])
    if bitmap.count() <= MAX_BROADCAST_ROWS:
        is_assigned = (bit_columns["word_number"] == F.col("word_number")) & (
            bit_columns["word"].bitwiseAND(F.col("word")) != 0
        )
        text_rows = text_rows.join(F.broadcast(bitmap), is_assigned, "left_semi")
    return assignments.join(text_rows, "text_id")


def _verify_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the texts of each hub exactly, and return enough links to span each of its connected components."""
    text_bytes = F.octet_length("text").cast("long") + _TEXT_OVERHEAD

    def count_blocks(byte_sizes: Column) -> Column:
        return F.ceil(F.sum(byte_sizes) / similarity.block_bytes)

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("text_id"), F.col(count_col))

    is_hub = F.col("text_id") == F.col("hub")
    hub_sizes = stored(
        candidates.groupBy("hub").agg(count_blocks(text_bytes).alias("blocks")),
        "hubs",
        most=F.max("blocks"),
    )
    block_ids = F.when(is_hub, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(hash_to_block("blocks"))
    )
    block_links = _compare_tiles(
        look_up(candidates, hub_sizes.rows, ["hub"]).withColumn(
            "tile", F.explode(block_ids)
        ),
        similarity,
    )
    if (hub_sizes.measures["most"] or 0) <= 1:
        return block_links

    multi_block = look_up(
        candidates, hub_sizes.rows.filter(F.col("blocks") > 1), ["hub"], "left_semi"
    )
    hub_connected = block_links.filter("reaches_hub").select(
        "hub", "text_id", "reaches_hub"
    )
    is_resolved = is_hub | F.col("reaches_hub").isNotNull()
    multi_block = multi_block.join(hub_connected, ["hub", "text_id"], "left")
    block_counts = multi_block.groupBy("hub").agg(
        count_blocks(F.when(~is_resolved, text_bytes)).alias("open"),
        count_blocks(F.when(is_resolved, text_bytes)).alias("done"),
    )
    # Unresolved (`open`) blocks are numbered first and paired with every other block.
    # Resolved (`done`) blocks are paired only with unresolved ones.
    block = F.col("block")
    other_block = F.col("other")
    blocked = look_up(multi_block, block_counts.filter(F.col("open") > 0), ["hub"])
    blocked = blocked.withColumn(
        "block",
        F.when(is_resolved, F.col("open") + hash_to_block("done")).otherwise(
            hash_to_block("open")
        ),
    )
    last_block = F.col("open") - 1 + F.when(is_resolved, 0).otherwise(F.col("done"))
    paired = blocked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), last_block))
    ).filter(block != other_block)
    tiled = paired.withColumn(
        "tile",
        F.shiftleft(F.least(block, other_block), 32) + F.greatest(block, other_block),
    )
    return block_links.union(_compare_tiles(tiled, similarity))


def _compare_tiles(tiled: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = (
        "hub bigint, text_id bigint, partner bigint, doc_id bigint, partner_id bigint, similarity double, "
        "reaches_hub boolean"
    )
    tiles = tiled.select("hub", "tile", "text_id", "doc_id", "text").groupBy(
        "hub", "tile"
    )
    return stored(
        tiles.applyInArrow(lambda tile: _find_tile_links(tile, similarity), schema),
        "links",
    ).rows


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    elements, sizes = similarity.sets(tile["text"].combine_chunks())
    intersection = _intersection_sizes(elements, sizes)
    union = sizes[:, None] + sizes - intersection
    adjacency = (
        intersection * similarity.fraction.denominator
        >= union * similarity.fraction.numerator
    )
    hubs = tile["hub"].to_numpy()
    text_ids = tile["text_id"].to_numpy()
    parents, roots = _spanning_forest(
        adjacency, np.lexsort((text_ids, text_ids != hubs))
    )
    children = np.flatnonzero(parents >= 0)
    parents = parents[children]
    return pa.table(
        {
            "hub": hubs[children],
            "text_id": text_ids[children],
            "partner": text_ids[parents],
            "doc_id": tile["doc_id"].take(children),
            "partner_id": tile["doc_id"].take(parents),
            "similarity": intersection[children, parents] / union[children, parents],
            "reaches_hub": text_ids[roots[children]] == hubs[children],
        }
    )


def _intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each pair of different sets, as the incidence matrix times its transpose."""
    order = np.argsort(elements)
    _, frequencies = find_runs(elements[order])
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    columns = np.repeat(np.arange(len(frequencies)), frequencies)
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_width = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, len(frequencies), chunk_width):
        chunk = slice(*np.searchsorted(columns, (start, start + chunk_width)))
        incidence = np.zeros(
            (len(sizes), min(chunk_width, len(frequencies) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    return intersection


def _spanning_forest(
    adjacency: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's parent (-1 for a root) and root, using breadth-first search from the nodes in `order`."""
    parents = np.full(len(adjacency), -1)
    roots = np.full(len(adjacency), -1)
    for root in order.tolist():
        if roots[root] >= 0:
            continue
        frontier = np.array([root])
        while len(frontier):
            roots[frontier] = root
            unvisited_edges = adjacency[frontier] & (roots < 0)
            next_frontier = np.flatnonzero(unvisited_edges.any(axis=0))
            parents[next_frontier] = frontier[
                unvisited_edges[:, next_frontier].argmax(axis=0)
            ]
            frontier = next_frontier
    return parents, roots


def _assign_components(texts: DataFrame, links: DataFrame) -> DataFrame:
    endpoints = links.select(
        F.explode(F.array("text_id", "partner")).alias("member"),
        F.col("partner").alias("group"),
    )
    components = find_connected_components(endpoints).select(
        F.col("member").alias("text_id"), "component"
    )
    members = texts.drop("text").join(components, "text_id", "left")
    members = members.filter(F.col("component").isNotNull() | (F.col("copies") > 1))
    members = members.withColumn("component", F.coalesce("component", "text_id"))
    representatives = members.groupBy("component").agg(
        F.min(_doc_sort_key("digest")).alias("leader")
    )
    is_representative = (F.col("digest") == F.col("leader.digest")).alias("leads")
    return look_up(members, representatives, ["component"]).select(
        "digest", F.col("leader.doc_id").alias("component_id"), is_representative
    )
