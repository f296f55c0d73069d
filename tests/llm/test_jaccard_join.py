"""Tests that PartEnum signatures have no false negatives and that near-duplicate groups match brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import packets, queries
from footfall.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    group_similar,
    join_similar,
)
from footfall.llm.part_enum import PartEnum
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_groups(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [get_shingles(row[1], shingle_size) for row in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = groups[i] | groups[j]
            for index in merged:
                groups[index] = merged
    group_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "17/20", "1"])
@pytest.mark.parametrize(("subparts", "omitted"), [(3, 1), (5, 2)])
def test_shared_signatures_exceed_slack_for_sets_at_threshold(
    threshold, subparts, omitted
):
    scheme = PartEnum(Fraction(threshold), subparts, omitted)
    rng = np.random.default_rng(0)
    for overlap in [*range(1, 150), 3000] * 2:
        union_size = int(overlap / scheme.threshold)
        num_left_only = int(rng.choice([0, rng.integers(union_size - overlap + 1)]))
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        sets = [elements[: num_left_only + overlap], elements[num_left_only:]]
        margins = []
        for parity in (0, 1):
            set_ids, signatures, slack = scheme.signatures(
                np.concatenate(sets), np.array([*map(len, sets)]), parity
            )
            margins.append(
                len(np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1]))
                - slack.max(initial=0)
            )
        assert max(margins) > 0


def test_groups_match_brute_force_for_edge_cases_chains_boilerplate_and_split_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(packets, "BUCKET_RECORDS", 3000)
    rng = random.Random(0)
    chain = [generate_text(10, 100)]
    words = generate_text(11, 23).split()
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 1))
    large_cluster = [
        replace_random_words(generate_text(12, 120), seed, rng.randrange(6))
        for seed in range(120)
    ]
    large_cluster += [replace_random_words(text, 999, 1) for text in large_cluster[:40]]
    with_boilerplate = [
        f"{generate_text(13, 40)} {generate_text(seed, rng.randrange(1, 9))}"
        for seed in range(100, 140)
    ]
    boundary_cases = [" ".join(words[:count]) for count in (23, 20, 17)] + [
        "a b",
        "A\tb ",
        "a b c",
    ]
    texts = chain + large_cluster + with_boilerplate + boundary_cases
    rows = [*EDGE_CASE_DOCS, *zip(rng.sample(range(100, 9000), len(texts)), texts)]
    actual = group_similar(
        documents(spark, rows).repartition(3),
        SimilarityConfig(4, 0.85, block_bytes=60_000),
    )
    assert_same_rows(collect_sorted_rows(actual), brute_force_groups(rows, 4, 85))


def test_large_group_yields_spanning_edges_with_exact_similarity(spark):
    base_text = generate_text(0, 200)
    texts = [base_text] * 50 + [f"{base_text} end{i}" for i in range(1500)]
    edges = collect_sorted_rows(
        join_similar(
            documents(spark, list(enumerate(texts))),
            SimilarityConfig(block_bytes=400_000),
        ).links
    )
    assert len(edges) == 1500
    for left_id, right_id, similarity in edges:
        left = get_shingles(texts[left_id], 5)
        right = get_shingles(texts[right_id], 5)
        assert similarity == len(left & right) / len(left | right)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = documents(
        spark,
        [
            *EDGE_CASE_DOCS,
            (0, replace_random_words(EDGE_CASE_DOCS[7][1], 0, 1), "en", "z", 1),
            EDGE_CASE_DOCS[1],
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated, "doc_id")] == [
        -(2**63),
        0,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
        2**63 - 1,
        None,
    ]


def test_corpus_groups_match_brute_force(spark, shop_dir):
    docs = fetch_sql_rows(shop_dir, "SELECT doc_id, text FROM documents")
    assert collect_sorted_rows(
        queries.near_duplicate_groups(spark, shop_dir)
    ) == brute_force_groups(docs, 4, 85)
