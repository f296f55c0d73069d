"""Tests that sliding SimHash and the Hamming index match brute force, and that injected benchmark items are found."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from footfall.llm import queries, simhash
from footfall.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from footfall.llm.simhash import HammingIndex, SlidingSimHash, window_fingerprints
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)

BENCHMARK_ITEMS = [
    generate_text(100 + num_words, num_words) for num_words in (*range(5, 70), 400)
]


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", list(rows))
    )


@pytest.mark.parametrize("length", [1, 13, 255, 301])
def test_sliding_simhash_matches_per_window_majority_vote(length, monkeypatch):
    hashes = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    hashes[300:700] = 2**64 - 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    votes = [
        bits[start : start + length].sum(axis=0)
        for start in range(len(hashes) - length + 1)
    ]
    expected = [
        sum(1 << bit for bit in np.flatnonzero(2 * counts > length).tolist())
        for counts in votes
    ]
    assert SlidingSimHash(hashes, length).windows(length).tolist() == expected
    monkeypatch.setattr(simhash, "_VOTES_AT_ONCE", 70)
    assert window_fingerprints(hashes, [3, length])[length].tolist() == expected


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 11, 13])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.choice(64, i % 16, replace=False).tolist())
        for i in range(4000)
    ]
    probes = rng.choice(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex.of(fingerprints, radius).search(probes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(max_index_bytes=400_000)],
    ids=["one pass", "several"],
)
def test_finds_all_verbatim_and_most_edited_items_across_lengths(spark, search):
    transforms = [
        lambda item: item,
        lambda item: f"{generate_text(1, 300)} “{item.upper().replace(' ', ',\n')}”",
        lambda item: f"{generate_text(2, 9)} {replace_random_words(item, len(item), 1)} {generate_text(3, 9)}",
        lambda item: " ".join(reversed(item.split())),
        lambda item: item[: len(item) // 2],
        lambda item: item[len(item) // 2 :],
    ]
    rows = [
        (10 * item_id + i, transform(item))
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        for i, transform in enumerate(transforms)
    ]
    leaks_by_doc = dict(
        find_leaks(
            documents(spark, rows), benchmark(spark, enumerate(BENCHMARK_ITEMS)), search
        ).collect()
    )
    for item_id in range(len(BENCHMARK_ITEMS)):
        assert (
            leaks_by_doc[10 * item_id]
            == leaks_by_doc[10 * item_id + 1]
            == [(item_id, 1.0)]
        )
        assert (
            leaks_by_doc[10 * item_id + 3]
            == leaks_by_doc[10 * item_id + 4]
            == leaks_by_doc[10 * item_id + 5]
            == []
        )
    edited_doc_leaks = [
        leaks_by_doc[10 * item_id + 2] for item_id in range(15, len(BENCHMARK_ITEMS))
    ]
    assert (
        np.mean(
            [
                len(leaks) == 1 and 0.8 <= leaks[0].similarity < 1
                for leaks in edited_doc_leaks
            ]
        )
        >= 0.9
    )


def brute_force_best_window_score(item_words: list[str], doc_words: list[str]) -> float:
    def weigh_bigrams(words: list[str]) -> Counter:
        return Counter(
            {
                bigram: count * len("".join(bigram).encode())
                for bigram, count in Counter(pairwise(words)).items()
            }
        )

    item_weights = weigh_bigrams(item_words)
    windows = (
        weigh_bigrams(doc_words[i : i + len(item_words)])
        for i in range(len(doc_words) - len(item_words) + 1)
    )
    return max(
        2 * (item_weights & window).total() / (item_weights.total() + window.total())
        for window in windows
    )


def test_matches_brute_force_with_inserted_deleted_and_replaced_words(spark):
    rng = random.Random(0)
    items = BENCHMARK_ITEMS[10:55]
    rows = []
    expected = {}
    for doc_id, item in enumerate(items * 12):
        words = item.split()
        for _ in range(rng.randint(1, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], ["more", words[pos]]])
        rows.append(
            (doc_id, " ".join([generate_text(1, 9), *words, generate_text(2, 9)]))
        )
        if (
            similarity := brute_force_best_window_score(
                item.split(), rows[-1][1].split()
            )
        ) >= 0.8:
            expected[doc_id] = similarity
    results = find_leaks(
        documents(spark, rows), benchmark(spark, enumerate(items))
    ).collect()
    actual = {doc_id: leaks[0].similarity for doc_id, leaks in results if leaks}
    assert actual == pytest.approx({doc_id: expected[doc_id] for doc_id in actual})
    assert len(actual) >= 0.97 * len(expected) > 300


def test_finds_all_items_in_long_document_searched_in_chunks(spark):
    docs = documents(
        spark, [(1, " ".join([generate_text(1, 65_000), *BENCHMARK_ITEMS]))]
    )
    leaks = find_leaks(docs, benchmark(spark, enumerate(BENCHMARK_ITEMS))).first().leaks
    assert leaks == [(item_id, 1.0) for item_id in range(len(BENCHMARK_ITEMS))]


def test_drop_contaminated_handles_edge_case_documents_and_items(spark):
    doc_suffix = " ".join(EDGE_CASE_DOCS[4][1].split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (None, doc_suffix),
        *[(4, EDGE_CASE_DOCS[7][1])] * 2,
    ]
    docs = documents(spark, EDGE_CASE_DOCS)
    clean_docs = drop_contaminated(docs, benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        [row[:5] for row in collect_sorted_rows(clean_docs)],
        [*EDGE_CASE_DOCS[:4], *EDGE_CASE_DOCS[5:7], *EDGE_CASE_DOCS[8:]],
    )
    assert drop_contaminated(docs, benchmark(spark, [])).count() == len(EDGE_CASE_DOCS)
    assert (
        drop_contaminated(
            documents(spark, EDGE_CASE_DOCS[:2]), benchmark(spark, items)
        ).count()
        == 2
    )


def test_flags_exactly_the_documents_containing_a_benchmark_item(spark, shop_dir):
    items = [
        text.casefold()
        for (text,) in fetch_sql_rows(shop_dir, "SELECT text FROM benchmark")
    ]
    docs = fetch_sql_rows(shop_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in docs
    ]
    assert (
        collect_sorted_rows(
            queries.benchmark_leaks(spark, shop_dir), "doc_id", "contaminated"
        )
        == expected
    )
    assert any(is_contaminated for _, is_contaminated in expected)
