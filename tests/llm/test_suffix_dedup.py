"""Tests that substring deduplication matches a brute-force lookup of every window in all earlier documents."""

import hashlib
import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import cluster, packets, prefix_doubling, queries, suffix_dedup, waves
from footfall.llm.suffix_dedup import AnchorSampler, remove_duplicate_substrings
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows, setting, fetch_sql_rows


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    min_doc_ids, results = {}, []
    for doc_id, text in texts:
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            min_doc_ids[text[start : start + length]] = min(
                doc_id, min_doc_ids.get(text[start : start + length], doc_id)
            )
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if min_doc_ids[text[start : start + length]] < doc_id:
                removed_mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", removed_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removed_mask)
                    if not is_removed
                ),
            )
        )
    return results


@pytest.mark.parametrize("window", [16, 50, 129])
def test_window_anchor_is_independent_of_position(window):
    text = generate_text(0, 12_000).encode()
    sampler = AnchorSampler(window)
    _, hashes, offsets = sampler(pa.array([text]))
    full_text_anchors = set(zip(offsets.tolist(), hashes.tolist()))
    assert len(full_text_anchors) < 2 * len(text) / sampler.reach
    for start in np.linspace(0, len(text) - window, 400, dtype=int).tolist():
        _, (anchor_hash,), (anchor_offset,) = sampler(
            pa.array([text[start : start + window]])
        )
        assert (start + anchor_offset, anchor_hash) in full_text_anchors


@pytest.mark.parametrize(("length", "fan_out"), [(16, 4), (50, packets.FAN_OUT)])
def test_deduplicates_edge_cases_and_varied_length_repeats_across_blocks(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(packets, "BUCKET_RECORDS", 5000)
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 600)
    rng = random.Random(length)
    source = generate_text(7, 900)
    texts = [
        source,
        source,
        source[:30],
        source[30:60],
        replace_random_words(source, 0, 40),
        EDGE_CASE_DOCS[4][1][-5000:],
    ]
    texts += [f"{size}#{source[size * 40 : size * 41]}#{size}" for size in range(8, 60)]
    texts += [
        "ab" * 300,
        "ba" * 40,
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "猫" * 17,
        "犬猫" + "猫" * 15 + "猪",
        generate_text(8, 30) * 2,
    ]
    texts += ["".join(rng.choices("aaaaaaab", k=300)) for _ in range(12)]
    rows = [
        *EDGE_CASE_DOCS,
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        (6, generate_text(3, 80) + " more"),
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        deduped_rows = remove_duplicate_substrings(
            documents(spark, rows), length
        ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, length))


def test_shuffle_size_is_bounded_by_input_size_with_heavy_duplication_and_multiple_hops(
    spark, monkeypatch
):
    def deliver_and_measure(router, packets_df):
        size = packets_df.agg(F.sum(F.length("records"))).first()[0] or 0
        shuffles.append((size, packets.hop_count(router.buckets)))
        return original_delivered(router, packets_df)

    shuffles = []
    original_delivered = packets.ShuffleRouter.delivered
    monkeypatch.setattr(packets.ShuffleRouter, "delivered", deliver_and_measure)
    monkeypatch.setattr(packets, "BUCKET_RECORDS", 200)
    monkeypatch.setattr(packets, "FAN_OUT", 4)
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 30_000)
    monkeypatch.setattr(waves, "MIN_ROOM", 1)
    rows = [
        (doc_id, f"{doc_id} {generate_text(9, 160)} {doc_id}") for doc_id in range(80)
    ]
    deduped_rows = remove_duplicate_substrings(documents(spark, rows)).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, 50))
    assert max(hops for _, hops in shuffles) > 1
    assert max(size * hops for size, hops in shuffles) <= 1.5 * sum(
        len(text.encode()) for _, text in rows
    )


def test_shuffles_only_suffixes_that_may_occur_in_another_block(spark, monkeypatch):
    def in_waves_spy(pending_tables, *args):
        record_counts.append(sum(table.measures["records"] for table in pending_tables))
        return waves.in_waves(pending_tables, *args)

    record_counts = []
    monkeypatch.setattr(prefix_doubling, "in_waves", in_waves_spy)
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 20_000)
    # Synthetic passages. Both documents containing a passage usually share a block; short excerpts usually land in others.
    rows = [
        (doc_id, f"{doc_id} {generate_text(100 + doc_id // 2, 120)} {doc_id}")
        for doc_id in range(160)
    ]
    rows += [(-1 - i, generate_text(100 + i, 120)[200:260]) for i in range(20)]
    rows += [(None, rows[0][1]), (500, None), (501, ""), rows[1], (1, rows[3][1])]
    deduped_rows = remove_duplicate_substrings(documents(spark, rows)).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, 50))
    assert (
        0 < min(record_counts)
        and max(record_counts) < sum(len(text or "") for _, text in rows) / 8
    )


def test_texts_and_fragments_are_each_shuffled_once(spark, monkeypatch, capsys):
    def explain_and_materialise(materialise_fn, df, *args, **kwargs):
        df.explain("formatted")
        return materialise_fn(df, *args, **kwargs)

    for name in [name for name in vars(cluster) if name.startswith("materialise")]:
        monkeypatch.setattr(
            cluster, name, partial(explain_and_materialise, getattr(cluster, name))
        )
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 600)
    rows = [
        (doc_id, f"{(doc_id or 0) % 4} {generate_text(9, 160)}")
        for doc_id in (0, 0, 1, 2, 3, 4, 4, None)
    ]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduped_df = remove_duplicate_substrings(documents(spark, rows))
        deduped_df.explain("formatted")
        actual = [
            (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
            for doc_id, size, spans, remaining in deduped_df.collect()
        ]
    assert_same_rows(actual, brute_force_dedup(rows, 50))
    exchange_inputs = " ".join(
        re.findall(r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE)
    )
    # In the shuffle that merges duplicates, the text column is named after its aggregate function, `first`.
    assert re.findall(r"\b(first|text|bytes)#", exchange_inputs) == ["first", "bytes"]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("footfall_")
    ]


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (1, None),
            (1, None),
            (2, "short"),
            (None, None),
            *[(None, generate_text(1, 30))] * 2,
        ],
    ],
)
def test_rows_are_unchanged_when_no_text_is_eligible_for_dedup(spark, rows):
    deduped_rows = remove_duplicate_substrings(documents(spark, rows)).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in deduped_rows
    ]
    assert_same_rows(actual, brute_force_dedup(rows, 50))


def test_corpus_dedup_matches_brute_force(spark, shop_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_dedup(
            fetch_sql_rows(shop_dir, "SELECT doc_id, text FROM documents"), 50
        )
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, shop_dir)) == expected
