"""Tests that sequence packing preserves every token, adds little padding and matches naive first-fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.packing import (
    SEQUENCES_PER_GROUP,
    assemble_sequences,
    tokenize_and_chunk,
    first_fit,
    pack_pieces,
)
from footfall.llm.vocabularies import TextEncoder, vocabulary_path
from tests.llm.texts import EDGE_CASE_DOCS, documents
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)


def encode_texts(path: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [
        encoded.ids
        for encoded in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_tournament_tree_first_fit_matches_linear_search():
    lengths = sorted(random.Random(0).choices(range(1, 101), k=500), reverse=True)
    bin_usage, expected = [0] * len(lengths), []
    for length in lengths:
        bin_index = next(i for i, used in enumerate(bin_usage) if used + length <= 100)
        expected.append((bin_index, bin_usage[bin_index]))
        bin_usage[bin_index] += length
    assert first_fit(lengths, 100) == expected
    with pytest.raises(ValueError, match="does not fit"):
        first_fit([101], 100)


@pytest.mark.parametrize("file_name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer_ids(file_name):
    fragments = [
        *" \n\t.,'sé×Ж猫😀7-",
        " ",
        " ",
        "ab",
        "'ll",
        "..",
        "\u00a0",
        "\u2003",
        "\x85",
        "\u3000",
        "\u1680",
        "\x1c",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(5000)]
    texts += [f" a{chr(code_point)}b" for code_point in range(0x500)]
    ids, offsets = TextEncoder(vocabulary_path(file_name)).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == encode_texts(
        vocabulary_path(file_name), texts
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_path):
    pieces_df = tokenize_and_chunk(
        documents(spark, EDGE_CASE_DOCS), tokenizer_path, end_id=1, capacity=256
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "0 AS offset", "0 AS lot", "0 AS piece"),
        256,
        group_size=100,
    )
    actual = []
    for _, n_tokens, ids, doc_ids, offsets in assemble_sequences(
        packed_df, pad_id=50256, capacity=256
    ).collect():
        ids = np.frombuffer(ids, "<u4").tolist()
        assert ids[n_tokens:] == [50256] * (256 - n_tokens)
        actual += [
            (doc_id, *ids[start:end])
            for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], n_tokens])
        ]
    encoded = zip(
        EDGE_CASE_DOCS, encode_texts(tokenizer_path, [row[1] for row in EDGE_CASE_DOCS])
    )
    expected = [
        (row[0], *[*ids, 1][start : start + 256])
        for row, ids in encoded
        for start in range(0, len(ids) + 1, 256)
    ]
    assert_same_rows(actual, expected)


def test_duplicate_rows_are_distributed_across_groups(spark):
    packed_df = pack_pieces(
        create_df(
            spark, "doc_id bigint, start bigint, length bigint", [(7, 0, 5)] * 3000
        ),
        10,
        300,
    )
    group_sizes = np.bincount(
        [
            sequence_id // SEQUENCES_PER_GROUP
            for (sequence_id,) in collect_sorted_rows(packed_df, "sequence_id")
        ]
    )
    assert len(group_sizes) == 10 and group_sizes.max() < 400


def test_packs_entire_corpus_with_little_padding(spark, shop_dir, tokenizer_path):
    doc_ids, texts = zip(
        *fetch_sql_rows(shop_dir, "SELECT doc_id, text FROM documents")
    )
    ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(doc_ids, encode_texts(tokenizer_path, texts))
    }
    pieces = collect_sorted_rows(queries.packed_pieces(spark, shop_dir))
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, checksum, total, _, _ in pieces:
        assert (start, checksum, total) == (
            doc_lengths[doc_id],
            zlib.crc32(ids_by_doc[doc_id][start : start + length]),
            len(ids_by_doc[doc_id]),
        )
        doc_lengths[doc_id] += length
    for sequence_id, offset, length in sorted(
        (*piece[5:], piece[2]) for piece in pieces
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.995 * 2048 * len(sequence_lengths)
