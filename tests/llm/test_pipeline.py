"""Tests for the corpus pipeline stages on known-bad documents, edge-case rows and empty tables."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm import queries
from footfall.llm.corpus import DOCUMENTS, PAGES
from footfall.sources.tables import Table
from tests.llm.texts import (
    EDGE_CASE_DOCS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.odd_shop import write_table
from tests.support import collect_sorted_rows

BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int")
BENCHMARK_ITEM = generate_text(50, 30)


def write_docs(path, docs: list[tuple]) -> str:
    for table, rows in {
        DOCUMENTS: docs,
        BENCHMARK: [(0, BENCHMARK_ITEM)],
        LABELS: [],
        PAGES: [],
    }.items():
        write_table(table, rows, table.path(str(path)))
    return str(path)


def test_drops_bad_documents_redacts_secrets_and_packs_the_rest(
    spark, tmp_path, tokenizer_path
):
    texts = [
        generate_text(0, 200) + " #" * 100,
        generate_text(0, 200),
        generate_text(0, 200),
        replace_random_words(generate_text(0, 200), 0, 2),
        f"{generate_text(1, 90)} {BENCHMARK_ITEM} {generate_text(2, 90)}",
        f"{generate_text(3, 50)} password=made-up-for-the-test",
        generate_text(4, 3000),
    ]
    input_dir = write_docs(
        tmp_path,
        [(doc_id, text, "en", "site", len(text)) for doc_id, text in enumerate(texts)],
    )
    expected = []
    for doc_id, text in (
        (1, texts[1]),
        (5, f"{generate_text(3, 50)} password=[SECRET]"),
        (6, texts[6]),
    ):
        ids = np.array(
            [*Tokenizer.from_file(tokenizer_path).encode(text).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start, zlib.crc32(ids[start : start + 2048]))
            for start in range(0, len(ids), 2048)
        ]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, input_dir), "doc_id", "start", "ids_crc32"
        )
        == expected
    )


def test_written_sequences_contain_clean_documents_followed_by_padding(
    spark, tmp_path, tokenizer_path
):
    texts = [generate_text(0, 200), generate_text(1, 100), "too short"]
    output_dir = str(tmp_path / "sequences")
    input_dir = write_docs(
        tmp_path,
        [(doc_id, text, "en", "site", len(text)) for doc_id, text in enumerate(texts)],
    )
    corpus_pipeline.write_sequences(spark, input_dir, output_dir, pad_id=7)
    (sequence,) = spark.read.parquet(output_dir).collect()
    ids = [
        token
        for text in texts[:2]
        for token in (*Tokenizer.from_file(tokenizer_path).encode(text).ids, 1)
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [7] * (2048 - len(ids))
    assert sequence.doc_ids == [0, 1]


# Seven rows pass every quality rule, but one of them is dropped because three of its source's four rows fail.
@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", 6),
        ("near_duplicates", 10),
        ("decontamination", 13),
        ("secret_scan", 13),
        ("packing", 13),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, kept):
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, documents(spark, EDGE_CASE_DOCS), write_docs(tmp_path, [])
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
    assert len(result_df.collect()) == kept


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.quality_posteriors,
        queries.secret_spans,
        queries.language_model_scores,
        queries.url_verdicts,
        queries.page_articles,
        queries.benchmark_leaks,
        queries.quality_verdicts,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_docs(tmp_path, [])).collect() == []
