"""Tests for the HMM language model: forward-backward recursions, Baum-Welch training and exact unigram counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.hidden_markov import HiddenMarkovModel, baum_welch
from footfall.llm.language_model import LanguageModelConfig, score_documents
from tests.llm.texts import EDGE_CASE_DOCS, documents, split_words
from tests.support import collect_sorted_rows, fetch_sql_rows

SEQUENCES = [[0], [3, 1, 1, 2, 0], [2, 2], [1, 0, 3, 3, 2], [0, 1, 2]]


def to_arrow_array(sequences) -> pa.Array:
    return pa.array([np.array(sequence, "<u2").tobytes() for sequence in sequences])


def compute_unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    tokenized_docs = [(doc_id, [*split_words(text), None]) for doc_id, text, *_ in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    scores = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for doc_id, tokens in tokenized_docs
    ]
    sorted_scores = sorted(
        scores, key=lambda row: [(value is None, value) for value in row]
    )
    return [(*row[:5], pytest.approx(row[5])) for row in sorted_scores]


def test_likelihoods_and_expected_counts_match_sum_over_all_paths():
    rng = np.random.default_rng(0)
    model = HiddenMarkovModel(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    likelihoods, counts = [], np.zeros((1 + 3 + 4, 3))
    for symbols in SEQUENCES:
        weights = {
            path: model.initial[path[0]]
            * math.prod(model.transitions[step] for step in pairwise(path))
            * model.emissions[symbols, path].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(weights.values()))
        for path, weight in weights.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (row_indices, [*path, *path]), weight / likelihoods[-1])
    assert model.log10_likelihoods(to_arrow_array(SEQUENCES)) == pytest.approx(
        np.log10(likelihoods)
    )
    assert model.expected_counts(to_arrow_array(SEQUENCES)) == pytest.approx(
        counts, rel=1e-4
    )


def test_distributed_training_matches_local_training_and_increases_likelihood(spark):
    rng = np.random.default_rng(1)
    sequences = to_arrow_array(rng.integers(0, 2, 40) + 2 * (i % 2) for i in range(60))
    frequencies = np.full(4, 0.25)
    models = [HiddenMarkovModel.guess(frequencies, 2, seed=0)]
    for _ in range(3):
        models.append(
            HiddenMarkovModel.from_counts(
                models[-1].expected_counts(sequences), frequencies
            )
        )
    likelihoods = [model.log10_likelihoods(sequences).mean() / 40 for model in models]
    assert likelihoods == sorted(likelihoods) and likelihoods[-1] > math.log10(0.45)
    trained = baum_welch(
        spark.createDataFrame(pa.table({"symbols": sequences})).repartition(3),
        frequencies,
        2,
        3,
        0,
    )
    assert trained.emissions == pytest.approx(models[-1].emissions, rel=1e-3)


def test_edge_case_scores_match_whether_vocabulary_is_broadcast_or_joined(spark):
    def compute_scores(head_words: int) -> list[tuple]:
        config = LanguageModelConfig(
            states=2, passes=1, word_symbols=5, ending_classes=7, head_words=head_words
        )
        return collect_sorted_rows(
            score_documents(
                documents(spark, EDGE_CASE_DOCS), F.col("doc_id") == 6, config
            )
        )

    join_scores = compute_scores(5)
    broadcast_scores = compute_scores(100_000)
    assert [row[:6] for row in join_scores] == compute_unigram_scores(
        EDGE_CASE_DOCS, lambda doc_id: doc_id == 6
    )
    assert [row[6] for row in join_scores] == pytest.approx(
        [row[6] for row in broadcast_scores]
    )
    assert all(-math.inf < row[6] < 0 for row in join_scores)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, shop_dir):
    scores = collect_sorted_rows(queries.language_model_scores(spark, shop_dir))
    docs = fetch_sql_rows(shop_dir, "SELECT doc_id, text FROM documents")
    assert [row[:6] for row in scores] == compute_unigram_scores(
        docs, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert (
        np.mean(
            [
                score > baseline
                for _, held_out, *_, baseline, score in scores
                if held_out
            ]
        )
        > 0.95
    )
