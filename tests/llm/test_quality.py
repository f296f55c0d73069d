"""Tests for quality rule counts, the quality classifier, and shrinkage of small sites towards the corpus prior."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.corpus import DOCUMENTS, read_labels
from footfall.llm.quality_classifier import classify_quality, with_site_priors
from footfall.llm.quality_rules import drop_low_quality, evaluate_documents
from footfall.llm.shrinkage import MAX_STRENGTH, estimate_prior_strength
from tests.llm.texts import EDGE_CASE_DOCS, documents, generate_text, split_words
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_quality_counts(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_edge_case_counts_match_reference(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (8, "a b c d e f\n \n \na b c d e f\na b c d E f\r\n<#>"),
        (9, "a a a a a a"),
    ]
    actual = collect_sorted_rows(
        evaluate_documents(documents(spark, rows)), "doc_id", *COUNT_COLUMNS
    )
    assert_same_rows(
        actual, [(row[0], *compute_quality_counts(row[1])) for row in rows]
    )


def test_corpus_counts_match_reference_and_verdicts_agree_with_labels(spark, shop_dir):
    verdicts = collect_sorted_rows(
        queries.quality_verdicts(spark, shop_dir),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    docs = fetch_sql_rows(
        shop_dir,
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)",
    )
    assert [row[:6] for row in verdicts] == [
        (doc_id, *compute_quality_counts(text)) for doc_id, text, _ in docs
    ]
    assert all(
        failed == (n_words < 10 or 100 * n_repeats > 20 * n_words)
        for _, n_words, _, _, _, n_repeats, failed, _ in verdicts
    )
    assert not any(failed and kept for *_, failed, kept in verdicts)
    label_matches = [
        row[-1] == bool(doc[2])
        for row, doc in zip(verdicts, docs)
        if doc[2] is not None and not row[-2]
    ]
    assert np.mean(label_matches) >= 0.99


def test_drops_passing_documents_from_bad_hosts_but_not_small_or_null_hosts(spark):
    sites = {
        "spam": (90, 10),
        "tiny": (2, 1),
        None: (30, 1),
        **{f"good {n}": (n % 4, 20) for n in range(30)},
    }
    texts = [
        (text, host)
        for host, (n_bad, n_good) in sites.items()
        for text in ["short"] * n_bad + [generate_text(0, 10)] * n_good
    ]
    docs_df = documents(spark, [(None, text, None, host) for text, host in texts])
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(collect_sorted_rows(filtered_df, "source")) == {
        (host,): n_good for host, (_, n_good) in sites.items() if host != "spam"
    }


def test_recovers_beta_prior_strength(spark):
    rng = np.random.default_rng(0)
    trials = rng.integers(1, 200, 3000)

    def fit_strength(rates) -> float:
        rows = list(zip(trials.tolist(), rng.binomial(trials, rates).tolist()))
        return estimate_prior_strength(
            create_df(spark, "trials bigint, hits bigint", rows)
        )

    assert fit_strength(rng.beta(4, 16, len(trials))) == pytest.approx(20, rel=0.15)
    assert fit_strength(0.2) == MAX_STRENGTH


def test_classifier_is_accurate_on_held_out_labels(spark, shop_dir):
    labels_df = read_labels(spark, shop_dir)
    train_df = labels_df.filter(F.col("doc_id") % 2 == 0)
    predictions = dict(
        collect_sorted_rows(
            classify_quality(DOCUMENTS.load(spark, shop_dir), train_df, path="lang"),
            "doc_id",
            "kept",
        )
    )
    for quality in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id, label in collect_sorted_rows(labels_df, "doc_id", "quality")
            if doc_id % 2 and label == quality
        ]
        assert (
            np.mean([predictions[doc_id] == quality for doc_id in held_out_ids]) >= 0.9
        )


def test_uncertain_document_falls_back_to_path_then_host_then_corpus_prior(spark):
    sites = {
        ("good", "/"): (40, 0),
        ("bad", "/"): (0, 40),
        ("mixed", "/blog"): (40, 0),
        ("mixed", "/tags"): (0, 20),
    }
    sites[("sparse", "/")] = (0, 1)
    rows = [
        (None, *site, log_odds)
        for site, (n_good, n_bad) in sites.items()
        for log_odds in [9.0] * n_good + [-9.0] * n_bad
    ]
    probes = [*sites, ("good", "/new"), ("good", None), (None, "/")]
    rows += [(doc_id, *site, 0.0) for doc_id, site in enumerate(probes)] + [
        (99, "bad", "/", 12.0)
    ]
    scored_df = with_site_priors(
        create_df(
            spark, "doc_id bigint, host string, path string, log_odds double", rows
        ),
        0.5,
    )
    good, bad, blog, tags, sparse, new_path, no_path, no_host, high_confidence = (
        quality
        for _, quality in collect_sorted_rows(
            scored_df.dropna(subset="doc_id"), "doc_id", "quality"
        )
    )
    assert no_host == pytest.approx(
        np.mean([1 / (1 + math.exp(-row[3])) for row in rows])
    )
    assert (
        bad < tags < 0.2 < sparse < no_host < 0.9 < min(new_path, blog, high_confidence)
    )
    assert new_path == pytest.approx(no_path) and new_path < good


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, 0), (5, 1), (6, 1), (6, 0), (None, 1), (4, None), (7, 3)]],
)
def test_assigns_probability_to_every_edge_case_document(spark, labels):
    scored_df = classify_quality(
        documents(spark, EDGE_CASE_DOCS),
        create_df(spark, LABELS_SCHEMA, labels),
        path="lang",
    )
    actual = collect_sorted_rows(scored_df, "doc_id", "quality")
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        row[0] for row in EDGE_CASE_DOCS
    )
    assert all(0 < quality < 1 if labels else quality == 0.5 for _, quality in actual)
