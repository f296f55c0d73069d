"""Tests for secret detection by regex pattern and by token efficiency. All credentials here are fake."""

import base64
import hashlib
import json
import random
import re
import uuid

import pytest

from footfall.llm import queries
from footfall.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.texts import EDGE_CASE_DOCS, documents
from tests.support import assert_same_rows, collect_sorted_rows, fetch_sql_rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
RANDOM_TOKENS = [
    base64.b64encode(random.Random(seed).randbytes(24)).decode() for seed in range(500)
]


def shaped_spans(text: str) -> list[tuple]:
    matches = [
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_pattern_spans_match_reference_on_fuzzed_near_misses(spark, scanner):
    fragments = [
        "Token",
        "api_KEY",
        "apikey",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc",
        "12345",
        "\n",
    ]
    fragments += ["AKIA", "Q" * 15, "0f" * 11, "7"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=25)) for seed in range(1500)
    ]
    rows = sorted(
        find_secrets(documents(spark, list(enumerate(texts))), scanner).collect()
    )
    pattern_spans = [
        [tuple(span) for span in spans if span.kind != "random"] for _, spans in rows
    ]
    assert pattern_spans == list(map(shaped_spans, texts))
    assert {span[0] for spans in pattern_spans for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_strings(scanner):
    assert (
        sum(
            ("random", 4, 36) in scanner.spans(f"use {token} here")
            for token in RANDOM_TOKENS
        )
        >= 495
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByTagNameNS_fallback_v2",
        "Donaudampfschifffahrtsgesellschaft",
        "/usr/lib/x86_64-linux-gnu/libxkbcommon",
        "12345678901234567890123",
        "-" * 80,
        str(uuid.UUID(int=3**80)),
        hashlib.sha256().hexdigest().upper(),
        "sha256-" + base64.b64encode(hashlib.sha256().digest()).decode(),
    ],
)
def test_ignores_digests_and_identifiers(scanner, harmless):
    assert scanner.spans(f"see {harmless} there") == []


def test_redacts_each_span_once_and_leaves_edge_case_documents_unchanged(
    spark, scanner
):
    long_text = EDGE_CASE_DOCS[4][1]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_DOCS,
            (8, f'😀 token = "{"0f" * 20}" and {RANDOM_TOKENS[0]}'),
            (9, f"{long_text} passwd:hunter2"),
        ],
    )
    redacted_df = redact_secrets(docs_df, scanner, "#")
    assert redacted_df.columns == docs_df.columns
    expected = [
        *(row[:2] for row in EDGE_CASE_DOCS),
        (8, '😀 token = "#" and #'),
        (9, f"{long_text} passwd:#"),
    ]
    assert_same_rows(collect_sorted_rows(redacted_df, "doc_id", "text"), expected)


def test_redacted_json_is_valid_and_contains_no_secrets(spark, scanner):
    secrets = {
        "api_key": RANDOM_TOKENS[1],
        "password": "hunter2",
        "id": "AKIA" + "Q" * 16,
        "session": RANDOM_TOKENS[2],
    }
    redacted_df = redact_secrets(
        documents(spark, [(1, json.dumps(secrets | {"user": "bo"}))]), scanner
    )
    assert json.loads(redacted_df.first().text) == dict.fromkeys(
        secrets, "[SECRET]"
    ) | {"user": "bo"}
    assert find_secrets(redacted_df, scanner).first().secrets == []


def test_corpus_scan_matches_reference(spark, shop_dir):
    expected = []
    for doc_id, text in fetch_sql_rows(shop_dir, "SELECT doc_id, text FROM documents"):
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in shaped_spans(text)
        )
        counts = [serialized_spans.count(kind) for kind, *_ in SECRET_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(queries.secret_spans(spark, shop_dir)) == expected
    assert any(row[1] for row in expected)
