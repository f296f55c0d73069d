"""Tests that the longest matching URL rule applies, and that character n-gram models match a reference and generalise."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries, url_filter
from footfall.llm.cluster import stored
from footfall.llm.url_filter import ALLOW, BLOCK, UrlModelConfig, UrlRule, classify_urls
from tests.llm.texts import generate_text, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    fetch_sql_rows,
)

RULE_MATCH_COLUMNS = ("page_id", "host", "path", "rule")


def pages(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string", list(rows))
    )


def compute_expected_rule_match(page_id: int | None, url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        r.name
        for r in queries.URL_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    return page_id, host, path, max(matching_rules, key=len, default=None)


def test_parses_edge_case_urls_and_matches_rules(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "x://COM/",
        "http://example.com",
        "http://a.com?q=/en/",
    ]
    urls += ["h://É.net/es/", "h://net/es"]
    urls += [
        "http://WWW.Example.com/en/#x",
        "http://awww.example.com/en/",
        "http://badexample.com/en/",
        "h://telecom/",
    ]
    urls += [
        "http://example.com/EN/",
        "a?b://net/fr/\n😀://c",
        "http://a.net:80/es/",
        "http://a.org/" + "ab" * 30_000,
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[9])]
    assert_same_rows(
        collect_sorted_rows(
            classify_urls(pages(spark, rows), queries.URL_RULES), *RULE_MATCH_COLUMNS
        ),
        [compute_expected_rule_match(*r) for r in rows],
    )


def test_matching_rule_determines_verdict_without_python_udfs(spark, shop_dir, capsys):
    verdicts_df = queries.url_verdicts(spark, shop_dir)
    actual = collect_sorted_rows(verdicts_df, *RULE_MATCH_COLUMNS, "verdict")
    assert [row[:4] for row in actual] == [
        compute_expected_rule_match(*row)
        for row in fetch_sql_rows(shop_dir, "SELECT page_id, url FROM pages")
    ]
    valid_verdicts = {(rule.name, rule.verdict) for rule in queries.URL_RULES} | {
        (None, ALLOW),
        (None, BLOCK),
    }
    assert {row[3:] for row in actual} <= valid_verdicts
    verdicts_df.explain()
    assert not re.search("Python|Arrow", capsys.readouterr().out)


def test_scores_match_reference_model_and_generalise_to_unmatched_hosts(spark):
    names = generate_text(0, 120).split()
    urls = [f"http://casino-{name}.bet/jackpot/{len(name)}" for name in names]
    urls += [f"http://library-{name}.edu/papers/{len(name)}" for name in names]
    urls += [
        "http://casino-new.example/jackpot/3",
        "http://library-new.example/papers/3",
    ]
    rules = [UrlRule(BLOCK, "bet"), UrlRule(ALLOW, "edu")]
    verdicts_df = classify_urls(
        pages(spark, enumerate(urls)), rules, UrlModelConfig(order=2)
    )
    is_held_out = F.pmod(F.xxhash64(F.concat("host", "path")), F.lit(5)) == 0
    rows = sorted(verdicts_df.withColumn("held_back", is_held_out).collect())
    assert [row.verdict for row in rows[-2:]] == [BLOCK, ALLOW]

    def extract_ngrams(row) -> list[str]:
        padded = f"\x02\x02{row.host}{row.path}\x03"
        return [padded[i : i + 3] for i in range(len(padded) - 2)]

    next_char_counts = defaultdict(Counter)
    for row in rows:
        for ngram in extract_ngrams(row) if row.rule and not row.held_back else []:
            for start in range(3):
                next_char_counts[row.verdict, ngram[start:2]][ngram[2]] += 1

    def compute_probability(verdict: str, ngram: str) -> float:
        backoff_prob = (
            compute_probability(verdict, ngram[1:]) if ngram[1:] else 1 / 0x110000
        )
        counts = next_char_counts[verdict, ngram[:-1]]
        return (
            (counts[ngram[-1]] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts.total() >= 3
            else backoff_prob
        )

    for row in rows:
        log_ratios = [
            math.log(
                compute_probability(ALLOW, ngram) / compute_probability(BLOCK, ngram)
            )
            for ngram in extract_ngrams(row)
        ]
        assert row.score == pytest.approx(sum(log_ratios) / len(log_ratios))


def test_allows_all_urls_without_rules(spark):
    verdicts_df = classify_urls(pages(spark, [(1, "http://a.example/")]), [])
    assert collect_sorted_rows(verdicts_df, "rule", "verdict", "block_probability") == [
        (None, ALLOW, None)
    ]


def test_ngrams_are_not_broadcast_even_when_files_are_small(spark, monkeypatch, capsys):
    def explain_and_store(rows, label, **kwargs):
        rows.explain()
        return stored(rows, label, **kwargs)

    monkeypatch.setattr(url_filter, "stored", explain_and_store)
    # These URLs are synthetic test data.
    urls = [
        f"http://{name}.example.com/en/{len(name)}"
        for name in generate_text(1, 50).split()
    ]
    assert classify_urls(
        pages(spark, enumerate(urls)), queries.URL_RULES
    ).count() == len(urls)
    plans = capsys.readouterr().out
    assert "Join" in plans
    assert "Broadcast" not in plans
