"""Rule-based quality filtering for documents, and for whole hosts based on their document failure rate.

Everything here runs in the JVM. Evaluating the rules reads the text once and never shuffles it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.cluster import stored
from footfall.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    content_digest,
    sanitize_text,
)
from footfall.llm.shrinkage import estimate_prior_strength, shrunk_rate
from footfall.operators.joins import look_up

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Per-document quality thresholds, and the failure rate above which a host is rejected."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 30
    max_duplicate_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5

    def broken(self) -> Column:
        """Return an array column naming the rules that a row of `compute_text_signals` violates."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        violations = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return F.array_compact(
            F.array(*(F.when(failed, name) for name, failed in violations.items()))
        )


def compute_text_signals(docs: DataFrame, **passthrough_cols: Column) -> DataFrame:
    """Return `passthrough_cols` and the following counts for each `text`:

    - `n_words` and `word_chars`: words, and the total code points in them;
    - `n_symbols`: characters typical of markup and spam;
    - `n_lines` and `n_dup_lines`: lines containing a word, and those that duplicate an earlier line;
    - `n_repeat_words`: words inside any five-word window that occurs more than once.
    """
    # Use a separate projection per step so that each array is computed once rather than once per element.
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs.select(
        *(column.alias(name) for name, column in passthrough_cols.items()),
        sanitize_text().alias("text"),
    ).select(
        *passthrough_cols,
        F.array_remove(F.split(text, WHITESPACE_PATTERN), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, SYMBOL_PATTERN, ""))
        ).alias("n_symbols"),
    )
    repeats_df = (
        tokenized_df.withColumn("windows", _windows(words))
        .withColumn("ordered", _sort_windows_if_repeated(F.col("windows")))
        .withColumn("starts", _find_repeated_starts(F.col("ordered")))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(_count_covered_words(F.col("starts")), F.lit(0)),
    }
    return repeats_df.select(
        *passthrough_cols,
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _windows(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + offset] for offset in range(1, REPEAT_WINDOW))
        ),
    )


def _sort_windows_if_repeated(windows: Column) -> Column:
    """Sort the windows with their indices so duplicates are adjacent. Null if all are distinct (the common case)."""
    indexed_windows = F.transform(
        windows, lambda window, i: F.struct(window.alias("window"), i.alias("at"))
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(indexed_windows),
    )


def _find_repeated_starts(sorted_windows: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        prev_window, next_window = (
            F.get(sorted_windows, i + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return F.sort_array(F.filter(sorted_windows, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(covered_counts, F.lit(0), lambda acc, x: acc + x)


def evaluate_hosts(
    checked_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate rows of `host` and `broken_rules` into `host_failure_rate` and `host_rejected` per host.

    The rate is shrunk towards the global rate using a beta prior fitted to all hosts, so a small host
    is not rejected over a few bad documents. A host is rejected if both its raw and shrunk rates
    exceed the threshold. Rows with a null host are excluded.
    """
    trials, hits = F.col("trials"), F.col("hits")
    by_host = checked_df.filter(F.col("host").isNotNull()).groupBy("host")
    counts_df = by_host.agg(
        F.count("*").alias("trials"),
        F.count_if(F.size("broken_rules") > 0).alias("hits"),
    )
    host_stats = stored(
        counts_df, "hosts", rate=F.try_divide(F.sum(hits), F.sum(trials))
    )
    rate = shrunk_rate(
        hits,
        trials,
        host_stats.measures["rate"] or 0.0,
        estimate_prior_strength(host_stats.rows),
    )
    is_rejected = F.least(rate, hits / trials) > rules.max_host_failure_rate
    return host_stats.rows.select(
        "host", rate.alias("host_failure_rate"), is_rejected.alias("host_rejected")
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Apply the quality rules to each row of `doc_id`, `text` and the `host` column.

    Returns `doc_id`, `host`, a `digest` of host and text, the columns of `compute_text_signals` and
    `evaluate_hosts`, `broken_rules`, and `kept`, which is true if all rules pass and the host is not rejected.

    Null or empty text has zero counts and fails `too_short`. Documents with a null host skip the host
    check. Ids are only passed through, so they may be null; duplicate rows are counted and returned
    separately. A count exactly at its threshold passes.
    """
    signals_df = compute_text_signals(
        docs, doc_id=F.col("doc_id"), host=F.col(host), digest=_verdict_key(host)
    )
    checked_df = stored(signals_df, "signals").rows.withColumn(
        "broken_rules", rules.broken()
    )
    evaluated_df = look_up(
        checked_df, evaluate_hosts(checked_df, rules), ["host"], "left"
    ).fillna({"host_rejected": False})
    return evaluated_df.withColumn(
        "kept", (F.size("broken_rules") == 0) & ~F.col("host_rejected")
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Filter `docs` to the rows that pass `evaluate_documents`, preserving all columns."""
    rejected_df = (
        evaluate_documents(docs, rules, host)
        .filter(~F.col("kept"))
        .select("digest")
        .distinct()
    )
    keyed_df = docs.select(
        _verdict_key(host).alias("digest"), F.struct("*").alias("row")
    )
    return look_up(keyed_df, rejected_df, ["digest"], "left_anti").select("row.*")


def _verdict_key(host: str) -> Column:
    """Build a join key by hashing host and text, the only columns that a row's result depends on."""
    return content_digest(F.concat(F.to_json(F.array(host)), sanitize_text()))
