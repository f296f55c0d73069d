"""Filter URLs by rules, and classify unmatched URLs with character n-gram models.

One variable-order Markov model is trained on the URLs that the rules allow, and one on those they block.
An unmatched URL is scored by its log-likelihood ratio per character, and the score is calibrated on a
holdout set of rule-labelled URLs. Everything runs in the JVM, and the models are stored as tables.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.cluster import stored
from footfall.llm.corpus import sanitize_text
from footfall.operators.joins import look_up

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_START, _END = "\x02", "\x03"
# Base probability of a character: uniform over all Unicode code points.
_UNIFORM_CHAR_PROB = 1 / 0x110000
# Keeps the calibration finite when the scores within each class are all equal.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModelConfig:
    """Training and scoring settings for the two character models.

    A character is predicted from up to `order` preceding characters; a context seen fewer than
    `min_context_count` times backs off to a shorter one. One in `calibration_folds` rule-labelled URLs is
    held out. An unmatched URL is blocked if its probability is at least `block_probability`.
    """

    order: int = 5
    min_context_count: int = 3
    calibration_folds: int = 5
    block_probability: float = 0.9


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host after the first `://`, and the path. Both are empty without `://`."""
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    config: UrlModelConfig = UrlModelConfig(),
) -> DataFrame:
    """Classify each row of `page_id` and `url` as `allow` or `block`.

    Returns `page_id`, `host`, `path`, the longest matching `rule` (ties go to the first listed), the
    `verdict`, the `score` (positive if the URL resembles the allowed ones) and its `block_probability`.

    A null URL has an empty host and path. If either class has no training or calibration examples,
    the probability is null and unmatched URLs are allowed. Ids are only passed through, so they may be
    null; duplicate rows are each counted and each produce an output row.
    """
    urls = stored(
        _apply_rules(pages, rules).withColumn(
            "row_id", F.monotonically_increasing_id()
        ),
        "urls",
    )
    url_text = F.concat("host", "path")
    is_holdout = F.pmod(F.xxhash64(url_text), F.lit(config.calibration_folds)) == 0
    padded = F.concat(F.lit(_START * config.order), url_text, F.lit(_END))
    ngram_pattern = F.lit(f"(?s)(?=(.{{{config.order + 1}}})).")
    ngrams = urls.rows.select(
        "row_id",
        F.when(~is_holdout, F.col("verdict")).alias("teaches"),
        F.explode(F.regexp_extract_all(padded, ngram_pattern)).alias("gram"),
    )
    class_counts = [
        F.count_if(F.col("teaches") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    ngram_counts = stored(
        ngrams.groupBy("gram").agg(*class_counts),
        "grams",
        taught=F.least(F.sum(ALLOW), F.sum(BLOCK)) > 0,
    )
    scored_ngrams = look_up(
        ngrams.drop("teaches"),
        _force_shuffle_join(_compute_log_ratios(ngram_counts.rows, config)),
        ["gram"],
    )
    scores = scored_ngrams.groupBy("row_id").agg(F.avg("log_ratio").alias("score"))
    scored_urls = stored(
        urls.rows.join(_force_shuffle_join(scores), "row_id"), "scored"
    ).rows
    ngram_counts.discard()
    urls.discard()

    probability = _calibrate_score(
        scored_urls.filter(is_holdout & F.lit(bool(ngram_counts.measures["taught"])))
    )
    prediction = F.when(probability >= config.block_probability, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("verdict", prediction).alias("verdict")
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        "score",
        probability.alias("block_probability"),
    )


def _apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = parse_host_and_path(sanitize_text("url"))
    matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.array(F.lit(rule.name), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    longest_match = F.coalesce(*matches, F.lit(None).cast("array<string>"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so that neither side of the join with `df` is broadcast.

    Spark estimates the size of exploded rows from their compressed source file. It would otherwise build
    a multi-gigabyte hash table from the n-grams of a few megabytes of URLs, or from their suffixes.
    """
    return df.hint("merge")


def _compute_log_ratios(ngram_counts: DataFrame, config: UrlModelConfig) -> DataFrame:
    """For each `gram`, compute the `log_ratio` of its last character's probability in the allow and block models.

    Both models use Witten-Bell interpolation: the more distinct characters have followed a context,
    the more weight goes to the next shorter context.
    """
    suffix_array = F.array(
        *(F.right("gram", F.lit(order + 1)) for order in range(config.order + 1))
    )
    suffixes = ngram_counts.withColumn("tail", F.explode(suffix_array))
    suffix_counts = suffixes.groupBy("tail").agg(
        *(F.sum(verdict).alias(verdict) for verdict in VERDICTS)
    )
    suffix_counts = suffix_counts.withColumn(
        "context", F.left("tail", F.length("tail") - 1)
    )
    context_counts = suffix_counts.groupBy("context").agg(
        *(F.sum(verdict).alias(f"{verdict}_total") for verdict in VERDICTS),
        *(
            F.count_if(F.col(verdict) > 0).alias(f"{verdict}_kinds")
            for verdict in VERDICTS
        ),
    )
    suffix_stats = look_up(
        suffix_counts, _force_shuffle_join(context_counts), ["context"]
    )
    steps = look_up(
        suffixes.select("gram", "tail"), _force_shuffle_join(suffix_stats), ["tail"]
    )
    step_stats = F.struct(
        F.length("tail").alias("length"), *VERDICTS, *context_counts.columns[1:]
    )
    backoff_chains = steps.groupBy("gram").agg(
        F.sort_array(F.collect_list(step_stats)).alias("steps")
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(lower_order_prob: Column, step: Column) -> Column:
            total = step[f"{verdict}_total"]
            num_distinct = step[f"{verdict}_kinds"]
            has_min_count = total >= max(config.min_context_count, 1)
            return F.when(
                has_min_count,
                (step[verdict] + num_distinct * lower_order_prob)
                / (total + num_distinct),
            ).otherwise(lower_order_prob)

        return F.log(F.aggregate("steps", F.lit(_UNIFORM_CHAR_PROB), interpolate))

    return backoff_chains.select(
        "gram", (log_probability(ALLOW) - log_probability(BLOCK)).alias("log_ratio")
    )


def _calibrate_score(holdout_df: DataFrame) -> Column:
    """Return the probability that a rule would block a URL, given its `score`.

    Assumes that the scores of both classes are normal with a shared variance, which gives a logistic curve.
    """
    moments = holdout_df.groupBy("verdict").agg(
        F.count("*").alias("size"),
        F.avg("score").alias("mean"),
        F.var_pop("score").alias("variance"),
    )
    class_stats = {row.verdict: row for row in moments.collect()}
    if ALLOW not in class_stats or BLOCK not in class_stats:
        return F.lit(None).cast("double")
    allowed = class_stats[ALLOW]
    blocked = class_stats[BLOCK]
    pooled_variance = max(
        (allowed.size * allowed.variance + blocked.size * blocked.variance)
        / (allowed.size + blocked.size),
        _MIN_VARIANCE,
    )
    log_odds = (F.col("score") - (allowed.mean + blocked.mean) / 2) * (
        (blocked.mean - allowed.mean) / pooled_variance
    )
    return 1 / (1 + F.exp(-log_odds - math.log(blocked.size / allowed.size)))
