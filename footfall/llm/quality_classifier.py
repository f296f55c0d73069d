"""Score document quality from text features and site priors, using hierarchical empirical Bayes.

A logistic regression scores each text. Its predictions over all documents are aggregated into a rate
of good documents per host, shrunk towards the corpus rate, and per path, shrunk towards the host
rate. The path rate is the prior that is combined with the text score to give a document's posterior.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import get_bytes_and_offsets, segment_sums
from footfall.llm.cluster import prepare_workers, stored
from footfall.llm.corpus import sanitize_text
from footfall.llm.shrinkage import estimate_prior_strength, shrunk_rate
from footfall.llm.words import TokenizedTexts, shingle_sets
from footfall.operators.joins import look_up

# Character classes whose frequencies distinguish prose from menus, tables, markup and all-caps text.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#*$%&<>",
    "|",
    "\n",
)
_BYTE_TO_CLASS = sum(
    class_id * np.isin(range(256), list(chars.encode()))
    for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
)
_FEATURE_COUNT = len(_CHARACTER_CLASSES) + 7
_L2_PENALTY = 1.0
_MAX_NEWTON_STEPS = 100
_MAX_PROBABILITY = 1 - 1e-6


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, covering word count, word lengths, repetition and character class ratios."""
    words = TokenizedTexts.of(texts)
    word_counts = words.counts
    inverse_counts = 1 / np.maximum(word_counts, 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    columns = [
        np.log1p(word_counts),
        1 / np.sqrt(1 + word_counts),
        np.exp(-word_counts / 10),
        np.log1p(segment_sums(word_lengths, words.offsets) * inverse_counts),
        segment_sums(word_lengths <= 3, words.offsets) * inverse_counts,
        *(
            1 - shingle_sets(words, size)[1] / np.maximum(word_counts - size + 1, 1)
            for size in (1, 4)
        ),
    ]
    data, offsets = get_bytes_and_offsets(texts)
    byte_classes = _BYTE_TO_CLASS.astype(np.uint8).take(data)
    for class_id in range(1, len(_CHARACTER_CLASSES) + 1):
        class_counts = np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_id), offsets)
        )
        columns.append(class_counts / np.maximum(np.diff(offsets), 1))
    return np.column_stack(columns)


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression on `extract_text_features`. `good_share` is the positive rate of its training set."""

    weights: tuple[float, ...]
    intercept: float
    good_share: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> Self:
        """Fit by Newton's method with an L2 penalty. Return an intercept-only model if either class is missing."""
        positive_rate = float((labels.sum() + 1) / (len(labels) + 2))
        if labels.all() or not labels.any():
            return cls(
                (0.0,) * _FEATURE_COUNT,
                float(np.log(positive_rate / (1 - positive_rate))),
                positive_rate,
            )
        mean = features.mean(axis=0)
        std = np.maximum(features.std(axis=0), 1e-2)
        design = np.column_stack([(features - mean) / std, np.ones(len(labels))])

        def loss(candidate: np.ndarray) -> float:
            margins = np.where(labels, 1, -1) * (design @ candidate)
            return (
                np.logaddexp(0, -margins).sum()
                + _L2_PENALTY * candidate @ candidate / 2
            )

        coefs = np.zeros(design.shape[1])
        for _ in range(_MAX_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefs / 2)) / 2
            hessian = design.T * (probs * (1 - probs)) @ design + _L2_PENALTY * np.eye(
                len(coefs)
            )
            step = np.linalg.solve(
                hessian, design.T @ (labels - probs) - _L2_PENALTY * coefs
            )
            while loss(coefs + step) > loss(coefs):
                step /= 2
            coefs += step
            if np.abs(step).max() < 1e-6:
                weights = coefs[:-1] / std
                return cls(
                    tuple(weights.tolist()),
                    float(coefs[-1] - weights @ mean),
                    positive_rate,
                )
        raise ArithmeticError("the quality classifier did not converge")

    def log_odds(self, features: Column) -> Column:
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            F.lit(self.intercept),
        )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: str = "source",
    path: str = "path",
    threshold: float = 0.5,
    max_training_rows: int = 100_000,
) -> DataFrame:
    """Estimate the probability that each document is good, returning one row per input row.

    `docs` has `doc_id`, `text` and the `host` and `path` columns. `labels` has `doc_id` and `quality`; rows
    whose `quality` is not 0 or 1 are ignored. The text classifier is trained on at most `max_training_rows`
    labelled documents, sampled by hash. Host and path rates are computed over all documents. Returns the
    columns of `with_site_priors` plus `kept`, which is true when `quality` is at least `threshold`.

    Null text is treated as empty. Rows with a null id are unlabelled but still scored, and duplicate rows
    are counted and returned separately. A document with multiple labels is good if at least half are
    positive. If there are no labels, every document has a quality of 0.5.
    """
    prepare_workers(docs.sparkSession)
    site_cols = [
        F.col(host).cast("string").alias("host"),
        F.col(path).cast("string").alias("path"),
    ]
    texts_df = docs.select(
        F.col("doc_id").cast("long"), *site_cols, sanitize_text().alias("text")
    )
    schema = "doc_id bigint, host string, path string, features array<double>"
    features_df = stored(
        texts_df.mapInArrow(_featurize_batches, schema), "features"
    ).rows
    classifier = _train_classifier(features_df, labels, max_training_rows)
    scored_df = features_df.select(
        "doc_id",
        "host",
        "path",
        classifier.log_odds(F.col("features")).alias("log_odds"),
    )
    return with_site_priors(scored_df, classifier.good_share).withColumn(
        "kept", F.col("quality") >= threshold
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.FixedSizeListArray.from_arrays(
            extract_text_features(batch["text"]).ravel(), _FEATURE_COUNT
        )
        yield batch.drop_columns("text").append_column(
            "features", features.cast(pa.list_(pa.float64()))
        )


def _train_classifier(
    features_df: DataFrame, labels: DataFrame, max_rows: int
) -> TextClassifier:
    majority_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("good"))
    )
    training_df = look_up(
        features_df.select("doc_id", "features"), majority_labels_df, ["doc_id"]
    )
    sample = (
        training_df.orderBy(F.xxhash64("doc_id"), "features").limit(max_rows).toArrow()
    )
    features = (
        pc.list_flatten(sample["features"]).to_numpy().reshape(-1, _FEATURE_COUNT)
    )
    return TextClassifier.fit(features, sample["good"].to_numpy())


def with_site_priors(scored_df: DataFrame, good_share: float) -> DataFrame:
    """Adjust a classifier's `log_odds` from the base rate `good_share` to each row's `host` and `path` prior.

    Returns `doc_id`, `host`, `path`, the text-only `text_quality`, the posterior rates `host_quality` and
    `path_quality`, and the final `quality`. Host and path counts are leave-one-out, excluding the document
    being scored. A null path falls back to the host rate, and a null host to the corpus rate.
    """
    text_quality = F.col("text_quality")
    hits = F.col("hits")
    trials = F.col("trials")
    scored_df = scored_df.select(
        "doc_id",
        "host",
        "path",
        "log_odds",
        _logistic(F.col("log_odds")).alias("text_quality"),
    )
    counts_df = scored_df.groupBy("host", "path").agg(
        F.sum(text_quality).alias("hits"), F.count("*").alias("trials")
    )
    site_stats = stored(
        counts_df, "sites", rate=F.try_divide(F.sum(hits), F.sum(trials))
    )
    with_host_df = site_stats.rows.filter(F.col("host").isNotNull())
    levels = {
        "host": (
            ["host"],
            with_host_df.groupBy("host").agg(
                F.sum(hits).alias("hits"), F.sum(trials).alias("trials")
            ),
        ),
        "path": (["host", "path"], with_host_df.filter(F.col("path").isNotNull())),
    }
    prior = F.lit(site_stats.measures["rate"]).cast("double")
    for level, (join_keys, groups_df) in levels.items():
        rate = shrunk_rate(
            hits - text_quality,
            trials - 1,
            prior,
            estimate_prior_strength(groups_df, join_keys[:-1]),
        )
        scored_df = look_up(scored_df, groups_df, join_keys, "left").withColumn(
            f"{level}_quality", F.coalesce(rate, prior)
        )
        scored_df = scored_df.drop("hits", "trials")
        prior = F.col(f"{level}_quality")
    log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(good_share))
    quality = _logistic(log_likelihood_ratio + _logit(prior)).alias("quality")
    return scored_df.select(
        "doc_id", "host", "path", text_quality, "host_quality", "path_quality", quality
    )


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(1 - _MAX_PROBABILITY)), F.lit(_MAX_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))
