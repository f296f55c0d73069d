"""Shared training utilities: time-based splits and logistic regression."""

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, timestamp_lit, to_micros
from footfall.session import cached

log = logging.getLogger(__name__)

HOLDOUT = 48 * HOUR
MAX_ITERATIONS = 100


def time_split(
    events: DataFrame, holdout: timedelta = HOLDOUT
) -> tuple[Column, Column]:
    """Return the earliest `ts` and the cutoff (the latest `ts` minus `holdout`) as literal columns."""
    min_ts, max_ts = events.agg(
        F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))
    ).first()
    if min_ts is None:
        min_ts = max_ts = 0
    return timestamp_lit(min_ts), timestamp_lit(max_ts - to_micros(holdout))


def warn_if_not_converged(model_name: str, iterations: int) -> None:
    if iterations >= MAX_ITERATIONS:
        log.warning("%s had not converged after %d iterations.", model_name, iterations)


def fit_logistic_regression(
    examples: DataFrame,
    features: Mapping[str, Column],
    positives: Column,
    negatives: Column,
) -> Column:
    """Fit a logistic regression and return the predicted probability as an expression over the same columns.

    `positives` and `negatives` give the number of samples of each class that a row of `examples`
    represents. If either class is absent, the prediction falls back to the smoothed base rate.
    """
    label_weights = [
        F.struct(F.lit(label).alias("label"), weight.cast("double").alias("weight"))
        for label, weight in ((0.0, negatives), (1.0, positives))
    ]
    vector = array_to_vector(
        F.array(*[feature.cast("double") for feature in features.values()])
    )
    weighted = examples.select(
        vector.alias("features"), F.inline(F.array(*label_weights))
    ).filter(F.col("weight") > 0)
    with cached(weighted) as train_df:
        class_totals = dict(train_df.groupBy("label").sum("weight").collect())
        if len(class_totals) < 2:
            return F.lit(
                (class_totals.get(1.0, 0) + 1) / (sum(class_totals.values()) + 2)
            )
        model = LogisticRegression(
            weightCol="weight", regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-4
        ).fit(train_df)
    warn_if_not_converged("A logistic regression", model.summary.totalIterations)
    terms = [
        feature * float(coef)
        for feature, coef in zip(features.values(), model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
