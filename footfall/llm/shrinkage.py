"""Empirical Bayes shrinkage of per-group rates towards the rate of their parent group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds on the prior strength, in pseudo-observations, regardless of the variance between groups.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1000.0


def estimate_prior_strength(
    groups_df: DataFrame, parent_cols: Sequence[str] = ()
) -> float:
    """Estimate the strength `alpha + beta` of the beta prior on the groups' true rates.

    `groups_df` has one row per group, with `trials` and `hits`. Groups are compared with others that have
    the same values of `parent_cols`. Uses the beta-binomial method of moments (Kleinman, JASA 1973):
    variance not explained by sampling noise is attributed to real differences between the groups.
    """
    trials = F.col("trials").cast("double")
    hits = F.col("hits").cast("double")
    parent_stats_df = groups_df.groupBy(*parent_cols).agg(
        F.sum(trials).alias("trials"),
        F.sum(hits).alias("hits"),
        F.sum(hits * hits / trials).alias("squares"),
        F.sum(trials * trials).alias("squared_trials"),
        (F.count("*") - 1).alias("freedom"),
    )
    variance = hits / trials * (1 - hits / trials)
    excess_variance, max_excess_variance = parent_stats_df.agg(
        F.sum(F.col("squares") - hits * hits / trials - variance * F.col("freedom")),
        F.sum(
            variance * (trials - F.col("squared_trials") / trials - F.col("freedom"))
        ),
    ).first()
    if excess_variance is None or min(excess_variance, max_excess_variance) < 1e-9:
        return MAX_STRENGTH
    return min(
        max(max_excess_variance / excess_variance - 1, MIN_STRENGTH), MAX_STRENGTH
    )


def shrunk_rate(
    hits: Column, trials: Column, prior: Column | float, strength: float
) -> Column:
    """Return the posterior mean rate under a beta prior with mean `prior` and the given `strength`."""
    return (hits + prior * strength) / (trials + strength)
