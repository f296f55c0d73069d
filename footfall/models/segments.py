"""User segmentation by view, cart, favourite and purchase counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.models.training import MAX_ITERATIONS, warn_if_not_converged
from footfall.plans.traffic import BUY, CART, FAVOUR, VIEW
from footfall.session import cached, run_concurrently
from footfall.storage import materialise

_BEHAVIORS = {"page_views": VIEW, "carts": CART, "favs": FAVOUR, "buys": BUY}


def visitor_segments(
    behaviors: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Return each user's event counts and `segment`, assigned by k-means on the log-transformed counts.

    The log transform stops a single outlier account from forming its own cluster. Users with identical
    counts are clustered as one weighted point, and the restart with the lowest training cost is kept.
    """
    counts = [
        F.count_if(F.col("behavior") == value).alias(name)
        for name, value in _BEHAVIORS.items()
    ]
    users = materialise(
        behaviors.filter(all_not_null("user_id")).groupBy("user_id").agg(*counts),
        "users",
    ).rows
    feature_vector = array_to_vector(F.array(*map(F.log1p, _BEHAVIORS)))
    weighted = users.groupBy(*_BEHAVIORS).count().sortWithinPartitions(*_BEHAVIORS)
    with cached(weighted.withColumn("features", feature_vector)) as points:
        if points.count() < 2:
            return users.withColumn("segment", F.lit(0))
        # Unlike the block solver, the row solver handles finding fewer than k cluster centres.
        k_means = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            tol=1e-3,
            solver="row",
        )
        k_means.setMaxIter(MAX_ITERATIONS)
        fit_jobs = [
            partial(k_means.fit, points, {k_means.seed: seed})
            for seed in range(num_restarts)
        ]
        models = run_concurrently(behaviors.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged("The segmentation", best_model.summary.numIter)
    return best_model.transform(users.withColumn("features", feature_vector)).drop(
        "features"
    )
