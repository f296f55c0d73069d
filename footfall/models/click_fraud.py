"""Fraud scoring for ad clicks, trained on labelled clicks."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.functions.time import MINUTE, period_number
from footfall.models.training import HOLDOUT, fit_logistic_regression, time_split
from footfall.operators.joins import look_up
from footfall.storage import materialise

# A user's clicks on one ad within a tumbling window of this length form a burst and share one score.
BURST_PERIOD = 10 * MINUTE

# Minimum number of clicks for a user-ad pair to count as habitual.
HABITUAL_CLICK_THRESHOLD = 4

_BURST_KEYS = ["user_id", "ad_id", "period"]


def score_clicks(clicks: DataFrame, holdout: timedelta = HOLDOUT) -> DataFrame:
    """Assign each click a `fraud_score` between 0 and 1.

    Bots produce dense bursts. Click farms stay under the daily cap, but show up as accounts that
    repeatedly click the same few ads and as ads whose clicks come from few accounts. Labels in the
    final `holdout` period are never read; those clicks are flagged `held_out`.
    """
    valid_clicks = clicks.filter(all_not_null("user_id", "ad_id", "ts"))
    _, cutoff = time_split(valid_clicks, holdout)
    windowed_clicks = valid_clicks.withColumns(
        {"period": period_number("ts", BURST_PERIOD), "held_out": F.col("ts") >= cutoff}
    )
    bursts = materialise(_build_burst_features(windowed_clicks), "bursts").rows
    feature_cols = [
        "burst_clicks",
        "pair_clicks",
        "pair_bursts",
        "user_habits",
        "user_clicks_per_ad",
        "ad_clicks_per_user",
    ]
    features = {name: F.log1p(name) for name in feature_cols}
    features["is_habit"] = (F.col("pair_clicks") >= HABITUAL_CLICK_THRESHOLD).cast(
        "double"
    )
    score = fit_logistic_regression(
        bursts, features, F.col("fraud_verdicts"), F.col("honest_verdicts")
    )
    scores = bursts.select(*_BURST_KEYS, score.alias("fraud_score"))
    return windowed_clicks.join(scores, _BURST_KEYS).select(
        "seq", "held_out", "fraud_score"
    )


def _build_burst_features(clicks: DataFrame) -> DataFrame:
    """Return one row per burst, with its label counts and the aggregates for its user-ad pair, user and ad."""
    training_label = F.when(~F.col("held_out"), F.col("fraud_label"))
    bursts = clicks.groupBy(*_BURST_KEYS).agg(
        F.count("*").alias("burst_clicks"),
        F.count_if(training_label == 1).alias("fraud_verdicts"),
        F.count_if(training_label == 0).alias("honest_verdicts"),
    )
    pair_counts = clicks.groupBy("user_id", "ad_id").count()
    user_features = pair_counts.groupBy("user_id").agg(
        F.count_if(F.col("count") >= HABITUAL_CLICK_THRESHOLD).alias("user_habits"),
        F.avg("count").alias("user_clicks_per_ad"),
    )
    ad_features = pair_counts.groupBy("ad_id").agg(
        F.avg("count").alias("ad_clicks_per_user")
    )
    # Window partitions stay small: a pair has at most one burst per period, regardless of its click count.
    pair_window = Window.partitionBy("user_id", "ad_id")
    pair_totals = {
        "pair_clicks": F.sum("burst_clicks").over(pair_window),
        "pair_bursts": F.count("*").over(pair_window),
    }
    return look_up(
        look_up(bursts.withColumns(pair_totals), user_features, ["user_id"]),
        ad_features,
        ["ad_id"],
    )
