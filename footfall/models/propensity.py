"""Purchase propensity model."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.functions.time import (
    DAY,
    HOUR,
    to_micros,
    micros_between,
    period_number,
    shift_timestamp,
)
from footfall.models.training import HOLDOUT, fit_logistic_regression, time_split
from footfall.plans.traffic import BUY, CART, FAVOUR, VIEW

_BEHAVIORS = {"views": VIEW, "carts": CART, "favs": FAVOUR, "buys": BUY}


def purchase_propensity(
    behaviors: DataFrame, horizon: timedelta = HOLDOUT
) -> DataFrame:
    """Return each user's `propensity` to buy in the last `horizon` of the data, and the actual label, `bought`.

    The model is trained on the preceding horizon, where the labels are already known, so no data
    leaks from the prediction period.
    """
    events = behaviors.filter(all_not_null("user_id", "ts"))
    start, cutoff = time_split(events, horizon)
    train_df = _build_user_features(
        events.filter(F.col("ts") < cutoff), start, shift_timestamp(cutoff, -horizon)
    )
    # Normalise counts to daily rates, because the history is longer at prediction time than in training.
    features = {
        name: F.log1p(F.col(name) / F.col("history_days"))
        for name in [*_BEHAVIORS, "active_hours"]
    }
    features["buy_share"] = F.col("buys") / (F.col("views") + F.col("buys") + 10)
    propensity = fit_logistic_regression(
        train_df, features, F.col("bought"), ~F.col("bought")
    )
    return _build_user_features(events, start, cutoff).select(
        "user_id", "bought", propensity.alias("propensity")
    )


def _build_user_features(events: DataFrame, start: Column, cutoff: Column) -> DataFrame:
    """Aggregate activity before `cutoff` per active user, labelled by whether they bought at or after it."""
    is_past = F.col("ts") < cutoff
    history_days = F.greatest(
        micros_between(start, cutoff), F.lit(to_micros(HOUR))
    ) / to_micros(DAY)
    user_features = events.groupBy("user_id").agg(
        *[
            F.count_if(is_past & (F.col("behavior") == value)).alias(name)
            for name, value in _BEHAVIORS.items()
        ],
        F.count_distinct(F.when(is_past, period_number("ts", HOUR))).alias(
            "active_hours"
        ),
        (F.count_if(~is_past & (F.col("behavior") == BUY)) > 0).alias("bought"),
    )
    return user_features.filter(F.col("active_hours") > 0).withColumn(
        "history_days", history_days
    )
