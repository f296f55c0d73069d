"""Login anomaly scoring against each account's historical baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import local_day, local_hour
from footfall.operators.joins import look_up, salted_lookup_join
from footfall.plans.logins import FAIL, SUCCESS, attempts
from footfall.storage import materialise

HOURS_PER_DAY_PART = 4

# Additive smoothing: each account's baseline starts with this many pseudo-logins, distributed by the priors below.
PRIOR_LOGINS = 2
PRIOR_ADDRESS_SHARE = 0.5
PRIOR_FAILURE_SHARE = 0.1

_LOGIN_CONTEXT_KEYS = ["user_id", "local_day", "address", "day_part", "failed"]


def score_logins(logins: DataFrame) -> DataFrame:
    """Compute each login's `anomaly_score`: the total surprisal, in bits, of its IP address, hour and outcome.

    Each feature is scored by its frequency in the account's logins on previous days, so an ongoing
    attack cannot contaminate its own baseline. Only successful logins count towards the address
    and hour baselines. Accounts with little history get low scores.
    """
    enriched_logins = attempts(logins).withColumns(
        {
            "local_day": local_day("ts"),
            "address": F.coalesce("ip", F.lit("")),
            "day_part": F.floor(local_hour("ts") / HOURS_PER_DAY_PART),
            "failed": F.col("login_state").eqNullSafe(FAIL),
        }
    )
    aggregated = enriched_logins.groupBy(*_LOGIN_CONTEXT_KEYS).agg(
        F.count("*").alias("logins"),
        F.count_if(F.col("login_state") == SUCCESS).alias("successes"),
    )
    context_table = materialise(aggregated, "situations", logins=F.sum("logins"))
    contexts = context_table.rows
    outcome_prior = F.when(F.col("failed"), PRIOR_FAILURE_SHARE).otherwise(
        1 - PRIOR_FAILURE_SHARE
    )
    score_specs = {
        "address_surprise": ("address", "successes", F.lit(PRIOR_ADDRESS_SHARE)),
        "hour_surprise": ("day_part", "successes", F.lit(HOURS_PER_DAY_PART / 24)),
        "outcome_surprise": ("failed", "logins", outcome_prior),
    }
    scored = _with_history_counts(
        contexts, contexts, [], earlier_logins="logins", earlier_successes="successes"
    )
    for name, (feature, count_col, prior) in score_specs.items():
        prob = (F.col("alike") + PRIOR_LOGINS * prior) / (
            F.col(f"earlier_{count_col}") + PRIOR_LOGINS
        )
        scored = (
            _with_history_counts(scored, contexts, [feature], alike=count_col)
            .withColumn(name, -F.log2(prob))
            .drop("alike")
        )
    score = sum(map(F.col, score_specs)).alias("anomaly_score")
    key_counts = contexts.withColumnRenamed("logins", "count")
    return salted_lookup_join(
        enriched_logins,
        scored,
        _LOGIN_CONTEXT_KEYS,
        key_counts,
        context_table.measures["logins"] or 0,
    ).select(
        "seq",
        "user_id",
        "ip",
        "login_state",
        "ts",
        "earlier_logins",
        *score_specs,
        score,
    )


def _with_history_counts(
    df: DataFrame, contexts: DataFrame, features: list[str], **count_cols: str
) -> DataFrame:
    """Add cumulative sums of `count_cols` over previous days, partitioned by account and `features`."""
    keys = ["user_id", *features]
    daily = contexts.groupBy(*keys, "local_day").agg(
        *[F.sum(col).alias(col) for col in count_cols.values()]
    )
    previous_days = (
        Window.partitionBy(*keys)
        .orderBy("local_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = [
        F.coalesce(F.sum(col).over(previous_days), F.lit(0)).alias(name)
        for name, col in count_cols.items()
    ]
    return look_up(df, daily.select(*keys, "local_day", *sums), [*keys, "local_day"])
