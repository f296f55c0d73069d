"""Watch lists that combine login security and click fraud signals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.graph import find_nearest_sources
from footfall.plans.ads import DAILY_CAP, ClickCap
from footfall.plans.logins import (
    PAIR_RULE,
    FailureRule,
    user_ip_memberships,
    failure_alerts,
)
from footfall.plans.users import user_lookup


def risk_summary(
    logins: DataFrame,
    clicks: DataFrame,
    user_snapshots: DataFrame,
    rule: FailureRule = PAIR_RULE,
    cap: ClickCap = DAILY_CAP,
) -> DataFrame:
    """Count login and click warnings for each flagged user, and add the user's current name."""
    login_warnings = failure_alerts(logins, [rule]).select(
        "user_id", F.lit(True).alias("is_login")
    )
    click_warnings = cap.offences(clicks).select(
        "user_id", F.lit(False).alias("is_login")
    )
    counts = (
        login_warnings.unionByName(click_warnings)
        .groupBy("user_id")
        .agg(
            F.count_if("is_login").alias("login_warnings"),
            F.count_if(~F.col("is_login")).alias("click_warnings"),
        )
    )
    enriched = counts.join(
        user_lookup(user_snapshots),
        F.col("user_id").cast("string") == F.col("user_key"),
        "left",
    )
    return enriched.select("user_id", "user_name", "login_warnings", "click_warnings")


def blacklist_proximity(
    clicks: DataFrame, logins: DataFrame, cap: ClickCap = DAILY_CAP
) -> DataFrame:
    """Compute the hops over shared login IPs from each account to the nearest user blacklisted for click fraud."""
    blacklisted = cap.offences(clicks).select(F.col("user_id").alias("member"))
    return find_nearest_sources(user_ip_memberships(logins), blacklisted).toDF(
        "user_id", "hops", "source_user_id"
    )
