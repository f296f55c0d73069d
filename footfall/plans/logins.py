"""Login security: consecutive failures, password spraying, and accounts linked by shared IPs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null, is_non_empty
from footfall.functions.time import MINUTE, SECOND, to_micros, micros_between
from footfall.operators.graph import find_connected_components
from footfall.operators.ordered import OrderedRows, max_before
from footfall.operators.sliding import (
    SlidingWindows,
    count_by_span,
    explode_window_numbers,
)

# Relevant `login_state` values. Any state other than FAIL breaks a run of consecutive failures.
FAIL, SUCCESS = "fail", "success"

# Warning message templates. Consumers match them exactly, including the double space.
PAIR_MESSAGE = "login fail  {failures} times"
PATTERN_MESSAGE = "login fail {failures} times"

LOGIN_WATERMARK_DELAY = 3 * SECOND
SPRAYING_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=MINUTE)


@dataclass(frozen=True)
class FailureRule:
    """Alert rule for a number of consecutive failed logins by one user within a time limit."""

    failures: int
    within: timedelta
    includes_limit: bool

    def __post_init__(self) -> None:
        if self.failures < 2:
            raise ValueError(f"a run has at least two failures, got {self.failures}")

    def in_time(self, first_ts: Column | str, last_ts: Column | str) -> Column:
        elapsed = micros_between(first_ts, last_ts)
        limit = to_micros(self.within)
        return elapsed <= limit if self.includes_limit else elapsed < limit


PAIR_RULE = FailureRule(failures=2, within=2 * SECOND, includes_limit=True)
PATTERN_RULE = FailureRule(failures=3, within=5 * SECOND, includes_limit=False)


def attempts(logins: DataFrame) -> DataFrame:
    """Return logins with a non-null `user_id` and `ts`."""
    return logins.filter(all_not_null("user_id", "ts"))


def failure_alerts(logins: DataFrame, rules: Sequence[FailureRule]) -> DataFrame:
    """Return one alert per matching rule for each login that completes a run of consecutive failures.

    Runs can overlap: three rapid failures contain two runs of two. All rules are evaluated in one pass.
    """
    flagged = attempts(logins).select(
        "user_id", "ts", "seq", (F.col("login_state") == FAIL).alias("failed")
    )
    offsets = {
        f"back_{lag}": -lag for lag in range(1, max(rule.failures for rule in rules))
    }
    lagged = (
        OrderedRows.of(flagged, ["user_id"])
        .with_neighbours(["ts", "failed"], **offsets)
        .rows
    )

    def build_alert(rule: FailureRule) -> Column:
        first_ts = F.col(f"back_{rule.failures - 1}.ts")
        matches_rule = rule.in_time(first_ts, "ts")
        for lag in range(1, rule.failures):
            matches_rule &= F.col(f"back_{lag}.failed")
        return F.struct(
            F.lit(rule.failures).alias("failures"),
            F.when(matches_rule, first_ts).alias("first_fail_ts"),
        )

    return (
        lagged.filter("failed")
        .select(
            "seq",
            "user_id",
            F.col("ts").alias("last_fail_ts"),
            F.inline(F.array(*map(build_alert, rules))),
        )
        .filter(all_not_null("first_fail_ts"))
        .select("seq", "failures", "user_id", "first_fail_ts", "last_fail_ts")
    )


def failure_warnings(logins: DataFrame, rule: FailureRule, template: str) -> DataFrame:
    """Return the alerts for a single rule, with a `msg` column formatted from `template`."""
    message = F.lit(template.format(failures=rule.failures))
    return failure_alerts(logins, [rule]).drop("failures").withColumn("msg", message)


def failure_incidents(
    logins: DataFrame,
    max_gap: timedelta = PAIR_RULE.within,
    success_within: timedelta = MINUTE,
) -> DataFrame:
    """Group consecutive failures at most `max_gap` apart into incidents.

    `then_success` flags incidents where the next login succeeded within `success_within`, which
    can indicate a guessed password.
    """

    def in_same_incident(earlier_prefix: str, later_prefix: str) -> Column:
        both_failed = (F.col(f"{earlier_prefix}login_state") == FAIL) & (
            F.col(f"{later_prefix}login_state") == FAIL
        )
        return (
            both_failed
            & (
                micros_between(f"{earlier_prefix}ts", f"{later_prefix}ts")
                <= to_micros(max_gap)
            )
        ).eqNullSafe(True)

    linked_to_previous = in_same_incident("previous.", "")
    linked_to_next = in_same_incident("", "following.")
    incident_start = F.when(~linked_to_previous, F.struct("ts", "seq"))
    scanned = (
        OrderedRows.of(attempts(logins), ["user_id"])
        .apart()
        .with_neighbours(["ts", "login_state"], previous=-1, following=1)
        .with_scans(last_opening=max_before(incident_start))
        .rows
    )
    followed_by_success = (F.col("following.login_state") == SUCCESS) & (
        micros_between("ts", "following.ts") <= to_micros(success_within)
    )
    return (
        scanned.filter(linked_to_previous | linked_to_next)
        .groupBy(
            F.coalesce(incident_start, "last_opening")["seq"].alias("first_seq"),
            "user_id",
        )
        .agg(
            F.min("ts").alias("first_fail_ts"),
            F.max("ts").alias("last_fail_ts"),
            F.count("*").alias("failures"),
            F.count_distinct("ip").alias("ips"),
            (F.count_if(followed_by_success) > 0).alias("then_success"),
        )
    )


def ip_spraying(
    logins: DataFrame, windows: SlidingWindows = SPRAYING_WINDOWS, min_accounts: int = 5
) -> DataFrame:
    """Find the windows in which one IP had failed logins for at least `min_accounts` distinct users."""
    failures = attempts(logins).filter(
        (F.col("login_state") == FAIL) & is_non_empty("ip")
    )
    return (
        count_by_span(windows.with_span(failures), ["ip", "user_id"])
        .select(explode_window_numbers(), "ip", "user_id", "cnt")
        .groupBy(windows.end(F.col("window_number")), "ip")
        .agg(
            F.count_distinct("user_id").alias("accounts"),
            F.sum("cnt").alias("failures"),
        )
        .filter(F.col("accounts") >= min_accounts)
    )


def user_ip_memberships(logins: DataFrame) -> DataFrame:
    """Return an edge from user (`member`) to IP (`group`) for each successful login."""
    successes = logins.filter(
        (F.col("login_state") == SUCCESS) & all_not_null("user_id") & is_non_empty("ip")
    )
    return successes.select(
        F.col("user_id").alias("member"), F.col("ip").alias("group")
    )


def account_rings(logins: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by shared IPs, directly or transitively."""
    return find_connected_components(user_ip_memberships(logins)).toDF(
        "user_id", "ring_id", "ring_size"
    )
