"""Streaming alerts for repeated login failures, with support for out-of-order events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import shift_timestamp
from footfall.plans.logins import (
    LOGIN_WATERMARK_DELAY,
    PAIR_RULE,
    PATTERN_RULE,
    FailureRule,
    attempts,
    failure_alerts,
)
from footfall.sources.tables import LOGIN_EVENTS
from footfall.streaming.runtime import LIVE, TriggerConfig, StreamJob
from footfall.streaming.settling import FinalizedBatch, foreach_finalized_batch

ALERTS_SCHEMA = "seq bigint, failures int, user_id bigint, first_fail_ts timestamp, last_fail_ts timestamp"
RECENT_LOGINS_SCHEMA = "seq bigint, user_id bigint, login_state string, ts timestamp"


class RecentLogins:
    """State holding the logins recent enough to start a failure sequence under any of the `rules`."""

    def __init__(self, job: StreamJob, rules: Sequence[FailureRule]):
        self._rules = rules
        self._carried = job.carried("recent_logins", RECENT_LOGINS_SCHEMA)

    def alerts(self, batch: FinalizedBatch) -> DataFrame:
        """Update the state and return alerts for the failure sequences completed in this batch."""
        previous_df = self._carried.read(before=batch.id)
        combined_df = batch.rows.select(previous_df.columns).union(previous_df)
        retention = max(rule.within for rule in self._rules)
        self._carried.replace(
            combined_df.filter(
                F.col("ts") >= shift_timestamp(batch.watermark, -retention)
            ),
            batch.id,
        )
        return failure_alerts(combined_df, self._rules).join(
            previous_df, "seq", "left_anti"
        )


def stream_login_alerts(
    spark: SparkSession,
    logins: str,
    output: str,
    *,
    pair: FailureRule = PAIR_RULE,
    pattern: FailureRule = PATTERN_RULE,
    delay: timedelta = LOGIN_WATERMARK_DELAY,
    pace: TriggerConfig = LIVE,
    show: bool = False,
) -> DataFrame:
    """Emit an alert for each sequence of login failures that matches the `pair` or `pattern` rule.

    Writes `alerts` and `late_events`. Only logins recent enough to start a sequence are retained,
    so idle users have no state.
    """
    job = StreamJob(spark, output, pace, show)
    recent_logins = RecentLogins(job, [pair, pattern])

    def write_alerts(batch: FinalizedBatch) -> None:
        batch.outputs.write("alerts", recent_logins.alerts(batch))

    foreach_finalized_batch(
        job,
        [job.read_table(logins, LOGIN_EVENTS.schema)],
        attempts,
        delay,
        write_alerts,
    )
    return job.outputs.read("alerts", ALERTS_SCHEMA)
