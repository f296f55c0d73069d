"""Jobs that warn about repeated login failures."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.jobs.feeds import open_feed
from footfall.operators.lateness import mark_late
from footfall.plans import logins
from footfall.plans.logins import FailureRule
from footfall.session import cached
from footfall.sinks.outputs import Outputs
from footfall.sources.feeds import LOGIN
from footfall.sources.lines import arrival_partition_columns


def warn_failure_pairs(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    rule: FailureRule = logins.PAIR_RULE,
    show: bool = False,
) -> DataFrame:
    """Warn whenever a user fails to log in twice in quick succession, including late-arriving events.

    Writes `warnings` and `quarantine`.
    """
    outputs = Outputs(spark, output, show)
    with open_feed(outputs, lines, LOGIN) as attempts:
        return outputs.write(
            "warnings", logins.failure_warnings(attempts, rule, logins.PAIR_MESSAGE)
        )


def warn_failure_runs(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    rule: FailureRule = logins.PATTERN_RULE,
    disorder: timedelta = logins.LOGIN_WATERMARK_DELAY,
    show: bool = False,
) -> DataFrame:
    """Warn about consecutive login failures, excluding events that arrived behind the watermark.

    `disorder` is the watermark delay. Writes `warnings`, `late_logins` and `quarantine`.
    """
    outputs = Outputs(spark, output, show)
    partition_cols = arrival_partition_columns(lines)
    with open_feed(outputs, lines, LOGIN, keep=partition_cols) as parsed, cached(
        mark_late(parsed, disorder, partition_cols)
    ) as attempts:
        warnings = logins.failure_warnings(
            attempts.filter(~F.col("is_late")), rule, logins.PATTERN_MESSAGE
        )
        return outputs.write_all(
            {
                "warnings": warnings,
                "late_logins": attempts.filter("is_late").drop("is_late"),
            }
        )[0]
