"""Sequence analysis over each key's events, ordered by `ts`, then `seq`."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import to_micros, micros_between, period_number
from footfall.operators.ordered import OrderedRows, max_before, sum_before
from footfall.operators.ranking import top_n_per_group


def first_n_events(
    events: DataFrame, keys: Sequence[str], n: int, order: Sequence[str] = ("ts", "seq")
) -> DataFrame:
    """Return the first `n` events of each key, with a 1-based `rank` column."""
    if n <= int(
        events.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_n_per_group(events, keys, order, n)
    # Spark does not apply a limit this large before the shuffle, so hot keys must be split into ranges.
    numbered = (
        OrderedRows.of(events, keys, order).with_scans(rank=sum_before(F.lit(1))).rows
    )
    return numbered.withColumn("rank", F.col("rank") + 1).filter(F.col("rank") <= n)


def running_count_with_idle_reset(
    events: DataFrame,
    keys: Sequence[str],
    idle_timeout: timedelta,
    weight: Column | None = None,
) -> DataFrame:
    """Add `cnt`, a running count per key that resets after a gap of `idle_timeout` or longer.

    Each row counts as `weight` events, so a single row can represent a count carried over from earlier data.
    """
    ordered = OrderedRows.of(events, keys).apart().with_neighbours(["ts"], previous=-1)
    within_timeout = micros_between("previous.ts", "ts") < to_micros(idle_timeout)
    return ordered.with_run_length("cnt", within_timeout, weight).rows.drop("previous")


def match_one_to_one(
    events: DataFrame, keys: Sequence[str], order: Sequence[str], max_wait: timedelta
) -> DataFrame:
    """Match events of two types, identified by `side`, one to one.

    Each key has at most one pending event. The next event matches it if it is from the other side and
    at most `max_wait` later; otherwise the new event replaces it as the pending one. In a run of events
    that could each match their predecessor, this pairs the 1st with the 2nd, the 3rd with the 4th and
    so on. Matches can therefore be derived from positions in runs, and no task has to scan a whole key.

    Adds `partner`, the earlier event of a pair as a struct, on the later event; `is_single` on
    unmatched events; and `is_last` on the last event of a key.
    """

    def can_match(earlier_prefix: str, later_prefix: str) -> Column:
        within_max_wait = micros_between(
            f"{earlier_prefix}ts", f"{later_prefix}ts"
        ) <= to_micros(max_wait)
        return (
            within_max_wait
            & (F.col(f"{earlier_prefix}side") != F.col(f"{later_prefix}side"))
        ).eqNullSafe(True)

    fields = [name for name in events.columns if name not in keys]
    ordered = (
        OrderedRows.of(events, keys, order)
        .apart()
        .with_neighbours(fields, previous=-1, following=1)
    )
    is_second_in_pair = F.col("place") % 2 == 0
    return ordered.with_run_length("place", can_match("previous.", "")).rows.select(
        *events.columns,
        F.when(is_second_in_pair, F.col("previous")).alias("partner"),
        (~is_second_in_pair & ~can_match("", "following.")).alias("is_single"),
        F.col("following").isNull().alias("is_last"),
    )


def build_funnel(
    events: DataFrame,
    keys: Sequence[str],
    stages: Mapping[str, Column],
    fields: Sequence[str] = (),
) -> DataFrame:
    """Track each key through `stages`, each reached by the first matching event after the previous stage.

    Other events may occur in between. Returns one row per key that reaches the first stage, with a
    column per stage: a struct of the event's `ts`, `seq` and `fields`, or null if it was not reached.
    """
    ordered = OrderedRows.of(events.filter(reduce(or_, stages.values())), keys)
    if len(stages) > 2:
        ordered = ordered.apart()
    stage_conditions: dict[str, Column] = {}
    prerequisite = None
    for name, condition in stages.items():
        if prerequisite is not None:
            ordered = ordered.with_scans(
                **{f"_may_reach_{name}": max_before(prerequisite)}
            )
            condition = condition & F.col(f"_may_reach_{name}")
        stage_conditions[name] = prerequisite = condition
    event = F.struct("ts", "seq", *fields)
    first_events = [
        F.min(F.when(is_reached, event)).alias(name)
        for name, is_reached in stage_conditions.items()
    ]
    return (
        ordered.rows.groupBy(*keys)
        .agg(*first_events)
        .filter(F.col(next(iter(stages))).isNotNull())
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    idle_timeout: timedelta,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Split each key's events into sessions at gaps of `idle_timeout` or longer.

    Returns one row per session, with `start_ts`, `end_ts` and the number of events that meet each
    condition in `counts`. Such a gap cannot fit inside a period of length `idle_timeout`, so events are
    pre-aggregated per period. This leaves even a hot key with just one row per period.
    """
    periods = events.groupBy(
        *keys, period_number("ts", idle_timeout).alias("period")
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        *[F.count_if(condition).alias(name) for name, condition in counts.items()],
    )
    window = Window.partitionBy(*keys).orderBy("period")
    gap = micros_between(F.lag("end_ts").over(window), "start_ts")
    numbered = periods.withColumn(
        "after_pause", gap >= to_micros(idle_timeout)
    ).withColumn("session", F.count_if("after_pause").over(window))
    return (
        numbered.groupBy(*keys, "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *[F.sum(name).alias(name) for name in counts],
        )
        .drop("session")
    )
