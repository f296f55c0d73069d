"""App marketing: event counts per channel, conversion funnels and install attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.functions.time import DAY, HOUR, SECOND, to_micros, micros_between
from footfall.operators.counting import tumbling_counts
from footfall.operators.joins import as_of_join
from footfall.operators.sequences import build_funnel
from footfall.operators.sliding import SlidingWindows, count_by_span, sliding_counts

# Values of the `behavior` column.
CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"

ARRIVAL_WINDOW = 20 * SECOND
TOTAL_WINDOWS = SlidingWindows(size=HOUR, slide=5 * SECOND)
TOTAL_LABEL = "total"


def is_promotion_event() -> Column:
    """Return a predicate matching every event except uninstalls, including those with a null `behavior`."""
    return ~F.col("behavior").eqNullSafe(UNINSTALL)


def promotions(events: DataFrame) -> DataFrame:
    """Filter out uninstall events."""
    return events.filter(is_promotion_event())


def channel_counts(
    events: DataFrame, window_size: timedelta = HOUR, time: str = "ts"
) -> DataFrame:
    """Count promotion events per window, channel and behaviour. `time` is either `ts` or `arrived_at`."""
    timestamped = (
        promotions(events).filter(all_not_null(time)).withColumn("ts", F.col(time))
    )
    return tumbling_counts(timestamped, window_size, ["channel", "behavior"])


def add_total_labels(counts: DataFrame) -> DataFrame:
    """Add constant `channel` and `behavior` labels so that totals match the per-channel schema."""
    label = F.lit(TOTAL_LABEL)
    return counts.select(
        "window_end", label.alias("channel"), label.alias("behavior"), "cnt"
    )


def marketing_totals(
    events: DataFrame, windows: SlidingWindows = TOTAL_WINDOWS
) -> DataFrame:
    """Count promotion events across all channels per sliding window."""
    span_counts = count_by_span(
        windows.with_span(promotions(events).filter(all_not_null("ts"))), []
    )
    return add_total_labels(sliding_counts(span_counts, [], windows))


def channel_funnel(events: DataFrame) -> DataFrame:
    """Count the users reaching each funnel stage (click, download, install, uninstall) by first-click channel."""
    stage_behaviors = {
        "clicked": CLICK,
        "downloaded": DOWNLOAD,
        "installed": INSTALL,
        "uninstalled": UNINSTALL,
    }
    stages = {
        stage: F.col("behavior") == behavior
        for stage, behavior in stage_behaviors.items()
    }
    user_funnels = build_funnel(
        events.filter(all_not_null("user_id", "ts")),
        ["user_id"],
        stages,
        fields=["channel"],
    )
    by_channel = user_funnels.groupBy(F.col("clicked.channel").alias("channel"))
    return by_channel.agg(*[F.count(stage).alias(stage) for stage in stages])


def install_attribution(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Attribute each install to the user's last click, if it occurred at most `lookback` earlier."""
    valid_events = events.filter(all_not_null("user_id", "ts"))
    installs = valid_events.filter(F.col("behavior") == INSTALL).select(
        "seq", "user_id", "ts"
    )
    clicks = valid_events.filter(F.col("behavior") == CLICK)
    joined = as_of_join(
        installs, clicks, ["user_id"], latest=F.struct("ts", "seq", "channel")
    )
    attributed_click = F.when(
        micros_between("latest.ts", "ts") <= to_micros(lookback), F.col("latest")
    )
    return joined.select(
        "seq",
        "user_id",
        F.col("ts").alias("install_ts"),
        *[
            attributed_click[field].alias(f"click_{field}")
            for field in ("seq", "ts", "channel")
        ],
    )
