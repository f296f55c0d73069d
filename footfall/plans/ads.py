"""Ad click analytics: a daily cap to filter click fraud, and reports on the clicks within the cap."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.functions.time import (
    HOUR,
    MINUTE,
    SHOP_UTC_OFFSET,
    local_day,
    to_micros,
    micros_between,
)
from footfall.operators.graph import bipartite_core
from footfall.operators.joins import as_of_join
from footfall.operators.ranking import top_n_per_group
from footfall.operators.sequences import first_n_events
from footfall.operators.sliding import SlidingWindows, count_by_span, sliding_counts
from footfall.plans.traffic import BUY
from footfall.storage import materialise

CAP_KEYS = ("user_id", "ad_id", "local_day")
PROVINCE_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)
TOP_ADS = 3


def cap_warning_message(limit: int) -> Column:
    """Return the warning message in the format downstream consumers expect."""
    return F.lit(f"click over{limit}").alias("msg")


@dataclass(frozen=True)
class ClickCap:
    """A daily cap: a user's first `limit` clicks on an ad are valid, and the next one triggers a warning."""

    limit: int = 10
    utc_offset: timedelta = SHOP_UTC_OFFSET

    def dated(self, clicks: DataFrame) -> DataFrame:
        """Drop clicks with a null user, ad or timestamp, and add `local_day`."""
        non_null_clicks = clicks.filter(all_not_null("user_id", "ad_id", "ts"))
        return non_null_clicks.select(
            "seq",
            "user_id",
            "ad_id",
            "province",
            "city",
            "ts",
            local_day("ts", self.utc_offset),
        )

    def rank(self, clicks: DataFrame) -> DataFrame:
        """Add a `rank` per user, ad and day, keeping clicks up to and including the first over the limit."""
        return first_n_events(self.dated(clicks), CAP_KEYS, self.limit + 1)

    def passed(self, ranked: DataFrame) -> DataFrame:
        """Return the ranked clicks that are within the limit."""
        return ranked.filter(F.col("rank") <= self.limit).drop("rank")

    def warnings(self, ranked: DataFrame) -> DataFrame:
        """Return one warning per user, ad and day, at the first click over the limit."""
        return ranked.filter(F.col("rank") == self.limit + 1).select(
            *CAP_KEYS, "ts", cap_warning_message(self.limit)
        )

    def daily_counts(self, clicks: DataFrame) -> DataFrame:
        """Count `clicks` per user, ad and day, including those over the limit."""
        return self.dated(clicks).groupBy(*CAP_KEYS).agg(F.count("*").alias("clicks"))

    def offences(self, clicks: DataFrame) -> DataFrame:
        """Return the daily counts that exceed the limit. Cheaper than `warnings`, as it needs no sort."""
        return self.daily_counts(clicks).filter(F.col("clicks") > self.limit)


DAILY_CAP = ClickCap()


def filter_clicks_within_cap(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Return the clicks within the cap, with their `local_day`."""
    return cap.passed(cap.rank(clicks))


def click_blacklist(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Return a warning for each user, ad and day over the cap."""
    return cap.warnings(cap.rank(clicks))


def count_province_spans(
    valid_clicks: DataFrame, windows: SlidingWindows = PROVINCE_WINDOWS
) -> DataFrame:
    """Count valid clicks per province and window span."""
    return count_by_span(windows.with_span(valid_clicks), ["province"])


def province_counts(
    valid_clicks: DataFrame, windows: SlidingWindows = PROVINCE_WINDOWS
) -> DataFrame:
    """Count valid clicks per province in each sliding window."""
    return sliding_counts(
        count_province_spans(valid_clicks, windows), ["province"], windows
    )


def fraud_impact(clicks: DataFrame, cap: ClickCap = DAILY_CAP) -> DataFrame:
    """Report, per day and ad, how many clicks the cap dropped and how many users exceeded it."""
    excess = F.greatest(F.col("clicks") - cap.limit, F.lit(0))
    return (
        cap.daily_counts(clicks)
        .groupBy("local_day", "ad_id")
        .agg(
            F.sum(F.col("clicks") - excess).alias("passed"),
            F.sum(excess).alias("dropped"),
            F.count("*").alias("clickers"),
            F.count_if(excess > 0).alias("blacklisted"),
            (F.sum(excess) / F.sum("clicks")).alias("dropped_share"),
        )
    )


def top_ads_by_province(
    clicks: DataFrame, cap: ClickCap = DAILY_CAP, top_n: int = TOP_ADS
) -> DataFrame:
    """Return the ads with the most valid clicks per province and day, with their share of the total."""
    group_keys = ["local_day", "province"]
    valid_clicks = filter_clicks_within_cap(clicks, cap).filter(
        all_not_null("province")
    )
    counts = valid_clicks.groupBy(*group_keys, "ad_id").agg(F.count("*").alias("cnt"))
    totals = counts.groupBy(*group_keys).agg(F.sum("cnt").alias("total"))
    ranked = top_n_per_group(counts, group_keys, [F.desc("cnt"), "ad_id"], top_n).join(
        totals, group_keys
    )
    return ranked.select(
        *group_keys,
        "rank",
        "ad_id",
        "cnt",
        (F.col("cnt") / F.col("total")).alias("share"),
    )


def purchase_attribution(
    clicks: DataFrame,
    behaviors: DataFrame,
    cap: ClickCap = DAILY_CAP,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Count conversions per ad, attributing each purchase to the buyer's last valid click within `lookback`."""
    valid_clicks = materialise(
        filter_clicks_within_cap(clicks, cap).select("seq", "user_id", "ad_id", "ts"),
        "passed",
    ).rows
    purchases = behaviors.filter(
        (F.col("behavior") == BUY) & all_not_null("user_id", "ts")
    )
    attributed = as_of_join(
        purchases.select("seq", "user_id", "ts"),
        valid_clicks,
        ["user_id"],
        latest=F.struct("ts", "seq", "ad_id"),
    ).filter(micros_between("latest.ts", "ts") <= to_micros(lookback))
    conversions = (
        attributed.groupBy(
            F.col("latest.ad_id").alias("ad_id"),
            "user_id",
            F.col("latest.seq").alias("click"),
        )
        .agg(F.count("*").alias("purchases"))
        .groupBy("ad_id")
        .agg(
            F.count("*").alias("converting_clicks"),
            F.sum("purchases").alias("purchases"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )
    return (
        valid_clicks.groupBy("ad_id")
        .agg(F.count("*").alias("passed"))
        .join(conversions, "ad_id", "left")
        .fillna(0)
    )


def click_farm_core(
    clicks: DataFrame, min_clicks: int = 3, min_degree: int = 3
) -> DataFrame:
    """Find densely connected users and ads, a fraud pattern that a per-user cap cannot detect.

    A user and an ad share an edge if there are at least `min_clicks` clicks between them. Returns the edges
    of the k-core: the largest subgraph in which every user and every ad has at least `min_degree` edges.
    """
    counts = (
        clicks.filter(all_not_null("user_id", "ad_id"))
        .groupBy("user_id", "ad_id")
        .agg(F.count("*").alias("cnt"))
    )
    return bipartite_core(
        counts.filter(F.col("cnt") >= min_clicks), ("user_id", "ad_id"), min_degree
    )
