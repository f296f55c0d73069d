"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of input volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.functions.time import HOUR, local_day, seconds_between, window_end
from footfall.operators.ordered import OrderedRows, sum_before
from footfall.plans.marketing import promotions
from footfall.plans.orders import first_payments
from footfall.plans.pages import page_requests
from footfall.plans.traffic import views
from footfall.storage import materialise

# Distinct-count sketches use 2**14 entries, giving a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def visitor_sketch() -> Column:
    """Aggregate `user_id` values into a HyperLogLog sketch, aliased as `sketch`."""
    return F.hll_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("sketch")


def estimate_merged_visitors() -> Column:
    """Merge a group's sketches and estimate the distinct user count, aliased as `visitors`."""
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("visitors")


def visitor_summaries(behaviors: DataFrame) -> DataFrame:
    """Build one visitor sketch per local day and category."""
    return (
        views(behaviors, "user_id", "category_id")
        .groupBy(local_day("ts"), "category_id")
        .agg(visitor_sketch())
    )


def visitor_rollup(summaries: DataFrame) -> DataFrame:
    """Estimate visitors per day and category, per day, per category and overall, using only the sketches."""
    grain = F.get(
        F.lit(["day_category", "day", "category", "all"]), F.grouping_id().cast("int")
    )
    totals = summaries.cube("local_day", "category_id").agg(
        grain.alias("grain"), estimate_merged_visitors()
    )
    return totals.select("grain", "local_day", "category_id", "visitors")


def heavy_hitter_pages(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find pages with at least `min_share` of an hour's requests, using a frequent-items sketch.

    With 20 / `min_share` counters, the count error is under 25% of the threshold. A cutoff at 75% of
    the threshold therefore includes every heavy hitter and excludes every page below 50% of it.
    """
    top_urls = F.call_function(
        "approx_top_k",
        F.col("url"),
        F.lit(round(2 / min_share)),
        F.lit(round(20 / min_share)),
    )
    by_hour = page_requests(requests).groupBy(window_end("ts", HOUR))
    return (
        by_hour.agg(top_urls.alias("frequent"), F.count("*").alias("total"))
        .select("window_end", F.inline("frequent").alias("url", "cnt"), "total")
        .filter(F.col("cnt") >= F.col("total") * (0.75 * min_share))
    )


def payment_latency_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate percentiles of creation-to-payment latency, in seconds, per local day."""
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    latency = seconds_between("created.ts", "paid.ts")
    by_day = (
        first_payments(orders)
        .filter(all_not_null("paid"))
        .groupBy(local_day("created.ts"))
    )
    summary = by_day.agg(
        F.count("*").alias("paid_orders"),
        F.percentile_approx(
            latency, list(quantiles.values()), PERCENTILE_ACCURACY
        ).alias("percentiles"),
    )
    percentiles = [
        F.col("percentiles")[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return summary.select("local_day", "paid_orders", *percentiles)


def channel_overlap(events: DataFrame) -> DataFrame:
    """Estimate the combined reach (union) and shared users (intersection) for each pair of channels.

    Each channel's audience is aggregated into one theta sketch, so the self-join only involves sketches.
    """
    valid_events = promotions(events).filter(all_not_null("user_id", "channel"))
    channel_sketches = valid_events.groupBy("channel").agg(
        F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("audience"),
        F.min("seq").alias("seq"),
    )
    channels = OrderedRows.of(
        materialise(channel_sketches, "audiences").rows, [], ["seq"]
    )
    indexed = channels.with_scans(number=sum_before(F.lit(1))).rows.drop("seq")
    other_channels = indexed.toDF("other_channel", "other_audience", "other_number")
    preceding_indices = F.explode(F.sequence(F.lit(0), F.col("number") - 1))
    pairs = indexed.filter(F.col("number") > 0).withColumn(
        "other_number", preceding_indices
    )
    reach = F.theta_sketch_estimate(
        F.theta_union("audience", "other_audience", SKETCH_SIZE_LOG2)
    )
    shared_users = F.theta_sketch_estimate(
        F.theta_intersection("audience", "other_audience")
    )
    return pairs.join(other_channels, "other_number").select(
        F.least("channel", "other_channel").alias("channel_a"),
        F.greatest("channel", "other_channel").alias("channel_b"),
        reach.alias("reach"),
        F.least(shared_users, reach).alias("shared_users"),
    )
