"""Item analytics: most viewed items, trending items and the view-to-purchase funnel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.functions.time import HOUR, MINUTE, local_day, shift_timestamp
from footfall.operators.counting import tumbling_counts
from footfall.operators.ranking import top_n_per_group
from footfall.operators.sequences import build_funnel
from footfall.operators.sliding import (
    SlidingWindows,
    count_by_span,
    sliding_counts,
    sliding_top_n,
)
from footfall.plans.traffic import BUY, CART, FAVOUR, VIEW, views

ITEM_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)
TOP_ITEMS = 5


def count_item_spans(
    behaviors: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Count views per item and window span."""
    return count_by_span(windows.with_span(views(behaviors, "item_id")), ["item_id"])


def item_view_counts(
    behaviors: DataFrame, windows: SlidingWindows = ITEM_WINDOWS
) -> DataFrame:
    """Count views per item in each sliding window."""
    return sliding_counts(count_item_spans(behaviors, windows), ["item_id"], windows)


def hot_items(
    behaviors: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, top_n: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items in each sliding window."""
    return sliding_top_n(
        count_item_spans(behaviors, windows), "item_id", windows, top_n
    )


def hot_items_by_category(behaviors: DataFrame, top_n: int = TOP_ITEMS) -> DataFrame:
    """Return the most viewed items per category and local day, with their unique visitor counts."""
    counts = (
        views(behaviors, "item_id", "category_id")
        .groupBy(local_day("ts"), "category_id", "item_id")
        .agg(F.count("*").alias("cnt"), F.count_distinct("user_id").alias("visitors"))
    )
    ranked = top_n_per_group(
        counts, ["local_day", "category_id"], [F.desc("cnt"), "item_id"], top_n
    )
    return ranked.select(
        "local_day", "category_id", "rank", "item_id", "cnt", "visitors"
    )


def trending_items(behaviors: DataFrame, top_n: int = TOP_ITEMS) -> DataFrame:
    """Return the items with the largest hour-over-hour increase in views."""
    counts = tumbling_counts(views(behaviors, "item_id"), HOUR, ["item_id"])
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    is_consecutive = F.lag("window_end").over(item_window) == shift_timestamp(
        "window_end", -HOUR
    )
    with_previous = counts.withColumn(
        "previous_cnt",
        F.when(is_consecutive, F.lag("cnt").over(item_window)).otherwise(0),
    )
    increase = F.col("cnt") - F.col("previous_cnt")
    ranked = top_n_per_group(
        with_previous.filter(increase > 0),
        ["window_end"],
        [increase.desc(), "item_id"],
        top_n,
    )
    return ranked.select("window_end", "rank", "item_id", "cnt", "previous_cnt")


def purchase_funnel(behaviors: DataFrame) -> DataFrame:
    """Count, per category, the user-item pairs that reach each stage: view, cart or favourite, then purchase."""
    behavior = F.col("behavior")
    stages = {
        "viewed": behavior == VIEW,
        "picked": behavior.isin(CART, FAVOUR),
        "bought": behavior == BUY,
    }
    events = behaviors.filter(all_not_null("user_id", "item_id", "ts"))
    funnel = build_funnel(
        events, ["user_id", "item_id"], stages, fields=["category_id"]
    )
    by_category = funnel.groupBy(F.col("viewed.category_id").alias("category_id"))
    return by_category.agg(*[F.count(stage).alias(stage) for stage in stages])
