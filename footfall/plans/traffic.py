"""Site traffic from user behaviour events: page views, visitors, sessions and retention."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.hashing import BITMAP_BITS, BITMAP_MULTIPLIER, bitmap_offset
from footfall.functions.presence import all_not_null
from footfall.functions.time import HOUR, MINUTE, local_day, utc_day, window_end
from footfall.operators.counting import (
    count_set_bits,
    merge_words,
    salted_counts,
    tumbling_counts,
    word_and_bit,
)
from footfall.operators.joins import with_version_time
from footfall.operators.ordered import OrderedRows, sum_before
from footfall.operators.sequences import sessionize
from footfall.plans.users import build_user_records

# Values of the `behavior` column.
VIEW = "pv"
CART = "cart"
FAVOUR = "fav"
BUY = "buy"

SALT_BUCKETS = 10
SESSION_GAP = 30 * MINUTE
CANDIDATE_BITMAP_SIZES = (2**10, 2**16, 2**22, 2**29)


def views(behaviors: DataFrame, *required: str) -> DataFrame:
    """Return page view events where `ts` and all `required` columns are non-null."""
    return behaviors.filter(F.col("behavior") == VIEW).filter(
        all_not_null("ts", *required)
    )


def page_views(behaviors: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Count page views per window. Map-side partial aggregation makes this insensitive to skew."""
    return tumbling_counts(views(behaviors), window_size)


def salted_page_views(
    behaviors: DataFrame, window_size: timedelta = HOUR, num_buckets: int = SALT_BUCKETS
) -> DataFrame:
    """Count page views per window across evenly distributed salt buckets, with the window total on each row."""
    return salted_counts(views(behaviors), window_size, num_buckets)


def unique_visitors(behaviors: DataFrame, window_size: timedelta = HOUR) -> DataFrame:
    """Return the exact distinct visitor count per window."""
    visits = views(behaviors, "user_id")
    return visits.groupBy(window_end("ts", window_size)).agg(
        F.count_distinct("user_id").alias("cnt")
    )


def visitor_bitmaps(
    behaviors: DataFrame,
    window_size: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    multiplier: int = BITMAP_MULTIPLIER,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a fixed-size visitor bitmap per window and `group_cols`, with one row per bitmap word."""
    offset = bitmap_offset(F.col("user_id"), bits, multiplier).alias("offset")
    bit_offsets = views(behaviors, "user_id").select(
        window_end("ts", window_size), *group_cols, offset
    )
    return merge_words(
        bit_offsets.withColumns(word_and_bit(F.col("offset"))),
        ["window_end", *group_cols],
    )


def bitmap_visitor_counts(bitmaps: DataFrame) -> DataFrame:
    """Estimate visitors per window by counting set bits. Users whose hashes collide are counted once."""
    return bitmaps.groupBy("window_end").agg(F.sum(F.bit_count("word")).alias("cnt"))


def bitmap_deltas(new_bitmaps: DataFrame, existing_bitmaps: DataFrame) -> DataFrame:
    """Count the bits that each file adds to `existing_bitmaps`, processing files in name order.

    Returns, per `file_name` and `window_end`, the newly set bits (`added`) and the cumulative count (`cnt`).
    Each running total covers at most one row per file, regardless of the number of views.
    """
    file_order_window = Window.partitionBy("window_end").orderBy(
        F.asc_nulls_first("file_name")
    )
    prior_files_window = file_order_window.partitionBy(
        "window_end", "word_number"
    ).rowsBetween(Window.unboundedPreceding, -1)
    seen_bits = F.coalesce(F.bit_or("word").over(prior_files_window), F.lit(0))
    words = new_bitmaps.unionByName(existing_bitmaps, allowMissingColumns=True)
    word_deltas = words.withColumn(
        "added", F.bit_count(F.col("word").bitwiseAND(F.bitwise_not(seen_bits)))
    )
    file_deltas = word_deltas.groupBy("file_name", "window_end").agg(
        F.sum("added").alias("added")
    )
    return file_deltas.withColumn("cnt", F.sum("added").over(file_order_window)).filter(
        all_not_null("file_name")
    )


def compare_bitmap_sizes(
    behaviors: DataFrame, sizes: Sequence[int] = CANDIDATE_BITMAP_SIZES
) -> DataFrame:
    """Compare hourly visitor estimates for several bitmap sizes with the exact count, to help choose a size."""
    visitors = (
        views(behaviors, "user_id").select(window_end("ts", HOUR), "user_id").distinct()
    )
    # Hash once using the least common multiple of all sizes, so each size only needs a modulo.
    bit_offsets = (
        visitors.withColumn("offset", bitmap_offset(F.col("user_id"), math.lcm(*sizes)))
        .withColumn("bitmap_bits", F.explode(F.lit(list(sizes)).cast("array<bigint>")))
        .withColumn("offset", F.col("offset") % F.col("bitmap_bits"))
    )
    counts = count_set_bits(bit_offsets, ["window_end", "bitmap_bits"])
    return counts.withColumnsRenamed(
        {"set_bits": "bitmap_cnt", "row_count": "exact_cnt"}
    )


def running_visitor_counts(
    behaviors: DataFrame, window_size: timedelta = HOUR
) -> DataFrame:
    """Return each visitor's first view per window, with the running distinct visitor count."""
    visits = views(behaviors, "user_id").select(
        window_end("ts", window_size), "user_id", "ts", "seq"
    )
    first_visits = visits.groupBy("window_end", "user_id").agg(
        F.min(F.struct("ts", "seq")).alias("first")
    )
    ordered = OrderedRows.of(visits, ["window_end"]).for_subset(
        first_visits.select("window_end", "user_id", "first.*")
    )
    running_counts = ordered.with_scans(earlier=sum_before(F.lit(1))).rows
    return running_counts.select(
        "window_end", "user_id", "ts", (F.col("earlier") + 1).alias("cnt")
    )


def hourly_summary(behaviors: DataFrame) -> DataFrame:
    """Count page views, visitors, first-time visitors, purchases and buyers per hour."""
    events = behaviors.filter(
        F.col("behavior").isin(VIEW, BUY) & F.col("ts").isNotNull()
    )
    user_hours = events.groupBy("user_id", window_end("ts", HOUR)).agg(
        F.count_if(F.col("behavior") == VIEW).alias("page_views"),
        F.count_if(F.col("behavior") == BUY).alias("buys"),
    )
    has_user_id = F.col("user_id").isNotNull()
    is_visitor = has_user_id & (F.col("page_views") > 0)
    # Rows are already aggregated per user and hour, so a high-volume account cannot skew this window.
    first_visit = F.min(F.when(is_visitor, F.col("window_end"))).over(
        Window.partitionBy("user_id")
    )
    return (
        user_hours.withColumn("first_visit", first_visit)
        .groupBy("window_end")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.count_if(is_visitor).alias("visitors"),
            F.count_if(F.col("first_visit") == F.col("window_end")).alias(
                "new_visitors"
            ),
            F.sum("buys").alias("buys"),
            F.count_if(has_user_id & (F.col("buys") > 0)).alias("buyers"),
        )
        .withColumn("views_per_visitor", F.try_divide("page_views", "visitors"))
    )


def visitor_sessions(
    behaviors: DataFrame, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's events, ending a session after at least `session_gap` of inactivity."""
    count_conditions = {
        "event_count": F.lit(True),
        "page_views": F.col("behavior") == VIEW,
        "buys": F.col("behavior") == BUY,
    }
    return sessionize(
        behaviors.filter(all_not_null("user_id", "ts")),
        ["user_id"],
        session_gap,
        count_conditions,
    )


def retention(behaviors: DataFrame) -> DataFrame:
    """Compute daily cohort retention, assigning each user to the local day of their first view."""
    user_days = (
        views(behaviors, "user_id").select("user_id", local_day("ts")).distinct()
    )
    cohort_counts = (
        user_days.withColumn(
            "cohort_day", F.min("local_day").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_day", F.datediff("local_day", "cohort_day").alias("days_later")
        )
        .agg(F.count("*").alias("visitors"))
    )
    # Every cohort member is active on day 0, so the maximum visitor count equals the cohort size.
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
    )
    return with_cohort_size.withColumn(
        "retention", F.col("visitors") / F.col("cohort_size")
    )


def traffic_by_age(behaviors: DataFrame, user_snapshots: DataFrame) -> DataFrame:
    """Count daily page views and visitors by age, using a point-in-time join to the user table."""
    versioned_views = with_version_time(
        views(behaviors, "user_id"), user_snapshots, "polled_at"
    )
    # Pre-aggregate before the join to reduce a hot key to one row per day and snapshot.
    visits = versioned_views.groupBy(local_day("ts"), "polled_at", "user_id").agg(
        F.count("*").alias("page_views")
    )
    return (
        visits.withColumn("user_key", F.col("user_id").cast("string"))
        .join(build_user_records(user_snapshots), ["polled_at", "user_key"], "left")
        .groupBy("local_day", "age")
        .agg(
            F.sum("page_views").alias("page_views"),
            F.count_distinct("user_id").alias("visitors"),
        )
    )


def page_views_by_file(behaviors: DataFrame) -> DataFrame:
    """Count page views per hour, `file_name` and user, including views with a null `user_id`."""
    by_source = views(behaviors).groupBy(
        utc_day("ts"), window_end("ts", HOUR), "file_name", "user_id"
    )
    return by_source.agg(F.count("*").alias("page_views"))


def hourly_totals(partial_counts: DataFrame) -> DataFrame:
    """Aggregate page views and visitors per hour. `outcome` shows whether they come from history, files or both."""
    from_history = F.col("file_name").isNull()
    outcome = F.when(F.bool_and(from_history), "kept").when(
        F.bool_or(from_history), "updated"
    )
    return partial_counts.groupBy("window_end").agg(
        F.sum("page_views").alias("page_views"),
        F.count_distinct("user_id").alias("visitors"),
        outcome.otherwise("inserted").alias("outcome"),
    )
