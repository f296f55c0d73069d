"""Top-N recommendations of items that a user has not viewed yet."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import floor_div
from footfall.models.training import HOLDOUT, time_split
from footfall.operators.joins import look_up
from footfall.operators.ordered import MAX_RANGES, OrderedRows, sum_before
from footfall.operators.ranking import top_n_per_group
from footfall.plans.traffic import views
from footfall.session import get_min_chunk_rows, get_shuffle_partitions
from footfall.storage import materialise

# Smooth each user's category affinity with this many pseudo-views, following the global category distribution.
PRIOR_VIEWS = 5

_RANKS_PER_ROW = 10_000
_CANDIDATES_PER_TASK = 1_000_000


def recommend_items(
    behaviors: DataFrame, n: int = 10, holdout: timedelta = HOLDOUT
) -> DataFrame:
    """Return the top `n` unseen items for each user, ranked by how likely the user is to view them.

    The model assumes that users pick a category by their own affinity, and then an item by its share
    of that category's viewers. Views in the last `holdout` are excluded.

    The result is exact without scoring every user-item pair. Item order within a category is the same
    for all users, so only its top `seen + n` items are candidates, where `seen` counts the items the
    user has viewed there. The global ranking does the same for categories the user has not viewed.
    """
    view_events = views(behaviors, "user_id", "item_id")
    _, cutoff = time_split(view_events, holdout)
    by_user_item = view_events.filter(F.col("ts") < cutoff).groupBy(
        "user_id", "item_id"
    )
    seen = materialise(
        by_user_item.agg(F.min("category_id").alias("category_id")), "seen"
    )
    rankings = materialise(_rank_items_by_popularity(seen.rows), "charts").rows

    category_totals = rankings.groupBy("shelf").agg(
        F.sum("viewers").alias("chart_viewers")
    )
    global_total = F.lit(seen.row_count).cast("long").alias("chart_viewers")
    by_user_category = seen.rows.join(rankings, "item_id").groupBy("user_id", "shelf")
    affinities = materialise(by_user_category.agg(F.count("*").alias("seen")), "tastes")
    users = affinities.rows.groupBy("user_id").agg(F.sum("seen").alias("seen"))
    lift = PRIOR_VIEWS + F.col("seen") / (F.col("chart_viewers") / seen.row_count)
    category_lifts = look_up(affinities.rows, category_totals, ["shelf"]).withColumn(
        "lift", lift
    )
    baseline_lifts = users.select("*", global_total, F.lit(PRIOR_VIEWS).alias("lift"))
    category_candidates = _join_top_items(
        category_lifts,
        look_up(rankings, category_totals, ["shelf"]),
        ["shelf"],
        "shelf_place",
        n,
    )
    global_candidates = _join_top_items(
        baseline_lifts, rankings.select("*", global_total), [], "place", n
    )

    candidates = category_candidates.unionByName(
        global_candidates, allowMissingColumns=True
    )
    seen_items = seen.rows.join(rankings, "item_id")
    scored = _filter_unseen(
        candidates,
        seen_items,
        most_rows=3 * seen.row_count + 2 * n * affinities.row_count,
    )
    return top_n_per_group(scored, ["user_id"], [F.desc("score"), "item_id"], n).select(
        "user_id", "rank", "item_id"
    )


def _filter_unseen(
    candidates: DataFrame, seen_items: DataFrame, most_rows: int
) -> DataFrame:
    """Return the highest `score` per user and candidate item, excluding `seen_items`.

    `most_rows` bounds the combined row count of both inputs. The partition count scales with it to limit
    memory per task. Rows are partitioned by user and global rank band, so most users can be reduced to
    their top items in one task, while a very active user is spread over several.
    """
    keys = (
        "user_id",
        floor_div(F.col("place"), _RANKS_PER_ROW).alias("band"),
        "item_id",
    )
    scored = candidates.select(*keys, (F.col("viewers") * F.col("lift")).alias("score"))
    combined = scored.unionByName(seen_items.select(*keys), allowMissingColumns=True)
    num_partitions = max(
        get_shuffle_partitions(combined.sparkSession),
        -(-most_rows // _CANDIDATES_PER_TASK),
    )
    by_user_item = combined.repartition(num_partitions, "user_id", "band").groupBy(
        "user_id", "band", "item_id"
    )
    merged = by_user_item.agg(
        F.max("score").alias("score"),
        F.bool_and(F.col("score").isNotNull()).alias("is_new"),
    )
    return merged.filter("is_new").select("user_id", "item_id", "score")


def _rank_items_by_popularity(seen: DataFrame) -> DataFrame:
    """Return each item's `viewers`, most frequent category (`shelf`), and global and per-category ranks."""
    category_counts = seen.groupBy("item_id", "category_id").count()
    # Cast to string so that uncategorised items share a non-null join key.
    top_category = F.coalesce(
        F.max_by("category_id", F.struct("count", "category_id")).cast("string"),
        F.lit(""),
    )
    items = category_counts.groupBy("item_id").agg(
        F.sum("count").alias("viewers"), top_category.alias("shelf")
    )
    items = materialise(
        items.withColumn("unpopularity", -F.col("viewers")), "items"
    ).rows

    def rank_items(name: str, partition_cols: Sequence[str]) -> DataFrame:
        ordered = OrderedRows.of(items, partition_cols, ["unpopularity", "item_id"])
        return ordered.with_scans(**{name: sum_before(F.lit(1))}).rows

    return rank_items("place", []).join(
        rank_items("shelf_place", ["shelf"]).select("item_id", "shelf_place"), "item_id"
    )


def _join_top_items(
    users: DataFrame, rankings: DataFrame, keys: Sequence[str], rank_col: str, n: int
) -> DataFrame:
    """Join each user to the top `seen + n` items of the ranking with the same `keys`.

    The top ranks match every user, so these hot keys are salted. Only users who have seen `k` of a ranking's items
    reach `k` ranks further, which bounds the users at each rank by `chart_viewers / k` without counting them.
    A shuffle join is hinted because Spark would otherwise broadcast all salted copies, based on the small file size.
    """
    max_users = F.col("chart_viewers") / F.greatest(F.col(rank_col) - n + 1, F.lit(1))
    num_salts = F.least(
        F.ceil(max_users / get_min_chunk_rows(users.sparkSession)), F.lit(MAX_RANGES)
    )
    salted = _explode_ranks(users, n, rank_col).withColumn(
        "salt", F.pmod(F.xxhash64("user_id"), num_salts)
    )
    replicated = rankings.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(
        replicated.drop("chart_viewers").hint("shuffle_hash"), [*keys, rank_col, "salt"]
    )


def _explode_ranks(rows: DataFrame, n: int, name: str) -> DataFrame:
    """Explode each row into one row for each of the top `seen + n` ranks, splitting long ranges across tasks."""
    max_rank = F.col("seen") + n - 1
    chunks = rows.withColumn(
        "part", F.explode(F.sequence(F.lit(0), max_rank, F.lit(_RANKS_PER_ROW)))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), "user_id", "part"
    )
    return repartitioned.withColumn(
        name,
        F.explode(
            F.sequence("part", F.least(F.col("part") + _RANKS_PER_ROW - 1, max_rank))
        ),
    )
