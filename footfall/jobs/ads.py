"""Click-fraud filtering jobs: a daily click cap for ad statistics, and a lifetime click cap."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null
from footfall.jobs.feeds import open_feed
from footfall.operators.sequences import first_n_events
from footfall.operators.sliding import SlidingWindows
from footfall.plans.ads import (
    DAILY_CAP,
    PROVINCE_WINDOWS,
    ClickCap,
    cap_warning_message,
    province_counts,
)
from footfall.session import cached
from footfall.sinks.folder_store import FolderStore
from footfall.sinks.outputs import Outputs
from footfall.sources.database import read_table
from footfall.sources.feeds import AD_CLICK

LIFETIME_CLICKS_SCHEMA = (
    "user_id bigint, ad_id bigint, clicks bigint, run_no int, ts timestamp"
)

_USER_AD_KEYS = ["user_id", "ad_id"]


def count_ad_clicks(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    cap: ClickCap = DAILY_CAP,
    windows: SlidingWindows = PROVINCE_WINDOWS,
    show: bool = False,
) -> DataFrame:
    """Cap each user's daily clicks per ad, and count the accepted clicks per province in sliding windows.

    Writes `province_counts`, `blacklist` (one warning per user, ad and day) and `quarantine`.
    """
    outputs = Outputs(spark, output, show)
    with open_feed(outputs, lines, AD_CLICK) as clicks, cached(
        cap.rank(clicks)
    ) as ranked:
        outputs.write("blacklist", cap.warnings(ranked))
        return outputs.write(
            "province_counts", province_counts(cap.passed(ranked), windows)
        )


def cap_clicks_for_good(
    spark: SparkSession,
    clicks: str,
    output: str,
    run_no: int,
    *,
    typed: bool = False,
    limit: int = DAILY_CAP.limit,
    show: bool = False,
) -> DataFrame:
    """Apply a lifetime cap: accept only each user's first `limit` clicks per ad, in arrival order.

    `clicks` points to raw lines, or to a table if `typed` is set. Each batch needs a higher `run_no` than the
    last and resumes from the counts in the `lifetime_clicks` store; rerunning with the same number is idempotent.
    Appends to `passed` and `warnings`, writes `quarantine`, and returns the full blacklist.
    """
    outputs = Outputs(spark, output, show)
    counter_store = FolderStore(
        outputs.root / "lifetime_clicks", LIFETIME_CLICKS_SCHEMA, _USER_AD_KEYS
    )
    if (
        run_no < counter_store.next_version()
        and run_no not in counter_store.folder.numbered("version")
    ):
        raise ValueError(
            f"a new run needs a number of at least {counter_store.next_version()}, got {run_no}"
        )
    source = (
        nullcontext(read_table(spark, clicks, AD_CLICK.schema))
        if typed
        else open_feed(outputs, clicks, AD_CLICK)
    )
    with source as batch_df:
        valid_clicks = batch_df.filter(all_not_null(*_USER_AD_KEYS, "ts"))
        prior_counts = counter_store.read(before=run_no, matching=valid_clicks)
        first_clicks = first_n_events(
            valid_clicks, _USER_AD_KEYS, limit + 1, ["seq"]
        ).join(prior_counts.select(*_USER_AD_KEYS, "clicks"), _USER_AD_KEYS, "left")
        with cached(
            first_clicks.withColumn(
                "rank", F.col("rank") + F.coalesce("clicks", F.lit(0))
            )
        ) as ranked:
            outputs.write(
                f"passed/run_no={run_no}",
                ranked.filter(F.col("rank") <= limit).select(valid_clicks.columns),
            )
            first_over_limit = ranked.filter(F.col("rank") == limit + 1).select(
                *_USER_AD_KEYS, "ts"
            )
            outputs.write(
                f"warnings/run_no={run_no}",
                first_over_limit.select("*", cap_warning_message(limit)),
            )
            combined = prior_counts
            for delta in (
                valid_clicks.select(*_USER_AD_KEYS, F.lit(1).alias("clicks")),
                first_over_limit.withColumn("run_no", F.lit(run_no)),
            ):
                combined = combined.unionByName(delta, allowMissingColumns=True)
            agg_exprs = (
                F.sum("clicks").alias("clicks"),
                F.min("run_no").alias("run_no"),
                F.min("ts").alias("ts"),
            )
            counter_store.upsert(
                combined.groupBy(*_USER_AD_KEYS).agg(*agg_exprs), run_no
            )
    blacklist = counter_store.read().filter(F.col("clicks") > limit)
    return blacklist.select(
        *_USER_AD_KEYS,
        "run_no",
        "ts",
        (F.col("clicks") - limit).alias("dropped"),
        cap_warning_message(limit),
    )
