"""Page analytics: request counts, top pages and page-to-page transitions."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.presence import all_not_null, is_non_empty
from footfall.functions.time import MINUTE, SECOND, to_micros, micros_between, utc_text
from footfall.operators.joins import look_up
from footfall.operators.lateness import with_high_water_mark, with_open_window_range
from footfall.operators.ordered import OrderedRows
from footfall.operators.page_rank import page_rank
from footfall.operators.sliding import (
    SlidingWindows,
    count_by_span,
    sliding_counts,
    sliding_top_n,
)

# URL suffixes that identify static assets rather than pages. Matching is exact and case-sensitive.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")

PAGE_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5 * SECOND)
TOP_PAGES = 10

# How far the watermark lags the latest event time, and how long a finished window accepts late data.
LOG_WATERMARK_DELAY = MINUTE
LOG_ALLOWED_LATENESS = MINUTE

MAX_TRANSITION_GAP = 30 * MINUTE


def page_requests(requests: DataFrame) -> DataFrame:
    """Return GET requests with a non-null `ts` and `url`, excluding static assets."""
    is_static = reduce(
        or_, [F.col("url").endswith(suffix) for suffix in STATIC_SUFFIXES]
    )
    return requests.filter(
        all_not_null("ts", "url") & (F.col("http_method") == "GET") & ~is_static
    )


def count_page_spans(
    requests: DataFrame, windows: SlidingWindows = PAGE_WINDOWS
) -> DataFrame:
    """Count page requests per URL and window span."""
    return count_by_span(windows.with_span(page_requests(requests)), ["url"])


def page_counts(
    requests: DataFrame, windows: SlidingWindows = PAGE_WINDOWS
) -> DataFrame:
    """Count requests per page and sliding window."""
    return sliding_counts(count_page_spans(requests, windows), ["url"], windows)


def hot_pages(
    requests: DataFrame, windows: SlidingWindows = PAGE_WINDOWS, top: int = TOP_PAGES
) -> DataFrame:
    """Return the `top` most requested pages per sliding window, including all late-arriving requests."""
    return sliding_top_n(count_page_spans(requests, windows), "url", windows, top)


def format_leaderboard(ranking: DataFrame) -> DataFrame:
    """Format a page ranking as one text report per window, with a header and one line per rank."""
    line = F.concat(F.lit("no"), "rank", F.lit(":id ="), "url", F.lit("hot:"), "cnt")
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))["line"]
    header = F.concat(F.lit("window endTime"), utc_text("window_end"))
    return ranking.groupBy("window_end").agg(
        F.concat_ws("\n", header, lines).alias("report")
    )


def assign_open_windows(
    requests: DataFrame,
    windows: SlidingWindows = PAGE_WINDOWS,
    watermark_delay: timedelta = LOG_WATERMARK_DELAY,
    allowed_lateness: timedelta = LOG_ALLOWED_LATENESS,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign each page request to the windows still open on arrival. Non-page requests also advance the watermark."""
    return with_open_window_range(
        page_requests(with_high_water_mark(requests, partition_cols)),
        windows,
        watermark_delay,
        allowed_lateness,
    )


def late_requests(windowed_requests: DataFrame) -> DataFrame:
    """Return the page requests that arrived after all of their windows had closed."""
    return windowed_requests.filter("is_late").select(
        "seq", "ip", "url", "ts", "watermark"
    )


def count_on_time_spans(windowed_requests: DataFrame) -> DataFrame:
    """Count page requests per URL and window span, excluding those marked `is_late`."""
    return count_by_span(windowed_requests.filter(~F.col("is_late")), ["url"])


def count_page_transitions(
    requests: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Count page-to-page transitions: consecutive requests by one IP for different URLs, less than `max_gap` apart."""
    visits = (
        page_requests(requests)
        .filter(is_non_empty("ip"))
        .select("ip", "ts", "seq", "url")
    )
    lagged = (
        OrderedRows.of(visits, ["ip"]).with_neighbours(["ts", "url"], previous=-1).rows
    )
    is_transition = (F.col("previous.url") != F.col("url")) & (
        micros_between("previous.ts", "ts") < to_micros(max_gap)
    )
    by_url_pair = lagged.filter(is_transition).groupBy(
        F.col("previous.url").alias("from_url"), F.col("url").alias("to_url")
    )
    return by_url_pair.agg(F.count("*").alias("cnt"))


def page_transitions(
    requests: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Return transition counts with each destination's share of the source page's outgoing transitions."""
    transitions = count_page_transitions(requests, max_gap)
    totals = transitions.groupBy("from_url").agg(F.sum("cnt").alias("total"))
    share = (F.col("cnt") / F.col("total")).alias("share")
    return look_up(transitions, totals, ["from_url"]).select(
        "from_url", "to_url", "cnt", share
    )


def page_importance(
    requests: DataFrame, max_gap: timedelta = MAX_TRANSITION_GAP
) -> DataFrame:
    """Compute PageRank over the page transition graph, weighted by transition count."""
    edges = count_page_transitions(requests, max_gap).toDF("node", "target", "weight")
    return page_rank(edges).toDF("url", "importance")
