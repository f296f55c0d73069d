"""Test that sketch-based estimates stay within their error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.plans import sketches
from footfall.queries import estimates, sql
from footfall.queries.pages import PAGE_COUNTS_SQL
from tests.support import collect_sorted_rows, fetch_sql_rows

VISITS_SQL = f"{sql.timed('user_behaviors', 'user_id')} WHERE behavior = 'pv'"


def test_rolling_visitors_within_error_bounds(spark, data_dir):
    exploded_sql = f"(SELECT user_id, {sql.explode_window_ends(sql.DAY, sql.HOUR)} AS t FROM {VISITS_SQL})"
    exact = fetch_sql_rows(
        data_dir,
        f"SELECT {sql.TS}, count(DISTINCT user_id) FROM {exploded_sql} GROUP BY t",
    )
    estimated = collect_sorted_rows(estimates.approx_rolling_visitors(spark, data_dir))
    assert len(estimated) == len(exact)
    assert dict(estimated) == pytest.approx(dict(exact), rel=0.05, abs=2)


def test_visitor_rollup_within_error_bounds(spark, data_dir):
    visits_sql = f"(SELECT *, {sql.LOCAL_DAY} AS day FROM {VISITS_SQL} AND category_id IS NOT NULL)"
    exact = fetch_sql_rows(
        data_dir,
        f"SELECT day, category_id, count(DISTINCT user_id) FROM {visits_sql} GROUP BY CUBE (1, 2)",
    )
    grains = {
        (True, True): "day_category",
        (True, False): "day",
        (False, True): "category",
        (False, False): "all",
    }
    expected = {
        (grains[day is not None, category is not None], day, category): visitors
        for day, category, visitors in exact
    }
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(estimates.approx_visitor_rollup(spark, data_dir))
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_heavy_hitter_pages_within_error_bounds(spark, data_dir):
    tumbling_sql = f"(SELECT *, epoch_us(window_end) - 1 AS t FROM ({PAGE_COUNTS_SQL}) WHERE epoch(window_end) % 600 = 0)"
    exact = fetch_sql_rows(
        data_dir,
        f"SELECT {sql.HOUR_END}, url, sum(cnt)::BIGINT FROM {tumbling_sql} GROUP BY ALL",
    )
    totals = Counter()
    for hour, _, count in exact:
        totals[hour] += count
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_heavy_pages(spark, data_dir))
    }
    for hour, url, count in exact:
        if (hour, url) in heavy_hitters:
            assert count >= totals[hour] / 200
            assert heavy_hitters[hour, url] == (
                pytest.approx(count, abs=totals[hour] / 200),
                totals[hour],
            )
        else:
            assert count < totals[hour] / 100


def test_heavy_hitter_pages_when_url_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    url = (
        F.when(row_id % 100 == 0, "/heavy")
        .when(row_id % 1000 < 5, "/light")
        .otherwise(row_id.cast("string"))
    )
    requests = (
        spark.range(200_000)
        .select(url.alias("url"))
        .withColumn("http_method", F.lit("GET"))
    )
    heavy_hitters = sketches.heavy_hitter_pages(
        requests.withColumn("ts", F.timestamp_seconds(F.lit(0)))
    )
    assert collect_sorted_rows(heavy_hitters) == [
        (3600, "/heavy", pytest.approx(2000, abs=1000), 200_000)
    ]


def test_pay_latency_percentiles_within_error_bounds(spark, data_dir):
    events_sql = f"SELECT t, seq, order_id, event_type, {sql.LOCAL_DAY} FROM {sql.timed('order_events', 'order_id')}"
    created = {}
    paid = set()
    latencies = defaultdict(list)
    for ts, _, order_id, event_type, day in fetch_sql_rows(data_dir, events_sql):
        if event_type == "create":
            created.setdefault(order_id, (day, ts))
        elif event_type == "pay" and order_id in created and order_id not in paid:
            paid.add(order_id)
            latencies[created[order_id][0]].append(
                (ts - created[order_id][1]) / sql.SECOND
            )
    daily_stats = collect_sorted_rows(estimates.approx_pay_latency(spark, data_dir))
    assert {row[0]: row[1] for row in daily_stats} == {
        day: len(values) for day, values in latencies.items()
    }
    for day, _, *percentiles in daily_stats:
        values = np.array(latencies[day])
        for quantile, percentile in zip((0.5, 0.9, 0.99), percentiles):
            assert (
                (values < percentile).mean() - 0.005
                <= quantile
                <= (values <= percentile).mean() + 0.005
            )


def test_channel_overlap_within_error_bounds(spark, data_dir):
    audiences = defaultdict(set)
    for channel, user, behavior in fetch_sql_rows(
        data_dir, "SELECT channel, user_id, behavior FROM marketing_events"
    ):
        if channel is not None and user is not None and behavior != "UNINSTALL":
            audiences[channel].add(user)
    pairs = collect_sorted_rows(estimates.approx_channel_overlap(spark, data_dir))
    assert [row[:2] for row in pairs] == list(combinations(sorted(audiences), 2))
    for channel_a, channel_b, *estimated in pairs:
        reach = len(audiences[channel_a] | audiences[channel_b])
        overlap = len(audiences[channel_a] & audiences[channel_b])
        assert estimated == pytest.approx([reach, overlap], abs=max(2, 0.05 * reach))


def test_channel_overlap_when_user_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(500_000).selectExpr(
        "id AS seq",
        "id % 400000 AS user_id",
        "'CLICK' AS behavior",
        "if(id < 300000, 'b', 'a') AS channel",
    )
    ((*channels, reach, overlap),) = collect_sorted_rows(
        sketches.channel_overlap(events)
    )
    assert channels == ["a", "b"]
    assert (reach, overlap) == pytest.approx((400_000, 100_000), abs=20_000)
