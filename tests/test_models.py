"""Test that models beat simple baselines on the holdout period, avoid data leakage, and handle edge cases."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.models import recommendations
from footfall.models.click_fraud import score_clicks
from footfall.models.forecast import forecast_page_views
from footfall.models.login_anomalies import score_logins
from footfall.models.propensity import purchase_propensity
from footfall.models.recommendations import PRIOR_VIEWS, recommend_items
from footfall.models.segments import visitor_segments
from footfall.models.training import time_split
from footfall.queries import estimates, sql
from footfall.session import MIN_CHUNK_ROWS_SETTING
from footfall.sources import tables
from tests.support import (
    create_df_with_seq,
    create_df,
    collect_sorted_rows,
    setting,
    fetch_sql_rows,
)

HOUR, DAY = 3600, 86400
VISITS_SQL = f"{sql.timed('user_behaviors', 'user_id')} WHERE behavior = 'pv'"


def compute_auc(labels, scores) -> float:
    labels = np.array(labels, dtype=bool)
    ranks = pd.Series(scores).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_fraud_scores_predict_holdout_labels_without_leakage(spark, shop_dir):
    clicks = tables.AD_CLICKS.load(spark, shop_dir)
    labels = dict(collect_sorted_rows(clicks, "seq", "fraud_label"))
    scores = collect_sorted_rows(estimates.click_fraud_scores(spark, shop_dir))
    labeled_scores = [
        (labels[seq], score)
        for seq, held_out, score in scores
        if held_out and labels[seq] is not None
    ]
    assert compute_auc(*zip(*labeled_scores)) >= 0.9

    _, cutoff = time_split(clicks.dropna(subset=["user_id", "ad_id"]))
    flipped_label = F.when(F.col("ts") >= cutoff, 1 - F.col("fraud_label")).otherwise(
        F.col("fraud_label")
    )
    rescored = collect_sorted_rows(
        score_clicks(clicks.withColumn("fraud_label", flipped_label))
    )
    assert [row[2] for row in rescored] == pytest.approx(
        [row[2] for row in scores], abs=1e-9
    )


def test_click_farm_under_daily_cap_scores_above_legitimate_clicks(spark):
    rows = [
        (None, 1, None, None, 1, 0),
        (1, None, None, None, 1, 0),
        (1, 1, None, None, 1, None),
    ]
    for day in range(6):
        rows += [
            (day * 100 + user, user % 7, None, None, user % 2 * 9, day * DAY + user)
            for user in range(40)
        ]
        rows += [
            (-day * 100 - user, 7, None, None, 1, day * DAY + 20)
            for user in range(1, 4)
        ] * 8
    scores = collect_sorted_rows(
        score_clicks(create_df_with_seq(spark, tables.AD_CLICKS, rows))
    )
    assert len(scores) == len(rows) - 3
    fraud_scores, legitimate_scores = (
        [
            score
            for seq, held_out, score in scores
            if held_out and (rows[seq][4] == 1) == is_fraud
        ]
        for is_fraud in (True, False)
    )
    assert min(fraud_scores) > 0.9 > 0.1 > max(legitimate_scores)


def test_fraud_score_defaults_to_one_half_without_labels(spark):
    clicks = create_df_with_seq(
        spark,
        tables.AD_CLICKS,
        [(1, 1, None, None, None, 0), (2, 1, None, None, None, 5 * DAY)],
    )
    assert collect_sorted_rows(score_clicks(clicks)) == [
        (0, False, 0.5),
        (1, True, 0.5),
    ]


def test_repeat_buyers_have_higher_propensity_than_non_buyers(spark):
    rows = [
        (None, 1, 1, "buy", 9 * DAY),
        (1, None, None, "buy", None),
        (1, 1, 1, None, 0),
        (99, 1, 1, "buy", 6 * DAY),
    ]
    for day in range(7):
        rows += [(user, 1, 1, "pv", day * DAY) for user in range(20)]
        rows += [
            (user, 1, 1, "BUY" if user % 2 else "buy", day * DAY) for user in range(20)
        ]
    users, labels, propensities = zip(
        *collect_sorted_rows(
            purchase_propensity(create_df_with_seq(spark, tables.USER_BEHAVIORS, rows))
        )
    )
    assert (users, labels) == (tuple(range(20)), (True, False) * 10)
    assert compute_auc(labels, propensities) == 1


def test_propensity_predicts_purchases_without_leakage(spark, shop_dir):
    users, labels, propensities = zip(
        *collect_sorted_rows(estimates.purchase_propensity(spark, shop_dir))
    )
    assert compute_auc(labels, propensities) >= 0.6

    behaviors = tables.USER_BEHAVIORS.load(spark, shop_dir).dropna(subset=["user_id"])
    _, cutoff = time_split(behaviors)
    masked_df = behaviors.withColumn(
        "behavior", F.when(F.col("ts") >= cutoff, "pv").otherwise(F.col("behavior"))
    )
    rescored = dict(
        collect_sorted_rows(purchase_propensity(masked_df), "user_id", "propensity")
    )
    assert rescored == pytest.approx(dict(zip(users, propensities)), abs=1e-9)


def test_recommendations_beat_popularity_baseline(spark, shop_dir):
    views = fetch_sql_rows(
        shop_dir,
        f"SELECT t, user_id, item_id FROM {VISITS_SQL} AND item_id IS NOT NULL",
    )
    cutoff = views[-1][0] - 2 * sql.DAY
    train, holdout = (
        {view[1:] for view in views if (view[0] < cutoff) == is_train}
        for is_train in (True, False)
    )
    popular_items = [
        item for item, _ in Counter(item for _, item in train).most_common()
    ]
    users = {user for user, _ in train}
    baseline = {
        (user, item)
        for user in users
        for item in [
            candidate for candidate in popular_items if (user, candidate) not in train
        ][:10]
    }
    recommended = set(
        collect_sorted_rows(
            estimates.item_recommendations(spark, shop_dir), "user_id", "item_id"
        )
    )
    assert Counter(user for user, _ in recommended) == dict.fromkeys(users, 10)
    assert not recommended & train
    assert len(recommended & holdout) >= 2 * len(baseline & holdout)


@pytest.mark.parametrize("piece_rows", ["100000", "1"], ids=["plain", "salted"])
def test_recommendations_match_brute_force_scoring(spark, piece_rows):
    rng = random.Random(4)
    item_categories = {item: rng.choice([1, 2, 3, None]) for item in range(40)}
    viewed_items = {
        user: set(rng.sample(range(40), size))
        for user, size in enumerate([40, 37, 25, 12, 6, 3, 2, 1, 1])
    }
    rows = [
        (0, user, item, item_categories[item], "pv", 0)
        for user, items in viewed_items.items()
        for item in items
    ]
    ignored_rows = [
        (0, 99, 99, 1, "pv", 3 * DAY),
        (0, None, 5, 1, "pv", 0),
        (0, 8, None, 1, "pv", 0),
        (0, 8, 5, 1, "PV", 0),
    ]
    behaviors = create_df(
        spark, tables.USER_BEHAVIORS.schema, [*rows, *rows[:9], *ignored_rows]
    )
    item_counts = Counter(row[2] for row in rows)
    category_counts = Counter(row[3] for row in rows)

    def compute_score(user, item):
        same_category_views = sum(
            item_categories[other] == item_categories[item]
            for other in viewed_items[user]
        )
        return item_counts[item] * (
            PRIOR_VIEWS
            + same_category_views * len(rows) / category_counts[item_categories[item]]
        )

    with setting(spark, MIN_CHUNK_ROWS_SETTING, piece_rows):
        recommended = collect_sorted_rows(recommend_items(behaviors, n=5))
    for user, items in viewed_items.items():
        top_scores = sorted(
            (compute_score(user, item) for item in item_categories.keys() - items),
            reverse=True,
        )[:5]
        assert [
            compute_score(user, item)
            for user_id, _, item in recommended
            if user_id == user
        ] == pytest.approx(top_scores)


def test_merge_parallelism_scales_with_candidates_without_changing_recommendations(
    spark, monkeypatch, capsys
):
    rows = [
        (0, user, user * step % 53, step % 3, "pv", 0)
        for user in range(1, 101)
        for step in range(1, 9)
    ]
    behaviors = create_df(
        spark, tables.USER_BEHAVIORS.schema, [*rows, (0, 1, 1, 1, "pv", 3 * DAY)]
    )
    expected = collect_sorted_rows(recommend_items(behaviors))
    monkeypatch.setattr(recommendations, "_CANDIDATES_PER_TASK", 200, raising=False)
    monkeypatch.setattr(recommendations, "_RANKS_PER_ROW", 7)
    recommended = recommend_items(behaviors)
    recommended.explain()
    plan = capsys.readouterr().out
    # Partial aggregation must run after the shuffle that feeds the merge tasks, not before it.
    exchange_match = re.search(
        r"partial_max.*\n.*Exchange hashpartitioning\(user_id.*, (\d+)\)", plan
    )
    assert exchange_match and int(exchange_match[1]) >= 2 * (len(rows) + 100 * 10) / 200
    assert not re.search("BroadcastHashJoin.*salt", plan)
    assert collect_sorted_rows(recommended) == expected


def test_segments_are_compact_and_assign_users_to_nearest_centroid(spark, shop_dir):
    users = np.array(collect_sorted_rows(estimates.visitor_segments(spark, shop_dir)))
    features = np.log1p(users[:, 1:5])
    segments = users[:, 5]
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        distances[range(len(users)), segments].sum()
        <= 0.4 * ((features - features.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_each_distinct_behavior_profile_gets_its_own_segment(spark, kinds):
    behaviors = ["pv", "cart", "fav", "buy", None][:kinds]
    rows = [
        (user, None, None, behaviors[user % kinds], None) for user in range(30)
    ] * 3 + [(None, 1, 1, "pv", 0)]
    users = collect_sorted_rows(
        visitor_segments(create_df_with_seq(spark, tables.USER_BEHAVIORS, rows))
    )
    assert [row[:5] for row in users] == [
        (user, *[3 * (user % kinds == n) for n in range(4)]) for user in range(30)
    ]
    assert len({row[5] for row in users}) == len({row[1:] for row in users}) == kinds


def test_forecast_beats_category_mean_baseline(spark, shop_dir):
    forecasts = collect_sorted_rows(estimates.page_view_forecast(spark, shop_dir))
    cutoff = min(row[1] for row in forecasts) - HOUR
    history_sql = f"{sql.timed('user_behaviors', 'category_id')} WHERE behavior = 'pv' AND t < {cutoff * sql.SECOND}"
    views = fetch_sql_rows(
        shop_dir, f"SELECT t // {sql.HOUR}, category_id FROM {history_sql}"
    )
    hours = cutoff / HOUR - views[0][0]
    totals = Counter(category for _, category in views)
    assert Counter(row[0] for row in forecasts) == dict.fromkeys(totals, 24)
    error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    assert error <= 0.9 * sum(
        abs(actual - totals[category] / hours) for category, _, actual, _ in forecasts
    )


def test_forecast_learns_daily_seasonality_without_leakage(spark):
    timestamps = [
        day * DAY + hour * HOUR for day in range(3) for hour in (5, 20, 20)
    ] + [4 * DAY - 1] * 7
    rows = [(0, 1, 1, 1, "pv", ts) for ts in timestamps] + [
        (0, 1, 1, 2, "pv", 4 * DAY - 1)
    ]
    forecasts = collect_sorted_rows(
        forecast_page_views(create_df(spark, tables.USER_BEHAVIORS.schema, rows))
    )
    expected = {5: (0, pytest.approx(1)), 20: (0, pytest.approx(2)), 23: (7, 0)}
    assert forecasts == [
        (1, 3 * DAY + (hour + 1) * HOUR, *expected.get(hour, (0, 0)))
        for hour in range(24)
    ]


def test_forecast_uses_oldest_day_of_sixty_day_history(spark):
    rows = [(0, 1, 1, 1, "pv", day * DAY) for day in range(61)] + [
        (0, 1, 1, 2, "pv", 0)
    ] * 120
    forecasts = collect_sorted_rows(
        forecast_page_views(create_df(spark, tables.USER_BEHAVIORS.schema, rows))
    )
    assert sum(
        forecast for category, _, _, forecast in forecasts if category == 2
    ) == pytest.approx(2)


def test_account_takeovers_score_higher_than_legitimate_logins(spark, shop_dir):
    scores = dict(
        collect_sorted_rows(
            estimates.login_anomaly_scores(spark, shop_dir), "seq", "anomaly_score"
        )
    )
    labels = fetch_sql_rows(
        shop_dir,
        "SELECT login_seq, takeover_label FROM login_reviews WHERE takeover_label IN (0, 1)",
    )
    assert (
        compute_auc(
            *zip(*[(label, scores[seq]) for seq, label in labels if seq in scores])
        )
        >= 0.8
    )


def test_each_deviation_from_account_baseline_raises_anomaly_score(spark):
    # The IP addresses are synthetic test data.
    baseline_rows = [(1, "192.0.2.1", "success", day * DAY) for day in range(10)]
    off_hours_ts = 10 * DAY + 10 * HOUR
    new_rows = [
        (1, "192.0.2.1", "success", 10 * DAY),
        (1, "192.0.2.1", "success", off_hours_ts),
    ]
    new_rows += [
        (1, "192.0.2.9", "success", off_hours_ts),
        *[(1, "192.0.2.9", "fail", off_hours_ts)] * 50,
    ]
    logins = create_df_with_seq(spark, tables.LOGIN_EVENTS, baseline_rows + new_rows)
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_logins(logins), "seq", "anomaly_score"
        )
    ]
    normal_score, off_hours_score, new_ip_score, *failure_scores = scores[
        len(baseline_rows) :
    ]
    assert normal_score < off_hours_score < new_ip_score < min(failure_scores)


@pytest.mark.parametrize(
    ("query", "key", "expected_keys", "is_valid"),
    [
        (
            estimates.click_fraud_scores,
            "seq",
            f"SELECT seq FROM {sql.timed('ad_clicks', 'user_id', 'ad_id')}",
            "fraud_score BETWEEN 0 AND 1",
        ),
        (
            estimates.purchase_propensity,
            "user_id",
            f"SELECT DISTINCT user_id FROM {VISITS_SQL}",
            "propensity BETWEEN 0 AND 1",
        ),
        (
            estimates.visitor_segments,
            "user_id",
            f"SELECT DISTINCT user_id FROM {VISITS_SQL}",
            "segment BETWEEN 0 AND 4",
        ),
        (
            estimates.login_anomaly_scores,
            "seq",
            f"SELECT seq FROM {sql.timed('login_events', 'user_id')}",
            "anomaly_score BETWEEN 0 AND 100",
        ),
        (
            estimates.page_view_forecast,
            "category_id",
            "SELECT range % 3 + 1 FROM range(3 * 24)",
            "forecast BETWEEN 0 AND 700",
        ),
    ],
)
def test_models_return_valid_values_for_edge_case_rows(
    spark, odd_dir, query, key, expected_keys, is_valid
):
    assert collect_sorted_rows(query(spark, odd_dir).selectExpr(key, is_valid)) == [
        (*row, True) for row in fetch_sql_rows(odd_dir, expected_keys)
    ]
