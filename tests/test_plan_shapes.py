"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest

from footfall.queries import (
    ads,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    traffic,
    users,
)


@pytest.fixture
def plan_of(spark, shop_dir, capsys):
    def explain(query, data_dir: str = shop_dir) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ads.capped_ad_clicks, 1),
        (marketing.channel_behavior_counts, 1),
        (marketing.install_attribution, 1),
        (logins.login_fail_incidents, 1),
        (orders.order_outcome_history, 1),
        (orders.order_payment_anomalies, 1),
        (payments.tx_reconcile_history, 1),
        (payments.unmatched_tx_diagnosis, 1),
        (items.purchase_funnel, 2),
        (pages.page_counts_sliding, 2),
        (traffic.visitor_sessions, 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_nested_loop_joins(
    plan_of, query, shuffles
):
    plan = plan_of(query)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("query", "tables", "shuffles"),
    [
        (payments.tx_reconcile_history, 2, 4),
        (users.age_running_count_history, 1, 4),
        (marketing.channel_funnel, 1, 6),
    ],
)
def test_chained_steps_do_not_rescan_tables_for_hot_keys(
    plan_of, odd_dir, tiny_pieces, query, tables, shuffles
):
    plan = plan_of(query, odd_dir)
    # Two extra scans read the materialized hot-key rows; two of their shuffles carry only one row per chunk.
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == tables + 2
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(traffic.unique_visitors_exact)
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<user_id:bigint,behavior:string,ts:timestamp>" in plan


def test_click_cap_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1[01], Partial", plan_of(ads.capped_ad_clicks))
