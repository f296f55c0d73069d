"""Compare every query that has an exact result with its reference SQL statement."""

import pytest
from pyspark.sql import functions as F

from footfall.queries import (
    ads,
    alerts,
    delivery,
    feeds,
    items,
    logins,
    marketing,
    orders,
    pages,
    payments,
    traffic,
    users,
)
from tests.support import assert_matches_sql

CASES = [
    (ads.ad_statistics_job, ads.RAW_PROVINCE_COUNTS_SQL),
    (ads.stream_ad_statistics, ads.PROVINCE_COUNTS_SQL),
    (ads.capped_ad_clicks, ads.CAPPED_CLICKS_SQL),
    (ads.click_blacklist, ads.CLICK_BLACKLIST_SQL),
    (ads.standing_blacklist_job, ads.PERSISTENT_BLACKLIST_SQL),
    (ads.ad_fraud_impact, ads.FRAUD_IMPACT_SQL),
    (ads.top_ads_by_province, ads.TOP_ADS_SQL),
    (ads.ad_purchase_attribution, ads.PURCHASE_ATTRIBUTION_SQL),
    (alerts.live_alerts_job, alerts.LIVE_ALERTS_SQL),
    (delivery.feed_disorder_profile, delivery.DISORDER_PROFILE_SQL),
    (delivery.stream_topic_archive, delivery.ARCHIVE_SUMMARY_SQL),
    (feeds.ingest_behaviors, feeds.TYPED_BEHAVIORS_SQL),
    (feeds.ingest_web_log, feeds.TYPED_WEB_LOG_SQL),
    (feeds.ingest_logins, feeds.TYPED_LOGINS_SQL),
    (feeds.ingest_order_events, feeds.TYPED_ORDER_EVENTS_SQL),
    (feeds.ingest_receipts, feeds.TYPED_RECEIPTS_SQL),
    (feeds.ingest_ad_clicks, feeds.TYPED_AD_CLICKS_SQL),
    (feeds.rejected_lines, feeds.REJECTED_LINES_SQL),
    (feeds.strict_file_ingest, feeds.FILE_LOAD_REPORT_SQL),
    (feeds.publish_lines_job, feeds.PUBLISHED_RECORDS_SQL),
    (feeds.stream_feed_ingest, feeds.LOAD_SUMMARY_SQL),
    (items.hot_items_job, items.RAW_HOT_ITEMS_SQL),
    (items.item_view_counts, items.ITEM_COUNTS_SQL),
    (items.stream_hot_items, items.HOT_ITEMS_SQL),
    (items.hot_items_by_category, items.CATEGORY_HOT_ITEMS_SQL),
    (items.trending_items, items.TRENDING_ITEMS_SQL),
    (items.purchase_funnel, items.PURCHASE_FUNNEL_SQL),
    (logins.login_fail_pairs_job, logins.RAW_FAILURE_PAIRS_SQL),
    (logins.login_fail_pattern_job, logins.RAW_FAILURE_RUNS_SQL),
    (logins.stream_login_fail_alerts, logins.FAILURE_ALERTS_SQL),
    (logins.login_fail_incidents, logins.FAILURE_INCIDENTS_SQL),
    (logins.login_ip_spraying, logins.IP_SPRAYING_SQL),
    (logins.login_account_rings, logins.ACCOUNT_RINGS_SQL),
    (logins.user_risk_summary, logins.RISK_SUMMARY_SQL),
    (marketing.marketing_by_channel_job, marketing.ARRIVAL_COUNTS_SQL),
    (marketing.marketing_total_job, marketing.MARKETING_TOTALS_SQL),
    (marketing.marketing_total_history, marketing.MARKETING_TOTALS_SQL),
    (marketing.channel_behavior_counts, marketing.CHANNEL_COUNTS_SQL),
    (marketing.channel_funnel, marketing.CHANNEL_FUNNEL_SQL),
    (marketing.install_attribution, marketing.INSTALL_ATTRIBUTION_SQL),
    (orders.order_timeout_job, orders.RAW_ORDER_OUTCOMES_SQL),
    (orders.stream_order_timeouts, orders.ORDER_OUTCOMES_SQL),
    (orders.order_outcome_history, orders.ORDER_OUTCOMES_SQL),
    (orders.order_settlement, orders.ORDER_SETTLEMENT_SQL),
    (orders.order_payment_anomalies, orders.PAYMENT_ANOMALIES_SQL),
    (orders.open_order_backlog, orders.ORDER_BACKLOG_SQL),
    (pages.hot_pages_job, pages.RAW_HOT_PAGES_SQL),
    (pages.live_hot_pages_job, pages.REVISED_HOT_PAGES_SQL),
    (pages.page_counts_sliding, pages.PAGE_COUNTS_SQL),
    (pages.stream_hot_pages, pages.HOT_PAGES_SQL),
    (pages.hot_pages_report, pages.LEADERBOARD_SQL),
    (pages.late_page_requests, pages.LATE_REQUESTS_SQL),
    (pages.stream_page_count_revisions, pages.REVISED_PAGE_COUNTS_SQL),
    (pages.page_transitions, pages.PAGE_TRANSITIONS_SQL),
    (payments.tx_reconcile_job, payments.RAW_RECONCILIATION_SQL),
    (payments.stream_tx_reconcile, payments.RECONCILIATION_SQL),
    (payments.tx_reconcile_history, payments.RECONCILIATION_SQL),
    (payments.tx_interval_match_job, payments.RAW_CONFIRMED_PAIRS_SQL),
    (payments.stream_tx_match_counts, payments.CONFIRMATION_COUNTS_SQL),
    (payments.tx_reconcile_all_pairs, payments.ALL_PAIRS_RECONCILIATION_SQL),
    (payments.unmatched_tx_diagnosis, payments.UNMATCHED_DIAGNOSIS_SQL),
    (traffic.page_views_job, traffic.RAW_PAGE_VIEWS_SQL),
    (traffic.unique_visitors_job, traffic.RAW_BITMAP_VISITORS_SQL),
    (traffic.visitor_deliveries_job, traffic.VISITOR_DELIVERIES_SQL),
    (traffic.traffic_backfill_merge, traffic.MERGED_TRAFFIC_SQL),
    (traffic.stream_page_views, traffic.PAGE_VIEWS_SQL),
    (traffic.unique_visitors_exact, traffic.UNIQUE_VISITORS_SQL),
    (traffic.stream_published_visitors, traffic.UNIQUE_VISITORS_SQL),
    (traffic.stream_dedupe_behaviors, traffic.DISTINCT_BEHAVIORS_SQL),
    (traffic.running_visitors, traffic.RUNNING_VISITORS_SQL),
    (traffic.visitor_bitmap_sizing, traffic.BITMAP_SIZING_SQL),
    (traffic.hourly_traffic_summary, traffic.HOURLY_SUMMARY_SQL),
    (traffic.visitor_sessions, traffic.SESSIONS_SQL),
    (traffic.visitor_retention, traffic.RETENTION_SQL),
    (traffic.traffic_by_age, traffic.TRAFFIC_BY_AGE_SQL),
    (users.user_dimension_snapshot, users.USER_LOOKUP_SQL),
    (users.user_enrichment_job, users.ENRICHED_MESSAGES_SQL),
    (users.user_snapshot_changes, users.POLL_CHANGES_SQL),
    (users.stream_user_upsert, users.LATEST_UPDATES_SQL),
    (users.user_directory_job, users.DIRECTORY_LOOKUP_SQL),
    (users.user_upsert, users.MERGED_USERS_SQL),
    (users.active_score_lookup, users.SCORE_LOOKUP_SQL),
    (users.stream_score_enrichment, users.SCORED_PERSONS_SQL),
    (users.age_running_count_job, users.AGE_RUNNING_COUNTS_SQL),
    (users.age_running_count_history, users.AGE_RUNNING_COUNTS_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)


@parametrize_queries
def test_matches_reference_sql_on_shop_data(spark, shop_dir, query, sql):
    assert assert_matches_sql(query(spark, shop_dir), shop_dir, sql) > 0


@parametrize_queries
def test_matches_reference_sql_on_edge_cases_with_hot_key_splitting(
    spark, odd_dir, tiny_pieces, query, sql
):
    assert assert_matches_sql(query(spark, odd_dir), odd_dir, sql) > 0


def test_salted_counts_sum_to_hourly_page_views(spark, data_dir):
    salted_df = traffic.page_views_salted(spark, data_dir)
    totals_df = salted_df.groupBy("window_end", "total").agg(
        F.sum("cnt").alias("cnt"), F.count_distinct("salt").alias("salts")
    )
    consistent_df = totals_df.filter("cnt = total AND salts = 10").select(
        "window_end", "cnt"
    )
    assert assert_matches_sql(consistent_df, data_dir, traffic.PAGE_VIEWS_SQL) > 0
