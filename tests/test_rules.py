"""Test the boundary conditions of each business rule. Timestamps are in seconds, and rows arrive in list order."""

from datetime import date

import pytest

from footfall.functions.time import SECOND
from footfall.operators.lateness import mark_late
from footfall.plans import (
    ads,
    logins,
    marketing,
    orders,
    pages,
    payments,
    persons,
    traffic,
)
from footfall.sources import tables
from tests.support import create_df_with_seq, collect_sorted_rows


@pytest.mark.parametrize(
    ("rule", "story", "alerts"),
    [
        (logins.PAIR_RULE, "F0 F2 F5 F6 S7 F8", [(0, 2), (5, 6)]),
        (logins.PAIR_RULE, "F2 F0 F1", [(0, 1), (1, 2)]),
        (logins.PAIR_RULE, "F0 S0 F0", []),
        (logins.PATTERN_RULE, "F0 F1 F2 F3", [(0, 2), (1, 3)]),
        (logins.PATTERN_RULE, "F0 F1 F5", []),
        (logins.PATTERN_RULE, "F0 F1 S2 F3", []),
        (
            logins.FailureRule(5, 9 * SECOND, includes_limit=True),
            "F0 F1 F2 F3 F9 F11",
            [(0, 9)],
        ),
    ],
)
def test_alerts_on_consecutive_login_failures(spark, rule, story, alerts):
    rows = [
        (1, None, "fail" if attempt[0] == "F" else "success", int(attempt[1:]))
        for attempt in story.split()
    ]
    alerts_df = logins.failure_alerts(
        create_df_with_seq(spark, tables.LOGIN_EVENTS, rows), [rule]
    )
    assert collect_sorted_rows(alerts_df, "first_fail_ts", "last_fail_ts") == alerts


def test_row_exactly_at_allowed_lateness_is_not_late(spark):
    events = create_df_with_seq(
        spark, tables.LOGIN_EVENTS, [(1, None, "fail", ts) for ts in (10, 7, 6, 11, 7)]
    )
    assert collect_sorted_rows(
        mark_late(events, 3 * SECOND).filter("NOT is_late"), "seq"
    ) == [(0,), (1,), (3,)]


def test_order_times_out_at_exactly_fifteen_minutes(spark):
    rows = [
        (1, "create", "", 0),
        (1, "create", "", 0),
        (1, "cancel", "", 5),
        (1, "pay", "a", 899),
    ]
    rows += [
        (2, "create", "", 0),
        (2, "pay", "b", 900),
        (3, "pay", "c", 0),
        (4, "pay", "d", 7),
        (4, "create", "", 7),
    ]
    outcomes = orders.order_outcomes(
        create_df_with_seq(spark, tables.ORDER_EVENTS, rows)
    )
    expected = [
        (1, "payed", 899),
        (1, "payed", 899),
        (2, "timeout", 900),
        (4, "timeout", 907),
    ]
    assert collect_sorted_rows(outcomes, "order_id", "status", "result_ts") == expected


def test_payment_receipt_interval_join_bounds(spark):
    payments_df = create_df_with_seq(
        spark, tables.ORDER_EVENTS, [(1, "refund", "t", 100), (2, "pay", "", 100)]
    )
    boundary_rows = [("t", "x", ts) for ts in (94, 95, 96, 97, 105, 106)]
    receipts_df = create_df_with_seq(
        spark, tables.PAY_RECEIPTS, [("", "x", 100), *boundary_rows]
    )
    assert collect_sorted_rows(
        payments.confirmed_pairs(payments_df, receipts_df), "receipt_ts"
    ) == [(97,), (105,)]
    matched_df = payments.reconcile_all_pairs(payments_df, receipts_df).filter(
        "status = 'matched'"
    )
    assert collect_sorted_rows(matched_df, "receipt_ts") == [
        (95,),
        (96,),
        (97,),
        (105,),
    ]


def test_second_payment_replaces_pending_payment(spark):
    payments_df = create_df_with_seq(
        spark, tables.ORDER_EVENTS, [(1, "pay", "t", 0), (2, "pay", "t", 1)]
    )
    receipts_df = create_df_with_seq(
        spark, tables.PAY_RECEIPTS, [("t", "x", 2), ("t", "x", 3)]
    )
    assert collect_sorted_rows(
        payments.reconcile(payments_df, receipts_df), "status", "pay_ts", "receipt_ts"
    ) == [
        ("matched", 1, 2),
        ("unmatched_pay", 0, None),
        ("unmatched_receipt", None, 3),
    ]


def test_click_cap_resets_at_local_midnight(spark):
    clicks = create_df_with_seq(
        spark,
        tables.AD_CLICKS,
        [(1, 9, "north", "town", None, ts) for ts in [57599] * 12 + [57600]],
    )
    assert collect_sorted_rows(ads.filter_clicks_within_cap(clicks), "seq") == [
        (seq,) for seq in (*range(10), 12)
    ]
    assert collect_sorted_rows(ads.click_blacklist(clicks)) == [
        (1, 9, date(1970, 1, 1), 57599, "click over10")
    ]


def test_running_count_resets_after_exactly_fifteen_idle_seconds(spark):
    records = create_df_with_seq(
        spark, tables.PERSON_EVENTS, [(0, None, ts) for ts in (0, 14, 28.999, 43.999)]
    )
    assert [
        count
        for _, _, count in collect_sorted_rows(persons.age_running_counts(records))
    ] == [1, 2, 3, 1]


def test_bitmap_counts_users_with_hash_collision_once(spark):
    views = create_df_with_seq(
        spark,
        tables.USER_BEHAVIORS,
        [(user, 1, 1, "pv", 0) for user in (930010, 4592409)],
    )
    assert collect_sorted_rows(
        traffic.bitmap_visitor_counts(traffic.visitor_bitmaps(views))
    ) == [(3600, 1)]
    assert collect_sorted_rows(traffic.unique_visitors(views)) == [(3600, 2)]


def test_uninstall_filter_is_case_sensitive_and_keeps_nulls(spark):
    rows = [
        (1, behavior, "store", 5, 25)
        for behavior in ("CLICK", "UNINSTALL", "uninstall", None)
    ]
    counts = marketing.channel_counts(
        create_df_with_seq(spark, tables.MARKETING_EVENTS, rows),
        20 * SECOND,
        time="arrived_at",
    )
    assert collect_sorted_rows(counts, "window_end", "behavior") == [
        (40, "CLICK"),
        (40, "uninstall"),
        (40, None),
    ]


def test_static_file_filter_requires_exact_suffix_match(spark):
    page_urls = ["", "/a", "/a.CSS", "/a.css\n", "/a.jpg", "/a.js?v=1", "/a.json"]
    rows = [
        (None, None, "GET", url, 0)
        for url in [*page_urls, "/a.css", ".js", "/b.png", "/favicon.ico", None]
    ]
    assert collect_sorted_rows(
        pages.page_requests(create_df_with_seq(spark, tables.WEB_REQUESTS, rows)), "url"
    ) == [(url,) for url in page_urls]


def test_leaderboard_breaks_ties_by_url(spark):
    requests = create_df_with_seq(
        spark,
        tables.WEB_REQUESTS,
        [(None, None, "GET", url, 0) for url in "/b /b /a /a /c".split()],
    )
    reports = collect_sorted_rows(
        pages.format_leaderboard(pages.hot_pages(requests, top=2))
    )
    assert len(reports) == 120
    assert reports[0] == (
        5,
        "window endTime1970-01-01 00:00:05\nno1:id =/ahot:2\nno2:id =/bhot:2",
    )


def test_late_request_counts_only_in_open_windows(spark):
    rows = [
        (None, None, "POST", "/", 1002),
        *[(None, None, "GET", "/", ts) for ts in (900, 500, 200)],
    ]
    windowed_df = pages.assign_open_windows(
        create_df_with_seq(spark, tables.WEB_REQUESTS, rows)
    )
    assert collect_sorted_rows(
        pages.count_on_time_spans(windowed_df).selectExpr(
            "last_window - first_window + 1"
        )
    ) == [(44,), (120,)]
    assert collect_sorted_rows(pages.late_requests(windowed_df), "ts", "watermark") == [
        (200, 942)
    ]


def test_salting_evenly_distributes_views_of_single_user_and_item(spark):
    views = create_df_with_seq(
        spark,
        tables.USER_BEHAVIORS,
        [(1, 1, 1, "pv", ts) for ts in [0] * 5000 + [3600]],
    )
    salted_counts = collect_sorted_rows(traffic.salted_page_views(views))
    assert [(end, salt, total) for end, salt, _, total in salted_counts] == [
        (end, salt, total)
        for end, total in ((3600, 5000), (7200, 1))
        for salt in range(10)
    ]
    assert sum(count for _, _, count, _ in salted_counts) == 5001
    assert all(
        count <= total / 10 + 3 * total**0.5 for _, _, count, total in salted_counts
    )
