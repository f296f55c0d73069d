"""Property-based tests for invariants that must hold for any input."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from footfall.plans import ads, items, payments, traffic
from footfall.sources import tables
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("few_partitions")

hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

IDS = st.none() | st.integers(0, 2) | st.integers(-(2**63), 2**63 - 1)
TIMES = st.none() | st.integers(57595, 57605) | st.integers(-(10**9), 10**10)
TRANSACTIONS = st.sampled_from(["a", "a", "b", "", None])


def table_rows_strategy(*fields: st.SearchStrategy) -> st.SearchStrategy:
    """Return a strategy for lists of rows with an increasing `seq` followed by the given fields."""
    rows_without_seq = st.lists(st.tuples(*fields), min_size=40, max_size=80)
    return rows_without_seq.map(
        lambda rows: [(seq, *row) for seq, row in enumerate(rows)]
    )


@hypothesis_settings
@given(table_rows_strategy(IDS, IDS, st.none(), st.sampled_from(["pv", "buy"]), TIMES))
def test_traffic_metrics_are_consistent(spark, rows):
    behaviors = create_df(spark, tables.USER_BEHAVIORS.schema, rows)
    bitmap_counts = dict(
        collect_sorted_rows(
            traffic.bitmap_visitor_counts(traffic.visitor_bitmaps(behaviors, bits=4))
        )
    )
    exact_counts = dict(collect_sorted_rows(traffic.unique_visitors(behaviors)))
    view_counts = dict(collect_sorted_rows(traffic.page_views(behaviors)))
    assert all(
        1 <= bitmap_counts[hour] <= visitors <= view_counts[hour]
        for hour, visitors in exact_counts.items()
    )
    item_views = sum(
        behavior == "pv" and None not in (item, ts)
        for _, _, item, _, behavior, ts in rows
    )
    assert (
        sum(
            count
            for _, _, count in collect_sorted_rows(items.item_view_counts(behaviors))
        )
        == 12 * item_views
    )


@hypothesis_settings
@given(
    table_rows_strategy(IDS, st.just("pay"), TRANSACTIONS, TIMES),
    table_rows_strategy(TRANSACTIONS, st.none(), TIMES),
)
def test_reconciliation_outputs_each_payment_and_receipt_exactly_once(
    spark, orders, receipts
):
    inputs = create_df(spark, tables.ORDER_EVENTS.schema, orders), create_df(
        spark, tables.PAY_RECEIPTS.schema, receipts
    )
    outcomes = collect_sorted_rows(
        payments.reconcile(*inputs), "pay_seq", "receipt_seq"
    )
    pay_seqs, receipt_seqs = (
        sorted(row[side] for row in outcomes if row[side] is not None)
        for side in (0, 1)
    )
    assert pay_seqs == [
        seq for seq, _, _, tx_id, ts in orders if tx_id and ts is not None
    ]
    assert receipt_seqs == [seq for seq, _, _, ts in receipts if ts is not None]


@hypothesis_settings
@given(table_rows_strategy(IDS, st.just(1), st.none(), st.none(), st.none(), TIMES))
def test_click_cap_is_idempotent(spark, rows):
    cap = ads.ClickCap(limit=1)
    capped_df = ads.filter_clicks_within_cap(
        create_df(spark, tables.AD_CLICKS.schema, rows), cap
    )
    assert collect_sorted_rows(
        ads.filter_clicks_within_cap(capped_df, cap)
    ) == collect_sorted_rows(capped_df)
    assert collect_sorted_rows(ads.click_blacklist(capped_df, cap)) == []
