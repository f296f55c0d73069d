"""Tests that batch boundaries, restarts and crashes do not change a streaming job's final output.

Each job receives the edge-case dataset in several deliveries and is restarted for each one. A crash
is simulated between runs: the last batch has written its outputs but has no commit, so it is replayed.
"""

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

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
from footfall.sources import tables
from footfall.sources.tables import Table
from footfall.streaming.ads import stream_ad_clicks
from footfall.streaming.alerts import stream_alerts
from footfall.streaming.feeds import stream_feeds
from footfall.streaming.logins import stream_login_alerts
from footfall.streaming.marketing import stream_channel_counts, stream_marketing_totals
from footfall.streaming.messages import (
    summarise_archive,
    stream_archive,
    stream_user_directory,
    stream_user_lookups,
    stream_user_updates,
)
from footfall.streaming.orders import (
    stream_confirmation_counts,
    stream_order_outcomes,
    stream_reconciliation,
)
from footfall.streaming.pages import (
    stream_hot_pages,
    stream_page_counts,
    stream_revised_hot_pages,
)
from footfall.streaming.persons import stream_age_counts, stream_scores
from footfall.streaming.runtime import CAUGHT_UP, FILES_PER_BATCH_SETTING, FINISHED
from footfall.streaming.traffic import (
    stream_distinct_behaviors,
    stream_hot_items,
    stream_page_views,
    stream_visitors,
)
from tests.odd_shop import MAX_LAG, write_table
from tests.support import assert_matches_sql, setting

NUM_DELIVERIES = 3
MAX_LAG_DELAY_OPTIONS = {"delay": timedelta(seconds=MAX_LAG)}
# A corrupted epoch timestamp may still be valid but be off by decades.
LONG_DELAY_OPTIONS = {"delay": timedelta(days=100 * 365)}


@dataclass(frozen=True)
class RestartCase:
    job: Callable
    streams: list[Table]
    sql: str
    options: dict = field(default_factory=dict)
    lookups: tuple[Table, ...] = ()


def summarised_archive(*arguments, **options):
    return summarise_archive(stream_archive(*arguments, **options))


def directory_from_polls(spark, broker, polls, output, **options):
    return stream_user_directory(spark, broker, output, start_from=polls, **options)


CASES = [
    RestartCase(
        stream_page_views,
        [tables.USER_BEHAVIORS],
        traffic.PAGE_VIEWS_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_distinct_behaviors,
        [tables.USER_BEHAVIORS],
        traffic.DISTINCT_BEHAVIORS_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_visitors,
        [tables.USER_BEHAVIORS],
        traffic.UNIQUE_VISITORS_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_hot_items,
        [tables.USER_BEHAVIORS],
        items.HOT_ITEMS_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_hot_pages,
        [tables.WEB_REQUESTS],
        pages.HOT_PAGES_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_page_counts, [tables.WEB_REQUESTS], pages.REVISED_PAGE_COUNTS_SQL
    ),
    RestartCase(
        stream_channel_counts,
        [tables.MARKETING_EVENTS],
        marketing.ARRIVAL_COUNTS_SQL,
        {"delay": timedelta(0)},
    ),
    RestartCase(
        stream_marketing_totals,
        [tables.MARKETING_EVENTS],
        marketing.MARKETING_TOTALS_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_ad_clicks,
        [tables.AD_CLICKS],
        ads.PROVINCE_COUNTS_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_login_alerts,
        [tables.LOGIN_EVENTS],
        logins.FAILURE_ALERTS_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_order_outcomes,
        [tables.ORDER_EVENTS],
        orders.ORDER_OUTCOMES_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_reconciliation,
        [tables.ORDER_EVENTS, tables.PAY_RECEIPTS],
        payments.RECONCILIATION_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_confirmation_counts,
        [tables.ORDER_EVENTS, tables.PAY_RECEIPTS],
        payments.CONFIRMATION_COUNTS_SQL,
        MAX_LAG_DELAY_OPTIONS,
    ),
    RestartCase(
        stream_age_counts,
        [tables.PERSON_EVENTS],
        users.AGE_RUNNING_COUNTS_SQL,
        {"delay": timedelta(0)},
    ),
    RestartCase(
        stream_scores,
        [tables.PERSON_EVENTS],
        users.SCORED_PERSONS_SQL,
        lookups=(tables.STUDENT_SCORES,),
    ),
    RestartCase(
        stream_user_lookups,
        [tables.TOPIC_MESSAGES],
        users.ENRICHED_MESSAGES_SQL,
        lookups=(tables.USER_SNAPSHOTS,),
    ),
    RestartCase(stream_user_updates, [tables.TOPIC_MESSAGES], users.LATEST_UPDATES_SQL),
    RestartCase(
        summarised_archive, [tables.TOPIC_MESSAGES], delivery.ARCHIVE_SUMMARY_SQL
    ),
    RestartCase(
        directory_from_polls,
        [tables.TOPIC_MESSAGES],
        users.DIRECTORY_LOOKUP_SQL,
        lookups=(tables.USER_SNAPSHOTS,),
    ),
    RestartCase(
        stream_revised_hot_pages, [tables.FEED_LINES], pages.REVISED_HOT_PAGES_SQL
    ),
    RestartCase(
        stream_alerts, [tables.FEED_LINES], alerts.LIVE_ALERTS_SQL, LONG_DELAY_OPTIONS
    ),
    RestartCase(stream_feeds, [tables.FEED_LINES], feeds.LOAD_SUMMARY_SQL),
]


def delete_last_commit(output: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash just before the last batch commits."""
    commits_dir = output / "_checkpoint/query/commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("case", CASES, ids=[case.job.__name__ for case in CASES])
def test_restarts_and_crashes_do_not_change_result(
    spark, few_partitions, odd_shop, odd_dir, tmp_path, case
):
    output = tmp_path / "output"
    input_paths = [str(tmp_path / table.name) for table in case.streams] + [
        table.path(odd_dir) for table in case.lookups
    ]
    for run_number in range(1, NUM_DELIVERIES + 1):
        for table in case.streams:
            rows = odd_shop[table]
            chunk = rows[
                len(rows)
                * (run_number - 1)
                // NUM_DELIVERIES : len(rows)
                * run_number
                // NUM_DELIVERIES
            ]
            write_table(
                table, chunk, str(tmp_path / table.name / f"{run_number}.parquet")
            )
        trigger_config = FINISHED if run_number == NUM_DELIVERIES else CAUGHT_UP
        result_df = case.job(
            spark, *input_paths, str(output), pace=trigger_config, **case.options
        )
        if run_number == NUM_DELIVERIES - 1:
            delete_last_commit(output)
    assert assert_matches_sql(result_df, odd_dir, case.sql) > 0


@pytest.fixture(scope="module")
def dealt_dir(shop_dir, tmp_path_factory) -> str:
    """Split each of the shop's event tables into eight files with modification times in `seq` order."""
    split_dir = str(tmp_path_factory.mktemp("dealt_shop"))
    for table in (*tables.EVENT_TABLES, tables.PERSON_EVENTS):
        rows = pq.read_table(table.path(shop_dir)).sort_by("seq")
        os.makedirs(table.path(split_dir))
        for file_index in range(8):
            path = f"{table.path(split_dir)}/{file_index}.parquet"
            pq.write_table(
                rows[len(rows) * file_index // 8 : len(rows) * (file_index + 1) // 8],
                path,
            )
            os.utime(path, (file_index, file_index))
    return split_dir


REPLAY_CASES = [
    (ads.stream_ad_statistics, ads.PROVINCE_COUNTS_SQL),
    (items.stream_hot_items, items.HOT_ITEMS_SQL),
    (logins.stream_login_fail_alerts, logins.FAILURE_ALERTS_SQL),
    (marketing.marketing_by_channel_job, marketing.ARRIVAL_COUNTS_SQL),
    (marketing.marketing_total_job, marketing.MARKETING_TOTALS_SQL),
    (orders.stream_order_timeouts, orders.ORDER_OUTCOMES_SQL),
    (pages.stream_hot_pages, pages.HOT_PAGES_SQL),
    (payments.stream_tx_reconcile, payments.RECONCILIATION_SQL),
    (payments.stream_tx_match_counts, payments.CONFIRMATION_COUNTS_SQL),
    (traffic.stream_page_views, traffic.PAGE_VIEWS_SQL),
    (traffic.stream_published_visitors, traffic.UNIQUE_VISITORS_SQL),
    (traffic.stream_dedupe_behaviors, traffic.DISTINCT_BEHAVIORS_SQL),
    (users.age_running_count_job, users.AGE_RUNNING_COUNTS_SQL),
]


@pytest.mark.parametrize(
    ("query", "sql"), REPLAY_CASES, ids=[query.__name__ for query, _ in REPLAY_CASES]
)
def test_query_with_default_settings_matches_sql_across_eight_batches(
    spark, few_partitions, shop_dir, dealt_dir, query, sql
):
    with setting(spark, FILES_PER_BATCH_SETTING, "1"):
        assert assert_matches_sql(query(spark, dealt_dir), shop_dir, sql) > 0
