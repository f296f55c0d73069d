"""Tests for incremental streaming output: when results are emitted, state is evicted and rows are dropped.

All lines and payloads are synthetic, and some are deliberately malformed.
"""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from footfall.functions.time import MINUTE, SECOND
from footfall.jobs.feeds import publish_lines
from footfall.operators.sliding import SlidingWindows
from footfall.plans.ads import CAP_KEYS, ClickCap
from footfall.sinks.directory import open_user_directory
from footfall.sinks.stores import read_store
from footfall.sources import tables
from footfall.sources.database import DatabaseTable
from footfall.sources.users import DATABASE_USERS_SCHEMA
from footfall.streaming import (
    ads,
    alerts,
    feeds,
    logins,
    marketing,
    messages,
    orders,
    pages,
    persons,
    traffic,
)
from footfall.streaming.redelivery import foreach_kafka_batch
from footfall.streaming.runtime import CAUGHT_UP, FINISHED, TriggerConfig, StreamJob
from tests.odd_shop import write_table
from tests.support import (
    create_arrow_table,
    create_df,
    create_database_table,
    collect_sorted_rows,
    setting,
    write_text_files,
    read_output_rows,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

NO_DELAY_OPTIONS = {"delay": timedelta(0), "pace": CAUGHT_UP}


class InputFolder:
    """A streaming source directory that receives a table's rows one file at a time."""

    def __init__(self, parent_dir: Path, table: tables.Table):
        self.path = str(parent_dir / table.name)
        self._table = table
        self._numbers = count()

    def deliver(self, *rows: tuple) -> str:
        """Prepend a `seq` to each row, write the rows to a new file and return the directory path."""
        file_number = next(self._numbers)
        path = f"{self.path}/{file_number}.parquet"
        write_table(self._table, [(next(self._numbers), *row) for row in rows], path)
        os.utime(path, (file_number, file_number))
        return self.path


def read_latest_state(
    spark, output_dir: Path, table_name: str, *columns: str
) -> list[tuple]:
    """Return the rows that the latest batch wrote to a state table persisted across batches."""
    version_dirs = (output_dir / "_checkpoint/carried" / table_name).glob("version=*")
    return read_output_rows(
        spark,
        max(version_dirs, key=lambda path: int(path.name.partition("=")[2])),
        *columns,
    )


def count_state_rows(spark, output_dir: Path, **options) -> int:
    """Count the rows in Spark's state store for one stateful operator of a job."""
    return (
        spark.read.format("statestore")
        .options(**options)
        .load(str(output_dir / "_checkpoint/query"))
        .count()
    )


def view(ts: float, user_id: int = 1) -> tuple:
    return user_id, 1, 1, "pv", ts


def test_hourly_window_is_emitted_on_close_and_late_views_go_to_late_events(
    spark, tmp_path
):
    source = InputFolder(tmp_path, tables.USER_BEHAVIORS)

    def run_job(*rows, pace=CAUGHT_UP):
        return collect_sorted_rows(
            traffic.stream_page_views(
                spark, source.deliver(*rows), str(tmp_path), pace=pace
            )
        )

    assert run_job(view(10), view(3660)) == []
    assert run_job(view(20), view(3661)) == [(3600, 2)]
    assert read_output_rows(spark, tmp_path / "late_events") == []
    assert run_job(view(30), pace=FINISHED) == [(3600, 2), (7200, 2)]
    assert read_output_rows(spark, tmp_path / "late_events", "ts") == [(30,)]
    with pytest.raises(ValueError, match="was finished"):
        run_job(view(9000))


def test_finishing_in_small_batches_closes_windows_only_at_end_of_input(
    spark, tmp_path
):
    source = InputFolder(tmp_path, tables.USER_BEHAVIORS)
    for ts in (10, 20, 30):
        source.deliver(view(ts))
    trigger_config = TriggerConfig("finished", files_per_batch=1)
    assert collect_sorted_rows(
        traffic.stream_page_views(
            spark, source.path, str(tmp_path), pace=trigger_config
        )
    ) == [(3600, 3)]


def test_finishing_can_be_retried_after_crash_between_last_two_batches(spark, tmp_path):
    job_args = (
        spark,
        InputFolder(tmp_path, tables.MARKETING_EVENTS).deliver(
            (1, "CLICK", "store", 0, 10)
        ),
        str(tmp_path),
    )
    with setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        assert (
            collect_sorted_rows(
                marketing.stream_channel_counts(*job_args, pace=FINISHED)
            )
            == []
        )
    for _ in range(2):
        assert collect_sorted_rows(
            marketing.stream_channel_counts(*job_args, pace=FINISHED)
        ) == [(20, "store", "CLICK", 1)]


def test_finishing_backlog_leaves_no_state_and_is_idempotent(spark, tmp_path):
    events_path = InputFolder(tmp_path, tables.ORDER_EVENTS).deliver(
        (1, "create", "", 1), (2, "create", "", 2)
    )
    for _ in range(2):
        assert (
            len(
                collect_sorted_rows(
                    orders.stream_order_outcomes(
                        spark, events_path, str(tmp_path), pace=FINISHED
                    )
                )
            )
            == 2
        )
    assert (
        read_output_rows(spark, tmp_path / "_checkpoint/carried/unsettled/version=0")
        == []
    )
    assert not (tmp_path / "_checkpoint/query/state").exists()


def test_filtered_rows_still_advance_spark_watermark(spark, tmp_path, caplog):
    source = InputFolder(tmp_path, tables.MARKETING_EVENTS)
    for rows in (
        [(1, "CLICK", "store", 0, 10), (1, "UNINSTALL", "store", 0, 99)],
        [(1, "CLICK", "store", 0, 11)],
    ):
        counts_df = marketing.stream_channel_counts(
            spark, source.deliver(*rows), str(tmp_path), pace=CAUGHT_UP
        )
        assert collect_sorted_rows(counts_df) == [(20, "store", "CLICK", 1)]
    assert "at least 1 rows came later than the delay allows" in caplog.text


def test_any_event_type_triggers_order_timeout_and_late_payment_goes_to_late_events(
    spark, tmp_path
):
    source = InputFolder(tmp_path, tables.ORDER_EVENTS)
    for rows in (
        [(1, "create", "", 1), (2, "modify", "", 90_000)],
        [(1, "pay", "t", 5)],
    ):
        outcomes_df = orders.stream_order_outcomes(
            spark, source.deliver(*rows), str(tmp_path), pace=CAUGHT_UP
        )
        assert collect_sorted_rows(outcomes_df, "order_id", "status") == [
            (1, "timeout")
        ]
    assert read_output_rows(
        spark, tmp_path / "late_events", "order_id", "tx_id", "ts"
    ) == [(1, "t", 5)]


def test_running_job_processes_new_files_until_stopped(spark, tmp_path):
    source = InputFolder(tmp_path, tables.USER_BEHAVIORS)
    job_args = spark, source.deliver(view(10)), str(tmp_path)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            traffic.stream_page_views,
            *job_args,
            pace=TriggerConfig("stopped", trigger=SECOND / 10),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_table(
                tables.USER_BEHAVIORS,
                [(9, *view(20)), (10, *view(9000))],
                str(tmp_path / "next.parquet"),
            )
            os.link(tmp_path / "next.parquet", f"{source.path}/next.parquet")
            while not (tmp_path / "_checkpoint/query/commits/1").exists():
                query.processAllAvailable()
        finally:
            query.stop()
        assert collect_sorted_rows(future.result()) == [(3600, 2)]


@pytest.mark.parametrize(("bits", "visitors"), [(None, 3), (2, 2)])
def test_visitor_counts_update_while_window_is_open_and_state_is_evicted_on_close(
    spark, tmp_path, bits, visitors
):
    source = InputFolder(tmp_path, tables.USER_BEHAVIORS)

    def run_job(*rows):
        return collect_sorted_rows(
            traffic.stream_visitors(
                spark, source.deliver(*rows), str(tmp_path), bits=bits, pace=CAUGHT_UP
            )
        )

    assert run_job(view(10, 1), view(11, 1)) == [(3600, 1)]
    assert run_job(view(12, 1), view(13, 2), view(14, 3), view(4000, 1)) == [
        (3600, visitors),
        (7200, 1),
    ]
    assert count_state_rows(spark, tmp_path) == 1
    assert run_job(view(15, 4)) == [(3600, visitors), (7200, 1)]
    assert read_output_rows(spark, tmp_path / "late_events", "user_id", "ts") == [
        (4, 15)
    ]


def test_deduplication_state_is_evicted_once_duplicates_would_be_late(spark, tmp_path):
    source = InputFolder(tmp_path, tables.USER_BEHAVIORS)
    for rows in ([view(10), view(10), view(70)], [view(10), view(4000)]):
        counts_df = traffic.stream_distinct_behaviors(
            spark, source.deliver(*rows), str(tmp_path), pace=CAUGHT_UP
        )
    assert collect_sorted_rows(counts_df) == [(3600, "pv", 2)]
    assert read_latest_state(spark, tmp_path, "unsettled", "ts") == [(4000,)]


def test_rolling_visitor_sketches_persist_across_restart(spark, tmp_path):
    source = InputFolder(tmp_path, tables.USER_BEHAVIORS)

    def run_job(*rows, pace):
        options = {
            "windows": SlidingWindows(3 * MINUTE, MINUTE),
            "delay": timedelta(0),
            "pace": pace,
        }
        return collect_sorted_rows(
            traffic.stream_rolling_visitors(
                spark, source.deliver(*rows), str(tmp_path), **options
            )
        )

    assert run_job(view(10, 1), view(10, 2), view(70, 1), pace=CAUGHT_UP) == [(60, 2)]
    assert run_job(view(130, 3), pace=FINISHED) == [
        (60, 2),
        (120, 2),
        (180, 3),
        (240, 2),
        (300, 1),
    ]


def test_late_request_updates_published_counts_or_goes_to_late_requests(
    spark, tmp_path
):
    source = InputFolder(tmp_path, tables.WEB_REQUESTS)

    def run_job(*timestamps):
        requests_path = source.deliver(
            *[(None, None, "GET", "/", ts) for ts in timestamps]
        )
        counts_df = pages.stream_page_counts(
            spark,
            requests_path,
            str(tmp_path),
            windows=SlidingWindows(MINUTE, MINUTE),
            **NO_DELAY_OPTIONS,
        )
        return collect_sorted_rows(counts_df, "window_end", "cnt")

    assert run_job(10, 119) == [(60, 1), (120, 1)]
    assert run_job(11, 120, 12) == [(60, 2), (120, 1), (180, 1)]
    assert read_output_rows(spark, tmp_path / "late_requests", "ts", "watermark") == [
        (12, 120)
    ]


def test_missing_arrival_time_defaults_to_processing_time(spark, tmp_path):
    events_path = str(tmp_path / "events.parquet")
    pq.write_table(
        create_arrow_table(
            "seq bigint, behavior string, channel string", [(1, "CLICK", "store")]
        ),
        events_path,
    )
    start_time = time.time()
    ((window_end, *values),) = collect_sorted_rows(
        marketing.stream_channel_counts(
            spark, events_path, str(tmp_path), pace=FINISHED
        )
    )
    assert values == ["store", "CLICK", 1]
    assert start_time <= window_end <= time.time() + 20


def test_order_times_out_as_watermark_advances_and_is_evicted_from_state(
    spark, tmp_path
):
    source = InputFolder(tmp_path, tables.ORDER_EVENTS)

    def run_job(*rows):
        outcomes_df = orders.stream_order_outcomes(
            spark, source.deliver(*rows), str(tmp_path), **NO_DELAY_OPTIONS
        )
        return collect_sorted_rows(outcomes_df, "order_id", "status")

    assert run_job(
        (1, "create", "", 1),
        (2, "create", "", 2),
        (2, "pay", "", 3),
        (9, "pay", "", 900),
    ) == [(2, "payed")]
    assert read_latest_state(spark, tmp_path, "open_orders", "order_id") == [(1,)]
    assert run_job((9, "pay", "", 902)) == [(1, "timeout"), (2, "payed")]
    assert read_output_rows(spark, tmp_path / "timed_out", "order_id", "result_ts") == [
        (1, 901)
    ]
    assert read_latest_state(spark, tmp_path, "open_orders") == []


def test_payment_is_marked_unmatched_only_after_slower_stream_advances(spark, tmp_path):
    payment_source = InputFolder(tmp_path, tables.ORDER_EVENTS)
    receipt_source = InputFolder(tmp_path, tables.PAY_RECEIPTS)
    payment_source.deliver((1, "pay", "a", 10), (2, "pay", "b", 10))

    def run_job(*receipt_rows):
        payment_source.deliver((3, "pay", "far ahead", 1000))
        outcomes_df = orders.stream_reconciliation(
            spark,
            payment_source.path,
            receipt_source.deliver(*receipt_rows),
            str(tmp_path),
            **NO_DELAY_OPTIONS,
        )
        return collect_sorted_rows(
            outcomes_df.filter("order_id IS NOT NULL"), "tx_id", "status"
        )

    assert run_job(("x", "card", 15)) == []
    assert run_job(("a", "card", 15), ("y", "card", 30)) == [
        ("a", "matched"),
        ("b", "unmatched_pay"),
    ]
    assert read_latest_state(spark, tmp_path, "waiting") == []


def test_interval_join_emits_matches_immediately_and_evicts_expired_rows(
    spark, tmp_path
):
    payment_source = InputFolder(tmp_path, tables.ORDER_EVENTS)
    receipt_source = InputFolder(tmp_path, tables.PAY_RECEIPTS)

    def run_job(pay_ts, *receipt_timestamps):
        input_paths = payment_source.deliver(
            (1, "pay", "t", pay_ts)
        ), receipt_source.deliver(*[("t", "card", ts) for ts in receipt_timestamps])
        matches_df = orders.stream_confirmations(
            spark, *input_paths, str(tmp_path), pace=CAUGHT_UP
        )
        return collect_sorted_rows(matches_df, "pay_ts", "receipt_ts")

    assert run_job(100, 96, 97) == [(100, 97)]
    assert run_job(1000, 105, 106, 2000) == [(100, 97), (100, 105)]
    assert [
        count_state_rows(spark, tmp_path, joinSide=side) for side in ("left", "right")
    ] == [1, 2]


def test_consecutive_login_failures_span_batches_and_idle_users_are_evicted(
    spark, tmp_path
):
    source = InputFolder(tmp_path, tables.LOGIN_EVENTS)

    def run_job(*rows):
        alerts_df = logins.stream_login_alerts(
            spark, source.deliver(*rows), str(tmp_path), **NO_DELAY_OPTIONS
        )
        return collect_sorted_rows(
            alerts_df, "first_fail_ts", "last_fail_ts", "failures"
        )

    assert run_job(
        (1, None, "fail", 11), (1, None, "fail", 10), (2, None, "success", 12)
    ) == [(10, 11, 2)]
    assert run_job((1, None, "fail", 14), (2, None, "success", 60)) == [
        (10, 11, 2),
        (10, 14, 3),
    ]
    assert read_latest_state(spark, tmp_path, "recent_logins") == []


def test_click_cap_spans_batches_warns_once_and_evicts_closed_days(spark, tmp_path):
    source = InputFolder(tmp_path, tables.AD_CLICKS)
    for timestamps in ([1, 2], [3, 4], [5, 6], [57600, 57601]):
        clicks_path = source.deliver(
            *[(1, 9, "north", None, None, ts) for ts in timestamps]
        )
        options = {
            "cap": ClickCap(limit=2),
            "windows": SlidingWindows(MINUTE, MINUTE),
            **NO_DELAY_OPTIONS,
        }
        counts_df = ads.stream_ad_clicks(spark, clicks_path, str(tmp_path), **options)
    assert collect_sorted_rows(counts_df) == [(60, "north", 2)]
    assert read_output_rows(spark, tmp_path / "blacklist", "user_id", "ts", "msg") == [
        (1, 3, "click over2")
    ]
    assert read_latest_state(
        spark, tmp_path, "click_counters", *CAP_KEYS, "clicks"
    ) == [(1, 9, date(1970, 1, 2), 1)]


def test_running_age_count_spans_batches_and_idle_keys_are_evicted(spark, tmp_path):
    source = InputFolder(tmp_path, tables.PERSON_EVENTS)
    for rows in (
        [(30, None, 1), (40, None, 2), (30, None, 10), (30, None, 11)],
        [(30, None, 20), (0, None, 21)],
    ):
        counts_df = persons.stream_age_counts(
            spark, source.deliver(*rows), str(tmp_path), **NO_DELAY_OPTIONS
        )
    assert collect_sorted_rows(counts_df, "age", "cnt") == [
        (30, 1),
        (30, 2),
        (30, 3),
        (30, 4),
        (40, 1),
    ]
    assert read_latest_state(spark, tmp_path, "busy_ages", "age", "weight") == [(30, 4)]


def test_score_lookup_refreshes_and_falls_back_to_cache_when_table_is_corrupt(
    spark, tmp_path
):
    source = InputFolder(tmp_path, tables.PERSON_EVENTS)
    scores_path = tmp_path / "scores.parquet"
    for score in (50, 60, None):
        if score is None:
            scores_path.write_text("deliberately not a Parquet file")
        else:
            write_table(tables.STUDENT_SCORES, [(1, "bo", score, 0)], str(scores_path))
        job_args = spark, source.deliver((30, "bo", 0)), str(scores_path), str(tmp_path)
        scored_df = persons.stream_scores(
            *job_args, refresh=timedelta(0), pace=CAUGHT_UP
        )
    assert [score for _, _, score in collect_sorted_rows(scored_df)] == [50, 60, 60]


def test_archive_keeps_very_late_messages_and_deduplicates_redeliveries(
    spark, tmp_path
):
    def create_message(seq, day):
        return seq, 0, seq, None, f"number {seq}", day * 86400, "lookup_app"

    batches = (
        [create_message(1, 0), create_message(1, 0)],
        [create_message(3, 400)],
        [create_message(1, 0), create_message(2, 0), create_message(3, 400)],
    )
    for file_index, rows in enumerate(batches):
        write_table(
            tables.TOPIC_MESSAGES, rows, str(tmp_path / f"broker/{file_index}.parquet")
        )
        messages.stream_archive(
            spark, str(tmp_path / "broker"), str(tmp_path), pace=CAUGHT_UP
        )
    assert read_output_rows(spark, tmp_path / "archive", "topic", "seq") == [
        ("lookup_app", seq) for seq in (1, 2, 3)
    ]


def test_user_lookup_uses_snapshot_as_of_message_arrival_time(spark, tmp_path):
    snapshot_source = InputFolder(tmp_path, tables.USER_SNAPSHOTS)
    message_source = InputFolder(tmp_path, tables.TOPIC_MESSAGES)
    for polled_at, arrived_at in ((100, 150), (200, 200), (300, 199), (400, 99)):
        broker_path = message_source.deliver(
            (0, 0, None, "k", arrived_at, "lookup_web")
        )
        snapshots_path = snapshot_source.deliver((polled_at, "bo", polled_at, "k"))
        enriched_df = messages.stream_user_lookups(
            spark, broker_path, snapshots_path, str(tmp_path), pace=CAUGHT_UP
        )
    assert [age for _, age in collect_sorted_rows(enriched_df, "seq", "age")] == [
        100,
        200,
        100,
        None,
    ]


def test_user_deleted_from_database_is_not_found_after_next_poll(spark, tmp_path):
    location = create_database_table(
        spark, "seq BIGINT, user_name VARCHAR(9), age INT, user_key VARCHAR(9)"
    )
    table = DatabaseTable.at(spark, location)
    source = InputFolder(tmp_path, tables.TOPIC_MESSAGES)
    table.append(create_df(spark, DATABASE_USERS_SCHEMA, [(1, "bo", 4, "k")]))

    def run_lookup():
        broker_path = source.deliver((0, 0, None, "k", time.time() + 600, "lookup_app"))
        options = {"refresh": timedelta(0), "pace": CAUGHT_UP}
        enriched_df = messages.stream_user_lookups(
            spark, broker_path, location, str(tmp_path), **options
        )
        return [
            user_json
            for _, user_json in collect_sorted_rows(enriched_df, "seq", "user_json")
        ]

    assert run_lookup() == ['{"name":"bo","age":4}']
    table.execute([f"DELETE FROM {table.name}"])
    assert run_lookup() == ['{"name":"bo","age":4}', None]


def test_text_files_are_ingested_into_typed_tables_for_downstream_jobs(spark, tmp_path):
    for files in (
        {"behavior-2.txt": ["1,1,1,pv,5", "cut"], "other.txt": ["?"]},
        {"behavior-1.txt": ["2,1,1,pv,4"]},
    ):
        feeds.stream_feeds(
            spark, write_text_files(tmp_path, files), str(tmp_path), pace=CAUGHT_UP
        )
    assert [
        user_id
        for _, user_id in read_output_rows(
            spark, tmp_path / "behavior", "seq", "user_id"
        )
    ] == [1, 2]
    quarantined_rows = read_output_rows(
        spark, tmp_path / "quarantine", "line", "reason"
    )
    assert quarantined_rows == [("?", "unknown_feed"), ("cut", "too_few_fields")]
    views_df = traffic.stream_page_views(
        spark, str(tmp_path / "behavior"), str(tmp_path / "views"), pace=FINISHED
    )
    assert collect_sorted_rows(views_df) == [(3600, 2)]


def test_published_lines_can_be_loaded_from_topics(spark, tmp_path):
    broker_path = str(tmp_path / "broker")
    publish_lines(
        spark,
        write_text_files(tmp_path, {"receipt-1.txt": ["t,card,5", ""]}),
        broker_path,
    )
    summary_df = feeds.stream_feeds(
        spark, broker_path, str(tmp_path), from_topics=True, pace=CAUGHT_UP
    )
    assert collect_sorted_rows(summary_df) == [
        ("receipt", date(1970, 1, 1), 1, 5, 5),
        ("receipt", None, 1, None, None),
    ]


def test_seen_offsets_are_stored_compactly_and_gaps_can_be_filled_later(
    spark, tmp_path
):
    def archive_offsets(file_stem, offsets):
        rows = [
            (offset, 0, offset, None, "k", offset, "lookup_app") for offset in offsets
        ]
        write_table(
            tables.TOPIC_MESSAGES, rows, str(tmp_path / f"broker/{file_stem}.parquet")
        )
        return messages.stream_archive(
            spark, str(tmp_path / "broker"), str(tmp_path), pace=CAUGHT_UP
        ).count()

    assert archive_offsets("first", set(range(70_000)) - {13}) == 69_999
    assert archive_offsets("second", [12, 13, 14, 69_999]) == 70_000
    assert (
        read_store(spark, str(tmp_path / "_checkpoint/carried/seen_offsets")).count()
        == 3
    )


def test_redelivered_invalid_update_is_rejected_once(spark, tmp_path):
    for file_stem in ("first", "second"):
        message = 1, 0, 1, None, '{"username":', 5, "user_updates"
        write_table(
            tables.TOPIC_MESSAGES,
            [message],
            str(tmp_path / f"broker/{file_stem}.parquet"),
        )
        messages.stream_user_updates(
            spark, str(tmp_path / "broker"), str(tmp_path), pace=CAUGHT_UP
        )
    assert read_output_rows(spark, tmp_path / "rejected_updates", "seq") == [(1,)]


def test_kafka_records_get_unique_seq_across_topics_partitions_and_batches(
    spark, tmp_path
):
    schema = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
    seq_offset_pairs = []
    for offset in (0, 1):
        records = [
            (None, "v", topic, partition, offset, 5)
            for topic in "ab"
            for partition in (0, 1)
        ]
        write_table(
            tables.Table("records", schema),
            records,
            str(tmp_path / f"records/{offset}.parquet"),
        )
        job = StreamJob(spark, str(tmp_path), CAUGHT_UP)
        stream_df = job.read_table(str(tmp_path / "records"), schema)
        foreach_kafka_batch(
            job,
            stream_df,
            lambda batch: seq_offset_pairs.extend(
                collect_sorted_rows(batch.rows, "seq", "offset_no")
            ),
        )
    assert seq_offset_pairs == [(seq, seq // 4) for seq in range(8)]


def test_page_ranking_from_text_files_is_emitted_on_time_and_revised_by_late_requests(
    spark, tmp_path
):
    def run_job(file_name, *requests):
        lines = [
            f"192.0.2.1,-,-,01/01/1970:00:{minute_second},+0000,GET,{url}"
            for minute_second, url in requests
        ]
        job_args = spark, write_text_files(tmp_path, {file_name: lines}), str(tmp_path)
        return collect_sorted_rows(
            pages.stream_revised_hot_pages(
                *job_args,
                windows=SlidingWindows(MINUTE, MINUTE),
                top=1,
                **NO_DELAY_OPTIONS,
            )
        )

    assert run_job("1.log", ("00:10", "/a"), ("00:11", "/b"), ("61:00", "/")) == []
    assert run_job("2.log", ("01:00", "/style.css")) == [(60, 1, "/a", 1, 0)]
    assert run_job(
        "3.log", ("00:12", "/b"), ("02:00", "/style.css"), ("00:13", "/a")
    ) == [(60, 1, "/b", 2, 1)]
    assert read_output_rows(spark, tmp_path / "late_requests", "url", "ts") == [
        ("/a", 13)
    ]
    assert read_output_rows(spark, tmp_path / "quarantine", "reason") == [("bad_time",)]
    assert read_latest_state(spark, tmp_path, "open_spans") == []


def test_alerts_are_emitted_from_text_files_while_another_feed_is_idle(spark, tmp_path):
    files = {
        "login-1.txt": ["1,ip,fail,10", "1,ip,fail,11", "2,ip,success,20", "cut"],
        "order-1.txt": ["7,create,,1", "8,modify,,902"],
    }
    alerts_df = alerts.stream_alerts(
        spark, write_text_files(tmp_path, files), str(tmp_path), **NO_DELAY_OPTIONS
    )
    assert collect_sorted_rows(alerts_df, "alert", "subject_id", "alert_ts") == [
        ("login_fail", 1, 11),
        ("order_timeout", 7, 901),
    ]
    assert read_output_rows(spark, tmp_path / "quarantine", "line") == [("cut",)]


@pytest.mark.parametrize("in_database", [False, True])
def test_user_directory_updates_all_rows_matching_name_and_serves_point_in_time_lookups(
    spark, tmp_path, in_database
):
    target = (
        create_database_table(spark, "called VARCHAR(9), years INT, id VARCHAR(9)")
        if in_database
        else None
    )
    snapshots_path = InputFolder(tmp_path, tables.USER_SNAPSHOTS).deliver(
        (0, "bo", 1, "j"), (0, "bo", 2, "k"), (9, "cy", 3, "l")
    )
    payloads = ["k", '{"username":"bo","age":8}', "j", '{"username":"cy"}', "l"]
    rows = [
        (0, 0, None, payload, 5, "user_updates" if "{" in payload else "lookup_web")
        for payload in payloads
    ]
    job_args = (
        spark,
        InputFolder(tmp_path, tables.TOPIC_MESSAGES).deliver(*rows),
        str(tmp_path),
    )
    lookup_results_df = messages.stream_user_directory(
        *job_args, target=target, start_from=snapshots_path, pace=CAUGHT_UP
    )
    assert [row[2:] for row in collect_sorted_rows(lookup_results_df)] == [
        (True, "bo", 2),
        (True, "bo", 8),
        (False, None, None),
    ]
    directory_df = open_user_directory(
        spark, target or str(tmp_path / "directory")
    ).read()
    assert collect_sorted_rows(directory_df) == [
        ("bo", 8, "j"),
        ("bo", 8, "k"),
        ("cy", None, None),
    ]
