"""End-to-end tests for batch jobs: text files, side outputs, options, reruns and databases.

All lines and payloads are synthetic, and some are deliberately malformed.
"""

import gzip
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from footfall.functions.time import DAY, HOUR, MINUTE, SECOND
from footfall.jobs import ads, feeds, logins, orders, traffic, users
from footfall.operators.sliding import SlidingWindows
from footfall.plans.ads import ClickCap
from footfall.sinks.stores import read_store
from footfall.sinks.topics import to_kafka_records
from footfall.sources import tables
from footfall.sources.database import DatabaseTable
from footfall.sources.lines import read_lines
from footfall.sources.topics import kafka_options, messages_from_kafka, read_topics
from tests.odd_shop import write_table
from tests.support import (
    create_df,
    create_database_table,
    collect_sorted_rows,
    setting,
    write_text_files,
    read_output_rows,
)


@pytest.mark.parametrize("tasks", ["1", "100"])
def test_read_lines_assigns_seq_in_file_order_regardless_of_partitioning(
    spark, tmp_path, tasks
):
    long_lines = [f"{number:0999}" if number % 3 else "" for number in range(6000)]
    location = write_text_files(
        tmp_path,
        {
            "login-1 é.txt": long_lines,
            "login-3.txt": [""] * 5000 + ["last"],
            "login-0.txt": [],
        },
    )
    (tmp_path / "in/login-2.txt.gz").write_bytes(gzip.compress(b"packed\r\n"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        with setting(spark, "spark.sql.files.maxPartitionNum", tasks):
            lines = collect_sorted_rows(
                read_lines(spark, location), "seq", "feed", "line"
            )
    assert [line for _, _, line in lines] == [
        *long_lines,
        "packed",
        *[""] * 5000,
        "last",
    ]
    assert len({seq for seq, _, _ in lines}) == len(lines)
    assert {feed for _, feed, _ in lines} == {"login"}


@pytest.mark.parametrize(
    ("name", "value"), [("maxPartitionBytes", "1000"), ("openCostInBytes", "0")]
)
def test_read_lines_preserves_order_with_small_splits(spark, tmp_path, name, value):
    lines = [str(number) for number in range(3000)]
    location = write_text_files(
        tmp_path, {"login-1.txt": lines[:2000], "login-2.txt": lines[2000:]}
    )
    with setting(spark, f"spark.sql.files.{name}", value):
        lines_by_seq = dict(
            collect_sorted_rows(read_lines(spark, location), "seq", "line")
        )
    assert list(lines_by_seq.values()) == lines


def test_ingest_is_incremental_and_idempotent(spark, tmp_path):
    first_batch = write_text_files(
        tmp_path / "first", {"a.txt": ["a,card,1", "b,card,2", "broken"]}
    )
    second_batch = write_text_files(
        tmp_path / "second", {"a.txt": ["c,card,3", "d,card,86400"]}
    )
    for location in (first_batch, second_batch, first_batch):
        tx_ids_by_seq = dict(
            collect_sorted_rows(
                feeds.ingest_feed(spark, location, str(tmp_path), "receipt"),
                "seq",
                "tx_id",
            )
        )
    assert list(tx_ids_by_seq.values()) == ["a", "b", "c", "d"]
    assert read_output_rows(spark, tmp_path / "quarantine", "line") == [("broken",)]


def test_ingest_from_feed_lines_table_picks_up_new_lines_of_same_file(spark, tmp_path):
    for seq in (1, 2):
        write_table(
            tables.FEED_LINES,
            [(seq, "receipt", "a.txt", "t,card,1")],
            str(tmp_path / f"in/{seq}.parquet"),
        )
        receipts_df = feeds.ingest_feed(
            spark, str(tmp_path / "in"), str(tmp_path), "receipt"
        )
    assert collect_sorted_rows(receipts_df, "seq") == [(1,), (2,)]


def test_ingest_partitions_by_date_quarantines_and_is_idempotent(spark, tmp_path):
    location = write_text_files(
        tmp_path,
        {"a.txt": ["1,create,,5", "order_id,type,tx,epoch", "+2,pay,t,86400,more", ""]},
    )
    for _ in range(2):
        feeds.ingest_feed(spark, location, str(tmp_path), "order")
    assert read_output_rows(
        spark, tmp_path / "order", "order_id", "tx_id", "ts", "utc_day"
    ) == [
        (1, "", 5, date(1970, 1, 1)),
        (2, "t", 86400, date(1970, 1, 2)),
    ]
    assert read_output_rows(
        spark, tmp_path / "quarantine", "feed", "line", "reason"
    ) == [
        ("order", "", "too_few_fields"),
        ("order", "order_id,type,tx,epoch", "bad_id"),
    ]


def test_ingest_in_fail_mode_raises_on_first_malformed_line(spark, tmp_path):
    location = write_text_files(tmp_path, {"a.txt": ["t,card,5", "t,card,soon", "t"]})
    with pytest.raises(
        feeds.MalformedLineError, match="bad_time in .*a.txt: 't,card,soon'"
    ):
        feeds.ingest_feed(
            spark, location, str(tmp_path / "out"), "receipt", on_error="fail"
        )
    assert not (tmp_path / "out").exists()


def test_whole_file_ingest_loads_once_and_allows_retry_of_rejected_file(
    spark, tmp_path
):
    def ingest_files(files):
        report_df = feeds.ingest_whole_files(
            spark, write_text_files(tmp_path, files), str(tmp_path)
        )
        return {
            Path(name).name: tuple(rest)
            for name, *rest in collect_sorted_rows(
                report_df, "file_name", "status", "loaded_rows"
            )
        }

    first_report = ingest_files(
        {
            "receipt-1.txt": ["a,card,1", "b,card,2"],
            "receipt-2.txt": ["c,card,3", "broken"],
        }
    )
    assert first_report == {
        "receipt-1.txt": ("loaded", 2),
        "receipt-2.txt": ("refused", 0),
    }
    assert read_output_rows(spark, tmp_path / "receipt", "tx_id") == [("a",), ("b",)]
    assert ingest_files({"receipt-2.txt": ["c,card,3"]}) == {
        "receipt-1.txt": ("loaded", 2),
        "receipt-2.txt": ("loaded", 1),
    }
    assert read_output_rows(spark, tmp_path / "receipt", "tx_id") == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_published_lines_round_trip(spark, tmp_path):
    lines = ["", " padded ", " padded ", "a,b"]
    feeds.publish_lines(
        spark,
        write_text_files(tmp_path, {"a.txt": lines}),
        str(tmp_path / "broker"),
        topic="raw",
    )
    records_df = read_topics(spark, str(tmp_path / "broker"), ["raw"])
    assert collect_sorted_rows(records_df, "record_key", "payload") == [
        (None, line) for line in lines
    ]


def test_kafka_option_parsing_and_record_conversion(spark):
    assert kafka_options(
        "kafka:one:9092,two:9092#kafka.group.id=reports&startingOffsets=latest",
        ["a", "b"],
    ) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "latest",
        "kafka.group.id": "reports",
    }
    produced_df = to_kafka_records(
        create_df(
            spark,
            tables.FEED_LINES.schema,
            [(8, "login", "f", "猫"), (9, "login", "f", "")],
        )
    )
    consumed_df = produced_df.selectExpr(
        "binary(key) AS key",
        "binary(value) AS value",
        "topic",
        "2 AS partition",
        "seq AS offset",
        "timestamp_seconds(1741528800) AS timestamp",
    )
    messages_df = messages_from_kafka(consumed_df)
    assert (
        messages_df.dtypes == create_df(spark, tables.TOPIC_MESSAGES.schema, []).dtypes
    )
    assert [row[:5] for row in collect_sorted_rows(messages_df)] == [
        (0, 2, 8, None, "猫"),
        (1, 2, 9, None, ""),
    ]


def test_rank_pages_writes_late_requests_to_side_output(spark, tmp_path):
    def make_log_line(time_of_day, url):
        return f"192.0.2.1,-,-,01/01/1970:{time_of_day},+0000,GET,{url}"

    location = write_text_files(
        tmp_path,
        {
            "log.txt": [
                make_log_line("01:00:00", "/a"),
                make_log_line("00:50:00", "/late"),
            ]
        },
    )
    ranking_df = traffic.rank_pages(
        spark,
        location,
        str(tmp_path),
        windows=SlidingWindows(2 * MINUTE, MINUTE),
        top=1,
    )
    assert collect_sorted_rows(ranking_df) == [(3660, 1, "/a", 1), (3720, 1, "/a", 1)]
    assert read_output_rows(spark, tmp_path / "late_requests", "url", "watermark") == [
        ("/late", 3540)
    ]


def test_visitor_counts_are_published_to_database(spark, tmp_path):
    store = create_database_table(spark, "window_end TIMESTAMP PRIMARY KEY, cnt BIGINT")
    location = write_text_files(
        tmp_path, {"a.txt": [f"{user},1,1,pv,5" for user in range(10)]}
    )
    assert collect_sorted_rows(
        traffic.count_visitors(spark, location, str(tmp_path), store=store)
    ) == [(3600, 10)]
    assert collect_sorted_rows(
        traffic.count_visitors(spark, location, str(tmp_path), store=store, bits=4)
    ) == [(3600, 4)]


def test_backfill_rewrites_only_affected_hours_and_is_idempotent(spark, tmp_path):
    history_path = str(tmp_path / "history.parquet")
    write_table(
        tables.USER_BEHAVIORS,
        [(1, 7, 1, 1, "pv", 0), (2, 7, 1, 1, "pv", 3600)],
        history_path,
    )

    def run_backfill(files):
        return collect_sorted_rows(
            traffic.backfill_traffic(
                spark,
                write_text_files(tmp_path, files),
                str(tmp_path),
                history=history_path,
            )
        )

    expected = [
        (3600, 1, 1, "kept"),
        (7200, 3, 2, "updated"),
        (10800, 1, 1, "inserted"),
    ]
    assert (
        run_backfill({"a.txt": ["7,1,1,pv,3601", "8,1,1,pv,3602", "8,1,1,pv,7200"]})
        == expected
    )
    assert read_output_rows(
        spark, tmp_path / "hourly_traffic/version=2", "window_end"
    ) == [(7200,), (10800,)]
    assert run_backfill({}) == expected
    assert run_backfill({"b.txt": ["8,1,1,pv,7201"]}) == [
        *expected[:2],
        (10800, 2, 1, "inserted"),
    ]


def test_count_ad_clicks_warns_once_and_prints_labeled_outputs(spark, tmp_path, capsys):
    location = write_text_files(
        tmp_path, {"a.txt": ["1,9,north,town,0"] * 3 + ["2,9,,town,0"]}
    )
    options = {
        "cap": ClickCap(limit=1, utc_offset=-HOUR),
        "windows": SlidingWindows(DAY, DAY),
        "show": True,
    }
    counts_df = ads.count_ad_clicks(spark, location, str(tmp_path), **options)
    assert collect_sorted_rows(counts_df) == [(86400, "", 1), (86400, "north", 1)]
    assert read_output_rows(spark, tmp_path / "blacklist") == [
        (1, 9, date(1969, 12, 31), 0, "click over1")
    ]
    stdout = capsys.readouterr().out
    assert "click over1" in stdout.partition("blacklist>")[2]
    assert "north" in stdout.partition("province_counts>")[2]


def test_watermark_delay_determines_whether_late_login_failure_counts(spark, tmp_path):
    location = write_text_files(
        tmp_path,
        {"a.txt": ["1,ip,fail,10", "1,ip,fail,12", "2,ip,success,20", "1,ip,fail,11"]},
    )
    assert (
        collect_sorted_rows(logins.warn_failure_runs(spark, location, str(tmp_path)))
        == []
    )
    warnings_df = logins.warn_failure_runs(
        spark, location, str(tmp_path), disorder=9 * SECOND
    )
    assert collect_sorted_rows(warnings_df, "first_fail_ts", "last_fail_ts", "msg") == [
        (10, 12, "login fail 3 times")
    ]


def test_paid_and_timed_out_orders_go_to_separate_outputs(spark, tmp_path):
    location = write_text_files(
        tmp_path, {"a.txt": ["1,create,,0", "2,create,,0", "1,pay,a,59", "2,pay,b,60"]}
    )
    orders.time_out_orders(spark, location, str(tmp_path), limit=MINUTE)
    assert read_output_rows(spark, tmp_path / "paid", "order_id") == [(1,)]
    assert read_output_rows(spark, tmp_path / "timed_out", "order_id") == [(2,)]
    orders.time_out_orders(spark, location, str(tmp_path))
    assert read_output_rows(spark, tmp_path / "paid", "order_id") == [(1,), (2,)]
    assert read_output_rows(spark, tmp_path / "timed_out") == []


def test_reconcile_payments_writes_matched_and_unmatched_outputs(spark, tmp_path):
    orders_location = write_text_files(
        tmp_path / "orders",
        {"a.txt": ["1,create,,0", "1,pay,a,10", "2,pay,b,10", "bad"]},
    )
    receipts_location = write_text_files(
        tmp_path / "receipts", {"a.txt": ["?", "a,card,10", "b,card,16"]}
    )
    orders.reconcile_payments(spark, orders_location, receipts_location, str(tmp_path))
    assert read_output_rows(
        spark, tmp_path / "matched", "tx_id", "order_id", "pay_channel"
    ) == [("a", 1, "card")]
    assert read_output_rows(
        spark, tmp_path / "unmatched_pays", "tx_id", "pay_ts", "receipt_ts"
    ) == [("b", 10, None)]
    assert read_output_rows(
        spark, tmp_path / "unmatched_receipts", "tx_id", "pay_ts", "receipt_ts"
    ) == [("b", None, 16)]
    assert read_output_rows(spark, tmp_path / "quarantine", "feed", "line") == [
        ("order", "bad"),
        ("receipt", "?"),
    ]
    confirmed_df = orders.confirm_payments(
        spark, orders_location, receipts_location, str(tmp_path), after=6 * SECOND
    )
    assert collect_sorted_rows(confirmed_df, "tx_id") == [("a",), ("b",)]


def test_new_snapshot_overwrites_user_lookup(spark, tmp_path):
    location = create_database_table(
        spark, "seq BIGINT, user_name VARCHAR(9), age INT, user_key VARCHAR(9)"
    )
    table = DatabaseTable.at(spark, location)
    table.execute(
        [
            f"INSERT INTO {table.name} VALUES (1, 'old', 9, 'k'), (2, NULL, NULL, 'k'), (3, 'bo', 4, 'gone')"
        ]
    )
    lookup_df = users.snapshot_users(spark, location, str(tmp_path))
    assert collect_sorted_rows(lookup_df, "user_key", "user_json") == [
        ("gone", '{"name":"bo","age":4}'),
        ("k", '{"age":0}'),
    ]
    table.execute([f"DELETE FROM {table.name} WHERE seq = 3"])
    assert collect_sorted_rows(
        users.snapshot_users(spark, location, str(tmp_path)), "user_key"
    ) == [("k",)]


def test_score_lookup_is_retained_when_source_table_is_dropped(spark, tmp_path):
    location = create_database_table(
        spark, "student_id BIGINT, student_name VARCHAR(9), score INT, is_delete INT"
    )
    table = DatabaseTable.at(spark, location)
    table.append(
        create_df(
            spark, tables.STUDENT_SCORES.schema, [(1, "bo", 70, 0), (2, "bo", 80, 1)]
        )
    )
    assert collect_sorted_rows(
        users.refresh_scores(spark, location, str(tmp_path), once=True)
    ) == [("bo", 1, 70)]
    table.execute([f"DROP TABLE {table.name}"])
    assert collect_sorted_rows(
        users.refresh_scores(spark, location, str(tmp_path), once=True)
    ) == [("bo", 1, 70)]


def test_user_records_are_upserted_into_database(spark, tmp_path):
    target = create_database_table(spark, "user_name VARCHAR(9) PRIMARY KEY, age INT")
    DatabaseTable.at(spark, target).append(
        create_df(spark, users.USER_TABLE_SCHEMA, [("ann", 1), ("bo", 2)])
    )
    payloads = [
        '{"username":"bo","age":8}',
        '{"username":"bo"}',
        '{"username":"cy","age":3}',
        '{"username":"ann"',
    ]
    broker = str(tmp_path / "messages.parquet")
    messages = [
        (seq, 0, seq, None, payload, 0, "user_updates")
        for seq, payload in enumerate(payloads)
    ]
    write_table(tables.TOPIC_MESSAGES, messages * 2, broker)
    merged_rows = collect_sorted_rows(
        users.upsert_users(spark, broker, str(tmp_path), target=target)
    )
    assert merged_rows == [
        ("ann", 1, "kept"),
        ("bo", None, "updated"),
        ("cy", 3, "inserted"),
    ]
    rerun_df = users.upsert_users(spark, broker, str(tmp_path), target=target)
    assert collect_sorted_rows(rerun_df, "user_name", "age") == [
        row[:2] for row in merged_rows
    ]
    assert read_output_rows(spark, tmp_path / "rejected_updates", "seq", "reason") == [
        (3, "not_an_object")
    ]


def test_watermark_is_tracked_per_collector_file(spark, tmp_path):
    files = {
        "login-0-a.txt": ["1,ip,fail,10", "1,ip,fail,12", "2,ip,success,3000"],
        "login-0-b.txt": ["1,ip,fail,11", "3,ip,success,3001", "4,ip,fail,20"],
    }
    warnings_df = logins.warn_failure_runs(
        spark, write_text_files(tmp_path, files), str(tmp_path)
    )
    assert collect_sorted_rows(warnings_df, "first_fail_ts", "last_fail_ts") == [
        (10, 12)
    ]
    assert read_output_rows(spark, tmp_path / "late_logins", "user_id", "ts") == [
        (4, 20)
    ]

    log_lines = [
        f"192.0.2.1,-,-,01/01/1970:00:{minute}:00,+0000,GET,/"
        for minute in ("00", "59")
    ]
    logs_location = write_text_files(
        tmp_path / "logs", {"a.txt": log_lines, "b.txt": log_lines}
    )
    ranking_df = traffic.rank_pages(
        spark, logs_location, str(tmp_path), windows=SlidingWindows(MINUTE, MINUTE)
    )
    assert collect_sorted_rows(ranking_df, "window_end", "cnt") == [(60, 2), (3600, 2)]


def test_distinct_visitor_counts_accumulate_across_batches(spark, tmp_path):
    first_batch = write_text_files(
        tmp_path / "first",
        {"a.txt": [f"{user},1,1,pv,5" for user in (1, 2, 3)] + ["1,1,1,pv,3600"]},
    )
    second_batch = write_text_files(
        tmp_path / "second", {"b.txt": ["3,1,1,pv,6", "4,1,1,pv,7"]}
    )
    counts = [
        collect_sorted_rows(traffic.count_visitors(spark, location, str(tmp_path)))
        for location in (first_batch, second_batch, first_batch)
    ]
    assert counts == [
        [(3600, 3), (7200, 1)],
        [(3600, 4), (7200, 1)],
        [(3600, 4), (7200, 1)],
    ]


def test_visitor_file_report_survives_crash_before_bitmaps_are_saved(
    spark, tmp_path, monkeypatch
):
    def ingest_files(files):
        location = write_text_files(
            tmp_path,
            {
                name: [f"{user},1,1,pv,5" for user in user_ids]
                for name, user_ids in files.items()
            },
        )
        return [
            row[2:]
            for row in collect_sorted_rows(
                traffic.add_visitor_files(spark, location, str(tmp_path))
            )
        ]

    with monkeypatch.context() as patch:
        patch.setattr(traffic._VisitorBitmapStore, "save", lambda *_: None)
        assert ingest_files({"b.txt": [1, 2], "c.txt": [2]}) == [(2, 2), (0, 2)]
    assert (
        ingest_files({"a.txt": [2, 3]}) == ingest_files({}) == [(1, 3), (2, 2), (0, 2)]
    )
    assert collect_sorted_rows(read_store(spark, str(tmp_path / "visitors"))) == [
        (3600, 3)
    ]


def test_lifetime_click_cap_spans_days_and_runs_and_warns_once(spark, tmp_path):
    def run_job(run_no, *days):
        location = write_text_files(
            tmp_path / str(run_no),
            {"a.txt": [f"1,9,north,town,{day * 86400}" for day in days]},
        )
        return collect_sorted_rows(
            ads.cap_clicks_for_good(spark, location, str(tmp_path), run_no, limit=2)
        )

    assert run_job(1, 9) == []
    assert run_job(3, 5, 1) == [(1, 9, 3, 86400, 1, "click over2")]
    assert run_job(4, 7) == run_job(3, 5, 1) == [(1, 9, 3, 86400, 2, "click over2")]
    assert read_output_rows(spark, tmp_path / "passed", "run_no", "ts") == [
        (1, 9 * 86400),
        (3, 5 * 86400),
    ]
    assert read_output_rows(spark, tmp_path / "warnings", "run_no", "ts") == [
        (3, 86400)
    ]
    with pytest.raises(ValueError, match="at least 5"):
        run_job(2, 0)


def test_snapshot_users_maps_plain_table_columns_by_position(spark, tmp_path):
    location = create_database_table(spark, "called VARCHAR(9), years INT, id BIGINT")
    DatabaseTable.at(spark, location).execute(
        ["INSERT INTO entries VALUES ('bo', 4, 17)"]
    )
    users.snapshot_users(spark, location, str(tmp_path))
    assert collect_sorted_rows(read_store(spark, str(tmp_path / "user_lookup"))) == [
        ("17", "bo", 4, '{"name":"bo","age":4}')
    ]


def test_upsert_writes_no_report_on_constraint_violation(spark, tmp_path):
    target = create_database_table(
        spark, "user_name VARCHAR(9), age INT CHECK (age < 200)"
    )
    broker = str(tmp_path / "messages.parquet")
    write_table(
        tables.TOPIC_MESSAGES,
        [(0, 0, 0, None, '{"username":"bo","age":999}', 0, "user_updates")],
        broker,
    )
    with pytest.raises(Py4JJavaError, match="check constraint"):
        users.upsert_users(spark, broker, str(tmp_path), target=target)
    assert not (tmp_path / "merged_names").exists()


def test_show_prints_all_alerts(spark, tmp_path, capsys):
    location = write_text_files(
        tmp_path,
        {"a.txt": [f"{user},ip,fail,{ts}" for user in range(50) for ts in (1, 2)]},
    )
    logins.warn_failure_pairs(spark, location, str(tmp_path), show=True)
    assert capsys.readouterr().out.count("login fail  2 times") == 50
