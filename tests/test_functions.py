"""Tests for column expressions: time arithmetic, strict parsing and hashing."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions import text
from footfall.functions.hashing import bitmap_offset
from footfall.functions.numbers import floor_div
from footfall.functions.time import HOUR, local_day, utc_text, window_end
from footfall.plans.users import validate_updates
from tests.support import create_df, collect_sorted_rows, setting


def evaluate(spark, sql_type, values, expression):
    df = create_df(spark, f"place int, value {sql_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("place", expression(F.col("value")).alias("result"))
        )
    ]


def test_floor_division_is_exact_and_rounds_down(spark):
    values = [7, -7, 0, -1, 2**63 - 1, -(2**62) - 1]
    assert evaluate(spark, "bigint", values, lambda value: floor_div(value, 3)) == [
        value // 3 for value in values
    ]


def test_window_is_start_inclusive_and_end_exclusive(spark):
    window_ends = evaluate(
        spark,
        "timestamp",
        [-0.000001, 0, 3599.999999, 3600],
        lambda ts: window_end(ts, HOUR),
    )
    assert window_ends == [0, 3600, 3600, 7200]


def test_local_day_starts_at_16_utc(spark):
    assert evaluate(spark, "timestamp", [57599, 57600], local_day) == [
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_utc_text_formats_time_in_session_time_zone_dst_gap(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, tzinfo=UTC).timestamp()
    assert evaluate(spark, "timestamp", [dst_gap_ts + 0.5], utc_text) == [
        "2025-03-09 02:30:00"
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            text.parse_bigint,
            {
                "+5": 5,
                "-0": 0,
                "0" * 30 + "7": 7,
                str(2**63 - 1): 2**63 - 1,
                str(-(2**63)): -(2**63),
            },
            ["", "+", " 5", "5 ", "5\n", "5.0", "1e3", "٥", "--5", str(2**63)],
        ),
        (
            text.parse_int,
            {str(2**31 - 1): 2**31 - 1, str(-(2**31)): -(2**31)},
            [str(2**31)],
        ),
        (
            text.parse_epoch_seconds,
            {"0": 0, "9999999999": 9999999999},
            ["", "+1", "-1", "17415288000", "1\n"],
        ),
        (
            text.parse_log_time,
            {
                "01/01/1970:00:00:00": 0,
                "29/02/2024:23:59:59": 1709251199,
                "09/03/2025:02:30:00": 1741487400,
            },
            [
                "29/02/2025:00:00:00",
                "00/01/2025:00:00:00",
                "01/13/2025:00:00:00",
                "01/01/2025:24:00:00",
            ]
            + [
                "01/01/2025:00:00:60",
                "1/1/2025:00:00:00",
                "31/12/1969:23:59:59",
                "01/01/3000:00:00:00",
            ],
        ),
    ],
)
def test_parsing_is_strict(spark, ansi, parse, accepted, refused):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        results = evaluate(spark, "string", [*accepted, *refused], parse)
    assert results == [*accepted.values(), *[None] * len(refused)]


@pytest.mark.parametrize(
    ("bits", "multiplier"), [(2**29, 61), (1000, 7), (1, 61), (2**52, 2**40 + 1)]
)
def test_bitmap_offset_matches_reference_polynomial_hash(spark, bits, multiplier):
    def compute_expected_offset(user_id):
        offset = 0
        for character in str(user_id):
            offset = (offset * multiplier + ord(character)) % bits
        return offset

    user_ids = [0, 9, 10, -7, -10, 521564, 10**18, 2**63 - 1, -(2**63)]
    offsets = evaluate(
        spark,
        "bigint",
        user_ids,
        lambda user_id: bitmap_offset(user_id, bits, multiplier),
    )
    assert offsets == [compute_expected_offset(user_id) for user_id in user_ids]


def test_known_bitmap_offsets(spark):
    assert evaluate(spark, "bigint", [521564, 2**63 - 1, -7], bitmap_offset) == [
        370062023,
        206843804,
        2800,
    ]


def test_user_update_validation_is_strict(spark):
    # Synthetic payloads, most of them deliberately malformed.
    expected_reasons = {
        '{"username": "a", "age": -2147483648}': None,
        ' {"age": null, "username": "\\u00e9", "x": {"age": "y"}, "x": 2}\n': None,
        '{"username": "a"}': None,
        '{"username": "a", "age": 2147483648}': "bad_age",
        '{"username": "a", "age": 3.0}': "bad_age",
        '{"username": "a", "age": 1e1}': "bad_age",
        '{"username": "a", "age": "3"}': "bad_age",
        '{"username": "a", "age": true}': "bad_age",
        '{"username": ""}': "bad_username",
        '{"username": 5}': "bad_username",
        '{"Username": "a"}': "bad_username",
        '{"username": "a"': "not_an_object",
        '{"username": "a"} x': "not_an_object",
        '{"username": "a"}]': "not_an_object",
        '{"username": "a"}, {"username": "b"}': "not_an_object",
        '[{"username": "a"}]': "not_an_object",
        "{'username': 'a'}": "not_an_object",
        "null": "not_an_object",
        "": "not_an_object",
        None: "not_an_object",
    }
    validated_df = validate_updates(
        create_df(
            spark, "seq bigint, payload string", list(enumerate(expected_reasons))
        )
    )
    assert (
        dict(collect_sorted_rows(validated_df, "payload", "reason")) == expected_reasons
    )
    assert collect_sorted_rows(
        validated_df.filter("reason IS NULL"), "user_name", "age"
    ) == [("a", -(2**31)), ("a", None), ("é", None)]
