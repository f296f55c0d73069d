"""A small e-commerce dataset whose tables are full of edge-case rows.

All data is synthetic, including the names, the addresses, and the deliberately malformed lines and
payloads. Keys are skewed: one hot key accounts for at least a third of each table. Timestamps are dense
and often tied, gaps fall exactly on the rule thresholds, and a few events predate the Unix epoch.
"""

import json
import os
import random
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

import pyarrow.parquet as pq

from footfall.sources import tables
from footfall.sources.tables import Table
from tests.support import create_arrow_table

# Two minutes before midnight in UTC+8.
START = int(datetime(2025, 3, 7, 15, 58, tzinfo=UTC).timestamp())

# Maximum lateness of an out-of-order event, in seconds.
MAX_LAG = 900

USERS = [7, 7, 7, 7, 1, 2, 3, -7, 930010, 4592409, 2**63 - 1, -(2**63)]
IP_ADDRESSES = ["192.0.2.1"] * 4 + ["192.0.2.2", "192.0.2.2 ", "2001:db8::1", ""]
URLS = (
    ["/"] * 9
    + [f"/p/{n}" for n in range(9)]
    + ["", "/a.css", "/a.CSS", "/a.js?v=1", "/a.png\n", "/｡", "/𐐀"]
)
TRANSACTIONS = ["pending"] * 4 + ["t1", "t2", "t3", "T1", "t1 ", "null", ""]
PROVIDERS = ["coinpouch", "cardnet", "Cardnet", ""]
NAMES = ["guest"] * 5 + [
    "ann",
    "Ann",
    "ann ",
    "",
    'q"uo\\te',
    "café",
    "café",
    "小猫",
    "bo",
]
USER_KEYS = ["7", "7", "7", "1", "2", "-7", " 1", "+7", "", "930010"]

MALFORMED_FIELDS = [
    "",
    " 5",
    "5 ",
    "+5",
    "-5",
    "005",
    "5.0",
    "5\n",
    "٥",
    "null",
    '"5"',
    f"+{2**31}",
    str(2**63),
]
MALFORMED_TIMESTAMPS = [
    "32/03/2025:00:00:00",
    "29/02/2025:00:00:00",
    "29/02/2024:23:59:59",
    "07/03/2025:24:00:00",
]
MALFORMED_TIMESTAMPS += [
    "07/03/2025:00:00:60",
    "7/3/2025:0:0:0",
    "31/12/1969:23:59:59",
    "01/01/3000:00:00:00",
]
MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '{"username":"ann"',
    '{"username":"ann"} x',
    "{'username':'ann'}",
    '{"age":3}',
]
MALFORMED_PAYLOADS += [
    '[{"username":"ann"}]',
    '{"username":5}',
    '{"username":"bo","age":1e1}',
    '{"username":"new"}',
]


def write_table(table: Table, rows: Sequence[Sequence], path: str) -> None:
    """Write rows to a single Parquet file. Timestamps are given in epoch seconds."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(create_arrow_table(table.schema, rows), path)


def build_edge_case_dataset(seed: int = 1) -> dict[Table, list[tuple]]:
    """Return the rows of every table in arrival order."""
    rng = random.Random(seed)
    choice = rng.choice
    timeline = _generate_timeline(rng, 700)

    def make_events(*field_values: Sequence) -> list[tuple]:
        return _generate_events(
            rng, timeline, lambda: [choice(values) for values in field_values]
        )

    behaviors = make_events(
        USERS,
        [1, 1, 1, *range(-2, 12)],
        [1, 1, 2, 3],
        ["pv"] * 6 + ["cart", "fav", "buy", "PV", ""],
    )
    requests = make_events(
        IP_ADDRESSES, ["-", "7"], ["GET"] * 8 + ["POST", "get"], URLS
    )
    logins = make_events(
        USERS, IP_ADDRESSES, ["fail"] * 7 + ["success", "success", "FAIL", "locked"]
    )
    orders = make_events(
        [5] * 8 + list(range(-1, 12)),
        ["create"] * 4 + ["pay"] * 3 + ["cancel", "Pay"],
        TRANSACTIONS,
    )
    receipts = make_events(TRANSACTIONS, PROVIDERS)
    clicks = make_events(
        [7] * 8 + USERS,
        [1, 1, 1, 1, 2, 3, 4],
        ["north", "north", "North", "", "南"],
        ["town"],
        [0, 1, 2],
    )
    stages = ["CLICK", "CLICK", "DOWNLOAD", "INSTALL", "UNINSTALL", "uninstall"]
    marketing_events = make_events(
        [*USERS, *range(10, 30)], stages, ["store", "store", "chat", "Chat", "", "街"]
    )
    arrival_times = sorted(time + choice([0, 0, 0.001, 0.999]) for time in timeline)
    ages = [30, 30, 30, 0, -1, 31, None]
    return {
        tables.USER_BEHAVIORS: behaviors,
        tables.WEB_REQUESTS: requests,
        tables.LOGIN_EVENTS: logins,
        tables.ORDER_EVENTS: orders,
        tables.PAY_RECEIPTS: receipts,
        tables.AD_CLICKS: clicks,
        tables.MARKETING_EVENTS: [
            (*event, arrival_time)
            for event, arrival_time in zip(marketing_events, arrival_times)
        ],
        tables.PERSON_EVENTS: [
            (n, choice(ages), choice([*NAMES, None]), time)
            for n, time in enumerate(arrival_times)
        ],
        tables.FEED_LINES: _generate_feed_lines(
            rng, behaviors, requests, logins, orders, receipts, clicks
        ),
        tables.TOPIC_MESSAGES: _generate_messages(rng, arrival_times),
        tables.USER_SNAPSHOTS: [
            (
                n,
                timeline[100 + n // 12 * 150],
                choice([*NAMES, None]),
                choice(ages),
                choice([*USER_KEYS, None]),
            )
            for n in range(48)
        ],
        tables.STUDENT_SCORES: [
            (
                n,
                choice([*NAMES, None]),
                choice([0, 55, 100, None]),
                choice([0, 0, 1, 2, None]),
            )
            for n in range(30)
        ],
    }


def _generate_timeline(rng: random.Random, length: int) -> list[int]:
    times = [-90_000, -3601, -3, -1, -1, 0, 0, 1, START]
    while len(times) < length:
        is_gap = rng.random() < 0.05
        steps = (
            [14, 15, 60, 899, 900, 1799, 1800, 3600, 20_000, 86_400]
            if is_gap
            else [0, 0, 0, 1, 1, 2, 3, 5]
        )
        times.append(times[-1] + rng.choice(steps))
    return times


def _generate_events(
    rng: random.Random, timeline: list[int], sample_fields: Callable[[], list]
) -> list[tuple]:
    """Generate rows of `seq`, sampled fields and `ts`, including late events, nulls and duplicates."""
    rows = []
    for i, time in enumerate(timeline):
        seq = i * 1000 + rng.randrange(1000) - 5000
        is_late = time > START + MAX_LAG and rng.random() < 0.15
        values = [
            *sample_fields(),
            time
            - (
                rng.choice([0.5, 1, 3, 4, 60, 61, 125, 719, 720, MAX_LAG])
                if is_late
                else 0
            ),
        ]
        if rows and time == timeline[i - 1] and rng.random() < 0.15:
            values = rows[-1][1:]
        rows.append(
            (seq, *[None if rng.random() < 0.02 else value for value in values])
        )
    return rows


def _generate_feed_lines(
    rng: random.Random, behaviors, requests, logins, orders, receipts, clicks
) -> list[tuple]:
    """Serialise the events as raw feed lines, corrupting about one in six."""

    def format_log_time(time: float) -> str:
        return datetime.fromtimestamp(int(time), UTC).strftime("%d/%m/%Y:%H:%M:%S")

    rows_by_feed = {
        "behavior": behaviors,
        "login": logins,
        "order": orders,
        "receipt": receipts,
        "ad_click": [(*click[:5], click[6]) for click in clicks],
    }
    records = [
        (seq, feed, [*rest, int(ts or 0)])
        for feed, rows in rows_by_feed.items()
        for seq, *rest, ts in rows
    ]
    for seq, ip, user, method, url, ts in requests:
        records.append(
            (seq, "web_log", [ip, user, "-", format_log_time(ts or 0), "", method, url])
        )
    lines = []
    for seq, (_, feed, fields) in enumerate(
        sorted(records, key=lambda record: record[:2])
    ):
        file_index = seq // 1000
        corruption_sample = rng.random() if file_index % 2 else 1
        if corruption_sample < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
        elif corruption_sample < 0.25:
            fields = fields[: rng.randrange(len(fields))]
        elif corruption_sample < 0.3:
            fields += ["extra"] * 9
        elif corruption_sample < 0.32:
            feed = rng.choice(["", "Login", "a/b=c"])
        elif corruption_sample < 0.5 and feed == "web_log":
            fields[3] = rng.choice(MALFORMED_TIMESTAMPS)
        lines.append((seq, feed, f"part-{file_index}.txt", ",".join(map(str, fields))))
    return lines


def _generate_messages(rng: random.Random, arrival_times: list[float]) -> list[tuple]:
    """Generate messages on four topics, some of which are redelivered shortly afterwards."""
    messages = []
    for seq, time in enumerate(arrival_times):
        topic = rng.choice(
            ["lookup_app", "lookup_web", "user_updates", "user_updates", "heartbeat"]
        )
        if topic != "user_updates":
            payload = rng.choice([*USER_KEYS, "猫", None])
        elif rng.random() < 0.3:
            payload = rng.choice([*MALFORMED_PAYLOADS, None])
        else:
            age = rng.choice([seq, seq, -seq, None, 2**31 - 1, 2**31, 30.0, "30", True])
            payload = json.dumps(
                {
                    "note": [{"age": 1}],
                    "username": rng.choice([*NAMES, None]),
                    "age": age,
                }
            )
        messages.append((seq, seq % 2, seq * 3, None, payload, time, topic))
        if rng.random() < 0.1:
            messages.append(rng.choice(messages[-50:]))
    return messages
