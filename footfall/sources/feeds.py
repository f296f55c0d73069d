"""Record layouts for the six raw feeds, and parsing of their lines into typed rows.

Lines are split on every comma, with no quote handling or trimming, and extra trailing fields are
ignored. Text fields are preserved verbatim, so an empty field is an empty string, never null.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.evaluation import with_pushdown_barrier
from footfall.functions.text import (
    parse_bigint,
    parse_epoch_seconds,
    parse_int,
    parse_log_time,
)

UNKNOWN_FEED = "unknown_feed"
TOO_FEW_FIELDS = "too_few_fields"

LINE_COLUMNS = ("seq", "feed", "file_name", "line")
REJECTED_SCHEMA = (
    "seq bigint, feed string, file_name string, line string, reason string"
)


@dataclass(frozen=True)
class FieldType:
    """A field's SQL type, its parser, and the rejection reason to use if the parser returns null."""

    sql_type: str
    parse: Callable[[Column], Column]
    fault: str | None = None


TEXT = FieldType("string", lambda text: text)
URL = FieldType("string", lambda text: F.when(text != "", text), "empty_url")
BIGINT_ID = FieldType("bigint", parse_bigint, "bad_id")
INT_ID = FieldType("int", parse_int, "bad_id")
EPOCH = FieldType("timestamp", parse_epoch_seconds, "bad_time")
LOG_TIME = FieldType("timestamp", parse_log_time, "bad_time")


@dataclass(frozen=True)
class Feed:
    """A feed's name and its fields in positional order. Fields with a type of None are skipped."""

    name: str
    layout: Mapping[str, FieldType | None]

    def typed_fields(self) -> list[tuple[int, str, FieldType]]:
        """Return the index, name and type of each parsed field."""
        return [
            (index, name, dtype)
            for index, (name, dtype) in enumerate(self.layout.items())
            if dtype
        ]

    @property
    def columns(self) -> list[str]:
        return [name for _, name, _ in self.typed_fields()]

    @property
    def schema(self) -> str:
        """The DDL schema of the feed's parsed rows."""
        return ", ".join(
            [
                "seq bigint",
                *[f"{name} {dtype.sql_type}" for _, name, dtype in self.typed_fields()],
            ]
        )

    def check(self, lines: DataFrame) -> DataFrame:
        """Parse this feed's lines, adding the first validation error as `reason`. `line` is null for valid rows."""
        parsed_cols = [
            dtype.parse(F.get("fields", index)).alias(name)
            for index, name, dtype in self.typed_fields()
        ]
        reason = F.when(F.array_size("fields") < len(self.layout), TOO_FEW_FIELDS)
        for _, name, dtype in self.typed_fields():
            if dtype.fault:
                reason = reason.when(F.col(name).isNull(), dtype.fault)
        split = _split_fields(lines.filter(F.col("feed") == self.name))
        parsed = split.select(
            "*", with_pushdown_barrier(F.struct(*parsed_cols)).alias("typed")
        ).select("*", "typed.*")
        checked = parsed.withColumn("reason", reason).drop("fields", "typed")
        return checked.withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.col("line"))
        )

    def parse(self, lines: DataFrame, *extra_columns: str) -> DataFrame:
        """Parse this feed's valid lines into typed rows, passing through `extra_columns` from the input."""
        return self.accepted(self.check(lines), *extra_columns)

    def accepted(self, checked: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the valid typed rows from the output of `check`."""
        return checked.filter(F.col("reason").isNull()).select(
            "seq", *self.columns, *extra_columns
        )


BEHAVIOR = Feed(
    "behavior",
    {
        "user_id": BIGINT_ID,
        "item_id": BIGINT_ID,
        "category_id": INT_ID,
        "behavior": TEXT,
        "ts": EPOCH,
    },
)
WEB_LOG = Feed(
    "web_log",
    {
        "ip": TEXT,
        "user_id": TEXT,
        "unused_1": None,
        "ts": LOG_TIME,
        "unused_2": None,
        "http_method": TEXT,
        "url": URL,
    },
)
LOGIN = Feed(
    "login", {"user_id": BIGINT_ID, "ip": TEXT, "login_state": TEXT, "ts": EPOCH}
)
ORDER = Feed(
    "order", {"order_id": BIGINT_ID, "event_type": TEXT, "tx_id": TEXT, "ts": EPOCH}
)
RECEIPT = Feed("receipt", {"tx_id": TEXT, "pay_channel": TEXT, "ts": EPOCH})
AD_CLICK = Feed(
    "ad_click",
    {
        "user_id": BIGINT_ID,
        "ad_id": BIGINT_ID,
        "province": TEXT,
        "city": TEXT,
        "ts": EPOCH,
    },
)

FEEDS = {
    feed.name: feed for feed in (BEHAVIOR, WEB_LOG, LOGIN, ORDER, RECEIPT, AD_CLICK)
}


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate lines from any feed, adding a rejection `reason` column that is null for valid lines."""
    # Feeds with the same field type at the same index share a single check.
    feeds_by_check = defaultdict(list)
    reason = F.when(~F.col("feed").isin(*FEEDS).eqNullSafe(True), UNKNOWN_FEED)
    for feed in FEEDS.values():
        reason = reason.when(
            (F.col("feed") == feed.name) & (F.array_size("fields") < len(feed.layout)),
            TOO_FEW_FIELDS,
        )
        for index, _, dtype in feed.typed_fields():
            if dtype.fault:
                feeds_by_check[index, dtype].append(feed.name)
    for (index, dtype), feed_names in sorted(
        feeds_by_check.items(), key=lambda item: item[0][0]
    ):
        reason = reason.when(
            F.col("feed").isin(feed_names)
            & dtype.parse(F.get("fields", index)).isNull(),
            dtype.fault,
        )
    return (
        _split_fields(lines)
        .withColumn("reason", with_pushdown_barrier(reason))
        .drop("fields")
    )


def rejected(checked: DataFrame) -> DataFrame:
    """Return the malformed lines from `Feed.check` or `validate_lines`, unmodified and with their `reason`."""
    return checked.filter(F.col("reason").isNotNull()).select(*LINE_COLUMNS, "reason")


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a `fields` array. Anything beyond the widest layout stays in the last element."""
    max_fields = max(len(feed.layout) for feed in FEEDS.values())
    return lines.withColumn(
        "fields",
        with_pushdown_barrier(
            F.split(F.coalesce("line", F.lit("")), ",", max_fields + 1)
        ),
    )
