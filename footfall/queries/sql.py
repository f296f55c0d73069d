"""Shared DuckDB SQL fragments for the reference statements that accompany the queries.

Within a statement, `t` is a row's event time in epoch microseconds. Output timestamps are in UTC.
"""

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def micros_to_timestamp(micros: str) -> str:
    return f"make_timestamp(({micros})::BIGINT)"


def floor_to_interval(interval: int, time_expr: str = "t") -> str:
    return f"({time_expr} - ({time_expr} % {interval} + {interval}) % {interval})"


def window_end(size: int, time_expr: str = "t") -> str:
    return micros_to_timestamp(f"{floor_to_interval(size, time_expr)} + {size}")


def explode_window_ends(size: int, slide: int) -> str:
    """Build an expression that explodes a row into the end times (epoch microseconds) of its sliding windows."""
    return f"{floor_to_interval(slide)} + unnest(range({slide}, {size} + 1, {slide}))"


def timed(table: str, *required_cols: str) -> str:
    """Build a subquery that drops rows with a null in `ts` or any of `required_cols`, and replaces `ts` with `t`."""
    not_null_condition = " AND ".join(
        f"{name} IS NOT NULL" for name in ("ts", *required_cols)
    )
    return f"(SELECT * EXCLUDE (ts), epoch_us(ts) AS t FROM {table} WHERE {not_null_condition})"


def top(
    counts_sql: str, partition_cols: str, tiebreaker: str, n: int, by: str = "cnt"
) -> str:
    """Build a subquery for the top `n` rows per partition, ordered by `by` descending, with a `rank` column."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition_cols} ORDER BY {by} DESC, {tiebreaker}) AS rank
    FROM {counts_sql} QUALIFY rank <= {n})"""


TS = micros_to_timestamp("t")
HOUR_END = window_end(HOUR)
LOCAL_DAY = f"{micros_to_timestamp(f't + {8 * HOUR}')}::DATE"
MAX_PRIOR_EVENT_TIME = (
    "max(t) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def _parse_integer_sql(index: int, sql_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '[+-]?[0-9]+') THEN TRY_CAST(f[{index}] AS {sql_type}) END"


def _parse_epoch_sql(index: int) -> str:
    return f"CASE WHEN regexp_full_match(f[{index}], '[0-9]{{1,10}}') THEN f[{index}]::BIGINT * {SECOND} END"


_LOG_TIME = "try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')"

# All raw lines with their fields `f`, event time `t` and rejection `reason` (null for valid lines).
VALIDATED_LINES = f"""(
    SELECT *, CASE
        WHEN width IS NULL THEN 'unknown_feed'
        WHEN len(f) < width THEN 'too_few_fields'
        WHEN feed IN ('behavior', 'login', 'order', 'ad_click') AND {_parse_integer_sql(1)} IS NULL THEN 'bad_id'
        WHEN feed IN ('behavior', 'ad_click') AND {_parse_integer_sql(2)} IS NULL THEN 'bad_id'
        WHEN feed = 'behavior' AND {_parse_integer_sql(3, "INTEGER")} IS NULL THEN 'bad_id'
        WHEN t IS NULL THEN 'bad_time'
        WHEN feed = 'web_log' AND f[7] = '' THEN 'empty_url' END AS reason
    FROM (
        SELECT *,
            CASE feed WHEN 'behavior' THEN 5 WHEN 'web_log' THEN 7 WHEN 'login' THEN 4
                WHEN 'order' THEN 4 WHEN 'receipt' THEN 3 WHEN 'ad_click' THEN 5 END AS width,
            CASE WHEN feed IN ('behavior', 'ad_click') THEN {_parse_epoch_sql(5)}
                WHEN feed IN ('login', 'order') THEN {_parse_epoch_sql(4)}
                WHEN feed = 'receipt' THEN {_parse_epoch_sql(3)}
                WHEN strftime({_LOG_TIME}, '%d/%m/%Y:%H:%M:%S') = f[4]
                    AND year({_LOG_TIME}) BETWEEN 1970 AND 2999 THEN epoch_us({_LOG_TIME}) END AS t
        FROM (SELECT *, string_split(line, ',') AS f FROM feed_lines)))"""


def _parsed_feed_sql(feed_name: str, columns: str) -> str:
    return f"(SELECT seq, {columns}, t FROM {VALIDATED_LINES} WHERE feed = '{feed_name}' AND reason IS NULL)"


BEHAVIOR_LINES = _parsed_feed_sql(
    "behavior",
    f"{_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS item_id, {_parse_integer_sql(3, 'INTEGER')} AS category_id, f[4] AS behavior",
)
BEHAVIOR_FILE_LINES = _parsed_feed_sql(
    "behavior", f"file_name, {_parse_integer_sql(1)} AS user_id, f[4] AS behavior"
)
WEB_LOG_LINES = _parsed_feed_sql(
    "web_log", "f[1] AS ip, f[2] AS user_id, f[6] AS http_method, f[7] AS url"
)
LOGIN_LINES = _parsed_feed_sql(
    "login", f"{_parse_integer_sql(1)} AS user_id, f[2] AS ip, f[3] AS login_state"
)
ORDER_LINES = _parsed_feed_sql(
    "order", f"{_parse_integer_sql(1)} AS order_id, f[2] AS event_type, f[3] AS tx_id"
)
RECEIPT_LINES = _parsed_feed_sql("receipt", "f[1] AS tx_id, f[2] AS pay_channel")
AD_CLICK_LINES = _parsed_feed_sql(
    "ad_click",
    f"{_parse_integer_sql(1)} AS user_id, {_parse_integer_sql(2)} AS ad_id, f[3] AS province, f[4] AS city",
)

# User snapshots deduplicated per poll and user key, and a predicate that selects the latest poll.
USER_RECORDS = """(
    SELECT * FROM user_snapshots WHERE user_key IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY polled_at, user_key))"""
IS_LATEST_POLL = "polled_at = (SELECT max(polled_at) FROM user_snapshots)"
