"""Stream-stream interval joins."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import interval_join
from footfall.streaming.runtime import EVENT_TIME


def stream_interval_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    time_cols: tuple[str, str],
    lower: timedelta,
    upper: timedelta,
) -> DataFrame:
    """Apply `interval_join` to two watermarked streams, keeping the left stream's event time.

    Spark only evicts expired join state if the bounds are expressed as intervals between the two
    watermarked columns, so the range condition is repeated in that form.
    """
    left_time = F.col(EVENT_TIME)
    right_time = F.col("_right_time")
    joined_df = interval_join(
        left,
        right.withColumnRenamed(EVENT_TIME, "_right_time"),
        join_key,
        time_cols,
        lower,
        upper,
    )
    return joined_df.filter(
        right_time.between(left_time + F.lit(lower), left_time + F.lit(upper))
    ).drop("_right_time")
