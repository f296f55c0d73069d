"""Select the top N rows per group or the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order`, with a 1-based `rank` column.

    Spark applies the limit on the map side as well (`WindowGroupLimit`), so a hot group sends at
    most `n` rows per input partition through the shuffle.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("rank") <= n).withColumn(
        "rank", F.col("rank").cast("bigint")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order`. Partial aggregation reduces the data before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)
