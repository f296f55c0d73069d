"""Day-ahead forecasts of hourly page views per category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import HOUR, period_number, period_start
from footfall.plans.traffic import views
from footfall.storage import materialise

HOURS_PER_DAY = 24

# Number of views at which a category's own daily seasonality and the site-wide seasonality get equal weight.
SEASONALITY_PRIOR_VIEWS = 20_000


def forecast_page_views(behaviors: DataFrame) -> DataFrame:
    """Return the `forecast` and `actual` views per category for each of the last 24 hours of the data.

    The forecast is the category's average daily views times the hour's average share of a day, both
    estimated from all earlier hours. Low-traffic categories are shrunk towards the site-wide seasonality.
    """
    counts = (
        views(behaviors, "category_id")
        .groupBy("category_id", period_number("ts", HOUR).alias("hour"))
        .count()
    )
    hourly = materialise(counts, "hourly", first=F.min("hour"), last=F.max("hour"))
    cutoff = (hourly.measures["last"] or 0) + 1 - HOURS_PER_DAY
    first_hour = hourly.measures["first"] or 0

    # Map each historical hour to the forecast hour at the same time of day.
    hour = F.col("hour")
    is_history = F.col("hour") < cutoff
    target_hour = cutoff + F.pmod(hour - cutoff, F.lit(HOURS_PER_DAY))
    history_days = F.floor((target_hour - first_hour) / HOURS_PER_DAY)
    observed = hourly.rows.groupBy("category_id", target_hour.alias("hour")).agg(
        F.sum(F.when(~is_history, F.col("count"))).alias("actual"),
        F.sum(F.when(is_history, F.try_divide("count", history_days))).alias("usual"),
        F.bool_or(is_history).alias("has_history"),
    )
    category_daily = (
        observed.filter("has_history")
        .groupBy("category_id")
        .agg(F.sum("usual").alias("daily"))
    )
    site_daily = observed.select(F.sum("usual")).scalar()
    site_hourly = observed.groupBy("hour").agg(F.sum("usual").alias("site_usual"))

    grid = category_daily.withColumn(
        "hour", F.explode(F.sequence(F.lit(cutoff), F.lit(cutoff + HOURS_PER_DAY - 1)))
    )
    hourly_shares = site_hourly.select(
        "hour", F.try_divide("site_usual", site_daily).alias("share")
    )
    filled = (
        grid.join(observed, ["category_id", "hour"], "left")
        .join(F.broadcast(hourly_shares), "hour", "left")
        .fillna(0, ["actual", "usual", "daily", "share"])
    )
    history_views = F.col("daily") * (cutoff - first_hour) / HOURS_PER_DAY
    category_weight = history_views / (history_views + SEASONALITY_PRIOR_VIEWS)
    forecast = category_weight * F.col("usual") + (1 - category_weight) * F.col(
        "daily"
    ) * F.col("share")
    window_end = period_start(hour + 1, HOUR).alias("window_end")
    return filled.select(
        "category_id", window_end, "actual", forecast.alias("forecast")
    )
