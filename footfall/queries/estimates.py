"""Approximate queries based on sketches or models, which have no exact reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.traffic import roll_up_visitors
from footfall.models import (
    click_fraud,
    forecast,
    login_anomalies,
    propensity,
    recommendations,
    segments,
)
from footfall.plans import sketches
from footfall.queries.replay import REPLAY_OPTIONS
from footfall.sources import tables
from footfall.storage import create_scratch_path
from footfall.streaming.traffic import stream_rolling_visitors


def approx_rolling_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors over the trailing 24 hours, every hour, from the behaviour stream."""
    return stream_rolling_visitors(
        spark,
        tables.USER_BEHAVIORS.path(data_dir),
        create_scratch_path(spark),
        **REPLAY_OPTIONS
    )


def approx_visitor_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors by day, by category, by both and overall, from stored sketches."""
    return roll_up_visitors(
        spark, tables.USER_BEHAVIORS.path(data_dir), create_scratch_path(spark)
    )


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pages that receive at least one percent of an hour's requests."""
    return sketches.heavy_hitter_pages(tables.WEB_REQUESTS.load(spark, data_dir))


def approx_pay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of order-to-payment latency, to help evaluate the payment timeout."""
    return sketches.payment_latency_percentiles(
        tables.ORDER_EVENTS.load(spark, data_dir)
    )


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the combined reach and user overlap of each pair of marketing channels."""
    return sketches.channel_overlap(tables.MARKETING_EVENTS.load(spark, data_dir))


def click_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ad click for fraud, including fraud that stays under the daily cap."""
    return click_fraud.score_clicks(tables.AD_CLICKS.load(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's probability of buying in the next two days, alongside the actual outcome."""
    return propensity.purchase_propensity(tables.USER_BEHAVIORS.load(spark, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten items each user has not yet viewed, ranked best first."""
    return recommendations.recommend_items(tables.USER_BEHAVIORS.load(spark, data_dir))


def visitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by their view, cart, favourite and purchase activity."""
    return segments.visitor_segments(tables.USER_BEHAVIORS.load(spark, data_dir))


def page_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly page views per category one day ahead, alongside the actual values."""
    return forecast.forecast_page_views(tables.USER_BEHAVIORS.load(spark, data_dir))


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each login by its deviation from the account's usual IP addresses, login hours and failures."""
    return login_anomalies.score_logins(tables.LOGIN_EVENTS.load(spark, data_dir))
