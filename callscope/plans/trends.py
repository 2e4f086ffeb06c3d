"""Trend and incident jobs over the call table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.operators import incidents as I
from callscope.operators import trends as TR
from callscope.plans.common import calls


def sentiment_over_time(spark: SparkSession, root: str, period: str = "week",
                        config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return TR.sentiment_over_time(calls(spark, root, config), period)


def sentiment_trend_pivot(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return TR.sentiment_trend_pivot(TR.sentiment_over_time(calls(spark, root, config), "week"))


def incident_calls(spark: SparkSession, root: str, pattern: str = DEFAULT_CONFIG.incident_pattern,
                   config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return I.incident_calls(calls(spark, root, config), pattern)


def incident_span(spark: SparkSession, root: str, pattern: str = DEFAULT_CONFIG.incident_pattern,
                  config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return I.incident_span(calls(spark, root, config), pattern)


def _window(c: DataFrame, pattern: str, window_days: int) -> DataFrame:
    return I.incident_window(c, pattern, window_days)


def incident_blast_radius(spark: SparkSession, root: str, pattern: str = DEFAULT_CONFIG.incident_pattern,
                          window_days: int = DEFAULT_CONFIG.incident_window_days,
                          config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    c = calls(spark, root, config)
    return I.incident_blast_radius(c, _window(c, pattern, window_days))


def incident_affected_accounts(spark: SparkSession, root: str, pattern: str = DEFAULT_CONFIG.incident_pattern,
                               window_days: int = DEFAULT_CONFIG.incident_window_days,
                               config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    c = calls(spark, root, config)
    return I.incident_affected_accounts(c, _window(c, pattern, window_days))


def incident_sentiment_shift(spark: SparkSession, root: str, pattern: str = DEFAULT_CONFIG.incident_pattern,
                             window_days: int = DEFAULT_CONFIG.incident_window_days,
                             config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    c = calls(spark, root, config)
    return I.incident_sentiment_shift(c, _window(c, pattern, window_days))
