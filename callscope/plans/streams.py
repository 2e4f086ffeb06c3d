"""Streaming jobs: incremental call ingestion, weekly sentiment and account alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callscope.session import run_dir
from callscope.sources.tables import table_path
from callscope.streaming import alerts as AL
from callscope.streaming import ingest as ING


def _ingest(spark: SparkSession, root: str, base: str) -> str:
    table = os.path.join(base, "calls")
    q = ING.start_call_ingest(spark, table_path(root, "meeting_info"), table_path(root, "call_summaries"),
                              table, os.path.join(base, "checkpoints", "calls"),
                              columns=ING.STREAM_CALL_COLUMNS)
    q.awaitTermination()
    return table


def call_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion stream over everything available and return the call table."""
    table = _ingest(spark, root, run_dir(spark, "call_ingest_stream"))
    return spark.read.parquet(table).select(*ING.STREAM_CALL_COLUMNS)


def weekly_sentiment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run ingestion and the weekly aggregation stream; return the weekly table."""
    base = run_dir(spark, "weekly_sentiment_stream")
    table = _ingest(spark, root, base)
    out = os.path.join(base, "weekly")
    q = ING.start_weekly_sentiment(spark, table, out, os.path.join(base, "checkpoints", "weekly"))
    q.awaitTermination()
    return ING.current_weekly(spark, out)


def account_alert_stream(spark: SparkSession, root: str, limit: float = 3.0, n: int = 2) -> DataFrame:
    """Run ingestion and keep accounts' calls by day; return the alerts on accounts
    with ``n`` or more calls in a row that score below ``limit``."""
    base = run_dir(spark, "account_alert_stream")
    table = _ingest(spark, root, base)
    days = os.path.join(base, "account_days")
    AL.start_account_calls(spark, table, days, os.path.join(base, "checkpoints", "account_days")).awaitTermination()
    return AL.current_alerts(spark, days, limit, n)
