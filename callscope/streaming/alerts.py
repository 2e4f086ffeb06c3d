"""Alerts on accounts whose calls turn bad one after another, kept current as
calls arrive.

``start_account_calls`` reads the streamed call table and keeps, per account and
day, the calls known so far.  A late call changes the row of its own day only.
Each micro-batch writes the days that it changed to its own folder, so a batch
that is run again after a restart overwrites what it wrote.  ``current_alerts``
takes the newest row of each day and finds the runs of bad calls in them; a late
call may thus withdraw, move or merge alerts, in whatever order calls arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.alerts import low_score_runs, scored_account_calls
from callscope.streaming.ingest import latest_rows, read_call_stream, write_updates


def start_account_calls(spark: SparkSession, calls_dir: str, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start keeping each account's calls by day; returns the ``StreamingQuery``."""
    by_day = scored_account_calls(read_call_stream(spark, calls_dir)).groupBy(
        "customer_domain", F.to_date("start_time").alias("day")).agg(
        F.collect_list(F.struct("meeting_id", "start_time", "sentiment_score")).alias("calls"))
    return write_updates(by_day, out_dir, checkpoint_dir, available_now)


def current_alerts(spark: SparkSession, out_dir: str, limit: float = 3.0, n: int = 2) -> DataFrame:
    """The alerts as of the latest batch; see ``low_score_runs``."""
    days = latest_rows(spark, out_dir, ["customer_domain", "day"])
    return low_score_runs(days.select("customer_domain", F.inline("calls")), limit, n)
