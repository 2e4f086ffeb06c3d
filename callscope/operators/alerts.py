"""Runs of bad calls: accounts whose calls score low one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scored_account_calls(calls: DataFrame) -> DataFrame:
    """The calls that can start, extend or end a run of an account."""
    return calls.filter("customer_domain IS NOT NULL AND start_time IS NOT NULL AND sentiment_score IS NOT NULL").select(
        "customer_domain", "meeting_id", "start_time", "sentiment_score")


def low_score_runs(calls: DataFrame, limit: float = 3.0, n: int = 2) -> DataFrame:
    """One row per longest series of at least ``n`` calls of an account, in order
    of start time, that all score below ``limit``: the n-th call, which raises
    the alert, the length of the run, and whether it is still going on.

    A run is named by the number of better calls that the account had before
    it.  That number is the sum of whole days before, one row a day, and of the
    better calls earlier on the day, so no task orders more than a day of an
    account's calls, and a run may span any number of days.
    """
    account, day = "customer_domain", F.to_date("start_time").alias("day")
    marked = scored_account_calls(calls).select(
        "*", day, (F.col("sentiment_score") < limit).alias("low"),
        F.when(F.col("sentiment_score") < limit, 0).otherwise(1).alias("better"))
    earlier = Window.partitionBy(account).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = marked.groupBy(account, "day").agg(F.sum("better").alias("better")).select(
        account, "day", F.coalesce(F.sum("better").over(earlier), F.lit(0)).alias("before"),
        F.sum("better").over(Window.partitionBy(account)).alias("all_better"))

    same_day = Window.partitionBy(account, "day").orderBy("start_time", "meeting_id")
    in_run = Window.partitionBy(account, "day", "on_day").orderBy("start_time", "meeting_id")
    low = (marked.withColumn("on_day", F.sum("better").over(same_day)).filter("low")
           .withColumn("place", F.row_number().over(in_run)))
    # The run's n-th call is among the first n of one of its days.
    first = F.when(F.col("place") <= n, F.struct("start_time", "meeting_id"))
    runs = low.join(days, [account, "day"]).groupBy(account, (F.col("before") + F.col("on_day")).alias("run")).agg(
        F.count(F.lit(1)).alias("n_low_calls"), F.sort_array(F.collect_list(first)).alias("calls"),
        F.first("all_better").alias("all_better")).filter(F.col("n_low_calls") >= n)
    alert = F.element_at("calls", n)
    return runs.select(account, alert["meeting_id"].alias("meeting_id"), alert["start_time"].alias("start_time"),
                       "n_low_calls", (F.col("run") == F.col("all_better")).alias("is_open"))
