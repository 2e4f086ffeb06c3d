"""Incident impact: matching calls, the impact window, affected accounts and
the sentiment shift around it.

The window is a one-row aggregate (earliest matching start) joined to calls
as a broadcast range predicate, so finding calls in the window is a single
filtered scan with no shuffle of the call table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import exact_avg, round_half_up
from callscope.operators.trends import utc_date

DEFAULT_PATTERN = "Detect Outage|INCIDENT:"


def incident_calls(calls: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Calls whose title contains a match of ``pattern`` (case-sensitive)."""
    return calls.filter(F.col("title").rlike(pattern)).select("meeting_id", "title", "start_time")


def incident_span(calls: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    return incident_calls(calls, pattern).agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def incident_window(calls: DataFrame, pattern: str = DEFAULT_PATTERN, window_days: int = 21) -> DataFrame:
    """One row (window_start, window_end), or none when nothing matches."""
    return (incident_calls(calls, pattern).agg(F.min("start_time").alias("window_start"))
            .filter(F.col("window_start").isNotNull())
            .withColumn("window_end", F.col("window_start") + F.make_dt_interval(F.lit(window_days))))


def _with_window(calls: DataFrame, window: DataFrame) -> DataFrame:
    return calls.crossJoin(F.broadcast(window))


def _inside() -> F.Column:
    return (F.col("start_time") >= F.col("window_start")) & (F.col("start_time") <= F.col("window_end"))


def incident_affected_accounts(calls: DataFrame, window: DataFrame) -> DataFrame:
    return (_with_window(calls, window).filter(_inside() & F.col("customer_domain").isNotNull())
            .groupBy("customer_domain").agg(F.count(F.lit(1)).alias("n_calls_in_window")))


def incident_blast_radius(calls: DataFrame, window: DataFrame) -> DataFrame:
    """The window and the number of accounts with a call inside it; no row
    when nothing matches.  The first matching call lies inside its own
    window, so grouping the calls inside by the window's bounds yields the
    window's row without joining the window back a second time."""
    return (_with_window(calls, window).filter(_inside())
            .groupBy("window_start", "window_end")
            .agg(F.count_distinct("customer_domain").alias("n_affected_accounts")))


def incident_sentiment_shift(calls: DataFrame, window: DataFrame, digits: int = 2) -> DataFrame:
    """Per call type: mean score before the window and lowest score inside it."""
    scored = _with_window(calls.filter(F.col("sentiment_score").isNotNull()), window)
    before = F.col("start_time") < F.col("window_start")
    return (scored.filter(before | _inside()).groupBy("call_type").agg(
        round_half_up(exact_avg(F.when(before, F.col("sentiment_score"))), digits).alias("baseline"),
        round_half_up(F.min(F.when(_inside(), F.col("sentiment_score"))), digits).alias("trough"),
    ))


def with_inside_window(calls: DataFrame, window: DataFrame) -> DataFrame:
    """Every call, with whether it starts ``inside_window``; false when there is no window."""
    marked = calls.join(F.broadcast(window), _inside(), "left")
    return marked.select(*calls.columns, F.col("window_start").isNotNull().alias("inside_window"))


def account_impact(calls: DataFrame, window: DataFrame) -> DataFrame:
    """Per account with a call inside the window: those calls, and its mean
    score before and inside the window."""
    before, score = F.col("start_time") < F.col("window_start"), F.col("sentiment_score")
    return (_with_window(calls, window).filter(F.col("customer_domain").isNotNull() & (before | _inside()))
            .groupBy("customer_domain").agg(
                F.count(F.when(_inside(), 1)).alias("n_calls_in_window"),
                exact_avg(F.when(before, score)).alias("score_before"),
                exact_avg(F.when(_inside(), score)).alias("score_in_window"))
            .filter(F.col("n_calls_in_window") > 0))


def incident_recovery(calls: DataFrame, window: DataFrame, weekly: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Per call type scored before the window: that mean, the first week of the
    window below it, the first later week back at it, and the weeks between.
    ``weekly`` is the weekly sentiment, labelled by each week's last day."""
    baselines = (_with_window(calls, window).filter(F.col("start_time") < F.col("window_start"))
                 .groupBy("call_type", "window_start", "window_end").agg(exact_avg("sentiment_score").alias("baseline"))
                 .filter(F.col("baseline").isNotNull()))
    week, mean = F.col("period_end"), F.col("sentiment_score")
    overlaps = (week >= utc_date("window_start")) & (F.date_sub(week, 6) <= utc_date("window_end"))
    # One row per week and call type is left here, so a window over a call type's weeks is small.
    dip = F.min(F.when(overlaps & (mean < F.col("baseline") - tolerance), week)).over(Window.partitionBy("call_type"))
    return (baselines.join(weekly, "call_type").withColumn("dip_start", dip)
            .groupBy("call_type", "baseline", "dip_start")
            .agg(F.min(F.when((week > F.col("dip_start")) & (mean >= F.col("baseline") - tolerance), week))
                 .alias("recovered"))
            .withColumn("weeks_below", (F.datediff("recovered", "dip_start") / 7).cast("int")))


def incident_episodes(calls: DataFrame, pattern: str = DEFAULT_PATTERN, window_days: int = 21) -> DataFrame:
    """Separate incidents: matching calls at most ``window_days`` apart belong to
    one, which lasts so many days beyond its last call; with the accounts that
    had any call in that time."""
    reach = F.make_dt_interval(F.lit(window_days))
    times = incident_calls(calls, pattern).filter(F.col("start_time").isNotNull())
    # Calls of one day are never apart, so the window below orders one row per day.
    day = utc_date("start_time") if window_days else F.col("start_time")
    days = times.groupBy(day.alias("day")).agg(
        F.min("start_time").alias("first"), F.max("start_time").alias("last"), F.count("*").alias("n"))
    in_order = Window.orderBy("day")
    apart = F.coalesce(F.col("first") > F.lag("last").over(in_order) + reach, F.lit(False))
    episodes = (days.withColumn("apart", apart.cast("int")).withColumn("episode", F.sum("apart").over(in_order))
                .groupBy("episode").agg(F.min("first").alias("window_start"), (F.max("last") + reach).alias("window_end"),
                                        F.sum("n").alias("n_matches")))
    # Episodes are at least window_days apart, so the time that calls span bounds their number.
    inside = calls.select("customer_domain", "start_time").join(F.broadcast(episodes), _inside()).select(
        "window_start", "customer_domain").filter("customer_domain IS NOT NULL").distinct()
    accounts = inside.groupBy("window_start").agg(F.sort_array(F.collect_list("customer_domain")).alias("accounts"))
    affected = F.coalesce("accounts", F.array().cast("array<string>"))
    return episodes.join(accounts, "window_start", "left").select(
        "window_start", "window_end", "n_matches", F.size(affected).cast("long").alias("n_affected_accounts"),
        affected.alias("affected_accounts"))
