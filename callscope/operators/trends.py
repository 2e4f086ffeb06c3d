"""Sentiment trends over calendar periods, with empty periods filled.

Periods are computed from the UTC instant (epoch microseconds), so results
do not depend on the session time zone.  Gap filling explodes, per call
type, the sequence of period starts between its first and last period and
looks each up in that type's period -> mean map; both sizes are the number
of periods, not of calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import round_half_up, strip_outer

PERIODS = ("day", "week", "month", "quarter", "year")
_STEP = {"day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def period_start(ts: str | Column, period: str) -> Column:
    d = utc_date(ts)
    if period == "day":
        return d
    if period == "week":
        # Days since 1970-01-01 (a Thursday); Monday-based weekday is (days + 3) mod 7.
        days = F.unix_date(d)
        return F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))
    if period in ("month", "quarter", "year"):
        return F.trunc(d, {"month": "month", "quarter": "quarter", "year": "year"}[period])
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def period_end(start: Column, period: str) -> Column:
    """Last date of the period that begins on ``start``."""
    if period == "day":
        return start
    if period == "week":
        return F.date_add(start, 6)
    months = {"month": 1, "quarter": 3, "year": 12}[period]
    return F.date_sub(F.add_months(start, months), 1)


def sentiment_over_time(calls: DataFrame, period: str = "week", group: str = "call_type") -> DataFrame:
    """Mean sentiment score per group and period, every period from the
    group's first to its last, null where a period has no scored call."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    timed = calls.filter(F.col("start_time").isNotNull()).withColumn("_p", period_start("start_time", period))
    agg = timed.groupBy(group, "_p").agg(F.avg("sentiment_score").alias("sentiment_score"))
    # One row per group holding its span and a period -> mean map (one entry
    # per period that has calls, so its size is bounded by the span, not by
    # the calls); the filled sequence looks its periods up in the map, so the
    # calls are aggregated once and nothing is joined back.
    spans = agg.groupBy(group).agg(
        F.min("_p").alias("_first"), F.max("_p").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("_p", "sentiment_score"))).alias("_means"))
    grid = spans.select(group, "_means",
                        F.explode(F.sequence("_first", "_last", F.expr(f"interval {_STEP[period]}"))).alias("_p"))
    return grid.select(group, period_end(F.col("_p"), period).alias("period_end"),
                       F.try_element_at("_means", F.col("_p")).alias("sentiment_score"))


def sentiment_trend_pivot(trend: DataFrame, values=("external", "internal", "support"), digits: int = 2) -> DataFrame:
    """One row per period label, one rounded column per call type."""
    values = list(values)
    return (trend.groupBy("period_end").pivot("call_type", values)
            .agg(F.max(round_half_up("sentiment_score", digits))).orderBy("period_end"))


def topic_trends(calls: DataFrame, weeks: int = 4) -> DataFrame:
    """Per topic and week: the calls that raise it, and how many were to be
    expected from its share of all calls in the ``weeks`` before."""
    timed = calls.filter(F.col("start_time").isNotNull()).select(
        F.unix_date(period_start("start_time", "week")).alias("week"), "topics")
    clean = F.array_distinct(F.transform("topics", lambda t: F.lower(strip_outer(t))))
    per_topic = (timed.select("week", F.explode(clean).alias("topic")).filter("topic != ''")
                 .groupBy("topic", "week").agg(F.count("*").alias("n_calls")))

    def before(key: list[str], counted: str) -> Column:
        return F.sum(counted).over(Window.partitionBy(*key).orderBy("week").rangeBetween(-7 * weeks, -7))

    # One row per week, whatever the number of calls.
    per_week = timed.groupBy("week").agg(F.count("*").alias("all_calls")).withColumn("all_before", before([], "all_calls"))
    return per_topic.withColumn("topic_before", before(["topic"], "n_calls")).join(F.broadcast(per_week), "week").select(
        "topic", period_end(F.date_from_unix_date("week"), "week").alias("week_end"), "n_calls",
        F.when(F.col("all_before") > 0, F.coalesce("topic_before", F.lit(0)) / F.col("all_before") * F.col("all_calls")).alias("expected"))
