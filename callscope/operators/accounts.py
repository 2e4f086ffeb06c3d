"""Account health: a per-customer rollup and a relative 0-100 score.

Calls are grouped by customer domain with partial (map-side) aggregation,
so a domain holding a large share of calls costs one pre-aggregated row per
map task.  The score's signal term is relative to the largest signal of any
account; that maximum is a one-row aggregate joined back as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.columns import exact_avg, round_half_up, topic_mentions

HEALTH_COLUMNS = ["customer_domain", "n_calls", "avg_sentiment_score", "pct_calls_with_churn_topic",
                  "avg_churn_signals", "avg_concerns", "last_call", "themes_seen", "health_score"]


def account_rollup(themed_calls: DataFrame) -> DataFrame:
    """Per customer domain: counts, means, last call and sorted distinct themes."""
    return (
        themed_calls.filter(F.col("customer_domain").isNotNull())
        .groupBy("customer_domain")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            exact_avg("sentiment_score").alias("avg_sentiment_score"),
            F.avg(F.when(topic_mentions("topics", "churn"), 1.0).otherwise(0.0)).alias("pct_calls_with_churn_topic"),
            exact_avg("n_churn_signals").alias("avg_churn_signals"),
            exact_avg("n_concerns").alias("avg_concerns"),
            F.max("start_time").alias("last_call"),
            F.array_sort(F.collect_set("theme")).alias("themes_seen"),
        )
    )


def health_scores(themed_calls: DataFrame) -> DataFrame:
    """account_rollup plus health_score (1 decimal; null without a mean score).

    health = 50 * clip((avg_score - 1) / 4, 0, 1) + 25 * (1 - churn_topic_share)
             + 25 * (1 - signal / max_signal), the last term 25 when max_signal = 0,
    with signal = avg_churn_signals + avg_concerns.
    """
    return scores_from_rollup(account_rollup(themed_calls))


def scores_from_rollup(rollup: DataFrame) -> DataFrame:
    """health_scores from an account_rollup table.  The rollup is read twice
    (per account and for the largest signal), so callers may pass it written
    out, which keeps the call table from being built twice."""
    acc = rollup.withColumn("_signal", F.col("avg_churn_signals") + F.col("avg_concerns"))
    top = acc.agg(F.max("_signal").alias("_max_signal"))
    sentiment = F.least(F.greatest((F.col("avg_sentiment_score") - 1.0) / 4.0, F.lit(0.0)), F.lit(1.0))
    signal_term = F.when(F.col("_max_signal") == 0, F.lit(25.0)).otherwise(
        25.0 * (1.0 - F.col("_signal") / F.col("_max_signal")))
    raw = 50.0 * sentiment + 25.0 * (1.0 - F.col("pct_calls_with_churn_topic")) + signal_term
    return (
        acc.crossJoin(F.broadcast(top))
        .withColumn("health_score", F.when(F.col("avg_sentiment_score").isNotNull(), round_half_up(raw, 1)))
        .select(*HEALTH_COLUMNS)
    )


def weakest_accounts(health: DataFrame, n: int = 8) -> DataFrame:
    """The n lowest non-null health scores, ties by domain, ranked 1..n."""
    top = health.filter(F.col("health_score").isNotNull()).orderBy("health_score", "customer_domain").limit(n)
    return _ranked(top, [F.col("health_score"), F.col("customer_domain")]).select(
        "rank", "customer_domain", "n_calls", "avg_sentiment_score", "health_score")


def _ranked(small: DataFrame, order) -> DataFrame:
    # ``small`` is already limited to a handful of rows, so ranking it in one
    # window partition is cheap.
    from pyspark.sql import Window
    return small.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def account_extremes(health: DataFrame, n_weak: int = 10, n_healthy: int = 5,
                     at_risk_below: float = 50.0) -> DataFrame:
    """The weakest and healthiest accounts, flagged when below ``at_risk_below``."""
    scored = health.filter(F.col("health_score").isNotNull()).select("customer_domain", "health_score")
    weak = _ranked(scored.orderBy("health_score", "customer_domain").limit(n_weak),
                   [F.col("health_score"), F.col("customer_domain")]).withColumn("side", F.lit("weakest"))
    healthy = _ranked(scored.orderBy(F.desc("health_score"), "customer_domain").limit(n_healthy),
                      [F.desc("health_score"), F.col("customer_domain")]).withColumn("side", F.lit("healthiest"))
    return weak.unionByName(healthy).select(
        "side", "rank", "customer_domain", "health_score",
        (F.col("health_score") < at_risk_below).alias("at_risk"))


def competitor_risk_accounts(health: DataFrame, themed_calls: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Accounts below ``threshold`` with calls whose topics mention competitors."""
    mentions = (
        themed_calls.filter(F.col("customer_domain").isNotNull() & topic_mentions("topics", "competit"))
        .groupBy("customer_domain").agg(F.count(F.lit(1)).alias("n_competitor_calls"))
    )
    low = health.filter(F.col("health_score") < threshold).select("customer_domain", "health_score")
    return low.join(mentions, "customer_domain", "inner").select(
        "customer_domain", "health_score", "n_competitor_calls")


def sentiment_slopes(calls: DataFrame) -> DataFrame:
    """Per account: slope of the straight line through its calls' scores, in
    points per week.  Accounts whose scored calls share one start time have none."""
    weeks = F.unix_micros("start_time") / F.lit(7 * 86_400e6)
    scored = calls.filter(F.col("customer_domain").isNotNull() & F.col("start_time").isNotNull()
                          & F.col("sentiment_score").isNotNull())
    return (scored.groupBy("customer_domain").agg(
        F.count(F.lit(1)).alias("n_scored_calls"),
        F.regr_slope("sentiment_score", weeks).alias("points_per_week"),
        F.min("start_time").alias("_first"), F.max("start_time").alias("_last"))
        .filter(F.col("_first") < F.col("_last")).select("customer_domain", "n_scored_calls", "points_per_week"))


def account_risk(health: DataFrame, calls: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Every account's health beside its calls that mention competitors, its
    calls ``inside_window`` of the incident, and its open action items: those of
    its last call and of calls without a start time.  Counts are taken per
    (account, start time) first, which splits a very large account."""
    items = F.size(F.filter("action_items", lambda a: a.isNotNull()))
    per_time = calls.filter(F.col("customer_domain").isNotNull()).groupBy("customer_domain", "start_time").agg(
        F.count(F.when(topic_mentions("topics", "competit"), 1)).alias("_competitor"),
        F.count(F.when(F.col("inside_window"), 1)).alias("_incident"), F.sum(items).alias("_items"))
    counts = per_time.groupBy("customer_domain").agg(
        F.sum("_competitor").alias("n_competitor_calls"), F.sum("_incident").alias("n_incident_calls"),
        (F.coalesce(F.sum(F.when(F.col("start_time").isNull(), F.col("_items"))), F.lit(0))
         + F.coalesce(F.max_by("_items", "start_time"), F.lit(0))).alias("n_open_items"))
    return health.join(counts, "customer_domain").select(
        "customer_domain", "health_score", F.coalesce(F.col("health_score") < threshold, F.lit(False)).alias("at_risk"),
        "n_competitor_calls", "n_incident_calls", "n_open_items")
