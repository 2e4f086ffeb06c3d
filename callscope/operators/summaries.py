"""Label counts, shares, contingency tables and per-group sentiment summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.columns import exact_avg, negative_share, round_half_up

CALL_TYPES = ("external", "internal", "support")


def label_counts(df: DataFrame, column: str, count_name: str = "n_calls") -> DataFrame:
    """Rows per non-null value of ``column``, largest first."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.desc(count_name), column))


def labels_counts(df: DataFrame, columns, count_name: str = "n_calls") -> DataFrame:
    """Rows per non-null value of each of ``columns`` in one pass:
    (label_kind, label, count), each kind largest first.  Every row gives one
    (kind, value) pair per column, so a single map-side combined aggregation
    counts all columns."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("label_kind"), F.col(c).cast("string").alias("label"))
                                for c in columns])).alias("_p")
    return (df.select(pairs).select("_p.*").filter(F.col("label").isNotNull())
            .groupBy("label_kind", "label").agg(F.count(F.lit(1)).alias(count_name))
            .orderBy("label_kind", F.desc(count_name), "label"))


def label_shares(df: DataFrame, column: str, digits: int = 3) -> DataFrame:
    """Count and share of each non-null value of ``column`` (share rounded)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # The total is a window over the counts (one row per label value), so the
    # input is read and aggregated once rather than once per branch.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(column, "n", round_half_up(F.col("n") / total, digits).alias("share"))


def crosstab(df: DataFrame, row: str, column: str, values) -> DataFrame:
    """Zero-filled contingency table; ``values`` are the column labels, given
    explicitly so the pivot needs no extra pass to discover them."""
    values = list(values)
    return df.groupBy(row).pivot(column, values).count().fillna(0, subset=values).orderBy(row)


def call_type_sentiment(calls: DataFrame, digits: int = 3) -> DataFrame:
    """Per call type: calls, mean score, negative share and mean key-moment counts."""
    def r(c):
        return round_half_up(c, digits)

    return calls.groupBy("call_type").agg(
        F.count(F.lit(1)).alias("n_calls"),
        r(exact_avg("sentiment_score")).alias("avg_sentiment_score"),
        r(negative_share("overall_sentiment")).alias("pct_negative_or_mixed_negative"),
        r(exact_avg("n_churn_signals")).alias("avg_churn_signals"),
        r(exact_avg("n_concerns")).alias("avg_concerns"),
        r(exact_avg("n_technical_issues")).alias("avg_technical_issues"),
        r(exact_avg("n_positive_pivots")).alias("avg_positive_pivots"),
    )


def theme_sentiment(themed_calls: DataFrame, digits: int = 3) -> DataFrame:
    """Per theme: calls, mean score and negative share; coldest theme first."""
    return (themed_calls.groupBy("theme").agg(
        F.count(F.lit(1)).alias("n_calls"),
        round_half_up(exact_avg("sentiment_score"), digits).alias("avg_sentiment_score"),
        round_half_up(negative_share("overall_sentiment"), digits).alias("pct_negative_or_mixed_negative"),
    ).orderBy(F.asc_nulls_last("avg_sentiment_score"), "theme"))


def earliest_calls(calls: DataFrame, n: int = 3) -> DataFrame:
    """The n first calls by start time (nulls last, ties by id), ranked 1..n."""
    from pyspark.sql import Window
    top = calls.orderBy(F.asc_nulls_last("start_time"), "meeting_id").limit(n)
    w = Window.orderBy(F.asc_nulls_last("start_time"), "meeting_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "meeting_id", "title", "start_time", "call_type")


def theme_examples(themed_calls: DataFrame, excerpt_chars: int = 220) -> DataFrame:
    """Per theme: its call count and its earliest call (nulls last, ties by id)
    with type, title, topics and a summary excerpt; commonest theme first."""
    order_key = F.struct(F.col("start_time").isNull(), F.col("start_time"), F.col("meeting_id"))
    example = F.struct("meeting_id", "start_time", "call_type", "title", "topics", "summary")
    return (
        themed_calls.groupBy("theme")
        .agg(F.count(F.lit(1)).alias("n_calls"), F.min_by(example, order_key).alias("ex"))
        .select("theme", "n_calls", "ex.meeting_id", "ex.start_time", "ex.call_type", "ex.title", "ex.topics",
                F.substring(F.coalesce("ex.summary", F.lit("")), 1, excerpt_chars).alias("summary_excerpt"))
        .orderBy(F.desc("n_calls"), "theme")
    )


def topic_keyword_baseline(themed_calls: DataFrame, keywords=("outage", "incident")) -> DataFrame:
    """A naive incident rule (any topic containing a keyword) against the
    rule-based themes: per theme, how many calls the naive rule would flag."""
    naive = F.lit(False)
    for k in keywords:
        naive = naive | F.exists(F.coalesce("topics", F.array().cast("array<string>")),
                                 lambda t: F.coalesce(F.lower(t).contains(k), F.lit(False)))
    flagged = themed_calls.withColumn("_naive", naive)
    return (flagged.groupBy("theme").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(F.col("_naive").cast("long")).alias("n_naive_incident"),
    ).withColumn("naive_share", round_half_up(F.col("n_naive_incident") / F.col("n_calls"), 3))
        .withColumn("rule_incident", F.col("theme") == "Incident & Outage Management")
        .orderBy(F.desc("n_naive_incident"), "theme"))
