"""The call table: call info joined with summaries, plus derived columns.

A call is a folder present in both ``meeting_info`` and ``call_summaries``.
The join is on the unique folder key, so it is a plain shuffle (or, when
AQE measures one side as small, broadcast) equi-join with no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.functions import columns as C
from callscope.functions.themes import DEFAULT_RULES, ThemeRules, theme

CALL_COLUMNS = [
    "meeting_id", "title", "start_time", "duration_min", "n_participants", "n_domains",
    "customer_domain", "call_type", "summary", "topics", "action_items", "overall_sentiment",
    "sentiment_score", "n_key_moments", "n_churn_signals", "n_concerns", "n_technical_issues",
    "n_positive_pivots", "key_moments",
]

MOMENT_COUNTS = {
    "n_churn_signals": "churn_signal",
    "n_concerns": "concern",
    "n_technical_issues": "technical_issue",
    "n_positive_pivots": "positive_pivot",
}


def participant_domains(info: DataFrame) -> DataFrame:
    """Per folder: participant count (repeats counted) and sorted distinct domains."""
    return info.select(
        "folder_id",
        F.size(C.empty_if_null("all_emails")).cast("int").alias("n_participants"),
        C.email_domains("all_emails").alias("domains"),
    ).withColumn("n_domains", F.size("domains").cast("int"))


def with_call_type(info: DataFrame, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds n_domains, customer_domain and call_type to call-info rows."""
    domains = C.email_domains("all_emails")
    return (
        info.withColumn("_domains", domains)
        .withColumn("n_domains", F.size("_domains").cast("int"))
        .withColumn("customer_domain", C.customer_domain("_domains", config))
        .withColumn("call_type", C.call_type("title", "n_domains", config))
        .drop("_domains")
    )


def key_moment_counts(summaries: DataFrame) -> DataFrame:
    cols = [C.count_moments("key_moments").cast("int").alias("n_key_moments")]
    cols += [C.count_moments("key_moments", t).cast("int").alias(name) for name, t in MOMENT_COUNTS.items()]
    return summaries.select("folder_id", *cols)


def build_calls(info: DataFrame, summaries: DataFrame, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per folder present in both tables, with the call-table columns."""
    i = info.select("folder_id", "title", "start_time", "duration", "all_emails")
    s = summaries.select("folder_id", "summary", "topics", "action_items", "overall_sentiment",
                         "sentiment_score", "key_moments")
    joined = i.join(s, "folder_id", "inner")
    return _derive(joined, config)


# Call-table columns derived from call info alone, and from the summary alone.
INFO_DERIVED = ["title", "start_time", "duration_min", "n_participants", "n_domains", "customer_domain", "call_type"]
SUMMARY_DERIVED = [c for c in CALL_COLUMNS if c != "meeting_id" and c not in INFO_DERIVED]


def _with_info_columns(rows: DataFrame, config: CallConfig) -> DataFrame:
    domains = C.email_domains("all_emails")
    return (rows.withColumn("_domains", domains)
            .withColumn("duration_min", F.col("duration"))
            .withColumn("n_participants", F.size(C.empty_if_null("all_emails")).cast("int"))
            .withColumn("n_domains", F.size("_domains").cast("int"))
            .withColumn("customer_domain", C.customer_domain("_domains", config))
            .withColumn("call_type", C.call_type("title", "n_domains", config))
            .drop("_domains"))


def _with_summary_columns(rows: DataFrame) -> DataFrame:
    out = (rows.withColumn("topics", C.empty_if_null("topics"))
           .withColumn("action_items", C.empty_if_null("action_items"))
           .withColumn("key_moments", F.coalesce(F.col("key_moments"), F.array()))
           .withColumn("n_key_moments", F.size("key_moments").cast("int")))
    for name, t in MOMENT_COUNTS.items():
        out = out.withColumn(name, C.count_moments("key_moments", t).cast("int"))
    return out


def info_side(info: DataFrame, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """(folder_id, INFO_DERIVED...): the call-table columns a folder's call info fixes."""
    return _with_info_columns(info, config).select("folder_id", *INFO_DERIVED)


def summary_side(summaries: DataFrame) -> DataFrame:
    """(folder_id, SUMMARY_DERIVED...): the call-table columns a folder's summary fixes."""
    return _with_summary_columns(summaries).select("folder_id", *SUMMARY_DERIVED)


def _derive(joined: DataFrame, config: CallConfig) -> DataFrame:
    out = _with_summary_columns(_with_info_columns(joined, config))
    return out.withColumnRenamed("folder_id", "meeting_id").select(*CALL_COLUMNS)


def pair_folders_joined(info: DataFrame, summaries: DataFrame) -> DataFrame:
    """Full outer join of call info and summaries with presence markers."""
    i = info.select("folder_id", "title", "start_time", "duration", "all_emails",
                    F.lit(True).alias("_has_info"))
    s = summaries.select("folder_id", "summary", "topics", "action_items", "overall_sentiment",
                         "sentiment_score", "key_moments", F.lit(True).alias("_has_summary"))
    return i.join(s, "folder_id", "full")


def split_paired(joined: DataFrame, config: CallConfig = DEFAULT_CONFIG):
    """``(calls, quarantine)`` from ``pair_folders_joined``; quarantine has
    folder_id and reason ('missing_summary' or 'missing_info')."""
    paired = joined.filter(F.col("_has_info") & F.col("_has_summary"))
    quarantine = joined.filter(F.col("_has_info").isNull() | F.col("_has_summary").isNull()).select(
        "folder_id",
        F.when(F.col("_has_summary").isNull(), "missing_summary").otherwise("missing_info").alias("reason"),
    )
    return _derive(paired, config), quarantine


def pair_folders(info: DataFrame, summaries: DataFrame, config: CallConfig = DEFAULT_CONFIG):
    """One full outer join that yields both the calls and the unpaired folders."""
    return split_paired(pair_folders_joined(info, summaries), config)


def add_theme(calls: DataFrame, config: CallConfig = DEFAULT_CONFIG, rules: ThemeRules = DEFAULT_RULES) -> DataFrame:
    """Adds the business theme column to a call table."""
    return calls.withColumn("theme", theme("title", "topics", config, rules))


def call_embedding_text(calls: DataFrame) -> DataFrame:
    return calls.select("meeting_id", C.embedding_text("title", "summary", "topics").alias("text"))
