"""Call-table jobs: building and writing the call table, and per-call columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.functions import columns as C
from callscope.functions import themes as TH
from callscope.operators import calls as CL
from callscope.operators import summaries as S
from callscope.plans.common import calls, themed_calls
from callscope.session import run_dir
from callscope.sources.tables import read_table


def write_call_table(info: DataFrame, summaries: DataFrame, out_dir: str, config=DEFAULT_CONFIG) -> dict:
    """Write the call table and the quarantine of unpaired folders under ``out_dir``.

    Returns the two output paths.  Both outputs are filters of one full
    outer join on the folder key, which is persisted (memory, spilling to
    disk) for the two writes so the join runs once; lost cached blocks are
    recomputed from the scans.
    """
    from pyspark import StorageLevel

    joined = CL.pair_folders_joined(info, summaries).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        joined_calls, quarantine = CL.split_paired(joined, config)
        paths = {"calls": os.path.join(out_dir, "calls"), "quarantine": os.path.join(out_dir, "quarantine")}
        joined_calls.write.mode("errorifexists").parquet(paths["calls"])
        quarantine.write.mode("errorifexists").parquet(paths["quarantine"])
    finally:
        joined.unpersist()
    return paths


def load_meetings(spark: SparkSession, root: str) -> DataFrame:
    """Build the call table, write it with its quarantine, and return the written table."""
    info = read_table(spark, root, "meeting_info")
    summaries = read_table(spark, root, "call_summaries")
    paths = write_call_table(info, summaries, run_dir(spark, "load_meetings"))
    return spark.read.parquet(paths["calls"]).select(*CL.CALL_COLUMNS)


def participant_domains(spark: SparkSession, root: str) -> DataFrame:
    return CL.participant_domains(read_table(spark, root, "meeting_info"))


def customer_domain(spark: SparkSession, root: str) -> DataFrame:
    info = read_table(spark, root, "meeting_info")
    return info.select("folder_id", C.customer_domain(C.email_domains("all_emails")).alias("customer_domain"))


def call_type(spark: SparkSession, root: str) -> DataFrame:
    return CL.with_call_type(read_table(spark, root, "meeting_info")).select("folder_id", "n_domains", "call_type")


def key_moment_counts(spark: SparkSession, root: str) -> DataFrame:
    return CL.key_moment_counts(read_table(spark, root, "call_summaries"))


def embedding_text(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return CL.call_embedding_text(calls(spark, root, config))


def earliest_calls(spark: SparkSession, root: str, n: int = 3, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return S.earliest_calls(calls(spark, root, config), n)


def call_type_counts(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return S.label_counts(calls(spark, root, config), "call_type")


def theme_title_tier(spark: SparkSession, root: str) -> DataFrame:
    info = read_table(spark, root, "meeting_info")
    return info.select("folder_id", TH.title_theme("title").alias("title_theme"))


def theme_support_case(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    c = calls(spark, root, config)
    return c.filter(TH.is_ticket("title")).select("meeting_id", TH.ticket_theme("title", "topics").alias("ticket_theme"))


def theme_account_call(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    c = calls(spark, root, config)
    return c.filter(TH.is_account_call("title")).select(
        "meeting_id", TH.account_theme("title", "topics").alias("account_theme"))


def add_theme(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return themed_calls(spark, root, config).select("meeting_id", "title", "call_type", "topics", "theme")


def theme_counts(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return S.label_counts(themed_calls(spark, root, config), "theme")


def label_counts(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calls per call type and per theme, largest first within each."""
    return S.labels_counts(themed_calls(spark, root, config), ["call_type", "theme"])


def theme_crosstab(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return S.crosstab(themed_calls(spark, root, config), "theme", "call_type", S.CALL_TYPES)


def theme_examples(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return S.theme_examples(themed_calls(spark, root, config))


def theme_sentiment(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return S.theme_sentiment(themed_calls(spark, root, config))


def call_type_sentiment(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return S.call_type_sentiment(calls(spark, root, config))


def topic_keyword_baseline(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return S.topic_keyword_baseline(themed_calls(spark, root, config))


def corpus_counts(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row: calls, sentences, attendance events and distinct speakers."""
    n_calls = calls(spark, root, config).agg(F.count(F.lit(1)).alias("n_calls"))
    utt = read_table(spark, root, "utterances").agg(
        F.count(F.lit(1)).alias("n_sentences"), F.count_distinct("speaker_name").alias("n_speakers"))
    att = read_table(spark, root, "attendance").agg(F.count(F.lit(1)).alias("n_attendance_events"))
    return n_calls.crossJoin(utt).crossJoin(att).select("n_calls", "n_sentences", "n_attendance_events", "n_speakers")
