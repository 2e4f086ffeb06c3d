"""End-to-end jobs.  Each writes its result tables under one run folder and
returns a small DataFrame listing them (output name, path, row count).

Intermediate tables that several outputs share (the themed call table, the
sentence scores, the embeddings) are written once and read back, which
cuts lineage and keeps every later step from recomputing them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.operators import accounts as A
from callscope.operators import incidents as I
from callscope.operators import lexicon as LX
from callscope.operators import speakers as SP
from callscope.operators import summaries as S
from callscope.operators import trends as TR
from callscope.operators import validation as V
from callscope.operators import vectors as VE
from callscope.operators.calls import add_theme, build_calls, call_embedding_text
from callscope.session import run_dir
from callscope.sources.tables import read_table


class Outputs:
    """The tables that one run writes."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = run_dir(spark, name)
        self.rows = []

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(self.base, name)
        df.write.mode("errorifexists").parquet(path)
        back = self.spark.read.parquet(path)
        self.rows.append((name, path, back.count()))
        return back

    def summary(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, "output string, path string, n_rows long")


def insights_job(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Themed calls, incident impact, account health, staff and talk-time balance."""
    out = Outputs(spark, "insights_job")
    calls = out.write("themed_calls", add_theme(build_calls(
        read_table(spark, root, "meeting_info"), read_table(spark, root, "call_summaries"), config), config))
    window = out.write("incident_window", I.incident_window(calls, config.incident_pattern, config.incident_window_days))
    out.write("incident_calls", I.incident_calls(calls, config.incident_pattern))
    out.write("incident_blast_radius", I.incident_blast_radius(calls, window))
    out.write("incident_affected_accounts", I.incident_affected_accounts(calls, window))
    out.write("incident_sentiment_shift", I.incident_sentiment_shift(calls, window))
    out.write("weekly_sentiment", TR.sentiment_over_time(calls, "week"))
    health = out.write("account_health", A.health_scores(calls))
    out.write("weakest_accounts", A.weakest_accounts(health, 8))
    per_speaker = out.write("speaker_seconds", SP.speaker_seconds(read_table(spark, root, "utterances")))
    staff = out.write("staff_speakers", SP.staff_speakers(per_speaker, calls))
    out.write("talk_time_balance", SP.talk_time_balance(per_speaker, staff, calls, config.imbalance_threshold))
    return out.summary()


def sentiment_check_job(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sentences scored with the lexicon, compared with labels and call scores,
    summarised per call type and trended weekly."""
    out = Outputs(spark, "sentiment_check_job")
    sentences = read_table(spark, root, "utterances")
    scored = out.write("scored_sentences", LX.score_sentences(sentences, read_table(spark, root, "valence_lexicon")))
    out.write("supplied_label_shares", S.label_shares(scored, "sentiment_type"))
    out.write("lexicon_label_shares", S.label_shares(scored, "lexicon_label"))
    out.write("agreement_rate", LX.agreement_rate(scored))
    calls = out.write("calls", build_calls(read_table(spark, root, "meeting_info"),
                                           read_table(spark, root, "call_summaries"), config))
    per_call = out.write("call_lexicon_score", LX.call_lexicon_score(scored, calls))
    out.write("sentiment_correlation", LX.pearson(per_call, "lexicon_score", "sentiment_score"))
    out.write("call_type_sentiment", S.call_type_sentiment(calls))
    out.write("weekly_sentiment", TR.sentiment_over_time(calls, "week"))
    return out.summary()


def theme_validation_job(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calls and themes, vectors, fit margins, borderline calls and clusters."""
    out = Outputs(spark, "theme_validation_job")
    calls = out.write("themed_calls", add_theme(build_calls(
        read_table(spark, root, "meeting_info"), read_table(spark, root, "call_summaries"), config), config))
    emb, basis = VE.embed(call_embedding_text(calls), read_table(spark, root, "stop_words"))
    emb = out.write("embeddings", emb)
    vec = emb.join(calls.select("meeting_id", "title", "theme"), "meeting_id", "inner")
    centroids = out.write("theme_centroids", V.theme_centroids(vec))
    fit = out.write("theme_fit", V.theme_fit(vec, centroids).select(
        "meeting_id", "title", "theme", "theme_fit_margin", "closest_alt_theme"))
    out.write("borderline_calls", fit.filter(F.col("theme_fit_margin") < 0))
    clusters, _ = V.kmeans_best_of(emb)
    clusters = out.write("clusters", clusters)
    out.write("label_agreement_ami", V.adjusted_mutual_info(
        calls.select("meeting_id", "theme").join(clusters, "meeting_id"), "theme", "cluster"))
    return out.summary()
