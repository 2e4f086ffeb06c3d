"""Sentence sentiment jobs: the lexicon score and its checks against the
supplied labels and call scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.columns import sentiment_label as label_expr
from callscope.operators import lexicon as LX
from callscope.operators import summaries as S
from callscope.plans.common import calls, utterances
from callscope.sources.tables import read_table


def scored_sentences(spark: SparkSession, root: str) -> DataFrame:
    return LX.score_sentences(utterances(spark, root), read_table(spark, root, "valence_lexicon"))


def lexicon_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return scored_sentences(spark, root).select(
        F.col("folder_id").alias("meeting_id"), F.col("idx").alias("index"), "speaker_name", "sentence",
        "sentiment_type", "lexicon_score", "lexicon_label")


def sentiment_label(spark: SparkSession, root: str) -> DataFrame:
    """The right-closed labelling applied to stand-in scores (confidence * 2 - 1)."""
    u = utterances(spark, root)
    score = F.col("average_confidence") * 2 - 1
    return u.select("folder_id", "idx", score.alias("score"), label_expr(score).alias("label"))


def label_shares(spark: SparkSession, root: str) -> DataFrame:
    return S.label_shares(utterances(spark, root), "sentiment_type")


def lexicon_label_shares(spark: SparkSession, root: str) -> DataFrame:
    return S.label_shares(scored_sentences(spark, root), "lexicon_label")


def agreement_rate(spark: SparkSession, root: str) -> DataFrame:
    return LX.agreement_rate(scored_sentences(spark, root))


def call_lexicon_score(spark: SparkSession, root: str) -> DataFrame:
    return LX.call_lexicon_score(scored_sentences(spark, root), calls(spark, root))


def sentiment_correlation(spark: SparkSession, root: str) -> DataFrame:
    return LX.pearson(call_lexicon_score(spark, root), "lexicon_score", "sentiment_score")
