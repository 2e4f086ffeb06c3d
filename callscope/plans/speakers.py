"""Speaker jobs: staff detection, talk-time balance and speaker estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.operators import quantiles as Q
from callscope.operators import speakers as SP
from callscope.plans.common import calls, themed_calls, utterances
from callscope.session import materialize
from callscope.sources.tables import read_table


def staff_inputs(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG):
    """Per-(call, speaker) seconds, the staff set and the calls.

    Staff detection and the talk-time steps both read the speaker seconds
    and the calls, pruned differently, so without writing them the sentence
    table would be scanned and aggregated twice and the call table built
    twice.  Both written tables are far smaller than the sentences.
    """
    per_speaker = materialize(SP.speaker_seconds(utterances(spark, root)), "speaker_seconds")
    c = materialize(themed_calls(spark, root, config).select(
        "meeting_id", "title", "start_time", "call_type", "customer_domain", "theme"), "speaker_calls")
    return per_speaker, SP.staff_speakers(per_speaker, c), c


def staff_speakers(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return staff_inputs(spark, root, config)[1]


def talk_time_balance(spark: SparkSession, root: str, t: float = DEFAULT_CONFIG.imbalance_threshold,
                      config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    per_speaker, staff, c = staff_inputs(spark, root, config)
    return SP.talk_time_balance(per_speaker, staff, c, t)


def talk_time_extremes(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return SP.talk_time_extremes(talk_time_balance(spark, root, config=config))


def describe_talk_share(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return Q.describe(materialize(talk_time_balance(spark, root, config=config).select("staff_share")), "staff_share")


def approx_talk_share_quantiles(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return SP.approx_share_deciles(talk_time_balance(spark, root, config=config))


def staff_talk_share(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    per_speaker, staff, c = staff_inputs(spark, root, config)
    return SP.staff_talk_share(per_speaker, staff, c)


def turn_talk_time_balance(spark: SparkSession, root: str, t: float = DEFAULT_CONFIG.imbalance_threshold,
                           config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    per_speaker, staff, c = staff_inputs(spark, root, config)
    turns = SP.speaker_seconds(read_table(spark, root, "speaker_turns"), start="timestamp", end="end_time_ts")
    return SP.turn_talk_time_balance(turns, staff, c, t)


def approx_distinct_speakers(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return SP.approx_distinct_speakers(utterances(spark, root), calls(spark, root, config))


def sentiment_distribution(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Box-plot table of call sentiment score per call type.

    The quantile, whisker and outlier steps all read the scored calls, so the
    two columns they need are written once and read back, instead of each
    branch rebuilding the call table join.
    """
    c = materialize(calls(spark, root, config).filter(F.col("sentiment_score").isNotNull())
                    .select("call_type", "sentiment_score"), "sentiment_distribution")
    q = Q.exact_quantiles(c, "sentiment_score", [0.25, 0.5, 0.75], ["call_type"]).select(
        "call_type", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    fences = q.withColumn("iqr", F.col("q3") - F.col("q1")).select(
        "call_type", "n", "q1", "median", "q3",
        (F.col("q1") - 1.5 * F.col("iqr")).alias("_lf"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hf"))
    s = F.col("sentiment_score")
    # Fences and boxes have one row per call type (three at most), so they are
    # broadcast: a shuffle join keyed by call type would put all calls into
    # three tasks.
    whiskers = c.join(F.broadcast(fences.select("call_type", "_lf", "_hf")), "call_type", "inner").groupBy(
        "call_type").agg(
        F.min(F.when(s >= F.col("_lf"), s)).alias("whisker_low"),
        F.max(F.when(s <= F.col("_hf"), s)).alias("whisker_high"))
    box = fences.join(whiskers, "call_type", "inner")
    outliers = c.join(F.broadcast(box.select("call_type", "whisker_low", "whisker_high")), "call_type", "inner").groupBy(
        "call_type").agg(F.sum(((s < F.col("whisker_low")) | (s > F.col("whisker_high"))).cast("long"))
                         .alias("n_outliers"))
    return box.join(outliers, "call_type", "inner").select(
        "call_type", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def speaker_meta_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per call: share of its transcript speakers named in its speaker map."""
    return SP.speaker_map_coverage(utterances(spark, root), read_table(spark, root, "speaker_meta"))
