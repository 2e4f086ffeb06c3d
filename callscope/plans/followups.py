"""Jobs that link calls with each other: recurring tickets, spreading issues,
commitments and what became of them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.operators import actions as AC
from callscope.operators import commitments as CM
from callscope.operators import incidents as I
from callscope.operators import similarity as SI
from callscope.operators import speakers as SP
from callscope.operators import trends as TR
from callscope.operators import vectors as VE
from callscope.operators.calls import call_embedding_text
from callscope.plans.common import calls, themed_calls, utterances
from callscope.session import materialize, run_dir
from callscope.sources.tables import read_table


def _calls_and_weights(spark: SparkSession, root: str, config: CallConfig) -> tuple[DataFrame, DataFrame]:
    """The call table, written once, and the TF-IDF weights of all its texts."""
    table = materialize(calls(spark, root, config), "calls")
    return table, VE.tfidf(call_embedding_text(table), read_table(spark, root, "stop_words"))


def repeat_tickets(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each support call, the most similar earlier one of the same account."""
    return SI.repeat_tickets(*_calls_and_weights(spark, root, config))


def issue_spread(spark: SparkSession, root: str, days: int = 7, least: float = 0.3,
                 config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each support call, how many other accounts had a similar issue just before."""
    return SI.issue_spread(*_calls_and_weights(spark, root, config), days, least)


def commitment_links(spark: SparkSession, root: str, least: float = 0.5, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each action item with the first later call that takes it up again."""
    links = CM.commitment_links(calls(spark, root, config), read_table(spark, root, "stop_words"), least)
    return links.select("meeting_id", "item_index", "later_meeting_id", "likeness")


def commitments_job(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Writes every commitment with the call that takes it up, and returns the balance of each owner."""
    table = materialize(calls(spark, root, config), "calls")
    out = os.path.join(run_dir(spark, "commitments"), "links")
    CM.commitment_links(table, read_table(spark, root, "stop_words")).write.parquet(out)
    return CM.commitments_by_owner(spark.read.parquet(out), table)


def incident_episodes(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Separate incidents and the accounts that each affected."""
    return I.incident_episodes(materialize(calls(spark, root, config).select("meeting_id", "title", "start_time", "customer_domain"), "calls"),
                               config.incident_pattern, config.incident_window_days)


def topic_trends(spark: SparkSession, root: str, weeks: int = 4, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Topics per week against what the weeks before suggest."""
    return TR.topic_trends(calls(spark, root, config), weeks)


def learned_next_actions(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Which actions usually follow which signals."""
    return AC.learned_next_actions(themed_calls(spark, root, config))


def staff_check(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """The inferred staff list against the e-mail addresses on each call."""
    table = materialize(calls(spark, root, config).select("meeting_id", "customer_domain", "call_type"), "calls")
    heard = materialize(utterances(spark, root).select("folder_id", "speaker_name").distinct(), "heard")
    staff = SP.staff_speakers(heard.withColumnRenamed("folder_id", "meeting_id"), table)
    return SP.staff_check(heard, read_table(spark, root, "meeting_info"), table, staff, config.company_domain)
