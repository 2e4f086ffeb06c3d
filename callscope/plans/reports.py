"""Reports for account, support and sales leaders, and the erasure of one
customer's calls.  Each job takes ``(spark, root)`` and optional parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.functions.columns import email_domains, empty_if_null
from callscope.operators import accounts as A
from callscope.operators import contacts as CO
from callscope.operators import incidents as I
from callscope.operators import moments as M
from callscope.operators import trends as TR
from callscope.plans.common import calls, themed_calls, utterances
from callscope.plans.jobs import Outputs
from callscope.plans.speakers import staff_inputs
from callscope.session import materialize, run_dir
from callscope.sources.tables import read_table, read_with_extra_keys

CALL_TABLES = ("meeting_info", "call_summaries", "utterances", "attendance", "speaker_turns", "speaker_meta")


def account_sentiment_trend(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Whether each account's sentiment rises or falls, in points per week."""
    return A.sentiment_slopes(calls(spark, root, config))


def account_risk_job(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Save-list: every account's health beside competitor mentions, calls during
    the incident and action items that no later call followed up."""
    c = materialize(themed_calls(spark, root, config).select(
        "meeting_id", "title", "start_time", "customer_domain", "theme", "topics", "action_items", "sentiment_score",
        "n_churn_signals", "n_concerns"), "account_risk_calls")
    health = A.scores_from_rollup(materialize(A.account_rollup(c), "account_rollup"))
    window = I.incident_window(c, config.incident_pattern, config.incident_window_days)
    return A.account_risk(health, I.with_inside_window(c, window), config.at_risk_health)


def incident_recovery(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """How long weekly sentiment stayed below its earlier level after the incident."""
    c = materialize(calls(spark, root, config).select(
        "meeting_id", "title", "call_type", "start_time", "sentiment_score"), "incident_calls")
    window = I.incident_window(c, config.incident_pattern, config.incident_window_days)
    return I.incident_recovery(c, window, TR.sentiment_over_time(c, "week"))


def incident_report_job(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the incident report (matching calls, window with its count of
    accounts, sentiment shift and weekly sentiment per call type, affected
    accounts) and return the affected accounts with their sentiment before and
    during the incident."""
    out = Outputs(spark, "incident_report_job")
    c = materialize(calls(spark, root, config).select(
        "meeting_id", "title", "call_type", "customer_domain", "start_time", "sentiment_score"), "incident_calls")
    out.write("incident_calls", I.incident_calls(c, config.incident_pattern))
    window = I.incident_window(c, config.incident_pattern, config.incident_window_days)
    out.write("incident_blast_radius", I.incident_blast_radius(c, window))
    out.write("incident_sentiment_shift", I.incident_sentiment_shift(c, window))
    out.write("weekly_sentiment", TR.sentiment_over_time(c, "week"))
    return out.write("affected_accounts", I.account_impact(c, window))


def staff_coaching(spark: SparkSession, root: str, t: float = DEFAULT_CONFIG.imbalance_threshold,
                   config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per staff member: share of talk on customer calls, and talk-overs."""
    per_speaker, staff, c = staff_inputs(spark, root, config)
    return CO.staff_coaching(utterances(spark, root), per_speaker, staff, c, t)


def account_contacts(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    """Who speaks for each account, how much, and who has gone quiet."""
    per_speaker, staff, c = staff_inputs(spark, root, config)
    return CO.account_contacts(per_speaker, staff, c)


def key_moment_context(spark: SparkSession, root: str) -> DataFrame:
    """The sentence being said at each key moment."""
    return M.key_moment_context(calls(spark, root), utterances(spark, root))


def erase_account_job(spark: SparkSession, root: str, domain: str = "northquill.example") -> DataFrame:
    """Write every call table without the calls that anyone of the customer
    ``domain`` attended or was invited to, check what was written, and return
    the rows removed and kept per table.  The tables under ``root`` stay as
    they are; the new ones lie in a folder of this run."""
    out = run_dir(spark, "erase_account_job")
    people = F.concat(empty_if_null("all_emails"), empty_if_null("invitees"))
    erased = materialize(read_table(spark, root, "meeting_info").filter(
        F.array_contains(email_domains(people), domain.lower())).select("folder_id").distinct(), "erased_folders")
    report = []
    for name in CALL_TABLES:
        rows = read_with_extra_keys(spark, root, name)
        path = os.path.join(out, f"{name}.parquet")
        rows.join(erased, "folder_id", "left_anti").select(*rows.columns).write.mode("errorifexists").parquet(path)
        kept = spark.read.parquet(path)
        if not kept.join(erased, "folder_id", "left_semi").isEmpty():
            raise RuntimeError(f"{path} still holds calls of {domain}")
        n_kept = kept.count()
        report.append((name, rows.count() - n_kept, n_kept))
    return spark.createDataFrame(report, "table_name string, n_removed long, n_kept long")
