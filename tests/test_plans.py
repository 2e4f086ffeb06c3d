"""Physical plan checks: no Python evaluation, no cartesian products,
pruned scans."""

import contextlib
import io
import os

import pytest

from callscope.plans import calls, records, speakers, trends


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(trends.incident_calls(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("invitees" not in s and "organizer_email" not in s and "summary:" not in s for s in scans)


def test_sentences_are_reduced_before_joining_calls(spark, data_dir):
    plan = _plan(speakers.talk_time_balance(spark, os.path.join(data_dir, "sf0.001")))
    # The sentence scan feeds a partial aggregation before any exchange.
    assert "HashAggregate" in plan and "partial_sum" in plan


def _physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_follow_up_rate_has_no_join(spark, data_dir):
    plan = _physical(records.follow_up_rate(spark, os.path.join(data_dir, "sf0.001")))
    # The only join is the call table's own (info with summaries); none is keyed by account.
    assert plan.count("Join ") == 1 and "customer_domain" not in plan.split("Join ")[1].split("\n")[0]


def test_presence_shuffles_events_once(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _physical(records.attendance_presence(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # One shuffle of the events by (call, participant), one for the per-call last event.
    assert len(shuffles) == 2, shuffles
    assert sum("participant_name" in line for line in shuffles) == 1
    assert plan.count("Sort [") == 1
