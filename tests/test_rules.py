"""Hand-worked cases for call types and every theme rule."""

import pytest
from pyspark.sql import functions as F

from callscope.functions import columns as C
from callscope.functions import themes as TH
from callscope.operators.calls import build_calls, add_theme

TWO = ["a@vendor.example", "b@globex.example"]
ONE = ["a@vendor.example"]

# (title, theme, call type with two domains, call type with one domain)
TITLES = [
    ("Detect Outage - Status Call", TH.INCIDENT, "external", "internal"),
    ("INCIDENT: Queue Backlog", TH.INCIDENT, "external", "internal"),
    ("Storage Root Cause Analysis", TH.INCIDENT, "external", "internal"),
    ("Acme / Globex - SOC 2 Renewal", TH.COMPLIANCE, "external", "internal"),
    ("Platform Standup", TH.ROADMAP, "external", "internal"),
    ("Comply v2 - Scope Review", TH.ROADMAP, "external", "internal"),
    ("Win/Loss Readout", TH.COMPETITIVE, "external", "internal"),
    ("Support Case #11 - Invoice Question", TH.BILLING, "support", "support"),
    ("Support Case #12 - Dashboard Down", TH.INCIDENT, "support", "support"),
    ("Support Case #13 - Custom Report", TH.FEEDBACK, "support", "support"),
    ("Support Case #14 - Comply v2 Login Error", TH.TECH_SUPPORT, "support", "support"),
    ("Acme / Globex - Urgent Contract Call", TH.INCIDENT, "external", "internal"),
    ("Acme / Globex - Pricing Review", TH.COMMERCIAL, "external", "internal"),
    ("Acme / Globex - Onboarding", TH.ONBOARDING, "external", "internal"),
    ("Acme / Globex - Vendor Comparison", TH.COMPETITIVE, "external", "internal"),
    ("Acme / Globex - HIPAA Check", TH.COMPLIANCE, "external", "internal"),
    ("Acme / Globex - Product Demo", TH.FEEDBACK, "external", "internal"),
    ("Acme / Globex - Roadmap", TH.ROADMAP, "external", "internal"),
    ("Acme / Globex - Check-in", TH.COMMERCIAL, "external", "internal"),
    ("URGENT: Globex Cannot Log In", TH.INCIDENT, "support", "internal"),
    ("escalation: Globex Sync Stuck", TH.INCIDENT, "support", "internal"),
    (" Support Case #15 - Leading Space", TH.OTHER, "support", "support"),
    ("Team Lunch", TH.OTHER, "external", "internal"),
]


def _calls(spark, rows):
    """rows: (folder_id, title, emails, topics); made-up call records."""
    info = spark.createDataFrame(
        [(f, t, e) for f, t, e, _ in rows],
        "folder_id string, title string, all_emails array<string>").withColumn(
        "start_time", F.lit(None).cast("timestamp")).withColumn("duration", F.lit(None).cast("double"))
    summ = spark.createDataFrame(
        [(f, tp) for f, _, _, tp in rows], "folder_id string, topics array<string>")
    for c, t in [("summary", "string"), ("action_items", "array<string>"), ("overall_sentiment", "string"),
                 ("sentiment_score", "double"),
                 ("key_moments", "array<struct<time:double,text:string,type:string,speaker:string>>")]:
        summ = summ.withColumn(c, F.lit(None).cast(t))
    return add_theme(build_calls(info, summ))


def test_every_title_rule(spark):
    rows = []
    for i, (title, _, _, _) in enumerate(TITLES):
        rows.append((f"two{i}", title, TWO, []))
        rows.append((f"one{i}", title, ONE, []))
    got = {r.meeting_id: (r.theme, r.call_type) for r in _calls(spark, rows).collect()}
    for i, (title, theme, two, one) in enumerate(TITLES):
        assert got[f"two{i}"] == (theme, two), title
        assert got[f"one{i}"] == (theme, one), title


def test_topic_rules_and_missing_emails(spark):
    rows = [
        ("a", "Acme / Globex - Check-in", TWO, ["sla breach"]),
        ("b", "Support Case #14 - Comply v2 Login Error", TWO, ["test coverage"]),
        ("c", "Support Case #14 - Comply v2 Login Error", TWO, ["platform", "outage"]),
        ("d", "Acme / Globex - Check-in", None, []),
        ("e", "URGENT: Globex Cannot Log In", None, []),
        ("f", "Team Lunch", None, []),
        ("g", None, TWO, None),
    ]
    got = {r.meeting_id: r for r in _calls(spark, rows).collect()}
    assert got["a"].theme == TH.INCIDENT
    assert got["b"].theme == TH.BILLING          # 'coverage' contains 'overage'
    assert got["c"].theme == TH.INCIDENT         # phrase spans two topics
    assert (got["d"].call_type, got["e"].call_type, got["f"].call_type) == ("external", "support", "internal")
    assert got["g"].theme == TH.OTHER and got["g"].call_type == "external" and got["g"].topics == []


def test_domains_and_customer(spark):
    df = spark.createDataFrame([(["a@Vendor.example", "b@z.example", "b@z.example", "c@b.example"],),
                                (None,), (["dial-in 555", " x@Q.example"],)], "e array<string>")
    rows = df.select(F.coalesce(F.size("e"), F.lit(0)).alias("n"), C.email_domains("e").alias("d")).select(
        "n", "d", C.customer_domain("d").alias("c")).collect()
    assert (rows[0].n, rows[0].d, rows[0].c) == (4, ["b.example", "vendor.example", "z.example"], "b.example")
    assert (rows[1].n, rows[1].d, rows[1].c) == (0, [], None)
    assert rows[2].d == ["dial-in 555", "q.example"] and rows[2].c == "dial-in 555"


def test_title_strip_covers_tabs(spark):
    df = spark.createDataFrame([(" \tSupport case #7 x\t",), ("urgent: \t",)], "t string")
    got = [r[0] for r in df.select(C.call_type("t", F.lit(2))).collect()]
    assert got == ["support", "support"]


@pytest.mark.parametrize("score,label", [(-0.05, "negative"), (0.0, "neutral"), (0.05, "neutral"),
                                         (0.0501, "positive"), (None, None), (1.5, None), (-1.01, None)])
def test_sentiment_bins(spark, score, label):
    df = spark.createDataFrame([(score,)], "s double")
    assert df.select(C.sentiment_label("s")).collect()[0][0] == label


def test_key_moment_counts_are_exact_type_matches(spark):
    km = [(1.0, "x", "churn_signal", None), (None, "y", "Churn_Signal", "a"), (2.0, "z", "concern", "b")]
    df = spark.createDataFrame([(km,), (None,)], "k array<struct<time:double,text:string,type:string,speaker:string>>")
    rows = df.select(C.count_moments("k"), C.count_moments("k", "churn_signal"), C.count_moments("k", "concern")).collect()
    assert tuple(rows[0]) == (3, 1, 1) and tuple(rows[1]) == (0, 0, 0)
