"""Edge cases of the aggregating operators on small made-up inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.operators import accounts as A
from callscope.operators import incidents as I
from callscope.operators import quality as QY
from callscope.operators import speakers as SP
from callscope.operators import summaries as S
from callscope.operators import trends as TR
from callscope.operators.quantiles import describe, exact_quantiles

CALL_SCHEMA = ("meeting_id string, customer_domain string, call_type string, sentiment_score double, "
               "overall_sentiment string, topics array<string>, n_churn_signals int, n_concerns int, "
               "start_time timestamp, theme string, title string")


def _calls(spark, rows):
    return spark.createDataFrame(rows, CALL_SCHEMA)


def test_health_scores(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [
        ("a1", "a.example", "external", 5.0, None, [], 0, 0, t, "X", None),
        ("b1", "b.example", "external", 3.0, None, ["Churn risk"], 1, 0, t, "X", None),
        ("b2", "b.example", "external", 3.0, None, [], 0, 1, t, "Y", None),
        ("c1", "c.example", "external", 1.0, None, ["customer churn"], 2, 0, t, "X", None),
        ("n1", None, "internal", 1.0, None, [], 9, 9, t, "X", None),
    ]
    got = {r.customer_domain: r for r in A.health_scores(_calls(spark, rows)).collect()}
    assert (got["a.example"].health_score, got["b.example"].health_score, got["c.example"].health_score) == (100.0, 50.0, 0.0)
    assert got["b.example"].themes_seen == ["X", "Y"]
    without_c = {r.customer_domain: r.health_score for r in A.health_scores(_calls(spark, rows[:3])).collect()}
    assert without_c["b.example"] == 37.5


def test_health_null_score_and_zero_signal(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("a", "a.example", "external", 3.0, None, [], 0, 0, t, "X", None),
            ("b", "b.example", "external", None, None, [], 0, 0, t, "X", None)]
    got = {r.customer_domain: r.health_score for r in A.health_scores(_calls(spark, rows)).collect()}
    assert got == {"a.example": 75.0, "b.example": None}


def test_negative_share_keeps_nulls_in_denominator(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [(f"c{i}", None, "support", 2.0, lab, [], 0, 0, t, "X", None)
            for i, lab in enumerate(["negative", "positive", None])]
    df = _calls(spark, rows).withColumn("n_technical_issues", F.lit(0)).withColumn("n_positive_pivots", F.lit(0))
    assert S.call_type_sentiment(df).collect()[0].pct_negative_or_mixed_negative == 0.333


def test_weekly_buckets_are_labelled_by_sunday_and_gaps_filled(spark):
    rows = [("a", None, "external", 2.0, None, [], 0, 0, dt.datetime(2030, 1, 6, 23, 59), "X", None),
            ("b", None, "external", 4.0, None, [], 0, 0, dt.datetime(2030, 1, 14, 0, 0), "X", None)]
    got = {r.period_end: r.sentiment_score for r in TR.sentiment_over_time(_calls(spark, rows), "week").collect()}
    assert got == {dt.date(2030, 1, 6): 2.0, dt.date(2030, 1, 13): None, dt.date(2030, 1, 20): 4.0}


@pytest.mark.parametrize("period,expected", [
    ("day", {dt.date(2030, 1, 31), dt.date(2030, 3, 2)}),
    ("month", {dt.date(2030, 1, 31), dt.date(2030, 2, 28), dt.date(2030, 3, 31)}),
    ("quarter", {dt.date(2030, 3, 31)}),
    ("year", {dt.date(2030, 12, 31)}),
])
def test_period_labels(spark, period, expected):
    rows = [("a", None, "external", 2.0, None, [], 0, 0, dt.datetime(2030, 1, 31, 12), "X", None),
            ("b", None, "external", 4.0, None, [], 0, 0, dt.datetime(2030, 3, 2, 1), "X", None)]
    got = {r.period_end for r in TR.sentiment_over_time(_calls(spark, rows), period).collect()}
    assert expected <= got
    if period != "day":
        assert got == expected


def test_incident_window_edges(spark):
    start = dt.datetime(2026, 3, 10, 12)
    s = dt.timedelta(seconds=1)
    d21 = dt.timedelta(days=21)
    rows = [
        ("m", "m.example", "external", 3.0, None, [], 0, 0, start, "X", "INCIDENT: x"),
        ("before", "b.example", "external", 4.0, None, [], 0, 0, start - s, "X", "t"),
        ("end", "e.example", "external", 2.0, None, [], 0, 0, start + d21, "X", "t"),
        ("after", "a.example", "external", 1.0, None, [], 0, 0, start + d21 + s, "X", "t"),
    ]
    calls = _calls(spark, rows)
    w = I.incident_window(calls)
    got = {r.customer_domain: r.n_calls_in_window for r in I.incident_affected_accounts(calls, w).collect()}
    assert got == {"m.example": 1, "e.example": 1}
    shift = I.incident_sentiment_shift(calls, w).collect()[0]
    assert (shift.baseline, shift.trough) == (4.0, 2.0)
    assert I.incident_blast_radius(calls, I.incident_window(calls, "NOMATCH")).count() == 0


def test_staff_and_talk_time(spark):
    calls = spark.createDataFrame([
        ("c1", "x.example", "external", "T"), ("c2", "y.example", "external", "T"),
        ("c3", None, "internal", "T"), ("c4", "x.example", "external", "T"),
        ("c5", "x.example", "external", "T"), ("c6", "x.example", "external", "T"),
        ("c7", "x.example", "external", "T"), ("c8", "x.example", "external", "T"),
    ], "meeting_id string, customer_domain string, call_type string, theme string").withColumn("title", F.lit("t"))
    u = spark.createDataFrame([
        ("c1", "X", 0.0, 1.0), ("c2", "X", 0.0, 1.0), ("c3", "Y", 0.0, 1.0),
        ("c1", "Z", 0.0, 1.0), ("c1", "Z", 0.0, 1.0),
        ("c4", "X", 0.0, 60.0), ("c4", "Q", 0.0, 40.0),
        ("c5", "X", 0.0, 61.0), ("c5", "Q", 0.0, 39.0),
        ("c6", "X", 5.0, 1.0), ("c6", None, 0.0, 10.0),
        ("c7", "X", 5.0, None), ("c7", "Q", 5.0, 1.0),
    ], "folder_id string, speaker_name string, time double, end_time double")
    per = SP.speaker_seconds(u)
    staff = SP.staff_speakers(per, calls)
    assert sorted(r.speaker_name for r in staff.collect()) == ["X", "Y"]
    bal = {r.meeting_id: r for r in SP.talk_time_balance(per, staff, calls, 0.6).collect()}
    assert bal["c4"].staff_share == pytest.approx(0.6) and bal["c4"].flag_imbalanced is False
    assert bal["c5"].staff_share == pytest.approx(0.61) and bal["c5"].flag_imbalanced is True
    assert bal["c6"].staff_share == 0.0 and bal["c6"].flag_imbalanced is True
    assert bal["c7"].staff_share is None and bal["c7"].talk_seconds_total == 0.0 and bal["c7"].flag_imbalanced is False
    assert bal["c8"].staff_share is None and bal["c8"].talk_seconds_total is None and bal["c8"].flag_imbalanced is False
    assert "c3" not in bal


def test_exact_quantiles_match_interpolation(spark):
    import numpy as np
    rng = np.random.default_rng(7)
    vals = list(rng.normal(size=3000).round(2)) + [0.5] * 2000
    df = spark.createDataFrame([(float(v), i % 3) for i, v in enumerate(vals)], "v double, g int")
    got = {r.g: r for r in exact_quantiles(df, "v", [0.1, 0.25, 0.5, 0.9], ["g"]).collect()}
    for g in range(3):
        sub = np.array([v for i, v in enumerate(vals) if i % 3 == g])
        assert [got[g][f"q{i}"] for i in range(4)] == pytest.approx(list(np.quantile(sub, [0.1, 0.25, 0.5, 0.9])))


def test_describe_edges(spark):
    empty = spark.createDataFrame([], "v double")
    row = describe(empty, "v").collect()[0]
    assert row["count"] == 0 and row["mean"] is None and row["q50"] is None
    one = describe(spark.createDataFrame([(2.0,), (None,)], "v double"), "v").collect()[0]
    assert (one["count"], one["std"], one["q25"], one["max"]) == (1, None, 2.0, 2.0)


def test_merge_is_idempotent_and_keeps_whole_copies(spark):
    cols = "meeting_id string, index long, speaker_name string, sentence string"
    incoming = spark.createDataFrame([("a", 0, "X", "hi"), ("a", 0, "X", "hi"), ("a", 1, "Y", "one"),
                                      ("a", 1, "Z", "two"), ("b", 0, None, None)], cols)
    first = QY.merge_by_key(None, incoming, ["meeting_id", "index"])
    again = QY.merge_by_key(first, incoming, ["meeting_id", "index"])
    a, b = sorted(map(tuple, first.collect()), key=repr), sorted(map(tuple, again.collect()), key=repr)
    assert a == b and len(a) == 3
    assert [r for r in a if r[:2] == ("a", 1)][0] in {("a", 1, "Y", "one"), ("a", 1, "Z", "two")}


def test_label_shares_and_crosstab_sum(spark):
    df = spark.createDataFrame([("positive",), ("neutral",), ("neutral",), (None,)], "l string")
    got = {r.l: (r.n, r.share) for r in S.label_shares(df, "l").collect()}
    assert got == {"positive": (1, 0.333), "neutral": (2, 0.667)}
    calls = spark.createDataFrame([("A", "external"), ("A", "support"), ("B", "external")], "theme string, call_type string")
    tab = S.crosstab(calls, "theme", "call_type", S.CALL_TYPES).collect()
    assert sum(r.external + r.internal + r.support for r in tab) == 3
    assert {r.theme: (r.external, r.internal, r.support) for r in tab} == {"A": (1, 0, 1), "B": (1, 0, 0)}


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from callscope.plans.common import themed_calls
    calls = themed_calls(spark, f"{data_dir}/sf0.01")
    a = sorted(map(tuple, A.health_scores(calls).collect()), key=repr)
    b = sorted(map(tuple, A.health_scores(calls.repartition(7, "title")).collect()), key=repr)
    assert a == b
