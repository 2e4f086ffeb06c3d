"""Results of the jobs that no SQL states: against NumPy, pandas and, for the
tables that the end-to-end jobs write, the reference SQL of the single steps."""

import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from callscope.plans import accounts_sql, calls, calls_sql, jobs, sentiment, speakers_sql, trends_sql
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _unit(x):
    norm = np.linalg.norm(x, axis=-1, keepdims=True)
    return np.divide(x, norm, out=np.zeros_like(x), where=norm > 0)


def test_lexicon_shares_and_call_scores(spark, root):
    sentences = sentiment.lexicon_sentiment(spark, root).collect()
    labels = Counter(r.lexicon_label for r in sentences)
    got = {r.lexicon_label: (r.n, r.share) for r in sentiment.lexicon_label_shares(spark, root).collect()}
    assert got == {k: (n, pytest.approx(n / len(sentences), abs=5.1e-4)) for k, n in labels.items()}

    by_call = defaultdict(list)
    for r in sentences:
        by_call[r.meeting_id].append(r.lexicon_score)
    supplied = {r.meeting_id: r.sentiment_score for r in calls.add_theme(spark, root).select(
        "meeting_id").join(spark.read.parquet(f"{root}/call_summaries.parquet").select(
            F.col("folder_id").alias("meeting_id"), "sentiment_score"), "meeting_id").collect()}
    rows = sentiment.call_lexicon_score(spark, root).collect()
    assert {r.meeting_id: r.sentiment_score for r in rows} == supplied and len(rows) == len(supplied)
    for r in rows:
        own = by_call[r.meeting_id]
        assert r.n_sentences == len(own)
        assert r.lexicon_score == (pytest.approx(np.mean(own)) if own else None)


def _written(spark, summary):
    tables = {r.output: spark.read.parquet(r.path) for r in summary.collect()}
    assert {r.output: r.n_rows for r in summary.collect()} == {name: t.count() for name, t in tables.items()}
    return tables


def test_insights_job(spark, root):
    tables = _written(spark, jobs.insights_job(spark, root))
    for name, sql in {"account_health": accounts_sql.ACCOUNT_HEALTH, "weakest_accounts": accounts_sql.WEAKEST_ACCOUNTS,
                      "incident_calls": trends_sql.INCIDENT_CALLS, "incident_blast_radius": trends_sql.INCIDENT_BLAST_RADIUS,
                      "incident_affected_accounts": trends_sql.INCIDENT_AFFECTED_ACCOUNTS,
                      "incident_sentiment_shift": trends_sql.INCIDENT_SENTIMENT_SHIFT,
                      "weekly_sentiment": trends_sql.SENTIMENT_OVER_TIME, "staff_speakers": speakers_sql.STAFF_SPEAKERS,
                      "talk_time_balance": speakers_sql.TALK_TIME_BALANCE}.items():
        assert_same_rows(tables[name], duck(root, sql))


def test_sentiment_check_job(spark, root):
    tables = _written(spark, jobs.sentiment_check_job(spark, root))
    assert_same_rows(tables["supplied_label_shares"], duck(root, speakers_sql.LABEL_SHARES))
    assert_same_rows(tables["call_type_sentiment"], duck(root, calls_sql.CALL_TYPE_SENTIMENT))
    assert_same_rows(tables["weekly_sentiment"], duck(root, trends_sql.SENTIMENT_OVER_TIME))
    scored = tables["scored_sentences"].toPandas()
    both = scored.dropna(subset=["sentiment_type", "lexicon_label"])
    rate = tables["agreement_rate"].first()
    assert (rate.n_compared, rate.agreement_rate) == (len(both), pytest.approx((both.sentiment_type == both.lexicon_label).mean()))
    pairs = tables["call_lexicon_score"].toPandas()[["lexicon_score", "sentiment_score"]].dropna()
    r = tables["sentiment_correlation"].first()
    assert (r.n_pairs, r.pearson_r) == (len(pairs), pytest.approx(np.corrcoef(pairs.T)[0, 1]))
