"""Alerts on runs of bad calls, on made-up calls."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from callscope.operators.alerts import low_score_runs
from callscope.streaming import alerts as AL

SCHEMA = "meeting_id string, call_type string, customer_domain string, start_time timestamp, sentiment_score double"


def made_up_calls(n=300):
    """Few accounts and start times, so ties, long runs and runs over several days occur."""
    rng = random.Random(4)
    start = datetime(2026, 2, 1)
    return [(f"m{i:03}", "external", rng.choice(["a.example", "a.example", "b.example", "c.example", None]),
             rng.choice([start + timedelta(hours=7 * rng.randrange(60)), None] if i % 20 == 0 else
                        [start + timedelta(hours=7 * rng.randrange(60))]),
             rng.choice([None, 1.0, 2.0, 2.9, 3.0, 4.5])) for i in range(n)]


def brute_force(rows, limit, n):
    out = set()
    counted = sorted((c, t, m, s < limit) for m, _, c, t, s in rows if None not in (c, t, s))
    for account, own in groupby(counted, key=lambda r: r[0]):
        own = list(own)
        for low, run in groupby(own, key=lambda r: r[3]):
            run = list(run)
            if low and len(run) >= n:
                out.add((account, run[n - 1][2], run[n - 1][1], len(run), run[-1] == own[-1]))
    return out


@pytest.mark.parametrize("limit,n", [(3.0, 1), (3.0, 2), (4.0, 5), (9.0, 3)])
def test_runs_match_brute_force(spark, limit, n):
    rows = made_up_calls()
    expected = brute_force(rows, limit, n)
    got = low_score_runs(spark.createDataFrame(rows, SCHEMA), limit, n).collect()
    assert expected and len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_late_calls_and_restarts_correct_alerts(spark, tmp_path):
    rows = made_up_calls()
    random.Random(5).shuffle(rows)
    calls, days, checkpoint = (str(tmp_path / name) for name in ("calls", "days", "checkpoint"))
    for end, start in ((120, 0), (300, 120), (300, 300)):       # the last start finds nothing new
        if start < end:
            spark.createDataFrame(rows[start:end], SCHEMA).coalesce(1).write.mode("append").parquet(calls)
        AL.start_account_calls(spark, calls, days, checkpoint).awaitTermination()
        got = AL.current_alerts(spark, days).collect()
        expected = brute_force(rows[:end], 3.0, 2)
        assert len(got) == len(expected) and {tuple(r) for r in got} == expected
