"""Similar calls where accounts and weeks are cut into many parts.  All rows are made up for the tests."""

import datetime as dt

import pytest

from callscope.operators import similarity as SI

START = dt.datetime(2026, 3, 2)
# Every call holds the first term, so all of them are linked; half of them are alike.
CALLS = [(f"c{i:02}", "support", f"account{i % 5 if i % 3 else 0}", START + dt.timedelta(hours=5 * (i * 7 % 60))) for i in range(60)]
WEIGHTS = {c[0]: {"the": 0.6, f"rare{i % 9}": 0.8} if i % 7 else {} for i, c in enumerate(CALLS)}


@pytest.fixture
def inputs(spark, monkeypatch):
    monkeypatch.setattr(SI, "PART", 7)
    monkeypatch.setattr(SI, "ROWS", 3)
    return (spark.createDataFrame(CALLS, "meeting_id string, call_type string, customer_domain string, start_time timestamp"),
            spark.createDataFrame([(i, t, w) for i, own in WEIGHTS.items() for t, w in own.items()], "meeting_id string, term string, weight double"))


def likeness(a, b):
    return sum(w * WEIGHTS[b[0]].get(t, 0.0) for t, w in WEIGHTS[a[0]].items())


@pytest.mark.parametrize("least", [0.3, 0.9])
def test_spread_counts_every_match_once(inputs, least):
    want = {}
    for c in CALLS:
        found = [o for o in CALLS if o[2] != c[2] and dt.timedelta(0) < c[3] - o[3] <= dt.timedelta(days=2) and likeness(c, o) >= least - 1e-9]
        want[c[0]] = (len(found), len({o[2] for o in found}), min((o[3] for o in found), default=None))
    assert {r.meeting_id: tuple(r)[3:] for r in SI.issue_spread(*inputs, days=2, least=least).collect()} == want


def test_most_similar_call_of_a_large_account(inputs):
    got = {r.meeting_id: r for r in SI.repeat_tickets(*inputs).collect()}
    assert len(got) == len(CALLS)
    for c in CALLS:
        earlier = {o[0]: likeness(c, o) for o in CALLS if o[2] == c[2] and o[3] < c[3]}
        row = got[c[0]]
        assert row.similarity == (pytest.approx(max(earlier.values())) if earlier else None)
        assert earlier.get(row.earlier_meeting_id) == row.similarity if not earlier else earlier[row.earlier_meeting_id] == pytest.approx(row.similarity)
