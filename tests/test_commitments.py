"""Commitments of accounts that are cut into many parts.  All rows are made up for the tests."""

import datetime as dt

import pytest

from callscope.operators import commitments as CM

START = dt.datetime(2026, 3, 2)
WORDS = "send offer draft price renew budget export login".split()


def text(i):
    return " ".join(sorted({WORDS[i * a % 8] for a in (1, 3, 5, i)}))


# Up to three calls start at the same moment.
CALLS = [(f"c{i * 7 % 60:02}", f"account{i % 4 if i % 3 else 0}", START + dt.timedelta(hours=i // 3),
          [f"Ada: {text(i)}", f"Noor: {text(i + 3)} call{i}"], [(text(i * 5 + 1),)]) for i in range(60)]


@pytest.fixture
def inputs(spark, monkeypatch):
    monkeypatch.setattr(CM, "PART", 11)
    monkeypatch.setattr(CM, "ROWS", 4)
    return (spark.createDataFrame(CALLS, "meeting_id string, customer_domain string, start_time timestamp, "
                                         "action_items array<string>, key_moments array<struct<text: string>>"),
            spark.createDataFrame([("the",)], "word string"))


def first_similar(call, item, least):
    own = set(item.partition(": ")[2].split())
    for other in sorted((o for o in CALLS if o[1] == call[1] and o[2] > call[2]), key=lambda o: (o[2], o[0])):
        texts = [set(t.partition(": ")[2].split()) for t in other[3]] + [set(m[0].split()) for m in other[4]]
        likest = max(len(own & t) / len(own | t) for t in texts)
        if likest >= least:
            return other[0], likest
    return None, None


@pytest.mark.parametrize("least", [0.3, 0.75, 1.0])
def test_first_similar_call_of_a_large_account(inputs, least):
    want = {(c[0], i): first_similar(c, item, least) for c in CALLS for i, item in enumerate(c[3])}
    got = {(r.meeting_id, r.item_index): (r.later_meeting_id, r.likeness) for r in CM.commitment_links(*inputs, least).collect()}
    assert got == want and any(o for o, _ in want.values())


def test_balance_of_owners_in_a_large_account(inputs):
    last = {account: max(c[2] for c in CALLS if c[1] == account) for _, account, *_ in CALLS}
    got = {r.owner: (r.n_items, r.n_due, r.n_taken_up) for r in CM.commitments_by_owner(CM.commitment_links(*inputs), inputs[0]).collect()}
    assert got == {owner: (60, sum(c[2] < last[c[1]] for c in CALLS), sum(first_similar(c, c[3][i], 0.5)[0] is not None for c in CALLS))
                   for i, owner in enumerate(("Ada", "Noor"))}
