"""Presence from join/leave events and speaker-map coverage, against
brute-force Python versions on small made-up inputs."""

import random

from callscope.operators.attendance import attendance_presence
from callscope.operators.speakers import speaker_map_coverage

EVENT_SCHEMA = "folder_id string, participant_name string, timestamp long, type string, time double, device string"


def _brute_presence(events):
    """Replay each participant's events in order as a two-state machine; an
    open interval ends at the call's last event of any kind."""
    last_event = {}
    for e in events:
        if e[4] is not None:
            last_event[e[0]] = max(last_event.get(e[0], e[4]), e[4])
    events = sorted(set(e for e in events if e[1] is not None and e[4] is not None and e[3] in ("Join", "Leave")),
                    key=lambda e: (e[0], e[1], e[4], 0 if e[3] == "Leave" else 1,
                                   e[2] is None, e[2] if e[2] is not None else 0))
    out = {}
    for e in events:
        call, who, _, kind, t = e[:5]
        st = out.setdefault((call, who), {"open": None, "n": 0, "first": None, "last_leave": None, "secs": 0.0})
        if kind == "Join" and st["open"] is None:
            st["open"], st["n"] = t, st["n"] + 1
            st["first"] = t if st["first"] is None else min(st["first"], t)
        elif kind == "Leave" and st["open"] is not None:
            st["secs"] += max(t - st["open"], 0.0)
            st["last_leave"] = t if st["last_leave"] is None else max(st["last_leave"], t)
            st["open"] = None
    rows = {}
    for (call, who), st in out.items():
        if st["n"] == 0:
            continue
        secs = st["secs"] + (max(last_event[call] - st["open"], 0.0) if st["open"] is not None else 0.0)
        rows[(call, who)] = (st["n"], st["first"], st["last_leave"], secs, st["open"] is not None)
    return rows


def _spark_presence(spark, events):
    df = attendance_presence(spark.createDataFrame([e + (None,) for e in events], EVENT_SCHEMA))
    return {(r.meeting_id, r.participant_name): (r.n_intervals, r.first_join, r.last_leave, r.seconds_present,
                                                 r.present_at_end) for r in df.collect()}


def _assert_same(got, want):
    assert got.keys() == want.keys()
    for k in want:
        g, w = got[k], want[k]
        assert g[0] == w[0] and g[1] == w[1] and g[2] == w[2] and g[4] == w[4], (k, g, w)
        assert abs(g[3] - w[3]) < 1e-9, (k, g, w)


def test_presence_edge_cases(spark):
    # Made-up events: out of order, a duplicate, a rejoin, a leave before any
    # join, a reconnect at the same instant, a join never closed, bad rows.
    ev = [
        ("c1", "Ann", 3, "Leave", 30.0), ("c1", "Ann", 1, "Join", 10.0), ("c1", "Ann", 1, "Join", 10.0),
        ("c1", "Ann", 5, "Join", 50.0), ("c1", "Ann", 7, "Leave", 70.0),
        ("c1", "Bob", 2, "Leave", 5.0), ("c1", "Bob", 4, "Join", 20.0), ("c1", "Bob", 6, "Join", 25.0),
        ("c1", "Bob", 8, "Leave", 40.0), ("c1", "Bob", 9, "Leave", 45.0),
        ("c1", "Cy", 10, "Join", 15.0), ("c1", "Cy", 11, "Leave", 35.0), ("c1", "Cy", 11, "Join", 35.0),
        ("c1", "Dee", 12, "Join", 60.0),
        ("c1", None, 13, "Join", 1.0), ("c1", "Eve", 14, "Join", None), ("c1", "Fay", 15, "join", 5.0),
        ("c2", "Ann", 16, "Leave", 9.0),
        ("c2", "Gus", 17, "Join", 100.0), ("c2", "Gus", 18, "Leave", 90.0),
    ]
    got = _spark_presence(spark, ev)
    _assert_same(got, _brute_presence(ev))
    assert got[("c1", "Ann")][:4] == (2, 10.0, 70.0, 40.0)
    assert got[("c1", "Bob")][:4] == (1, 20.0, 40.0, 20.0)
    assert got[("c1", "Cy")] == (2, 15.0, 35.0, 55.0, True)
    assert got[("c1", "Dee")] == (1, 60.0, None, 10.0, True)
    assert ("c2", "Ann") not in got and ("c1", "Fay") not in got
    assert got[("c2", "Gus")] == (1, 100.0, None, 0.0, True)


def test_presence_random_against_brute_force(spark):
    rng = random.Random(7)
    ev = []
    for i in range(400):
        call = f"c{rng.randrange(5)}"
        who = rng.choice(["Ann", "Bob", "Cy", "Dee", None])
        t = float(rng.randrange(0, 60))
        ev.append((call, who, rng.randrange(3), rng.choice(["Join", "Leave", "Join"]), t))
    ev += ev[:40]
    _assert_same(_spark_presence(spark, ev), _brute_presence(ev))


def test_speaker_map_coverage(spark):
    # Made-up transcript rows and speaker maps.
    sentences = spark.createDataFrame([
        ("c1", "Ann"), ("c1", " ann"), ("c1", "Bob"), ("c1", "Zed"), ("c1", None), ("c1", "Zed"),
        ("c2", "Cy"),
        ("c3", "Dee"),
    ], "folder_id string, speaker_name string")
    meta = spark.createDataFrame([
        ("c1", {"0": "ANN", "1": "Bob", "2": None, "3": "Quin"}),
        ("c2", {}),
        ("c9", {"0": "Ann"}),
    ], "folder_id string, speakers map<string,string>")
    got = {r.meeting_id: r for r in speaker_map_coverage(sentences, meta).collect()}
    assert set(got) == {"c1", "c2", "c3"}
    c1 = got["c1"]
    assert (c1.has_speaker_map, c1.n_speakers, c1.n_mapped, c1.unmapped) == (True, 3, 2, ["zed"])
    assert abs(c1.coverage - 2 / 3) < 1e-12
    assert (got["c2"].has_speaker_map, got["c2"].coverage, got["c2"].unmapped) == (True, 0.0, ["cy"])
    assert (got["c3"].has_speaker_map, got["c3"].n_mapped) == (False, 0)
