"""Conversation repair against a search of all edits.  All turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from callscope.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest(initials: list[str], found: list[str]) -> tuple[int, str]:
    """Tries edit lists in the order of cost and spelling until one gives sound roles."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(initials) and SOUND.fullmatch(roles):
            return cost, edits
        if not any(SOUND.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 2, edits + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, roles))
            if found[at] in ("", "truncated"):
                more = cost + (found[at] == "truncated")
                heapq.heappush(queue, (more, edits + "K", at + 1, roles + initials[at]))
                for role in "ua":
                    heapq.heappush(queue, (more + 2, edits + "R", at + 1, roles + role))


def test_first_path_is_the_cheapest_and_alphabetically_first():
    rng = random.Random(5)
    for _ in range(300):
        initials = rng.choices("uuaasx", k=rng.randint(0, 4))
        found = rng.choices(["", "", "truncated", "blank", "duplicate"], k=len(initials))
        assert turn_repair.cheapest_edits(initials, found) == cheapest(initials, found), (initials, found)


def test_bound_never_exceeds_the_cost():
    rng = random.Random(6)
    for _ in range(300):
        initials = rng.choices("uuuaaasx", k=rng.randint(0, 40))
        found = rng.choices(["", "", "truncated", "blank", "duplicate"], k=len(initials))
        assert turn_repair.least_costs(initials, found)[0] <= turn_repair.cheapest_edits(initials, found)[0]


def test_long_conversation_is_repaired_whole():
    turns = [("user" if i % 3 else "assistant", f"Line {i}.") for i in range(30_000)]
    report = turn_repair.repair(list(range(30_000)), turns)
    assert SOUND.fullmatch("".join(t["role"][0] for t in report["turns"]))
    assert report["illegal"] == 10_000 and len(report["turns"]) >= 20_000


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", None), (1, 1, "user", "Hello?", None),
        (1, 3, "assistant", "I will look", None), (1, 4, "user", " \t", None),
        (2, None, None, None, None),
        (3, 0, "user", "Hi.", None), (3, 5, "assistant", "Yes!  ", None),
        (None, 0, "assistant", "Alone.", None)]
    got = {r.conv_id: r for r in turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 1)
    assert (one.cost, one.audit) == (7, "KKDKD")
    assert [tuple(t) for t in one.turns] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "I will look")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].turns) == (0, 1, "D", [])
    assert (got[3].gaps, got[3].cost, got[3].audit) == (4, 0, "KK")
    assert [tuple(t) for t in got[None].turns] == [("user", ""), ("assistant", "Alone.")]


def test_empty_table(spark):
    assert turn_repair.repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
