"""Repair of conversations whose turns are missing, repeated or out of order.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn.  The cheapest way to get there is searched by
iterative-deepening A*: depth first, trying the edits in alphabetical order,
under a bound on the cost that grows until a path fits.  States that failed are
remembered with the budget they failed under.  The first path that is found is
therefore the cheapest, and of equally cheap ones the alphabetically first.
"""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.frames import map_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAST_SIGN = re.compile(r"[^ \t-\r](?=[ \t-\r]*\Z)")
ENDS = frozenset(".!?")
LEGAL = frozenset(["su", "ua", "au"])
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1       # costs; CUT_OFF for each truncated turn that stays

# What a conversation may go on with: state -> role's initial -> next state.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
NEW_TURN = [USER, USER, ASSISTANT, USER]           # where an inserted or renamed turn leads
COMPLETE = (START, ASSISTANT)
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}

REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "turns array<struct<role: string, text: string>>")


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each ``(role, text)``: ``blank``, ``duplicate`` of an
    earlier turn, ``truncated`` before its sentence ended, or an empty string."""
    seen: set[tuple[str, str]] = set()
    out = []
    for turn in turns:
        end = LAST_SIGN.search(turn[1])
        out.append("blank" if end is None else "duplicate" if turn in seen else "" if end[0] in ENDS else "truncated")
        seen.add(turn)
    return out


def least_costs(initials: list[str], found: list[str]) -> list[int]:
    """A lower bound of the cost from each turn on.  Blank and repeated turns
    must go.  Of those left, each separate pair of neighbours that may not
    follow each other needs an edit of its own."""
    out, forced = [0] * (len(initials) + 1), 0
    pairs, pairs_after, following = 0, 0, None      # most separate pairs from the next staying turn on, and after it
    for i in reversed(range(len(initials))):
        if found[i] in ("blank", "duplicate"):
            forced += DELETE
        else:
            forced += CUT_OFF if found[i] else 0
            wrong = following is not None and initials[i] + following not in LEGAL
            pairs, pairs_after = max(pairs, pairs_after + 1) if wrong else pairs, pairs
            following = initials[i]
        out[i] = forced + INSERT * pairs
    return out


def cheapest_edits(initials: list[str], found: list[str]) -> tuple[int, str]:
    """The least cost and its edits: D(elete), I(nsert), K(eep) and R(ename the role)."""
    n, least = len(initials), least_costs(initials, found)
    needed: dict[tuple[int, int], int] = {}         # failed state -> what it costs from there at least

    def steps(at: int, state: int):
        if at < n:
            yield "D", DELETE, at + 1, state
        yield "I", INSERT, at, NEW_TURN[state]
        if at < n and found[at] not in ("blank", "duplicate"):
            cut_off = CUT_OFF if found[at] else 0
            if initials[at] in NEXT[state]:
                yield "K", cut_off, at + 1, NEXT[state][initials[at]]
            yield "R", REROLE + cut_off, at + 1, NEW_TURN[state]

    bound = least[0]
    while True:
        path = [("", 0, START, bound, steps(0, START))]
        short = [bound + DELETE * n + 1]            # per node of the path: by how little the budget failed to suffice
        while path:
            _, at, state, budget, more = path[-1]
            if at == n and state in COMPLETE:
                return bound - budget, "".join(node[0] for node in path)
            for edit, cost, to, after in more:
                left = budget - cost
                lacking = max(least[to], needed.get((to, after), 0)) - left
                if lacking <= 0:
                    path.append((edit, to, after, left, steps(to, after)))
                    short.append(bound + DELETE * n + 1)
                    break
                short[-1] = min(short[-1], lacking)
            else:
                path.pop()
                lacking = short.pop()
                needed[at, state] = budget + lacking
                if path:
                    short[-1] = min(short[-1], lacking)
        bound += lacking


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns.  Inserted ones have an empty text."""
    out, state, rest = [], START, iter(turns)
    for edit in audit:
        turn = next(rest) if edit != "I" else ("", "")
        if edit == "D":
            continue
        state = NEXT[state][turn[0][0]] if edit == "K" else NEW_TURN[state]
        out.append(turn if edit == "K" else (ROLE_OF[state], turn[1]))
    return out


def repair(numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """The report on one conversation, whose turns have these ``numbers``."""
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    cost, audit = cheapest_edits(initials, found)
    known = {n for n in numbers if n is not None}
    return {"gaps": max(known) - min(known) + 1 - len(known) if known else 0,
            **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit,
            "turns": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)]}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` and ``truncated`` turns, ``illegal`` (neighbours whose roles
    may not follow each other), the ``cost`` of the repair, its edits as
    ``audit``, and the repaired ``turns`` in order.

    Turns without a number come first; those that share one follow each other
    by role and text.  A null role or text is one space, hence a role that must
    be renamed or a blank turn.  Rows without ``conv_id`` are one conversation,
    and other columns are ignored.  A conversation is repaired, and returned,
    whole by one task.
    """
    def run(batch: pa.RecordBatch) -> dict:
        reports = [repair([r["turn"] for r in rows], [(r["role"], r["text"]) for r in rows])
                   for rows in batch.column("rows").to_pylist()]
        return {"conv_id": batch.column("conv_id"),
                **{c.split()[0]: [r[c.split()[0]] for r in reports] for c in REPORT.split(", ")[:7]},
                "turns": [r["turns"] for r in reports]}

    row = F.struct(F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    return map_batches(whole, run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}")
