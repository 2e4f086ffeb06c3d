"""Removal of repeated byte strings against counting every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from callscope.llm import repeated_bytes

SCHEMA = "doc_id long, text string, start string"


def expected(texts: list[str | None], window: int) -> list[tuple]:
    """``(n_bytes, n_removed, spans, kept)`` of each text."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + window] for d in data for i in range(len(d) - window + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = True
        edge = np.flatnonzero(np.diff(np.r_[False, gone].astype(int)))
        out.append((len(d), int(gone.sum()), [tuple(e) for e in edge.reshape(-1, 2).tolist()],
                    bytes(b for b, g in zip(d, gone) if not g)))
    return out


def texts() -> list[str | None]:
    rng = random.Random(11)

    def prose(n: int) -> str:
        return "".join(rng.choices("abcdefg hijé\n\0", k=n))

    passage, line = prose(300), prose(70)
    copy = prose(500)
    near = [copy[:i] + "#" + copy[i + 1:] for i in range(0, 500, 23)]
    return [None, "", "short", passage + prose(40), prose(90) + passage[20:260] + prose(10) + passage[:200],
            "ab" * 200, "a" * 150, prose(50) + "x" * 130, copy, copy, copy, *near, line[:60] + line[:60],
            *(prose(60) + line + prose(60) for _ in range(30)), *(prose(200) for _ in range(10))]


@pytest.mark.parametrize("crowd, stretch", [(250, 1 << 19), (3, 256)])
def test_equals_counting_windows(spark, monkeypatch, crowd, stretch):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)         # few distinct runs make an anchor crowded
    monkeypatch.setattr(repeated_bytes, "STRETCH", stretch)     # texts are cut into stretches
    rows = [(i % 40 if i % 9 else None, t, "own") for i, t in enumerate(texts())]      # missing and shared ids
    docs = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(repeated_bytes, "GRAM", 30)
    got = repeated_bytes.without_repeats(docs, window=100).collect()
    want = [(r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows], 100))]
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got), key=str) \
        == sorted(want, key=str)


def test_classes_of_common_strings():
    rng = np.random.default_rng(2)
    data = np.concatenate([rng.integers(97, 100, 400), np.full(60, 97), rng.integers(97, 99, 300)]).astype(np.uint8)
    for least in (1, 5, 8, 20):
        order, of = repeated_bytes.common_strings(data, least)
        around = np.concatenate([data, data]).tobytes()
        strings = [around[i:i + least] for i in order.tolist()]
        assert sorted(order.tolist()) == list(range(len(data)))
        assert [a == b for a, b in zip(strings, strings[1:])] == [a == b for a, b in zip(of.tolist(), of.tolist()[1:])]


def test_empty_table(spark):
    assert repeated_bytes.without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
