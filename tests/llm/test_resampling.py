"""Importance resampling against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from callscope.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score string"


def features(text: str | None, longest: int = 1) -> list[int]:
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
            for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest=1):
    """Every document's weight and score, and the drawn ones in order."""
    s, t = (Counter(b for text in texts for b in features(text, longest)) for texts in ([d[1] for d in docs], target))
    n_s, n_t = sum(s.values()), sum(t.values())
    out = []
    for doc_id, text, _ in docs:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
                     for b in features(text, longest))
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, len(features(text, longest)), weight, score, len(features(text))))
    able = sorted((d for d in out if d[4] >= 20), key=lambda d: (-d[3], d[0] is None, d[0] or 0))
    return [d[:4] for d in out], [d[:4] for d in able[:len(able) * 10 // 100]]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(7)
    words = ["plain", "Text", "große", "naïve", "x9", "THE", "rare-ish", "日本"] + [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))), "own") for i in range(400)]
    return rows + [(None, "plain text " * 15, None), (500, None, None), (501, "", None)] + rows[:30] * 3


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_computation(spark, docs, longest):
    target = ["The plain text, the PLAIN text.", None, "große w1 w2"]
    got = resampling.resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"),
                              longest=longest).collect()
    every, drawn = expected(docs, target, longest)
    assert sorted([tuple(r)[:4] for r in got], key=str) == sorted(every, key=str)
    ranked = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [tuple(r)[:4] for r in ranked] == drawn


def test_quickselect_finds_every_rank(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 9), rng.randint(0, 3), place) for place in range(150)]
    df = spark.createDataFrame(rows, "score long, order_id long, place long").cache()
    in_order = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    for rank in (1, 2, 75, 149, 150):
        assert tuple(resampling.row_of_rank(df, rank)) == in_order[rank - 1]


def test_empty_tables_and_too_few_documents(spark):
    none, target = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "text string")
    assert resampling.resample(none, target).collect() == []
    few = resampling.resample(spark.createDataFrame([(1, "word " * 30, None)] * 9, SCHEMA), target).collect()
    assert len(few) == 9 and all(r["rank"] is None for r in few)
