import random

import pytest

from callscope.llm import repeats
from tests.llm.rows import frame, sentence, texts


def brute_force(rows, window):
    """Kept words per (doc_id, text), judged against all documents with smaller ids."""
    first, out = {}, []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i:i + window])] < doc_id:
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out)


@pytest.mark.parametrize("crowd", [1, 5_000])
def test_repeats_match_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rows = texts() + [(4000 + i, "again " * (60 + i)) for i in range(3)]
    got = repeats.without_repeats(frame(spark, rows), window=12)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 12)


@pytest.mark.parametrize("crowd", [1, 5_000])
def test_every_place_of_a_run_in_one_document_is_cut(spark, monkeypatch, crowd):
    """Made-up texts: the second holds twice what the first holds once, among other words."""
    monkeypatch.setattr(repeats, "CROWD", crowd)
    rng = random.Random(8)
    before, passage, after, between = (sentence(rng, n) for n in (20, 16, 20, 30))
    twice = f"{before} {passage} {after}"
    rows = [(1, f"{sentence(rng, 9)} {passage} {sentence(rng, 9)}"), (2, f"{twice} {between} {twice}")]
    got = repeats.without_repeats(frame(spark, rows), window=12)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 12)
    assert [n for _, _, n, _ in brute_force(rows, 12)] == [0, 32]


def test_cut_keeps_columns_and_white_space(spark):
    docs = frame(spark, [(1, "x " * 5 + "a b c d e f g h i j k l"), (2, "one\ntwo  a b c d e f g h i j k l\n three"), (None, None)])
    got = {r["doc_id"]: r["text"] for r in repeats.cut_repeats(docs, window=12).collect()}
    assert got == {1: "x " * 5 + "a b c d e f g h i j k l", 2: "one\ntwo\n three", None: None}
    assert repeats.cut_repeats(docs, window=12).columns == docs.columns
    assert repeats.without_repeats(frame(spark, [])).count() == 0
