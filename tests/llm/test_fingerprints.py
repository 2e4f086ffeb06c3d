import random
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from callscope.llm import simhash, syncmers
from tests.llm.rows import frame, sentence, texts


def hashed(*values: int, seed: int = 42) -> int:
    for v in values:
        seed = xxhash.xxh64_intdigest(struct.pack("<Q", v % 2**64), seed)
    return seed - 2**64 if seed >= 2**63 else seed


def parts_of(text: str | None) -> tuple[str, list[int]]:
    """A text's fingerprint and where its parts begin, word by word."""
    words = [xxhash.xxh64_intdigest(w, 42) for w in re.findall(rb"[^ \t-\r]+", (text or "").encode())]
    words = [w - 2**64 if w >= 2**63 else w for w in words]
    pairs = [hashed(a, b) for a, b in zip(words, words[1:])]
    starts = [0] if words else []
    for i in range(1, len(words) - 3):
        first, inner, last = pairs[i:i + 3]
        if min(first, last) <= inner and hashed(first, inner, last) % 4 == 0:
            starts.append(i)
    ends = [*starts[1:], len(words)]
    return "".join(f"{hashed(*words[a:b]) % 2**64 >> 16:012x}" for a, b in zip(starts, ends)), starts


def test_parts_match_plain_loops(spark):
    rows = texts() + [(4000 + n, sentence(random.Random(n), n)) for n in range(1, 9)]
    got = sorted((r.doc_id, (r.fingerprint, r.starts)) for r in syncmers.fingerprints(frame(spark, rows)).collect())
    assert got == sorted((i, parts_of(t)) for i, t in rows)


def test_every_changed_word_changes_the_fingerprint(spark):
    rng = random.Random(9)
    words = sentence(rng, 5000).split()
    rows = [(0, " ".join(words))]
    for i in range(1, 60):
        other = list(words)
        other[rng.randrange(5000)] = "changed"
        rows.append((i, " ".join(other)))
    got = spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", syncmers.text_parts(F.col("text"))["mark"].alias("marks")).cache()
    assert got.select(syncmers.as_text(F.col("marks"))).distinct().count() == len({t for _, t in rows})
    first = got.filter("doc_id = 0").select(F.col("marks").alias("first"))
    assert got.crossJoin(first).agg(F.min(syncmers.likeness(F.col("marks"), F.col("first")))).first()[0] > 0.99


def test_fingerprints_of_an_empty_table(spark):
    assert syncmers.fingerprints(frame(spark, [])).count() == 0
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def brute_force_components(codes, radius=3):
    names = {i: i for i in codes}

    def root(i):
        while names[i] != i:
            i = names[i]
        return i

    for a in codes:
        for b in codes:
            if a < b and (codes[a] ^ codes[b]).bit_count() <= radius:
                x, y = sorted((root(a), root(b)))
                names[y] = x
    return {i: root(i) for i in codes}


def test_near_duplicates_match_all_pairs(spark):
    rows = texts()
    got = simhash.near_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    codes = {r["doc_id"]: int(r["fingerprint"], 16) for r in got}
    assert codes[3000] == codes[3001] == codes[3002] == 0
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_force_components(codes)


@pytest.mark.parametrize("cell", [4, 10_000])
def test_dense_groups_keep_every_link(spark, cell):
    """A chain of codes one to three bits apart, and noise, in shards cut into cells."""
    codes = {i: (1 << (i % 40)) | (1 << ((i * 7) % 50)) for i in range(60)} | {100 + i: (i * 0x9E3779B97F4A7C15) % 2**63 for i in range(60)}
    distinct = {}
    for i, c in codes.items():
        distinct.setdefault(c, i)
    links = simhash.code_links(spark.createDataFrame(list(distinct.items()), "code long, owner long"), cell=cell)
    found = {r["node"]: r["component"] for r in simhash.components(links).collect()}
    expected = brute_force_components({i: c for c, i in distinct.items()})
    assert {i: found.get(i, i) for i in expected} == expected
    if cell > 100:
        assert links.distinct().count() < 10 * len(distinct)
