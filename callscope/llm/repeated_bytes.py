"""Byte strings that occur more than once anywhere in a corpus, by suffix arrays.

A byte is repeated if a string of ``window`` bytes that covers it also starts at
another place, in the same text or any other.  One suffix array of a large
corpus fits no task, so equal strings are first brought together:

1. The smallest hash of ``gram`` bytes in a window is its anchor.  Equal windows
   have equal anchors, and neighbouring windows mostly share one: they are one
   row, a run.
2. Runs that are equal as a whole repeat in all their windows.  Copies, however
   many, are settled here and are one run from then on.
3. The distinct runs of an anchor are fetched and sorted as suffixes.  From
   their Burrows-Wheeler transform, intervals of suffixes are extended backwards
   breadth-first: all neighbours that share no byte, then one, then two and so
   on.  At ``window`` bytes it stops, and what is still together repeats.
4. An anchor with more than ``CROWD`` distinct runs, such as a common line in
   many different surroundings, is split by anchors of more bytes, up to whole
   windows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.frames import map_batches, sorted_groups
from callscope.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 128              # bytes of the first anchors
CROWD = 1_000           # distinct runs that one suffix array holds of an anchor
STRETCH = 1 << 19       # bytes looked at together; places in it fit PLACE
PLACE = np.uint64((1 << 20) - 1)
SUFFIXES = 1 << 18      # in one suffix array, about
MIX = np.uint64(0x9E3779B97F4A7C15)
KEY = ["anchor", "content", "windows"]
TEXT = ["doc_id", "digest"]         # tells texts apart even where ids are missing or shared
PART = [*TEXT, "origin"]            # a part of a text that begins at the byte ``origin``


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each place on."""
    hashes, wide = _mixed(data.astype(np.uint64) + MIX), 1
    while wide < gram:                      # the last step overlaps what is covered
        step = min(wide, gram - wide)
        hashes = hashes[:-step] * MIX + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        wide += step
    return _mixed(hashes)


def anchored_runs(data: np.ndarray, ends: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """``(start, windows, anchor)`` of each run of windows with a common anchor
    in texts that lie behind each other in ``data`` and stop at ``ends``."""
    if len(data) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = gram_hashes(data, gram)
    least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    wide, reach = 1, window - gram + 1
    while wide < reach:                     # smallest of ever more neighbours, the first of equal ones
        step = min(wide, reach - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    place = (least & PLACE).astype(np.int64)
    across = np.zeros(len(data) + 1, np.int32)          # windows that reach into the next text
    np.add.at(across, np.maximum(np.r_[0, ends[:-1]], ends - window + 1), 1)
    np.add.at(across, ends, -1)
    place[np.cumsum(across[:len(place)]) > 0] = -1
    start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    windows, place = np.diff(np.r_[start, len(least)]), place[start]
    inside = place >= 0
    return start[inside], windows[inside], hashes[place[inside]]


def _run_rows(data: bytes, ends: np.ndarray, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(text, start, windows, anchor, content)`` of the runs of all texts in
    ``data``, where ``text`` numbers them and ``start`` counts from its begin."""
    begins = np.r_[0, ends[:-1]]
    for at in range(0, len(data), STRETCH):
        part = np.frombuffer(data, np.uint8, min(STRETCH + window - 1, len(data) - at), at)
        inner = ends[(ends > at) & (ends < at + len(part))] - at
        start, windows, anchor = anchored_runs(part, np.r_[inner, len(part)], window, gram)
        start += at
        content = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(
            start.tolist(), (start + windows + window - 1).tolist())), np.uint64, len(start))
        text = np.searchsorted(ends, start, "right")
        yield text, start - begins[text], windows, anchor.view(np.int64), content.view(np.int64)


def _bytes_of(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """All ``texts`` behind each other, and where each ends."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = texts.buffers()[2]
    return (data[int(bounds[0]):int(bounds[-1])].to_pybytes() if data else b""), bounds[1:] - bounds[0]


def find_runs(parts: DataFrame, window: int, gram: int) -> DataFrame:
    """The runs of all ``parts(doc_id, digest, origin, copied, text)``; ``start``
    counts from a part's begin."""
    def run(batch: pa.RecordBatch) -> dict:
        data, ends = _bytes_of(batch.column("text"))
        rows = [*_run_rows(data, ends, window, gram), tuple(np.zeros(0, np.int64) for _ in range(5))]
        of, start, windows, anchor, content = map(np.concatenate, zip(*rows))
        own = {c: batch.column(c).to_numpy(zero_copy_only=False)[of] for c in (*PART, "copied")}
        return {"anchor": anchor, "content": content, "windows": windows, "start": start, **own}

    return map_batches(parts, run, "anchor long, content long, windows int, start long, doc_id long, digest long, "
                       "origin long, copied boolean", size=8 * STRETCH)


def sorted_suffixes(data: np.ndarray, least: int) -> np.ndarray:
    """Places of ``data`` in the order of what follows each, round its end,
    compared over ``least`` bytes or more."""
    rank, known = data.astype(np.uint64), 1
    while known < 8:
        rank, known = rank << np.uint64(8 * known) | np.roll(rank, -known), 2 * known
    while True:
        order = np.argsort(rank)
        if known >= least:
            return order
        new = np.r_[np.uint64(0), np.cumsum(np.diff(rank[order]) != 0, dtype=np.uint64)]
        rank = np.empty_like(new)
        rank[order] = new
        if int(new[-1]) == len(data) - 1:
            return order
        rank, known = rank << np.uint64(32) | np.roll(rank, -known), 2 * known


def common_strings(data: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """``(order, class)``: the sorted suffixes of ``data`` and, for each, the
    number of its class; those of a class begin with the same ``least`` bytes.

    An interval of suffixes that begin with a string ends where the next one
    does not.  Put before the string, each byte that precedes a suffix of the
    interval gives an interval of strings one byte longer.  If its end was not
    known yet, the neighbours there share exactly the shorter length, and the
    interval is extended in the next round."""
    order, n = sorted_suffixes(data, least), len(data)
    before = data[order - 1]                            # the Burrows-Wheeler transform
    grouped = np.argsort(before, kind="stable")
    moved = np.empty(n, np.int64)                       # where the suffix one byte longer stands
    moved[grouped] = np.arange(n)
    again = np.full(n, n, np.int64)                     # next place with the same byte before it
    same = before[grouped[1:]] == before[grouped[:-1]]
    again[grouped[:-1][same]] = grouped[1:][same]
    earlier = np.full(n, -1, np.int64)                  # and the one before
    earlier[grouped[1:][same]] = grouped[:-1][same]
    keys = before[grouped].astype(np.int64) * n + grouped
    ends = np.zeros(n + 1, bool)
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        size = high - low
        first = np.cumsum(size) - size
        at = np.arange(int(size.sum())) + np.repeat(low - first, size)
        last = np.flatnonzero(again[at] >= np.repeat(high, size))       # of its byte in the interval
        last = last[~ends[moved[at[last]] + 1]]
        if not len(last):
            break
        at, begin = at[last], np.repeat(low, size)[last]
        high, low = moved[at] + 1, moved[at]
        several = earlier[at] >= begin                  # otherwise the byte's first place there is its last
        low[several] = np.searchsorted(keys, before[at[several]].astype(np.int64) * n + begin[several])
        ends[high] = True
    return order, np.cumsum(ends[:n])


def repeated_in(runs: pd.DataFrame, window: int) -> pd.DataFrame:
    """``(doc_id, digest, start, windows)``: windows of the not yet ``copied``
    ones of ``runs`` that stand in these runs more than once."""
    data = np.frombuffer(b"\0".join([*runs["bytes"], b""]), np.uint8)
    count = runs["windows"].to_numpy()
    begins = np.cumsum(count + window) - count - window
    run = np.full(len(data), -1, np.int32)              # the run whose window starts here
    within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    run[np.repeat(begins, count) + within] = np.repeat(np.arange(len(runs)), count)
    order, of = common_strings(data, window)
    whole = run[order] >= 0
    order, of = order[whole], of[whole]
    found = np.zeros(len(data), bool)
    found[order[np.bincount(of)[of] > 1]] = True
    found[run >= 0] &= ~runs["copied"].to_numpy()[run[run >= 0]]
    edge = np.diff(np.r_[False, found, False].astype(np.int8))
    start, stop = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
    of_run = run[start]
    return pd.DataFrame({"doc_id": runs["doc_id"].to_numpy()[of_run], "digest": runs["digest"].to_numpy()[of_run],
                         "start": runs["start"].to_numpy()[of_run] + start - begins[of_run], "windows": stop - start})


def _by_suffix_arrays(runs: DataFrame, window: int) -> DataFrame:
    """``repeated_in`` for all anchors, several small ones in one suffix array."""
    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for group in sorted_groups(frames, ["anchor"]):
            more = int(group["windows"].sum()) + window * len(group)
            if held and size + more > SUFFIXES:
                yield repeated_in(pd.concat(held, ignore_index=True), window)
                held, size = [], 0
            held.append(group)
            size += more
        if held:
            yield repeated_in(pd.concat(held, ignore_index=True), window)

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        build, "doc_id long, digest long, start long, windows int")


def _with_bytes(parts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """``runs`` with the ``bytes`` that their windows cover; ``start`` now counts
    from the text's begin."""
    place = ["anchor", "start", "windows", "copied"]
    wanted = runs.groupBy(*PART).agg(F.collect_list(F.struct(*place)).alias("runs"))

    def fetch(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {c: [] for c in (*place, *TEXT, "bytes")}
        columns = [*(batch.column(c) for c in PART), batch.column("text").cast(pa.binary()), batch.column("runs")]
        for doc_id, digest, origin, text, own in zip(*(c.to_pylist() for c in columns)):
            for r in own:
                row = (r["anchor"], origin + r["start"], r["windows"], r["copied"], doc_id, digest,
                       text[r["start"]:r["start"] + r["windows"] + window - 1])
                for column, value in zip(out.values(), row):
                    column.append(value)
        return out

    return map_batches(parts.drop("copied").join(wanted, PART), fetch, "anchor long, start long, windows int, copied boolean, "
                       "doc_id long, digest long, bytes binary", size=8 * STRETCH)


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``(doc_id, digest, start, windows)``: runs of windows that also start elsewhere."""
    gram, found = min(GRAM, window), []
    parts = texts.select(*TEXT, F.lit(0).cast("long").alias("origin"), F.lit(False).alias("copied"), "text")
    while True:
        runs = materialize(find_runs(parts, window, gram), "byte-runs")
        distinct = materialize(runs.groupBy(*KEY).agg(
            F.min(F.struct(*PART, "start")).alias("place"), (F.bool_or("copied") | (F.count("*") > 1)).alias("copied")), "distinct-byte-runs")
        found.append(runs.filter("NOT copied").join(distinct.filter("copied").select(*KEY), KEY).select(
            *TEXT, (F.col("origin") + F.col("start")).alias("start"), "windows"))
        anchors = materialize(distinct.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "shared-anchors")
        shared = distinct.join(anchors, "anchor").select(
            F.when(F.col("n") <= CROWD, F.col("anchor")).alias("anchor"), "windows", "place.*", "copied")
        shared = materialize(_with_bytes(parts, shared, window), "run-bytes")
        found.append(materialize(_by_suffix_arrays(shared.filter("anchor IS NOT NULL"), window), "repeated-bytes"))
        crowded = shared.filter("anchor IS NULL")
        if gram == window or crowded.isEmpty():
            break
        parts = crowded.select(*TEXT, F.col("start").alias("origin"), "copied", F.col("bytes").alias("text"))
        gram += (window - gram + 1) // 2        # half as many anchors to choose from, so at most twice the runs
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def without_repeats(docs: DataFrame, window: int = 400) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, spans, kept)`` for every row of ``docs``.

    ``spans`` are the longest stretches of the text's UTF-8 bytes that repeated
    windows cover, as ``(start, stop)``, and ``kept`` is the rest, as bytes.
    All places of a repeated string lose it, the first one too, and matches
    never cross documents.  Null and empty texts have no bytes; a text below
    ``window`` bytes keeps all; repeated rows are copies of each other; rows
    without ``doc_id`` are treated like any other.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_id"),
                        F.xxhash64("text").alias("digest"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                        F.col("doc_id").isNull().alias("nameless"))
    repeats = repeated_windows(texts.filter(F.octet_length("text") >= window).drop("nameless"), window).groupBy(*TEXT).agg(
        F.collect_set(F.struct("start", "windows")).alias("repeats"))

    def cut(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {c: [] for c in ("n_bytes", "n_removed", "spans", "kept")}
        for text, repeats in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeats").to_pylist()):
            spans: list[list[int]] = []
            for start, stop in sorted((r["start"], r["start"] + r["windows"] + window - 1) for r in repeats or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], stop)
                else:
                    spans.append([start, stop])
            kept, at = [], 0
            for start, stop in spans:
                kept.append(text[at:start])
                at = stop
            kept.append(text[at:])
            out["n_bytes"].append(len(text))
            out["n_removed"].append(sum(b - a for a, b in spans))
            out["spans"].append([{"start": a, "stop": b} for a, b in spans])
            out["kept"].append(b"".join(kept))
        doc_id = [None if gone else i for i, gone in zip(batch.column("doc_id").to_pylist(), batch.column("nameless").to_pylist())]
        return {"doc_id": doc_id, **out}

    return map_batches(texts.join(repeats, TEXT, "left"), cut, "doc_id long, n_bytes long, n_removed long, "
                       "spans array<struct<start: long, stop: long>>, kept binary", size=8 * STRETCH)
