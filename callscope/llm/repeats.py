"""Passages that an earlier document already holds, by sorted suffixes.

A passage repeats where ``window`` words in a row also occur in a document with
a smaller id.  The suffix of every word would be too much to group, so only
repeats that can exist are looked at:

1. Every window belongs to the smallest hash of ``PREFIX`` words in it, its
   prefix group.  Equal windows choose equal prefixes.  Neighbouring windows
   mostly choose the same one, and are one row: a run.
2. Runs that are equal word by word need no tree: the smallest id keeps its
   run, and the others lose theirs.  A passage shared by a third of the corpus
   thus comes down to one run.
3. The distinct runs of a prefix group that several documents reach are
   fetched with their words, and the group's suffixes, each cut to ``window``
   words, are sorted, so that equal ones stand together: a node.  Each node
   keeps its smallest id.  A group with more
   than ``CROWD`` distinct runs is split by longer prefixes, of ``window``
   words, at which a node is a pre-aggregated minimum.
4. A document may hold the same run several times.  Only its first place is
   fetched, and what is found there holds at the others too.

Words are compared by 64-bit hashes of words and of word sequences.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.frames import map_batches, sorted_groups, whole_texts
from callscope.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[ \t-\r]*[^ \t-\r]+")      # with the white space before it
PREFIX = 8
CROWD = 5_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sequences:
    """Hashes of word sequences of one text, from running sums."""

    def __init__(self, hashes: np.ndarray):
        powers = _powers(BASE, len(hashes))
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * powers[:-1])]
        self.shift = _powers(INVERSE, len(hashes))

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the words ``start`` to ``stop``, wherever they stand."""
        return _mixed((self.sums[stop] - self.sums[start]) * self.shift[start])


def window_runs(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """``(prefix, content, start, windows)`` of each run of windows that share a
    prefix group; ``content`` is the hash of all words that the run covers."""
    sequences, n = Sequences(hashes), len(hashes) - window + 1
    at = np.arange(len(hashes) - PREFIX + 1)
    least, wide, reach = sequences.of(at, at + PREFIX), 1, window - PREFIX + 1
    while wide < reach:                     # smallest of ever more neighbours
        step = min(wide, reach - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    windows = np.diff(np.r_[start, n])
    return least[start], sequences.of(start, start + windows + window - 1), start, windows


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def find_runs(docs: DataFrame, window: int) -> DataFrame:
    def run(batch: pa.RecordBatch) -> dict:
        out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)]
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = text.encode("utf-8", "surrogatepass").split()
            if len(words) >= window:
                prefix, content, start, windows = window_runs(word_hashes(words), window)
                for column, values in zip(out, (_signed(prefix), _signed(content), np.full(len(start), doc_id), start, windows)):
                    column.append(values)
        return dict(zip(("prefix", "content", "doc_id", "start", "windows"), map(np.concatenate, out)))

    return map_batches(docs, run, "prefix long, content long, doc_id long, start int, windows int")


def _subtrees(runs: DataFrame, window: int) -> DataFrame:
    """Windows of ``runs(prefix, doc_id, run, words)`` below a deep node that a
    smaller id shares, as ``(doc_id, run, offset)``; ``run`` is where a run starts."""
    columns = ["doc_id", "run", "offset"]

    def build(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int, int]] = []
        for group in sorted_groups(frames, ["prefix"]):
            if group["doc_id"].min() < group["doc_id"].max():
                suffixes = sorted((words[i:i + 8 * window], doc_id, run, i // 8)
                                  for doc_id, run, words in zip(group["doc_id"], group["run"], group["words"])
                                  for i in range(0, len(words) - 8 * window + 1, 8))
                node, owner = None, 0
                for path, doc_id, run, offset in suffixes:
                    if path != node:                # the smallest id of a node comes first
                        node, owner = path, doc_id
                    elif doc_id > owner:
                        found.append((doc_id, run, offset))
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=columns)
                found = []
        yield pd.DataFrame(np.array(found, np.int64).reshape(-1, 3), columns=columns)

    return runs.repartition("prefix").sortWithinPartitions("prefix").mapInPandas(build, "doc_id long, run int, offset int")


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, start, windows)``: runs of windows that also start in a
    document with a smaller id.  ``docs`` has ``doc_id`` and ``text`` without nulls."""
    runs = materialize(find_runs(docs, window), "window-runs")
    shared = runs.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    runs = materialize(runs.join(shared.select("prefix"), "prefix"), "shared-runs")
    key = ["prefix", "content", "windows"]
    firsts = materialize(runs.groupBy(*key).agg(F.min(F.struct("doc_id", "start")).alias("first")), "distinct-runs")
    others = materialize(runs.join(firsts, key).filter("doc_id > first.doc_id OR start > first.start").select(
        "doc_id", "start", "windows", F.when(F.expr("doc_id = first.doc_id"), F.col("first.start")).alias("run")), "other-places")
    whole = others.filter("run IS NULL").select("doc_id", "start", "windows")
    again = others.filter("run IS NOT NULL").select("doc_id", "run", "start").distinct()

    branching = firsts.groupBy("prefix").agg(F.count("*").alias("n"), F.min("first.doc_id").alias("low"),
                                             F.max("first.doc_id").alias("high")).filter("low < high")
    wanted = (firsts.join(branching, "prefix").groupBy("first.doc_id").agg(F.collect_list(F.struct(
        "prefix", "first.start", "windows", (F.col("n") > CROWD).alias("crowded"))).alias("runs")))

    def fetch(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("prefix", "crowded", "doc_id", "run", "offset", "words")}

        def add(*row) -> None:
            for column, value in zip(out.values(), row):
                column.append(value)

        for doc_id, text, own in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
            hashes = word_hashes(text.encode("utf-8", "surrogatepass").split())
            sequences = None
            for r in own:
                start, stop = r["start"], r["start"] + r["windows"]
                if r["crowded"]:
                    sequences = sequences or Sequences(hashes)
                    at = np.arange(start, stop)
                    for i, longer in enumerate(_signed(sequences.of(at, at + window)).tolist()):
                        add(longer, True, doc_id, start, i, None)
                else:
                    add(r["prefix"], False, doc_id, start, 0, hashes[start:stop + window - 1].tobytes())
        return out

    fetched = materialize(map_batches(docs.join(wanted, "doc_id"), fetch,
                                      "prefix long, crowded boolean, doc_id long, run int, offset int, words binary"), "run-words")
    crowded = fetched.filter("crowded").select("prefix", "doc_id", "run", "offset")
    nodes = crowded.groupBy("prefix").agg(F.min("doc_id").alias("owner"))
    found = materialize(_subtrees(fetched.filter("NOT crowded").drop("crowded", "offset"), window).unionByName(
        crowded.join(nodes, "prefix").filter("doc_id > owner").select("doc_id", "run", "offset")), "shared-windows")
    single = found.withColumn("start", F.col("run")).unionByName(found.join(again, ["doc_id", "run"]))
    return whole.unionByName(single.select("doc_id", (F.col("start") + F.col("offset")).alias("start"), F.lit(1).alias("windows")))


def _covered(n_words: int, repeats, window: int) -> np.ndarray:
    """Which words of a text its repeated windows cover."""
    edges = np.zeros(n_words + 1, np.int64)
    start = np.array([r["start"] for r in repeats], np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, start + np.array([r["windows"] for r in repeats], np.int64) + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def _by_document(docs: DataFrame, window: int) -> DataFrame:
    """``(doc_id, repeats)`` for the documents that have repeated windows."""
    windows = repeated_windows(whole_texts(docs).filter("doc_id IS NOT NULL"), window)
    return windows.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("repeats"))


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs``: words are
    what stands between ASCII white space, and ``kept`` joins those that no
    repeated window covers by one space.

    Null texts have no words; a document below ``window`` words loses none;
    what repeats within one document only, or in rows that share a ``doc_id``,
    stays; rows without ``doc_id`` lose nothing and are no one's source.
    """
    def cut(batch: pa.RecordBatch) -> dict:
        total, removed, kept = [], [], []
        for text, repeats in zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist()):
            words = text.encode("utf-8", "surrogatepass").split()
            total.append(len(words))
            if repeats:
                words = [w for w, gone in zip(words, _covered(len(words), repeats, window).tolist()) if not gone]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return {"doc_id": batch.column("doc_id"), "n_words": total, "n_removed": removed, "kept": kept}

    return map_batches(whole_texts(docs).join(_by_document(docs, window), "doc_id", "left"), cut,
                       "doc_id long, n_words long, n_removed long, kept string")


def cut_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with the repeated words cut out of ``text`` and all else as it
    was, white space before the words that stay included.  A document of
    which nothing stays keeps its row, with an empty text."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, repeats):
            if text and own is not None and len(own):
                words = WORD.findall(text)
                text = "".join(w for w, gone in zip(words, _covered(len(words), own, window).tolist()) if not gone)
            out.append(text)
        return pd.Series(out, dtype=object)

    found = _by_document(docs, window).select(F.col("doc_id").alias("repeats of"), F.col("repeats").alias("repeats in it"))
    joined = docs.join(found, F.col("doc_id") == F.col("repeats of"), "left")
    return joined.select(*[cut("text", "repeats in it").alias(c) if c == "text" else F.col(c) for c in docs.columns])
