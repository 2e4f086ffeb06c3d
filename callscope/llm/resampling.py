"""Importance resampling: draws the documents that look most like a target text.

Every document has a weight: the sum, over its words, of how much commoner a
word's hash bucket is in the target than in the corpus.  The gains of all
buckets are one small array, so a text is scored by looking its words up.  With
keyed noise added, the highest scores are a weighted draw without replacement.

The last score that is still drawn is found by a distributed quickselect: random
rows serve as pivots, their exact ranks are counted in Spark, and only the rows
between the two nearest pivots are looked at again.  Nothing but the drawn rows
is ever sorted.
"""

from __future__ import annotations

import math
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from callscope.llm.frames import map_batches, whole_texts
from callscope.llm.vocabulary import worker_store
from callscope.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lower-cases A-Z and blanks every other ASCII sign but digits and letters.
SIGNS = bytes(ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
PIVOTS = 15             # random rows that each round ranks
KNOWN = 500_000         # features whose buckets one Python worker remembers
LAST_ID = (1 << 63) - 1


class Buckets(dict):
    """The hash bucket of each feature."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.count
        if len(self) < KNOWN:
            self[feature] = bucket
        return bucket

    def of(self, text: bytes, longest: int) -> tuple[int, np.ndarray]:
        """The number of words of ``text`` and the buckets of its features: all
        runs of up to ``longest`` words, joined by one space."""
        words = text.translate(SIGNS).split()
        features = words if longest == 1 else [
            b" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def _buckets(count: int) -> Buckets:
    return worker_store().setdefault(("feature buckets", count), Buckets(count))


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How often the features of all whole texts fall into each bucket."""
    def run(batch: pa.RecordBatch) -> dict:
        seen, own = np.zeros(buckets, np.int64), _buckets(buckets)
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            seen += np.bincount(own.of(text, longest)[1], minlength=buckets)
        used = np.flatnonzero(seen)
        return {"bucket": used, "n": seen[used]}

    counts = np.zeros(buckets, np.int64)
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for row in map_batches(texts, run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares, rounded down."""
    all_corpus, all_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, keyed by ``seed`` and ``doc_id``."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(float(1 << 32)))))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every row."""
    def run(batch: pa.RecordBatch) -> dict:
        own = _buckets(len(gains))
        found = [own.of(text, longest) for text in batch.column("text").cast(pa.binary()).to_pylist()]
        return {"doc_id": batch.column("doc_id"), "n_words": [n for n, _ in found],
                "n_features": [len(b) for _, b in found], "weight": [int(gains[b].sum()) for _, b in found]}

    scored = map_batches(whole_texts(docs), run, "doc_id long, n_words long, n_features long, weight long")
    return scored.withColumn("score", F.col("weight") + noise(seed))


def _after(pivot: Row) -> Column:
    """Whether a row comes after ``pivot``: by falling score, then ``order_id``, then ``place``."""
    score, order_id, place = F.col("score"), F.col("order_id"), F.col("place")
    return (score < pivot.score) | ((score == pivot.score) & (
        (order_id > pivot.order_id) | ((order_id == pivot.order_id) & (place > pivot.place))))


def row_of_rank(rows: DataFrame, rank: int) -> Row:
    """The row of ``rows(score, order_id, place)`` that ``rank - 1`` others come
    before.  ``place`` is unique, so no two rows tie."""
    pivots: list[Row] = []
    turn = 0
    while True:
        turn += 1
        part = sum((_after(p).cast("int") for p in pivots), F.lit(0))     # pivots that come before the row
        picks = []
        for i in range(PIVOTS):
            drawn = F.xxhash64("place", F.lit(turn * PIVOTS + i))
            picks += [F.min_by(c, drawn).alias(f"{c}{i}") for c in ("score", "order_id", "place")]
        for row in sorted(rows.groupBy(part.alias("part")).agg(F.count("*").alias("n"), *picks).collect(), key=lambda r: r.part):
            if rank <= row.n:
                break
            rank -= row.n
        # A part ends with its own pivot, if it has one.
        if row.part < len(pivots):
            if rank == row.n:
                return pivots[row.part]
            rows = rows.filter((F.col("score") >= pivots[row.part].score) & ~_after(pivots[row.part]))
        if row.part:
            rows = rows.filter((F.col("score") <= pivots[row.part - 1].score) & _after(pivots[row.part - 1]))
        drawn_rows = {row[f"place{i}"]: Row(score=row[f"score{i}"], order_id=row[f"order_id{i}"], place=row[f"place{i}"])
                      for i in range(PIVOTS)}
        pivots = sorted(drawn_rows.values(), key=lambda p: (-p.score, p.order_id, p.place))


def ranked(rows: DataFrame) -> DataFrame:
    """Adds ``rank``, from 1, by falling score: every task sorts one range, and
    the ranges' sizes give each its first rank."""
    order = [F.col("score").desc(), F.col("order_id"), F.col("place")]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "drawn")
    task = F.shiftright("at", 33)
    # One row per range, of which there are as many as tasks.
    starts = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n")).select(
        "task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    within = F.col("at").bitwiseAND((1 << 33) - 1)
    return placed.withColumn("task", task).join(F.broadcast(starts), "task").withColumn(
        "rank", F.col("before") + within + 1).drop("task", "before", "at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             buckets: int = 10_000, longest: int = 1, seed: int = 2024) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred
    (rounded down) are drawn, those with the highest scores; ``rank`` counts
    them from 1 and is null for all others.  Equal scores go to the smaller
    ``doc_id``, one that is null last; repeated rows are drawn one by one.
    Null and empty texts have no features and weight 0.  Empty tables are
    allowed on both sides.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    rows = materialize(score_documents(docs, gains, longest, seed)
                       .withColumn("order_id", F.coalesce("doc_id", F.lit(LAST_ID)))
                       .withColumn("place", F.monotonically_increasing_id()), "scored")
    long_enough = rows.filter(F.col("n_words") >= least_words)
    count = long_enough.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not count:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = row_of_rank(long_enough.select("score", "order_id", "place"), count)
    drawn = (F.col("n_words") >= least_words) & ~_after(last)
    return ranked(rows.filter(drawn)).select(*columns, "rank").unionByName(
        rows.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
