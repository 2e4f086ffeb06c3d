"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation, learned on a bounded sample, turns each vector into a code of one
bit per dimension, so that close vectors differ in few bits (iterative
quantization: Gong and Lazebnik, 2011).  Codes are cut into ``SUBSTRINGS``
parts, each with an index from value to rows.  Two codes within ``radius`` bits
must be close in at least one part (pigeonhole), so probing the near values of
each part finds every code within the radius; those are ranked by their exact
cosine.  The radius is the one that keeps ``RECALL`` of the sample's true
neighbours, so data with close neighbours are searched in small radii.

Every row is indexed, in blocks that a task can hold; queries meet the blocks
in blocks of their own, and the nearest of each block are merged.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE = 4_000          # vectors that the rotation and the radius are learned from, at most
PROBES = 400            # of them whose true neighbours set the radius
RECALL = 0.97           # share of true neighbours within the radius, on the sample
SUBSTRINGS = 8
ROWS, QUERIES = 8_192, 4_096        # in one block
ROTATIONS = 30


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component first, so squares stay finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


class Codes:
    """A learned rotation and the radius to search in."""

    def __init__(self, sample: np.ndarray, nearest: int):
        sample, dims = unit(sample), sample.shape[1]
        self.centre = sample.mean(axis=0)
        moved = sample - self.centre
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(dims, dims)))[0]
        for _ in range(ROTATIONS):
            left, _, right = np.linalg.svd(np.sign(moved @ rotation).T @ moved)
            rotation = (left @ right).T
        self.rotation = rotation
        codes = self.of(sample)
        probes = np.arange(min(PROBES, len(sample)))
        likeness = sample[probes] @ sample.T
        likeness[probes, probes] = -2
        best = np.argsort(-likeness, axis=1)[:, :min(nearest, len(sample) - 1)]
        bits = np.bitwise_count(codes[probes][:, None] ^ codes[best]).sum(axis=2)
        self.radius = int(np.quantile(bits, RECALL, method="higher")) if bits.size else dims

    def of(self, rows: np.ndarray) -> np.ndarray:
        """One byte per substring of (about) 8 bits; rows must have length 1."""
        return np.packbits((rows - self.centre) @ self.rotation > 0, axis=1)


class Index:
    """The rows of one block, by the value of each code substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        ordered = np.take_along_axis(codes, self.rows, axis=0)
        self.starts = np.stack([np.searchsorted(column, np.arange(257)) for column in ordered.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in ``radius`` bits or fewer.  With r = m q + a,
        a + 1 of the m substrings are probed within q bits, the others within q - 1."""
        parts = len(code)
        near, extra = divmod(radius, parts)
        seen = np.zeros(len(self.codes), bool)
        for part in range(parts):
            reach = near if part <= extra else near - 1
            if reach < 0:
                continue
            values = np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ code[part]) <= reach)
            for value in values:
                seen[self.rows[self.starts[part, value]:self.starts[part, value + 1], part]] = True
        found = np.flatnonzero(seen)
        return found[np.bitwise_count(self.codes[found] ^ code).sum(axis=1) <= radius]


def search(vectors: DataFrame, queries: DataFrame, nearest: int = 5, sample: int = SAMPLE) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` found for each of ``queries``, both
    ``(vec_id, embedding)``: ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, the cosine in double precision; ties go to the smaller id.

    A query never finds rows with its own id.  If fewer rows than asked for are
    within the radius, all rows are compared.  Vectors that are null, zero or
    hold a null or a non-finite component take no part, nor do those of another
    length than most.  Repeated rows with one id count once.
    """
    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        return rows.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))

    rows = clean(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = materialize(rows.filter(F.size("embedding") == sizes["n"]).dropDuplicates(["vec_id"]), "vectors")
    asked = clean(queries).filter(F.size("embedding") == sizes["n"]).dropDuplicates(["vec_id"])
    learned = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).collect()
    codes = Codes(np.array([r["embedding"] for r in learned]), nearest)
    row_blocks = max(1, -(-rows.count() // ROWS))
    query_blocks = max(1, -(-asked.count() // QUERIES))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    left = rows.select("*", block(row_blocks).alias("r"), every(query_blocks).alias("q")).groupBy("r", "q")
    right = asked.select("*", block(query_blocks).alias("q"), every(row_blocks).alias("r")).groupBy("r", "q")

    def find(block_rows: pd.DataFrame, block_queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block_rows) and len(block_queries):
            block_rows = block_rows.sort_values("vec_id")
            ids, own = block_rows["vec_id"].to_numpy(), unit(np.stack(block_rows["embedding"].to_list()))
            index, wanted = Index(codes.of(own)), unit(np.stack(block_queries["embedding"].to_list()))
            for query, vector, code in zip(block_queries["vec_id"], wanted, codes.of(wanted)):
                for radius in (codes.radius, own.shape[1]):
                    found = index.within(code, radius)
                    found = found[ids[found] != query]
                    if len(found) >= nearest:
                        break
                scores = own[found] @ vector
                best = np.lexsort((ids[found], -scores))[:nearest]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.cogroup(right).applyInPandas(find, "query_id long, vec_id long, score double")
    ranked = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("minus"), "vec_id"))), 1, nearest).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
