"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What speaks for either are features of the line
and of the lines before and after it, and the labels of neighbouring lines
depend on each other.  Forward-backward gives each line's probability of being
good.  Their mean, weighted by line length, is the good share of a document; a
logistic curve fitted to the same labels turns it into the document's score.

Labels exist for documents only, so in training every line has its document's
label.  The model has some thirty weights; it is fitted on the driver to a
bounded sample of labelled documents, and scores every whole text in tasks.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.frames import map_batches, whole_texts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE = 2_000          # labelled documents that a model is fitted to, at most
CELLS = 1 << 18         # lines, with padding, that are scored together
STEPS, RATE, SHRINK = 150, 0.1, 1e-3

# Classes of ASCII bytes that are counted in a line; other bytes are letters.
UPPER, LOWER, DIGIT, MARK, SIGN, BLANK = range(6)
CLASSES = np.full(256, LOWER, np.uint8)
CLASSES[:128] = SIGN
CLASSES[:33] = BLANK
CLASSES[np.frombuffer(b".,;:'-?", np.uint8)] = MARK
CLASSES[48:58], CLASSES[65:91], CLASSES[97:123] = DIGIT, UPPER, LOWER
FEATURES = 8


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """``(features, lengths)`` of the lines of a text that are not blank."""
    lines = [line for line in text.encode("utf-8", "surrogatepass").split(b"\n") if line and not line.isspace()]
    if not lines:
        return np.zeros((0, FEATURES), np.float32), np.zeros(0)
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    owner = np.repeat(np.arange(len(lines)) * 6, length)
    counts = np.bincount(owner + CLASSES[np.frombuffer(b"".join(lines), np.uint8)], minlength=6 * len(lines))
    counts = counts.reshape(-1, 6) / length[:, None]
    words = [line.split() for line in lines]
    n = np.fromiter(map(len, words), np.int64, len(lines))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    repeated = np.array([a == b for a, b in zip(lines, [b"", *lines])])
    x = np.column_stack([np.ones(len(lines)), np.log(length) / 5, counts[:, UPPER], counts[:, DIGIT], counts[:, MARK],
                         counts[:, SIGN], 1 - distinct / n, repeated])
    return x.astype(np.float32), length.astype(float)


def with_neighbours(x: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the line before and after it."""
    edge = np.zeros((1, x.shape[1]), x.dtype)
    return np.concatenate([x, np.concatenate([edge, x[:-1]]), np.concatenate([x[1:], edge])], axis=1)


def forward_backward(scores: np.ndarray, sizes: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(good, joint)`` for documents sorted by falling number of lines:
    ``good[d, t]`` is the probability that line t is good, and ``joint`` the
    expected number of each pair of neighbouring labels (bad, good).
    ``scores`` holds the log-odds of each line, ``steps`` the log-weights of pairs."""
    docs, longest = scores.shape
    line = np.stack([np.exp(-np.logaddexp(0, scores)), np.exp(-np.logaddexp(0, -scores))], axis=2)
    pair, active = np.exp(steps), [int((sizes > t).sum()) for t in range(longest)]
    ahead = np.empty((longest, docs, 2))
    ahead[0] = line[:, 0] / line[:, 0].sum(1, keepdims=True)
    for t in range(1, longest):
        k = active[t]
        a = (ahead[t - 1, :k] @ pair) * line[:k, t]
        ahead[t, :k] = a / a.sum(1, keepdims=True)
    good, joint, back = np.zeros((docs, longest)), np.zeros((2, 2)), np.ones((docs, 2))
    for t in range(longest - 1, -1, -1):
        k = active[t]
        both = ahead[t, :k] * back[:k]
        good[:k, t] = both[:, 1] / both.sum(1)
        if t:
            from_next = line[:k, t] * back[:k]
            pairs = ahead[t - 1, :k, :, None] * pair * from_next[:, None, :]
            joint += (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
            b = from_next @ pair.T
            back[:k] = b / b.sum(1, keepdims=True)
    return good, joint


def padded_groups(sizes: np.ndarray):
    """Documents in groups of similar numbers of lines, the longest first."""
    order = np.argsort(-sizes, kind="stable")
    order, at = order[sizes[order] > 0], 0
    while at < len(order):
        step = max(1, CELLS // int(sizes[order[at]]))
        yield order[at:at + step]
        at += step


class LineModel:
    """Weights of line features and of pairs of neighbouring labels."""

    def __init__(self):
        self.weights, self.steps, self.curve = np.zeros(3 * FEATURES), np.zeros((2, 2)), np.zeros(2)

    def fit(self, documents: list[np.ndarray], labels: np.ndarray) -> LineModel:
        """Gradient ascent (Adam) on the likelihood of ``labels`` (0 or 1).
        Without documents of both kinds nothing is learned and all score 0.5."""
        sizes = np.array([len(x) for x in documents])
        if len(set(labels[sizes > 0])) < 2:
            return self
        groups = []
        for group in padded_groups(sizes):
            x = np.zeros((len(group), sizes[group[0]], 3 * FEATURES), np.float32)
            for row, d in zip(x, group):
                row[:sizes[d]] = with_neighbours(documents[d])
            groups.append((x, sizes[group], labels[group]))
        lines = sizes.sum()
        values, mean, spread = np.zeros(3 * FEATURES + 4), 0.0, 0.0
        for step in range(1, STEPS + 1):
            slope = -SHRINK * lines * values
            for x, n, y in groups:
                good, joint = forward_backward(x @ values[:-4], n, values[-4:].reshape(2, 2))
                inside = np.arange(x.shape[1]) < n[:, None]
                slope[:-4] += np.einsum("dt,dtf->f", (y[:, None] - good) * inside, x)
                seen = np.diag([((1 - y) * (n - 1)).sum(), (y * (n - 1)).sum()])
                slope[-4:] += (seen - joint).ravel()
            slope /= lines
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            values = values + RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.steps = values[:-4], values[-4:].reshape(2, 2)
        share = np.column_stack([self.good_share([(x, np.exp(5 * x[:, 1])) for x in documents]), np.ones(len(sizes))])
        for _ in range(30):                         # Newton steps with a small ridge
            p = 1 / (1 + np.exp(-share @ self.curve))
            bend = (share * (p * (1 - p))[:, None]).T @ share + 0.01 * np.eye(2)
            self.curve = self.curve + np.clip(np.linalg.solve(bend, share.T @ (labels - p) - 0.01 * self.curve), -5, 5)
        return self

    def score(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability that each document is good; 0 without lines."""
        some = np.array([len(x) > 0 for x, _ in documents], dtype=bool)
        return some / (1 + np.exp(-self.curve[0] * self.good_share(documents) - self.curve[1]))

    def good_share(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted mean probability of a good line; 0 without lines."""
        sizes, out = np.array([len(x) for x, _ in documents], dtype=np.int64), np.zeros(len(documents))
        for group in padded_groups(sizes):
            scores = np.zeros((len(group), sizes[group[0]]))
            weight = np.zeros_like(scores)
            for i, d in enumerate(group):
                x, length = documents[d]
                scores[i, :len(x)], weight[i, :len(x)] = with_neighbours(x) @ self.weights, length
            good, _ = forward_backward(scores, sizes[group], self.steps)
            out[group] = (good * weight).sum(1) / weight.sum(1)
        return out


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineModel:
    """Fits a model to at most ``sample`` labelled documents, picked by a hash
    of their ids; held-out documents are never among them."""
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batch: pa.RecordBatch) -> dict:
        return {"quality": batch.column("quality"),
                "x": [line_features(t)[0].tobytes() for t in batch.column("text").to_pylist()]}

    rows = map_batches(whole_texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "quality"),
                       run, "quality int, x binary").collect()
    return LineModel().fit([np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in rows],
                           np.array([r.quality for r in rows], dtype=float))


def score_documents(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.  A null,
    empty or blank text scores 0; repeated rows stay repeated; a null
    ``doc_id`` stays null and is not held out."""
    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"),
                "score": model.score([line_features(t) for t in batch.column("text").to_pylist()])}

    return map_batches(whole_texts(docs), run, "doc_id long, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: LineModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score([line_features(t or "") for t in texts]))

    return docs.filter(score("text") >= threshold)
