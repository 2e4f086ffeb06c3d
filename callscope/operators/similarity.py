"""Similar calls, found by multiplying blocks of their TF-IDF vectors.

The similarity of two calls is the sum, over shared terms, of the product of
their TF-IDF weights.  Common terms link almost all calls, so pairs are never
rows of a table: calls that may be compared meet in a task as sparse vectors,
whose products are taken block by block, and each call leaves it with one row.
An account or period with more than ``PART`` calls is cut into parts, and every
part meets every other in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import materialize

NEAR = 1e-9
PART = 8_192            # calls on each side of a task
ROWS = 1_024            # calls on each side of a product
CELLS = 4_000_000       # of a dense block, however many terms it has


def support_vectors(calls: DataFrame, weights: DataFrame) -> DataFrame:
    """Support calls with an account and a start time, each with its ``terms`` and their
    ``weights`` (empty if it has none) and ``start`` in microseconds; written once."""
    tickets = calls.filter(
        (F.col("call_type") == "support") & F.col("customer_domain").isNotNull() & F.col("start_time").isNotNull()).select(
        "meeting_id", "customer_domain", "start_time", F.unix_micros("start_time").alias("start"))
    entries = weights.groupBy("meeting_id").agg(F.collect_list(F.struct("term", "weight")).alias("entries"))
    return materialize(tickets.join(entries, "meeting_id", "left").select(
        *tickets.columns, F.coalesce("entries.term", F.array().cast("array<string>")).alias("terms"),
        F.coalesce("entries.weight", F.array().cast("array<double>")).alias("weights")), "ticket-vectors")


def meet(asked: DataFrame, others: DataFrame, within: str, whole: str, dealt: str = "meeting_id", most: int | None = None):
    """Groups in which every row of ``asked`` meets all of ``others`` with the same
    ``within``; those with one value of ``whole`` stay together.  ``asked`` is dealt by
    ``dealt``, and a group with more than ``most`` (``PART``) rows is cut into parts."""
    parts = others.groupBy(within).agg(F.ceil(F.count("*") / (most or PART)).cast("int").alias("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))

    def part(column: str):
        return F.pmod(F.xxhash64(column), F.col("parts")).cast("int")

    keys = [within, "asked_part", "other_part"]
    left = asked.join(parts, within).withColumn("asked_part", part(dealt)).withColumn("other_part", every)
    right = others.join(parts, within).withColumn("other_part", part(whole)).withColumn("asked_part", every)
    # Both sides may stem from one table, whose columns Spark tells apart only by an alias.
    right = right.select(*[F.col(c).alias(c) for c in right.columns if c != "parts"])
    return left.drop("parts").groupBy(*keys).cogroup(right.groupBy(*keys))


def _products(asked: pd.DataFrame, others: pd.DataFrame, span: int | None = None) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Blocks of both sides with their similarities, -1 for a call that does not start
    before the other one, or more than ``span`` earlier.  Both are ordered by ``start``."""
    lengths = np.concatenate([asked["terms"].map(len), others["terms"].map(len)]).astype(int)
    codes, terms = pd.factorize(np.concatenate([*asked["terms"], *others["terms"]]))
    weights = np.concatenate([*asked["weights"], *others["weights"]])
    ends = np.concatenate([[0], np.cumsum(lengths)])
    rows = max(1, min(ROWS, CELLS // max(1, len(terms))))

    def dense(first: int, last: int) -> np.ndarray:
        block = np.zeros((last - first, len(terms)))
        entries = slice(ends[first], ends[last])
        block[np.repeat(np.arange(last - first), lengths[first:last]), codes[entries]] = weights[entries]
        return block

    at, starts = asked["start"].to_numpy(), others["start"].to_numpy()
    for a in range(0, len(at), rows):
        mine = slice(a, min(a + rows, len(at)))
        low = 0 if span is None else np.searchsorted(starts, at[a] - span)
        high = np.searchsorted(starts, at[mine.stop - 1])
        left = dense(a, mine.stop) if low < high else None
        for b in range(low, high, rows):
            theirs = slice(b, min(b + rows, high))
            ago = at[mine, None] - starts[theirs]
            counts = (ago > 0) if span is None else (ago > 0) & (ago <= span)
            yield mine, theirs, np.where(counts, left @ dense(len(at) + b, len(at) + theirs.stop).T, -1.0)


def repeat_tickets(calls: DataFrame, weights: DataFrame) -> DataFrame:
    """Per support call, the most similar earlier support call of its account."""
    tickets = support_vectors(calls, weights)

    def likest(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        asked, others = asked.sort_values("start"), others.sort_values("start")
        most, which = np.full(len(asked), -1.0), np.zeros(len(asked), int)
        for mine, theirs, similarity in _products(asked, others):
            best = similarity.argmax(axis=1)
            found = similarity[np.arange(len(best)), best]
            better = found > most[mine]
            most[mine], which[mine] = np.where(better, found, most[mine]), np.where(better, best + theirs.start, which[mine])
        return pd.DataFrame({"meeting_id": asked["meeting_id"].to_numpy(), "similarity": most,
                             "other_id": others["meeting_id"].to_numpy()[which]})[most >= 0]

    vectors = tickets.select("meeting_id", "customer_domain", "start", "terms", "weights")
    best = (meet(vectors, vectors, "customer_domain", "meeting_id")
            .applyInPandas(likest, "meeting_id string, similarity double, other_id string")
            .groupBy("meeting_id").agg(F.max(F.struct("similarity", "other_id")).alias("best")))
    return tickets.join(best, "meeting_id", "left").select(
        "meeting_id", "customer_domain", F.col("best.other_id").alias("earlier_meeting_id"), F.col("best.similarity").alias("similarity"))


def issue_spread(calls: DataFrame, weights: DataFrame, days: int = 7, least: float = 0.3) -> DataFrame:
    """Per support call, the support calls of other accounts in the ``days``
    before it with a similarity of ``least`` (above 0) or more: their number,
    their accounts, and when the first of them began."""
    tickets = support_vectors(calls, weights)
    span = days * 86_400_000_000

    def spread(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        asked, others = asked.sort_values("start"), others.sort_values("start")
        accounts = pd.factorize(pd.concat([others["customer_domain"], asked["customer_domain"]]))[0]
        theirs_of, own = accounts[:len(others)], accounts[len(others):]
        n, first = np.zeros(len(asked), int), np.full(len(asked), np.iinfo(int).max)
        seen = np.zeros((len(asked), theirs_of.max() + 1), bool)
        for mine, theirs, similarity in _products(asked, others, span):
            similar = (similarity >= least - NEAR) & (own[mine, None] != theirs_of[theirs])
            n[mine] += similar.sum(axis=1)
            row, other = np.nonzero(similar)
            seen[row + mine.start, theirs_of[theirs][other]] = True
            earliest = others["start"].to_numpy()[theirs][similar.argmax(axis=1)]
            first[mine] = np.where(similar.any(axis=1), np.minimum(first[mine], earliest), first[mine])
        return pd.DataFrame({"meeting_id": asked["meeting_id"].to_numpy(), "n_similar": n,
                             "n_accounts": seen.sum(axis=1), "first": first})[n > 0]

    period = F.floor(F.col("start") / span)
    vectors = tickets.drop("start_time").withColumn("period", period)
    others = vectors.withColumn("period", F.explode(F.array("period", F.col("period") + 1)))
    # All calls of an account in a period meet a call in one task, so accounts are counted once.
    found = (meet(vectors, others, "period", "customer_domain")
             .applyInPandas(spread, "meeting_id string, n_similar long, n_accounts long, first long")
             .groupBy("meeting_id").agg(F.sum("n_similar").alias("n_similar"), F.sum("n_accounts").alias("n_accounts"),
                                        F.timestamp_micros(F.min("first")).alias("first_seen")))
    none = F.lit(0).cast("long")
    return tickets.join(found, "meeting_id", "left").select(
        "meeting_id", "customer_domain", "start_time", F.coalesce("n_similar", none).alias("n_similar"),
        F.coalesce("n_accounts", none).alias("n_accounts"), "first_seen")
