"""Commitments and the later calls in which they come up again.

An action item is linked to the first later call of its account that has a task
or key moment of similar wording.  The texts of an account meet in a task, where
blocks of items are compared with later and later texts until each has its call,
so pairs of texts are never rows of a table.  An account with more than ``PART``
texts is cut into parts, and every part meets every other in a task of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.actions import item_owners, item_task
from callscope.operators.similarity import meet
from callscope.operators.vectors import TOKEN_PATTERN
from callscope.session import materialize

PART = 65_536           # texts on each side of a task
ROWS = 512              # texts on each side of a comparison


def wordings(calls: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per action item and key-moment text of every call with an account
    and a start time, as sorted distinct words; ``item_index`` is null for moments."""
    known = calls.filter(F.col("customer_domain").isNotNull() & F.col("start_time").isNotNull())
    call = ["meeting_id", "customer_domain", "start_time"]
    items = known.select(*call, F.posexplode("action_items").alias("item_index", "item")).filter("item IS NOT NULL")
    moments = known.select(*call, F.explode("key_moments.text").alias("text")).filter("text IS NOT NULL")
    texts = items.select(*call, "item_index", "item", item_task(F.col("item")).alias("text")).unionByName(
        moments.withColumn("item_index", F.lit(None).cast("int")).withColumn("item", F.lit(None).cast("string")))
    stops = stop_words.agg(F.collect_set("word").alias("stops"))        # a fixed list of a language's commonest words
    words = F.array_except(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)), "stops")
    return texts.join(F.broadcast(stops)).select(*call, "item_index", "item", F.sort_array(words).alias("words"))


def _first_similar(asked: pd.DataFrame, others: pd.DataFrame, least: float) -> pd.DataFrame:
    """Rows of ``asked`` with the first later call of ``others`` that has a similar text,
    and the largest likeness to a text of that call."""
    asked = asked.sort_values("start_time", ignore_index=True)
    others = others.sort_values(["start_time", "meeting_id"], na_position="first", ignore_index=True)
    at, starts = asked["start_time"].to_numpy(), others["start_time"].to_numpy()
    calls = others.groupby(["start_time", "meeting_id"], dropna=False, sort=False).ngroup().to_numpy()
    sizes, other_sizes = (side["words"].map(len).to_numpy() for side in (asked, others))
    codes, words = pd.factorize(np.concatenate([*asked["words"], *others["words"]]))
    ends, other_ends = np.r_[0, sizes.cumsum()], sizes.sum() + np.r_[0, other_sizes.cumsum()]
    found, likeness = np.full(len(asked), -1), np.zeros(len(asked))
    column = np.full(len(words), -1)

    def dense(first: int, last: int, ends: np.ndarray, sizes: np.ndarray, width: int) -> np.ndarray:
        at_word = column[codes[ends[first]:ends[last]]]
        block = np.zeros((last - first, width), np.float32)
        block[np.repeat(np.arange(last - first), sizes[first:last])[at_word >= 0], at_word[at_word >= 0]] = 1
        return block

    for a in range(0, len(asked), ROWS):
        rows = np.arange(a, min(a + ROWS, len(asked)))
        # Only words of these rows can be shared.
        used = np.unique(codes[ends[a]:ends[rows[-1] + 1]])
        column[used] = np.arange(len(used))
        mine = dense(a, rows[-1] + 1, ends, sizes, len(used))
        b = np.searchsorted(starts, at[a], "right")
        while len(rows) and b < len(others):
            # All texts of a call are compared at once.
            end = np.searchsorted(calls, calls[min(b + ROWS, len(others)) - 1], "right")
            shared = (mine[rows - a] @ dense(b, end, other_ends, other_sizes, len(used)).T).astype(float)
            alike = shared / (sizes[rows, None] + other_sizes[b:end] - shared)
            alike[(alike < least) | (starts[b:end] <= at[rows, None])] = 0
            first = (alike > 0).argmax(axis=1)
            hit = alike[np.arange(len(rows)), first] > 0
            same_call = calls[b:end] == calls[b + first[hit], None]
            found[rows[hit]], likeness[rows[hit]] = b + first[hit], np.where(same_call, alike[hit], 0).max(axis=1)
            rows, b = rows[~hit], end
        column[used] = -1
    later = others.loc[found[found >= 0], ["start_time", "meeting_id"]].to_numpy()
    return asked[found >= 0].assign(later_start=later[:, 0], later_id=later[:, 1], likeness=likeness[found >= 0])


def commitment_links(calls: DataFrame, stop_words: DataFrame, least: float = 0.5) -> DataFrame:
    """Per action item, the first later call of the account that takes it up
    again, and how alike the wordings are; both null if none does.  ``least``
    must be above 0.  ``item`` is the entry as it was written."""
    texts = materialize(wordings(calls, stop_words), "call-wordings")
    items = texts.filter("item_index IS NOT NULL")
    at = ["customer_domain", "words", "start_time"]
    worded = texts.filter(F.size("words") > 0).withColumn("start_time", F.unix_micros("start_time"))
    asked = worded.filter("item_index IS NOT NULL").select(*at).distinct()
    others = worded.select(*at, "meeting_id").distinct()

    def first_similar(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        return _first_similar(asked, others, least)[[*at, "later_start", "later_id", "likeness"]]

    # Of all calls that start at one moment the smallest id counts, with its likest text.
    later = (meet(asked, others, "customer_domain", "meeting_id", "words", PART).applyInPandas(
        first_similar, "customer_domain string, words array<string>, start_time long, later_start long, later_id string, likeness double")
        .groupBy(*at).agg(F.min(F.struct("later_start", "later_id", "likeness")).alias("later"))
        .withColumn("start_time", F.timestamp_micros("start_time")))
    return items.join(later, at, "left").select(
        "meeting_id", "item_index", "item", "customer_domain", "start_time",
        F.col("later.later_id").alias("later_meeting_id"), F.col("later.likeness").alias("likeness"))


def commitments_by_owner(links: DataFrame, calls: DataFrame) -> DataFrame:
    """Per owner named in action items: items, those with a later call of the
    account to raise them in, those taken up again, and the share forgotten."""
    last = calls.groupBy("customer_domain").agg(F.max("start_time").alias("last_start"))
    owned = links.join(last, "customer_domain").select(
        F.explode(item_owners(F.col("item"))).alias("owner"), (F.col("start_time") < F.col("last_start")).alias("due"),
        F.col("later_meeting_id").isNotNull().alias("taken_up"))
    counted = owned.groupBy("owner").agg(
        F.count("*").alias("n_items"), F.count_if("due").alias("n_due"), F.count_if("taken_up").alias("n_taken_up"))
    return counted.withColumn("forgotten_share", F.when(F.col("n_due") > 0, (F.col("n_due") - F.col("n_taken_up")) / F.col("n_due")))
