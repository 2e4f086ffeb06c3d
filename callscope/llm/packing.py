"""Packing of tokenized documents into fixed-length training sequences.

Hierarchical residual packing: each task packs its share of the items by
best fit, largest first, and emits the sequences that are nearly full.  The
underfull ones become the items of the next round, which as many fewer tasks
share, until one task has packed what is left or a round no longer joins
anything.  A task's share is bounded, whatever the size of the corpus.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.frames import map_batches, whole_texts
from callscope.llm.vocabulary import byte_encoder
from callscope.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARE = 50_000          # items a task packs in one round, about
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of a document's ids with ``end_id`` after them.  A
    document longer than ``capacity`` is cut so that only its first piece may
    be shorter; null and empty texts are the end id alone."""
    def run(batch: pa.RecordBatch) -> dict:
        encode = byte_encoder(vocabulary).encode_to_numpy
        out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32")}
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.append(encode(text, disallowed_special=()), end_id).astype("<u4")
            n = len(ids)
            starts = [0, *range((n - 1) % capacity + 1, n, capacity)]
            for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                for k, v in zip(out, (doc_id, piece, a, b - a, zlib.crc32(ids[a:b]))):
                    out[k].append(v)
        return out

    return map_batches(whole_texts(docs), run, PIECE)


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item: largest items first, each into the fullest bin
    with room for it.  Open bins are kept by free space; a bit mask of the
    free spaces in use finds the smallest that is large enough."""
    bins, count, mask = [0] * len(sizes), 0, 0
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        fits = mask >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                mask ^= 1 << space
        else:
            space, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        if space > size:
            by_space[space - size].append(chosen)
            mask |= 1 << (space - size)
    return bins


def _round(rows: DataFrame, tasks: int, number: int, capacity: int, full: int) -> DataFrame:
    """Packs whole sequences of ``rows`` into new ones."""
    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        share = [f for f in frames if len(f)]
        if not share:
            return
        share = pd.concat(share, ignore_index=True).sort_values(["sequence_id", "offset"], kind="stable")
        items, first = np.unique(share["sequence_id"].to_numpy(), return_inverse=True)
        length = share["length"].to_numpy()
        sizes = np.bincount(first, weights=length).astype(np.int64)
        bins = np.array(best_fit(sizes.tolist(), capacity))[first]
        share = share.iloc[np.argsort(bins, kind="stable")]
        bins, length = np.sort(bins), share["length"].to_numpy()
        before = np.cumsum(length) - length
        heads = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
        share["offset"] = before - np.repeat(before[heads], np.diff(np.r_[heads, len(bins)]))
        share["sequence_id"] = bins + ((number << 56) | (TaskContext.get().partitionId() << 28))
        share["packed"] = np.bincount(bins, weights=length)[bins] >= full
        yield share

    return rows.repartition(tasks, "sequence_id").mapInPandas(
        pack, f"{PIECE}, sequence_id long, offset long, packed boolean")


def pack_pieces(pieces: DataFrame, capacity: int, nearly_full: float = 0.99, share: int = SHARE) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every piece: pieces of a sequence
    follow each other from offset 0 without gaps, ``capacity`` at most."""
    rows = materialize(pieces.withColumn("sequence_id", F.monotonically_increasing_id())
                       .withColumn("offset", F.lit(0).cast("long")), "pieces")
    left, number, done = rows.count(), 1, []
    tasks = max(1, -(-left // share))
    while True:
        full = capacity * nearly_full if tasks > 1 else 0
        packed = materialize(_round(rows, tasks, number, capacity, full), "packed")
        done.append(packed.filter("packed"))
        if tasks == 1:
            break
        rows = packed.filter("NOT packed").drop("packed")
        before, left = left, rows.filter("offset = 0").count()
        if left == before:          # no two sequences that met fit together
            done.append(rows.withColumn("packed", F.lit(True)))
            break
        tasks, number = max(1, -(-left // share)), number + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.drop("packed")


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Packs every document of ``docs`` into sequences of ``capacity`` tokens.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.
    Repeated rows are packed as often as they occur, a null ``doc_id`` stays
    null, and an empty table gives an empty one.
    """
    return pack_pieces(token_pieces(docs, vocabulary, end_id, capacity), capacity)
