"""Compressed token files with random access.

Documents are written in ascending ``doc_id`` order.  Each range of ids is a
shard, cut into blocks of about ``BLOCK`` tokens, and each block is compressed
by Re-Pair: pairs of neighbouring ids that occur often are replaced by new
symbols, round after round, until none is frequent.

One row of the Parquet files is one block: ``shard`` and ``block`` (their order
is the order of the documents), ``n_tokens``, ``doc_ids`` and ``doc_tokens``
(one entry per document), ``rules`` (two symbols per new symbol), ``lengths``
(tokens that each new symbol stands for) and ``symbols`` (the compressed
sequence).  The numbers are little-endian, unsigned 32-bit except for
``doc_ids``, which are signed 64-bit.  With the lengths, a range of tokens is
decoded without expanding what lies before it.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from callscope.llm.frames import map_batches, whole_texts
from callscope.llm.vocabulary import WordEncoder

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 1 << 20
FREQUENT = 32           # times a pair must occur in a block to become a rule
FIRST_SYMBOL = 1 << 17  # new symbols start here, above every vocabulary's ids
FILE = ("shard int, block int, n_tokens long, doc_ids binary, doc_tokens binary, "
        "rules binary, lengths binary, symbols binary")


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rules, lengths, symbols)`` of a block.  Each round replaces, from left to
    right, all pairs that are frequent.  A pair can only be frequent in the next
    round if it holds a new symbol or was left over where pairs overlapped, so
    only those places are counted again."""
    symbols, look = ids.astype(np.uint32), np.ones(len(ids), bool)
    rules, lengths = [np.zeros((0, 2), np.uint32)], np.ones(FIRST_SYMBOL, np.uint32)
    while True:
        at = np.flatnonzero(look[:-1])
        pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
        _, number, count = np.unique(pairs, return_inverse=True, return_counts=True)
        frequent = count[number] >= FREQUENT
        if not frequent.any():
            break
        at, pairs = at[frequent], pairs[frequent]
        # Of overlapping places in a row, every second one stays as it is.
        run_start = np.r_[True, np.diff(at) > 1]
        place = np.arange(len(at))
        chosen = (place - np.maximum.accumulate(np.where(run_start, place, 0))) % 2 == 0
        look[:] = False
        look[at[~chosen]] = True
        at = at[chosen]
        used, number = np.unique(pairs[chosen], return_inverse=True)
        new = np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        symbols[at] = len(lengths) + number
        rules.append(new)
        lengths = np.r_[lengths, lengths[new].sum(axis=1, dtype=np.uint32)]
        look[at] = look[np.maximum(at, 1) - 1] = True
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, look = symbols[keep], look[keep]
    return np.concatenate(rules), lengths[FIRST_SYMBOL:], symbols


def expand(rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a block; only symbols that reach into
    the range are expanded."""
    size = np.ones(len(symbols), np.int64)
    new = symbols >= FIRST_SYMBOL
    size[new] = lengths[symbols[new] - FIRST_SYMBOL]
    ends = np.cumsum(size)
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = int(ends[a - 1]) if a else 0
    symbols, size, new = symbols[a:b], size[a:b], new[a:b]
    # Each new symbol's tokens are written out once, and then copied to all its places.
    rule, place = np.unique(symbols[new], return_inverse=True)
    tokens = rule
    while (wide := tokens >= FIRST_SYMBOL).any():
        at = np.arange(len(tokens)) + np.cumsum(wide) - wide
        wider = np.empty(len(tokens) + int(wide.sum()), np.uint32)
        pair = rules[tokens[wide] - FIRST_SYMBOL]
        wider[at[~wide]], wider[at[wide]], wider[at[wide] + 1] = tokens[~wide], pair[:, 0], pair[:, 1]
        tokens = wider
    source = np.arange(len(symbols)) + len(tokens)
    spelled = lengths[rule - FIRST_SYMBOL].astype(np.int64)
    source[new] = (np.cumsum(spelled) - spelled)[place]
    first = np.cumsum(size) - size
    out = np.r_[tokens, symbols][np.repeat(source - first, size) + np.arange(int(size.sum()))]
    return out[start - skipped:stop - skipped]


def block_row(shard: int, block: int, doc_ids: list, ids: list[np.ndarray]) -> dict:
    rules, lengths, symbols = compress(np.concatenate(ids))
    return {"shard": shard, "block": block, "n_tokens": sum(map(len, ids)),
            "doc_ids": np.array(doc_ids, "<i8").tobytes(), "doc_tokens": np.array([len(i) for i in ids], "<u4").tobytes(),
            "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
            "symbols": symbols.astype("<u4").tobytes()}


def write(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, shards: int | None = None) -> None:
    """Writes the ids of every whole text, each with ``end_id`` after it, to new
    files at ``path``.  Null and empty texts are the end id alone, rows without
    ``doc_id`` are left out since they have no place, and rows that share one
    follow each other in the order of their texts."""
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = to_arrow_schema(T.DataType.fromDDL(FILE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, block = WordEncoder.load(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 4000):
                batch = whole.slice(at, 4000)
                tokens, counts = encoder.encode(batch.column("text"))
                for doc_id, own in zip(batch.column("doc_id").to_pylist(), np.split(tokens, np.cumsum(counts)[:-1])):
                    doc_ids.append(doc_id)
                    ids.append(np.append(own, end_id))
                    size += len(ids[-1])
                    if size >= BLOCK:
                        yield pa.RecordBatch.from_pylist([block_row(shard, block, doc_ids, ids)], schema=schema)
                        doc_ids, ids, size, block = [], [], 0, block + 1
        if ids:
            yield pa.RecordBatch.from_pylist([block_row(shard, block, doc_ids, ids)], schema=schema)

    rows = whole_texts(docs).filter("doc_id IS NOT NULL").repartitionByRange(shards, "doc_id")
    rows.sortWithinPartitions("doc_id", "text").mapInArrow(run, FILE).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files at ``path``: ``doc_id``, ``start`` (tokens of
    all documents before it), ``n_tokens`` and ``ids_crc32`` (over its ids as
    little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(FILE).parquet(path)

    def run(batch: pa.RecordBatch) -> dict:
        out: dict[str, list] = {k: [] for k in ("shard", "block", "doc_id", "within", "n_tokens", "ids_crc32")}
        for row in batch.to_pylist():
            tokens = expand(np.frombuffer(row["rules"], "<u4").reshape(-1, 2), np.frombuffer(row["lengths"], "<u4"),
                            np.frombuffer(row["symbols"], "<u4"))
            counts = np.frombuffer(row["doc_tokens"], "<u4").astype(np.int64)
            ends = np.cumsum(counts)
            out["shard"] += [row["shard"]] * len(counts)
            out["block"] += [row["block"]] * len(counts)
            out["doc_id"] += np.frombuffer(row["doc_ids"], "<i8").tolist()
            out["within"] += (ends - counts).tolist()
            out["n_tokens"] += counts.tolist()
            out["ids_crc32"] += [zlib.crc32(tokens[a:b]) for a, b in zip(ends - counts, ends)]
        return out

    docs = map_batches(blocks, run, "shard int, block int, doc_id long, within long, n_tokens long, ids_crc32 long")
    sizes = blocks.select("shard", "block", "n_tokens")
    # One row per shard, of which there are as many as the writer had tasks.
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    starts = sizes.withColumn("block_start", inside).join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + F.col("block_start")).alias("block_start"))
    return docs.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
