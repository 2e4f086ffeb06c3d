"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint is 64 bits: each bit is set if it is set in over half of the
hashes of the document's word shingles.  Two fingerprints link when they
differ in at most ``max_bits`` bits, and a document's component is all it
reaches over links.

Finding the links.  Documents with one fingerprint are one entry.  The 64
bits are cut into ``max_bits + 2`` blocks; two linked fingerprints agree on at
least two whole blocks, so each entry is dealt to one shard per pair of
blocks and no link crosses all shards.  Each shard builds a BK-tree, whose
children are keyed by their integer Hamming distance to the parent, and
follows only the edges within the radius.  The trees grow with the corpus, so
they are not broadcast: entries meet their tree in a shuffle.  A shard with
more than ``CELL`` entries is cut into cells, and every pair of cells gets a
tree of its own, so no task holds more than two cells and no pair is missed.
A search removes what it finds from the tree, so a dense group of n entries
gives n - 1 links instead of all its pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.components import components
from callscope.llm.frames import map_batches, sorted_groups, whole_texts
from callscope.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL = 10_000       # entries of one shard that share a tree with at most one other cell
HASH_SEED = 42
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def simhash(text: str, shingle: int) -> int:
    """Signed 64-bit fingerprint of a text: A-Z lower-cased, words split at
    ASCII white space.  Fewer words than a shingle: the whole sequence is one;
    no words: zero."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(b" ".join(words), HASH_SEED)]
    else:
        hashes = [digest(b" ".join(s), HASH_SEED) for s in zip(*(words[i:] for i in range(shingle)))]
    octets = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    if len(octets) < 1_000:
        ones = np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS.astype(np.int64)
                               for i in range(8)])
    return int(np.packbits(2 * ones > len(octets), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, code)``: the signed 64-bit fingerprint of every whole text."""
    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"),
                "code": [simhash(t, shingle) for t in batch.column("text").to_pylist()]}

    return map_batches(whole_texts(docs), run, "doc_id long, code long")


class BKTree:
    """Distinct codes; a child hangs below its parent under their Hamming distance."""

    def __init__(self, codes: list[int]):
        self.codes = codes
        self.children: list[dict[int, int]] = [{} for _ in codes]
        self.parent = [-1] * len(codes)
        self.live = [1] * len(codes)         # codes of the subtree not yet taken
        self.taken = [False] * len(codes)
        for new in range(1, len(codes)):
            node = 0
            while True:
                self.live[node] += 1
                distance = (codes[node] ^ codes[new]).bit_count()
                below = self.children[node].get(distance)
                if below is None:
                    self.children[node][distance] = new
                    self.parent[new] = node
                    break
                node = below

    def take(self, code: int, radius: int) -> list[int]:
        """Removes and returns the nodes within ``radius`` of ``code``."""
        found, open_nodes = [], [0]
        while open_nodes:
            node = open_nodes.pop()
            if not self.live[node]:
                continue
            distance = (self.codes[node] ^ code).bit_count()
            if distance <= radius and not self.taken[node]:
                found.append(node)
            open_nodes += [n for edge, n in self.children[node].items() if abs(edge - distance) <= radius]
        for node in found:
            self.taken[node] = True
            while node >= 0:
                self.live[node] -= 1
                node = self.parent[node]
        return found


def linked_pairs(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Positions of linked codes: a spanning tree of each component."""
    if len(codes) == 2:
        return [(0, 1)] if (codes[0] ^ codes[1]).bit_count() <= radius else []
    tree, pairs = BKTree(codes), []
    for start in range(len(codes)):
        if tree.taken[start]:
            continue
        waiting = tree.take(codes[start], 0)
        while waiting:
            node = waiting.pop()
            near = tree.take(codes[node], radius)
            pairs += [(node, other) for other in near]
            waiting += near
    return pairs


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of every pair of the ``max_bits + 2`` blocks of 64 bits."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def code_links(codes: DataFrame, max_bits: int = 3, cell: int = CELL) -> DataFrame:
    """``(a, b)``: links between the owners of distinct codes ``(code, owner)``,
    enough to connect every component of codes within ``max_bits`` bits."""
    shards = codes.select("code", "owner", F.posexplode(F.array(*[
        F.col("code").bitwiseAND(F.lit(m).cast("long")) for m in block_masks(max_bits)])).alias("shard", "part"))
    sizes = (shards.groupBy("shard", "part").count().filter("count > 1")
             .select("shard", "part", F.ceil(F.col("count") / cell).cast("int").alias("cells")))
    own = F.pmod(F.xxhash64("code"), F.col("cells")).cast("int")
    dealt = shards.join(sizes, ["shard", "part"]).withColumn("own", own).select(
        "shard", "part", "code", "owner",
        F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("other"), "own").select(
        "shard", "part", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "code", "owner")
    keys = ["shard", "part", "x", "y"]

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = [], []
        for group in sorted_groups(frames, keys):
            if len(group) > 1:
                unsigned = group["code"].to_numpy().astype("<i8").view("<u8").tolist()
                owner = group["owner"].to_numpy()
                for i, j in linked_pairs(unsigned, max_bits):
                    a.append(owner[i])
                    b.append(owner[j])
            if len(a) > 50_000:
                yield pd.DataFrame({"a": a, "b": b})
                a, b = [], []
        yield pd.DataFrame({"a": np.array(a, dtype=np.int64), "b": np.array(b, dtype=np.int64)})

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    The fingerprint is 16 hexadecimal digits and the component id the smallest
    ``doc_id`` reachable over links, the document itself included.  Null and
    empty texts have fingerprint zero and link like any other; a row without
    ``doc_id`` gets its component but never names one; repeated rows stay
    repeated; an empty table gives an empty one.
    """
    codes = materialize(fingerprints(docs, shingle), "simhash")
    owners = materialize(codes.groupBy("code").agg(F.min("doc_id").alias("owner")), "simhash-codes")
    linked = components(code_links(owners.filter("owner IS NOT NULL"), max_bits))
    classes = owners.join(linked, owners["owner"] == linked["node"], "left").select(
        "code", F.coalesce("component", "owner").alias("component_id"))
    return codes.join(classes, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the documents that a near-duplicate with a smaller
    ``doc_id`` stands for, with all columns.  Rows that share an id are one
    document, and rows without one stay."""
    copies = near_duplicates(docs, shingle, max_bits).filter("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
