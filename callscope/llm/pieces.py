"""SentencePiece ids with seeded merge-dropout, and back to text.

BPE joins the best-scored neighbouring pieces first, from an agenda of
candidate merges.  Here a keyed hash skips some candidates as they come up, so
that one word gets many segmentations, all of which decode to the same text.  A
skip depends only on the seed, the document, the word's position, and the place
and the piece of the merge, so each occurrence is varied on its own and a run
can be repeated exactly.  Workers remember the merges of a word that nothing
skips; only occurrences at which one of them is skipped go through the agenda
again.  They do so side by side, one merge of every word at a time; long words,
which would hold up the others, go one by one.  At rate 0 the ids are those of
the SentencePiece library.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from callscope.llm.frames import map_batches, whole_texts
from callscope.llm.vocabulary import worker_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"        # stands for a space inside pieces
LONGEST = 32       # signs of a word that is segmented side by side with others
TOGETHER = 8_192   # words side by side
SLICE = 2_000_000  # bytes of text that a task works on at once, or one longer text
AT_ONCE = 400_000  # words that are looked up at once
REMEMBERED = 200_000       # words that a worker keeps; frequent ones are soon learned again
NONE = np.iinfo(np.int32).max       # no merge


def skipped(key, place, rank, limit: int):
    """Whether the keyed hash skips the merge to piece ``rank`` at ``place``;
    numbers or arrays."""
    return ((key ^ place * 0x9E3779B1 ^ rank * 0x85EBCA77) * 0xC2B2AE3D >> 12 & 0xFFFF) < limit


def occurrence_keys(salts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash keys of words from their documents' salts and their positions."""
    x = salts.astype(np.uint64) << np.uint64(32) | positions.astype(np.uint64)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ x >> np.uint64(33)) * np.uint64(factor)
    return (x >> np.uint64(32)).astype(np.int64)


class Lists:
    """Lists of numbers, joined in one array."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    def take(self, rows: np.ndarray) -> Lists:
        sizes = self.sizes[rows]
        shift = self.starts[rows] - (np.cumsum(sizes) - sizes)
        return Lists(self.values[np.arange(sizes.sum()) + np.repeat(shift, sizes)], sizes)

    @staticmethod
    def joined(parts: list[Lists]) -> Lists:
        none = np.zeros(0, np.int64)
        return Lists(np.concatenate([none, *(p.values for p in parts)]), np.concatenate([none, *(p.sizes for p in parts)]))


class Pieces:
    """The pieces of a SentencePiece BPE model with byte fallback.

    ``merges`` gives the rank of the piece that two neighbours join to, rank 0
    having the best score; ``merged`` gives the id of each rank.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        n = range(model.get_piece_size())
        self.ids = {model.id_to_piece(i): i for i in n if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in n if model.is_byte(i)}
        self.values = [b""] * len(n)
        for piece, i in self.ids.items():
            self.values[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.values[i] = bytes([value])

        # A space sign that the text itself holds goes out as bytes, or it would come back as a space.
        self.signs = {" " if p == SPACE else p: i for p, i in self.ids.items() if len(p) == 1}
        joined = sorted((p for p in self.ids if len(p) > 1), key=lambda p: -model.get_score(self.ids[p]))
        self.merged = np.array([self.ids[p] for p in joined])
        self.merges = {self.ids[p[:cut]] << 32 | self.ids[p[cut:]]: rank for rank, p in enumerate(joined)
                       for cut in range(1, len(p)) if p[:cut] in self.ids and p[cut:] in self.ids}
        self.pairs = np.array(sorted(self.merges))
        self.ranks = np.array([self.merges[pair] for pair in self.pairs.tolist()], np.int32)
        self.by_byte = np.array([self.bytes[value] for value in range(256)], np.int32)
        self.by_code = np.full(0x110000, -1, np.int32)
        for value in range(128):
            self.by_code[value] = self.bytes[value]
        for sign, i in self.signs.items():
            self.by_code[ord(sign)] = i

    def signs_of(self, words: list[str]) -> Lists:
        """Ids of the single signs of each word and the space before it; signs without a piece go as bytes."""
        codes = np.frombuffer("".join([" " + word for word in words]).encode("utf-32-le", "surrogatepass"), "<u4")
        signs = self.by_code[codes]
        other = codes[signs < 0]
        width = np.ones(len(codes), np.int64)
        width[signs < 0] += (other >= 0x80).astype(int) + (other >= 0x800) + (other >= 0x10000)
        signs = np.repeat(signs, width)
        signs[signs < 0] = self.by_byte[np.frombuffer("".join(map(chr, other.tolist())).encode("utf-8", "surrogatepass"), np.uint8)]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        return Lists(signs, np.add.reduceat(width, np.cumsum(sizes) - sizes))

    def segment(self, signs: list[int], key: int, limit: int) -> list[int]:
        """Ids of one word, from an agenda kept as a heap."""
        parts = list(signs)
        merges, end = self.merges, len(parts)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(merges[pair], i) for i, pair in enumerate(a << 32 | b for a, b in zip(parts, parts[1:])) if pair in merges]
        heapify(agenda)
        while agenda:
            rank, left = heappop(agenda)
            right = after[left]
            if parts[left] < 0 or right == end or merges.get(parts[left] << 32 | parts[right]) != rank:
                continue        # one of the two has been merged since
            if skipped(key, left, rank, limit):
                continue
            parts[left], parts[right] = int(self.merged[rank]), -1
            after[left] = following = after[right]
            if following < end:
                before[following] = left
                if (pair := parts[left] << 32 | parts[following]) in merges:
                    heappush(agenda, (merges[pair], left))
            previous = before[left]
            if previous >= 0 and (pair := parts[previous] << 32 | parts[left]) in merges:
                heappush(agenda, (merges[pair], previous))
        return [part for part in parts if part >= 0]

    def candidates(self, left: np.ndarray, right: np.ndarray, place) -> np.ndarray:
        """Agenda entries (rank and place in one number) of neighbouring pieces; -1 is no piece."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at] * (LONGEST + 1) + place, NONE).astype(np.int32)

    def segment_together(self, signs: np.ndarray, sizes: np.ndarray, keys: np.ndarray, limit: int) -> tuple[Lists, Lists]:
        """As ``segment``, for words of up to ``LONGEST`` signs whose ids are
        joined in ``signs``: the ids of each word, and the agenda entries that
        were merged."""
        n, width = len(sizes), int(sizes.max())
        word = np.repeat(np.arange(n), sizes)
        place = np.arange(len(signs)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        parts = np.full((width + 2, n), -1, np.int32)       # the last two rows stay empty: after the end, before the start
        parts[place, word] = signs
        after = np.repeat(np.arange(1, width + 3)[:, None], n, axis=1)
        before = np.repeat(np.arange(-1, width + 1)[:, None], n, axis=1)
        agenda = np.full((width + 2, n), NONE, np.int32)
        agenda[:-2] = self.candidates(parts[:-2], parts[1:-1], np.arange(width)[:, None])
        done = [(np.zeros(0, np.int64), np.zeros(0, np.int32))]
        while True:
            best = agenda.min(axis=0)
            w = np.flatnonzero(best != NONE)
            if not len(w):
                break
            rank, left = np.divmod(best[w].astype(np.int64), LONGEST + 1)
            skip = skipped(keys[w], left, rank, limit)
            agenda[left[skip], w[skip]] = NONE
            w, rank, left = w[~skip], rank[~skip], left[~skip]
            done.append((w, best[w]))
            right, previous = after[left, w], before[left, w]
            following = after[right, w]
            parts[left, w], parts[right, w] = self.merged[rank], -1
            after[left, w], before[following, w] = following, left
            agenda[right, w] = NONE
            agenda[left, w] = self.candidates(parts[left, w], parts[following, w], left)
            agenda[previous, w] = self.candidates(parts[previous, w], parts[left, w], previous)
        kept = parts.T >= 0
        words, entries = map(np.concatenate, zip(*done))
        return (Lists(parts.T[kept], kept.sum(axis=1)),
                Lists(entries[np.argsort(words, kind="stable")], np.bincount(words, minlength=n)))

    def segment_all(self, words: Lists, keys: np.ndarray, limit: int) -> tuple[Lists, Lists]:
        """As ``segment_together``, for any number of words of any length; those
        above ``LONGEST`` signs have no entries."""
        order = np.argsort(words.sizes, kind="stable")
        short = int(np.searchsorted(words.sizes[order], LONGEST, "right"))
        ids, entries = [], []
        for start in range(0, short, TOGETHER):
            some = order[start:min(start + TOGETHER, short)]
            signs = words.take(some)
            for out, found in zip((ids, entries), self.segment_together(signs.values, signs.sizes, keys[some], limit)):
                out.append(found)
        for i in order[short:].tolist():
            start = words.starts[i]
            found = np.array(self.segment(words.values[start:start + words.sizes[i]].tolist(), int(keys[i]), limit))
            ids.append(Lists(found, np.array([len(found)])))
        entries.append(Lists(np.zeros(0, np.int64), np.zeros(len(order) - short, np.int64)))
        back = np.argsort(order)
        return Lists.joined(ids).take(back), Lists.joined(entries).take(back)


class Segmenter:
    """Segments words, and remembers their signs, their ids where nothing is
    skipped, and the merges that lead there."""

    def __init__(self, pieces: Pieces, rate: float):
        self.pieces, self.limit = pieces, int(rate * 65536)
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.signs = self.ids = self.merges = Lists.joined([])

    def learn(self, words: Iterable[str]) -> None:
        """Makes all ``words`` known; forgets earlier ones when there are too
        many.  Words above ``LONGEST`` signs are known by their signs only."""
        if len(self.rows) > REMEMBERED:
            self.forget()
        new = list(set(words) - self.rows.keys())
        if not new:
            return
        signs = self.pieces.signs_of(new)
        short = np.flatnonzero(signs.sizes <= LONGEST)
        order = np.r_[short, np.flatnonzero(signs.sizes > LONGEST)]
        ids, merges = self.pieces.segment_all(signs.take(short), np.zeros(len(short), np.int64), 0)
        unknown = Lists(np.zeros(0, np.int64), np.zeros(len(new) - len(short), np.int64))
        self.rows.update(zip([new[i] for i in order.tolist()], range(len(self.rows), len(self.rows) + len(new))))
        self.signs = Lists.joined([self.signs, signs.take(order)])
        self.ids = Lists.joined([self.ids, ids, unknown])
        self.merges = Lists.joined([self.merges, merges, unknown])

    def segment(self, words: list[str], keys: np.ndarray) -> Lists:
        """Ids of each word, whose merges are skipped by its own key."""
        self.learn(words)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        merges = self.merges.take(rows)
        word = np.repeat(np.arange(len(rows)), merges.sizes)
        rank, place = np.divmod(merges.values, LONGEST + 1)
        varied = self.signs.sizes[rows] > LONGEST
        varied[word[skipped(keys[word], place, rank, self.limit)]] = True
        ids, _ = self.pieces.segment_all(self.signs.take(rows[varied]), keys[varied], self.limit)
        rows[varied] = len(self.rows) + np.arange(len(ids.sizes))
        return Lists.joined([self.ids, ids]).take(rows)


def load(path: str, rate: float) -> Segmenter:
    """The segmenter that the Python worker keeps."""
    store = worker_store()
    if path not in store:
        store[path] = Pieces(path)
    if (path, rate) != store.get("segmenter of"):
        store["segmenter"], store["segmenter of"] = Segmenter(store[path], rate), (path, rate)
    return store["segmenter"]


def words_of(text: str) -> list[str]:
    """The words of ``text``.  No piece holds a space after another sign, so the
    text is cut there; a run of spaces stays with the word after it."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [w[1:] for w in re.findall(r" +[^ ]+| +$", " " + text)]
    return text.split(" ")


def encode_texts(texts: list[str], salts: list[int], segmenter: Segmenter) -> list[np.ndarray]:
    """Ids of whole texts; a text's salt and a word's position set what is skipped."""
    split = [words_of(text) for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words, ends = list(chain.from_iterable(split)), np.cumsum(counts)
    keys = occurrence_keys(np.repeat(np.array(salts, np.int64), counts), np.arange(len(words)) - np.repeat(ends - counts, counts))
    ids = Lists.joined([segmenter.segment(words[i:i + AT_ONCE], keys[i:i + AT_ONCE]) for i in range(0, len(words), AT_ONCE)])
    return np.split(ids.values, np.r_[0, np.cumsum(ids.sizes)][ends[:-1]])


def texts_of(ids: list[np.ndarray], pieces: Pieces) -> list[str]:
    """The exact texts behind ``ids``."""
    value = pieces.values.__getitem__
    return [b"".join(map(value, one.tolist()))[1:].decode("utf-8", "replace") for one in ids]


def encode(docs: DataFrame, model: str, seed: int = 1, rate: float = 0.1, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every row: the ids of its whole text, each
    candidate merge skipped with probability ``rate``.  With ``decoded``, also
    ``text``, decoded from the ids by the same task, to check the round trip.
    Null and empty texts have no ids; repeated rows get the same ids; a null
    ``doc_id`` stays null."""
    def run(batch: pa.RecordBatch) -> dict:
        segmenter = load(model, rate)
        salts = [xxhash.xxh32_intdigest(str(doc_id), seed & 0xFFFFFFFF) for doc_id in batch.column("doc_id").to_pylist()]
        ids = encode_texts(batch.column("text").to_pylist(), salts, segmenter)
        offsets = np.cumsum([0, *map(len, ids)])
        out = {"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))}
        return out | {"text": texts_of(ids, segmenter.pieces)} if decoded else out

    return map_batches(whole_texts(docs), run, "doc_id long, ids array<int>" + ", text string" * decoded, SLICE)


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text``, the exact text behind ``ids``; null ids give an empty text."""
    def run(batch: pa.RecordBatch) -> dict:
        store = worker_store()
        if model not in store:
            store[model] = Pieces(model)
        ids = [row.values.to_numpy() if row.is_valid else np.zeros(0, int) for row in batch.column("ids")]
        return {"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "text": texts_of(ids, store[model])}

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids array<int>, text string")
