"""Language identification by unigrams over all segmentations.

The pieces of a fixed public vocabulary have a probability in each language.
A word can be cut into pieces in many ways; its probability is the sum over
all of them, which a forward pass over its letters computes, and a text's is
the product over its words.  The piece probabilities are fitted by expectation
maximisation to the words of a bounded sample of labelled documents; every
whole text is then scored in tasks.
"""

from __future__ import annotations

import re
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.frames import map_batches, whole_texts
from callscope.llm.vocabulary import worker_store

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE = 100            # documents of each language that a model is fitted to, at most
ROUNDS = 4              # of expectation maximisation
TEXTS = 1_000           # scored together
WORDS = 400_000         # whose scores one Python worker remembers, some 100 MB
STRETCH = 64            # letters summed over at once; a longer run is scored in stretches
LETTERS = re.compile(r"[^\W\d_]+")
NO_LANGUAGE = "und"
RARE = 1e-7             # probability of a letter that no piece covers, in every language
LIFT = 8.0              # keeps products of probabilities within a float's range: about 1 / (chance of a letter)
FOREIGN = 3.0            # how much less likely than what was learned a letter may be on average, as a logarithm
SPACE = "▁"


def vocabulary_pieces(path: str) -> dict[str, int]:
    """The lower-case letter pieces of a SentencePiece model, numbered; a
    leading ``SPACE`` marks those that begin a word."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i))
    return {p: i for i, p in enumerate(dict.fromkeys(p for p in pieces if p == p.lower() and p.lstrip(SPACE).isalpha()))}


class Lattice:
    """Every way to cut words of one length into pieces: for each stretch of
    letters, the piece that it is in each word."""

    def __init__(self, words: list[str], pieces: dict[str, int], longest: int):
        self.length, none, rare = len(words[0]), len(pieces) + 1, len(pieces)
        self.words, self.steps = len(words), []
        for end in range(1, self.length + 1):
            for start in range(max(0, end - longest), end):
                found = np.array([pieces.get(w[start:end], none) for w in words], np.int32)
                if (found != none).any():
                    self.steps.append((start, end, found))
            self.steps.append((end - 1, end, np.full(len(words), rare, np.int32)))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Lifted probability of each word's first letters: length, word, language."""
        sums = np.zeros((self.length + 1, self.words, chances.shape[1]))
        sums[0] = 1
        for start, end, piece in self.steps:
            sums[end] += sums[start] * chances[piece] * LIFT ** (end - start)
        return sums

    def count(self, chances: np.ndarray, seen: np.ndarray, used: np.ndarray) -> None:
        """Adds to ``used`` the expected number of each piece in words that each
        language has ``seen`` so often."""
        ahead = self.forward(chances)
        back = np.zeros_like(ahead)
        back[-1] = seen / ahead[-1]
        for start, end, piece in reversed(self.steps):
            below = back[end] * chances[piece] * LIFT ** (end - start)
            back[start] += below
            np.add.at(used, piece, ahead[start] * below)


def by_length(words: list[str]) -> dict[int, list[int]]:
    """Positions of the words of each length."""
    out: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        out.setdefault(len(word), []).append(i)
    return out


def stretches(word: str) -> list[str]:
    return [(SPACE if not i else "") + word[i:i + STRETCH - 1] for i in range(0, len(word), STRETCH - 1)]


class LanguageModel:
    """Piece probabilities per language, over a fixed vocabulary."""

    def __init__(self, pieces: dict[str, int], words: dict[tuple[str, str], int]):
        """``words`` counts (language, word) pairs."""
        self.pieces, self.longest = pieces, max(map(len, pieces), default=1)
        self.languages = sorted({language for language, _ in words})
        distinct = sorted({w for _, w in words})
        seen, place = np.zeros((len(distinct), len(self.languages))), {w: i for i, w in enumerate(distinct)}
        for (language, word), n in words.items():
            seen[place[word], self.languages.index(language)] += n
        # The last two rows: a letter that no piece covers, and no piece at all.
        self.chances = np.full((len(pieces) + 2, len(self.languages)), 1 / (len(pieces) + 1))
        self.chances[-2:] = [[RARE], [0.0]]
        lattices = [(Lattice([distinct[i] for i in at], pieces, self.longest), seen[at])
                    for at in by_length(distinct).values()]
        for _ in range(ROUNDS if distinct else 0):
            used = np.zeros_like(self.chances)
            for lattice, own in lattices:
                lattice.count(self.chances, own, used)
            used = used[:-2] + 0.01
            self.chances[:-2] = used / used.sum(0)
        # Log-probability of a letter in what each language was learned from.
        letters = np.array([len(w.lstrip(SPACE)) for w in distinct])
        logs = sum((own * np.log(lattice.forward(self.chances)[-1])).sum(axis=0) for lattice, own in lattices)
        self.usual = logs / np.maximum(letters @ seen, 1) if distinct else np.zeros(0)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, up to a common factor."""
        parts = [stretches(w) for w in words]
        flat = [s for p in parts for s in p]
        logs = np.zeros((len(flat), len(self.languages)))
        for at in by_length(flat).values():
            logs[at] = np.log(Lattice([flat[i] for i in at], self.pieces, self.longest).forward(self.chances)[-1])
        return np.add.reduceat(logs, np.cumsum([0, *map(len, parts)])[:-1]) if parts else logs


class Scorer(dict):
    """Row of ``table`` for each word, which the Python worker remembers: its
    scores and its number of letters."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table = model, np.zeros((1, len(model.languages) + 1))

    def rows(self, parts: list[str]) -> np.ndarray:
        """Scores of space-separated parts of texts: the sum over their words."""
        if len(self) > WORDS:
            self.clear()
            self.table = self.table[:1]
        words = [LETTERS.findall(p) for p in parts]
        new = [w for w in dict.fromkeys(w for ws in words for w in ws) if w not in self]
        for at in range(0, len(new), 20_000):
            some = new[at:at + 20_000]
            self.update(zip(some, range(len(self.table), len(self.table) + len(some))))
            self.table = np.concatenate([self.table, np.column_stack([self.model.word_scores(some), list(map(len, some))])])
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = self.table[np.fromiter((self[w] for ws in words for w in ws), np.int64, int(counts.sum()))]
        sums = np.concatenate([np.zeros((1, flat.shape[1])), np.cumsum(flat, axis=0)])
        ends = np.cumsum(counts)
        return sums[ends] - sums[ends - counts]

    def texts(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its probability among those
        learned, and whether the text is about as likely as what was learned."""
        parts = [self._some(texts.slice(at, TEXTS)) for at in range(0, len(texts), TEXTS)]
        return ([x for p in parts for x in p[0]], np.concatenate([p[1] for p in parts] or [np.zeros(0)]),
                np.concatenate([p[2] for p in parts] or [np.zeros(0, bool)]))

    def _some(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        parts = pc.split_pattern(pc.utf8_lower(texts), " ")
        words = parts.flatten().dictionary_encode()
        each = self.rows(words.dictionary.to_pylist())[words.indices.to_numpy()]
        sums = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)])
        cuts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        logs, letters = np.split(sums[cuts[1:]] - sums[cuts[:-1]], [-1], axis=1)
        best = logs.argmax(axis=1)
        chance = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        lettered = [any(map(str.isalpha, t)) for t in texts.to_pylist()]
        return ([self.model.languages[b] if some else NO_LANGUAGE for b, some in zip(best, lettered)],
                np.where(lettered, chance, 0.0), logs.max(axis=1) >= (self.model.usual[best] - FOREIGN) * letters[:, 0])


def held_out(doc_id: str = "doc_id"):
    """The quarter of the documents whose language is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, vocabulary: str, sample: int = SAMPLE) -> LanguageModel:
    """Fits a model to at most ``sample`` documents of each language, picked by
    a hash of their ids; held-out documents are never among them."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang")
              .filter(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= sample).select("doc_id", "lang"))

    def run(batch: pa.RecordBatch) -> dict:
        out: dict[tuple[str, str], int] = {}
        for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            for word in LETTERS.findall(text.lower()):
                for part in stretches(word):
                    out[language, part] = out.get((language, part), 0) + 1
        return {"lang": [k[0] for k in out], "word": [k[1] for k in out], "n": list(out.values())}

    counts = map_batches(whole_texts(docs).join(F.broadcast(chosen), "doc_id").select("text", "lang"),
                         run, "lang string, word string, n long")
    rows = counts.groupBy("lang", "word").agg(F.sum("n").alias("n")).collect()
    return LanguageModel(vocabulary_pieces(vocabulary), {(r.lang, r.word): r.n for r in rows})


def _scorer(model: LanguageModel) -> Scorer:
    store, name = worker_store(), model.chances.tobytes()
    if store.get("language model") != name:
        store["language model"], store["language scorer"] = name, Scorer(model)
    return store["language scorer"]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score)`` for every row of ``docs``; the
    score is the language's probability among those learned.  A text that is
    null or has no letter is ``und`` with score 0, as is every text if the
    model knows no language; repeated rows stay repeated."""
    def run(batch: pa.RecordBatch) -> dict:
        if not model.languages:
            return {"doc_id": batch.column("doc_id"), "lang_pred": [NO_LANGUAGE] * batch.num_rows,
                    "score": [0.0] * batch.num_rows}
        languages, scores, _ = _scorer(model).texts(batch.column("text"))
        return {"doc_id": batch.column("doc_id"), "lang_pred": languages, "score": scores}

    return map_batches(whole_texts(docs), run, "doc_id long, lang_pred string, score double").select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` in a language that the model tells apart, with all
    their columns: texts without letters go, and those that no language
    reaches the probability ``least`` for.  So do texts whose letters are far less
    likely than those learned from, as in a language that was not learned.  A
    model without languages keeps all."""
    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        _, chance, usual = _scorer(model).texts(pa.array(texts.fillna("").tolist(), pa.string()))
        return pd.Series((chance >= least) & usual)

    return docs.filter(known("text")) if model.languages else docs
