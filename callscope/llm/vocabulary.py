"""Token ids of whole texts from public vocabulary files."""

from __future__ import annotations

import base64
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_WORDS = 1_000_000      # remembered at once by one Python worker, some 200 MB

# The split of the byte-level vocabularies: contractions, then letters, digits
# or other signs with at most one space before them, then white space.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def worker_store() -> dict:
    """A dictionary that lives as long as the Python worker, across its tasks."""
    return vars(sys.modules.setdefault("callscope_worker_store", types.ModuleType("callscope_worker_store")))


def byte_encoder(path: str):
    """A ``tiktoken`` encoding of a rank file (base64 token and id on each
    line), without special tokens; ``encode_to_numpy`` gives a text's ids."""
    import tiktoken

    store = worker_store()
    if path not in store:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        store[path] = tiktoken.Encoding("bytes", pat_str=BYTE_SPLIT, mergeable_ranks=ranks, special_tokens={})
    return store[path]


class WordEncoder(dict):
    """Ids under a lower-casing word vocabulary of the ``tokenizers`` library.

    The vocabulary drops white space, folds case and splits marks from
    letters, so a text's ids are those of its words, joined.  Each distinct
    word is encoded once and remembered, up to ``MOST_WORDS``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True     # their strings in a text are ordinary text
        self.model = self.tokenizer.model

    @staticmethod
    def load(path: str) -> WordEncoder:
        store = worker_store()
        if path not in store:
            store[path] = WordEncoder(path)
        return store[path]

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():       # one pre-token as it stands: only the merges are left
            ids = [token.id for token in self.model.tokenize(word)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        out = np.array(ids, dtype="<u4").tobytes()
        if len(self) < MOST_WORDS:      # frequent words come early
            self[word] = out
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after the other, and the number of each."""
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2")
        parts = pc.split_pattern(spaced, " ")
        words = parts.flatten().dictionary_encode()
        known = [self[w] for w in words.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, known), dtype=np.int64, count=len(known)) // 4
        pool = np.frombuffer(b"".join(known), dtype="<u4")
        code = words.indices.to_numpy()
        n = sizes[code]
        ends = np.cumsum(n)
        total = int(ends[-1]) if len(ends) else 0
        ids = pool[np.repeat((np.cumsum(sizes) - sizes)[code] - (ends - n), n) + np.arange(total)]
        cuts = np.r_[0, ends][parts.offsets.to_numpy() - parts.offsets[0].as_py()]
        return ids, np.diff(cuts)
