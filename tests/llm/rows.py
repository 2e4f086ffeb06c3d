"""Small made-up documents for the tests of the training-data operators."""

import random

# Extra columns whose names clash with those of results.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component_id string, score string, start string"


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def texts(n=40, seed=3):
    """(doc_id, text): random texts, copies, near copies and odd rows."""
    rng = random.Random(seed)
    passage = sentence(rng, 70)
    base = [sentence(rng, rng.randint(1, 160)) for _ in range(n)]
    rows = [(10 * i, t) for i, t in enumerate(base)]
    rows += [(1001 + i, base[5] + " " + passage + " " + sentence(rng, i)) for i in range(8)]
    rows += [(2000 + i, base[7]) for i in range(5)]
    rows += [(3000, None), (3001, ""), (3002, " \n\t "), (3003, "one"), (3004, "Ein Wort, ÉTÉ  中文\u2581 😀"),
             (3005, "again " * 3000), (3006, passage), (3006, passage)]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", None if t is None else len(t), "x", None, "y") for i, t in rows], SCHEMA)
