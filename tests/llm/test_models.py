"""Held-out accuracy of the quality and language models on made-up texts."""

import os
import random
import zlib

from callscope.llm import language, line_quality
from tests.llm.rows import frame

GOOD = "the small house stands near an old river and people walk there every day".split()
WORDS = {"en": GOOD, "de": "das kleine haus steht an einem alten fluss und die leute gehen dort jeden tag".split(),
         "fr": "la petite maison est au bord de la vieille rivière où les gens se promènent chaque jour".split()}
ODD = [(9000, None), (9001, ""), (9002, "\n \n"), (9003, "12 34 !!"), (None, "the house")]


def test_quality_of_held_out_documents(spark):
    rng, rows, labels = random.Random(1), [], []
    for i in range(400):
        lines = [" ".join(rng.choices(GOOD, k=12)).capitalize() + "." for _ in range(rng.randint(1, 6))]
        if i % 4 == 0:
            lines[-1:] = [" | ".join([rng.choice(GOOD)] * 15) + " $$$" for _ in range(6)]
        rows.append((i, "\n".join(lines)))
        labels.append((i, 0 if i % 4 == 0 else 1))
    docs, marks = frame(spark, rows + ODD), spark.createDataFrame(labels + [(9003, None)], "doc_id long, quality int")
    model = line_quality.fit(docs, marks)
    got = {r["doc_id"]: r for r in line_quality.score_documents(docs, model).collect()}
    assert len(got) == len(rows) + len(ODD) and got[9000]["score"] == got[9001]["score"] == got[9002]["score"] == 0
    held = [(i, y) for i, y in labels if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(got[i]["held_out"] for i, _ in held)
    assert sum(got[i]["predicted"] == y for i, y in held) >= 0.97 * len(held)
    kept = line_quality.keep_good(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r["predicted"] for r in got.values())
    untaught = line_quality.fit(docs, marks.filter("false"))
    assert {r["score"] for r in line_quality.score_documents(frame(spark, rows[:3]), untaught).collect()} == {0.5}


def test_languages_of_held_out_documents(spark):
    rng = random.Random(2)
    truth = {i: list(WORDS)[i % 3] for i in range(150)}
    docs = frame(spark, [(i, " ".join(rng.choices(WORDS[l], k=10))) for i, l in truth.items()] + ODD)
    labelled = docs.drop("lang").join(spark.createDataFrame(list(truth.items()), "doc_id long, lang string"), "doc_id", "left")
    model = language.fit(labelled, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (9000, 9001, 9002, 9003))
    assert got[None]["lang_pred"] == "en"
    held = [i for i in truth if zlib.crc32(str(i).encode()) % 4 == 2]
    assert sum(got[i]["lang_pred"] == truth[i] for i in held) >= 0.97 * len(held)
    kept = language.keep_identified(labelled, model)
    assert kept.columns == labelled.columns and kept.count() == len(truth) + 1


def test_forward_pass_sums_all_segmentations():
    pieces = {"a": 0, "b": 1, "ab": 2, "aba": 3}
    model = language.LanguageModel(pieces, {})
    chance, rare = {"a": 0.1, "b": 0.2, "ab": 0.3, "aba": 0.4}, 1e-7
    model.chances = language.np.array([[v] for v in chance.values()] + [[rare], [0.0]])
    a, b = chance["a"] + rare, chance["b"] + rare
    total = language.Lattice(["aba"], pieces, 3).forward(model.chances)[-1, 0, 0] / language.LIFT ** 3
    assert abs(total - (a * b * a + chance["ab"] * a + chance["aba"])) < 1e-12


def test_languages_that_were_not_learned_are_rejected(spark):
    """Sentences made up for the test, in three languages to learn and four others."""
    learned = {"en": "the weather is fine today and we go for a walk in the old town with our friends",
               "de": "das wetter ist heute schön und wir gehen mit unseren freunden in der alten stadt spazieren",
               "fr": "il fait beau aujourd'hui et nous allons nous promener dans la vieille ville avec nos amis"}
    rows = [(4 * i + n, " ".join(text.split()[i % 5:] * 4), lang) for n, (lang, text) in enumerate(learned.items()) for i in range(60)]
    others = ["Это обычное предложение на русском языке о погоде и природе", "これは天気についての普通の日本語の文章です",
              "To jest zwykłe polskie zdanie o pogodzie i przyrodzie", "² ½ 12", "", None]
    docs = spark.createDataFrame(rows + [(1000 + i, t, None) for i, t in enumerate(others)], "doc_id long, text string, lang string")
    model = language.fit(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sorted(r.doc_id for r in language.keep_identified(docs, model).collect()) == sorted(r[0] for r in rows)
    none = {r.doc_id: r.lang_pred for r in language.identify(docs, model).collect() if r.doc_id >= 1003}
    assert set(none.values()) == {"und"}
