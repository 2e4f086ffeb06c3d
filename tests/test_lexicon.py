", ", "Lexicon sentiment heuristics on made-up sentences and a made-up lexicon.", ", "

import math

import pytest
from callscope.plans import sentiment

LEXICON = [("good", 1.9), ("bad", -2.5), ("great", 3.1), (":)", 2.0), ("thanks!", 0.2), ("thanks", 1.9)]


def _c(s):
    return s / math.sqrt(s * s + 15)


CASES = [
    ("The service is good", _c(1.9)),
    ("The service is not good", _c(1.9 * -0.74)),
    ("isn't good", _c(1.9 * -0.74)),
    ("The service is very good", _c(1.9 + 0.293)),
    ("not very good", _c((1.9 + 0.293) * -0.74)),
    ("very, very good", _c(1.9 + 0.293 + 0.95 * 0.293)),
    ("The service is VERY GOOD", _c(1.9 + 0.733 + 0.293 + 0.733)),
    ("GOOD service", _c(1.9 + 0.733)),
    ("GOOD", _c(1.9)),
    ("good but bad", _c(1.9 * 0.5 - 2.5 * 1.5)),
    ("It was good!!!", _c(1.9 + 3 * 0.292)),
    ("It was good!!!!!!", _c(1.9 + 4 * 0.292)),
    ("Was it bad??", _c(-2.5 - 2 * 0.18)),
    ("Was it bad????", _c(-2.5 - 0.96)),
    ("very bad", _c(-2.5 - 0.293)),
    ("slightly good", _c(1.9 - 0.293)),
    (":)", _c(2.0)),
    ("thanks!", _c(0.2 + 0.292)),
    ("Thanks, team", _c(1.9)),
    ("nothing here!!!", 0.0),
    (", ", 0.0),
    (None, 0.0),
]


SENTENCE_JOBS = ["lexicon_sentiment", "call_lexicon_score", "sentiment_correlation", "agreement_rate", "lexicon_label_shares"]


@pytest.mark.parametrize("job", SENTENCE_JOBS)
def test_jobs_never_shuffle_sentences(spark, data_dir, job):
    plan = getattr(sentiment, job)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    scored = plan[plan.index("ArrowEvalPython"):].split("ReadSchema")[0]
    assert "Exchange" not in scored and "Join" not in scored
