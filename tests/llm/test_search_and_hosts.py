import numpy as np

from callscope.llm import host_trust, vector_search


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    good = centres[rng.integers(0, 30, 600)] + 0.3 * rng.normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(600, good[0].tolist()), (600, good[0].tolist())]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16), (704, [1.0]), (None, good[1].tolist())]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.search(vectors, vectors.filter("vec_id % 50 = 0"), nearest=5).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    ids = np.arange(601)
    unit = np.array([v for _, v in rows[:601]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    assert sorted(got) == list(range(0, 601, 50))
    hits = 0
    for query, found in got.items():
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(ids[np.lexsort((ids, -scores))[:5]]) & {v for v, _ in found.values()})
        assert all(abs(s - scores[v]) < 1e-12 for v, s in found.values()) and sorted(found) == [1, 2, 3, 4, 5]
    assert got[0][1][0] == 600 and hits >= 0.9 * 5 * len(got)


def test_a_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (50, [0.0, 1.0]), (3, [1.0, 1.0])], "vec_id long, embedding array<double>")
    got = vector_search.search(few, few.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in got] == [(1, 3), (2, 50)]
    assert vector_search.search(few.filter("false"), few).count() == 0


RULES = [("net/", "block"), ("example.net/en/", "allow")]


def test_rules_and_host_standing(spark):
    link = '<a href="https://Bad.net/x">x</a>'      # made-up pages
    pages = spark.createDataFrame([
        (1, "https://A.Example.net/en/1?q=/fr/", ""), (2, "http://a.example.net/de/#x", None), (3, None, None),
        (4, "no scheme", link), (5, "https://friend.org/a", link), (5, "https://friend.org/a", link),
        (6, "https://far.com/", "<a href='/local'>"), (7, "https://bad.net/", None), (8, "x://example.network/en/", None),
    ], "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:] for r in host_trust.judge_pages(pages, RULES, margin=0.5).collect()}
    assert got == {
        1: ("a.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.example.net", "/de/", "net/", "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("friend.org", "/a", None, "block"),
        6: ("far.com", "/", None, "allow"), 7: ("bad.net", "/", "net/", "block"), 8: ("example.network", "/en/", None, "allow")}
    assert host_trust.judge_pages(pages.filter("false"), RULES).count() == 0


def test_spread_matches_the_converged_solution(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c")]
    seeds = {"a": (1.0, 0.0), "b": (0.0, 0.0), "c": (0.0, 1.0), "d": (0.0, 0.0)}
    got = host_trust.spread(spark.createDataFrame([(k, *v) for k, v in seeds.items()], "host string, trust double, distrust double"),
                            spark.createDataFrame(edges, "source string, target string"))
    names = sorted(seeds)
    links = np.array([[(a, b) in edges for b in names] for a in names], float)
    for column, ways in ((0, links), (1, links.T)):
        step = ways / np.maximum(ways.sum(1, keepdims=True), 1)
        start = np.array([seeds[n][column] for n in names])
        converged = np.linalg.solve(np.eye(len(names)) - host_trust.DAMPING * step.T, start)
        assert np.allclose([r[1 + column] for r in sorted(got.collect())], converged, rtol=0, atol=host_trust.TOLERANCE)
