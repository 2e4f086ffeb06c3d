"""Exact quantiles against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.operators import quantiles

PROBS = [0.0, 0.001, 0.25, 0.5, 0.75, 1.0]


def test_a_million_distinct_values(spark):
    values = spark.range(1_000_000).select((F.sqrt(F.col("id") * 7 % 1_000_003) * 3 - 500).alias("x"))
    want = np.quantile(np.array([r.x for r in values.toLocalIterator()]), PROBS)
    row = quantiles.exact_quantiles(values, "x", PROBS).first()
    assert row.n == 1_000_000
    assert [row[f"q{i}"] for i in range(len(PROBS))] == pytest.approx(want.tolist(), rel=1e-12)
    put_in_order = quantiles.bracketed(values, "x", PROBS[2:5], []).groupBy("quantile").count().collect()
    assert max(r["count"] for r in put_in_order) <= 1_000


def test_groups_ties_and_small_groups(spark):
    rng = np.random.default_rng(4)
    data = {"few": [2.5], "two": [1.0, 4.0], "ties": [3.0] * 30_000 + [1.0] * 10_000, "many": rng.normal(size=50_000).round(2).tolist()}
    rows = [(g, float(x)) for g, xs in data.items() for x in xs] + [("few", None), ("none", None)]
    got = {r.g: r for r in quantiles.exact_quantiles(spark.createDataFrame(rows, "g string, x double"), "x", PROBS, ["g"]).collect()}
    assert set(got) == set(data)
    for g, xs in data.items():
        assert got[g].n == len(xs)
        assert [got[g][f"q{i}"] for i in range(len(PROBS))] == pytest.approx(np.quantile(xs, PROBS).tolist())


def test_no_values(spark):
    row = quantiles.describe(spark.createDataFrame([(None,)], "x double"), "x").first()
    assert (row["count"], row.q50) == (0, None)
