"""Exact quantiles with linear interpolation, computed without collecting a
group into one task.

The exact ``percentile`` aggregate buffers every value of a group, which a
hot group cannot afford.  Here the work is split so that no step holds more
than a narrow bracket of distinct values:

1. values are reduced to a frequency table (value, count) with map-side
   aggregation, so a value repeated a billion times is one row;
2. a sketch (``percentile_approx``) gives two values around each quantile that
   are certain to enclose it, since the sketch's rank error is bounded;
3. one pass counts the rows below each bracket, and only the rows inside it,
   at most one in 1,500 of a large group, are put in order.

Quantile p uses position p * (n - 1) (zero-based) with linear interpolation
between the two neighbouring order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.session import materialize

ACCURACY = 20_000
REACH = 4 / ACCURACY        # a bracket's share of the rows to either side of its quantile
FEW = 3 / REACH             # groups up to this size are put in order whole


def bracketed(df: DataFrame, value: str, probs: list[float], groups: list[str]) -> DataFrame:
    """The distinct values near each quantile: ``(groups, n, quantile, value,
    count, below)``, where ``below`` counts the rows under the bracket."""
    values = df.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("value"))
    counts = materialize(values.groupBy(*groups, "value").agg(F.count("*").alias("count")), "value-counts")
    around = [min(1.0, max(0.0, p + side)) for p in probs for side in (-REACH, REACH)]
    sketch = materialize(values.groupBy(*groups).agg(
        F.count("*").alias("n"), F.percentile_approx("value", around, ACCURACY).alias("around")), "quantile-brackets")
    ends = F.array(*[F.struct(
        F.lit(i).alias("quantile"),
        F.when((F.col("n") > FEW) & F.lit(p > REACH), F.get("around", F.lit(2 * i))).alias("low"),
        F.when((F.col("n") > FEW) & F.lit(p < 1 - REACH), F.get("around", F.lit(2 * i + 1))).alias("high"))
        for i, p in enumerate(probs)])
    ranges = sketch.select(*groups, "n", F.inline(ends))
    each = counts.join(ranges, groups) if groups else counts.crossJoin(F.broadcast(ranges))
    key = [*groups, "quantile"]
    below = each.filter("value < low").groupBy(*key).agg(F.sum("count").alias("below"))
    inside = each.filter("(low IS NULL OR value >= low) AND (high IS NULL OR value <= high)").drop("low", "high")
    return inside.join(below, key, "left").withColumn("below", F.coalesce("below", F.lit(0).cast("long")))


def exact_quantiles(df: DataFrame, value: str, probs, groups=()) -> DataFrame:
    """One row per group: ``n`` and one column ``q<i>`` per entry of ``probs``."""
    groups, probs = list(groups), [float(p) for p in probs]
    in_order = Window.partitionBy(*groups, "quantile").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    position = F.get(F.array(*map(F.lit, probs)), F.col("quantile")) * (F.col("n") - 1)
    ranked = bracketed(df, value, probs, groups).withColumn("up_to", F.col("below") + F.sum("count").over(in_order)).withColumn("at", position)
    found = ranked.groupBy(*groups, "n", "quantile", "at").agg(
        F.min(F.when(F.col("up_to") > F.floor("at"), F.col("value"))).alias("low"),
        F.min(F.when(F.col("up_to") > F.ceil("at"), F.col("value"))).alias("high"))
    exact = F.col("low") + (F.col("at") - F.floor("at")) * (F.col("high") - F.col("low"))
    return found.groupBy(*groups).agg(F.coalesce(F.max("n"), F.lit(0).cast("long")).alias("n"), *[
        F.max(F.when(F.col("quantile") == i, exact)).alias(f"q{i}") for i in range(len(probs))])


def describe(df: DataFrame, value: str, digits: int = 3) -> DataFrame:
    """count, mean, sample std, min, quartiles (interpolated) and max, rounded.

    With no values: count 0 and nulls elsewhere.
    """
    from callscope.functions.columns import round_half_up

    base = df.filter(F.col(value).isNotNull()).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg(value).alias("mean"),
        F.when(F.count(F.lit(1)) >= 2, F.stddev_samp(value)).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    # Without groups both sides are exactly one row.
    q = exact_quantiles(df, value, [0.25, 0.5, 0.75]).select("q0", "q1", "q2")
    out = base.crossJoin(F.broadcast(q))

    def r(c):
        return round_half_up(F.col(c), digits)

    return out.select(
        "count", r("mean").alias("mean"), r("std").alias("std"), r("min").alias("min"),
        r("q0").alias("q25"), r("q1").alias("q50"), r("q2").alias("q75"), r("max").alias("max"))
