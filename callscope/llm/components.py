"""Connected components of a link table, as repeated joins.

Alternates two star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond"): every node hands its larger neighbours, then its
smaller ones, over to the smallest node it knows, until each component is a
star around its smallest node.  A node's neighbours are never gathered in one
row: its smallest neighbour comes from a pre-aggregated minimum, joined back.
Links and nodes stay in tables; only two numbers per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node of ``links(a, b)``, where the
    component is its smallest node; that node is listed too.  Rows with a null
    or two equal ends link nothing; no links give no rows."""
    stars = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").filter(links["a"].isNotNull() & links["b"].isNotNull()).distinct(), "links")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        stars = materialize(_small_star(_large_star(stars)), "links")
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
