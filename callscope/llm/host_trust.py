"""Page verdicts from URL rules and from trust that spreads over host links.

A rule names a host and a path; it fits the host and its subdomains where a
URL's path starts with the rule's, and the longest fitting rule decides.  For
pages that no rule fits, the host decides: trust starts at hosts in
proportion to the share of their pages that rules allow, and follows links;
distrust starts where rules block pages and follows links backwards, to the
hosts that link there.  Both are personalised PageRanks over host edges,
computed as joins and sums in Spark.  A host is blocked where distrust exceeds
trust by ``MARGIN`` or more, on a scale where a host without links whose pages
are all blocked has 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.session import materialize

DAMPING = 0.85
TOLERANCE = 1e-6        # what all further propagation may add to all hosts together
CUT = 8                 # rounds between written tables
MARGIN = 0.5
SALTS = 16              # parts of a host's pages when they meet its verdict

LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    """A-Z only, whatever other letters a host has."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest of ``rules`` (``host/path``, verdict) that fits the columns
    ``host`` and ``path``, as a struct; null if none does."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith("/" + start)

    longest_first = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    return F.coalesce(*[F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for rule, verdict in longest_first])


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links ``(source, target)`` between different hosts: absolute
    links in the pages, and a host's name itself, which links a subdomain and
    the domain it belongs to both ways, if that has pages of its own."""
    linked = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(
        F.regexp_extract_all("html", F.lit(LINK), 1))).alias("target")).select("source", _lower(F.col("target")).alias("target"))
    hosts = pages.select("host").distinct()
    parents = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.([^.]+\..+)$", 1).alias("target")).join(
        hosts.select(F.col("host").alias("target")), "target").select("source", "target")
    both = parents.unionByName(parents.select(F.col("target").alias("source"), F.col("source").alias("target")))
    return linked.unionByName(both).filter("source != target AND source != '' AND target != ''").distinct()


def spread(seeds: DataFrame, edges: DataFrame, margin: float | None = None) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds(host, trust, distrust)``.  Trust
    is split evenly over a host's outgoing links, distrust over its incoming ones.

    Propagation goes on until it has converged.  Each round moves at most
    ``DAMPING`` times what the one before moved, so the change since the last
    written table bounds all that is still to come.  With a ``margin``, it also
    ends once no host's distrust can cross its trust by more than that, or fall
    back, any more."""
    out_degree = edges.groupBy("source").agg(F.count("*").alias("n"))
    in_degree = edges.groupBy("target").agg(F.count("*").alias("n"))
    forward = edges.join(out_degree, "source").select(
        F.col("source").alias("host"), F.col("target").alias("to"), (1 / F.col("n")).alias("t"), F.lit(0.0).alias("d"))
    backward = edges.join(in_degree, "target").select(
        F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("t"), (1 / F.col("n")).alias("d"))
    ways = materialize(forward.unionByName(backward), "host-links")
    start = materialize(seeds, "host-seeds")
    now, left = start, float("inf")
    while left > TOLERANCE:
        before = now
        for _ in range(CUT):
            moved = ways.join(now, "host").select(F.col("to").alias("host"), (F.col("t") * F.col("trust") * DAMPING).alias("trust"),
                                                  (F.col("d") * F.col("distrust") * DAMPING).alias("distrust"))
            now = start.unionByName(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        now = materialize(now, "host-trust")
        earlier = before.select("host", F.col("trust").alias("t"), F.col("distrust").alias("d"))
        change = now.join(earlier, "host", "left").agg(F.sum(
            F.abs(F.col("trust") - F.coalesce("t", F.lit(0.0))) + F.abs(F.col("distrust") - F.coalesce("d", F.lit(0.0))))).first()[0]
        left = (change or 0.0) * DAMPING ** CUT / (1 - DAMPING ** CUT)
        if margin is not None:
            nearest = now.agg(F.min(F.abs(F.col("distrust") - F.col("trust") - margin))).first()[0]
            if nearest is None or left < nearest:
                break
    return now


def judge_pages(pages: DataFrame, rules: list[tuple[str, str]], margin: float = MARGIN) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rule`` is null where the host's standing gives the verdict.  A null URL
    or one without ``://`` has an empty host and path, no standing, and is
    allowed; null HTML has no links; repeated rows stay repeated.
    """
    url = F.col("url")
    parsed = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), "html")
    judged = parsed.select("page_id", "host", "path", fitting_rule(rules).alias("by"))
    seeds = judged.filter("host != ''").groupBy("host").agg(
        F.avg((F.coalesce("by.verdict", F.lit("")) == "allow").cast("double")).alias("trust"),
        F.avg((F.coalesce("by.verdict", F.lit("")) == "block").cast("double")).alias("distrust"))
    standing = spread(seeds, host_edges(parsed), margin).filter(F.col("distrust") - F.col("trust") >= margin).select(
        "host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"), F.lit("block").alias("standing"))
    salted = judged.withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"))
    return salted.join(standing, ["host", "salt"], "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce("by.verdict", "standing", F.lit("allow")).alias("verdict"))
