"""Scalar column expressions over call records.

Everything here is a built-in Spark expression (higher-order array
functions included), so it runs inside the JVM with no Python evaluation
and works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.config import DEFAULT_CONFIG, CallConfig

# Outer white space as Python's str.strip() sees it for ASCII text.
_OUTER_SPACE = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"
# A support-ticket title: "support case #" and a digit, on lower-cased text.
TICKET_TITLE = r"^support case #\p{Nd}"
# Supplied call-level labels that count as negative.
NEGATIVE_LABELS = ("negative", "very-negative", "mixed-negative")


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included."""
    return F.regexp_replace(col_(c), _OUTER_SPACE, "")


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(col_(c), F.array().cast("array<string>"))


def email_domains(emails: str | Column) -> Column:
    """Distinct, sorted, lower-cased text after each entry's last '@'.

    An entry without '@' contributes its whole lower-cased text; a null list
    gives an empty array.
    """
    doms = F.transform(empty_if_null(emails), lambda e: F.lower(F.substring_index(e, "@", -1)))
    return F.array_sort(F.array_distinct(F.filter(doms, lambda d: d.isNotNull())))


def customer_domain(domains: str | Column, config: CallConfig = DEFAULT_CONFIG) -> Column:
    """Alphabetically first domain that is not the company's, else null."""
    return F.array_min(F.array_remove(col_(domains), config.company_domain))


def call_type(title: str | Column, n_domains: str | Column, config: CallConfig = DEFAULT_CONFIG) -> Column:
    """support, internal or external; the first matching rule wins.

    1. stripped title starts with 'support case #' and a digit (any case): support
    2. exactly one participant domain: internal
    3. stripped title starts with 'URGENT:' or 'ESCALATION:' (any case): support
    4. stripped title starts with the account prefix (case-sensitive): external
    5. more than one domain: external, otherwise internal
    """
    t = strip_outer(F.coalesce(col_(title), F.lit("")))
    upper = F.upper(t)
    n = col_(n_domains)
    return (
        F.when(F.lower(t).rlike(TICKET_TITLE), "support")
        .when(n == 1, "internal")
        .when(upper.startswith("URGENT:") | upper.startswith("ESCALATION:"), "support")
        .when(t.startswith(config.account_prefix), "external")
        .when(n > 1, "external")
        .otherwise("internal")
    )


def count_moments(moments: str | Column, moment_type: str | None = None) -> Column:
    """Number of key moments, or of those whose type equals ``moment_type`` exactly."""
    m = F.coalesce(col_(moments), F.array())
    if moment_type is None:
        return F.size(m)
    return F.size(F.filter(m, lambda x: x["type"] == F.lit(moment_type)))


def embedding_text(title: str | Column, summary: str | Column, topics: str | Column) -> Column:
    """Title, '. ', summary, '. Topics: ', topics joined by ', ' (nulls as empty)."""
    return F.concat(
        F.coalesce(col_(title), F.lit("")),
        F.lit(". "),
        F.coalesce(col_(summary), F.lit("")),
        F.lit(". Topics: "),
        F.array_join(empty_if_null(topics), ", "),
    )


def sentiment_label(score: str | Column) -> Column:
    """Right-closed bins: (-1.01, -0.05] negative, (-0.05, 0.05] neutral,
    (0.05, 1.01] positive; null outside or for null scores."""
    s = col_(score)
    return (
        F.when((s > -1.01) & (s <= -0.05), "negative")
        .when((s > -0.05) & (s <= 0.05), "neutral")
        .when((s > 0.05) & (s <= 1.01), "positive")
    )


def topic_mentions(topics: str | Column, fragment: str) -> Column:
    """True when any lower-cased topic contains ``fragment``; false for no topics."""
    hit = F.exists(empty_if_null(topics), lambda t: F.coalesce(F.lower(t).contains(fragment), F.lit(False)))
    return F.coalesce(hit, F.lit(False))


def round_half_up(c: str | Column, digits: int) -> Column:
    """floor(x * 10^d + 0.5) / 10^d in doubles: the same bits on every engine."""
    scale = float(10 ** digits)
    return F.floor(col_(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def exact_avg(c: str | Column) -> Column:
    """Mean computed in decimal arithmetic, so it does not depend on the order
    in which partitions are summed (rounding boundaries stay stable)."""
    return F.avg(col_(c).cast("decimal(24,12)")).cast("double")


def negative_share(label: str | Column) -> Column:
    """Aggregate: fraction of rows whose label is a negative label; null and
    other labels count in the denominator only."""
    return F.avg(F.when(col_(label).isin(*NEGATIVE_LABELS), 1.0).otherwise(0.0))


def duration_seconds(start: str | Column, end: str | Column) -> Column:
    """max(end - start, 0); null when either end is null."""
    d = col_(end) - col_(start)
    return F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))
