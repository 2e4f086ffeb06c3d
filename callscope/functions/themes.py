"""Business-theme rules.

A call's theme comes from ordered keyword rules; the first match wins.
Title-only rules run first for every call, then rules scoped to support
tickets or to account calls, then a late rule for urgent titles and a
fallback.  Matching is on lower-cased, unstripped text with plain
substrings (no word boundaries), so 'overage' also matches 'coverage' and a
phrase may span two adjacent topics.

The rules are data: ``ThemeRules`` can be replaced to re-theme a corpus, and
one CASE expression is built from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.functions.columns import TICKET_TITLE, col_, empty_if_null

INCIDENT = "Incident & Outage Management"
COMPLIANCE = "Compliance & Audit"
ROADMAP = "Product Roadmap & Planning"
COMPETITIVE = "Competitive Intelligence"
BILLING = "Billing & Account Issues"
FEEDBACK = "Product Feedback & Feature Requests"
TECH_SUPPORT = "Technical Support & Bug Resolution"
COMMERCIAL = "Commercial: Renewal & Retention"
ONBOARDING = "Onboarding & Deployment"
OTHER = "Other / General Account Discussion"

# All theme labels, alphabetically.
THEMES = tuple(sorted([INCIDENT, COMPLIANCE, ROADMAP, COMPETITIVE, BILLING, FEEDBACK,
                       TECH_SUPPORT, COMMERCIAL, ONBOARDING, OTHER]))

# Incident phrases searched in title plus topics, for tickets and account calls.
INCIDENT_TOPIC_PHRASES = (
    "platform outage", "detect pipeline failure", "complete loss of threat visibility",
    "dashboard down", "event ingestion pipeline", "outage recovery", "sla breach", "sla credits",
)

# A rule is (theme, phrases); a phrase starting with '^' must be a prefix,
# any other phrase may appear anywhere.
Rule = tuple[str, tuple[str, ...]]

# Title rules applied to every call, in order.
TITLE_RULES: tuple[Rule, ...] = (
    (INCIDENT, ("detect outage",)),
    (INCIDENT, ("^incident:",)),
    (INCIDENT, ("war room", "escalation bridge", "root cause analysis", "post-incident review",
                "detect reliability")),
    (COMPLIANCE, ("soc 2",)),
    (ROADMAP, ("identity team", "product sync", "sprint planning", "sprint retro", "standup",
               "all hands", "quarterly planning", "scalability concerns")),
    (ROADMAP, ("^comply v2",)),
    (COMPETITIVE, ("win/loss", "^competitive")),
)

# Support-ticket rules over title and topics, in order; the last theme is the default.
TICKET_RULES: tuple[Rule, ...] = (
    (BILLING, ("billing", "invoice", "overage", "charges", "license upgrade")),
    (INCIDENT, INCIDENT_TOPIC_PHRASES),
    (FEEDBACK, ("custom report request", "restore request", "feature request",
                "custom compliance template", "custom report")),
)
TICKET_DEFAULT = TECH_SUPPORT

# Account-call rules over the title, in order.
ACCOUNT_TITLE_RULES: tuple[Rule, ...] = (
    (INCIDENT, ("urgent", "outage impact", "service reliability", "platform concerns")),
    (COMMERCIAL, ("renewal", "contract", "account review", "account recovery", "pricing")),
    (ONBOARDING, ("onboarding", "deployment")),
    (COMPETITIVE, ("competitive", "vendor comparison")),
    (COMPLIANCE, ("compliance", "audit", "hipaa", "iso 27001", "pci dss", "soc 2")),
    (FEEDBACK, ("demo", "feedback", "preview")),
    (ROADMAP, ("roadmap",)),
)
# Account-call rule over title and topics, then the account default.
ACCOUNT_TOPIC_RULES: tuple[Rule, ...] = ((INCIDENT, INCIDENT_TOPIC_PHRASES),)
ACCOUNT_DEFAULT = COMMERCIAL

# Late title rules for every call, then the fallback theme.
LATE_RULES: tuple[Rule, ...] = ((INCIDENT, ("^urgent:", "^escalation:")),)
FALLBACK = OTHER


@dataclass(frozen=True)
class ThemeRules:
    title: tuple[Rule, ...] = TITLE_RULES
    ticket: tuple[Rule, ...] = TICKET_RULES
    ticket_default: str = TICKET_DEFAULT
    account_title: tuple[Rule, ...] = ACCOUNT_TITLE_RULES
    account_topics: tuple[Rule, ...] = ACCOUNT_TOPIC_RULES
    account_default: str = ACCOUNT_DEFAULT
    late: tuple[Rule, ...] = LATE_RULES
    fallback: str = FALLBACK


DEFAULT_RULES = ThemeRules()


def _phrase(text: Column, phrase: str) -> Column:
    if phrase.startswith("^"):
        return text.startswith(phrase[1:])
    return text.contains(phrase)


def _any(text: Column, phrases: tuple[str, ...]) -> Column:
    cond = _phrase(text, phrases[0])
    for p in phrases[1:]:
        cond = cond | _phrase(text, p)
    return cond


def _chain(rules: tuple[Rule, ...], text: Column, start=None):
    expr = start
    for theme, phrases in rules:
        cond = _any(text, phrases)
        expr = F.when(cond, theme) if expr is None else expr.when(cond, theme)
    return expr


def lower_title(title: str | Column) -> Column:
    return F.lower(F.coalesce(col_(title), F.lit("")))


def haystack(title: str | Column, topics: str | Column) -> Column:
    """Lower-cased title, a space, and the lower-cased topics joined by spaces."""
    return F.concat(lower_title(title), F.lit(" "),
                    F.lower(F.array_join(empty_if_null(topics), " ")))


def is_ticket(title: str | Column) -> Column:
    return lower_title(title).rlike(TICKET_TITLE)


def is_account_call(title: str | Column, config: CallConfig = DEFAULT_CONFIG) -> Column:
    return F.coalesce(col_(title), F.lit("")).startswith(config.account_prefix)


def title_theme(title: str | Column, rules: ThemeRules = DEFAULT_RULES) -> Column:
    """Theme from the title-only rules, or null."""
    return _chain(rules.title, lower_title(title))


def ticket_theme(title: str | Column, topics: str | Column, rules: ThemeRules = DEFAULT_RULES) -> Column:
    """Theme of a support ticket from keywords in title and topics."""
    return _chain(rules.ticket, haystack(title, topics)).otherwise(rules.ticket_default)


def account_theme(title: str | Column, topics: str | Column, rules: ThemeRules = DEFAULT_RULES) -> Column:
    """Theme of an account call: title keywords, then incident phrases in topics."""
    expr = _chain(rules.account_title, lower_title(title))
    expr = _chain(rules.account_topics, haystack(title, topics), expr)
    return expr.otherwise(rules.account_default)


def theme(title: str | Column, topics: str | Column, config: CallConfig = DEFAULT_CONFIG,
          rules: ThemeRules = DEFAULT_RULES) -> Column:
    """The call's business theme: one CASE over all rule tiers in order."""
    t = lower_title(title)
    expr = _chain(rules.title, t)
    expr = expr.when(is_ticket(title), ticket_theme(title, topics, rules))
    expr = expr.when(is_account_call(title, config), account_theme(title, topics, rules))
    expr = _chain(rules.late, t, expr)
    return expr.otherwise(rules.fallback)
