"""Action items and recommended next actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions import themes as TH
from callscope.functions.columns import round_half_up
from callscope.session import materialize

_OUTER = r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$"


def item_owners(item: Column) -> Column:
    """The distinct owners that an entry names before its first ``:``; 'A / B' names two."""
    names = F.transform(F.split(F.substring_index(item, ":", 1), "/"), lambda o: F.regexp_replace(o, _OUTER, ""))
    return F.when(F.instr(item, ":") > 0, F.array_distinct(F.filter(names, lambda o: o != ""))).otherwise(
        F.array().cast("array<string>"))


def item_task(item: Column) -> Column:
    """The text after an entry's first ``:``, or all of it."""
    return F.when(F.instr(item, ":") > 0, F.regexp_extract(item, "(?s)^[^:]*:(.*)$", 1)).otherwise(item)


def action_item_owners(summaries: DataFrame) -> DataFrame:
    """Per owner named before the first ':' of an action item ('A / B' names
    two owners): items naming them and calls with such items."""
    items = summaries.select("folder_id", F.explode(F.coalesce("action_items", F.array().cast("array<string>")))
                             .alias("item"))
    per = items.select("folder_id", F.explode(item_owners(F.col("item"))).alias("owner"))
    return per.groupBy("owner").agg(F.count(F.lit(1)).alias("n_items"), F.count_distinct("folder_id").alias("n_calls"))


def follow_up_rate(calls: DataFrame) -> DataFrame:
    """Per account: action items, items on a call followed by a later call of
    the same account, and their share.  An item counts as followed up when its
    call is not the account's last (by start time).  Items of a call without a
    start time count, as not followed up.

    Two map-side combined aggregations and no join: per (account, start
    time), then per account, where the items of the last calls are the
    value at the latest start time.  A very large account is split by start
    time before it reaches one task.
    """
    acct = calls.filter(F.col("customer_domain").isNotNull())
    per_time = acct.groupBy("customer_domain", "start_time").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.size("action_items")).alias("_k"))
    out = per_time.groupBy("customer_domain").agg(
        F.sum("_n").alias("n_calls"),
        F.sum("_k").alias("n_action_items"),
        F.coalesce(F.sum(F.when(F.col("start_time").isNotNull(), F.col("_k"))) - F.max_by("_k", "start_time"),
                   F.lit(0)).alias("n_followed_up"))
    return out.withColumn("follow_up_rate", F.when(
        F.col("n_action_items") > 0, round_half_up(F.col("n_followed_up") / F.col("n_action_items"), 3)))


def next_best_action(themed_calls: DataFrame) -> DataFrame:
    """One recommended next action per call, from ordered rules over its theme,
    sentiment score and key-moment counts (first match wins)."""
    score = F.col("sentiment_score")
    theme = F.col("theme")
    rules = [
        ((F.col("n_churn_signals") > 0) & (score < 3), "retention_escalation", "churn signals on a cold call"),
        (F.col("n_churn_signals") > 0, "retention_check_in", "churn signals"),
        ((theme == TH.INCIDENT) | (F.col("n_technical_issues") > 0), "engineering_follow_up",
         "incident theme or technical issues"),
        (theme == TH.BILLING, "billing_review", "billing theme"),
        (theme == TH.FEEDBACK, "share_roadmap_update", "feature feedback"),
        ((theme == TH.COMMERCIAL) & (score < 3), "renewal_risk_review", "cold commercial call"),
        ((score >= 4) & (F.col("n_positive_pivots") > 0), "expansion_conversation", "warm call with positive pivots"),
        (score < 3, "check_in_call", "low sentiment"),
    ]
    action = F.when(rules[0][0], rules[0][1])
    reason = F.when(rules[0][0], rules[0][2])
    for cond, act, why in rules[1:]:
        action = action.when(cond, act)
        reason = reason.when(cond, why)
    return themed_calls.select("meeting_id", "customer_domain", "call_type", "theme", "sentiment_score",
                               action.otherwise("routine_follow_up").alias("next_action"),
                               reason.otherwise("no risk signal").alias("reason"))


def learned_next_actions(themed_calls: DataFrame, min_support: float = 0.02, min_confidence: float = 0.2) -> DataFrame:
    """Which actions follow which signals of a call, as rules mined from all calls.

    Signals are the theme, the supplied sentiment and the key moments' types;
    an action is the first word of an action item's task.  Frequent sets are
    found by FP-growth, which spreads them over tasks by their items."""
    from pyspark.ml.fpm import FPGrowth

    signals = F.array_compact(F.array_union(
        F.array(F.concat(F.lit("theme="), "theme"), F.concat(F.lit("sentiment="), "overall_sentiment")),
        F.transform("key_moments.type", lambda t: F.concat(F.lit("moment="), t))))
    verbs = F.transform(F.filter("action_items", lambda i: i.isNotNull()),
                        lambda i: F.lower(F.regexp_extract(item_task(i), r"\p{L}+", 0)))
    actions = F.transform(F.filter(verbs, lambda v: v != ""), lambda v: F.concat(F.lit("action="), v))
    baskets = materialize(themed_calls.select(F.array_distinct(F.concat(signals, actions)).alias("items")), "signals-and-actions")
    near = 1e-9         # a share that equals a minimum but for rounding reaches it
    rules = FPGrowth(minSupport=max(0.0, min_support - near), minConfidence=max(0.0, min_confidence - near)).fit(baskets).associationRules
    action = F.get("consequent", F.lit(0))
    return rules.filter(action.startswith("action=") & ~F.exists("antecedent", lambda i: i.startswith("action="))).select(
        F.array_join(F.array_sort("antecedent"), " + ").alias("signals"), F.substring(action, 8, 1 << 30).alias("action"),
        "support", "confidence", "lift")
