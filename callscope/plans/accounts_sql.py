"""Reference SQL (DuckDB dialect) for the account jobs; see ``calls_sql``."""

from callscope.plans.calls_sql import THEMED_CTE, exact_mean, rounded

_CHURN_TOPIC = "CASE WHEN len(list_filter(topics, lambda t: contains(lower(t), 'churn'))) > 0 THEN 1.0 ELSE 0.0 END"

HEALTH_CTE = THEMED_CTE + f""",
acc AS (
    SELECT customer_domain, count(*) AS n_calls,
           {exact_mean('sentiment_score')} AS avg_sentiment_score,
           avg({_CHURN_TOPIC}) AS pct_calls_with_churn_topic,
           {exact_mean('n_churn_signals')} AS avg_churn_signals,
           {exact_mean('n_concerns')} AS avg_concerns,
           max(start_time) AS last_call,
           list_sort(list_distinct(list(theme))) AS themes_seen
    FROM themed WHERE customer_domain IS NOT NULL GROUP BY customer_domain
),
top AS (SELECT max(avg_churn_signals + avg_concerns) AS m FROM acc),
health AS (
    SELECT acc.*,
           CASE WHEN avg_sentiment_score IS NULL THEN NULL ELSE {rounded(
               "50 * least(greatest((avg_sentiment_score - 1) / 4, 0.0), 1.0)"
               " + 25 * (1 - pct_calls_with_churn_topic)"
               " + CASE WHEN top.m = 0 THEN 25.0 ELSE 25 * (1 - (avg_churn_signals + avg_concerns) / top.m) END", 1)}
           END AS health_score
    FROM acc, top
)"""

ACCOUNT_HEALTH = f"""WITH {HEALTH_CTE}
SELECT customer_domain, n_calls, avg_sentiment_score, pct_calls_with_churn_topic, avg_churn_signals,
       avg_concerns, last_call, themes_seen, health_score FROM health"""

WEAKEST_ACCOUNTS = f"""WITH {HEALTH_CTE}
SELECT row_number() OVER (ORDER BY health_score, customer_domain)::INTEGER AS rank,
       customer_domain, n_calls, avg_sentiment_score, health_score
FROM health WHERE health_score IS NOT NULL ORDER BY health_score, customer_domain LIMIT 8"""

ACCOUNT_EXTREMES = f"""WITH {HEALTH_CTE},
weak AS (SELECT 'weakest' AS side, row_number() OVER (ORDER BY health_score, customer_domain)::INTEGER AS rank,
                customer_domain, health_score FROM health WHERE health_score IS NOT NULL),
strong AS (SELECT 'healthiest' AS side, row_number() OVER (ORDER BY health_score DESC, customer_domain)::INTEGER AS rank,
                  customer_domain, health_score FROM health WHERE health_score IS NOT NULL)
SELECT side, rank, customer_domain, health_score, health_score < 50 AS at_risk FROM weak WHERE rank <= 10
UNION ALL
SELECT side, rank, customer_domain, health_score, health_score < 50 AS at_risk FROM strong WHERE rank <= 5"""

COMPETITOR_RISK_ACCOUNTS = f"""WITH {HEALTH_CTE},
comp AS (SELECT customer_domain, count(*) AS n_competitor_calls FROM themed
         WHERE customer_domain IS NOT NULL
           AND len(list_filter(topics, lambda t: contains(lower(t), 'competit'))) > 0
         GROUP BY customer_domain)
SELECT h.customer_domain, h.health_score, c.n_competitor_calls
FROM health h JOIN comp c ON h.customer_domain = c.customer_domain
WHERE h.health_score < 50"""
