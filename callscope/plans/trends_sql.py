"""Reference SQL (DuckDB dialect) for the trend and incident jobs; see ``calls_sql``."""

from callscope.plans.calls_sql import CALLS_CTE, exact_mean, rounded

# Week start (Monday) of a call's UTC start time, and the gap-filled weekly means.
WEEKLY_CTE = CALLS_CTE + """,
wk AS (SELECT call_type, date_trunc('week', start_time AT TIME ZONE 'UTC')::DATE AS p, sentiment_score
       FROM calls WHERE start_time IS NOT NULL),
agg AS (SELECT call_type, p, avg(sentiment_score) AS sentiment_score FROM wk GROUP BY call_type, p),
span AS (SELECT call_type, min(p) AS first_p, max(p) AS last_p FROM agg GROUP BY call_type),
grid AS (SELECT call_type, unnest(generate_series(first_p, last_p, INTERVAL 7 DAY))::DATE AS p FROM span),
weekly AS (SELECT g.call_type, (g.p + 6) AS period_end, a.sentiment_score
           FROM grid g LEFT JOIN agg a ON g.call_type = a.call_type AND g.p = a.p)"""

SENTIMENT_OVER_TIME = f"""WITH {WEEKLY_CTE}
SELECT call_type, period_end, sentiment_score FROM weekly"""

SENTIMENT_TREND_PIVOT = f"""WITH {WEEKLY_CTE}
SELECT period_end,
       max(CASE WHEN call_type = 'external' THEN {rounded('sentiment_score', 2)} END) AS external,
       max(CASE WHEN call_type = 'internal' THEN {rounded('sentiment_score', 2)} END) AS internal,
       max(CASE WHEN call_type = 'support' THEN {rounded('sentiment_score', 2)} END) AS support
FROM weekly GROUP BY period_end"""

_MATCH = "regexp_matches(title, 'Detect Outage|INCIDENT:')"

INCIDENT_CALLS = f"""WITH {CALLS_CTE}
SELECT meeting_id, title, start_time FROM calls WHERE {_MATCH}"""

INCIDENT_SPAN = f"""WITH {CALLS_CTE}
SELECT count(*) AS n_matches, min(start_time) AS first_start, max(start_time) AS last_start
FROM calls WHERE {_MATCH}"""

WINDOW = f""",
win AS (SELECT ws AS window_start, ws + INTERVAL 21 DAY AS window_end
        FROM (SELECT min(start_time) AS ws FROM calls WHERE {_MATCH}) WHERE ws IS NOT NULL),
inside AS (SELECT c.* FROM calls c, win WHERE c.start_time BETWEEN win.window_start AND win.window_end)"""
WINDOW_CTE = CALLS_CTE + WINDOW

INCIDENT_BLAST_RADIUS = f"""WITH {WINDOW_CTE}
SELECT window_start, window_end, (SELECT count(DISTINCT customer_domain) FROM inside) AS n_affected_accounts
FROM win"""

INCIDENT_AFFECTED_ACCOUNTS = f"""WITH {WINDOW_CTE}
SELECT customer_domain, count(*) AS n_calls_in_window FROM inside
WHERE customer_domain IS NOT NULL GROUP BY customer_domain"""

INCIDENT_SENTIMENT_SHIFT = f"""WITH {WINDOW_CTE},
scored AS (SELECT c.call_type, c.sentiment_score,
                  c.start_time < win.window_start AS before,
                  c.start_time BETWEEN win.window_start AND win.window_end AS during
           FROM calls c, win WHERE c.sentiment_score IS NOT NULL)
SELECT call_type,
       {rounded(exact_mean('CASE WHEN before THEN sentiment_score END'), 2)} AS baseline,
       {rounded('min(CASE WHEN during THEN sentiment_score END)', 2)} AS trough
FROM scored WHERE before OR during GROUP BY call_type"""
