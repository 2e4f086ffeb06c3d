"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables; see ``calls_sql``."""

from callscope.plans.calls_sql import CALLS_CTE

CALL_INGEST_STREAM = f"""WITH {CALLS_CTE}
SELECT meeting_id, call_type, customer_domain, start_time, sentiment_score FROM calls"""

WEEKLY_SENTIMENT_STREAM = f"""WITH {CALLS_CTE}
SELECT call_type, date_trunc('week', start_time AT TIME ZONE 'UTC') AS week_start,
       count(*) AS n_calls, avg(sentiment_score) AS avg_score
FROM calls WHERE start_time IS NOT NULL GROUP BY ALL"""

# Runs of two or more calls of an account in a row that score below 3.
ACCOUNT_ALERT_STREAM = f"""WITH {CALLS_CTE},
ordered AS (
    SELECT customer_domain, meeting_id, start_time, sentiment_score < 3 AS low,
           row_number() OVER a - row_number() OVER (PARTITION BY customer_domain, sentiment_score < 3
                                                    ORDER BY start_time, meeting_id) AS run,
           row_number() OVER (PARTITION BY customer_domain ORDER BY start_time DESC, meeting_id DESC) = 1 AS is_last
    FROM calls WHERE customer_domain IS NOT NULL AND start_time IS NOT NULL AND sentiment_score IS NOT NULL
    WINDOW a AS (PARTITION BY customer_domain ORDER BY start_time, meeting_id)
)
SELECT customer_domain, list(meeting_id ORDER BY start_time, meeting_id)[2] AS meeting_id,
       list(start_time ORDER BY start_time, meeting_id)[2] AS start_time, count(*) AS n_low_calls, bool_or(is_last) AS is_open
FROM ordered WHERE low GROUP BY customer_domain, run HAVING count(*) >= 2"""
