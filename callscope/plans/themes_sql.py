"""Reference SQL (DuckDB dialect) for the text-vector jobs; see ``calls_sql``."""

from callscope.plans.calls_sql import CALLS_CTE

# TF-IDF over the 2000 most frequent non-stop-word tokens (ties by token),
# smoothed idf, each call's row scaled to unit Euclidean length.
TFIDF = f"""WITH {CALLS_CTE},
texts AS (SELECT meeting_id,
                 coalesce(title, '') || '. ' || coalesce(summary, '') || '. Topics: ' || array_to_string(topics, ', ') AS text
          FROM calls),
toks AS (SELECT meeting_id, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{Nd}}_]{{2,}}')) AS term FROM texts),
counts AS (SELECT meeting_id, term, count(*) AS tf FROM toks
           WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY meeting_id, term),
n AS (SELECT count(*) AS n_docs FROM texts),
vocab AS (SELECT term, count(*) AS df, sum(tf) AS total FROM counts GROUP BY term
          ORDER BY total DESC, term LIMIT 2000),
raw AS (SELECT c.meeting_id, c.term, c.tf * (ln((1 + n.n_docs) / (1 + v.df)) + 1) AS w
        FROM counts c JOIN vocab v ON c.term = v.term CROSS JOIN n)
SELECT meeting_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY meeting_id)) AS weight FROM raw"""
