"""Reference SQL (DuckDB dialect) for the speaker and talk-time jobs; see ``calls_sql``."""

from callscope.plans.calls_sql import CALLS_CTE, THEMED_CTE, rounded

# Per (call, speaker) seconds, the staff set and per-call totals.
TALK_CTE = THEMED_CTE + """,
per AS (SELECT folder_id AS meeting_id, speaker_name,
               coalesce(sum(CASE WHEN end_time - "time" IS NULL THEN NULL ELSE greatest(end_time - "time", 0) END), 0) AS seconds
        FROM utterances GROUP BY folder_id, speaker_name),
staff AS (SELECT p.speaker_name FROM per p JOIN themed c ON p.meeting_id = c.meeting_id
          WHERE p.speaker_name IS NOT NULL GROUP BY p.speaker_name
          HAVING min(c.customer_domain) <> max(c.customer_domain) OR bool_or(c.call_type = 'internal')),
tot AS (SELECT p.meeting_id, sum(CASE WHEN s.speaker_name IS NOT NULL THEN p.seconds ELSE 0 END) AS staff_seconds,
               sum(p.seconds) AS talk_seconds_total
        FROM per p LEFT JOIN staff s ON p.speaker_name = s.speaker_name GROUP BY p.meeting_id),
balance AS (SELECT c.meeting_id, c.title, c.call_type, c.customer_domain, c.theme,
                   CASE WHEN t.talk_seconds_total > 0 THEN t.staff_seconds / t.talk_seconds_total END AS staff_share,
                   t.talk_seconds_total
            FROM themed c LEFT JOIN tot t ON c.meeting_id = t.meeting_id WHERE c.call_type <> 'internal')"""

STAFF_SPEAKERS = f"""WITH {TALK_CTE}
SELECT speaker_name FROM staff"""

TALK_TIME_BALANCE = f"""WITH {TALK_CTE}
SELECT meeting_id, title, call_type, customer_domain, theme, staff_share, talk_seconds_total,
       coalesce(staff_share > 0.6 OR staff_share < 1 - 0.6, false) AS flag_imbalanced
FROM balance"""

TALK_TIME_EXTREMES = f"""WITH {TALK_CTE},
s AS (SELECT meeting_id, staff_share FROM balance WHERE staff_share IS NOT NULL),
hi AS (SELECT 'staff_led' AS side, row_number() OVER (ORDER BY staff_share DESC, meeting_id)::INTEGER AS rank, meeting_id, staff_share FROM s),
lo AS (SELECT 'customer_led' AS side, row_number() OVER (ORDER BY staff_share, meeting_id)::INTEGER AS rank, meeting_id, staff_share FROM s)
SELECT * FROM hi WHERE rank <= 5 UNION ALL SELECT * FROM lo WHERE rank <= 5"""

DESCRIBE_TALK_SHARE = f"""WITH {TALK_CTE},
s AS (SELECT staff_share AS v FROM balance WHERE staff_share IS NOT NULL)
SELECT count(*) AS count, {rounded('avg(v)', 3)} AS mean,
       {rounded('CASE WHEN count(*) >= 2 THEN stddev_samp(v) END', 3)} AS std,
       {rounded('min(v)', 3)} AS min, {rounded('quantile_cont(v, 0.25)', 3)} AS q25,
       {rounded('quantile_cont(v, 0.5)', 3)} AS q50, {rounded('quantile_cont(v, 0.75)', 3)} AS q75,
       {rounded('max(v)', 3)} AS max
FROM s"""

STAFF_TALK_SHARE = f"""WITH {TALK_CTE}
SELECT p.meeting_id, p.speaker_name, p.seconds,
       CASE WHEN t.talk_seconds_total > 0 THEN p.seconds / t.talk_seconds_total END AS share
FROM per p JOIN staff s ON p.speaker_name = s.speaker_name
JOIN tot t ON p.meeting_id = t.meeting_id
JOIN themed c ON p.meeting_id = c.meeting_id
WHERE c.call_type <> 'internal'"""

TURN_TALK_TIME_BALANCE = f"""WITH {TALK_CTE},
turns AS (SELECT folder_id AS meeting_id, speaker_name,
                 coalesce(sum(CASE WHEN end_time_ts - "timestamp" IS NULL THEN NULL ELSE greatest(end_time_ts - "timestamp", 0) END), 0) AS seconds
          FROM speaker_turns GROUP BY folder_id, speaker_name),
ttot AS (SELECT p.meeting_id, sum(CASE WHEN s.speaker_name IS NOT NULL THEN p.seconds ELSE 0 END) AS staff_seconds,
                sum(p.seconds) AS talk_seconds_total
         FROM turns p LEFT JOIN staff s ON p.speaker_name = s.speaker_name GROUP BY p.meeting_id),
b AS (SELECT c.meeting_id, c.customer_domain,
             CASE WHEN t.talk_seconds_total > 0 THEN t.staff_seconds / t.talk_seconds_total END AS staff_share,
             t.talk_seconds_total
      FROM themed c JOIN ttot t ON c.meeting_id = t.meeting_id WHERE c.call_type <> 'internal')
SELECT meeting_id, customer_domain, staff_share, talk_seconds_total,
       coalesce(staff_share > 0.6 OR staff_share < 1 - 0.6, false) AS flag_imbalanced
FROM b"""

_BOX_CTE = CALLS_CTE + """,
s AS (SELECT call_type, sentiment_score AS v FROM calls WHERE sentiment_score IS NOT NULL),
q AS (SELECT call_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM s GROUP BY call_type),
w AS (SELECT q.call_type, min(CASE WHEN s.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.v END) AS whisker_low,
             max(CASE WHEN s.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.v END) AS whisker_high
      FROM q JOIN s ON q.call_type = s.call_type GROUP BY q.call_type)"""

SENTIMENT_DISTRIBUTION = f"""WITH {_BOX_CTE}
SELECT q.call_type, q.n, q.q1, q.median, q.q3, w.whisker_low, w.whisker_high,
       (SELECT count(*) FROM s WHERE s.call_type = q.call_type AND (s.v < w.whisker_low OR s.v > w.whisker_high)) AS n_outliers
FROM q JOIN w ON q.call_type = w.call_type"""

LABEL_SHARES = f"""SELECT sentiment_type, count(*) AS n,
       {rounded('count(*) / sum(count(*)) OVER ()', 3)} AS share
FROM utterances WHERE sentiment_type IS NOT NULL GROUP BY sentiment_type"""

SENTIMENT_LABEL = """SELECT folder_id, idx, average_confidence * 2 - 1 AS score,
       CASE WHEN average_confidence * 2 - 1 > -1.01 AND average_confidence * 2 - 1 <= -0.05 THEN 'negative'
            WHEN average_confidence * 2 - 1 > -0.05 AND average_confidence * 2 - 1 <= 0.05 THEN 'neutral'
            WHEN average_confidence * 2 - 1 > 0.05 AND average_confidence * 2 - 1 <= 1.01 THEN 'positive' END AS label
FROM utterances"""

# Distinct transcript speakers per call (outer white space removed, case
# folded) against the names in the call's speaker map.
SPEAKER_META_COVERAGE = r"""WITH spoken AS (
  SELECT DISTINCT folder_id AS meeting_id,
         lower(regexp_replace(speaker_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS name
  FROM utterances WHERE speaker_name IS NOT NULL),
mapped AS (
  SELECT DISTINCT folder_id AS meeting_id,
         lower(regexp_replace(v, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS name
  FROM (SELECT folder_id, unnest(map_values(speakers)) AS v FROM speaker_meta) WHERE v IS NOT NULL),
per AS (
  SELECT s.meeting_id, count(*) AS n_speakers, count(m.name) AS n_mapped,
         list_sort(list(s.name) FILTER (WHERE m.name IS NULL)) AS unmapped
  FROM spoken s LEFT JOIN mapped m ON s.meeting_id = m.meeting_id AND s.name = m.name GROUP BY s.meeting_id)
SELECT p.meeting_id, sm.folder_id IS NOT NULL AS has_speaker_map, n_speakers, n_mapped,
       n_mapped / n_speakers AS coverage, coalesce(unmapped, []) AS unmapped
FROM per p LEFT JOIN speaker_meta sm ON p.meeting_id = sm.folder_id"""
