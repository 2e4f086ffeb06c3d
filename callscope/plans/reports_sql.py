"""Reference SQL (DuckDB dialect) for the reports; see ``calls_sql``."""

from callscope.plans.accounts_sql import HEALTH_CTE
from callscope.plans.calls_sql import CALLS_CTE
from callscope.plans.speakers_sql import TALK_CTE
from callscope.plans.trends_sql import WEEKLY_CTE, WINDOW, WINDOW_CTE

ACCOUNT_SENTIMENT_TREND = f"""WITH {CALLS_CTE}
SELECT customer_domain, count(*) AS n_scored_calls,
       regr_slope(sentiment_score, epoch_us(start_time) / (7 * 86400e6)) AS points_per_week
FROM calls WHERE customer_domain IS NOT NULL AND start_time IS NOT NULL AND sentiment_score IS NOT NULL
GROUP BY customer_domain HAVING min(start_time) < max(start_time)"""

# An action item is open when its call is the account's last or has no start time.
ACCOUNT_RISK = f"""WITH {HEALTH_CTE}{WINDOW},
per_call AS (
    SELECT t.customer_domain, len(list_filter(t.action_items, lambda a: a IS NOT NULL)) AS items,
           len(list_filter(t.topics, lambda p: contains(lower(p), 'competit'))) > 0 AS competitor,
           coalesce(t.start_time BETWEEN w.window_start AND w.window_end, false) AS incident,
           coalesce(t.start_time = max(t.start_time) OVER (PARTITION BY t.customer_domain), true) AS is_last
    FROM themed t LEFT JOIN win w ON true WHERE t.customer_domain IS NOT NULL)
SELECT h.customer_domain, h.health_score, coalesce(h.health_score < 50, false) AS at_risk,
       count(*) FILTER (WHERE competitor) AS n_competitor_calls,
       count(*) FILTER (WHERE incident) AS n_incident_calls,
       coalesce(sum(items) FILTER (WHERE is_last), 0)::BIGINT AS n_open_items
FROM health h JOIN per_call p ON h.customer_domain = p.customer_domain GROUP BY h.customer_domain, h.health_score"""

INCIDENT_RECOVERY = f"""WITH {WEEKLY_CTE}{WINDOW},
base AS (SELECT call_type, avg(sentiment_score) AS baseline FROM calls, win
         WHERE start_time < window_start AND sentiment_score IS NOT NULL GROUP BY call_type),
dip AS (SELECT b.call_type, min(w.period_end) AS dip_start FROM base b JOIN weekly w ON b.call_type = w.call_type, win
        WHERE w.period_end >= (window_start AT TIME ZONE 'UTC')::DATE
          AND w.period_end - 6 <= (window_end AT TIME ZONE 'UTC')::DATE AND w.sentiment_score < b.baseline - 1e-9
        GROUP BY b.call_type),
up AS (SELECT b.call_type, min(w.period_end) AS recovered
       FROM base b JOIN dip d ON b.call_type = d.call_type JOIN weekly w ON b.call_type = w.call_type
       WHERE w.period_end > d.dip_start AND w.sentiment_score >= b.baseline - 1e-9 GROUP BY b.call_type)
SELECT b.call_type, b.baseline, d.dip_start, up.recovered, ((up.recovered - d.dip_start) // 7)::INTEGER AS weeks_below
FROM base b LEFT JOIN dip d ON b.call_type = d.call_type LEFT JOIN up ON b.call_type = up.call_type"""

INCIDENT_REPORT = f"""WITH {WINDOW_CTE}
SELECT customer_domain, count(*) FILTER (WHERE start_time >= window_start) AS n_calls_in_window,
       avg(sentiment_score) FILTER (WHERE start_time < window_start) AS score_before,
       avg(sentiment_score) FILTER (WHERE start_time >= window_start) AS score_in_window
FROM calls, win WHERE customer_domain IS NOT NULL AND start_time <= window_end
GROUP BY customer_domain HAVING count(*) FILTER (WHERE start_time >= window_start) > 0"""

STAFF_COACHING = f"""WITH {TALK_CTE},
facing AS (SELECT DISTINCT meeting_id FROM themed WHERE call_type <> 'internal'),
shares AS (SELECT p.meeting_id, p.speaker_name,
                  CASE WHEN t.talk_seconds_total > 0 THEN p.seconds / t.talk_seconds_total END AS share
           FROM per p JOIN staff s ON p.speaker_name = s.speaker_name JOIN tot t ON p.meeting_id = t.meeting_id
           JOIN facing f ON p.meeting_id = f.meeting_id),
said AS (SELECT u.*, s.speaker_name IS NOT NULL AS is_staff
         FROM utterances u JOIN facing f ON u.folder_id = f.meeting_id LEFT JOIN staff s ON u.speaker_name = s.speaker_name),
overs AS (SELECT a.speaker_name, count(DISTINCT (a.folder_id, a.idx)) AS n FROM said a JOIN said c ON a.folder_id = c.folder_id
          WHERE a.is_staff AND NOT c.is_staff AND a."time" > c."time" AND a."time" < c.end_time GROUP BY a.speaker_name)
SELECT s.speaker_name, count(*) AS n_calls, avg(share) AS mean_share, count(*) FILTER (WHERE share > 0.6) AS n_dominated,
       coalesce(max(o.n), 0) AS n_talk_overs
FROM shares s LEFT JOIN overs o ON s.speaker_name = o.speaker_name GROUP BY s.speaker_name"""

ACCOUNT_CONTACTS = f"""WITH {TALK_CTE},
heard AS (SELECT c.customer_domain, p.speaker_name, count(*) AS n_calls, sum(p.seconds) AS seconds,
                 max(c.start_time) AS last_heard
          FROM per p JOIN themed c ON p.meeting_id = c.meeting_id
          WHERE p.speaker_name IS NOT NULL AND p.speaker_name NOT IN (SELECT speaker_name FROM staff)
            AND c.call_type <> 'internal' AND c.customer_domain IS NOT NULL GROUP BY ALL)
SELECT h.*, CASE WHEN last_heard IS NOT NULL THEN
       (SELECT count(*) FROM themed c WHERE c.customer_domain = h.customer_domain AND c.start_time > h.last_heard) END
       AS n_calls_since
FROM heard h"""

KEY_MOMENT_CONTEXT = rf"""WITH {CALLS_CTE},
numbered AS (SELECT row_number() OVER () AS call_row, * FROM calls),
m AS (SELECT call_row, meeting_id, generate_subscripts(key_moments, 1) - 1 AS moment_index, unnest(key_moments) AS m
      FROM numbered),
r AS (SELECT m.*, u.idx, u.speaker_name, u.sentence, row_number() OVER (
          PARTITION BY call_row, moment_index ORDER BY u."time" DESC NULLS LAST, u.idx DESC NULLS LAST,
          u.sentence DESC NULLS LAST, u.speaker_name DESC NULLS LAST) AS n
      FROM m LEFT JOIN utterances u ON m.meeting_id = u.folder_id AND u."time" <= m.m."time")
SELECT meeting_id, moment_index::INTEGER AS moment_index, m.type AS type, idx, speaker_name, sentence,
       lower(regexp_replace(m.speaker, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'))
         = lower(regexp_replace(speaker_name, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')) AS same_speaker
FROM r WHERE n = 1"""

# Folders that anyone of the customer's domain attended or was invited to.
_ERASED = """erased AS (SELECT folder_id FROM meeting_info WHERE list_contains(list_transform(
    list_concat(coalesce(all_emails, []), coalesce(invitees, [])), lambda e: lower(string_split(e, '@')[-1])),
    'northquill.example'))"""

ERASE_ACCOUNT = f"WITH {_ERASED}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) FILTER (WHERE folder_id IN (SELECT folder_id FROM erased)) AS n_removed,"
    f" count(*) FILTER (WHERE folder_id NOT IN (SELECT folder_id FROM erased)) AS n_kept FROM {name}"
    for name in ("meeting_info", "call_summaries", "utterances", "attendance", "speaker_turns", "speaker_meta"))
