"""Reference SQL (DuckDB dialect) for the record jobs; see ``calls_sql``."""

from callscope.plans.calls_sql import THEMED_CTE

LOAD_SENTENCES = """SELECT folder_id AS meeting_id, idx AS "index", speaker_name, sentence, sentiment_type,
       "time", end_time, average_confidence AS confidence FROM utterances"""

LOAD_ATTENDANCE = """SELECT folder_id AS meeting_id, participant_name AS participantName, "timestamp", type, "time", device
FROM attendance"""

VALIDATE_CALL_RECORDS = """WITH j AS (
    SELECT coalesce(i.folder_id, s.folder_id) AS folder_id, i.folder_id IS NOT NULL AS has_i, s.folder_id IS NOT NULL AS has_s,
           i.title, i.start_time, i.end_time, i.all_emails, s.overall_sentiment, s.sentiment_score
    FROM meeting_info i FULL OUTER JOIN call_summaries s ON i.folder_id = s.folder_id)
SELECT folder_id, problem FROM (
    SELECT folder_id, unnest([
        CASE WHEN NOT has_s THEN 'missing_summary' END,
        CASE WHEN NOT has_i THEN 'missing_info' END,
        CASE WHEN has_i AND title IS NULL THEN 'null_title' END,
        CASE WHEN has_i AND start_time IS NULL THEN 'null_start_time' END,
        CASE WHEN end_time < start_time THEN 'end_before_start' END,
        CASE WHEN sentiment_score IS NOT NULL AND (sentiment_score < 1 OR sentiment_score > 5) THEN 'score_out_of_range' END,
        CASE WHEN has_s AND sentiment_score IS NULL THEN 'null_score' END,
        CASE WHEN overall_sentiment IS NOT NULL AND overall_sentiment NOT IN
             ('very-negative', 'negative', 'mixed-negative', 'mixed-positive', 'positive', 'very-positive')
             THEN 'unknown_sentiment_label' END,
        CASE WHEN has_i AND coalesce(len(all_emails), 0) = 0 THEN 'no_emails' END]) AS problem
    FROM j)
WHERE problem IS NOT NULL"""

VALIDATE_SENTENCES = """SELECT folder_id, idx, problem FROM (
    SELECT folder_id, idx, unnest([
        CASE WHEN count(*) > 1 THEN 'duplicate' END,
        CASE WHEN bool_or(sentence IS NULL) THEN 'null_sentence' END,
        CASE WHEN bool_or(speaker_name IS NULL) THEN 'null_speaker' END,
        CASE WHEN bool_or(coalesce(end_time < "time", false)) THEN 'negative_duration' END,
        CASE WHEN bool_or(sentiment_type IS NOT NULL AND sentiment_type NOT IN ('positive', 'neutral', 'negative'))
             THEN 'unknown_label' END]) AS problem
    FROM utterances GROUP BY folder_id, idx)
WHERE problem IS NOT NULL"""

ACTION_ITEM_OWNERS = r"""WITH items AS (
    SELECT folder_id, unnest(coalesce(action_items, [])) AS item FROM call_summaries),
owners AS (
    SELECT folder_id, list_distinct(list_filter(
               list_transform(string_split(split_part(item, ':', 1), '/'),
                              lambda o: regexp_replace(o, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')),
               lambda o: o <> '')) AS os
    FROM items WHERE contains(item, ':')),
per AS (SELECT folder_id, unnest(os) AS owner FROM owners)
SELECT owner, count(*) AS n_items, count(DISTINCT folder_id) AS n_calls FROM per GROUP BY owner"""

FOLLOW_UP_RATE = """WITH i AS (SELECT i.folder_id, i.start_time,
                  list_min(list_filter(list_sort(list_distinct(list_transform(coalesce(i.all_emails, []),
                      lambda e: lower(string_split(e, '@')[-1])))), lambda d: d <> 'vendor.example')) AS customer_domain,
                  len(coalesce(s.action_items, [])) AS k
           FROM meeting_info i JOIN call_summaries s ON i.folder_id = s.folder_id),
a AS (SELECT * FROM i WHERE customer_domain IS NOT NULL),
l AS (SELECT customer_domain, max(start_time) AS last_start, count(*) AS n_calls FROM a GROUP BY customer_domain)
SELECT a.customer_domain, l.n_calls, sum(a.k) AS n_action_items,
       sum(CASE WHEN a.start_time < l.last_start THEN a.k ELSE 0 END) AS n_followed_up,
       CASE WHEN sum(a.k) > 0 THEN floor(sum(CASE WHEN a.start_time < l.last_start THEN a.k ELSE 0 END) / sum(a.k) * 1000.0 + 0.5) / 1000.0 END AS follow_up_rate
FROM a JOIN l ON a.customer_domain = l.customer_domain GROUP BY a.customer_domain, l.n_calls"""

NEXT_BEST_ACTION = f"""WITH {THEMED_CTE}
SELECT meeting_id, customer_domain, call_type, theme, sentiment_score,
       CASE WHEN n_churn_signals > 0 AND sentiment_score < 3 THEN 'retention_escalation'
            WHEN n_churn_signals > 0 THEN 'retention_check_in'
            WHEN theme = 'Incident & Outage Management' OR n_technical_issues > 0 THEN 'engineering_follow_up'
            WHEN theme = 'Billing & Account Issues' THEN 'billing_review'
            WHEN theme = 'Product Feedback & Feature Requests' THEN 'share_roadmap_update'
            WHEN theme = 'Commercial: Renewal & Retention' AND sentiment_score < 3 THEN 'renewal_risk_review'
            WHEN sentiment_score >= 4 AND n_positive_pivots > 0 THEN 'expansion_conversation'
            WHEN sentiment_score < 3 THEN 'check_in_call'
            ELSE 'routine_follow_up' END AS next_action,
       CASE WHEN n_churn_signals > 0 AND sentiment_score < 3 THEN 'churn signals on a cold call'
            WHEN n_churn_signals > 0 THEN 'churn signals'
            WHEN theme = 'Incident & Outage Management' OR n_technical_issues > 0 THEN 'incident theme or technical issues'
            WHEN theme = 'Billing & Account Issues' THEN 'billing theme'
            WHEN theme = 'Product Feedback & Feature Requests' THEN 'feature feedback'
            WHEN theme = 'Commercial: Renewal & Retention' AND sentiment_score < 3 THEN 'cold commercial call'
            WHEN sentiment_score >= 4 AND n_positive_pivots > 0 THEN 'warm call with positive pivots'
            WHEN sentiment_score < 3 THEN 'low sentiment'
            ELSE 'no risk signal' END AS reason
FROM themed"""

# Presence intervals per (call, participant): de-duplicated events in time
# order (leave before join at the same instant); a join after a leave (or
# first) opens an interval, the next leave closes it; an interval open at
# the end closes at the call's last event.
ATTENDANCE_PRESENCE = """WITH ev AS (
  SELECT DISTINCT folder_id AS meeting_id, participant_name, "time", type, "timestamp"
  FROM attendance
  WHERE participant_name IS NOT NULL AND "time" IS NOT NULL AND type IN ('Join', 'Leave')),
o AS (
  SELECT *, lag(type) OVER w AS prev FROM ev
  WINDOW w AS (PARTITION BY meeting_id, participant_name
               ORDER BY "time", CASE WHEN type = 'Leave' THEN 0 ELSE 1 END, "timestamp" NULLS LAST)),
n AS (
  SELECT *, sum(CASE WHEN type = 'Join' AND (prev IS NULL OR prev = 'Leave') THEN 1 ELSE 0 END)
            OVER (PARTITION BY meeting_id, participant_name
                  ORDER BY "time", CASE WHEN type = 'Leave' THEN 0 ELSE 1 END, "timestamp" NULLS LAST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS iv
  FROM o),
intervals AS (
  SELECT meeting_id, participant_name, iv, min("time") AS s, min(CASE WHEN type = 'Leave' THEN "time" END) AS e
  FROM n WHERE iv > 0 GROUP BY ALL),
last_event AS (SELECT folder_id AS meeting_id, max("time") AS last_event FROM attendance GROUP BY folder_id),
per AS (
  SELECT i.meeting_id, i.participant_name, count(*) AS n_intervals, min(s) AS first_join, max(e) AS last_leave,
         sum(CASE WHEN e IS NULL THEN greatest(l.last_event - s, 0) ELSE greatest(e - s, 0) END) AS seconds_present,
         bool_or(e IS NULL) AS present_at_end
  FROM intervals i LEFT JOIN last_event l ON i.meeting_id = l.meeting_id GROUP BY ALL)
SELECT meeting_id, participant_name, n_intervals, first_join, last_leave, seconds_present,
       round(seconds_present / 60.0, 2) AS minutes_present, present_at_end
FROM per"""
