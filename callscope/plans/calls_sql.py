"""Reference SQL (DuckDB dialect) for the call-table jobs.

Each constant states, over the raw tables registered as views under their
own names, what the job of the same name returns.  The tests run these
statements with DuckDB and compare the results with the Spark jobs.
"""

# Outer white space removed from the title (null as empty).
STRIPPED_TITLE = r"regexp_replace(coalesce(i.title, ''), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"

# Sorted distinct lower-cased text after the last '@' of each e-mail entry.
DOMAINS = "list_sort(list_distinct(list_transform(coalesce(i.all_emails, []), lambda e: lower(string_split(e, '@')[-1]))))"

# The call table: folders present in both tables, with derived columns.
CALLS_CTE = f"""
calls_raw AS (
    SELECT i.folder_id AS meeting_id, i.title, i.start_time, i.duration AS duration_min,
           coalesce(len(i.all_emails), 0)::INTEGER AS n_participants,
           {DOMAINS} AS domains,
           {STRIPPED_TITLE} AS stripped_title,
           s.summary, coalesce(s.topics, []) AS topics, coalesce(s.action_items, []) AS action_items,
           s.overall_sentiment, s.sentiment_score, coalesce(s.key_moments, []) AS key_moments
    FROM meeting_info i JOIN call_summaries s ON i.folder_id = s.folder_id
),
calls AS (
    SELECT meeting_id, title, start_time, duration_min, n_participants,
           len(domains)::INTEGER AS n_domains,
           list_min(list_filter(domains, lambda d: d <> 'vendor.example')) AS customer_domain,
           CASE WHEN regexp_matches(lower(stripped_title), '^support case #\\p{{Nd}}') THEN 'support'
                WHEN len(domains) = 1 THEN 'internal'
                WHEN starts_with(upper(stripped_title), 'URGENT:') OR starts_with(upper(stripped_title), 'ESCALATION:') THEN 'support'
                WHEN starts_with(stripped_title, 'Acme /') THEN 'external'
                WHEN len(domains) > 1 THEN 'external'
                ELSE 'internal' END AS call_type,
           summary, topics, action_items, overall_sentiment, sentiment_score,
           len(key_moments)::INTEGER AS n_key_moments,
           len(list_filter(key_moments, lambda m: m.type = 'churn_signal'))::INTEGER AS n_churn_signals,
           len(list_filter(key_moments, lambda m: m.type = 'concern'))::INTEGER AS n_concerns,
           len(list_filter(key_moments, lambda m: m.type = 'technical_issue'))::INTEGER AS n_technical_issues,
           len(list_filter(key_moments, lambda m: m.type = 'positive_pivot'))::INTEGER AS n_positive_pivots,
           key_moments
    FROM calls_raw
)"""

# Lower-cased title (not stripped) and the title-plus-topics haystack.
_T = "lower(coalesce(c.title, ''))"
_H = f"({_T} || ' ' || lower(array_to_string(c.topics, ' ')))"
_INCIDENT_TOPICS = ("'platform outage', 'detect pipeline failure', 'complete loss of threat visibility', "
                    "'dashboard down', 'event ingestion pipeline', 'outage recovery', 'sla breach', 'sla credits'")


def _any(text: str, phrases: str) -> str:
    return f"list_bool_or(list_transform([{phrases}], lambda p: contains({text}, p)))"


TITLE_THEME_CASE = f"""CASE
    WHEN contains({_T}, 'detect outage') OR starts_with({_T}, 'incident:')
      OR {_any(_T, "'war room', 'escalation bridge', 'root cause analysis', 'post-incident review', 'detect reliability'")}
      THEN 'Incident & Outage Management'
    WHEN contains({_T}, 'soc 2') THEN 'Compliance & Audit'
    WHEN {_any(_T, "'identity team', 'product sync', 'sprint planning', 'sprint retro', 'standup', 'all hands', 'quarterly planning', 'scalability concerns'")}
      OR starts_with({_T}, 'comply v2') THEN 'Product Roadmap & Planning'
    WHEN contains({_T}, 'win/loss') OR starts_with({_T}, 'competitive') THEN 'Competitive Intelligence'
    END"""

TICKET_THEME_CASE = f"""CASE
    WHEN {_any(_H, "'billing', 'invoice', 'overage', 'charges', 'license upgrade'")} THEN 'Billing & Account Issues'
    WHEN {_any(_H, _INCIDENT_TOPICS)} THEN 'Incident & Outage Management'
    WHEN {_any(_H, "'custom report request', 'restore request', 'feature request', 'custom compliance template', 'custom report'")}
      THEN 'Product Feedback & Feature Requests'
    ELSE 'Technical Support & Bug Resolution' END"""

ACCOUNT_THEME_CASE = f"""CASE
    WHEN {_any(_T, "'urgent', 'outage impact', 'service reliability', 'platform concerns'")} THEN 'Incident & Outage Management'
    WHEN {_any(_T, "'renewal', 'contract', 'account review', 'account recovery', 'pricing'")} THEN 'Commercial: Renewal & Retention'
    WHEN {_any(_T, "'onboarding', 'deployment'")} THEN 'Onboarding & Deployment'
    WHEN {_any(_T, "'competitive', 'vendor comparison'")} THEN 'Competitive Intelligence'
    WHEN {_any(_T, "'compliance', 'audit', 'hipaa', 'iso 27001', 'pci dss', 'soc 2'")} THEN 'Compliance & Audit'
    WHEN {_any(_T, "'demo', 'feedback', 'preview'")} THEN 'Product Feedback & Feature Requests'
    WHEN contains({_T}, 'roadmap') THEN 'Product Roadmap & Planning'
    WHEN {_any(_H, _INCIDENT_TOPICS)} THEN 'Incident & Outage Management'
    ELSE 'Commercial: Renewal & Retention' END"""

IS_TICKET = f"regexp_matches({_T}, '^support case #\\p{{Nd}}')"
IS_ACCOUNT = "starts_with(coalesce(c.title, ''), 'Acme /')"

THEME_CASE = f"""coalesce({TITLE_THEME_CASE},
    CASE WHEN {IS_TICKET} THEN {TICKET_THEME_CASE}
         WHEN {IS_ACCOUNT} THEN {ACCOUNT_THEME_CASE}
         WHEN starts_with({_T}, 'urgent:') OR starts_with({_T}, 'escalation:') THEN 'Incident & Outage Management'
         ELSE 'Other / General Account Discussion' END)"""

THEMED_CTE = CALLS_CTE + f""",
themed AS (SELECT c.*, {THEME_CASE} AS theme FROM calls c)"""


def rounded(expr: str, digits: int) -> str:
    """Half-up rounding in doubles, the same expression the jobs use."""
    scale = 10 ** digits
    return f"(floor(({expr}) * {scale}.0 + 0.5) / {scale}.0)"


def exact_mean(expr: str) -> str:
    return f"avg(({expr})::DECIMAL(24,12))::DOUBLE"


LOAD_MEETINGS = f"""WITH {CALLS_CTE}
SELECT meeting_id, title, start_time, duration_min, n_participants, n_domains, customer_domain, call_type,
       summary, topics, action_items, overall_sentiment, sentiment_score, n_key_moments, n_churn_signals,
       n_concerns, n_technical_issues, n_positive_pivots, key_moments
FROM calls"""

PARTICIPANT_DOMAINS = f"""SELECT i.folder_id, coalesce(len(i.all_emails), 0)::INTEGER AS n_participants,
       {DOMAINS} AS domains, len({DOMAINS})::INTEGER AS n_domains
FROM meeting_info i"""

CUSTOMER_DOMAIN = f"""SELECT i.folder_id, list_min(list_filter({DOMAINS}, lambda d: d <> 'vendor.example')) AS customer_domain
FROM meeting_info i"""

CALL_TYPE = f"""SELECT folder_id, n_domains,
       CASE WHEN regexp_matches(lower(t), '^support case #\\p{{Nd}}') THEN 'support'
            WHEN n_domains = 1 THEN 'internal'
            WHEN starts_with(upper(t), 'URGENT:') OR starts_with(upper(t), 'ESCALATION:') THEN 'support'
            WHEN starts_with(t, 'Acme /') THEN 'external'
            WHEN n_domains > 1 THEN 'external' ELSE 'internal' END AS call_type
FROM (SELECT i.folder_id, len({DOMAINS})::INTEGER AS n_domains, {STRIPPED_TITLE} AS t FROM meeting_info i)"""

KEY_MOMENT_COUNTS = """SELECT folder_id,
       len(coalesce(key_moments, []))::INTEGER AS n_key_moments,
       len(list_filter(coalesce(key_moments, []), lambda m: m.type = 'churn_signal'))::INTEGER AS n_churn_signals,
       len(list_filter(coalesce(key_moments, []), lambda m: m.type = 'concern'))::INTEGER AS n_concerns,
       len(list_filter(coalesce(key_moments, []), lambda m: m.type = 'technical_issue'))::INTEGER AS n_technical_issues,
       len(list_filter(coalesce(key_moments, []), lambda m: m.type = 'positive_pivot'))::INTEGER AS n_positive_pivots
FROM call_summaries"""

EMBEDDING_TEXT = f"""WITH {CALLS_CTE}
SELECT meeting_id, coalesce(title, '') || '. ' || coalesce(summary, '') || '. Topics: ' || array_to_string(topics, ', ') AS text
FROM calls"""

EARLIEST_CALLS = f"""WITH {CALLS_CTE}
SELECT row_number() OVER (ORDER BY start_time ASC NULLS LAST, meeting_id)::INTEGER AS rank,
       meeting_id, title, start_time, call_type
FROM calls ORDER BY start_time ASC NULLS LAST, meeting_id LIMIT 3"""

CALL_TYPE_COUNTS = f"""WITH {CALLS_CTE}
SELECT call_type, count(*) AS n_calls FROM calls GROUP BY call_type"""

THEME_TITLE_TIER = f"""SELECT c.folder_id, {TITLE_THEME_CASE} AS title_theme FROM meeting_info c"""

THEME_SUPPORT_CASE = f"""WITH {CALLS_CTE}
SELECT c.meeting_id, {TICKET_THEME_CASE} AS ticket_theme FROM calls c WHERE {IS_TICKET}"""

THEME_ACCOUNT_CALL = f"""WITH {CALLS_CTE}
SELECT c.meeting_id, {ACCOUNT_THEME_CASE} AS account_theme FROM calls c WHERE {IS_ACCOUNT}"""

ADD_THEME = f"""WITH {THEMED_CTE}
SELECT meeting_id, title, call_type, topics, theme FROM themed"""

THEME_COUNTS = f"""WITH {THEMED_CTE}
SELECT theme, count(*) AS n_calls FROM themed GROUP BY theme"""

LABEL_COUNTS = f"""WITH {THEMED_CTE}
SELECT 'call_type' AS label_kind, call_type AS label, count(*) AS n_calls FROM themed
WHERE call_type IS NOT NULL GROUP BY call_type
UNION ALL
SELECT 'theme', theme, count(*) FROM themed WHERE theme IS NOT NULL GROUP BY theme"""

THEME_CROSSTAB = f"""WITH {THEMED_CTE}
SELECT theme, count(*) FILTER (WHERE call_type = 'external') AS external,
       count(*) FILTER (WHERE call_type = 'internal') AS internal,
       count(*) FILTER (WHERE call_type = 'support') AS support
FROM themed GROUP BY theme"""

NEGATIVE_SHARE = "avg(CASE WHEN overall_sentiment IN ('negative', 'very-negative', 'mixed-negative') THEN 1.0 ELSE 0.0 END)"

THEME_SENTIMENT = f"""WITH {THEMED_CTE}
SELECT theme, count(*) AS n_calls, {rounded(exact_mean('sentiment_score'), 3)} AS avg_sentiment_score,
       {rounded(NEGATIVE_SHARE, 3)} AS pct_negative_or_mixed_negative
FROM themed GROUP BY theme"""

CALL_TYPE_SENTIMENT = f"""WITH {CALLS_CTE}
SELECT call_type, count(*) AS n_calls,
       {rounded(exact_mean('sentiment_score'), 3)} AS avg_sentiment_score,
       {rounded(NEGATIVE_SHARE, 3)} AS pct_negative_or_mixed_negative,
       {rounded(exact_mean('n_churn_signals'), 3)} AS avg_churn_signals,
       {rounded(exact_mean('n_concerns'), 3)} AS avg_concerns,
       {rounded(exact_mean('n_technical_issues'), 3)} AS avg_technical_issues,
       {rounded(exact_mean('n_positive_pivots'), 3)} AS avg_positive_pivots
FROM calls GROUP BY call_type"""

CORPUS_COUNTS = f"""WITH {CALLS_CTE}
SELECT (SELECT count(*) FROM calls) AS n_calls,
       (SELECT count(*) FROM utterances) AS n_sentences,
       (SELECT count(*) FROM attendance) AS n_attendance_events,
       (SELECT count(DISTINCT speaker_name) FROM utterances) AS n_speakers"""

THEME_EXAMPLES = f"""WITH {THEMED_CTE},
ex AS (SELECT theme, count(*) AS n_calls,
              arg_min(struct_pack(meeting_id := meeting_id, start_time := start_time, call_type := call_type,
                                  title := title, topics := topics, summary := summary),
                      struct_pack(a := start_time IS NULL, b := start_time, c := meeting_id)) AS e
       FROM themed GROUP BY theme)
SELECT theme, n_calls, e.meeting_id, e.start_time, e.call_type, e.title, e.topics,
       substring(coalesce(e.summary, ''), 1, 220) AS summary_excerpt
FROM ex"""

TOPIC_KEYWORD_BASELINE = f"""WITH {THEMED_CTE},
f AS (SELECT theme, len(list_filter(topics, lambda t: contains(lower(t), 'outage') OR contains(lower(t), 'incident'))) > 0 AS naive
      FROM themed)
SELECT theme, count(*) AS n_calls, sum(naive::BIGINT) AS n_naive_incident,
       {rounded('sum(naive::BIGINT) / count(*)', 3)} AS naive_share,
       theme = 'Incident & Outage Management' AS rule_incident
FROM f GROUP BY theme"""
