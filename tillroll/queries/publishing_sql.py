"""DuckDB SQL equivalents of the model call, insight, document and digest queries."""

from tillroll.queries.reports_sql import REPORTS
from tillroll.queries.shared_sql import SPACE, title_case_sql, trim_sql

_SUBHEADINGS = (
    "Sales Highlights|Consumer Behavior|External Influences|Strategic Recommendations"
)
_BULLET_MARKER_PATTERN = f"(·|-|{SPACE})"


def _parse_json_sql(text_expr: str) -> str:
    return f"CASE WHEN json_valid({text_expr}) THEN {text_expr}::JSON END"


def _json_string_sql(json_expr: str, path: str) -> str:
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN {json_expr} ->> '$.{path}' END"


# Derive the report type, date, title and document key from an insight's object key.
_REPORT_NAMES = f"""
    replace(replace(string_split(object_key, '/')[3], 'report_', ''), '.json', '') AS key_date,
    CASE WHEN key_date IS NOT NULL THEN string_split(object_key, '/')[2] END AS key_type,
    {title_case_sql("string_split(object_key, '/')[2]")} AS key_name,
    'Retail ' || key_name || ' Report · ' || key_date AS title,
    'pdf-reports/' || key_type || '/Retail_' || key_name || '_' || key_date || '.pdf' AS document_key"""

# CTEs that parse insight_files into insights (one row per version) and classify their narrative lines.
INSIGHTS = rf"""
insights AS (
    SELECT * EXCLUDE (body, document), coalesce(json_type(document) = 'OBJECT', false) AS is_valid,
           row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY written_at DESC, version_id DESC) = 1
               AS is_current,
           {_json_string_sql("document", "report_type")} AS report_type, {_json_string_sql("document", "report_date")} AS report_date,
           {_json_string_sql("document", "generated_on")} AS generated_text,
           CASE WHEN is_valid THEN coalesce({_json_string_sql("document", "llm_summary")}, '') END AS llm_summary,
           {_REPORT_NAMES}
    FROM (SELECT *, {_parse_json_sql("body")} AS document FROM insight_files)),
raw_lines AS (
    SELECT version_id, line_no::INT AS line_no, {trim_sql("raw")} AS line,
           regexp_replace(regexp_replace(regexp_replace(line, '^#*{_BULLET_MARKER_PATTERN}*', ''), '(?s)`(.*?)`', '\1', 'g'),
                          '(?s)\*\*(.*?)\*\*', '\1', 'g') AS plain
    FROM (SELECT version_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS raw
          FROM (SELECT version_id, string_split(llm_summary, chr(10)) AS parts FROM insights))),
styled AS (
    SELECT version_id, line_no, CASE
        WHEN line = '' THEN ['blank', '']
        WHEN regexp_matches(line, 'Summary|Performance Report') THEN ['heading', trim(line, '#·- ')]
        WHEN regexp_matches(line, '^{_BULLET_MARKER_PATTERN}{{0,3}}({_SUBHEADINGS})')
            THEN ['subheading', regexp_replace(line, '^{_BULLET_MARKER_PATTERN}+|:+$', '', 'g')]
        WHEN regexp_matches(plain, 'Summary|Performance Report') THEN ['heading', {trim_sql("plain")}]
        WHEN regexp_matches(plain, ':$|^({_SUBHEADINGS})$') THEN ['subheading', rtrim(plain, ':')]
        WHEN plain = '' THEN ['rule', '']
        ELSE ['bullet', plain] END AS style
    FROM raw_lines),
lines AS (
    SELECT version_id, line_no, style[1] AS kind, style[2] AS text,
           coalesce(last_value(CASE WHEN kind NOT IN ('bullet', 'rule') THEN kind = 'subheading' END IGNORE NULLS)
                    OVER (PARTITION BY version_id ORDER BY line_no), false) AS in_section
    FROM styled)"""


def notices(source: str) -> str:
    """Build the ``notices`` CTE, which decodes the notification records from the messages in ``source``."""
    return rf"""
messages AS (
    SELECT event_id, sent_at, CASE WHEN json_type(document, '$.Records') = 'ARRAY' THEN document -> '$.Records[*]' END
           AS records
    FROM (SELECT *, {_parse_json_sql("payload")} AS document FROM (SELECT DISTINCT * FROM {source}))),
notices AS (
    SELECT event_id, record_no::INT AS record_no, sent_at, {_json_string_sql("record", "s3.bucket.name")} AS bucket_name,
           url_decode(regexp_replace(replace(replace({_json_string_sql("record", "s3.object.key")}, '+', ' '), '%', '%25'),
                                     '%25([0-9A-Fa-f]{{2}})', '%\1', 'g')) AS object_key
    FROM (SELECT event_id, sent_at, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
          FROM messages
          UNION ALL SELECT event_id, sent_at, 0, NULL FROM messages WHERE coalesce(len(records), 0) = 0))"""


NOTIFICATIONS = notices("storage_events")
ALL_NOTIFICATIONS = notices("(FROM storage_events UNION ALL FROM intake_events)")

REPORT_FILES = """
report_files AS (
    SELECT bucket_name, object_key, last_modified, string_split(object_key, '/')[2] AS folder,
           if(contains(object_key, 'weekly'), 'Weekly', 'Monthly') AS report_type,
           replace(string_split(object_key, '_')[-1], '.pdf', '') AS report_date,
           (row_number() OVER (PARTITION BY bucket_name ORDER BY folder DESC, object_key))::INT AS position
    FROM bucket_objects
    WHERE object_key LIKE 'pdf-reports/weekly/%.pdf' OR object_key LIKE 'pdf-reports/monthly/%.pdf')"""

_REQUEST_KEYS = "run_id, bucket_name, report_type, report_date"
_CALLS = f"""
calls AS (
    SELECT *, {_json_string_sql("reply", "choices[0].message.content")} AS llm_summary,
           {_json_string_sql("reply", "choices[0].finish_reason")} AS finish_reason
    FROM (SELECT DISTINCT *, CASE WHEN error_text IS NULL THEN {_parse_json_sql("response")} END AS reply FROM model_calls)),
winners AS (
    SELECT * EXCLUDE (error_text) FROM calls WHERE error_text IS NULL
    QUALIFY row_number() OVER (PARTITION BY {_REQUEST_KEYS} ORDER BY model_rank, call_id) = 1)"""

RESOLVE_MODEL_FALLBACK = f"""WITH {_CALLS}
SELECT {_REQUEST_KEYS}, model_rank, call_id, llm_summary, finish_reason, failed_calls,
       CASE WHEN call_id IS NULL THEN last_error END AS error_text
FROM (SELECT {_REQUEST_KEYS}, count(error_text) AS failed_calls, last(error_text ORDER BY model_rank, call_id) AS last_error
      FROM calls GROUP BY ALL)
LEFT JOIN winners USING ({_REQUEST_KEYS})"""

MODEL_RELIABILITY = f"""WITH {_CALLS}
SELECT strftime(called_at, '%Y-%m') AS month, model_rank, count(*) AS call_count, count(error_text) AS failed_calls,
       count(error_text) / count(*) AS failure_rate, count(*) - count(error_text) - count(llm_summary) AS empty_calls,
       count(*) FILTER (finish_reason = 'length') AS truncated_calls,
       coalesce(sum(try_cast(reply ->> '$.usage.prompt_tokens' AS BIGINT)), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(try_cast(reply ->> '$.usage.completion_tokens' AS BIGINT)), 0)::BIGINT AS completion_tokens
FROM calls GROUP BY ALL"""

PUBLISH_INSIGHTS = f"""WITH {_CALLS},
offers AS (
    SELECT *, 'llm-insights/' || report_type || '/report_' || report_date || '.json' AS object_key
    FROM winners WHERE llm_summary IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY called_at DESC, call_id DESC) = 1),
existing AS (SELECT bucket_name, object_key, max(written_at) AS written_at FROM insight_files GROUP BY ALL)
SELECT bucket_name, object_key,
       CASE WHEN written_at IS NULL THEN 'inserted' WHEN called_at > written_at THEN 'replaced'
           ELSE 'kept' END AS action,
       if(action = 'kept', written_at, called_at) AS updated_at,
       if(action = 'kept', NULL, strftime(called_at, '%Y-%m-%dT%H:%M:%S.%fZ')) AS generated_on,
       if(action = 'kept', NULL, llm_summary) AS llm_summary
FROM offers FULL JOIN existing USING (bucket_name, object_key)"""

CLASSIFY_NARRATIVE_LINES = f"WITH {INSIGHTS} SELECT * FROM lines"

CHECK_NARRATIVE_SECTIONS = f"""WITH {INSIGHTS},
wanted AS (
    SELECT version_id, llm_summary, unnest(range(5)) AS place,
           unnest(string_split('Executive Summary|{_SUBHEADINGS}', '|')) AS name
    FROM insights WHERE is_valid),
found AS (
    SELECT *, strpos(llm_summary, name) AS found_at,
           max(found_at) OVER (PARTITION BY version_id ORDER BY place) AS furthest
    FROM wanted)
SELECT version_id, (count(*) FILTER (found_at > 0))::INT AS section_count,
       coalesce(string_agg(name, ', ' ORDER BY place) FILTER (found_at = 0), '') AS missing_sections,
       bool_and(found_at IN (0, furthest)) AS in_order, in_order AND section_count = 5 AS is_complete
FROM found GROUP BY version_id"""

CHECK_NARRATIVE_PRODUCTS = rf"""WITH {INSIGHTS}, {REPORTS},
phrases AS (
    SELECT version_id, report_type, report_date,
           unnest(regexp_extract_all(regexp_replace(llm_summary, '[*`]', '', 'g'), '\pL+ \d+')) AS phrase
    FROM insights),
mentions AS (
    SELECT version_id, report_type, report_date, phrase[9:]::BIGINT AS product_id, count(*) AS mention_count
    FROM phrases WHERE regexp_full_match(phrase, '(?i)product \d{{1,18}}') GROUP BY ALL)
SELECT version_id, product_id, mention_count, coalesce(as_ranked, as_sold, as_absent, 'unknown_period') AS verdict
FROM mentions
LEFT JOIN (SELECT DISTINCT report_type, report_date, 'absent' AS as_absent FROM in_periods)
    USING (report_type, report_date)
LEFT JOIN (SELECT DISTINCT report_type, report_date, product_id, 'sold' AS as_sold FROM in_periods)
    USING (report_type, report_date, product_id)
LEFT JOIN (SELECT report_type, report_date, product_id, 'ranked' AS as_ranked FROM top_sellers
           UNION SELECT report_type, report_date, product_id, 'ranked' FROM co_purchase_days)
    USING (report_type, report_date, product_id)"""

CHECK_NARRATIVE_FIGURES = rf"""WITH {INSIGHTS}, {REPORTS},
phrases AS (
    SELECT version_id, report_type, report_date,
           unnest(regexp_extract_all(regexp_replace(llm_summary, '[*`]', '', 'g'),
                                     '(?i)((product|city) |[$€£])?\d+(,\d{{3}})*(\.\d+)?%?')) AS phrase
    FROM insights),
mentions AS (
    SELECT version_id, report_type, report_date, translate(phrase, ',$€£', '') AS figure, count(*) AS mention_count
    FROM phrases WHERE regexp_full_match(phrase, '([$€£]|\d+[,.])[\d,.]+') GROUP BY ALL)
SELECT version_id, figure, mention_count,
       CASE WHEN count(section) = 0 THEN 'unknown_period'
            WHEN bool_or(figure::DECIMAL(30, 2) = abs(value)) THEN 'supported'
            WHEN figure LIKE '%._' AND bool_or(figure::DECIMAL(30, 1) = round(abs(value), 1)) THEN 'supported'
            WHEN figure NOT LIKE '%.%' AND bool_or(figure::DECIMAL(30, 0) = round(abs(value))) THEN 'supported'
            ELSE 'unsupported' END AS verdict
FROM mentions LEFT JOIN sections USING (report_type, report_date) GROUP BY version_id, figure, mention_count"""

BUILD_REPORT_DOCUMENTS = f"""WITH {INSIGHTS},
contents AS (
    SELECT version_id, string_agg(if(kind = 'bullet', '• ', '') || text, chr(10) ORDER BY line_no) AS content
    FROM lines WHERE kind <> 'rule' GROUP BY ALL)
SELECT bucket_name, object_key, version_id,
       CASE WHEN key_date IS NULL THEN 'bad_key' WHEN NOT is_valid THEN 'bad_json' ELSE 'ok' END AS status,
       if(status = 'ok', title, NULL) AS title, if(status = 'ok', document_key, NULL) AS document_key,
       if(status = 'ok', coalesce(content, ''), NULL) AS content
FROM insights LEFT JOIN contents USING (version_id) WHERE is_current"""

REPORT_NAMES = f"""WITH {NOTIFICATIONS}
SELECT DISTINCT bucket_name, object_key, key_type AS report_type, key_date AS report_date, title,
       'actual-sales/' || key_type || '/actual_' || key_date || '.csv' AS csv_key, document_key
FROM (SELECT *, {_REPORT_NAMES} FROM notices)
WHERE bucket_name IS NOT NULL AND starts_with(object_key, 'llm-insights/')"""

LIST_REPORT_FILES = f"WITH {REPORT_FILES} SELECT * EXCLUDE (folder) FROM report_files"

RECENT_REPORT_FILES = f"""WITH {REPORT_FILES}
SELECT bucket_name, object_key, last_modified, if(folder = 'weekly', 7, 30) AS lookback_days,
       date_diff('microsecond', last_modified, as_of) // 1000000 AS age_seconds
FROM (SELECT *, TIMESTAMP '2024-06-21 10:00:00' AS as_of FROM report_files)
WHERE last_modified BETWEEN as_of - to_days(lookback_days) AND as_of"""

RECONCILE_REPORT_FILES = r"""
WITH files AS (
    SELECT bucket_name, last_modified, string_split(object_key, '/') AS segments,
           regexp_extract(object_key, '([0-9-]+)\.\w+$', 1) AS report_date
    FROM bucket_objects
    WHERE regexp_full_match(object_key, 'actual-sales/(weekly|monthly)/actual_[0-9-]+\.csv')
       OR regexp_full_match(object_key, 'llm-insights/(weekly|monthly)/report_[0-9-]+\.json')
       OR regexp_full_match(object_key, 'pdf-reports/(weekly/Retail_Weekly|monthly/Retail_Monthly)_[0-9-]+\.pdf'))
SELECT *, CASE WHEN insight_at IS NULL THEN 'no_insight' WHEN document_at IS NULL THEN 'no_document'
               WHEN document_at < insight_at THEN 'stale_document' WHEN csv_at IS NULL THEN 'no_csv'
               ELSE 'complete' END AS status
FROM (SELECT bucket_name, segments[2] AS report_type, report_date,
             max(last_modified) FILTER (segments[1] = 'actual-sales') AS csv_at,
             max(last_modified) FILTER (segments[1] = 'llm-insights') AS insight_at,
             max(last_modified) FILTER (segments[1] = 'pdf-reports') AS document_at
      FROM files GROUP BY ALL)"""

_MESSAGE = r"""count(*) AS report_count, 'Retail Report Digest' AS subject,
       E'Hi,\n\nHere are the latest Retail reports:\n\n'
       || string_agg('📄 ' || report_type || ' Report – ' || report_date || E':\n' || object_key || E'\n\n', ''
                     ORDER BY position)
       || E'Best,\nRetail Bot' AS body"""

BUILD_REPORT_DIGEST = f"WITH {REPORT_FILES} SELECT bucket_name, {_MESSAGE} FROM report_files GROUP BY bucket_name"

PAGED_REPORT_DIGEST = f"""WITH {REPORT_FILES}
SELECT bucket_name, ceil(position / 25)::INT AS part, {_MESSAGE} FROM report_files GROUP BY bucket_name, part"""
