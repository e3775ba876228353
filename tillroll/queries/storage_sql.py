"""DuckDB SQL for the queries on uploaded files and stored tables."""

from tillroll.queries.publishing_sql import ALL_NOTIFICATIONS
from tillroll.queries.shared_sql import (
    PARTITION_DATE,
    is_number_sql,
    trim_sql,
    nan_to_null_sql,
)

# CTEs that parse upload_files into file_status, file_columns and file_cells. Each token is a field and its delimiter.
CSV_FILES = rf"""
tokens AS (
    SELECT file_id, generate_subscripts(found, 1) AS token_no, unnest(found) AS token
    FROM (SELECT file_id, regexp_extract_all(regexp_replace(body, '^\x{{FEFF}}', '') || chr(13) || chr(10),
                                             '("([^"]|"")*("|$))?[^,\n]*([,\n]|$)') AS found
          FROM upload_files)),
terminated AS (
    SELECT *, regexp_full_match(token, '"([^"]|"")*') AS is_unclosed, regexp_replace(token, '(,|\r?\n)$', '') AS field,
           count(*) FILTER (ends_with(token, chr(10))) OVER (
               PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens),
fields AS (
    SELECT file_id, is_unclosed, dense_rank() OVER (PARTITION BY file_id ORDER BY line) - 1 AS row_no,
           (row_number() OVER (PARTITION BY file_id, line ORDER BY token_no))::INT AS position,
           replace(regexp_extract(field, '^"(([^"]|"")*)"', 1), '""', '"')
               || regexp_replace(field, '^"([^"]|"")*"', '') AS text
    FROM (SELECT * FROM terminated
          QUALIFY count(*) OVER (PARTITION BY file_id, line) > 1 OR NOT regexp_full_match(field, '[ \t]*'))),
headers AS (
    SELECT file_id, position, text AS raw_name,
           regexp_replace(replace(lower({trim_sql("text")}), ' ', '_'), '^dt$', 'date') AS column_name
    FROM fields WHERE row_no = 0),
file_status AS (
    SELECT file_id, object_key, uploaded_at,
           CASE WHEN width IS NULL THEN 'empty' WHEN is_cut OR widest > width THEN 'unreadable'
                WHEN names < width THEN 'duplicate_column' WHEN NOT has_date THEN 'no_date' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN width::INT END AS column_count,
           CASE WHEN status = 'ok' THEN records END AS row_count
    FROM upload_files
    LEFT JOIN (SELECT file_id, count(*) AS width, count(DISTINCT column_name) AS names,
                      bool_or(column_name = 'date') AS has_date FROM headers GROUP BY ALL) USING (file_id)
    LEFT JOIN (SELECT file_id, bool_or(is_unclosed) AS is_cut, max(position) AS widest, max(row_no) AS records
               FROM fields GROUP BY ALL) USING (file_id)),
usable_headers AS (SELECT * FROM headers JOIN file_status USING (file_id) WHERE status = 'ok'),
file_cells AS (
    SELECT file_id, row_no, column_name,
           CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
                                  'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                THEN text END AS cell
    FROM (SELECT *, unnest(range(1, row_count + 1)) AS row_no FROM usable_headers)
    LEFT JOIN fields USING (file_id, row_no, position)),
file_columns AS (
    SELECT file_id, uploaded_at, position, raw_name, column_name, count(row_no) - count(cell) AS missing_count,
           count(*) FILTER ({is_number_sql("cell")}) AS number_count,
           CASE WHEN column_name = 'date' THEN 'date'
                WHEN column_name IN ('sale_amount', 'quantity') OR number_count = count(cell) THEN 'numeric'
                ELSE 'text' END AS role
    FROM usable_headers LEFT JOIN file_cells USING (file_id, column_name)
    GROUP BY file_id, uploaded_at, position, raw_name, column_name)"""

UPLOAD_STATUS = f"WITH {CSV_FILES} SELECT * EXCLUDE (uploaded_at) FROM file_status"

INFER_UPLOAD_COLUMNS = f"""WITH {CSV_FILES}
SELECT file_id, position, raw_name, column_name, role, missing_count, number_count FROM file_columns"""

MERGE_UPLOAD_SCHEMAS = f"""WITH {CSV_FILES}
SELECT column_name,
       CASE WHEN column_name = 'date' THEN 'timestamp' WHEN bool_or(role = 'text') THEN 'string'
            ELSE 'double' END AS column_type,
       count(*) AS file_count, count(*) FILTER (role = 'text') AS text_files,
       count(DISTINCT raw_name) AS spelling_count,
       min(uploaded_at) AS first_seen_at, max(uploaded_at) AS last_seen_at
FROM file_columns GROUP BY column_name"""

WRITE_SALES_PARTITIONS = f"""
SELECT {PARTITION_DATE} AS dt, count(*) AS row_count, count(DISTINCT (source_file, loaded_at)) AS load_count,
       sum(sale_amount)::DOUBLE AS total_sales
FROM sales_history GROUP BY 1"""

REGISTER_SALES_PARTITIONS = """
WITH files AS (SELECT *, regexp_extract(object_key, '(?s)^retail-cleaned-data/dt=([^/]+)/.+$', 1) AS dt
               FROM bucket_objects)
SELECT bucket_name, dt,
       CASE WHEN count(registered_at) = 0 THEN 'added' WHEN count(object_key) = 0 THEN 'empty'
            WHEN bool_or(last_modified > registered_at) THEN 'refreshed' ELSE 'unchanged' END AS action,
       count(object_key) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       max(last_modified) AS newest_file_at
FROM (SELECT * FROM files WHERE dt <> '') FULL JOIN catalog_partitions USING (bucket_name, dt)
GROUP BY bucket_name, dt"""

RECONCILE_UPLOADS = f"""WITH {ALL_NOTIFICATIONS},
objects AS (FROM bucket_objects UNION ALL FROM intake_objects),
uploads AS (
    SELECT bucket_name, object_key, last_modified AS uploaded_at,
           lower(replace(string_split(object_key, '/')[-1], 'raw_', '')) AS name,
           EXISTS (FROM notices WHERE bucket_name = raw.bucket_name AND object_key = raw.object_key) AS noticed
    FROM objects AS raw WHERE object_key LIKE 'raw/%' AND object_key NOT LIKE '%/'),
outputs AS (
    SELECT bucket_name, last_modified,
           regexp_extract(object_key, '^retail-cleaned-data/dt=[^/]+/cleaned_[0-9-]+_[0-9-]+_[0-9-]+_(.+)', 1) AS name
    FROM objects WHERE name <> '')
SELECT bucket_name, object_key, uploaded_at, count(last_modified) AS cleaned_files, max(last_modified) AS cleaned_at,
       if(cleaned_files = 0, if(noticed, 'failed', 'unnoticed'), if(cleaned_at < uploaded_at, 'stale', 'cleaned'))
       AS status
FROM uploads LEFT JOIN outputs USING (bucket_name, name) GROUP BY bucket_name, object_key, uploaded_at, noticed"""

REPLACE_RESENT_FILES = """
SELECT source_file, count(DISTINCT loaded_at) AS load_count, max(loaded_at) AS latest_loaded_at,
       count(*) FILTER (is_kept) AS kept_rows, count(*) FILTER (NOT is_kept) AS removed_rows,
       coalesce(sum(sale_amount) FILTER (is_kept), 0)::DOUBLE AS kept_sales,
       coalesce(sum(sale_amount) FILTER (NOT is_kept), 0)::DOUBLE AS removed_sales
FROM (SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY source_file) AS is_kept FROM sales_history)
GROUP BY source_file"""

_MEASURE_COLUMNS = ("quantity", "discount", "holiday_flag", "precpt", "avg_temperature")

DEDUP_ACROSS_UPLOADS = f"""
SELECT first(source_file ORDER BY loaded_at, source_file) AS source_file, min(loaded_at) AS loaded_at,
       dt, sold_at, product_id, store_id, city_id, city, quantity, sale_amount::DOUBLE AS sale_amount,
       discount, holiday_flag, precpt, avg_temperature, count(*) AS copy_count
FROM (SELECT * REPLACE ({", ".join(f"{nan_to_null_sql(column)} AS {column}" for column in _MEASURE_COLUMNS)}) FROM sales_history)
GROUP BY ALL"""
