"""Independent SQL (DuckDB dialect) stating what the CSV jobs return, over a view named ``event_csv_lines``.

Fields are cut with a regular expression -- a quoted field (a doubled quote inside stands
for one quote) or a run of characters up to the next comma -- rather than a CSV parser.
"""

# Data lines cut into their first nine fields (text, empty = null) plus the field count.
CSV_FIELDS_WITH = """
WITH data AS (
  SELECT file_name, line_no, line,
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),') AS raw
  FROM event_csv_lines WHERE line_no <> 1 AND line <> ''
),
cut AS (
  SELECT file_name, line_no, line, len(raw) AS n_fields,
    list_transform(raw, lambda x: nullif(CASE WHEN starts_with(x, '"')
                                         THEN replace(substring(x, 2, length(x) - 3), '""', '"')
                                         ELSE substring(x, 1, length(x) - 1) END, '')) AS f
  FROM data
),
fields AS (
  SELECT file_name, line_no, n_fields,
    f[1] AS event_time, f[2] AS event_type, f[3] AS product_id_text, f[4] AS category_id_text,
    f[5] AS category_code, f[6] AS brand, f[7] AS price_text, f[8] AS user_id_text, f[9] AS user_session
  FROM cut
),
typed AS (
  SELECT *,
    TRY_CAST(product_id_text AS BIGINT) AS product_id, TRY_CAST(category_id_text AS BIGINT) AS category_id,
    TRY_CAST(price_text AS DOUBLE) AS price, TRY_CAST(user_id_text AS BIGINT) AS user_id,
    CASE WHEN regexp_matches(regexp_replace(event_time, ' UTC$', ''),
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') END AS event_time_utc
  FROM fields
)
"""

CSV_SCAN_SQL = CSV_FIELDS_WITH + """
SELECT file_name, event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
FROM typed"""

PARSE_EVENT_TIME_SQL = CSV_FIELDS_WITH + "SELECT file_name, line_no, event_time, event_time_utc FROM typed"

VALIDATE_BATCH_SQL = CSV_FIELDS_WITH + """,
per_file AS (
  SELECT file_name, count(*) AS data_rows, count(*) FILTER (WHERE event_time_utc IS NULL) AS null_day_rows,
         list_sort(list_distinct(list(strftime(event_time_utc + INTERVAL 9 HOUR, '%Y-%m-%d')))) AS days
  FROM typed GROUP BY 1)
SELECT f.file_name, CAST(coalesce(data_rows, 0) AS BIGINT) AS data_rows,
       CAST(coalesce(null_day_rows, 0) AS BIGINT) AS null_day_rows,
       coalesce(days, []) AS days, coalesce(data_rows, 0) > 0 AND coalesce(null_day_rows, 0) = 0 AS accepted
FROM (SELECT DISTINCT file_name FROM event_csv_lines) f LEFT JOIN per_file USING (file_name)"""

CSV_LINE_AUDIT_SQL = CSV_FIELDS_WITH + """,
per_file AS (
  SELECT file_name, count(*) AS data_rows,
    count(*) FILTER (WHERE event_time_utc IS NULL) AS null_time_rows,
    count(*) FILTER (WHERE n_fields < 9) AS short_rows,
    count(*) FILTER (WHERE n_fields > 9) AS long_rows,
    count(*) FILTER (WHERE (product_id_text IS NOT NULL AND product_id IS NULL)
                        OR (category_id_text IS NOT NULL AND category_id IS NULL)
                        OR (price_text IS NOT NULL AND price IS NULL)
                        OR (user_id_text IS NOT NULL AND user_id IS NULL)) AS bad_number_rows
  FROM typed GROUP BY 1),
all_lines AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line = '') AS blank_lines
  FROM event_csv_lines GROUP BY 1)
SELECT a.file_name, CAST(lines AS BIGINT) AS lines, CAST(blank_lines AS BIGINT) AS blank_lines,
       CAST(coalesce(data_rows, 0) AS BIGINT) AS data_rows, CAST(coalesce(null_time_rows, 0) AS BIGINT) AS null_time_rows,
       CAST(coalesce(short_rows, 0) AS BIGINT) AS short_rows, CAST(coalesce(long_rows, 0) AS BIGINT) AS long_rows,
       CAST(coalesce(bad_number_rows, 0) AS BIGINT) AS bad_number_rows
FROM all_lines a LEFT JOIN per_file p USING (file_name)"""
