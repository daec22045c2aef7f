"""Independent SQL (DuckDB dialect) stating what the session and report jobs return, for tests.

Each constant runs over a view named ``shop_events`` and returns the same rows as the job
of the same name.  The SQL is deliberately written differently from the Spark plan: one
window per user with a row number as the final tie-break, no time buckets.
"""

# Common table expressions ending in {p}sessionized: the rows of {source} sessionized with an
# inactivity threshold of {gap} seconds in Seoul time (UTC+9).  {p} prefixes every name so
# that two sessionizations can share one query.
_SESSIONIZED_CTES = """
{p}numbered AS (
  SELECT *, row_number() OVER () AS rid FROM {source}
),
{p}parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(event_time, ' UTC$', ''),
                             '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
         THEN try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') END AS event_time_utc
  FROM {p}numbered
),
{p}timed AS (
  SELECT *, event_time_utc + INTERVAL 9 HOUR AS event_time_kst FROM {p}parsed
),
{p}gapped AS (
  SELECT *,
    lag(event_time_kst) OVER w AS prev_event_time_kst,
    date_diff('second', lag(event_time_utc) OVER w, event_time_utc) AS gap_seconds
  FROM {p}timed
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time_utc NULLS FIRST, event_time NULLS FIRST,
               event_type NULLS FIRST, product_id NULLS FIRST, user_session NULLS FIRST,
               category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST, rid)
),
{p}flagged AS (
  SELECT *, CASE WHEN gap_seconds IS NULL OR gap_seconds >= {gap} THEN 1 ELSE 0 END AS is_new_session
  FROM {p}gapped
),
{p}sequenced AS (
  SELECT *,
    CAST(sum(is_new_session) OVER (
      PARTITION BY user_id ORDER BY event_time_utc NULLS FIRST, event_time NULLS FIRST,
      event_type NULLS FIRST, product_id NULLS FIRST, user_session NULLS FIRST,
      category_id NULLS FIRST, category_code NULLS FIRST, brand NULLS FIRST, price NULLS FIRST, rid
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_seq
  FROM {p}flagged
),
{p}started AS (
  SELECT *, min(event_time_kst) OVER (PARTITION BY user_id, session_seq) AS session_start_time_kst
  FROM {p}sequenced
),
{p}sessionized AS (
  SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
    user_session, event_time_utc, event_time_kst, prev_event_time_kst, gap_seconds,
    CAST(is_new_session AS INTEGER) AS is_new_session, session_seq, session_start_time_kst,
    concat_ws('_', CAST(user_id AS VARCHAR), strftime(session_start_time_kst, '%Y%m%d%H%M%S'),
              printf('%06d', session_seq)) AS generated_session_id,
    strftime(event_time_kst, '%Y-%m-%d') AS event_date_kst
  FROM {p}started
)
"""



def sessionized_ctes(source: str = "shop_events", gap: int = 300, prefix: str = "") -> str:
    """The CTE list (without WITH) sessionizing ``source`` into ``<prefix>sessionized``."""
    return _SESSIONIZED_CTES.format(p=prefix, source=source, gap=gap)


SESSIONIZED_WITH = "WITH " + sessionized_ctes()
SESSIONIZED_6H_WITH = "WITH " + sessionized_ctes(gap=21600)

SESSIONIZE_SQL = SESSIONIZED_WITH + "SELECT * FROM sessionized"

PREVIOUS_EVENT_SQL = SESSIONIZED_WITH + "SELECT user_id, event_time_kst, prev_event_time_kst FROM sessionized"
EVENT_GAP_SQL = SESSIONIZED_WITH + "SELECT user_id, event_time_kst, gap_seconds FROM sessionized"
SESSION_FLAG_SQL = SESSIONIZED_WITH + "SELECT user_id, event_time_kst, is_new_session FROM sessionized"
SESSION_SEQUENCE_SQL = SESSIONIZED_WITH + "SELECT user_id, event_time_kst, session_seq FROM sessionized"
SESSION_START_SQL = SESSIONIZED_WITH + "SELECT user_id, event_time_kst, session_start_time_kst FROM sessionized"
SESSION_ID_SQL = SESSIONIZED_WITH + "SELECT user_id, event_time_kst, generated_session_id FROM sessionized"
PROJECT_COLUMNS_SQL = (
    SESSIONIZED_WITH + "SELECT user_id, event_time_kst, event_date_kst, generated_session_id FROM sessionized"
)

TO_LOCAL_TIME_SQL = SESSIONIZED_WITH + "SELECT event_time, event_time_utc, event_time_kst FROM sessionized"
LOCAL_DATE_SQL = SESSIONIZED_WITH + "SELECT event_time, event_date_kst FROM sessionized"
WEEK_START_SQL = SESSIONIZED_WITH + """
SELECT DISTINCT event_date_kst, CAST(date_trunc('week', CAST(event_date_kst AS DATE)) AS DATE) AS week_start_kst
FROM sessionized"""

USER_WEEKS_SQL = SESSIONIZED_WITH + """
SELECT DISTINCT CAST(date_trunc('week', CAST(event_date_kst AS DATE)) AS DATE) AS week_start_kst, user_id
FROM sessionized"""

WEEKLY_ACTIVE_USERS_SQL = SESSIONIZED_WITH + """
SELECT CAST(date_trunc('week', CAST(event_date_kst AS DATE)) AS DATE) AS week_start_kst,
       CAST(count(DISTINCT user_id) AS BIGINT) AS wau_by_user_id
FROM sessionized GROUP BY 1 ORDER BY 1"""

ORDERED_REPORT_SQL = WEEKLY_ACTIVE_USERS_SQL

SESSION_STARTS_SQL = SESSIONIZED_WITH + """
SELECT generated_session_id, min(session_start_time_kst) AS session_start_time_kst
FROM sessionized GROUP BY 1"""

_WEEKLY_SESSIONS_TAIL = """
SELECT CAST(date_trunc('week', CAST(s AS DATE)) AS DATE) AS week_start_kst,
       CAST(count(*) AS BIGINT) AS wau_by_generated_session_id
FROM (SELECT generated_session_id, min(session_start_time_kst) AS s FROM sessionized GROUP BY 1)
GROUP BY 1 ORDER BY 1"""

WEEKLY_SESSIONS_SQL = SESSIONIZED_WITH + _WEEKLY_SESSIONS_TAIL
WEEKLY_SESSIONS_GAP_21600_SQL = SESSIONIZED_6H_WITH + _WEEKLY_SESSIONS_TAIL

WEEKLY_ACTIVITY_REPORT_SQL = SESSIONIZED_WITH + """,
u AS (
  SELECT CAST(date_trunc('week', CAST(event_date_kst AS DATE)) AS DATE) AS wk, count(DISTINCT user_id) AS n
  FROM sessionized GROUP BY 1),
s AS (
  SELECT CAST(date_trunc('week', CAST(st AS DATE)) AS DATE) AS wk, count(*) AS n
  FROM (SELECT generated_session_id, min(session_start_time_kst) AS st FROM sessionized GROUP BY 1) GROUP BY 1)
SELECT coalesce(u.wk, s.wk) AS week_start_kst,
       CAST(coalesce(u.n, 0) AS BIGINT) AS wau_by_user_id,
       CAST(coalesce(s.n, 0) AS BIGINT) AS wau_by_generated_session_id
FROM u FULL OUTER JOIN s ON u.wk = s.wk ORDER BY 1"""

SESSION_SUMMARY_SQL = SESSIONIZED_WITH + """
SELECT generated_session_id, any_value(user_id) AS user_id, any_value(session_seq) AS session_seq,
       min(event_time_kst) AS session_start_time_kst, max(event_time_kst) AS session_end_time_kst,
       CAST(count(*) AS BIGINT) AS events,
       CAST(date_diff('second', min(event_time_kst), max(event_time_kst)) AS BIGINT) AS duration_seconds,
       strftime(min(event_time_kst), '%Y-%m-%d') AS start_date_kst,
       strftime(max(event_time_kst), '%Y-%m-%d') AS end_date_kst
FROM sessionized GROUP BY generated_session_id"""

BOUNDARY_CROSSING_SESSIONS_SQL = SESSIONIZED_WITH + """
SELECT CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE days > 1) AS BIGINT) AS crossing_day,
       CAST(count(*) FILTER (WHERE weeks > 1) AS BIGINT) AS crossing_week
FROM (SELECT generated_session_id, count(DISTINCT event_date_kst) AS days,
             count(DISTINCT date_trunc('week', CAST(event_date_kst AS DATE))) AS weeks
      FROM sessionized GROUP BY 1)"""

SOURCE_SESSION_SPLITS_SQL = SESSIONIZED_WITH + """
SELECT user_session, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT generated_session_id) AS BIGINT) AS generated_sessions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM sessionized WHERE user_session IS NOT NULL GROUP BY 1"""

PARTITION_ROW_COUNTS_SQL = SESSIONIZED_WITH + """
SELECT event_date_kst, CAST(count(*) AS BIGINT) AS row_count FROM sessionized GROUP BY 1 ORDER BY 1"""

AFFECTED_PARTITIONS_SQL = SESSIONIZED_WITH + """
SELECT DISTINCT event_date_kst FROM sessionized ORDER BY 1"""

FIRST_EVENTS_SQL = SESSIONIZED_WITH + """
SELECT user_id, event_time_kst, event_date_kst, generated_session_id FROM sessionized
ORDER BY user_id NULLS FIRST, event_time_kst NULLS FIRST LIMIT 20"""

SESSION_PREVIEW_SQL = SESSIONIZED_WITH + """
SELECT user_id, event_time_kst, prev_event_time_kst, gap_seconds, is_new_session, session_seq, generated_session_id
FROM sessionized
ORDER BY user_id NULLS FIRST, event_time_kst NULLS FIRST, event_time NULLS FIRST, event_type NULLS FIRST,
         product_id NULLS FIRST, user_session NULLS FIRST, gap_seconds DESC NULLS FIRST
LIMIT 50"""

STAGE_PREVIEW_SQL = SESSIONIZED_WITH + """
SELECT event_time, event_time_kst, event_date_kst, user_id FROM sessionized
ORDER BY event_time_kst NULLS FIRST, user_id NULLS FIRST, event_time NULLS FIRST LIMIT 10"""

NULL_KEY_AUDIT_SQL = SESSIONIZED_WITH + """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE event_time IS NULL) AS BIGINT) AS null_event_time,
       CAST(count(*) FILTER (WHERE event_time IS NOT NULL AND event_time_utc IS NULL) AS BIGINT) AS unparsed_event_time,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_id
FROM sessionized"""

DUPLICATE_EVENT_AUDIT_SQL = """
SELECT CAST(sum(c) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE c > 1) AS BIGINT) AS repeated_groups,
       CAST(sum(c) - count(*) AS BIGINT) AS extra_copies
FROM (SELECT count(*) AS c FROM shop_events
      GROUP BY event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
               user_session, source_file)"""

BATCH_DAY_COVERAGE_SQL = SESSIONIZED_WITH.replace(
    "SELECT event_time, event_type, product_id,", "SELECT source_file, event_time, event_type, product_id,"
) + """
SELECT source_file, event_date_kst, CAST(count(*) AS BIGINT) AS rows,
       count(*) OVER (PARTITION BY event_date_kst) > 1 AS shared
FROM sessionized GROUP BY source_file, event_date_kst"""

SESSIONS_PER_GAP_SQL = SESSIONIZED_WITH + "\nUNION ALL\n".join(
    f"SELECT CAST({t} AS BIGINT) AS gap_threshold_seconds, "
    f"CAST(count(*) FILTER (WHERE gap_seconds IS NULL OR gap_seconds >= {t}) AS BIGINT) AS sessions FROM sessionized"
    for t in (60, 299, 300, 301, 1800, 21600)
)

SHOW_PARTITIONS_SQL = SESSIONIZED_WITH + """
SELECT DISTINCT 'event_date_kst=' || event_date_kst AS partition FROM sessionized ORDER BY 1"""

TOP_USERS_BY_WEEK_SQL = SESSIONIZED_WITH + """,
per_user AS (
  SELECT CAST(date_trunc('week', CAST(event_date_kst AS DATE)) AS DATE) AS week_start_kst, user_id, count(*) AS events
  FROM sessionized GROUP BY 1, 2),
ranked AS (
  SELECT week_start_kst, row_number() OVER (PARTITION BY week_start_kst ORDER BY user_id IS NULL, events DESC, user_id) AS rank,
         user_id, events, events / sum(events) OVER (PARTITION BY week_start_kst) AS share_of_week
  FROM per_user)
SELECT week_start_kst, CAST(rank AS INTEGER) AS rank, user_id, CAST(events AS BIGINT) AS events, share_of_week
FROM ranked WHERE user_id IS NOT NULL AND rank <= 5"""

LATE_ROWS_BY_FILE_SQL = """
WITH t AS (
  SELECT source_file,
    CASE WHEN regexp_matches(regexp_replace(event_time, ' UTC$', ''),
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
         THEN try_strptime(regexp_replace(event_time, ' UTC$', ''), '%Y-%m-%d %H:%M:%S') END AS utc,
    try_strptime(regexp_extract(source_file, '([0-9]{4})_([0-9]{2})', 0) || '_01', '%Y_%m_%d') AS month_start
  FROM shop_events),
f AS (SELECT *, coalesce(CAST(utc AS DATE) < CAST(month_start AS DATE), false) AS late,
             strftime(utc + INTERVAL 9 HOUR, '%Y-%m-%d') AS day FROM t)
SELECT source_file, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
       min(day) FILTER (WHERE late) AS first_late_day_kst, max(day) FILTER (WHERE late) AS last_late_day_kst
FROM f GROUP BY 1"""

SESSION_SIZE_HISTOGRAM_SQL = SESSIONIZED_WITH + """,
per_session AS (
  SELECT generated_session_id, count(*) AS n, min(session_start_time_kst) AS st FROM sessionized GROUP BY 1)
SELECT CAST(date_trunc('week', CAST(st AS DATE)) AS DATE) AS week_start_kst,
       CASE WHEN n = 1 THEN '1' WHEN n BETWEEN 2 AND 4 THEN '2-4' WHEN n BETWEEN 5 AND 9 THEN '5-9'
            WHEN n BETWEEN 10 AND 49 THEN '10-49' ELSE '50+' END AS size_band,
       CAST(count(*) AS BIGINT) AS sessions
FROM per_session GROUP BY 1, 2"""

WEEKLY_CATEGORY_SALES_SQL = SESSIONIZED_WITH + """,
bought AS (
  SELECT CAST(date_trunc('week', CAST(event_date_kst AS DATE)) AS DATE) AS week_start_kst, user_id, price,
         string_split(category_code, '.') AS parts
  FROM sessionized WHERE lower(trim(event_type)) = 'purchase'),
counted AS (
  SELECT week_start_kst, 0 AS level, 'all' AS category, user_id, price FROM bought
  UNION ALL
  SELECT week_start_kst, n, array_to_string(parts[1:n], '.'), user_id, price
  FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS n FROM bought WHERE parts IS NOT NULL))
SELECT week_start_kst, CAST(level AS INTEGER) AS level, category, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(DISTINCT user_id) AS BIGINT) AS buyers, coalesce(sum(price), 0) AS revenue
FROM counted GROUP BY 1, 2, 3"""

WEEKLY_PURCHASE_FUNNEL_SQL = SESSIONIZED_WITH + """,
per_session AS (
  SELECT generated_session_id, min(session_start_time_kst) AS st,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'view') AS views,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'cart') AS carts,
         count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') AS buys
  FROM sessionized GROUP BY 1)
SELECT CAST(date_trunc('week', CAST(st AS DATE)) AS DATE) AS week_start_kst, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE views > 0) AS BIGINT) AS view_sessions,
       CAST(count(*) FILTER (WHERE carts > 0) AS BIGINT) AS cart_sessions,
       CAST(count(*) FILTER (WHERE buys > 0) AS BIGINT) AS purchase_sessions,
       CAST(count(*) FILTER (WHERE carts > 0 AND buys = 0) AS BIGINT) AS abandoned_cart_sessions
FROM per_session GROUP BY 1"""

WEEKLY_USER_RETENTION_SQL = SESSIONIZED_WITH + """,
active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(event_date_kst AS DATE)) AS DATE) AS week
  FROM sessionized WHERE user_id IS NOT NULL AND event_date_kst IS NOT NULL),
cohorts AS (SELECT user_id, min(week) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY 1)
SELECT cohort AS cohort_week_kst, CAST(date_diff('day', cohort, week) // 7 AS INTEGER) AS weeks_later,
       CAST(any_value(n) AS BIGINT) AS cohort_users, CAST(count(*) AS BIGINT) AS active_users
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY 1, 2"""

DAILY_ACTIVE_USERS_SQL = SESSIONIZED_WITH + """
SELECT event_date_kst, CAST(count(DISTINCT user_id) AS BIGINT) AS dau_by_user_id
FROM sessionized GROUP BY 1 ORDER BY 1"""

ABANDONED_CARTS_SQL = SESSIONIZED_WITH + """,
ended AS (
  SELECT generated_session_id, user_id, max(event_time_kst) AS session_end_time_kst FROM sessionized
  WHERE user_id IS NOT NULL GROUP BY 1, 2
  HAVING count(*) FILTER (WHERE lower(trim(event_type)) = 'purchase') = 0
     AND max(event_time_kst) <= (SELECT max(event_time_kst) FROM sessionized) - INTERVAL 300 SECOND)
SELECT generated_session_id, product_id, user_id, max(event_time_kst) AS cart_time_kst, any_value(session_end_time_kst) AS session_end_time_kst
FROM sessionized JOIN ended USING (generated_session_id, user_id)
WHERE lower(trim(event_type)) = 'cart' GROUP BY 1, 2, 3"""

EXACT_DURATION_PERCENTILES_SQL = SESSIONIZED_WITH + """,
durations AS (
  SELECT date_trunc('week', min(event_time_kst)) AS week, date_diff('second', min(event_time_kst), max(event_time_kst)) AS seconds
  FROM sessionized GROUP BY generated_session_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week ORDER BY seconds) AS place, count(*) OVER (PARTITION BY week) AS n FROM durations)
SELECT CAST(week AS DATE) AS week_start_kst, CAST(count(*) AS BIGINT) AS sessions,
       min(seconds) FILTER (WHERE place = (n * 50 + 99) // 100) AS p50_duration_seconds,
       min(seconds) FILTER (WHERE place = (n * 90 + 99) // 100) AS p90_duration_seconds,
       min(seconds) FILTER (WHERE place = (n * 99 + 99) // 100) AS p99_duration_seconds
FROM ranked GROUP BY 1 ORDER BY 1"""

# What a stream has closed once all events have arrived: sessions that ended long enough before the newest event.
CLOSED_SESSIONS_SQL = SESSIONIZED_WITH + """
SELECT user_id, min(event_time_kst) AS session_start_time_kst, max(event_time_kst) AS session_end_time_kst,
       CAST(count(*) AS BIGINT) AS events
FROM sessionized WHERE event_time_kst IS NOT NULL GROUP BY user_id, session_seq
HAVING max(event_time_kst) + INTERVAL 300 SECOND <= (SELECT max(event_time_kst) FROM sessionized) - INTERVAL 1 HOUR"""
