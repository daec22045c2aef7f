"""Independent SQL (DuckDB dialect) stating what the jobs for planners and buyers return, for tests."""

from clickstream.plans.sessions_sql import SESSIONIZED_WITH

PRICE_BEFORE_PURCHASE_SQL = SESSIONIZED_WITH + """,
known AS (
  SELECT product_id, event_time_kst AS moment, min(price) AS price FROM sessionized
  WHERE price IS NOT NULL AND event_time_kst IS NOT NULL GROUP BY 1, 2)
SELECT s.product_id, s.user_id, s.event_time_kst AS purchase_time_kst, s.price,
       k.price AS previous_price, k.moment AS previous_price_time_kst
FROM sessionized s ASOF LEFT JOIN known k ON s.product_id = k.product_id AND s.event_time_kst > k.moment
WHERE lower(trim(s.event_type)) = 'purchase'"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT user_id, product_id FROM shop_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND lower(trim(event_type)) = 'purchase'),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shoppers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shoppers DESC, other_product_id) AS place FROM pairs)
SELECT product_id, CAST(place AS INTEGER) AS rank, other_product_id, shoppers,
       (SELECT count(*) FROM bought b WHERE b.product_id = r.product_id) AS product_shoppers
FROM ranked r WHERE place <= 10"""

PEAK_SESSIONS_BY_DAY_SQL = SESSIONIZED_WITH + """,
spans AS (
  SELECT min(event_time_kst) AS first, max(event_time_kst) AS last FROM sessionized
  WHERE event_time_kst IS NOT NULL GROUP BY user_id, session_seq),
seconds AS (
  SELECT moment, count(*) AS n
  FROM (SELECT unnest(generate_series(first, last, INTERVAL 1 SECOND)) AS moment FROM spans) GROUP BY 1)
SELECT strftime(moment, '%Y-%m-%d') AS event_date_kst, max(n) AS peak_sessions, min_by(moment, (-n, moment)) AS peak_time_kst
FROM seconds GROUP BY 1"""

# The exact counts that the estimates stand for.
USERS_IN_ANY_RANGE_SQL = SESSIONIZED_WITH + """,
days AS (SELECT DISTINCT event_date_kst AS day FROM sessionized WHERE event_date_kst IS NOT NULL),
active AS (SELECT DISTINCT event_date_kst AS day, user_id FROM sessionized WHERE event_date_kst IS NOT NULL)
SELECT f.day AS first_date_kst, l.day AS last_date_kst,
       (SELECT count(DISTINCT user_id) FROM active a WHERE a.day BETWEEN f.day AND l.day) AS users
FROM days f JOIN days l ON f.day <= l.day"""
