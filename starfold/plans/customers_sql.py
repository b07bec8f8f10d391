"""Reference SQL (DuckDB dialect) for yearly customer snapshots and repaired order lines, written the direct way."""

from __future__ import annotations

from starfold.operators.cleaning_sql import STAR_CTES

CUSTOMER_YEAR_SNAPSHOTS_SQL = f"""WITH {STAR_CTES},
sold AS (
  SELECT f.user_uuid, f.product_code, p.product_price * f.product_quantity AS revenue,
    CAST(try_strptime(d.year || '-' || d.month || '-' || d.day, '%Y-%m-%d') AS DATE) AS day
  FROM fact f JOIN dim_products p ON p.product_code = f.product_code JOIN dim_date_times d ON d.date_uuid = f.date_uuid),
lines AS (SELECT *, year(day)::INT AS y FROM sold WHERE day IS NOT NULL),
spine AS (SELECT u.user_uuid, s.y FROM (SELECT user_uuid, MIN(y) AS first FROM lines GROUP BY 1) u
          JOIN (SELECT DISTINCT y FROM lines) s ON s.y >= u.first)
SELECT s.user_uuid, s.y AS year, COUNT(*) FILTER (l.y <= s.y) AS order_lines,
  ROUND(SUM(l.revenue) FILTER (l.y <= s.y), 2)::DECIMAL(38,2) AS total_sales,
  COUNT(DISTINCT l.product_code) FILTER (l.y <= s.y) AS products,
  (make_date(s.y, 12, 31) - MAX(l.day) FILTER (l.y <= s.y))::INT AS days_since_last,
  COUNT(*) FILTER (l.y = s.y) AS year_lines,
  CASE WHEN s.y < (SELECT MAX(y) FROM lines) THEN COUNT(*) FILTER (l.y = s.y + 1) END AS next_year_lines
FROM spine s JOIN lines l ON l.user_uuid = s.user_uuid GROUP BY s.user_uuid, s.y
"""


def _code(column: str, dimension: str) -> str:
    return f"""CASE WHEN contains(o.{column}, '-') THEN o.{column} ELSE (
      SELECT CASE WHEN COUNT(DISTINCT k.{column}) = 1 THEN MIN(k.{column}) END FROM {dimension} k
      WHERE replace(k.{column}, '-', '') = o.{column}) END"""


RECOVER_ORDER_LINES_SQL = f"""WITH {STAR_CTES},
dropped AS (
  SELECT * FROM orders_table
  WHERE NOT coalesce(contains(date_uuid, '-') AND contains(user_uuid, '-') AND contains(store_code, '-')
                     AND contains(product_code, '-') AND card_number IS NOT NULL, false)),
filled AS (
  SELECT o.level_0, CASE WHEN contains(o.date_uuid, '-') THEN lower(o.date_uuid) END AS date_uuid,
    CASE WHEN contains(o.user_uuid, '-') THEN lower(o.user_uuid) ELSE (
      SELECT CASE WHEN COUNT(DISTINCT f.user_uuid) = 1 THEN MIN(f.user_uuid) END FROM fact f
      WHERE f.card_number = o.card_number) END AS user_uuid,
    CASE WHEN o.card_number IS NOT NULL THEN o.card_number ELSE (
      SELECT CASE WHEN COUNT(DISTINCT f.card_number) = 1 THEN MIN(f.card_number) END FROM fact f
      WHERE f.user_uuid = lower(o.user_uuid)) END AS card_number,
    {_code('store_code', 'dim_store_details')} AS store_code, {_code('product_code', 'dim_products')} AS product_code,
    CASE WHEN o.product_quantity BETWEEN -32768 AND 32767 THEN o.product_quantity::SMALLINT END AS product_quantity
  FROM dropped o)
SELECT *, date_uuid IS NOT NULL AND user_uuid IS NOT NULL AND card_number IS NOT NULL AND store_code IS NOT NULL
  AND product_code IS NOT NULL AS recovered
FROM filled
"""
