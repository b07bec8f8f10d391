"""Reference SQL (DuckDB dialect) for the final results of the streams over a whole feed."""

from __future__ import annotations

from starfold.operators.cleaning_sql import DIM_DATE_TIMES_SQL, DIM_STORE_DETAILS_SQL, FACT_SQL, STAR_CTES

STREAM_ORDERS_TO_FACT_SQL = FACT_SQL
STREAM_SALE_TIMES_DEDUP_SQL = DIM_DATE_TIMES_SQL
STREAM_STORE_UPSERTS_SQL = DIM_STORE_DETAILS_SQL

STREAM_REVENUE_BY_STORE_TYPE_SQL = f"""
WITH {STAR_CTES}
SELECT s.store_type, COUNT(*) AS order_lines,
  ROUND(SUM(p.product_price * f.product_quantity), 2)::DECIMAL(38,2) AS total_sales
FROM fact f JOIN dim_products p ON p.product_code = f.product_code
JOIN dim_store_details s ON s.store_code = f.store_code GROUP BY s.store_type
"""

STREAM_DAILY_SALES_SQL = f"""
WITH {STAR_CTES}, d AS (
  SELECT date_uuid, CAST(try_strptime(year || '-' || month || '-' || day || ' ' || "timestamp",
                                      '%Y-%m-%d %H:%M:%S') AS DATE) AS sale_date FROM dim_date_times)
SELECT d.sale_date, COUNT(*) AS order_lines,
  ROUND(SUM(p.product_price * f.product_quantity), 2)::DECIMAL(38,2) AS total_sales
FROM fact f JOIN dim_products p ON p.product_code = f.product_code JOIN d ON d.date_uuid = f.date_uuid
WHERE d.sale_date IS NOT NULL GROUP BY d.sale_date
"""

# Complete event-time hours once the whole feed has been read in one micro-batch: an hour is written when
# its end is at least the lateness limit (6 hours) behind the latest sale time.
STREAM_HOURLY_SALES_WATERMARKED_SQL = f"""
WITH {STAR_CTES}, s AS (
  SELECT try_strptime(d.year || '-' || d.month || '-' || d.day || ' ' || d."timestamp", '%Y-%m-%d %H:%M:%S') AS sale_at
  FROM fact f JOIN dim_date_times d ON d.date_uuid = f.date_uuid)
SELECT date_trunc('hour', sale_at) AS hour_start, date_trunc('hour', sale_at) + INTERVAL 1 HOUR AS hour_end,
  COUNT(*) AS sales
FROM s WHERE sale_at IS NOT NULL GROUP BY 1, 2
HAVING date_trunc('hour', sale_at) + INTERVAL 1 HOUR <= (SELECT MAX(sale_at) FROM s) - INTERVAL 6 HOUR
"""
