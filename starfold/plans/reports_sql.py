"""Reference SQL (DuckDB dialect) for the business reports, over the raw feeds registered as views.

Each query first cleans the feeds with the cleaner SQL (``STAR_CTES``), then answers its question the
plain way: line-level joins, global windows, no rewrites. Tests compare the Spark reports with them.
"""

from __future__ import annotations

from starfold.operators.cleaning_sql import STAR_CTES

_REVENUE = "SUM(p.product_price * f.product_quantity)"
_INSTANT = ("try_strptime(d.year || '-' || d.month || '-' || d.day || ' ' || d.\"timestamp\", "
            "'%Y-%m-%d %H:%M:%S')")

STORES_BY_COUNTRY_SQL = f"""
WITH {STAR_CTES}
SELECT country_code, COUNT(*)::BIGINT AS total_no_stores FROM dim_store_details
WHERE address IS NOT NULL GROUP BY country_code
ORDER BY total_no_stores DESC, country_code ASC
"""

TOP_LOCALITIES_SQL = f"""
WITH {STAR_CTES}
SELECT locality, COUNT(locality)::BIGINT AS total_no_stores FROM dim_store_details
GROUP BY locality ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 7
"""

TOP_SALES_MONTHS_SQL = f"""
WITH {STAR_CTES}
SELECT ROUND({_REVENUE}, 2)::DECIMAL(38,2) AS total_sales, d.month
FROM fact f JOIN dim_date_times d ON d.date_uuid = f.date_uuid
JOIN dim_products p ON p.product_code = f.product_code
GROUP BY d.month ORDER BY {_REVENUE} DESC NULLS FIRST, d.month ASC LIMIT 6
"""

SALES_BY_CHANNEL_SQL = f"""
WITH {STAR_CTES}
SELECT COUNT(*)::BIGINT AS number_of_sales, SUM(f.product_quantity)::BIGINT AS product_quantity_count,
  CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location
FROM fact f JOIN dim_store_details s ON s.store_code = f.store_code
WHERE f.product_code IN (SELECT product_code FROM dim_products)
GROUP BY location ORDER BY number_of_sales ASC, location ASC
"""

SALES_SHARE_BY_STORE_TYPE_SQL = f"""
WITH {STAR_CTES}
SELECT s.store_type, ROUND({_REVENUE}, 2)::DECIMAL(38,2) AS total_sales,
  ROUND({_REVENUE} * 100 / SUM({_REVENUE}) OVER (), 2)::DECIMAL(38,2) AS "percentage_total(%)"
FROM fact f JOIN dim_store_details s ON s.store_code = f.store_code
JOIN dim_products p ON p.product_code = f.product_code
GROUP BY s.store_type ORDER BY {_REVENUE} DESC NULLS FIRST, s.store_type ASC NULLS LAST
"""

TOP_YEAR_MONTHS_SQL = f"""
WITH {STAR_CTES}
SELECT ROUND({_REVENUE}, 2)::DECIMAL(38,2) AS total_sales, d.year, d.month
FROM fact f JOIN dim_date_times d ON d.date_uuid = f.date_uuid
JOIN dim_products p ON p.product_code = f.product_code
GROUP BY d.year, d.month ORDER BY {_REVENUE} DESC NULLS FIRST, d.year ASC, d.month ASC LIMIT 10
"""

STAFF_BY_COUNTRY_SQL = f"""
WITH {STAR_CTES}
SELECT SUM(staff_numbers)::BIGINT AS total_staff_numbers, country_code FROM dim_store_details
GROUP BY country_code ORDER BY total_staff_numbers DESC NULLS FIRST, country_code ASC
"""

COUNTRY_SALES_BY_STORE_TYPE_SQL = f"""
WITH {STAR_CTES}
SELECT ROUND({_REVENUE}, 2)::DECIMAL(38,2) AS total_sales, s.store_type, s.country_code
FROM fact f JOIN dim_store_details s ON s.store_code = f.store_code
JOIN dim_products p ON p.product_code = f.product_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type, s.country_code ORDER BY {_REVENUE} ASC NULLS LAST, s.store_type ASC NULLS LAST
"""

SALES_VELOCITY_SQL = f"""
WITH {STAR_CTES},
sales AS (SELECT d.year, {_INSTANT} AS sale_at FROM dim_date_times d),
gaps AS (
  SELECT year, epoch(LEAD(sale_at) OVER (ORDER BY sale_at)) - epoch(sale_at) AS gap_s
  FROM sales WHERE sale_at IS NOT NULL
),
per_year AS (
  SELECT year, SUM(gap_s)::HUGEINT AS total_s, COUNT(gap_s) AS n FROM gaps GROUP BY year
)
SELECT year,
  CASE WHEN n > 0 THEN
    'hours: ' || (floor(total_s * 1000 / n)::BIGINT // 3600000)
    || ', minutes: ' || ((floor(total_s * 1000 / n)::BIGINT // 60000) % 60)
    || ', seconds: ' || ((floor(total_s * 1000 / n)::BIGINT // 1000) % 60)
    || ', milliseconds: ' || (floor(total_s * 1000 / n)::BIGINT % 1000) END AS time_difference
FROM per_year
ORDER BY CASE WHEN n > 0 THEN total_s::DOUBLE / n END DESC NULLS FIRST, year ASC LIMIT 5
"""

BEST_MONTH_PER_YEAR_SQL = f"""
WITH {STAR_CTES},
ym AS (
  SELECT d.year, d.month, {_REVENUE} AS revenue
  FROM fact f JOIN dim_date_times d ON d.date_uuid = f.date_uuid
  JOIN dim_products p ON p.product_code = f.product_code
  GROUP BY d.year, d.month
)
SELECT ROUND(revenue, 2)::DECIMAL(38,2) AS total_sales, year, month FROM ym
QUALIFY ROW_NUMBER() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST, month::HUGEINT ASC) = 1
ORDER BY year::HUGEINT
"""
