"""Reference SQL (DuckDB dialect) for the exact members of the estimate and model jobs."""

from __future__ import annotations

from starfold.operators.cleaning_sql import STAR_CTES

APPROX_HEAVY_HITTER_PRODUCTS_SQL = f"""
WITH {STAR_CTES}
SELECT product_code, COUNT(*)::DOUBLE AS approx_lines FROM fact GROUP BY product_code
HAVING COUNT(*) * 100 >= (SELECT COUNT(*) FROM fact)
"""

APPROX_DISTINCT_USERS_PER_MONTH_SQL = f"""
WITH {STAR_CTES}
SELECT d.year, d.month, COUNT(DISTINCT f.user_uuid)::DOUBLE AS approx_users
FROM fact f JOIN dim_date_times d ON d.date_uuid = f.date_uuid GROUP BY d.year, d.month
"""

PRICE_WEIGHT_REGRESSION_SQL = f"""
WITH {STAR_CTES},
obs AS (SELECT category, weight AS x, product_price::DOUBLE AS y FROM dim_products
        WHERE product_price IS NOT NULL AND weight IS NOT NULL)
SELECT category, COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN COUNT(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM obs GROUP BY category
"""

APPROX_QUANTITY_QUANTILES_SQL = f"""
WITH {STAR_CTES},
c AS (SELECT s.store_type, f.product_quantity AS q, COUNT(*) AS c
      FROM fact f JOIN dim_store_details s ON s.store_code = f.store_code
      WHERE f.product_quantity IS NOT NULL GROUP BY 1, 2),
r AS (SELECT store_type, q, SUM(c) OVER (PARTITION BY store_type ORDER BY q) AS cum,
             SUM(c) OVER (PARTITION BY store_type) AS n FROM c)
SELECT store_type, MIN(q) FILTER (WHERE cum >= ceil(n * 0.5))::BIGINT AS median_quantity,
       MIN(q) FILTER (WHERE cum >= ceil(n * 0.9))::BIGINT AS p90_quantity
FROM r GROUP BY store_type
"""

USER_IDENTITY_CLUSTERS_SQL = rf"""
WITH RECURSIVE {STAR_CTES},
keys AS (
  SELECT user_uuid, 'e:' || lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')) AS k FROM dim_users WHERE email_address IS NOT NULL
  UNION SELECT user_uuid, 'p:' || phone_number FROM dim_users WHERE phone_number IS NOT NULL AND phone_number <> ''),
edges AS (SELECT a.user_uuid AS a, b.user_uuid AS b FROM keys a JOIN keys b ON a.k = b.k),
reach(a, b) AS (
  SELECT DISTINCT user_uuid, user_uuid FROM dim_users
  UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b)
SELECT a AS user_uuid, MIN(b) AS cluster_id, COUNT(DISTINCT b) AS cluster_size FROM reach GROUP BY a
"""
