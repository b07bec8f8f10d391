"""Reference SQL (DuckDB dialect) for the sales mart, the sales cube and impossible travel, over the raw feeds."""

from __future__ import annotations

from starfold.operators.cleaning_sql import STAR_CTES

_SOLD_AT = ("try_strptime(year || '-' || month || '-' || day || ' ' || \"timestamp\", '%Y-%m-%d %H:%M:%S')")


def _agreed(table: str, key: str, columns: dict[str, str]) -> str:
    """A subquery with one row per key and the values that all of its rows share."""
    same = ", ".join(f"CASE WHEN COUNT(DISTINCT {c}) = 1 AND COUNT({c}) = COUNT(*) THEN MAX({c}) END AS {name}" for name, c in columns.items())
    return f"(SELECT {key}, {same} FROM {table} GROUP BY {key})"


SALES_MART_SQL = f"""
WITH {STAR_CTES}, times AS (SELECT *, {_SOLD_AT} AS sold FROM dim_date_times)
SELECT f.date_uuid, d.sold_at, d.time_period, f.user_uuid, u.customer_country, f.card_number, c.card_provider, f.store_code,
  s.store_type, s.store_country, s.locality, f.product_code, p.product_name, p.category, p.weight_class, p.product_price,
  f.product_quantity, (p.product_price * f.product_quantity)::DECIMAL(38,2) AS line_total
FROM fact f
LEFT JOIN {_agreed("times", "date_uuid", {"sold_at": "sold", "time_period": "time_period"})} d ON d.date_uuid = f.date_uuid
LEFT JOIN {_agreed("dim_users", "user_uuid", {"customer_country": "country_code"})} u ON u.user_uuid = f.user_uuid
LEFT JOIN {_agreed("dim_card_details", "card_number", {"card_provider": "card_provider"})} c ON c.card_number = f.card_number
LEFT JOIN {_agreed("dim_store_details", "store_code", {"store_type": "store_type", "store_country": "country_code", "locality": "locality"})} s
  ON s.store_code = f.store_code
LEFT JOIN {_agreed("dim_products", "product_code", {c: c for c in ("product_name", "category", "weight_class", "product_price")})} p
  ON p.product_code = f.product_code
"""

SALES_CUBE_SQL = f"""
WITH {STAR_CTES}
SELECT concat_ws(',', CASE WHEN GROUPING(d.year) = 0 THEN 'year' END, CASE WHEN GROUPING(s.country_code) = 0 THEN 'country_code' END,
    CASE WHEN GROUPING(s.store_type) = 0 THEN 'store_type' END, CASE WHEN GROUPING(p.category) = 0 THEN 'category' END) AS grouped_by,
  d.year, s.country_code, s.store_type, p.category, COUNT(*)::BIGINT AS order_lines, COUNT(DISTINCT f.user_uuid)::BIGINT AS customers,
  ROUND(SUM(p.product_price * f.product_quantity), 2)::DECIMAL(38,2) AS total_sales
FROM fact f JOIN dim_store_details s ON s.store_code = f.store_code JOIN dim_products p ON p.product_code = f.product_code
JOIN dim_date_times d ON d.date_uuid = f.date_uuid
GROUP BY CUBE (d.year, s.country_code, s.store_type, p.category) HAVING COUNT(*) > 0
"""

_HALF = "pow(sin(radians({1} - {0}) / 2), 2)"
_H = f"{_HALF.format('latitude', 'lat2')} + cos(radians(latitude)) * cos(radians(lat2)) * {_HALF.format('longitude', 'lon2')}"

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {STAR_CTES}, purchases AS (
  SELECT DISTINCT f.card_number, {_SOLD_AT} AS sold_at, f.date_uuid, f.store_code, s.latitude, s.longitude
  FROM fact f JOIN dim_store_details s ON s.store_code = f.store_code JOIN dim_date_times d ON d.date_uuid = f.date_uuid
  WHERE {_SOLD_AT} IS NOT NULL AND s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180),
steps AS (SELECT *, LEAD(sold_at) OVER w AS at2, LEAD(date_uuid) OVER w AS d2, LEAD(store_code) OVER w AS s2,
    LEAD(latitude) OVER w AS lat2, LEAD(longitude) OVER w AS lon2
  FROM purchases WINDOW w AS (PARTITION BY card_number ORDER BY sold_at, date_uuid, store_code, latitude, longitude)),
far AS (SELECT *, CASE WHEN latitude = lat2 AND longitude = lon2 THEN 0.0::DOUBLE
    ELSE 2 * 6371.0 * asin(sqrt(least(1.0, {_H}))) END AS distance_km FROM steps WHERE s2 <> store_code)
SELECT card_number, sold_at AS first_at, date_uuid AS first_date_uuid, store_code AS first_store, at2 AS second_at,
  d2 AS second_date_uuid, s2 AS second_store, distance_km
FROM far WHERE distance_km > 1000.0 * (epoch(at2) - epoch(sold_at)) / 3600
"""
