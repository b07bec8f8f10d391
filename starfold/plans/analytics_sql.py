"""Reference SQL (DuckDB dialect) for the extended analytics, written the direct way: line-level
joins, global windows and plain ranks, over the raw feeds registered as views."""

from __future__ import annotations

from starfold.operators.cleaning_sql import STAR_CTES

_REV = "SUM(p.product_price * f.product_quantity)"
_W = f"WITH {STAR_CTES}"
_SALE_AT = ("try_strptime(d.year || '-' || d.month || '-' || d.day || ' ' || d.\"timestamp\", "
            "'%Y-%m-%d %H:%M:%S')")
_FP = "FROM fact f JOIN dim_products p ON p.product_code = f.product_code"
_FPS = _FP + " JOIN dim_store_details s ON s.store_code = f.store_code"
_FPD = _FP + " JOIN dim_date_times d ON d.date_uuid = f.date_uuid"
_MONEY = "ROUND({}, 2)::DECIMAL(38,2)"


def _m(expr: str) -> str:
    return _MONEY.format(expr)


REVENUE_BY_STORE_SQL = f"""{_W}
SELECT s.store_code, s.store_type, s.country_code, COUNT(*) AS order_lines,
  SUM(f.product_quantity)::BIGINT AS units, {_m(_REV)} AS total_sales
{_FPS} GROUP BY s.store_code, s.store_type, s.country_code
"""

REVENUE_BY_CATEGORY_SQL = f"""{_W}
SELECT p.category, COUNT(*) AS order_lines, SUM(f.product_quantity)::BIGINT AS units, {_m(_REV)} AS total_sales,
  {_m(f"{_REV} * 100 / nullif(SUM({_REV}) OVER (), 0)")} AS share_pct
{_FP} GROUP BY p.category ORDER BY {_REV} DESC NULLS LAST, p.category ASC NULLS LAST
"""

REVENUE_BY_WEIGHT_CLASS_SQL = f"""{_W}
SELECT p.weight_class, COUNT(*) AS order_lines, SUM(f.product_quantity)::BIGINT AS units,
  {_m(_REV)} AS total_sales, SUM(p.weight * f.product_quantity) AS shipped_kg
{_FP} GROUP BY p.weight_class
"""

REVENUE_BY_COUNTRY_YEAR_SQL = f"""{_W}
SELECT s.country_code, d.year, COUNT(*) AS order_lines, {_m(_REV)} AS total_sales
{_FPS} JOIN dim_date_times d ON d.date_uuid = f.date_uuid
GROUP BY s.country_code, d.year ORDER BY s.country_code, TRY_CAST(d.year AS INT), d.year
"""

_YM = f"""ym AS (
  SELECT TRY_CAST(d.year AS INT) AS year, TRY_CAST(d.month AS INT) AS month, {_REV} AS revenue
  {_FPD} GROUP BY 1, 2)"""

MONTHLY_REVENUE_RUNNING_TOTAL_SQL = f"""{_W}, {_YM}
SELECT year, month, {_m("revenue")} AS total_sales,
  {_m("SUM(revenue) OVER (PARTITION BY year ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")}
    AS ytd_sales
FROM ym
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""{_W}, {_YM}
SELECT c.year, c.month, {_m("c.revenue")} AS total_sales, {_m("pr.revenue")} AS prev_sales,
  {_m("(c.revenue - pr.revenue) * 100 / nullif(pr.revenue, 0)")} AS growth_pct
FROM ym c LEFT JOIN ym pr
  ON pr.month BETWEEN 1 AND 12 AND pr.year * 12 + pr.month = c.year * 12 + c.month - 1
WHERE c.month BETWEEN 1 AND 12
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_W}
SELECT f.product_code, p.product_name, SUM(f.product_quantity)::BIGINT AS units, {_m(_REV)} AS total_sales
{_FP} GROUP BY f.product_code, p.product_name
ORDER BY {_REV} DESC NULLS LAST, f.product_code ASC, p.product_name ASC NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""{_W}
SELECT category, product_code, total_sales, sales_rank FROM (
  SELECT p.category, f.product_code, {_m(_REV)} AS total_sales,
    RANK() OVER (PARTITION BY p.category ORDER BY {_REV} DESC NULLS LAST)::INT AS sales_rank
  {_FP} GROUP BY p.category, f.product_code) t
WHERE sales_rank <= 3
"""

STORE_RANK_IN_COUNTRY_SQL = f"""{_W}
SELECT s.country_code, s.store_code, {_m(_REV)} AS total_sales,
  RANK() OVER (PARTITION BY s.country_code ORDER BY {_REV} DESC NULLS LAST)::INT AS country_rank,
  COUNT(*) OVER (PARTITION BY s.country_code) AS store_count
{_FPS} GROUP BY s.country_code, s.store_code
"""

REVENUE_PER_STAFF_SQL = f"""{_W}
SELECT s.store_code, s.staff_numbers, {_m(_REV)} AS total_sales, {_REV}::DOUBLE / s.staff_numbers AS sales_per_staff
{_FPS} WHERE s.staff_numbers > 0 GROUP BY s.store_code, s.staff_numbers
"""

SALES_BY_TIME_PERIOD_SQL = f"""{_W}
SELECT d.time_period, COUNT(*) AS order_lines, SUM(f.product_quantity)::BIGINT AS units, {_m(_REV)} AS total_sales
{_FPD} GROUP BY d.time_period
"""

SALES_BY_HOUR_SQL = f"""{_W}
SELECT CAST(substr(d."timestamp", 1, 2) AS INT) AS hour, COUNT(*) AS order_lines, {_m(_REV)} AS total_sales
{_FPD} GROUP BY 1
"""

SALES_BY_WEEKDAY_SQL = f"""{_W}
SELECT isodow(CAST({_SALE_AT} AS DATE))::INT AS weekday, COUNT(*) AS order_lines, {_m(_REV)} AS total_sales
{_FPD} WHERE {_SALE_AT} IS NOT NULL GROUP BY 1
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""{_W}
SELECT f.user_uuid, COUNT(*) AS order_lines, SUM(f.product_quantity)::BIGINT AS units, {_m(_REV)} AS total_sales,
  MIN({_SALE_AT}) AS first_sale_at, MAX({_SALE_AT}) AS last_sale_at
{_FPD} GROUP BY f.user_uuid
"""

CUSTOMER_REVENUE_BY_COUNTRY_SQL = f"""{_W}
SELECT u.country_code, COUNT(DISTINCT f.user_uuid) AS customers, COUNT(*) AS order_lines, {_m(_REV)} AS total_sales
{_FP} JOIN dim_users u ON u.user_uuid = f.user_uuid GROUP BY u.country_code
"""

CARD_PROVIDER_REVENUE_SQL = f"""{_W}
SELECT c.card_provider, COUNT(DISTINCT f.card_number) AS cards, COUNT(*) AS order_lines, {_m(_REV)} AS total_sales
{_FP} JOIN dim_card_details c ON c.card_number = f.card_number
GROUP BY c.card_provider ORDER BY {_REV} DESC NULLS LAST, c.card_provider ASC NULLS LAST
"""

REMOVED_PRODUCT_SALES_SQL = f"""{_W}
SELECT p.category, p.still_available, COUNT(DISTINCT f.product_code) AS products, COUNT(*) AS order_lines,
  SUM(f.product_quantity)::BIGINT AS units, {_m(_REV)} AS total_sales
{_FP} GROUP BY p.category, p.still_available
"""

STORE_OPENING_COHORT_REVENUE_SQL = f"""{_W}
SELECT year(s.opening_date)::INT AS opening_year, COUNT(DISTINCT s.store_code) AS stores, COUNT(*) AS order_lines,
  {_m(_REV)} AS total_sales, {_REV}::DOUBLE / COUNT(DISTINCT s.store_code) AS sales_per_store
{_FPS} GROUP BY 1
"""

TOP_CUSTOMERS_SQL = f"""{_W}
SELECT f.user_uuid, COUNT(*) AS order_lines, {_m(_REV)} AS total_sales
{_FP} GROUP BY f.user_uuid ORDER BY {_REV} DESC NULLS LAST, f.user_uuid ASC LIMIT 10
"""

WEB_VS_OFFLINE_BY_YEAR_SQL = f"""{_W}
SELECT d.year, CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location,
  COUNT(*) AS order_lines, SUM(f.product_quantity)::BIGINT AS units, {_m(_REV)} AS total_sales
{_FPS} JOIN dim_date_times d ON d.date_uuid = f.date_uuid GROUP BY 1, 2
"""

_FD = "FROM fact f JOIN dim_date_times d ON d.date_uuid = f.date_uuid"

CUSTOMER_PURCHASE_GAPS_SQL = f"""{_W}, g AS (
  SELECT f.user_uuid, LEAD({_SALE_AT}) OVER (PARTITION BY f.user_uuid ORDER BY {_SALE_AT}) AS nxt, {_SALE_AT} AS t
  {_FD} WHERE {_SALE_AT} IS NOT NULL)
SELECT user_uuid, COUNT(*) AS purchases, AVG(epoch(nxt) - epoch(t)) AS mean_gap_seconds FROM g GROUP BY user_uuid
"""

STORE_SALES_VELOCITY_SQL = f"""{_W}, g AS (
  SELECT f.store_code, LEAD({_SALE_AT}) OVER (PARTITION BY f.store_code ORDER BY {_SALE_AT}) AS nxt, {_SALE_AT} AS t
  {_FD} WHERE {_SALE_AT} IS NOT NULL)
SELECT store_code, COUNT(*) AS sales, MIN(t) AS first_sale_at, MAX(t) AS last_sale_at,
  AVG(epoch(nxt) - epoch(t)) AS mean_gap_seconds FROM g GROUP BY store_code
"""

CUSTOMER_RFM_SCORES_SQL = f"""{_W}, per AS (
  SELECT f.user_uuid, MAX(CAST({_SALE_AT} AS DATE)) AS last_date, COUNT(*) AS frequency, {_REV} AS monetary
  {_FPD} WHERE {_SALE_AT} IS NOT NULL GROUP BY f.user_uuid),
scored AS (
  SELECT *, (SELECT MAX(last_date) FROM per) - last_date AS recency_days,
    COUNT(*) OVER () AS n,
    RANK() OVER (ORDER BY frequency) - 1 AS f_below,
    RANK() OVER (ORDER BY coalesce(monetary, 0)) - 1 AS m_below,
    RANK() OVER (ORDER BY last_date) - 1 AS r_below
  FROM per)
SELECT user_uuid, recency_days::INT AS recency_days, frequency, {_m("monetary")} AS monetary,
  (1 + floor(5 * r_below / n))::INT AS r_score, (1 + floor(5 * f_below / n))::INT AS f_score,
  (1 + floor(5 * m_below / n))::INT AS m_score
FROM scored
"""

JOIN_COHORT_ACTIVITY_SQL = f"""{_W}, cohorts AS (
  SELECT year(join_date)::INT AS join_year, COUNT(DISTINCT user_uuid) AS cohort_size FROM dim_users GROUP BY 1)
SELECT a.join_year, a.sale_year, a.active_users, a.order_lines, c.cohort_size FROM (
  SELECT year(u.join_date)::INT AS join_year, TRY_CAST(d.year AS INT) AS sale_year,
    COUNT(DISTINCT f.user_uuid) AS active_users, COUNT(*) AS order_lines
  {_FD} JOIN dim_users u ON u.user_uuid = f.user_uuid GROUP BY 1, 2) a
LEFT JOIN cohorts c ON c.join_year IS NOT DISTINCT FROM a.join_year
"""

PRODUCT_REVENUE_PARETO_SQL = f"""{_W}, per AS (
  SELECT f.product_code, coalesce({_REV}, 0) AS revenue {_FP} GROUP BY f.product_code)
SELECT product_code, {_m("revenue")} AS total_sales,
  ROW_NUMBER() OVER (ORDER BY revenue DESC, product_code) AS sales_rank,
  CASE WHEN SUM(revenue) OVER () <> 0 THEN
    (SUM(revenue) OVER (ORDER BY revenue DESC, product_code ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE
    / (SUM(revenue) OVER ())::DOUBLE END AS cumulative_share
FROM per
"""

SALES_ON_EXPIRED_CARDS_SQL = f"""{_W}
SELECT c.card_number, c.card_provider, c.expiry_date, COUNT(*) AS expired_lines,
  MIN(CAST({_SALE_AT} AS DATE)) AS first_expired_sale
{_FD} JOIN dim_card_details c ON c.card_number = f.card_number
WHERE {_SALE_AT} IS NOT NULL AND c.expiry_date IS NOT NULL
  AND CAST({_SALE_AT} AS DATE) > last_day(strptime(c.expiry_date, '%d-%m-%Y'))
GROUP BY 1, 2, 3
"""

CUSTOMER_AGE_BAND_REVENUE_SQL = f"""{_W}, lines AS (
  SELECT f.user_uuid, p.product_price * f.product_quantity AS rev, u.date_of_birth AS b,
    CAST({_SALE_AT} AS DATE) AS s
  {_FPD} JOIN dim_users u ON u.user_uuid = f.user_uuid WHERE {_SALE_AT} IS NOT NULL),
aged AS (
  SELECT *, year(s) - year(b) - CASE WHEN month(s) < month(b) OR (month(s) = month(b) AND day(s) < day(b))
    THEN 1 ELSE 0 END AS age FROM lines)
SELECT CASE WHEN age IS NULL THEN NULL WHEN age >= 65 THEN '65_plus' WHEN age >= 55 THEN '55_64'
            WHEN age >= 45 THEN '45_54' WHEN age >= 35 THEN '35_44' WHEN age >= 25 THEN '25_34'
            ELSE 'under_25' END AS age_band,
  COUNT(DISTINCT user_uuid) AS customers, COUNT(*) AS order_lines, {_m("SUM(rev)")} AS total_sales
FROM aged GROUP BY 1
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH rfm AS ({CUSTOMER_RFM_SCORES_SQL})
SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'champions'
               WHEN f_score >= 4 THEN 'loyal'
               WHEN r_score >= 4 AND f_score <= 2 THEN 'new'
               WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
               WHEN r_score <= 2 AND f_score <= 2 THEN 'hibernating'
               ELSE 'needs_attention' END AS segment
FROM rfm
"""

DAILY_STORE_REVENUE_SQL = f"""{_W}
SELECT f.store_code, CAST({_SALE_AT} AS DATE) AS sale_date, year(CAST({_SALE_AT} AS DATE))::INT AS sale_year,
  COUNT(*) AS order_lines, SUM(f.product_quantity)::BIGINT AS units, {_m(_REV)} AS total_sales
{_FPD} WHERE {_SALE_AT} IS NOT NULL GROUP BY 1, 2, 3
"""

STORE_REVENUE_ANOMALIES_SQL = f"""
WITH daily AS (SELECT store_code, sale_date, coalesce(total_sales, 0)::DOUBLE AS revenue
               FROM ({DAILY_STORE_REVENUE_SQL})),
stats AS (SELECT store_code, AVG(revenue) AS store_mean, stddev_pop(revenue) AS store_stddev, COUNT(*) AS days
          FROM daily GROUP BY store_code),
scored AS (SELECT d.*, s.store_mean, s.store_stddev, s.days,
                  CASE WHEN s.store_stddev > 0 THEN (d.revenue - s.store_mean) / s.store_stddev END AS z_score
           FROM daily d JOIN stats s USING (store_code))
SELECT store_code, sale_date, revenue, store_mean, store_stddev, z_score, days FROM scored WHERE abs(z_score) >= 3
"""

CATEGORY_PRICE_BANDS_SQL = f"""{_W}, lines AS (
  SELECT p.category, f.product_code, p.product_price * f.product_quantity AS rev,
    CASE WHEN p.product_price < 5 THEN 'under_5' WHEN p.product_price < 20 THEN '5_to_20'
         WHEN p.product_price < 50 THEN '20_to_50' WHEN p.product_price IS NOT NULL THEN '50_and_over' END AS price_band
  {_FP})
SELECT category, price_band, COUNT(DISTINCT product_code) AS products, COUNT(*) AS order_lines,
  {_m("SUM(rev)")} AS total_sales,
  {_m("SUM(rev) * 100 / nullif(SUM(SUM(rev)) OVER (PARTITION BY category), 0)")} AS share_pct
FROM lines GROUP BY category, price_band
"""

REPEAT_PURCHASE_RATE_SQL = f"""{_W}, sales AS (
  SELECT DISTINCT f.user_uuid, f.product_code, f.date_uuid, {_SALE_AT} AS sale_at
  FROM (SELECT DISTINCT user_uuid, product_code, date_uuid FROM fact) f
  JOIN dim_date_times d ON d.date_uuid = f.date_uuid WHERE {_SALE_AT} IS NOT NULL),
nxt AS (
  SELECT *, LEAD(sale_at) OVER w AS next_at, LEAD(date_uuid) OVER w AS next_d FROM sales
  WINDOW w AS (PARTITION BY user_uuid, product_code ORDER BY sale_at, date_uuid)),
per_customer AS (
  SELECT product_code, user_uuid,
    MAX(CASE WHEN next_d <> date_uuid AND epoch(next_at) - epoch(sale_at) <= 90 * 86400 THEN 1 ELSE 0 END) AS r
  FROM nxt GROUP BY 1, 2)
SELECT product_code, COUNT(*) AS customers, SUM(r)::BIGINT AS repeat_customers, SUM(r) / COUNT(*) AS repeat_rate
FROM per_customer GROUP BY product_code
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""{_W}, baskets AS (
  SELECT f.user_uuid, f.store_code, CAST({_SALE_AT} AS DATE) AS sale_date, COUNT(DISTINCT f.product_code) AS basket_size
  {_FD} WHERE {_SALE_AT} IS NOT NULL GROUP BY 1, 2, 3)
SELECT s.store_type, b.basket_size, COUNT(*) AS baskets,
  {_m("(COUNT(*) * 100 / SUM(COUNT(*)) OVER (PARTITION BY s.store_type))::DECIMAL(38,10)")} AS share_pct
FROM baskets b JOIN dim_store_details s ON s.store_code = b.store_code GROUP BY 1, 2
"""

STORE_STAFF_HISTORY_SQL = """
WITH readable AS (
  SELECT store_code, CAST(year AS INT) AS year, recorded_at, record_id,
    TRY_CAST(CASE staff_numbers WHEN '30e' THEN '30' WHEN '80R' THEN '80' WHEN 'A97' THEN '97' WHEN '3n9' THEN '39' WHEN 'J78' THEN '78'
      ELSE CASE WHEN regexp_full_match(staff_numbers, '[0-9]+') THEN staff_numbers END END AS SMALLINT) AS staff
  FROM store_staff_history WHERE contains(store_code, '-') AND regexp_full_match(year, '[0-9]{4}'))
SELECT store_code, year, arg_max(staff, (recorded_at, record_id)) AS staff_numbers
FROM readable WHERE staff IS NOT NULL GROUP BY store_code, year
"""

STORE_STAFF_PRODUCTIVITY_TREND_SQL = f"""{_W}, history AS ({STORE_STAFF_HISTORY_SQL})
SELECT h.store_code, h.staff_numbers, h.year, COUNT(*) AS order_lines, {_m(_REV)} AS total_sales,
  {_REV}::DOUBLE / h.staff_numbers AS sales_per_staff
FROM fact f JOIN dim_products p ON p.product_code = f.product_code JOIN dim_date_times d ON d.date_uuid = f.date_uuid
JOIN history h ON h.store_code = f.store_code AND h.year = TRY_CAST(d.year AS INT)
WHERE h.staff_numbers > 0 GROUP BY h.store_code, h.staff_numbers, h.year
"""

PRODUCT_COPURCHASE_PAIRS_SQL = f"""{_W}, bought AS (SELECT DISTINCT user_uuid, product_code FROM fact)
SELECT a.product_code AS product_a, b.product_code AS product_b, COUNT(*) AS customers
FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code < b.product_code
GROUP BY 1, 2 HAVING COUNT(*) > 1 ORDER BY customers DESC, product_a, product_b LIMIT 20
"""
