"""Reference SQL (DuckDB dialect) for the quality, integrity and load-summary jobs.

Written over the raw feeds registered as views; the cleaned tables come from ``STAR_CTES``. The width
and key lists are the same declarations the Spark checks use, spelled out here as plain SQL branches.
"""

from __future__ import annotations

from starfold.operators.cleaning_sql import (DIM_CARD_DETAILS_SQL, DIM_DATE_TIMES_SQL, DIM_PRODUCTS_SQL,
                                             DIM_STORE_DETAILS_SQL, DIM_USERS_SQL, FACT_SQL, STAR_CTES,
                                             weight_kg_sql)
from starfold.schemas import FOREIGN_KEYS, PRIMARY_KEYS, UUID_COLUMNS, WIDTHS

_CTE_NAME = {"orders_table": "fact"}
_UUID_HEX = r"'^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z'"
_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"
_KEPT_LINE = ("contains(date_uuid, '-') AND contains(user_uuid, '-') AND contains(store_code, '-') "
              "AND contains(product_code, '-') AND card_number IS NOT NULL")


def _violations_sql() -> str:
    branches = []
    for table, widths in WIDTHS.items():
        src = _CTE_NAME.get(table, table)
        for col, width in widths.items():
            branches.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, 'length' AS rule, "
                            f"CAST(\"{col}\" AS VARCHAR) AS value, COUNT(*) AS rows FROM {src} "
                            f"WHERE length(\"{col}\") > {width} GROUP BY \"{col}\"")
    for table, cols in UUID_COLUMNS.items():
        src = _CTE_NAME.get(table, table)
        for col in cols:
            branches.append(f"SELECT '{table}', '{col}', 'uuid', CAST({col} AS VARCHAR), COUNT(*) FROM {src} "
                            f"WHERE {col} IS NOT NULL AND NOT regexp_matches({col}, {_UUID_HEX}) GROUP BY {col}")
    branches.append("SELECT 'orders_table', 'product_quantity', 'type', CAST(product_quantity AS VARCHAR), COUNT(*) "
                    f"FROM orders_table WHERE {_KEPT_LINE} AND product_quantity NOT BETWEEN -32768 AND 32767 "
                    "GROUP BY product_quantity")
    for dim, key in PRIMARY_KEYS.items():
        branches.append(f"SELECT '{dim}', '{key}', 'primary_key', CAST({key} AS VARCHAR), COUNT(*) FROM {dim} "
                        f"GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1")
    for col, dim in FOREIGN_KEYS:
        key = PRIMARY_KEYS[dim]
        branches.append(f"SELECT 'orders_table', '{col}', 'foreign_key', CAST(f.{col} AS VARCHAR), COUNT(*) "
                        f"FROM fact f WHERE f.{col} IS NOT NULL AND NOT EXISTS "
                        f"(SELECT 1 FROM {dim} d WHERE d.{key} = f.{col}) GROUP BY f.{col}")
    return "\nUNION ALL\n".join(branches)


VIOLATIONS_SQL = _violations_sql()

CONFORM_STAR_SQL = f"""
WITH {STAR_CTES}
SELECT table_name, column_name, rule, value, CAST(rows AS BIGINT) AS rows FROM ({VIOLATIONS_SQL}) v
"""

_LOADS = {"legacy_users": DIM_USERS_SQL, "card_details": DIM_CARD_DETAILS_SQL,
          "store_responses": DIM_STORE_DETAILS_SQL, "product_rows": DIM_PRODUCTS_SQL,
          "orders_table": FACT_SQL, "date_details": DIM_DATE_TIMES_SQL}

FEED_ROW_ACCOUNTING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, (SELECT COUNT(*) FROM {feed}) AS rows_read, (SELECT COUNT(*) FROM ({sql})) AS rows_kept, "
    f"(SELECT COUNT(*) FROM {feed}) - (SELECT COUNT(*) FROM ({sql})) AS rows_dropped"
    for feed, sql in _LOADS.items())

_CONTENT = {
    "legacy_users": "first_name, last_name, date_of_birth, company, email_address, address, country, country_code, "
                    "phone_number, join_date, user_uuid",
    "card_details": "source_file, page, card_number, expiry_date, card_provider, date_payment_confirmed",
    "store_responses": "store_id, status, body",
    "product_rows": "product_name, product_price, weight, category, \"EAN\", date_added, uuid, removed, product_code",
    "orders_table": "date_uuid, first_name, last_name, user_uuid, card_number, store_code, product_code, col_1, "
                    "product_quantity",
    "date_details": "\"timestamp\", month, year, day, time_period, date_uuid",
}

DUPLICATE_FEED_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows, "
    f"CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeated_rows, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups "
    f"FROM (SELECT COUNT(*) AS n FROM {feed} GROUP BY {cols}) g"
    for feed, cols in _CONTENT.items())

REJECTED_ORDER_LINES_SQL = """
SELECT level_0, "index", concat_ws(',',
    CASE WHEN card_number IS NULL THEN 'card_number' END,
    CASE WHEN date_uuid IS NULL OR NOT contains(date_uuid, '-') THEN 'date_uuid' END,
    CASE WHEN product_code IS NULL OR NOT contains(product_code, '-') THEN 'product_code' END,
    CASE WHEN store_code IS NULL OR NOT contains(store_code, '-') THEN 'store_code' END,
    CASE WHEN user_uuid IS NULL OR NOT contains(user_uuid, '-') THEN 'user_uuid' END) AS reasons
FROM orders_table
WHERE card_number IS NULL OR date_uuid IS NULL OR NOT contains(date_uuid, '-')
   OR product_code IS NULL OR NOT contains(product_code, '-')
   OR store_code IS NULL OR NOT contains(store_code, '-')
   OR user_uuid IS NULL OR NOT contains(user_uuid, '-')
"""

UNFETCHED_STORE_IDS_SQL = """
SELECT store_id, COUNT(*) AS attempts, arg_max(status, fetched_at) AS last_status, MAX(fetched_at) AS last_fetched_at
FROM store_responses GROUP BY store_id HAVING NOT bool_or(status = 200)
"""

CARD_PAGE_INVENTORY_SQL = """
SELECT source_file, page,
  COUNT(*) FILTER (WHERE NOT coalesce(card_number = 'card_number' AND expiry_date = 'expiry_date'
      AND card_provider = 'card_provider' AND date_payment_confirmed = 'date_payment_confirmed', false)) AS data_rows,
  COUNT(*) FILTER (WHERE coalesce(card_number = 'card_number' AND expiry_date = 'expiry_date'
      AND card_provider = 'card_provider' AND date_payment_confirmed = 'date_payment_confirmed', false)) AS header_rows
FROM card_details GROUP BY source_file, page
"""

PHONE_NUMBER_COMPAT_SQL = f"""
WITH {STAR_CTES}
SELECT user_uuid, phone_number,
  CASE WHEN regexp_matches(phone_number, '^[0-9]+\\z') THEN TRY_CAST(phone_number AS BIGINT) END
    AS phone_number_reference
FROM dim_users
"""

WEIGHT_NORMALIZATION_COMPAT_SQL = f"""
SELECT _c0, weight, {weight_kg_sql('weight')} AS weight_kg,
  CASE WHEN contains(t, 'g') OR contains(t, 'ml') OR contains(t, 'x')
       THEN coalesce(list_product(list_transform(regexp_extract_all(t, '[0-9]+'), lambda x: CAST(x AS DOUBLE))), 1.0) / 1000
       WHEN regexp_matches(trim(t), {_NUMBER}) THEN TRY_CAST(trim(t) AS DOUBLE) END AS weight_kg_reference
FROM (SELECT _c0, weight, replace(weight, 'kg', '') AS t FROM product_rows) w
"""

_SALE_AT = ("try_strptime(year || '-' || month || '-' || day || ' ' || \"timestamp\", '%Y-%m-%d %H:%M:%S')")

NEXT_SALE_GAP_SQL = f"""
WITH {STAR_CTES}, s AS (SELECT *, {_SALE_AT} AS sale_at FROM dim_date_times)
SELECT date_uuid, sale_at, next_sale_at, CAST(epoch(next_sale_at) - epoch(sale_at) AS BIGINT) AS gap_seconds
FROM (SELECT date_uuid, sale_at, LEAD(sale_at) OVER (
        ORDER BY sale_at, date_uuid, "timestamp", month, year, day, time_period) AS next_sale_at
      FROM s WHERE sale_at IS NOT NULL) t
"""

BUSIEST_SALE_DAYS_SQL = f"""
WITH {STAR_CTES}
SELECT CAST({_SALE_AT} AS DATE) AS sale_date, COUNT(*) AS sales FROM dim_date_times
WHERE {_SALE_AT} IS NOT NULL GROUP BY sale_date ORDER BY sales DESC, sale_date ASC LIMIT 10
"""

INGEST_CATALOG_SQL = f"""
WITH {STAR_CTES}
SELECT 'legacy_users' AS source_table, 'dim_users' AS target_table,
  (SELECT COUNT(*) FROM legacy_users) AS rows_read, (SELECT COUNT(*) FROM dim_users) AS rows_written
UNION ALL
SELECT 'orders_table', 'orders_table', (SELECT COUNT(*) FROM orders_table), (SELECT COUNT(*) FROM fact)
"""

RUN_FULL_LOAD_SQL = f"""
WITH {STAR_CTES}, v AS ({VIOLATIONS_SQL}),
counts AS (
  SELECT 'dim_users' AS table_name, COUNT(*) AS rows FROM dim_users
  UNION ALL SELECT 'dim_card_details', COUNT(*) FROM dim_card_details
  UNION ALL SELECT 'dim_store_details', COUNT(*) FROM dim_store_details
  UNION ALL SELECT 'dim_products', COUNT(*) FROM dim_products
  UNION ALL SELECT 'dim_date_times', COUNT(*) FROM dim_date_times
  UNION ALL SELECT 'orders_table', COUNT(*) FROM fact
)
SELECT table_name, rows, NOT EXISTS (SELECT 1 FROM v) AS published FROM counts
"""

_SALE_AT_D = ("try_strptime(d.year || '-' || d.month || '-' || d.day || ' ' || d.\"timestamp\", "
              "'%Y-%m-%d %H:%M:%S')")

ORDER_ARRIVAL_LATENESS_SQL = f"""
WITH {STAR_CTES},
lines AS (
  SELECT o.level_0, epoch({_SALE_AT_D}) AS t
  FROM orders_table o JOIN dim_date_times d ON d.date_uuid = lower(o.date_uuid)
  WHERE {_KEPT_LINE.replace('date_uuid', 'o.date_uuid').replace('user_uuid', 'o.user_uuid')
         .replace('store_code', 'o.store_code').replace('product_code', 'o.product_code')
         .replace('card_number', 'o.card_number')} AND {_SALE_AT_D} IS NOT NULL),
late AS (
  SELECT greatest(coalesce(MAX(t) OVER (ORDER BY level_0, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0)
    AS lateness FROM lines),
banded AS (
  SELECT CASE WHEN lateness <= 0 THEN 'on_time' WHEN lateness <= 3600 THEN 'up_to_1h'
              WHEN lateness <= 86400 THEN 'up_to_1d' WHEN lateness <= 604800 THEN 'up_to_7d'
              WHEN lateness <= 2592000 THEN 'up_to_30d' ELSE 'over_30d' END AS band, lateness FROM late)
SELECT band, COUNT(*) AS lines, ROUND(COUNT(*) * 100.0 / SUM(COUNT(*)) OVER (), 2)::DECIMAL(38,2) AS share_pct,
  MAX(lateness)::BIGINT AS max_lateness_seconds
FROM banded GROUP BY band
"""

STORE_FETCH_ATTEMPTS_SQL = """
SELECT store_id, COUNT(*) AS attempts, COUNT(*) FILTER (WHERE status <> 200) AS failed_attempts,
  MIN(fetched_at) AS first_attempt_at, MIN(fetched_at) FILTER (WHERE status = 200) AS first_success_at,
  CAST(epoch(MIN(fetched_at) FILTER (WHERE status = 200)) AS BIGINT) - CAST(epoch(MIN(fetched_at)) AS BIGINT)
    AS seconds_to_success,
  arg_max(status, fetched_at) AS last_status
FROM store_responses GROUP BY store_id
"""
