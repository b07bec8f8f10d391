"""Reference SQL (DuckDB dialect) for the six cleaners, written independently of the Spark code.

Each constant selects one cleaned star table from the raw feeds registered as views under their feed
names. Tests run them in DuckDB and compare with the Spark cleaners row for row. ``STAR_CTES`` joins
them into one ``WITH`` list for the report queries; the cleaned fact is named ``fact`` there because
the raw order view already owns the name ``orders_table``.
"""

from __future__ import annotations

_UUID_SHAPE = r"'^[a-zA-Z0-9]{8}-[a-zA-Z0-9]{4}-[a-zA-Z0-9]{4}-[a-zA-Z0-9]{4}-[a-zA-Z0-9]{12}\z'"
_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z'"
_PLAIN_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z'"
_WEIGHT = r"'^(?:([0-9]+(?:\.[0-9]+)?)\s*x\s*)?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)(kg|g|ml)?[\s.]*\z'"
_TIME = r"'^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z'"
_DATE_FORMATS = ["%Y-%m-%d", "%Y/%m/%d", "%Y %B %d", "%B %Y %d", "%Y %b %d", "%b %Y %d", "%d %B %Y",
                 "%m/%d/%Y"]


def _date(c: str) -> str:
    tries = ", ".join(f"try_strptime({c}, '{f}')::DATE" for f in _DATE_FORMATS)
    return f"CASE WHEN {c} = trim({c}) THEN coalesce({tries}) END"


def weight_kg_sql(c: str) -> str:
    """Weight text to kg: ``[count x] amount[unit]``, exact in decimal, then double."""
    return (f"CASE WHEN regexp_matches({c}, {_WEIGHT}) THEN "
            f"(CAST(coalesce(nullif(regexp_extract({c}, {_WEIGHT}, 1), ''), '1') AS DECIMAL(12,4)) "
            f"* CAST(regexp_extract({c}, {_WEIGHT}, 2) AS DECIMAL(12,4)) "
            f"* CASE WHEN regexp_extract({c}, {_WEIGHT}, 3) IN ('g', 'ml') THEN 0.001::DECIMAL(4,3) "
            f"ELSE 1::DECIMAL(4,3) END)::DOUBLE END")


def _number(c: str, dtype: str) -> str:
    corrected = (f"CASE {c} WHEN '30e' THEN '30' WHEN '80R' THEN '80' WHEN 'A97' THEN '97' "
                 f"WHEN '3n9' THEN '39' WHEN 'J78' THEN '78' WHEN 'N/A' THEN NULL ELSE {c} END")
    if dtype == "DOUBLE":
        return (f"CASE WHEN regexp_matches({corrected}, {_NUMBER}) "
                f"THEN TRY_CAST({corrected} AS DOUBLE) END")
    return (f"CASE WHEN regexp_matches({corrected}, {_NUMBER}) "
            f"THEN TRY_CAST(round(TRY_CAST({corrected} AS DECIMAL(38,6)), 0) AS {dtype}) END")


DIM_USERS_SQL = f"""
SELECT DISTINCT
  lower(user_uuid) AS user_uuid,
  regexp_replace(first_name, '[0-9]', '', 'g') AS first_name,
  regexp_replace(last_name, '[0-9]', '', 'g') AS last_name,
  {_date('date_of_birth')} AS date_of_birth,
  regexp_replace(company, '[0-9]', '', 'g') AS company,
  CASE WHEN contains(email_address, '@') THEN email_address END AS email_address,
  replace(address, 'NULL', '') AS address,
  regexp_replace(country, '[0-9]', '', 'g') AS country,
  CASE WHEN length(country_code) = 2 AND regexp_matches(country_code, '[A-Z]') THEN country_code END
    AS country_code,
  CASE WHEN NOT regexp_matches(phone_number, '[a-zA-Z]')
    THEN translate(replace(phone_number, '+44', '0'), '()- .', '') END AS phone_number,
  {_date('join_date')} AS join_date
FROM legacy_users
WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND user_uuid IS NOT NULL
  AND date_of_birth IS NOT NULL AND country IS NOT NULL AND country_code IS NOT NULL
  AND join_date IS NOT NULL
  AND regexp_matches(user_uuid, {_UUID_SHAPE})
"""

DIM_CARD_DETAILS_SQL = r"""
SELECT DISTINCT
  trim(card_number, '?') AS card_number,
  CASE WHEN regexp_matches(expiry_date, '^(0[1-9]|1[0-2])/([0-9]{2})\z')
    THEN '01-' || substr(expiry_date, 1, 2) || '-20' || substr(expiry_date, 4, 2) END AS expiry_date,
  card_provider,
  try_strptime(date_payment_confirmed, '%Y-%m-%d')::DATE AS date_payment_confirmed
FROM card_details
WHERE NOT (card_number IS NOT DISTINCT FROM 'card_number' AND expiry_date IS NOT DISTINCT FROM 'expiry_date'
           AND card_provider IS NOT DISTINCT FROM 'card_provider'
           AND date_payment_confirmed IS NOT DISTINCT FROM 'date_payment_confirmed')
  AND expiry_date IS NOT NULL AND length(expiry_date) <= 5 AND length(expiry_date) <> 4
  AND regexp_matches(trim(card_number, '?'), '^[0-9]+\z')
"""

_STORE_FIELDS = ["address", "longitude", "locality", "store_code", "staff_numbers", "opening_date",
                 "store_type", "latitude", "country_code", "continent"]
_store_json = ",\n    ".join(f"json_extract_string(body, '$.{f}') AS {f}" for f in _STORE_FIELDS)

DIM_STORE_DETAILS_SQL = f"""
SELECT DISTINCT
  store_code,
  CASE WHEN address IN ('N/A', 'NULL') THEN NULL ELSE address END AS address,
  {_number('longitude', 'DOUBLE')} AS longitude,
  CASE WHEN locality IN ('N/A', 'NULL') OR regexp_matches(locality, '[0-9]') THEN NULL ELSE locality END
    AS locality,
  {_number('staff_numbers', 'SMALLINT')} AS staff_numbers,
  {_date('opening_date')} AS opening_date,
  CASE WHEN store_type IN ('Super Store', 'Web Portal', 'Local', 'Outlet', 'Mall Kiosk') THEN store_type END
    AS store_type,
  {_number('latitude', 'DOUBLE')} AS latitude,
  country_code,
  CASE WHEN (CASE WHEN starts_with(continent, 'ee') THEN substr(continent, 3) ELSE continent END)
            IN ('Europe', 'America')
       THEN (CASE WHEN starts_with(continent, 'ee') THEN substr(continent, 3) ELSE continent END) END
    AS continent
FROM (
  SELECT
    {_store_json}
  FROM (
    SELECT store_id, arg_max(body, fetched_at) AS body
    FROM store_responses WHERE status = 200 GROUP BY store_id
  ) latest
  WHERE json_valid(body)
) parsed
WHERE contains(store_code, '-') AND country_code IN ('US', 'GB', 'DE')
"""

DIM_PRODUCTS_SQL = f"""
SELECT DISTINCT product_code, product_name, product_price, weight,
  CASE WHEN weight < 2 THEN 'Light' WHEN weight < 40 THEN 'Mid_Sized' WHEN weight < 140 THEN 'Heavy'
       WHEN weight IS NOT NULL THEN 'Truck_Required' END AS weight_class,
  category, EAN, date_added, uuid, still_available
FROM (
  SELECT
    product_code,
    replace(product_name, 'NULL', '') AS product_name,
    CASE WHEN regexp_matches(replace(product_price, '£', ''), {_PLAIN_DECIMAL})
      THEN TRY_CAST(round(TRY_CAST(replace(product_price, '£', '') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2))
      END AS product_price,
    {weight_kg_sql('weight')} AS weight,
    CASE WHEN category IN ('toys-and-games', 'sports-and-leisure', 'pets', 'homeware', 'health-and-beauty',
                           'food-and-drink', 'diy') THEN category END AS category,
    CASE WHEN regexp_matches("EAN", '^[0-9]+\\z') THEN "EAN" END AS EAN,
    {_date('date_added')} AS date_added,
    CASE WHEN regexp_matches(uuid, {_UUID_SHAPE}) THEN lower(uuid) END AS uuid,
    coalesce(replace(removed, 'avaliable', 'available') = 'Still_available', false) AS still_available
  FROM product_rows
  WHERE product_name IS NOT NULL AND uuid IS NOT NULL AND contains(product_code, '-')
) cleaned
"""

FACT_SQL = """
SELECT lower(date_uuid) AS date_uuid, lower(user_uuid) AS user_uuid, card_number, store_code, product_code,
  CASE WHEN product_quantity BETWEEN -32768 AND 32767 THEN product_quantity::SMALLINT END AS product_quantity
FROM orders_table
WHERE contains(date_uuid, '-') AND contains(user_uuid, '-') AND contains(store_code, '-')
  AND contains(product_code, '-') AND card_number IS NOT NULL
"""

DIM_DATE_TIMES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT
    CASE WHEN contains(date_uuid, '-') THEN lower(date_uuid) END AS date_uuid,
    CASE WHEN regexp_matches("timestamp", {_TIME})
              AND CAST(regexp_extract("timestamp", {_TIME}, 1) AS INT) <= 23
              AND CAST(regexp_extract("timestamp", {_TIME}, 2) AS INT) <= 59
              AND CAST(regexp_extract("timestamp", {_TIME}, 3) AS INT) <= 59
      THEN lpad(regexp_extract("timestamp", {_TIME}, 1), 2, '0') || ':'
           || lpad(regexp_extract("timestamp", {_TIME}, 2), 2, '0') || ':'
           || lpad(regexp_extract("timestamp", {_TIME}, 3), 2, '0') END AS "timestamp",
    CASE WHEN regexp_matches(month, '^[0-9]+\\z') THEN regexp_replace(month, '^0+([0-9])', '\\1') END AS month,
    CASE WHEN regexp_matches(year, '^[0-9]+\\z') THEN regexp_replace(year, '^0+([0-9])', '\\1') END AS year,
    CASE WHEN regexp_matches(day, '^[0-9]+\\z') THEN regexp_replace(day, '^0+([0-9])', '\\1') END AS day,
    CASE WHEN time_period IN ('Evening', 'Morning', 'Late_Hours', 'Midday') THEN time_period END AS time_period
  FROM date_details
) t
WHERE date_uuid IS NOT NULL AND "timestamp" IS NOT NULL AND month IS NOT NULL AND year IS NOT NULL
  AND day IS NOT NULL AND time_period IS NOT NULL
"""

STAR_CTES = (f"dim_users AS ({DIM_USERS_SQL}), dim_card_details AS ({DIM_CARD_DETAILS_SQL}), "
             f"dim_store_details AS ({DIM_STORE_DETAILS_SQL}), dim_products AS ({DIM_PRODUCTS_SQL}), "
             f"dim_date_times AS ({DIM_DATE_TIMES_SQL}), fact AS ({FACT_SQL})")
