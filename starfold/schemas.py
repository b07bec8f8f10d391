"""Raw feed schemas and the typed star schema.

Raw feeds arrive as text (the extracts keep dates, prices, weights and codes as strings); the star
tables have the final types. Widths are the declared text widths that ``conform_star`` checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw feeds, exactly as the extracts hand them over.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "legacy_users": _struct(
        ("index", L), ("first_name", S), ("last_name", S), ("date_of_birth", S), ("company", S),
        ("email_address", S), ("address", S), ("country", S), ("country_code", S),
        ("phone_number", S), ("join_date", S), ("user_uuid", S)),
    "card_details": _struct(
        ("source_file", S), ("page", I), ("card_number", S), ("expiry_date", S),
        ("card_provider", S), ("date_payment_confirmed", S)),
    "store_responses": _struct(
        ("store_id", L), ("fetched_at", T.TimestampNTZType()), ("status", I), ("body", S)),
    "product_rows": _struct(
        ("_c0", L), ("product_name", S), ("product_price", S), ("weight", S), ("category", S),
        ("EAN", S), ("date_added", S), ("uuid", S), ("removed", S), ("product_code", S)),
    "orders_table": _struct(
        ("level_0", L), ("index", L), ("date_uuid", S), ("first_name", S), ("last_name", S),
        ("user_uuid", S), ("card_number", S), ("store_code", S), ("product_code", S), ("col_1", S),
        ("product_quantity", L)),
    "date_details": _struct(
        ("timestamp", S), ("month", S), ("year", S), ("day", S), ("time_period", S), ("date_uuid", S)),
}

# Fields of one store API response body (all JSON strings or null; ``index`` is a number).
STORE_BODY_SCHEMA = _struct(
    ("index", S), ("address", S), ("longitude", S), ("lat", S), ("locality", S), ("store_code", S),
    ("staff_numbers", S), ("opening_date", S), ("store_type", S), ("latitude", S),
    ("country_code", S), ("continent", S))

# Final star tables.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_users": _struct(
        ("user_uuid", S), ("first_name", S), ("last_name", S), ("date_of_birth", T.DateType()),
        ("company", S), ("email_address", S), ("address", S), ("country", S), ("country_code", S),
        ("phone_number", S), ("join_date", T.DateType())),
    "dim_card_details": _struct(
        ("card_number", S), ("expiry_date", S), ("card_provider", S),
        ("date_payment_confirmed", T.DateType())),
    "dim_store_details": _struct(
        ("store_code", S), ("address", S), ("longitude", T.DoubleType()), ("locality", S),
        ("staff_numbers", T.ShortType()), ("opening_date", T.DateType()), ("store_type", S),
        ("latitude", T.DoubleType()), ("country_code", S), ("continent", S)),
    "dim_products": _struct(
        ("product_code", S), ("product_name", S), ("product_price", T.DecimalType(12, 2)),
        ("weight", T.DoubleType()), ("weight_class", S), ("category", S), ("EAN", S),
        ("date_added", T.DateType()), ("uuid", S), ("still_available", T.BooleanType())),
    "dim_date_times": _struct(
        ("date_uuid", S), ("timestamp", S), ("month", S), ("year", S), ("day", S), ("time_period", S)),
    "orders_table": _struct(
        ("date_uuid", S), ("user_uuid", S), ("card_number", S), ("store_code", S),
        ("product_code", S), ("product_quantity", T.ShortType())),
}

# Which raw feed each star table is loaded from.
STAR_SOURCES = {
    "dim_users": "legacy_users",
    "dim_card_details": "card_details",
    "dim_store_details": "store_responses",
    "dim_products": "product_rows",
    "dim_date_times": "date_details",
    "orders_table": "orders_table",
}

# Primary keys of the dimensions, and the fact columns that reference them.
PRIMARY_KEYS = {
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
    "dim_date_times": "date_uuid",
}
FOREIGN_KEYS = [  # (fact column, dimension)
    ("card_number", "dim_card_details"),
    ("date_uuid", "dim_date_times"),
    ("product_code", "dim_products"),
    ("store_code", "dim_store_details"),
    ("user_uuid", "dim_users"),
]

# Declared text widths of the star columns (varchar(n) in the warehouse).
WIDTHS = {
    "orders_table": {"card_number": 19, "store_code": 12, "product_code": 12},
    "dim_users": {"first_name": 255, "last_name": 255, "country_code": 2},
    "dim_card_details": {"card_number": 22, "expiry_date": 19},
    "dim_store_details": {"store_code": 12, "locality": 255, "store_type": 255, "country_code": 2,
                          "continent": 255},
    "dim_products": {"product_code": 12, "EAN": 22, "weight_class": 14},
    "dim_date_times": {"year": 4, "month": 2, "day": 2, "time_period": 10},
}

# Columns typed uuid in the warehouse.
UUID_COLUMNS = {
    "orders_table": ["date_uuid", "user_uuid"],
    "dim_users": ["user_uuid"],
    "dim_products": ["uuid"],
    "dim_date_times": ["date_uuid"],
}
