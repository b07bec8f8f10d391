"""The six cleaners: raw feed ``DataFrame`` in, star table ``DataFrame`` out.

Each cleaner is one narrow chain of filters and projections (no shuffle) followed, for dimensions,
by one ``dropDuplicates`` that removes exact repeats. The fact keeps repeated lines because it has no
key. Order of steps matters: a filter on a required column runs before or after a value rule exactly
as listed, which decides which rows survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions import rules as R
from starfold.schemas import STAR_SCHEMAS, STORE_BODY_SCHEMA


def _final(df: DataFrame, table: str) -> DataFrame:
    schema = STAR_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def clean_users(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Legacy user extract to ``dim_users``. ``compat`` keeps phone numbers in the legacy integer form
    (leading zeros and a leading ``+`` lost), written as text."""
    required = ["first_name", "last_name", "user_uuid", "date_of_birth", "country", "country_code",
                "join_date"]
    df = raw.na.drop(subset=required)
    df = df.withColumns({
        "first_name": R.strip_digits("first_name"),
        "last_name": R.strip_digits("last_name"),
        "company": R.strip_digits("company"),
        "country": R.strip_digits("country"),
        "email_address": R.valid_email("email_address"),
        "address": R.delete_text("address", "NULL"),
        "country_code": R.valid_country_code("country_code"),
        "phone_number": (R.phone_as_integer(R.normalize_phone("phone_number")) if compat
                         else R.normalize_phone("phone_number")),
        "user_uuid": R.uuid_shape("user_uuid"),
        "date_of_birth": R.parse_date("date_of_birth"),
        "join_date": R.parse_date("join_date"),
    })
    df = df.where(F.col("user_uuid").isNotNull())
    return _final(df, "dim_users").dropDuplicates()


CARD_COLUMNS = ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]


def is_card_header(df: DataFrame) -> F.Column:
    """A repeated page header: the four card columns hold their own names."""
    cond = None
    for name in CARD_COLUMNS:
        term = F.col(name).eqNullSafe(name)
        cond = term if cond is None else cond & term
    return cond


def clean_cards(raw: DataFrame) -> DataFrame:
    """Card rows extracted from document pages to ``dim_card_details``."""
    expiry = F.col("expiry_date")
    df = raw.where(~is_card_header(raw))
    df = df.where(expiry.isNotNull() & (F.length(expiry) <= 5) & (F.length(expiry) != 4))
    df = df.withColumns({
        "card_number": R.all_digits(R.trim_chars("card_number", "?")),
        "expiry_date": R.expiry_text("expiry_date"),
        "date_payment_confirmed": R.parse_date_strict("date_payment_confirmed"),
    })
    df = df.where(F.col("card_number").isNotNull())
    return _final(df, "dim_card_details").dropDuplicates()


def latest_store_bodies(responses: DataFrame) -> DataFrame:
    """Per store id, the body of its latest successful response (ids without one are left out).

    ``max_by`` is a partial aggregate, so each task sends at most one row per store id to the shuffle.
    """
    ok = responses.where(F.col("status") == 200)
    return ok.groupBy("store_id").agg(F.max_by("body", "fetched_at").alias("body"))


def clean_store_records(records: DataFrame, compat: bool = False) -> DataFrame:
    """Parsed store records (the body fields as text columns) to ``dim_store_details``. ``compat`` uses
    the legacy continent repair, which trims every ``e`` from both ends of a value containing ``ee``."""
    df = records.drop("lat", "index")
    df = df.withColumns({
        "address": R.null_sentinels("address"),
        "locality": R.reject_pattern(R.null_sentinels("locality"), "[0-9]"),
        "store_code": R.require_substring("store_code"),
    })
    df = df.where(F.col("store_code").isNotNull())
    continent = R.strip_chars_reference("continent") if compat else R.strip_prefix("continent", "ee")
    df = df.withColumns({
        "opening_date": R.parse_date("opening_date"),
        "store_type": R.allow_list("store_type", R.STORE_TYPES),
        "country_code": R.allow_list("country_code", R.STORE_COUNTRY_CODES),
        "continent": R.allow_list(continent, R.CONTINENTS),
        "staff_numbers": R.to_number(R.correct_values("staff_numbers", R.STORE_NUMBER_CORRECTIONS), "smallint"),
        "latitude": R.to_number(R.correct_values("latitude", R.STORE_NUMBER_CORRECTIONS), "double"),
        "longitude": R.to_number(R.correct_values("longitude", R.STORE_NUMBER_CORRECTIONS), "double"),
    })
    df = df.where(F.col("country_code").isNotNull())
    return _final(df, "dim_store_details").dropDuplicates()


def parse_store_bodies(bodies: DataFrame) -> DataFrame:
    """JSON bodies to one text column per field."""
    return bodies.select(F.from_json("body", STORE_BODY_SCHEMA).alias("r")).select("r.*")


def clean_stores(responses: DataFrame, compat: bool = False) -> DataFrame:
    """Store API responses to ``dim_store_details``."""
    return clean_store_records(parse_store_bodies(latest_store_bodies(responses)), compat)


def clean_products(raw: DataFrame, compat: bool = False) -> DataFrame:
    """Catalogue rows to ``dim_products``, weights in kg with their weight class. ``compat`` converts
    weights by the legacy rule (``weight_kg_reference``)."""
    df = raw.na.drop(subset=["product_name", "uuid"]).drop("_c0")
    weight = R.weight_kg_reference("weight") if compat else R.weight_kg("weight")
    removed = F.replace(F.col("removed"), F.lit("avaliable"), F.lit("available"))
    df = df.withColumns({
        "weight": weight,
        "weight_class": R.weight_class(weight),
        "product_name": R.delete_text("product_name", "NULL"),
        "product_price": R.parse_price("product_price"),
        "category": R.allow_list("category", R.CATEGORIES),
        "uuid": R.uuid_shape("uuid"),
        "still_available": R.availability_flag(R.allow_list(removed, R.AVAILABILITY)),
        "product_code": R.require_substring("product_code"),
        "EAN": R.all_digits("EAN"),
        "date_added": R.parse_date("date_added"),
    })
    df = df.where(F.col("product_code").isNotNull())
    return _final(df, "dim_products").dropDuplicates()


ORDER_KEYS = ["date_uuid", "user_uuid", "store_code", "product_code"]


def order_key_checks() -> dict[str, F.Column]:
    """The fact's key rules: the four codes must contain a hyphen, the card number must be present."""
    checks = {k: R.require_substring(k).isNotNull() for k in ORDER_KEYS}
    checks["card_number"] = F.col("card_number").isNotNull()
    return checks


def clean_orders_checked(raw: DataFrame) -> DataFrame:
    """``clean_orders`` with ``quantity_fits``, false for lines whose quantity is outside smallint and so became NULL."""
    keep = None
    for check in order_key_checks().values():
        keep = check if keep is None else keep & check
    qty = F.col("product_quantity")
    fits = qty.isNull() | qty.between(-32768, 32767)
    df = raw.where(keep).withColumns({
        "date_uuid": F.lower("date_uuid"),
        "user_uuid": F.lower("user_uuid"),
        "product_quantity": F.when(fits, qty),
        "quantity_fits": fits,
    })
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAR_SCHEMAS["orders_table"].fields], "quantity_fits")


def clean_orders(raw: DataFrame) -> DataFrame:
    """Order-line extract to the ``orders_table`` fact; repeated lines stay."""
    return clean_orders_checked(raw).drop("quantity_fits")


def clean_sale_time_records(raw: DataFrame) -> DataFrame:
    """``clean_sale_times`` with repeated records."""
    df = raw.withColumns({
        "timestamp": R.time_of_day("timestamp"),
        "month": R.digits_as_number_text("month"),
        "year": R.digits_as_number_text("year"),
        "day": R.digits_as_number_text("day"),
        "time_period": R.allow_list("time_period", R.TIME_PERIODS),
        "date_uuid": F.lower(R.require_substring("date_uuid")),
    })
    return _final(df, "dim_date_times").na.drop("any")


def clean_sale_times(raw: DataFrame) -> DataFrame:
    """Sale-time records to ``dim_date_times``, one row per sale."""
    return clean_sale_time_records(raw).dropDuplicates()


def clean_staff_history(raw: DataFrame) -> DataFrame:
    """Yearly staff returns to one headcount per store and year, from the latest readable record.

    Readable is a store code with a hyphen, a year of four digits and a headcount that is a smallint in digits or one of
    the known typos. A correction that can't be read hides no earlier record."""
    staff = R.correct_values("staff_numbers", R.STORE_NUMBER_CORRECTIONS)
    headcount = F.when(staff.rlike(r"^[0-9]+\z"), staff.try_cast("smallint"))
    readable = raw.where(R.require_substring("store_code").isNotNull() & F.col("year").rlike(r"^[0-9]{4}\z") & headcount.isNotNull())
    return (readable.groupBy("store_code", F.col("year").cast("int").alias("year"))
            .agg(F.max_by(headcount, F.struct("recorded_at", "record_id")).alias("staff_numbers")))
