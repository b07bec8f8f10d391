"""Value rules shared by the cleaners.

Every rule maps a ``Column`` to a ``Column`` with built-in functions only, so cleaning stays in the
JVM and fuses into the scan's generated code. A rule that rejects a value returns NULL and keeps the
row; the cleaners decide which NULLs drop a row. NULL input always gives NULL output.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of the store, product and sale-time columns.
STORE_TYPES = ("Super Store", "Web Portal", "Local", "Outlet", "Mall Kiosk")
STORE_COUNTRY_CODES = ("US", "GB", "DE")
CONTINENTS = ("Europe", "America")
CATEGORIES = ("toys-and-games", "sports-and-leisure", "pets", "homeware", "health-and-beauty",
              "food-and-drink", "diy")
AVAILABILITY = ("Still_available", "Removed")
TIME_PERIODS = ("Evening", "Morning", "Late_Hours", "Midday")

# Whole-value corrections of mistyped staff counts and coordinates in the store feed.
STORE_NUMBER_CORRECTIONS = {"30e": "30", "80R": "80", "A97": "97", "3n9": "39", "J78": "78", "N/A": None}

# Date layouts tried in order for free-form dates (English month names).
DATE_LAYOUTS = ("yyyy-M-d", "yyyy/M/d", "yyyy MMMM d", "MMMM yyyy d", "yyyy MMM d", "MMM yyyy d",
                "d MMMM yyyy", "M/d/yyyy")

# Weight class bands in kg: (upper bound, label); the last band is open-ended.
WEIGHT_BANDS = ((2, "Light"), (40, "Mid_Sized"), (140, "Heavy"))
HEAVIEST_BAND = "Truck_Required"

# An anchored 8-4-4-4-12 shape of ASCII letters and digits; \z so a trailing newline does not pass.
UUID_SHAPE = r"^[a-zA-Z0-9]{8}-[a-zA-Z0-9]{4}-[a-zA-Z0-9]{4}-[a-zA-Z0-9]{4}-[a-zA-Z0-9]{12}\z"
# The warehouse uuid format: lower-case hex only.
UUID_HEX = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
DIGITS = r"^[0-9]+\z"
# A plain number: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# [count x] amount[unit], then ignorable trailing spaces and dots.
WEIGHT_TEXT = r"^(?:([0-9]+(?:\.[0-9]+)?)\s*x\s*)?([0-9]+(?:\.[0-9]*)?|\.[0-9]+)(kg|g|ml)?[\s.]*\z"
# H:m:s with hour 0-23 and minute, second 0-59, each one or two digits.
TIME_OF_DAY = r"^([01]?[0-9]|2[0-3]):([0-5]?[0-9]):([0-5]?[0-9])\z"
EXPIRY_TEXT = r"^(0[1-9]|1[0-2])/([0-9]{2})\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allow_list(c: str | Column, values: Iterable[str]) -> Column:
    """Keep a value only if it is exactly one of ``values`` (case-sensitive)."""
    c = col(c)
    return F.when(c.isin(list(values)), c)


def null_sentinels(c: str | Column, tokens: Iterable[str] = ("N/A", "NULL")) -> Column:
    """A whole value equal to a placeholder token becomes NULL."""
    c = col(c)
    return F.when(~c.isin(list(tokens)), c)


def require_substring(c: str | Column, needle: str = "-") -> Column:
    """A code is valid only if it contains ``needle``."""
    c = col(c)
    return F.when(c.contains(needle), c)


def reject_pattern(c: str | Column, pattern: str) -> Column:
    """NULL when the value contains a match of ``pattern``."""
    c = col(c)
    return F.when(~c.rlike(pattern), c)


def require_pattern(c: str | Column, pattern: str) -> Column:
    c = col(c)
    return F.when(c.rlike(pattern), c)


def uuid_shape(c: str | Column) -> Column:
    """8-4-4-4-12 groups of ASCII letters or digits, lower-cased; anything else NULL."""
    return F.lower(require_pattern(c, UUID_SHAPE))


def valid_email(c: str | Column) -> Column:
    return require_substring(c, "@")


def valid_country_code(c: str | Column) -> Column:
    """Exactly two characters with at least one capital A-Z."""
    c = col(c)
    return F.when((F.length(c) == 2) & c.rlike("[A-Z]"), c)


def strip_digits(c: str | Column) -> Column:
    return F.regexp_replace(col(c), "[0-9]", "")


def delete_text(c: str | Column, text: str) -> Column:
    """Delete every occurrence of ``text``."""
    return F.replace(col(c), F.lit(text), F.lit(""))


def normalize_phone(c: str | Column) -> Column:
    """NULL if the number holds an ASCII letter; else +44 becomes 0 and ( ) - space . are deleted."""
    c = col(c)
    cleaned = F.translate(F.replace(c, F.lit("+44"), F.lit("0")), "()- .", "")
    return F.when(~c.rlike("[a-zA-Z]"), cleaned)


def phone_as_integer(c: str | Column) -> Column:
    """The integer form of a kept phone text (leading zeros lost); NULL unless all digits and in range."""
    c = col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("decimal(38,0)")).try_cast("bigint")


def trim_chars(c: str | Column, chars: str) -> Column:
    """Remove ``chars`` from both ends."""
    return F.btrim(col(c), F.lit(chars))


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``."""
    c = col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def correct_values(c: str | Column, mapping: Mapping[str, str | None]) -> Column:
    """Replace whole values by the mapping; a value mapped to None becomes NULL."""
    c = col(c)
    out = None
    for old, new in mapping.items():
        branch_value = F.lit(new) if new is not None else F.lit(None).cast("string")
        out = F.when(c == old, branch_value) if out is None else out.when(c == old, branch_value)
    return c if out is None else out.otherwise(c)


def to_number(c: str | Column, dtype: str = "double") -> Column:
    """Parse a plain number; text that is not one becomes NULL (also NaN, Infinity and suffixes like 30d)."""
    c = col(c)
    guarded = F.when(c.rlike(NUMBER), c)
    if dtype in ("double", "float"):
        return guarded.try_cast(dtype)
    # Integers go through an exact decimal, rounded half away from zero, then range-checked.
    return F.round(guarded.try_cast("decimal(38,6)"), 0).try_cast(dtype)


def all_digits(c: str | Column) -> Column:
    """Keep text made of ASCII digits only, leading zeros included."""
    return require_pattern(c, DIGITS)


def digits_as_number_text(c: str | Column) -> Column:
    """ASCII-digit text written as its number without leading zeros (``09`` gives ``9``); else NULL."""
    c = col(c)
    return F.when(c.rlike(DIGITS), F.regexp_replace(c, "^0+(?=[0-9])", ""))


def parse_price(c: str | Column, currency: str = "£") -> Column:
    """Delete the currency sign, then a plain decimal number rounded half away from zero to 2 places."""
    text = F.replace(col(c), F.lit(currency), F.lit(""))
    exact = F.when(text.rlike(PLAIN_DECIMAL), text).try_cast("decimal(38,10)")
    return F.round(exact, 2).try_cast("decimal(12,2)")


SHORT_NUMBER = r"^[0-9]{0,14}(\.[0-9]{0,6})?$"  # fits decimal(20,6)


def weight_kg(c: str | Column) -> Column:
    """Weight in kg from ``[count x] amount[unit]``: kg or no unit is kg, g and ml are grams (1 ml = 1 g).

    Trailing spaces and dots are ignored; other units or shapes (``16oz``, ``large``) give NULL. The
    product is exact in decimal and cast to double last; numbers too long for that are multiplied as doubles.
    """
    c = col(c)
    matched = c.rlike(WEIGHT_TEXT)
    count = F.coalesce(F.nullif(F.regexp_extract(c, WEIGHT_TEXT, 1), F.lit("")), F.lit("1"))
    amount = F.regexp_extract(c, WEIGHT_TEXT, 2)
    unit = F.regexp_extract(c, WEIGHT_TEXT, 3)
    exact = count.try_cast("decimal(20,6)") * amount.try_cast("decimal(20,6)")
    rough = count.try_cast("double") * amount.try_cast("double")
    grams = unit.isin("g", "ml")
    kg = F.when(grams, exact / F.lit(1000)).otherwise(exact)
    short = count.rlike(SHORT_NUMBER) & amount.rlike(SHORT_NUMBER)
    return F.when(matched & short, kg.cast("double")).when(matched, F.when(grams, rough / 1000).otherwise(rough))


def weight_kg_reference(c: str | Column) -> Column:
    """The legacy conversion, kept for comparison: delete ``kg``; if ``g``, ``ml`` or ``x`` remains,
    multiply every run of digits as integers (1 when there are none) and divide by 1000; otherwise
    parse the text as a number."""
    text = F.replace(col(c), F.lit("kg"), F.lit(""))
    digit_product = F.aggregate(F.regexp_extract_all(text, F.lit("[0-9]+"), 0), F.lit(1.0).cast("double"),
                                lambda acc, x: acc * x.cast("double"))
    by_digits = text.contains("g") | text.contains("ml") | text.contains("x")
    return F.when(by_digits, digit_product / 1000.0).otherwise(to_number(F.trim(text), "double"))


def weight_class(w: str | Column) -> Column:
    """Weight band of a kg weight; NULL stays NULL."""
    w = col(w)
    out = None
    for upper, label in WEIGHT_BANDS:
        out = F.when(w < upper, label) if out is None else out.when(w < upper, label)
    return out.when(w.isNotNull(), HEAVIEST_BAND)


def parse_date(c: str | Column, layouts: Iterable[str] = DATE_LAYOUTS) -> Column:
    """A date by the first layout that matches the whole text; NULL if none does."""
    c = col(c)
    return F.coalesce(*[F.try_to_date(c, layout) for layout in layouts])


def parse_date_strict(c: str | Column) -> Column:
    """A date only when the text is year-month-day with hyphens."""
    return F.try_to_date(col(c), "yyyy-M-d")


def expiry_text(c: str | Column) -> Column:
    """Card expiry ``MM/yy`` (month 01-12) as the text ``01-MM-20yy``; anything else NULL."""
    c = col(c)
    return F.when(c.rlike(EXPIRY_TEXT),
                  F.concat(F.lit("01-"), F.regexp_extract(c, EXPIRY_TEXT, 1), F.lit("-20"),
                           F.regexp_extract(c, EXPIRY_TEXT, 2)))


def time_of_day(c: str | Column) -> Column:
    """``H:m:s`` with hour 0-23 and minute, second 0-59 as zero-padded ``HH:mm:ss``; else NULL."""
    c = col(c)
    return F.when(c.rlike(TIME_OF_DAY), F.regexp_replace(c, "(?<![0-9])([0-9])(?![0-9])", "0$1"))


def availability_flag(c: str | Column) -> Column:
    """True only for ``Still_available``; anything else, NULL included, is false."""
    return col(c).eqNullSafe("Still_available")


def sales_channel(store_type: str | Column) -> Column:
    """``Web`` for the web shop, ``Offline`` for every other store type, NULL included."""
    return F.when(col(store_type) == "Web Portal", "Web").otherwise("Offline")


def sale_instant(year: str | Column, month: str | Column, day: str | Column,
                 time_text: str | Column) -> Column:
    """The sale instant from year, month, day texts and an ``HH:mm:ss`` time; NULL for impossible dates."""
    t = col(time_text)
    return F.try_make_timestamp_ntz(
        col(year).try_cast("int"), col(month).try_cast("int"), col(day).try_cast("int"),
        F.substring(t, 1, 2).try_cast("int"), F.substring(t, 4, 2).try_cast("int"),
        F.substring(t, 7, 2).try_cast("decimal(8,6)"))


def sale_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """The calendar date from year, month and day texts; NULL for impossible dates."""
    return F.to_date(F.try_make_timestamp_ntz(col(year).try_cast("int"), col(month).try_cast("int"),
                                              col(day).try_cast("int"), F.lit(0), F.lit(0), F.lit(0)))


def epoch_seconds(instant: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a timestamp without zone, independent of the session zone."""
    i = col(instant)
    return (F.unix_date(F.to_date(i)).cast("bigint") * 86400
            + F.hour(i) * 3600 + F.minute(i) * 60 + F.second(i))


def instant_from_epoch(seconds: str | Column) -> Column:
    """The timestamp (with zone) ``seconds`` after 1970-01-01 UTC, for event-time windows."""
    return F.timestamp_seconds(col(seconds))


def wall_clock_from_epoch(seconds: str | Column) -> Column:
    """The timestamp without zone ``seconds`` after 1970-01-01 00:00, independent of the session zone."""
    s = col(seconds)
    days = F.floor(s / 86400).cast("int")
    return (F.date_add(F.lit("1970-01-01").cast("date"), days).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), (s - days * 86400).cast("decimal(18,6)")))


def strip_chars_reference(c: str | Column, chars: str = "e", marker: str = "ee") -> Column:
    """The legacy continent repair, kept for comparison: when the text contains ``marker``, every
    character of ``chars`` is trimmed from both ends (so ``eeEurope`` becomes ``Europ``)."""
    c = col(c)
    return F.when(c.contains(marker), F.btrim(c, F.lit(chars))).otherwise(c)
