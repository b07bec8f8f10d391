"""Order lines that the load rejects, with lost keys filled in where only one value is possible."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.operators.cleaning import clean_orders, order_key_checks
from starfold.operators.joins import small_side, split_join
from starfold.schemas import STAR_SCHEMAS


def only(rows: DataFrame, key: str | Column, value: str, at: str, out: str) -> DataFrame:
    """``at`` and ``out``: for each ``key`` with a single distinct ``value``, that value."""
    rows = rows.groupBy(F.col(key).alias(at) if isinstance(key, str) else key.alias(at))
    return rows.agg(F.min(value).alias(out), F.max(value).alias("_most")).where(F.col(out) == F.col("_most")).drop("_most")


def repaired_lines(raw: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Each line of ``raw`` that the fact load drops, with its ``level_0``, the fact's columns and ``recovered``.

    A store or product code that lost its hyphens is the one known code that reads the same without them. A lost
    customer is the only one on accepted lines with the line's card, a lost card the only one of the line's customer.
    What was filled in never helps to fill another key, and a lost sale stays lost. ``recovered`` says that all five
    keys are there. A card may be on a large part of the lines, and many lines may lack one: these are spread."""
    checks = order_key_checks()
    keep = reduce(lambda a, b: a & b, checks.values())
    accepted = clean_orders(raw)
    quantity = F.when(F.col("product_quantity").between(-32768, 32767), F.col("product_quantity"))
    # Store and product codes keep what they hold, since it leads to the code; other lost keys hold nothing of use.
    keys = {k: F.col(k) if k in ("store_code", "product_code") else F.when(checks[k], F.col(k)) for k in checks}
    lines = raw.where(~keep | keep.isNull()).select(
        "level_0", *[F.lower(c).alias(k) if k.endswith("uuid") else c.alias(k) for k, c in keys.items()],
        quantity.cast("smallint").alias("product_quantity"))
    for dim, key in ((stores, "store_code"), (products, "product_code")):
        codes = only(dim, F.replace(F.col(key), F.lit("-"), F.lit("")), key, key, "_code")
        whole = F.when(F.contains(F.col(key), F.lit("-")), F.col(key)).otherwise(F.col("_code"))
        lines = lines.join(small_side(codes), key, "left").withColumn(key, whole).drop("_code")
    lines = split_join(lines, only(accepted, "card_number", "user_uuid", "card_number", "_user"), "card_number", "left")
    lines = split_join(lines, only(accepted, "user_uuid", "card_number", "user_uuid", "_card"), "user_uuid", "left")
    filled = lines.withColumns({"user_uuid": F.coalesce("user_uuid", "_user"), "card_number": F.coalesce("card_number", "_card")})
    there = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in checks])
    return filled.select("level_0", *STAR_SCHEMAS["orders_table"].names, there.alias("recovered"))
