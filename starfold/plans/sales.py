"""Revenue of fact lines, aggregated to a dimension's key before that dimension is joined.

Revenue is catalogue price times quantity, summed as exact decimals (NULL terms skipped) and rounded
half away from zero only at the end. A fact line joins every product row with its code, as an inner
join does.

Plan shape: the fact joins the products (broadcast when the catalogue is proven small), then a
partial aggregate collapses the lines to one row per key (store, sale, customer, card) before the
shuffle, so a key that holds a large share of all lines (the web shop) costs no more than any other.
Reports then join that keyed result to the dimension and aggregate again to their own grain. Reports that
need a line's sale time beside another key join single lines instead, and aggregate once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.plans.star import Star

MONEY = "decimal(38,2)"


def money(c: str | Column) -> Column:
    """Round an exact sum half away from zero to 2 places."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(MONEY)


def percentage(part: Column, whole: Column) -> Column:
    """``part`` as a percentage of ``whole``, rounded half away from zero to 2 places; NULL if ``whole`` is 0.

    A decimal quotient is rounded by itself, so rounding it again could go the wrong way. Whole hundredths of
    a percent are counted instead, which is exact."""
    half_up = F.call_function("div", F.abs(part) * 20000 + F.abs(whole), F.nullif(F.abs(whole) * 2, F.lit(0)))
    return (half_up * F.signum(part * 1.0).cast("int") * F.signum(whole * 1.0).cast("int") / F.lit(100).cast("decimal(3,0)")).cast(MONEY)


def priced_by(star: Star, keys: Sequence[str], product_columns: Sequence[str] = (),
              orders: DataFrame | None = None) -> DataFrame:
    """Fact lines aggregated to ``keys`` (+ ``product_columns`` of the product row), with
    ``order_lines``, ``units`` (NULL when every quantity is NULL) and unrounded ``revenue``.

    ``orders`` replaces the star's fact, for reports over a filtered or streamed set of lines.
    """
    keys = list(keys)
    facts = star.orders if orders is None else orders
    lines = facts.select(*dict.fromkeys([*keys, "product_code", "product_quantity"]))
    prods = star.dim("dim_products", "product_code", "product_price", *product_columns)
    if star.is_small("dim_products"):
        priced = lines.join(prods, "product_code")
        return priced.groupBy(*keys, *product_columns).agg(
            F.count(F.lit(1)).alias("order_lines"),
            F.sum("product_quantity").alias("units"),
            F.sum(F.col("product_price") * F.col("product_quantity")).alias("revenue"))
    # A large catalogue: collapse the lines to (keys, product) first, so the join shuffles one row per
    # pair instead of one per line; adaptive execution splits a product that is still skewed.
    grain = list(dict.fromkeys([*keys, "product_code"]))
    per_product = lines.groupBy(*grain).agg(F.count(F.lit(1)).alias("n"), F.sum("product_quantity").alias("q"))
    priced = per_product.join(prods, "product_code")
    return priced.groupBy(*keys, *product_columns).agg(
        F.sum("n").alias("order_lines"),
        F.sum("q").alias("units"),
        F.sum(F.col("product_price") * F.col("q")).alias("revenue"))


def priced_lines(star: Star, keys: Sequence[str]) -> DataFrame:
    """Single fact lines with ``keys`` and the columns of ``priced_by``, for reports that join sale times next.

    A sale has few lines, so grouping them by sale and another key would shuffle the fact without shrinking it."""
    lines = star.orders.select(*keys, "product_code", "product_quantity")
    return lines.join(star.dim("dim_products", "product_code", "product_price"), "product_code").select(
        *keys, F.lit(1).alias("order_lines"), F.col("product_quantity").alias("units"),
        (F.col("product_price") * F.col("product_quantity")).alias("revenue"))


def rollup(df: DataFrame, keys: Sequence[str | Column], extra: Sequence[Column] = ()) -> DataFrame:
    """Re-aggregate keyed sales to coarser ``keys``."""
    return df.groupBy(*keys).agg(
        F.sum("order_lines").alias("order_lines"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        *extra)


def with_dimension(keyed: DataFrame, star: Star, name: str, key: str, columns: Sequence[str],
                   dim: DataFrame | None = None) -> DataFrame:
    """Join keyed sales to every row of dimension ``name`` with the same key.

    ``dim`` replaces the star's dimension (for example a filtered one); it is broadcast only when the
    star's dimension is proven small, since filtering never adds rows.
    """
    cols = [key, *[c for c in columns if c != key]]
    if dim is None:
        return keyed.join(star.dim(name, *cols), key)
    side = dim.select(*cols)
    return keyed.join(F.broadcast(side) if star.is_small(name) else side, key)
