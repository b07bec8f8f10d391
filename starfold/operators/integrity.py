"""Integrity checks of a cleaned star: widths, uuid format, integer range, primary and foreign keys.

Each check returns violation rows ``(table_name, column_name, rule, value, rows)`` where ``value`` is
the offending value as text (NULL for a NULL key) and ``rows`` the number of rows carrying it. An
empty result means the star can be published.

Every check is an aggregate, so its shuffle carries one row per distinct value per task: a value held
by a third of all rows costs the same as any other. The foreign-key check stacks the five fact keys
into one ``(column, value)`` column pair and aggregates once, then anti-joins all five dimensions'
keys in a single join instead of scanning the fact five times.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions.rules import UUID_HEX
from starfold.schemas import FOREIGN_KEYS, PRIMARY_KEYS, UUID_COLUMNS, WIDTHS

VIOLATION_COLUMNS = ["table_name", "column_name", "rule", "value", "rows"]


def _stacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (input row, column): ``column_name`` and the ``value`` as text."""
    items = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*items)).alias("s")).select("s.*")


def _count(df: DataFrame, table: str, rule: str) -> DataFrame:
    return (df.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", F.lit(rule).alias("rule"), "value", "rows"))


def value_violations(table: str, df: DataFrame) -> DataFrame | None:
    """Width and uuid-format violations of one table, from a single stacked pass over it."""
    widths = WIDTHS.get(table, {})
    uuids = UUID_COLUMNS.get(table, [])
    if not widths and not uuids:
        return None
    items = []
    for c, w in widths.items():
        items.append(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                              F.lit("length").alias("rule"), (F.length(c) > w).alias("bad")))
    for c in uuids:
        bad = F.col(c).isNotNull() & ~F.col(c).rlike(UUID_HEX)
        items.append(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                              F.lit("uuid").alias("rule"), bad.alias("bad")))
    stacked = df.select(F.explode(F.array(*items)).alias("s")).select("s.*").where("bad")
    return (stacked.groupBy("column_name", "rule", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "rule", "value", "rows"))


def key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per primary-key value of every dimension, tagged with the fact column that references it."""
    fact_column = {dim: col for col, dim in FOREIGN_KEYS}
    return reduce(DataFrame.unionByName, [
        tables[dim].groupBy(F.col(key).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(dim).alias("table_name"), F.lit(key).alias("key_column"),
                F.lit(fact_column[dim]).alias("column_name"), "value", "rows")
        for dim, key in PRIMARY_KEYS.items()])


def primary_key_violations(counts: DataFrame) -> DataFrame:
    bad = counts.where(F.col("value").isNull() | (F.col("rows") > 1))
    return bad.select("table_name", F.col("key_column").alias("column_name"), F.lit("primary_key").alias("rule"),
                      "value", "rows")


def foreign_key_violations(fact: DataFrame, counts: DataFrame) -> DataFrame:
    fact_cols = [c for c, _ in FOREIGN_KEYS]
    used = (_stacked(fact, fact_cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    orphans = used.join(counts.select("column_name", "value"), ["column_name", "value"], "left_anti")
    return orphans.select(F.lit("orders_table").alias("table_name"), "column_name",
                          F.lit("foreign_key").alias("rule"), "value", "rows")


def quantity_type_violations(raw_quantities: DataFrame) -> DataFrame:
    """Raw quantities of kept fact lines that do not fit a smallint (the load turns them into NULL)."""
    q = F.col("product_quantity")
    bad = raw_quantities.where(q.isNotNull() & ~q.between(-32768, 32767))
    stacked = bad.select(F.lit("product_quantity").alias("column_name"), q.cast("string").alias("value"))
    return _count(stacked, "orders_table", "type")


def violations(tables: dict[str, DataFrame], raw_quantities: DataFrame | None = None) -> DataFrame:
    """All violations of the star ``tables`` (keyed by star table name)."""
    counts = key_counts(tables)
    parts = [v for t, df in tables.items() if (v := value_violations(t, df)) is not None]
    parts += [primary_key_violations(counts), foreign_key_violations(tables["orders_table"], counts)]
    if raw_quantities is not None:
        parts.append(quantity_type_violations(raw_quantities))
    return reduce(DataFrame.unionByName, parts).select(
        *VIOLATION_COLUMNS[:-1], F.col("rows").cast("bigint").alias("rows"))
