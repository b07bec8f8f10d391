"""Publish the part of a star that keeps every rule, and put the rest aside with the reasons.

Removal runs from the dimensions to the fact: a dimension row leaves for a value of its own or because another row
has its key, and then every order line leaves that has lost one of its dimension rows. Nothing in the fact can break
a dimension, so one pass is enough. The run's folder has the layout of the full load, with ``_quarantine/<table>``
for each table's removed rows and their ``reasons``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.functions.rules import UUID_HEX
from starfold.operators import cleaning, integrity
from starfold.operators.joins import small_side
from starfold.plans.pipeline import CLEANERS, publish
from starfold.schemas import FOREIGN_KEYS, PRIMARY_KEYS, STAR_SCHEMAS, STAR_SOURCES, UUID_COLUMNS, WIDTHS
from starfold.sources.feeds import read_feed


def value_faults(table: str) -> list[Column]:
    """The reasons, such as ``length:store_code``, that a row's own values give; NULL where all is well."""
    long_ = [F.when(F.length(c) > w, F.lit(f"length:{c}")) for c, w in WIDTHS[table].items()]
    return long_ + [F.when(~F.col(c).rlike(UUID_HEX), F.lit(f"uuid:{c}")) for c in UUID_COLUMNS.get(table, [])]


def with_reasons(rows: DataFrame, faults: list[Column]) -> DataFrame:
    return rows.withColumn("reasons", F.array_compact(F.array(*faults)))


def split_dimension(table: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of a dimension that stay, and those that leave, with ``reasons``.

    Rows are cleaned and judged once. Of rows with one key the least stays, found by a partial aggregate. Only keys that do repeat are looked up again."""
    key = PRIMARY_KEYS[table]
    marked = with_reasons(rows, [*value_faults(table), F.when(F.col(key).isNull(), F.lit(f"primary_key:{key}"))]).checkpoint()
    sound = marked.where(F.size("reasons") == 0).drop("reasons")
    row = F.struct(*[F.col(f.name) for f in STAR_SCHEMAS[table].fields])
    least = sound.groupBy(key).agg(F.min(row).alias("row"), F.count(F.lit(1)).alias("n"))
    repeated = least.where("n > 1").select(F.col(key).alias("_key"), F.col("row").alias("_kept")).checkpoint()
    beaten = (sound.join(small_side(repeated), F.col(key) == F.col("_key")).where(~row.eqNullSafe(F.col("_kept")))
              .drop("_key", "_kept").withColumn("reasons", F.array(F.lit(f"primary_key:{key}"))))
    return least.select("row.*"), marked.where(F.size("reasons") > 0).unionByName(beaten)


def mark_lines(raw_orders: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Fact lines with the ``reasons`` for which they leave, given the dimension rows that stay.

    Lines are cleaned and judged by their values once. The fact is never shuffled whole: its distinct keys are, and those without a dimension row, a few as a rule,
    come back to the lines."""
    lines = with_reasons(cleaning.clean_orders_checked(raw_orders), [
        *value_faults("orders_table"), F.when(~F.col("quantity_fits"), F.lit("type:product_quantity"))]).drop("quantity_fits").checkpoint()
    missing = integrity.foreign_key_violations(lines, integrity.key_counts(dimensions)).select("column_name", "value").checkpoint()
    for column, _ in FOREIGN_KEYS:
        lost = small_side(missing.where(F.col("column_name") == column).select(F.col("value").alias("_lost")))
        lines = (lines.join(lost, F.col(column) == F.col("_lost"), "left")
                 .withColumn("reasons", F.when(F.col("_lost").isNull(), F.col("reasons"))
                             .otherwise(F.array_append("reasons", F.lit(f"foreign_key:{column}")))).drop("_lost"))
    return lines


def publish_conforming_star(spark: SparkSession, feeds_dir: str, root: str) -> DataFrame:
    """Load the feeds, publish what conforms as the star that reports read, and quarantine the rest.

    Returns ``table_name``, ``rows_loaded``, ``rows_published`` and ``rows_quarantined`` per star table. The star
    published before stays current until all of the new one is written."""
    run_id = f"conforming-{uuid.uuid4().hex}"
    run = f"{root}/runs/{run_id}"
    kept: dict[str, DataFrame] = {}

    def put(table: str, stay: DataFrame, leave: DataFrame) -> None:
        stay.write.parquet(f"{run}/{table}")
        leave.write.parquet(f"{run}/_quarantine/{table}")
        kept[table] = spark.read.parquet(f"{run}/{table}")

    for table in PRIMARY_KEYS:
        put(table, *split_dimension(table, CLEANERS[table](read_feed(spark, feeds_dir, STAR_SOURCES[table]))))
    lines = mark_lines(read_feed(spark, feeds_dir, "orders_table"), kept)
    put("orders_table", lines.where(F.size("reasons") == 0).drop("reasons"), lines.where(F.size("reasons") > 0))
    publish(spark, root, run_id)
    counts = [(t, kept[t].count(), spark.read.parquet(f"{run}/_quarantine/{t}").count()) for t in STAR_SOURCES]
    return spark.createDataFrame([(t, a + b, a, b) for t, a, b in counts],
                                 "table_name string, rows_loaded bigint, rows_published bigint, rows_quarantined bigint")
