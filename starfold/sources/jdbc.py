"""Database sources: catalog listing and parallel table reads over JDBC.

A table read is split into ``num_partitions`` ranges of a numeric column, so each task reads one range
over its own connection; the bounds come from one ``MIN``/``MAX`` query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Base tables of a PostgreSQL-style catalog; pass another query for other databases.
INFORMATION_SCHEMA_TABLES = ("SELECT table_name FROM information_schema.tables "
                             "WHERE table_schema = 'public' AND table_type = 'BASE TABLE'")


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def list_tables(spark: SparkSession, url: str, catalog_query: str = INFORMATION_SCHEMA_TABLES,
                properties: dict[str, str] | None = None) -> DataFrame:
    """The database's base tables as one ``table_name`` column."""
    df = _reader(spark, url, properties).option("query", catalog_query).load()
    return df.select(df.columns[0]).withColumnRenamed(df.columns[0], "table_name")


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict[str, str] | None = None) -> tuple[int | None, int | None]:
    row = (_reader(spark, url, properties)
           .option("query", f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}').load().first())
    return (None, None) if row is None else (row[0], row[1])


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """A whole table; with ``partition_column`` (numeric) it is read in ``num_partitions`` parallel ranges."""
    reader = _reader(spark, url, properties).option("dbtable", table).option("fetchsize", fetch_size)
    if partition_column:
        lo, hi = column_bounds(spark, url, table, partition_column, properties)
        if lo is not None:
            reader = (reader.option("partitionColumn", f'"{partition_column}"').option("lowerBound", int(lo))
                      .option("upperBound", int(hi) + 1).option("numPartitions", num_partitions))
    return reader.load()
