"""Table sinks. Every write replaces the target's earlier contents, so a rerun is repeatable."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    out = df.coalesce(partitions) if partitions else df
    out.write.mode("overwrite").parquet(path)
    return path


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000) -> None:
    """Create or replace ``table`` in a database from ``df`` (each task writes its partition)."""
    (df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "false")
       .jdbc(url, table, properties=properties or {}))


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> str:
    """Write ``df`` as Parquet partitioned by ``columns``, replacing only the partitions present in ``df``
    (dynamic partition overwrite), so a day's or a year's rerun leaves the others untouched."""
    (df.repartition(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns).parquet(path))
    return path
