"""Tables written by streaming micro-batches: a keyed one that they update, and one that they append to.

In the keyed table, each batch writes a complete new version ``v=<batch id>`` (the previous version with the batch's keys
replaced by the batch's rows), then appends its id to the ``commits`` log. Readers take the newest
committed version. A replayed batch id reads the version committed before it and rewrites its own
version identically, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedTable:
    def __init__(self, root: str, keys: Sequence[str]):
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def _committed(self, spark: SparkSession, before: int | None = None) -> int | None:
        try:
            log = spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:  # nothing committed yet
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max("version").alias("v")).first()
        return None if row is None or row.v is None else int(row.v)

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def current(self, spark: SparkSession) -> DataFrame | None:
        version = self._committed(spark)
        return None if version is None else spark.read.parquet(self._version_path(version))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Replace the rows of the batch's keys (NULL keys match NULL keys) and commit version ``batch_id``."""
        spark = batch.sparkSession
        previous = self._committed(spark, before=batch_id)
        if previous is None:
            merged = batch
        else:
            held = spark.read.parquet(self._version_path(previous))
            keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in self.keys]).distinct()
            match = reduce(lambda a, b: a & b, [held[k].eqNullSafe(keys[f"_k_{k}"]) for k in self.keys])
            merged = held.join(keys, match, "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(self._version_path(batch_id))
        if self._committed(spark) != batch_id:
            spark.createDataFrame([(batch_id,)], "version bigint").write.mode("append").parquet(f"{self.root}/commits")


def append_once(rows: DataFrame, table: str, batch_id: int) -> None:
    """Append the rows of a batch to the Parquet folder ``table``; a batch that runs again adds nothing twice.

    The batch is first written whole to a folder of its own that readers of the table skip, then its files are moved. A
    batch that was interrupted while they moved goes on with the files that are left."""
    spark = rows.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path
    own = f"{table.rstrip('/')}/_batches/{batch_id:012d}"
    files = path(own).getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path(own, "_SUCCESS")):
        rows.write.mode("overwrite").parquet(own)
    for file in files.listStatus(path(own)):
        name = file.getPath().getName()
        if name.startswith("part-") and not files.exists(path(table, name)) and not files.rename(file.getPath(), path(table, name)):
            raise OSError(f"could not move {name} of batch {batch_id} to {table}")
