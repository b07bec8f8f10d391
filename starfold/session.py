"""Spark session settings suited to the star jobs.

All jobs take a ``SparkSession`` from the caller. ``build_session`` is a convenience for local runs and
tests; on a cluster, pass the same settings through ``spark-submit --conf``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing and skew splitting),
# UTC for timestamp arithmetic, and the RocksDB state store so streaming state can grow past memory.
BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

BROADCAST_ROWS_CONF = "spark.starfold.broadcastMaxRows"
DEFAULT_BROADCAST_ROWS = 500_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starfold",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def broadcast_row_limit(spark: SparkSession) -> int:
    """Largest dimension (in rows) that joins may broadcast; set with ``spark.starfold.broadcastMaxRows``."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local-mode session without the setting
    gets a fresh folder of its own, so that tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
    path = tempfile.mkdtemp(prefix="starfold-checkpoints-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir() or path


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared checkpoint root for tables a job writes for itself.

    It lies in the configured folder itself, not in the subfolder that Spark makes there for each session,
    so the next session finds it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}"
