"""Read the raw feeds from a folder of Parquet extracts, one ``<name>.parquet`` per feed.

Every read enforces the feed's raw schema, so a drifted extract fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.schemas import RAW_SCHEMAS


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark can read is a folder."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(location) and files.getFileStatus(location).isDirectory()


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed with its declared schema."""
    if name not in RAW_SCHEMAS:
        raise KeyError(f"unknown feed {name!r}; known feeds: {sorted(RAW_SCHEMAS)}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(feed_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any table of the folder, with the schema stored in its files."""
    return spark.read.parquet(feed_path(folder, name))
