"""The catalog of a folder of extracts: its base tables are the ``<name>.parquet`` entries, each a
single file or a folder of part files.

The listing reads only file metadata (the binary-file source skips file contents when the content
column is not selected). A database source lists its catalog with ``starfold.sources.jdbc.list_tables``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_base_tables(spark: SparkSession, folder: str) -> DataFrame:
    """One row per base table of ``folder``: ``table_name`` and ``location``."""
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.parquet").select("path")
    # The first path segment named <table>.parquet, whether it is the file or the folder of its parts.
    name = F.regexp_extract("path", r"/([^/]+)\.parquet(/.*)?$", 1)
    location = F.regexp_extract("path", r"^(.*?/[^/]+\.parquet)(/.*)?$", 1)
    return files.select(name.alias("table_name"), location.alias("location")).distinct()


def require_table(tables: list[str], name: str) -> None:
    """Reading a table that is not in the catalog is an error, never an empty result."""
    if name not in tables:
        raise KeyError(f"table {name!r} is not in the source catalog ({len(tables)} tables listed)")
