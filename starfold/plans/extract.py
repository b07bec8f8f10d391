"""Extract every raw feed from its source system into a feeds folder, once.

Each source is read with Spark and written to ``<feeds_dir>/<feed>.parquet`` with the feed's fixed raw
schema, replacing the previous extract. Loads and reports then read the folder, never the sources, so
a retried task cannot call a source twice into different results, and a load can be rerun without
touching the sources again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.schemas import RAW_SCHEMAS
from starfold.sources import documents, files, jdbc, rest
from starfold.sources.catalog import require_table
from starfold.sources.sinks import write_table

# Database tables that hold raw feeds, by feed name.
DATABASE_FEEDS = ("legacy_users", "orders_table")


@dataclass
class FeedSources:
    """Where each raw feed comes from. Unset sources are skipped."""

    database_url: str | None = None
    database_properties: dict[str, str] = field(default_factory=dict)
    catalog_query: str = jdbc.INFORMATION_SCHEMA_TABLES
    database_partitions: int = 8
    card_documents: str | None = None
    card_extractor: documents.Extractor | None = None
    store_count: int | None = None
    store_fetch: rest.Fetch | None = None
    store_fetch_partitions: int = 8
    store_fetch_attempts: int = 3
    products_csv: str | None = None
    sale_times_json: str | None = None
    sale_times_by_column: bool = False


def _conform(df: DataFrame, feed: str) -> DataFrame:
    """Select the feed's raw columns by name (case-insensitively) with their raw types."""
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) if f.name.lower() in by_lower
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[feed].fields])


def extract_feeds(spark: SparkSession, sources: FeedSources, feeds_dir: str) -> dict[str, str]:
    """Write every configured source to its raw feed under ``feeds_dir``; returns feed -> path."""
    out = {}

    def save(feed: str, df: DataFrame) -> None:
        out[feed] = write_table(_conform(df, feed), f"{feeds_dir.rstrip('/')}/{feed}.parquet")

    if sources.database_url:
        listed = {r.table_name.lower(): r.table_name for r in
                  jdbc.list_tables(spark, sources.database_url, sources.catalog_query,
                                   sources.database_properties).collect()}
        for feed in DATABASE_FEEDS:
            require_table(list(listed), feed)
            save(feed, jdbc.read_table(spark, sources.database_url, listed[feed], sources.database_properties,
                                       "index", sources.database_partitions))
    if sources.card_documents and sources.card_extractor:
        save("card_details", documents.scan_document_tables(spark, sources.card_documents, sources.card_extractor))
    if sources.store_count is not None and sources.store_fetch:
        save("store_responses", rest.fetch_all(spark, sources.store_count, sources.store_fetch,
                                               sources.store_fetch_partitions, sources.store_fetch_attempts))
    if sources.products_csv:
        save("product_rows", files.read_csv_feed(spark, sources.products_csv, RAW_SCHEMAS["product_rows"]))
    if sources.sale_times_json:
        reader = files.read_json_columns if sources.sale_times_by_column else files.read_json_records
        save("date_details", reader(spark, sources.sale_times_json, RAW_SCHEMAS["date_details"]))
    return out
