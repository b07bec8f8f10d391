"""The full load: extract, clean, check and publish the star, repeatably.

Layout under a warehouse root::

    runs/<run_id>/<star table>/     one Parquet folder per star table
    runs/<run_id>/_violations/      what conform_star found for that run
    runs/<run_id>/_quarantine/      order lines the fact load rejected, with reasons
    published/                      one row per publication: run_id, published_at

``run_id`` is a fingerprint of the input files (paths, sizes, modification times), so a rerun on the
same input, also after a stop part-way, rewrites the same run folder with the same rows. A run is
published only when it has no violations; otherwise the previous publication stays current. Readers
take the latest publication.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.operators import cleaning, integrity
from starfold.plans.quality import rejected_order_lines
from starfold.plans.star import Star, star_from_tables
from starfold.schemas import RAW_SCHEMAS, STAR_SOURCES
from starfold.session import scratch_dir
from starfold.sources import jdbc
from starfold.sources.catalog import list_base_tables, require_table
from starfold.sources.feeds import read_feed
from starfold.sources.sinks import write_table

CLEANERS = {
    "dim_users": cleaning.clean_users,
    "dim_card_details": cleaning.clean_cards,
    "dim_store_details": cleaning.clean_stores,
    "dim_products": cleaning.clean_products,
    "dim_date_times": cleaning.clean_sale_times,
    "orders_table": cleaning.clean_orders,
}

# Database tables routed through a cleaner; every other catalog table is ignored.
ROUTES = {"legacy_users": "dim_users", "orders_table": "orders_table"}

WAREHOUSE_CONF = "spark.starfold.warehouse"


def warehouse_root(spark: SparkSession) -> str:
    """Where loads write: ``spark.starfold.warehouse``, else a folder under the shared checkpoint root."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return root.rstrip("/") if root else scratch_dir(spark, "warehouse")


def input_fingerprint(spark: SparkSession, feeds_dir: str, feeds: list[str]) -> str:
    """A short hash of the input files' paths, sizes and modification times.

    Reads file metadata only, and combines per-file hashes with an order-independent sum in a partial
    aggregate, so a feed of many files is never listed on the driver."""
    paths = [f"{feeds_dir.rstrip('/')}/{f}.parquet" for f in feeds]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    per_file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    row = files.agg(F.sum(per_file).alias("h"), F.count(F.lit(1)).alias("n")).first()
    return hashlib.sha256(f"{row.h}:{row.n}".encode()).hexdigest()[:16]


def read_source_table(spark: SparkSession, feeds_dir: str, name: str, listed: list[str]) -> DataFrame:
    """A raw table of the source, which must be in its catalog listing."""
    require_table(listed, name)
    return read_feed(spark, feeds_dir, name)


def ingest_catalog(spark: SparkSession, feeds_dir: str, target_dir: str) -> DataFrame:
    """List the source's base tables and write each routed one through its cleaner to ``target_dir``.

    Returns one row per routed table: ``source_table``, ``target_table``, ``rows_read`` and
    ``rows_written`` (read back from what was written).
    """
    listed = sorted(r.table_name for r in list_base_tables(spark, feeds_dir).collect())
    rows = []
    for source in listed:
        target = ROUTES.get(source)
        if target is None:
            continue
        raw = read_source_table(spark, feeds_dir, source, listed)
        path = f"{target_dir.rstrip('/')}/{target}"
        write_table(CLEANERS[target](raw), path)
        rows.append((source, target, raw.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "source_table string, target_table string, rows_read bigint, rows_written bigint")


def ingest_database(spark: SparkSession, url: str, target_dir: str, properties: dict[str, str] | None = None,
                    catalog_query: str = jdbc.INFORMATION_SCHEMA_TABLES, partition_column: str = "index",
                    num_partitions: int = 8) -> DataFrame:
    """``ingest_catalog`` for a live database: list its base tables over JDBC, read each routed table in
    parallel ranges of ``partition_column``, clean it and write it under ``target_dir``."""
    listed = sorted(r.table_name for r in jdbc.list_tables(spark, url, catalog_query, properties).collect())
    by_lower = {name.lower(): name for name in listed}
    rows = []
    for source in sorted(ROUTES):
        if source not in by_lower:
            continue
        raw = jdbc.read_table(spark, url, by_lower[source], properties, partition_column, num_partitions)
        raw = raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[source].fields])
        path = f"{target_dir.rstrip('/')}/{ROUTES[source]}"
        write_table(CLEANERS[ROUTES[source]](raw), path)
        rows.append((source, ROUTES[source], raw.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "source_table string, target_table string, rows_read bigint, rows_written bigint")


def read_database_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                        catalog_query: str = jdbc.INFORMATION_SCHEMA_TABLES) -> DataFrame:
    """A table of the source database, which must be in its catalog (compared without case)."""
    listed = {r.table_name.lower(): r.table_name for r in jdbc.list_tables(spark, url, catalog_query, properties).collect()}
    require_table(list(listed), name.lower())
    return jdbc.read_table(spark, url, listed[name.lower()], properties)


def conform_star(star: Star, raw_orders: DataFrame | None = None) -> DataFrame:
    """Violations of the star; ``raw_orders`` adds the quantity range check on kept lines."""
    quantities = None
    if raw_orders is not None:
        keep = None
        for check in cleaning.order_key_checks().values():
            keep = check if keep is None else keep & check
        quantities = raw_orders.where(keep).select("product_quantity")
    return integrity.violations(star.tables(), quantities)


def latest_publication(spark: SparkSession, root: str) -> str | None:
    """The run id readers should use, or None when nothing was published yet."""
    try:
        pubs = spark.read.parquet(f"{root}/published")
    except AnalysisException:  # nothing published yet
        return None
    latest = pubs.orderBy(F.desc("published_at"), F.desc("run_id")).select("run_id").limit(1).collect()
    return latest[0].run_id if latest else None


def publish(spark: SparkSession, root: str, run_id: str) -> None:
    """Make a run, complete in its folder, the star that readers take."""
    stamp = spark.createDataFrame([(run_id,)], "run_id string").withColumn("published_at", F.current_timestamp())
    stamp.write.mode("append").parquet(f"{root}/published")


def published_star(spark: SparkSession, root: str) -> Star:
    run_id = latest_publication(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no star has been published under {root}")
    return star_from_tables(spark, f"{root}/runs/{run_id}")


def run_full_load(spark: SparkSession, feeds_dir: str, root: str) -> DataFrame:
    """Load all six star tables into a new run folder, check them, and publish them if they are clean.

    Each run writes where no other has, so one that stops or finds violations leaves the published star as
    it was."""
    feeds = list(RAW_SCHEMAS)
    content = input_fingerprint(spark, feeds_dir, feeds)
    run_id = f"{content}-{uuid.uuid4().hex}"
    run_dir = f"{root}/runs/{run_id}"
    ingest_catalog(spark, feeds_dir, run_dir)
    for table, feed in STAR_SOURCES.items():
        if feed in ROUTES:
            continue
        write_table(CLEANERS[table](read_feed(spark, feeds_dir, feed)), f"{run_dir}/{table}")
    raw_orders = read_feed(spark, feeds_dir, "orders_table")
    write_table(rejected_order_lines(raw_orders), f"{run_dir}/_quarantine")
    star = star_from_tables(spark, run_dir)
    write_table(conform_star(star, raw_orders), f"{run_dir}/_violations")
    clean = spark.read.parquet(f"{run_dir}/_violations").limit(1).count() == 0
    if clean and not (latest_publication(spark, root) or "").startswith(content):
        publish(spark, root, run_id)
    counts = [(t, star.tables()[t].count()) for t in STAR_SOURCES]
    return (spark.createDataFrame(counts, "table_name string, rows bigint")
            .withColumn("published", F.lit(clean)))


# Tables bucketed on the key of their largest join: the fact and the sale-time dimension both grow with
# the number of sales, so bucketing both on date_uuid lets the join and the per-sale aggregate run
# without shuffling either side.
BUCKET_KEYS = {"orders_table": "date_uuid", "dim_date_times": "date_uuid"}


def publish_to_catalog(star: Star, database: str, location: str, buckets: int) -> None:
    """Write the star as catalog tables of ``database`` at ``location``, the fact and sale times bucketed
    (and sorted) on ``date_uuid`` into ``buckets`` buckets."""
    spark = star.orders.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in star.tables().items():
        writer = df.write.mode("overwrite").option("path", f"{location.rstrip('/')}/{name}")
        if name in BUCKET_KEYS:
            writer = writer.bucketBy(buckets, BUCKET_KEYS[name]).sortBy(BUCKET_KEYS[name])
        writer.format("parquet").saveAsTable(f"{database}.{name}")


def star_from_catalog(spark: SparkSession, database: str) -> Star:
    """The star published by ``publish_to_catalog``; bucketed tables keep their bucketing when read."""
    def read(name: str):
        return lambda: spark.table(f"{database}.{name}")

    return Star(loaders={name: read(name) for name in Star.NAMES},
                bound_loaders={name: read(name) for name in ("dim_products", "dim_store_details")})
