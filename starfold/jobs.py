"""Jobs: one function per report or load, taking ``(spark, feeds_dir)``.

``feeds_dir`` is a folder holding the raw feeds as ``<feed>.parquet``. Each job cleans the feeds it
needs into star tables. Reports return lazy DataFrames (only the small row-count probes behind a
broadcast decision run when the plan is built). Jobs that write (``ingest_catalog``, ``run_full_load``,
the ``stream_*`` jobs) or fit (clusters, models) do that work when called and return what they wrote or
computed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from starfold.operators.cleaning import clean_staff_history, parse_store_bodies
from starfold.plans import (
    analytics, answers, baskets, conforming, estimates, marts, models, pipeline, profiles, quality, recommendations, repairs,
    reports, snapshots, towns,
)
from starfold.plans.sales import money
from starfold.plans.star import star_from_feeds
from starfold.plans.warehouse import Warehouse
from starfold.schemas import RAW_SCHEMAS, STAR_SOURCES
from starfold.sources.feeds import read_feed, read_table
from starfold.streaming import jobs as streams
from starfold.streaming.tables import KeyedTable


# Loads: one star table each, written to the warehouse in place of its earlier contents and returned from there.

def _load(spark: SparkSession, feeds_dir: str, table: str) -> DataFrame:
    rows = pipeline.CLEANERS[table](read_feed(spark, feeds_dir, STAR_SOURCES[table]))
    return Warehouse(spark, pipeline.warehouse_root(spark)).write(table, rows)


def load_dim_users(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Legacy user extract cleaned into the users dimension."""
    return _load(spark, feeds_dir, "dim_users")


def load_dim_card_details(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Card rows extracted from document pages cleaned into the card dimension."""
    return _load(spark, feeds_dir, "dim_card_details")


def load_dim_store_details(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Latest successful store API responses parsed and cleaned into the store dimension."""
    return _load(spark, feeds_dir, "dim_store_details")


def load_dim_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Catalogue rows cleaned into the product dimension, weights in kg with weight classes."""
    return _load(spark, feeds_dir, "dim_products")


def load_orders_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order-line extract cleaned into the fact table."""
    return _load(spark, feeds_dir, "orders_table")


def load_dim_date_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sale-time records cleaned into the date-time dimension, one row per sale."""
    return _load(spark, feeds_dir, "dim_date_times")


# The business questions.

def stores_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores with an address per country code, most first."""
    return reports.stores_by_country(star_from_feeds(spark, feeds_dir).stores)


def top_localities(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The seven localities with the most stores."""
    return reports.top_localities(star_from_feeds(spark, feeds_dir).stores)


def top_sales_months(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The six calendar months with the highest revenue, all years pooled."""
    s = star_from_feeds(spark, feeds_dir)
    return reports.top_sales_months(s)


def sales_by_channel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines and units through the web shop against all other stores."""
    s = star_from_feeds(spark, feeds_dir)
    return reports.sales_by_channel(s)


def sales_share_by_store_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per store type and its percentage of the total."""
    s = star_from_feeds(spark, feeds_dir)
    return reports.sales_share_by_store_type(s)


def top_year_months(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten highest-revenue (year, month) pairs."""
    s = star_from_feeds(spark, feeds_dir)
    return reports.top_year_months(s)


def staff_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total staff per country over all stores."""
    return reports.staff_by_country(star_from_feeds(spark, feeds_dir).stores)


def country_sales_by_store_type(spark: SparkSession, feeds_dir: str, country: str = "DE") -> DataFrame:
    """Revenue per store type within one country (default DE), lowest first."""
    s = star_from_feeds(spark, feeds_dir)
    return reports.country_sales_by_store_type(s, country)


def sales_velocity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five years with the longest mean time between consecutive sales."""
    return reports.sales_velocity(star_from_feeds(spark, feeds_dir).date_times)


def best_month_per_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The highest-revenue month within each year."""
    s = star_from_feeds(spark, feeds_dir)
    return reports.best_month_per_year(s)


# Checks, accounting and publication.

def _raw_feeds(spark: SparkSession, feeds_dir: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, feeds_dir, name) for name in RAW_SCHEMAS}


def _loads(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {feed: pipeline.CLEANERS[table](raw[feed]) for table, feed in STAR_SOURCES.items()}


def conform_star(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Width, uuid, integer range, primary-key and foreign-key violations of the cleaned star."""
    return pipeline.conform_star(star_from_feeds(spark, feeds_dir), read_feed(spark, feeds_dir, "orders_table"))


def feed_row_accounting(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows read, kept and dropped for each raw feed by its load."""
    raw = _raw_feeds(spark, feeds_dir)
    return quality.feed_row_accounting(raw, _loads(raw))


def duplicate_feed_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Repeated rows in each raw feed, ignoring source row numbers."""
    return quality.duplicate_feed_rows(_raw_feeds(spark, feeds_dir))


def rejected_order_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines the fact load drops, with the reasons, written to a quarantine table."""
    rejected = quality.rejected_order_lines(read_feed(spark, feeds_dir, "orders_table"))
    return Warehouse(spark, pipeline.warehouse_root(spark)).write("rejected_order_lines", rejected)


def unfetched_store_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store ids that never returned a successful response."""
    return quality.unfetched_store_ids(read_feed(spark, feeds_dir, "store_responses"))


def card_page_inventory(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Data rows and repeated header rows per extracted document page."""
    return quality.card_page_inventory(read_feed(spark, feeds_dir, "card_details"))


def phone_number_compat(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """User phone numbers as kept text beside their integer form."""
    return quality.phone_number_compat(star_from_feeds(spark, feeds_dir).users)


def weight_normalization_compat(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product weights by the corrected rule beside the legacy rule, row by row."""
    return quality.weight_normalization_compat(read_feed(spark, feeds_dir, "product_rows"))


def next_sale_gap(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """For every sale, the next sale overall and the gap to it."""
    return quality.next_sale_gap(star_from_feeds(spark, feeds_dir).date_times)


def busiest_sale_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten calendar dates with the most sales."""
    return quality.busiest_sale_days(star_from_feeds(spark, feeds_dir).date_times)


def ingest_catalog(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Route the catalog's user and order tables through their cleaners into the warehouse."""
    return pipeline.ingest_catalog(spark, feeds_dir, pipeline.warehouse_root(spark) + "/ingest")


def run_full_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Extract, clean, check and publish the whole star into the warehouse."""
    return pipeline.run_full_load(spark, feeds_dir, pipeline.warehouse_root(spark))


def publish_conforming_star(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Publish the part of the star that keeps every rule and quarantine the rest with reasons."""
    return conforming.publish_conforming_star(spark, feeds_dir, pipeline.warehouse_root(spark))


def answer_business_questions(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load the six star tables, then answer the nine standing questions from them."""
    for table in STAR_SOURCES:
        _load(spark, feeds_dir, table)
    return answers_from_warehouse(spark)


def answers_from_warehouse(spark: SparkSession) -> DataFrame:
    """The nine standing questions, answered from the tables that any earlier session loaded."""
    return answers.business_answers(Warehouse(spark, pipeline.warehouse_root(spark)).star())


# Extended analytics: each cleans the feeds into a star and runs one report over it.

def revenue_by_store(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines, units and revenue per store row."""
    return analytics.revenue_by_store(star_from_feeds(spark, feeds_dir))


def revenue_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, units, revenue and share of revenue per category, largest first."""
    return analytics.revenue_by_category(star_from_feeds(spark, feeds_dir))


def revenue_by_weight_class(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, units, revenue and shipped kg per weight class."""
    return analytics.revenue_by_weight_class(star_from_feeds(spark, feeds_dir))


def revenue_by_country_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines and revenue per store country and sale year."""
    return analytics.revenue_by_country_year(star_from_feeds(spark, feeds_dir))


def monthly_revenue_running_total(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per (year, month) and the year-to-date total (one window per year: at most a few months)."""
    return analytics.monthly_revenue_running_total(star_from_feeds(spark, feeds_dir))


def month_over_month_growth(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per calendar month against the calendar month before it."""
    return analytics.month_over_month_growth(star_from_feeds(spark, feeds_dir))


def top_products_by_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ``k`` products with the highest revenue."""
    return analytics.top_products_by_revenue(star_from_feeds(spark, feeds_dir))


def top_products_per_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ``k`` best-selling products of every category, ties kept."""
    return analytics.top_products_per_category(star_from_feeds(spark, feeds_dir))


def store_rank_in_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every store ranked by revenue within its country."""
    return analytics.store_rank_in_country(star_from_feeds(spark, feeds_dir))


def revenue_per_staff(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per staff member for every staffed store."""
    return analytics.revenue_per_staff(star_from_feeds(spark, feeds_dir))


def sales_by_time_period(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, units and revenue per recorded time-of-day period."""
    return analytics.sales_by_time_period(star_from_feeds(spark, feeds_dir))


def sales_by_hour(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines and revenue per hour of the day."""
    return analytics.sales_by_hour(star_from_feeds(spark, feeds_dir))


def sales_by_weekday(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines and revenue per weekday of the sale date, 1 = Monday to 7 = Sunday."""
    return analytics.sales_by_weekday(star_from_feeds(spark, feeds_dir))


def customer_spend_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per customer of the fact: lines, units, revenue and first and last purchase."""
    return analytics.customer_spend_summary(star_from_feeds(spark, feeds_dir))


def customer_revenue_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers, lines and revenue per customer country code."""
    return analytics.customer_revenue_by_country(star_from_feeds(spark, feeds_dir))


def card_provider_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cards used, lines and revenue per card provider, largest first."""
    return analytics.card_provider_revenue(star_from_feeds(spark, feeds_dir))


def removed_product_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales of removed against still-available products, per category."""
    return analytics.removed_product_sales(star_from_feeds(spark, feeds_dir))


def store_opening_cohort_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores with sales, lines and revenue per store opening year."""
    return analytics.store_opening_cohort_revenue(star_from_feeds(spark, feeds_dir))


def top_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ``k`` customers with the highest revenue."""
    return analytics.top_customers(star_from_feeds(spark, feeds_dir))


def web_vs_offline_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The web shop against all other stores, per sale year."""
    return analytics.web_vs_offline_by_year(star_from_feeds(spark, feeds_dir))


def customer_purchase_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per customer: purchases and the mean time between consecutive purchases."""
    return analytics.customer_purchase_gaps(star_from_feeds(spark, feeds_dir))


def store_sales_velocity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per store: sales, first and last sale, and the mean time between consecutive sales."""
    return analytics.store_sales_velocity(star_from_feeds(spark, feeds_dir))


def customer_rfm_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer with scores 1-5 by strict rank share."""
    return analytics.customer_rfm_scores(star_from_feeds(spark, feeds_dir))


def join_cohort_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Active customers and lines per join-year cohort and sale year, with each cohort's size."""
    return analytics.join_cohort_activity(star_from_feeds(spark, feeds_dir))


def product_revenue_pareto(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products by revenue with their rank and cumulative share of all revenue."""
    return analytics.product_revenue_pareto(star_from_feeds(spark, feeds_dir))


def sales_on_expired_cards(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cards used after the last day of their expiry month: lines and the first such sale date."""
    return analytics.sales_on_expired_cards(star_from_feeds(spark, feeds_dir))


def customer_age_band_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers, lines and revenue per customer age band at the time of purchase."""
    return analytics.customer_age_band_revenue(star_from_feeds(spark, feeds_dir))


# Marts.

def build_sales_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every order line with its customer, card, store, product and sale time, written to the warehouse."""
    return Warehouse(spark, pipeline.warehouse_root(spark)).write("sales_mart", marts.sales_mart(star_from_feeds(spark, feeds_dir)))


def sales_cube(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, customers and revenue at every level of year, country, store type and category."""
    return marts.sales_cube(star_from_feeds(spark, feeds_dir))


def card_impossible_travel(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Cards used at two stores too far apart for the time between the purchases."""
    return marts.impossible_travel(star_from_feeds(spark, feeds_dir))


# Estimates, models and clusters.

def approx_distinct_customers_per_store(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated number of distinct customers per store."""
    return estimates.approx_distinct_customers_per_store(star_from_feeds(spark, feeds_dir))


def approx_quantity_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of quantity per store type."""
    return estimates.approx_quantity_quantiles(star_from_feeds(spark, feeds_dir))


def approx_heavy_hitter_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Products that each take at least one percent of all order lines."""
    return estimates.approx_heavy_hitter_products(star_from_feeds(spark, feeds_dir))


def approx_distinct_users_per_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct buying customers per year and month."""
    return estimates.approx_distinct_users_per_month(star_from_feeds(spark, feeds_dir))


def user_identity_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Users that share an email address or phone number grouped into one identity."""
    return estimates.user_identity_clusters(star_from_feeds(spark, feeds_dir).users)


def price_weight_regression(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per category, the least-squares line of product price on product weight."""
    return models.price_weight_regression(load_dim_products(spark, feeds_dir))


def monthly_revenue_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Next months' revenue per store type from a linear trend over the monthly history."""
    return models.monthly_revenue_forecast(star_from_feeds(spark, feeds_dir))


def store_location_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stores grouped into regional clusters by latitude and longitude."""
    return models.store_location_clusters(star_from_feeds(spark, feeds_dir).stores)


def customer_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers segmented by recency, frequency and spend."""
    return models.customer_segments(star_from_feeds(spark, feeds_dir))


def store_type_imputation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """A predicted store type for stores whose recorded type was rejected."""
    return models.store_type_imputation(star_from_feeds(spark, feeds_dir))


def sales_velocity_reference_order(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales velocity with sales ordered by year, month and day as text, as the legacy query asked it."""
    return reports.sales_velocity_reference_order(star_from_feeds(spark, feeds_dir).date_times)


# Streams: each runs over the feed files available now, then reads what the stream wrote. Output and
# checkpoint live under the warehouse, keyed by the feed folder, so running a job again resumes from
# its checkpoint and adds nothing twice.

def _stream_dirs(spark: SparkSession, name: str, feeds_dir: str, table: str) -> tuple[str, str]:
    key = hashlib.sha1(feeds_dir.rstrip("/").encode()).hexdigest()[:12]
    base = f"{pipeline.warehouse_root(spark)}/streams/{name}/{key}"
    return f"{base}/{table}", f"{base}/checkpoint"


def stream_orders_to_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines cleaned as they arrive and appended to the fact, exactly once."""
    table, checkpoint = _stream_dirs(spark, "orders_to_fact", feeds_dir, "orders_table")
    streams.orders_to_fact(streams.feed_stream(spark, feeds_dir, "orders_table"), table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def stream_sale_times_dedup(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sale-time records cleaned as they arrive, each distinct row appended once."""
    table, checkpoint = _stream_dirs(spark, "sale_times_dedup", feeds_dir, "dim_date_times")
    streams.sale_times_dedup(streams.feed_stream(spark, feeds_dir, "date_details"), table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def stream_timed_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines paired with their sale times while both stream in; lines still waiting are listed in the warehouse
    table ``lines_awaiting_sale_time``."""
    table, checkpoint = _stream_dirs(spark, "paired_sales", feeds_dir, "timed_sales")
    lines = streams.feed_stream(spark, feeds_dir, "orders_table")
    streams.timed_sales(lines, streams.feed_stream(spark, feeds_dir, "date_details"), table, checkpoint).awaitTermination()
    pairs = spark.read.parquet(table)
    waiting = stream_orders_to_fact(spark, feeds_dir).join(pairs.select("date_uuid"), "date_uuid", "left_anti")
    Warehouse(spark, pipeline.warehouse_root(spark)).write("lines_awaiting_sale_time", waiting)
    return pairs


def stream_store_upserts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The store dimension kept current from each store's latest successful response as they arrive."""
    table, checkpoint = _stream_dirs(spark, "store_upserts", feeds_dir, "dim_store_details")
    held = KeyedTable(table, ["store_id"])
    streams.store_upserts(streams.feed_stream(spark, feeds_dir, "store_responses"), held, checkpoint).awaitTermination()
    current = held.current(spark)
    if current is None:  # no successful response has arrived yet
        current = spark.createDataFrame([], "store_id bigint, fetched_at timestamp_ntz, body string")
    return streams.stores_from_upserts(current)


def stream_revenue_by_store_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running order lines and revenue per store type while order lines stream in."""
    table, checkpoint = _stream_dirs(spark, "revenue_by_store_type", feeds_dir, "revenue_by_store_type")
    totals = KeyedTable(table, ["store_type"])
    star = star_from_feeds(spark, feeds_dir)
    streams.revenue_by_store_type(streams.feed_stream(spark, feeds_dir, "orders_table"), star, totals,
                                  checkpoint).awaitTermination()
    current = totals.current(spark)
    if current is None:  # no order line has arrived yet
        current = spark.createDataFrame([], "store_type string, order_lines bigint, revenue decimal(38,2)")
    return current.select("store_type", "order_lines", money("revenue").alias("total_sales"))


def stream_daily_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines and revenue per sale date while order lines stream in, late lines included."""
    table, checkpoint = _stream_dirs(spark, "daily_sales", feeds_dir, "daily_sales")
    totals = KeyedTable(table, ["sale_date"])
    star = star_from_feeds(spark, feeds_dir)
    streams.daily_sales(streams.feed_stream(spark, feeds_dir, "orders_table"), star, totals,
                        checkpoint).awaitTermination()
    current = totals.current(spark)
    if current is None:  # no order line has arrived yet
        current = spark.createDataFrame([], "sale_date date, order_lines bigint, revenue decimal(38,2)")
    return current.select("sale_date", "order_lines", money("revenue").alias("total_sales"))


def stream_hourly_sales_watermarked(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Hourly sale counts by event time; lines later than the lateness limit are dropped."""
    table, checkpoint = _stream_dirs(spark, "hourly_sales_watermarked", feeds_dir, "hourly_sales")
    star = star_from_feeds(spark, feeds_dir)
    streams.hourly_sales_watermarked(streams.feed_stream(spark, feeds_dir, "orders_table"), star, table,
                                     checkpoint).awaitTermination()
    return spark.read.parquet(table)


# Feed monitoring.

def order_arrival_lateness(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How late order lines arrive relative to the latest sale already seen, by lateness band."""
    return quality.order_arrival_lateness(read_feed(spark, feeds_dir, "orders_table"), star_from_feeds(spark, feeds_dir).date_times)


def store_fetch_attempts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per store id: attempts, failures and the wait until the first successful response."""
    return quality.store_fetch_attempts(read_feed(spark, feeds_dir, "store_responses"))


def daily_store_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines, units and revenue per store and sale date."""
    return analytics.daily_store_revenue(star_from_feeds(spark, feeds_dir))


def store_revenue_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store-days with revenue at least three standard deviations from the store's daily mean."""
    return analytics.store_revenue_anomalies(star_from_feeds(spark, feeds_dir))


def category_price_bands(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per category and price band: products, lines, revenue and share of the category's revenue."""
    return analytics.category_price_bands(star_from_feeds(spark, feeds_dir))


def repeat_purchase_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per product, the share of its customers who bought it again within 90 days."""
    return analytics.repeat_purchase_rate(star_from_feeds(spark, feeds_dir))


def basket_size_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per store type, the number of baskets (one customer, store and day) with each count of distinct products."""
    return analytics.basket_size_distribution(star_from_feeds(spark, feeds_dir))


def store_staff_productivity_trend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per store and sale year, revenue per staff member of that year."""
    history = clean_staff_history(read_table(spark, feeds_dir, "store_staff_history"))
    return analytics.store_staff_productivity_trend(star_from_feeds(spark, feeds_dir), history)


def store_staff_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One headcount per store and year from the stores' yearly returns."""
    return clean_staff_history(read_table(spark, feeds_dir, "store_staff_history"))


def product_copurchase_pairs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The twenty product pairs bought by the most customers in common."""
    return baskets.copurchase_pairs(star_from_feeds(spark, feeds_dir).orders)


def product_recommendations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Ten available products for each customer that they have not bought yet, best first."""
    s = star_from_feeds(spark, feeds_dir)
    return recommendations.recommend(s.orders, s.products)


def customer_year_snapshots(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What was known of each customer at every year's end, beside the next year's purchases."""
    return snapshots.customer_year_snapshots(star_from_feeds(spark, feeds_dir))


def recover_order_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines the fact load drops, repaired where only one value is possible. Recovered lines go to a table like the
    fact, the others to quarantine."""
    s = star_from_feeds(spark, feeds_dir)
    tables = Warehouse(spark, pipeline.warehouse_root(spark))
    lines = tables.write("repaired_order_lines", repairs.repaired_lines(read_feed(spark, feeds_dir, "orders_table"), s.stores, s.products))
    tables.write("recovered_order_lines", lines.where("recovered").drop("level_0", "recovered"))
    tables.write("unrecovered_order_lines", lines.where("NOT recovered").drop("recovered"))
    return lines


def profile_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every text column of the raw feeds: missing and distinct values, the longest and the most frequent one. Stores are
    profiled by the fields of all successful responses."""
    feeds = {name: read_feed(spark, feeds_dir, name) for name in RAW_SCHEMAS}
    feeds["store_responses"] = parse_store_bodies(feeds["store_responses"].where("status = 200")).drop("index")
    return profiles.profile_text(feeds | {"store_staff_history": read_table(spark, feeds_dir, "store_staff_history")})


def customer_demand_by_town(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers, their purchases and the stores of every town, to choose where to open the next one."""
    return towns.customer_demand_by_town(star_from_feeds(spark, feeds_dir))
