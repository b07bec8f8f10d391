"""The business questions, each a function of star tables returning a DataFrame.

Sort orders are total: every report breaks ties on its group keys, so the output order is stable.
Descending measures put NULL first and ascending ones put it last, the warehouse's convention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions import rules as R
from starfold.operators.sequence import with_next
from starfold.plans.sales import money, percentage, priced_by, rollup, with_dimension
from starfold.plans.star import Star


def stores_by_country(stores: DataFrame) -> DataFrame:
    """Stores that have an address, counted per country code."""
    return (stores.where(F.col("address").isNotNull())
            .groupBy("country_code").agg(F.count(F.lit(1)).alias("total_no_stores"))
            .orderBy(F.desc("total_no_stores"), F.asc("country_code")))


def top_localities(stores: DataFrame, k: int = 7) -> DataFrame:
    """The ``k`` localities with most stores; the NULL group counts 0 because NULLs are not counted."""
    return (stores.groupBy("locality").agg(F.count("locality").alias("total_no_stores"))
            .orderBy(F.desc("total_no_stores"), F.asc_nulls_last("locality"))
            .limit(k))


def sales_by_date_columns(star: Star, columns: list[str]) -> DataFrame:
    """Unrounded lines, units and revenue per value of sale-time ``columns``."""
    per_sale = priced_by(star, ["date_uuid"])
    return rollup(with_dimension(per_sale, star, "dim_date_times", "date_uuid", columns), columns)


def top_sales_months(star: Star, k: int = 6) -> DataFrame:
    """The ``k`` calendar months with most revenue, all years pooled."""
    by_month = sales_by_date_columns(star, ["month"])
    return (by_month.orderBy(F.desc_nulls_first("revenue"), F.asc("month")).limit(k)
            .select(money("revenue").alias("total_sales"), "month"))


def sales_by_channel(star: Star) -> DataFrame:
    """Order lines and units through the web shop against all other stores, fewest lines first.

    The product join only tests that the product exists, so it is a semi-join.
    """
    lines = star.orders.join(star.dim("dim_products", "product_code"), "product_code", "left_semi")
    per_store = lines.groupBy("store_code").agg(F.count(F.lit(1)).alias("order_lines"),
                                                F.sum("product_quantity").alias("units"))
    joined = with_dimension(per_store, star, "dim_store_details", "store_code", ["store_type"])
    return (joined.groupBy(R.sales_channel("store_type").alias("location"))
            .agg(F.sum("order_lines").alias("number_of_sales"),
                 F.sum("units").alias("product_quantity_count"))
            .orderBy(F.asc("number_of_sales"), F.asc("location"))
            .select("number_of_sales", "product_quantity_count", "location"))


def sales_by_store_columns(star: Star, columns: list[str], stores: DataFrame | None = None) -> DataFrame:
    """Unrounded lines, units and revenue per value of store ``columns`` (NULL is a group)."""
    per_store = priced_by(star, ["store_code"])
    return rollup(with_dimension(per_store, star, "dim_store_details", "store_code", columns, stores), columns)


def sales_share_by_store_type(star: Star) -> DataFrame:
    """Revenue per store type and its percentage of all revenue, largest first.

    The share divides unrounded sums; the window over all groups sees one row per store type.
    """
    by_type = sales_by_store_columns(star, ["store_type"])
    total = F.sum("revenue").over(Window.partitionBy())
    share = percentage(F.col("revenue"), total)
    return (by_type.select("store_type", "revenue", share.alias("percentage_total(%)"))
            .orderBy(F.desc_nulls_first("revenue"), F.asc_nulls_last("store_type"))
            .select("store_type", money("revenue").alias("total_sales"), "percentage_total(%)"))


def top_year_months(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` (year, month) pairs with most revenue; a year may appear several times."""
    by_ym = sales_by_date_columns(star, ["year", "month"])
    return (by_ym.orderBy(F.desc_nulls_first("revenue"), F.asc("year"), F.asc("month")).limit(k)
            .select(money("revenue").alias("total_sales"), "year", "month"))


def staff_by_country(stores: DataFrame) -> DataFrame:
    """Total staff per country over all stores, with or without address."""
    return (stores.groupBy("country_code").agg(F.sum("staff_numbers").cast("bigint").alias("total_staff_numbers"))
            .orderBy(F.desc_nulls_first("total_staff_numbers"), F.asc("country_code"))
            .select("total_staff_numbers", "country_code"))


def country_sales_by_store_type(star: Star, country: str = "DE") -> DataFrame:
    """Revenue per store type among the stores of one country, lowest first."""
    local = star.stores.where(F.col("country_code") == country)
    by_type = sales_by_store_columns(star, ["store_type"], local)
    return (by_type.orderBy(F.asc_nulls_last("revenue"), F.asc_nulls_last("store_type"))
            .select(money("revenue").alias("total_sales"), "store_type",
                    F.lit(country).alias("country_code")))


def sale_instants(date_times: DataFrame) -> DataFrame:
    """Each sale-time row with its instant; rows whose date does not exist are skipped."""
    instant = R.sale_instant("year", "month", "day", "timestamp")
    return date_times.withColumn("sale_at", instant).where(F.col("sale_at").isNotNull())


def format_gap(mean_ms: str) -> F.Column:
    """``hours: H, minutes: M, seconds: S, milliseconds: MS`` from whole milliseconds (hours include days)."""
    ms = F.col(mean_ms)
    return F.when(ms.isNotNull(), F.format_string(
        "hours: %d, minutes: %d, seconds: %d, milliseconds: %d",
        F.floor(ms / 3_600_000), F.floor(ms / 60_000) % 60, F.floor(ms / 1000) % 60, ms % 1000))


def year_gap_stats(date_times: DataFrame) -> DataFrame:
    """Per year: sum of gaps to the next sale (seconds) and number of gaps.

    Consecutive gaps telescope, so no row-level ordering is needed: a year's gaps add up to the next
    present year's first instant minus its own first instant; the last year ends at its own last
    instant and has one gap fewer than sales. Only the per-year table (one row per year) is ordered.
    """
    secs = R.epoch_seconds("sale_at")
    per_year = (sale_instants(date_times)
                .groupBy("year").agg(F.min(secs).alias("first_s"), F.max(secs).alias("last_s"),
                                     F.count(F.lit(1)).alias("sales")))
    next_first = F.lead("first_s").over(Window.orderBy("first_s", "year"))
    per_year = per_year.withColumn("next_first_s", next_first)
    is_last = F.col("next_first_s").isNull()
    return per_year.select(
        "year",
        F.when(is_last, F.col("last_s") - F.col("first_s"))
         .otherwise(F.col("next_first_s") - F.col("first_s")).alias("gap_sum_s"),
        F.when(is_last, F.col("sales") - 1).otherwise(F.col("sales")).alias("gaps"))


def sales_velocity(date_times: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` years with the longest mean time from a sale to the next sale overall."""
    stats = year_gap_stats(date_times)
    gaps = F.nullif(F.col("gaps"), F.lit(0))
    mean_exact = F.col("gap_sum_s").cast("decimal(20,0)") / gaps.cast("decimal(20,0)")
    mean_ms = F.floor(F.col("gap_sum_s").cast("decimal(24,0)") * 1000 / gaps)
    return (stats.select("year", mean_exact.alias("mean_s"), mean_ms.cast("bigint").alias("mean_ms"))
            .orderBy(F.desc_nulls_first("mean_s"), F.asc("year")).limit(k)
            .select("year", format_gap("mean_ms").alias("time_difference")))


def best_month_per_year(star: Star) -> DataFrame:
    """The month with most revenue in each year (ties to the smaller month), years ascending."""
    by_ym = sales_by_date_columns(star, ["year", "month"])
    month_num = F.col("month").try_cast("decimal(38,0)")
    rank = F.row_number().over(Window.partitionBy("year").orderBy(
        F.desc_nulls_last("revenue"), F.asc(month_num), F.asc("month")))
    return (by_ym.withColumn("rank", rank).where(F.col("rank") == 1)
            .orderBy(F.asc(F.col("year").try_cast("decimal(38,0)")), F.asc("year"))
            .select(money("revenue").alias("total_sales"), "year", "month"))


def format_gap_reference(mean_s: str) -> F.Column:
    """The legacy label: hours without whole days, rounded seconds, and milliseconds that count the
    seconds again (4.5 s gives ``seconds: 5`` and ``milliseconds: 4500``)."""
    s = F.col(mean_s)
    rem = s - (s / 86400).cast("bigint") * 86400
    hours = (rem / 3600).cast("bigint")
    minutes = ((rem - hours * 3600) / 60).cast("bigint")
    secs = rem - hours * 3600 - minutes * 60
    return F.when(s.isNotNull(), F.format_string(
        "hours: %d, minutes: %d, seconds: %d, milliseconds: %d",
        hours, minutes, F.round(secs, 0).cast("bigint"), F.round(secs * 1000, 0).cast("bigint")))


def sales_velocity_reference_order(date_times: DataFrame, k: int = 5) -> DataFrame:
    """The legacy sales-velocity question, kept for comparison: the next sale is taken in the order of
    year, month and day compared as text (so 10 sorts before 2) and a sale's gap can be negative.

    The legacy query joins every sale to every other sale with the same instant, which weights an instant
    held by k sales k times. Here that weighting is computed from per-instant counts, so no pairs are
    formed. Impossible dates are skipped, and the time of day breaks ties so the order is stable.
    """
    sales = sale_instants(date_times)
    order = ["year", "month", "day", "timestamp", "date_uuid", "time_period"]
    gaps = with_next(sales, order, ["sale_at"]).withColumn(
        "gap_s", R.epoch_seconds("next_sale_at") - R.epoch_seconds("sale_at"))
    per_instant = sales_gap_weights(gaps)
    mean = (F.col("num") / F.col("den")).cast("double")
    return (per_instant.groupBy("year").agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
            .select("year", F.when(F.col("den") > 0, mean).alias("mean_s"))
            .orderBy(F.desc_nulls_first("mean_s"), F.asc("year")).limit(k)
            .select("year", format_gap_reference("mean_s").alias("time_difference")))


def sales_gap_weights(gaps: DataFrame) -> DataFrame:
    """Per (year, instant): the sums a self-join on the instant would average, without forming pairs."""
    per = gaps.groupBy("year", "sale_at").agg(
        F.count(F.lit(1)).alias("k"), F.sum("gap_s").alias("gap_sum"), F.count("gap_s").alias("with_gap"))
    return per.select("year", (F.col("k") * F.coalesce("gap_sum", F.lit(0))).alias("num"),
                      (F.col("k") * F.col("with_gap")).alias("den"))
