"""Revenue, product, customer and timing analytics over the star.

All reports follow one plan shape (see ``starfold.plans.sales``): the fact is priced against the
products and aggregated to the key of the next dimension it needs, so every shuffle after the first
carries one row per key rather than one per line. Where sale times are needed beside another key, lines are
shuffled once to join them. Windows only run over aggregated tables whose
partitions are bounded (months of a year, products of a category, stores of a country); global
orderings use the range-partitioned operators in ``starfold.operators.ranks``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions import rules as R
from starfold.operators.ranks import count_below_many, running_totals, with_overall
from starfold.operators.sequence import with_next
from starfold.plans.reports import sales_by_date_columns, sales_by_store_columns
from starfold.plans.sales import money, percentage, priced_by, priced_lines, rollup, with_dimension
from starfold.plans.star import Star
from starfold.session import checkpoint_dir

# Age bands at the time of purchase: (lower bound in whole years, label), ascending.
AGE_BANDS = ((25, "25_34"), (35, "35_44"), (45, "45_54"), (55, "55_64"), (65, "65_plus"))
YOUNGEST_BAND = "under_25"


def _money_cols(df: DataFrame) -> list[Column]:
    return [F.col("order_lines"), F.col("units").cast("bigint").alias("units"), money("revenue").alias("total_sales")]


def _share(part: str, whole: Column) -> Column:
    return percentage(F.col(part), whole)


def _date_rows(star: Star, *columns: str) -> DataFrame:
    """The sale-time dimension with its instant and calendar date; impossible dates are dropped."""
    dt = star.date_times.withColumn("sale_at", R.sale_instant("year", "month", "day", "timestamp"))
    dt = dt.where(F.col("sale_at").isNotNull()).withColumn("sale_date", F.to_date("sale_at"))
    return dt.select("date_uuid", "sale_at", "sale_date", *columns)


def _join_dates(keyed: DataFrame, star: Star, *columns: str) -> DataFrame:
    """Join keyed rows to valid sale times on ``date_uuid`` (a shuffle join: the table grows with the fact)."""
    return keyed.join(_date_rows(star, *columns), "date_uuid")


def revenue_by_store(star: Star) -> DataFrame:
    """Order lines, units and revenue per store row."""
    keys = ["store_code", "store_type", "country_code"]
    by_store = sales_by_store_columns(star, keys)
    return by_store.select(*keys, *_money_cols(by_store))


def revenue_by_category(star: Star) -> DataFrame:
    """Lines, units, revenue and share of revenue per category, largest first."""
    by_cat = rollup(priced_by(star, [], ["category"]), ["category"])
    total = F.sum("revenue").over(Window.partitionBy())
    return (by_cat.select("category", *_money_cols(by_cat), _share("revenue", total).alias("share_pct"),
                          "revenue")
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")).drop("revenue"))


def revenue_by_weight_class(star: Star) -> DataFrame:
    """Lines, units, revenue and shipped kg per weight class."""
    per_weight = priced_by(star, [], ["weight_class", "weight"])
    shipped = F.sum(F.col("weight") * F.col("units")).alias("shipped_kg")
    by_class = rollup(per_weight, ["weight_class"], [shipped])
    return by_class.select("weight_class", *_money_cols(by_class), "shipped_kg")


def revenue_by_country_year(star: Star) -> DataFrame:
    """Lines and revenue per store country and sale year."""
    per = priced_lines(star, ["store_code", "date_uuid"])
    with_country = with_dimension(per, star, "dim_store_details", "store_code", ["country_code"])
    by = rollup(with_dimension(with_country, star, "dim_date_times", "date_uuid", ["year"]), ["country_code", "year"])
    return (by.orderBy(F.asc_nulls_last("country_code"), F.col("year").try_cast("int"), "year")
            .select("country_code", "year", "order_lines", money("revenue").alias("total_sales")))


def _by_year_month_int(star: Star) -> DataFrame:
    by = sales_by_date_columns(star, ["year", "month"])
    return by.select(F.col("year").try_cast("int").alias("year"), F.col("month").try_cast("int").alias("month"),
                     "revenue").groupBy("year", "month").agg(F.sum("revenue").alias("revenue"))


def monthly_revenue_running_total(star: Star) -> DataFrame:
    """Revenue per (year, month) and the year-to-date total (one window per year: at most a few months)."""
    ym = _by_year_month_int(star)
    ytd = F.sum("revenue").over(Window.partitionBy("year").orderBy("month")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return ym.select("year", "month", money("revenue").alias("total_sales"), money(ytd).alias("ytd_sales"))


def month_over_month_growth(star: Star) -> DataFrame:
    """Revenue per calendar month against the calendar month before it."""
    ym = _by_year_month_int(star).where(F.col("month").between(1, 12))
    ym = ym.withColumn("_idx", F.col("year") * 12 + F.col("month") - 1)
    prev = ym.select((F.col("_idx") + 1).alias("_idx"), F.col("revenue").alias("prev"))
    joined = ym.join(prev, "_idx", "left")
    growth = percentage(F.col("revenue") - F.col("prev"), F.col("prev"))
    return joined.select("year", "month", money("revenue").alias("total_sales"), money("prev").alias("prev_sales"),
                         growth.alias("growth_pct"))


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue."""
    by = priced_by(star, ["product_code"], ["product_name"])
    return (by.orderBy(F.desc_nulls_last("revenue"), F.asc("product_code"), F.asc_nulls_last("product_name"))
            .limit(k)
            .select("product_code", "product_name", F.col("units").cast("bigint").alias("units"),
                    money("revenue").alias("total_sales")))


def top_products_per_category(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of every category, ties kept.

    ``rank() <= k`` lets Spark cut each task's rows to its top ranks per category before the shuffle.
    """
    by = rollup(priced_by(star, ["product_code"], ["category"]), ["category", "product_code"])
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc_nulls_last("revenue")))
    return (by.withColumn("sales_rank", rank).where(F.col("sales_rank") <= k)
            .select("category", "product_code", money("revenue").alias("total_sales"), "sales_rank"))


def store_rank_in_country(star: Star) -> DataFrame:
    """Every store ranked by revenue within its country."""
    by = sales_by_store_columns(star, ["country_code", "store_code"])
    w = Window.partitionBy("country_code")
    return by.select("country_code", "store_code", money("revenue").alias("total_sales"),
                     F.rank().over(w.orderBy(F.desc_nulls_last("revenue"))).alias("country_rank"),
                     F.count(F.lit(1)).over(w).alias("store_count"))


def revenue_per_staff(star: Star) -> DataFrame:
    """Revenue per staff member for every staffed store."""
    staffed = star.stores.where(F.col("staff_numbers") > 0)
    by = sales_by_store_columns(star, ["store_code", "staff_numbers"], staffed)
    return by.select("store_code", "staff_numbers", money("revenue").alias("total_sales"),
                     (F.col("revenue").cast("double") / F.col("staff_numbers")).alias("sales_per_staff"))


def sales_by_time_period(star: Star) -> DataFrame:
    """Lines, units and revenue per recorded time-of-day period."""
    by = sales_by_date_columns(star, ["time_period"])
    return by.select("time_period", *_money_cols(by))


def sales_by_hour(star: Star) -> DataFrame:
    """Lines and revenue per hour of the day."""
    per_sale = priced_by(star, ["date_uuid"])
    joined = with_dimension(per_sale, star, "dim_date_times", "date_uuid", ["timestamp"])
    by = rollup(joined, [F.substring("timestamp", 1, 2).cast("int").alias("hour")])
    return by.select("hour", "order_lines", money("revenue").alias("total_sales"))


def sales_by_weekday(star: Star) -> DataFrame:
    """Lines and revenue per weekday of the sale date, 1 = Monday to 7 = Sunday."""
    per_sale = priced_by(star, ["date_uuid"])
    by = rollup(_join_dates(per_sale, star), [(F.weekday("sale_date") + 1).alias("weekday")])
    return by.select("weekday", "order_lines", money("revenue").alias("total_sales"))


def customer_spend_summary(star: Star) -> DataFrame:
    """Per customer of the fact: lines, units, revenue and first and last purchase."""
    per = priced_lines(star, ["user_uuid", "date_uuid"])
    dt = star.date_times.select("date_uuid", R.sale_instant("year", "month", "day", "timestamp").alias("sale_at"))
    joined = per.join(dt, "date_uuid")
    by = rollup(joined, ["user_uuid"], [F.min("sale_at").alias("first_sale_at"), F.max("sale_at").alias("last_sale_at")])
    return by.select("user_uuid", *_money_cols(by), "first_sale_at", "last_sale_at")


def customer_revenue_by_country(star: Star) -> DataFrame:
    """Customers, lines and revenue per customer country code."""
    per_user = priced_by(star, ["user_uuid"])
    joined = per_user.join(star.users.select("user_uuid", "country_code"), "user_uuid")
    by = rollup(joined, ["country_code"], [F.countDistinct("user_uuid").alias("customers")])
    return by.select("country_code", "customers", "order_lines", money("revenue").alias("total_sales"))


def card_provider_revenue(star: Star) -> DataFrame:
    """Cards used, lines and revenue per card provider, largest first."""
    per_card = priced_by(star, ["card_number"])
    joined = per_card.join(star.cards.select("card_number", "card_provider"), "card_number")
    by = rollup(joined, ["card_provider"], [F.countDistinct("card_number").alias("cards")])
    return (by.orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("card_provider"))
            .select("card_provider", "cards", "order_lines", money("revenue").alias("total_sales")))


def removed_product_sales(star: Star) -> DataFrame:
    """Sales of removed against still-available products, per category."""
    by = rollup(priced_by(star, ["product_code"], ["category", "still_available"]),
                ["category", "still_available"], [F.countDistinct("product_code").alias("products")])
    return by.select("category", "still_available", "products", *_money_cols(by))


def store_opening_cohort_revenue(star: Star) -> DataFrame:
    """Stores with sales, lines and revenue per store opening year."""
    per_store = priced_by(star, ["store_code"])
    joined = with_dimension(per_store, star, "dim_store_details", "store_code", ["opening_date"])
    by = rollup(joined, [F.year("opening_date").alias("opening_year")],
                [F.countDistinct("store_code").alias("stores")])
    return by.select("opening_year", "stores", "order_lines", money("revenue").alias("total_sales"),
                     (F.col("revenue").cast("double") / F.col("stores")).alias("sales_per_store"))


def top_customers(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue."""
    by = priced_by(star, ["user_uuid"])
    return (by.orderBy(F.desc_nulls_last("revenue"), F.asc("user_uuid")).limit(k)
            .select("user_uuid", "order_lines", money("revenue").alias("total_sales")))


def web_vs_offline_by_year(star: Star) -> DataFrame:
    """The web shop against all other stores, per sale year."""
    per = priced_lines(star, ["store_code", "date_uuid"])
    typed = with_dimension(per, star, "dim_store_details", "store_code", ["store_type"])
    joined = with_dimension(typed, star, "dim_date_times", "date_uuid", ["year"])
    by = rollup(joined, ["year", R.sales_channel("store_type").alias("location")])
    return by.select("year", "location", *_money_cols(by))


def _gap_stats(keyed_counts: DataFrame, key: str, star: Star) -> DataFrame:
    """Per ``key``: lines with a valid instant, first and last instant (seconds and timestamps)."""
    joined = _join_dates(keyed_counts, star)
    secs = R.epoch_seconds("sale_at")
    return joined.groupBy(key).agg(F.sum("n").alias("lines"), F.min("sale_at").alias("first_sale_at"),
                                   F.max("sale_at").alias("last_sale_at"), F.min(secs).alias("_first_s"),
                                   F.max(secs).alias("_last_s"))


def _mean_gap() -> Column:
    return F.when(F.col("lines") > 1, (F.col("_last_s") - F.col("_first_s")).cast("double") / (F.col("lines") - 1))


def customer_purchase_gaps(star: Star) -> DataFrame:
    """Per customer: purchases and the mean time between consecutive purchases.

    Consecutive gaps telescope, so the mean is (last - first) / (purchases - 1); no per-customer sort.
    """
    counts = star.orders.select("user_uuid", "date_uuid", F.lit(1).alias("n"))
    stats = _gap_stats(counts, "user_uuid", star)
    return stats.select("user_uuid", F.col("lines").alias("purchases"), _mean_gap().alias("mean_gap_seconds"))


def store_sales_velocity(star: Star) -> DataFrame:
    """Per store: sales, first and last sale, and the mean time between consecutive sales."""
    counts = star.orders.select("store_code", "date_uuid", F.lit(1).alias("n"))
    stats = _gap_stats(counts, "store_code", star)
    return stats.select("store_code", F.col("lines").alias("sales"), "first_sale_at", "last_sale_at",
                        _mean_gap().alias("mean_gap_seconds"))


def customer_rfm_scores(star: Star) -> DataFrame:
    """Recency, frequency and monetary value per customer with scores 1-5 by strict rank share."""
    per = priced_lines(star, ["user_uuid", "date_uuid"])
    joined = _join_dates(per, star)
    by = rollup(joined, ["user_uuid"], [F.max("sale_date").alias("last_date")])
    # One row per customer, written once: every rank below reads it several times, and none should read the lines again.
    checkpoint_dir(star.orders.sparkSession)
    rfm = by.select("user_uuid", "order_lines", "revenue", "last_date",
                    F.coalesce(F.col("revenue"), F.lit(0)).alias("m_value")).checkpoint()
    # The latest sale date overall, attached to every customer row.
    rfm = with_overall(rfm, "last_date", "max", "as_of").withColumn("recency_days", F.datediff("as_of", "last_date"))
    # A larger recency is an earlier last purchase, so "strictly larger recency" counts earlier dates.
    rfm = count_below_many(rfm.withColumn("last_day", F.unix_date("last_date")), "user_uuid",
                           ["order_lines", "m_value", "last_day"])
    rfm = rfm.withColumnsRenamed({"order_lines_below": "f_below", "m_value_below": "m_below",
                                  "last_day_below": "r_below", "n_rows": "n_users"})

    def score(below: str) -> Column:
        return (F.floor(F.col(below) * 5 / F.col("n_users")) + 1).cast("int")

    return rfm.select("user_uuid", F.col("recency_days").cast("int").alias("recency_days"),
                      F.col("order_lines").alias("frequency"), money("revenue").alias("monetary"),
                      score("r_below").alias("r_score"), score("f_below").alias("f_score"),
                      score("m_below").alias("m_score"))


def join_cohort_activity(star: Star) -> DataFrame:
    """Active customers and lines per join-year cohort and sale year, with each cohort's size."""
    counts = star.orders.select("user_uuid", "date_uuid", F.lit(1).alias("n"))
    dated = counts.join(star.date_times.select("date_uuid", F.col("year").try_cast("int").alias("sale_year")),
                        "date_uuid")
    per_user_year = dated.groupBy("user_uuid", "sale_year").agg(F.sum("n").alias("n"))
    users = star.users.select("user_uuid", F.year("join_date").alias("join_year"))
    active = (per_user_year.join(users, "user_uuid")
              .groupBy("join_year", "sale_year")
              .agg(F.countDistinct("user_uuid").alias("active_users"), F.sum("n").alias("order_lines")))
    cohorts = users.groupBy("join_year").agg(F.countDistinct("user_uuid").alias("cohort_size"))
    joined = active.join(cohorts.withColumnRenamed("join_year", "_jy"),
                         active["join_year"].eqNullSafe(F.col("_jy")), "left")
    return joined.select("join_year", "sale_year", "active_users", "order_lines", "cohort_size")


def product_revenue_pareto(star: Star) -> DataFrame:
    """Products by revenue with their rank and cumulative share of all revenue."""
    by = priced_by(star, ["product_code"]).select(
        "product_code", F.coalesce(F.col("revenue"), F.lit(0)).alias("revenue"))
    ranked = running_totals(by, [F.col("revenue").desc(), F.col("product_code").asc()], "revenue",
                            "sales_rank", "_running", "_grand")
    share = F.when(F.col("_grand") != 0, F.col("_running").cast("double") / F.col("_grand").cast("double"))
    return ranked.select("product_code", money("revenue").alias("total_sales"), "sales_rank",
                         share.alias("cumulative_share"))


def sales_on_expired_cards(star: Star) -> DataFrame:
    """Cards used after the last day of their expiry month: lines and the first such sale date."""
    counts = star.orders.select("card_number", "date_uuid", F.lit(1).alias("n"))
    dated = _join_dates(counts, star)
    per_card_day = dated.groupBy("card_number", "sale_date").agg(F.sum("n").alias("n"))
    cards = star.cards.where(F.col("expiry_date").isNotNull()).select(
        "card_number", "card_provider", "expiry_date",
        F.last_day(F.to_date("expiry_date", "dd-MM-yyyy")).alias("_valid_through"))
    joined = per_card_day.join(cards, "card_number").where(F.col("sale_date") > F.col("_valid_through"))
    return (joined.groupBy("card_number", "card_provider", "expiry_date")
            .agg(F.sum("n").alias("expired_lines"), F.min("sale_date").alias("first_expired_sale")))


def age_band(age: Column) -> Column:
    out = F.when(age.isNull(), F.lit(None).cast("string"))
    for lower, label in reversed(AGE_BANDS):
        out = out.when(age >= lower, label)
    return out.otherwise(YOUNGEST_BAND)


def whole_years(start: Column, end: Column) -> Column:
    """Whole years completed from ``start`` to ``end`` (birthdays on 29 February complete on 1 March)."""
    before_birthday = (F.month(end) < F.month(start)) | (
        (F.month(end) == F.month(start)) & (F.dayofmonth(end) < F.dayofmonth(start)))
    return F.year(end) - F.year(start) - F.when(before_birthday, 1).otherwise(0)


def customer_age_band_revenue(star: Star) -> DataFrame:
    """Customers, lines and revenue per customer age band at the time of purchase."""
    per = priced_lines(star, ["user_uuid", "date_uuid"])
    dated = rollup(_join_dates(per, star), ["user_uuid", "sale_date"])
    joined = dated.join(star.users.select("user_uuid", "date_of_birth"), "user_uuid")
    band = age_band(whole_years(F.col("date_of_birth"), F.col("sale_date"))).alias("age_band")
    by = rollup(joined, [band], [F.countDistinct("user_uuid").alias("customers")])
    return by.select("age_band", "customers", "order_lines", money("revenue").alias("total_sales"))


def daily_store_revenue(star: Star) -> DataFrame:
    """Lines, units and revenue per store and sale date (impossible dates skipped), the grain a daily
    dashboard or an incremental export reads; write it partitioned by ``sale_year`` with
    ``starfold.sources.sinks.write_partitioned``."""
    per = priced_lines(star, ["store_code", "date_uuid"])
    by = rollup(_join_dates(per, star), ["store_code", "sale_date"])
    return by.select("store_code", "sale_date", F.year("sale_date").alias("sale_year"), *_money_cols(by))


def store_revenue_anomalies(star: Star, threshold: float = 3.0) -> DataFrame:
    """Store-days whose revenue lies at least ``threshold`` standard deviations from that store's mean
    daily revenue (over the days it sold, NULL revenue as 0), for operations to follow up.

    Each store's mean and deviation are partial aggregates over its days; a store has at most one row
    per calendar day, so even the web shop's statistics come from a bounded number of rows."""
    daily = daily_store_revenue(star).select("store_code", "sale_date",
                                             F.coalesce("total_sales", F.lit(0)).cast("double").alias("revenue"))
    stats = daily.groupBy("store_code").agg(F.avg("revenue").alias("store_mean"),
                                            F.stddev_pop("revenue").alias("store_stddev"),
                                            F.count(F.lit(1)).alias("days"))
    scored = daily.join(stats, "store_code").withColumn(
        "z_score", F.when(F.col("store_stddev") > 0, (F.col("revenue") - F.col("store_mean")) / F.col("store_stddev")))
    return (scored.where(F.abs("z_score") >= threshold)
            .select("store_code", "sale_date", F.col("revenue").alias("revenue"), "store_mean", "store_stddev",
                    "z_score", "days"))


# Catalogue price bands: (upper bound exclusive, label); prices at or above the last bound are the top band.
PRICE_BANDS = ((5, "under_5"), (20, "5_to_20"), (50, "20_to_50"))
TOP_PRICE_BAND = "50_and_over"


def price_band(price: Column) -> Column:
    out = None
    for upper, label in PRICE_BANDS:
        out = F.when(price < upper, label) if out is None else out.when(price < upper, label)
    return out.when(price.isNotNull(), TOP_PRICE_BAND)


def category_price_bands(star: Star) -> DataFrame:
    """Per category and catalogue price band: products sold, lines, revenue and the band's share of the
    category's revenue, for assortment reviews (NULL category and NULL price are groups)."""
    per = priced_by(star, ["product_code"], ["category", "product_price"])
    by = rollup(per, ["category", price_band(F.col("product_price")).alias("price_band")],
                [F.countDistinct("product_code").alias("products")])
    # One window per category over its price bands: at most five rows each.
    share = percentage(F.col("revenue"), F.sum("revenue").over(Window.partitionBy("category")))
    return by.select("category", "price_band", "products", "order_lines", money("revenue").alias("total_sales"),
                     share.alias("share_pct"))


def repeat_purchase_rate(star: Star, days: int = 90) -> DataFrame:
    """Per product: customers, customers who bought it again within ``days`` days of an earlier purchase
    (a different sale, impossible dates skipped), and their share.

    Consecutive purchases of the same customer and product come from one global order on (customer,
    product, instant), computed by the range-partitioned ``with_next``, so a customer-product pair with a
    huge number of purchases is split across ranges instead of filling one window partition."""
    sales = star.orders.select("user_uuid", "product_code", "date_uuid").distinct()
    timed = sales.join(_date_rows(star), "date_uuid").select("user_uuid", "product_code", "date_uuid", "sale_at")
    order = ["user_uuid", "product_code", "sale_at", "date_uuid"]
    nxt = with_next(timed, order, order)
    gap = R.epoch_seconds("next_sale_at") - R.epoch_seconds("sale_at")
    again = ((F.col("next_user_uuid") == F.col("user_uuid")) & (F.col("next_product_code") == F.col("product_code"))
             & (F.col("next_date_uuid") != F.col("date_uuid")) & (gap <= days * 86400))
    per_customer = nxt.groupBy("product_code", "user_uuid").agg(F.max(F.coalesce(again, F.lit(False)).cast("int")).alias("r"))
    per_product = per_customer.groupBy("product_code").agg(F.count(F.lit(1)).alias("customers"),
                                                           F.sum("r").alias("repeat_customers"))
    return per_product.select("product_code", "customers", F.col("repeat_customers").cast("bigint").alias("repeat_customers"),
                              (F.col("repeat_customers") / F.col("customers")).alias("repeat_rate"))


def basket_size_distribution(star: Star) -> DataFrame:
    """Per store type: how many baskets had each number of distinct products, and that count's share of
    the store type's baskets. A basket is what one customer buys in one store on one day."""
    dated = _join_dates(star.orders.select("user_uuid", "store_code", "product_code", "date_uuid"), star)
    baskets = (dated.groupBy("user_uuid", "store_code", "sale_date")
               .agg(F.countDistinct("product_code").alias("basket_size")))
    typed = baskets.join(star.dim("dim_store_details", "store_code", "store_type"), "store_code")
    by = typed.groupBy("store_type", "basket_size").agg(F.count(F.lit(1)).alias("baskets"))
    # One window per store type over its basket sizes: a handful of rows each.
    share = F.col("baskets") * 100 / F.sum("baskets").over(Window.partitionBy("store_type"))
    return by.select("store_type", "basket_size", "baskets", money(share.cast("decimal(38,10)")).alias("share_pct"))


def store_staff_productivity_trend(star: Star, history: DataFrame) -> DataFrame:
    """Per store and sale year with a known headcount: lines, revenue and revenue per staff member of that year.

    ``history`` has one ``staff_numbers`` per ``store_code`` and ``year``; stores come from it alone."""
    per = priced_lines(star, ["store_code", "date_uuid"])
    by = rollup(with_dimension(per, star, "dim_date_times", "date_uuid", ["year"]), ["store_code", F.col("year").try_cast("int").alias("year")])
    return (by.join(history.where(F.col("staff_numbers") > 0), ["store_code", "year"])
            .select("store_code", "staff_numbers", "year", "order_lines", money("revenue").alias("total_sales"),
                    (F.col("revenue").cast("double") / F.col("staff_numbers")).alias("sales_per_staff")))
