"""Feed quality reports: row accounting, duplicates, quarantine, unfetched ids and page inventory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.functions import rules as R
from starfold.operators.cleaning import CARD_COLUMNS, is_card_header, order_key_checks
from starfold.operators.ranks import prior_max, with_overall
from starfold.operators.sequence import with_next
from starfold.plans.reports import sale_instants
from starfold.plans.sales import money

# Source row numbers that do not belong to a row's content.
ROW_NUMBER_COLUMNS = {
    "legacy_users": ["index"],
    "product_rows": ["_c0"],
    "orders_table": ["level_0", "index"],
    "store_responses": ["fetched_at"],
}


def feed_row_accounting(raw: dict[str, DataFrame], kept: dict[str, DataFrame]) -> DataFrame:
    """Rows read, kept and dropped per raw feed; ``kept`` maps each feed to its load's output."""
    spark = next(iter(raw.values())).sparkSession
    # One zero row per feed, so an empty feed still gets its row.
    parts = [spark.createDataFrame([(feed, 0, 0) for feed in raw], "feed string, r int, k int")]
    for feed, df in raw.items():
        parts.append(df.select(F.lit(feed).alias("feed"), F.lit(1).alias("r"), F.lit(0).alias("k")))
        parts.append(kept[feed].select(F.lit(feed).alias("feed"), F.lit(0).alias("r"), F.lit(1).alias("k")))
    counts = reduce(DataFrame.unionByName, parts).groupBy("feed").agg(
        F.sum("r").cast("bigint").alias("rows_read"), F.sum("k").cast("bigint").alias("rows_kept"))
    return counts.select("feed", "rows_read", "rows_kept", (F.col("rows_read") - F.col("rows_kept")).alias("rows_dropped"))


def duplicate_feed_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Repeated content per raw feed, ignoring source row numbers; NULL equals NULL, text is exact.

    Grouping on the whole content tuple is a partial aggregate, so a group of copies holding a large
    share of a feed collapses to one row per task before the shuffle.
    """
    parts = []
    for feed, df in raw.items():
        content = [c for c in df.columns if c not in ROW_NUMBER_COLUMNS.get(feed, [])]
        groups = df.groupBy(*content).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.groupBy().agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.count(F.when(F.col("n") > 1, 1)).alias("repeated_groups"))
            .select(F.lit(feed).alias("feed"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    "distinct_rows", "repeated_groups"))
    return reduce(DataFrame.unionByName, parts).select(
        "feed", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "repeated_groups")


def rejected_order_lines(raw_orders: DataFrame) -> DataFrame:
    """Order lines the fact load drops, with the failing key columns in alphabetical order."""
    checks = order_key_checks()
    failing = [F.when(~checks[c], F.lit(c)) for c in sorted(checks)]
    keep = reduce(lambda a, b: a & b, checks.values())
    return (raw_orders.where(~keep)
            .select("level_0", "index", F.concat_ws(",", *failing).alias("reasons")))


def unfetched_store_ids(responses: DataFrame) -> DataFrame:
    """Store ids with no successful response: attempts, and the status and time of the latest one."""
    return (responses.groupBy("store_id").agg(
                F.count(F.lit(1)).alias("attempts"),
                F.max((F.col("status") == 200).cast("int")).alias("ok"),
                F.max_by("status", "fetched_at").alias("last_status"),
                F.max("fetched_at").alias("last_fetched_at"))
            .where(F.col("ok") == 0)
            .select("store_id", "attempts", "last_status", "last_fetched_at"))


def card_page_inventory(cards: DataFrame) -> DataFrame:
    """Data rows and repeated header rows per extracted document page."""
    header = is_card_header(cards.select(*CARD_COLUMNS)).cast("int")
    return (cards.groupBy("source_file", "page")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(header).alias("header_rows"))
            .select("source_file", "page", (F.col("n") - F.col("header_rows")).alias("data_rows"),
                    F.col("header_rows").cast("bigint").alias("header_rows")))


def phone_number_compat(users: DataFrame) -> DataFrame:
    """Kept phone text beside its integer form, which loses leading zeros."""
    return users.select("user_uuid", "phone_number", R.phone_as_integer("phone_number").alias("phone_number_reference"))


def weight_normalization_compat(raw_products: DataFrame) -> DataFrame:
    """Per raw catalogue row: the weight text, kg by the corrected rule and by the legacy rule."""
    return raw_products.select("_c0", "weight", R.weight_kg("weight").alias("weight_kg"),
                               R.weight_kg_reference("weight").alias("weight_kg_reference"))


def next_sale_gap(date_times: DataFrame) -> DataFrame:
    """Every sale with the next sale overall (by instant, then date_uuid, then row content) and the gap."""
    sales = sale_instants(date_times)
    order = ["sale_at", "date_uuid", "timestamp", "month", "year", "day", "time_period"]
    nexts = with_next(sales, order, ["sale_at"])
    gap = R.epoch_seconds("next_sale_at") - R.epoch_seconds("sale_at")
    return nexts.select("date_uuid", "sale_at", "next_sale_at", gap.cast("bigint").alias("gap_seconds"))


def busiest_sale_days(date_times: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` calendar dates with the most sales."""
    day = R.sale_date("year", "month", "day")
    return (date_times.select(day.alias("sale_date")).where(F.col("sale_date").isNotNull())
            .groupBy("sale_date").agg(F.count(F.lit(1)).alias("sales"))
            .orderBy(F.desc("sales"), F.asc("sale_date")).limit(k))



# Lateness bands of arriving order lines, in seconds behind the latest sale already seen: (upper bound, label).
LATENESS_BANDS = ((0, "on_time"), (3_600, "up_to_1h"), (86_400, "up_to_1d"), (604_800, "up_to_7d"),
                  (2_592_000, "up_to_30d"))
LATEST_BAND = "over_30d"


def order_arrival_lateness(raw_orders: DataFrame, date_times: DataFrame) -> DataFrame:
    """How far behind the latest earlier-arriving sale each kept order line arrives, by band.

    Arrival order is the source row number ``level_0``. A line's lateness is the latest sale instant of
    all lines that arrived before it minus its own instant (0 when it is not behind). The bands show
    which lateness limit a streaming consumer needs to keep a given share of lines.
    """
    checks = order_key_checks()
    keep = reduce(lambda a, b: a & b, checks.values())
    lines = raw_orders.where(keep).select("level_0", F.lower("date_uuid").alias("date_uuid"))
    timed = lines.join(sale_instants(date_times).select("date_uuid", "sale_at"), "date_uuid")
    timed = timed.withColumn("t", R.epoch_seconds("sale_at"))
    behind = prior_max(timed, [F.col("level_0").asc(), F.col("t").asc()], "t", "latest_before")
    lateness = F.greatest(F.coalesce(F.col("latest_before") - F.col("t"), F.lit(0)), F.lit(0))
    band = None
    for upper, label in LATENESS_BANDS:
        band = F.when(lateness <= upper, label) if band is None else band.when(lateness <= upper, label)
    banded = behind.select(band.otherwise(LATEST_BAND).alias("band"), lateness.alias("lateness"))
    by_band = banded.groupBy("band").agg(F.count(F.lit(1)).alias("lines"), F.max("lateness").alias("max_lateness_seconds"))
    with_total = with_overall(by_band, "lines", "sum", "_all")
    return with_total.select("band", "lines", money(F.col("lines") * 100 / F.col("_all")).alias("share_pct"),
                             F.col("max_lateness_seconds").cast("bigint").alias("max_lateness_seconds"))


def store_fetch_attempts(responses: DataFrame) -> DataFrame:
    """Per store id: attempts, failed attempts, first attempt, first success, the wait between them and
    the status of the latest attempt."""
    ok = F.col("status") == 200
    per = responses.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(~ok, 1)).alias("failed_attempts"),
        F.min("fetched_at").alias("first_attempt_at"), F.min(F.when(ok, F.col("fetched_at"))).alias("first_success_at"),
        F.max_by("status", "fetched_at").alias("last_status"))
    wait = R.epoch_seconds("first_success_at") - R.epoch_seconds("first_attempt_at")
    return per.select("store_id", "attempts", "failed_attempts", "first_attempt_at", "first_success_at",
                      wait.cast("bigint").alias("seconds_to_success"), "last_status")
