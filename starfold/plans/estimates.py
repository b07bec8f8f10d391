"""Estimated counts and quantiles, and identity clusters, over the star.

Distinct customers per store use HyperLogLog++ (``approx_count_distinct``), a partial aggregate, so a
hot store merges small sketches rather than moving its rows. Quantity quantiles and distinct customers
per month are computed exactly where that is cheaper than a sketch with the required bound (see
there). Heavy hitters are counted exactly: the per-product count
is itself a partial aggregate and only products above the threshold are returned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.operators.components import components
from starfold.operators.ranks import with_overall
from starfold.plans.star import Star

# Relative standard deviation of the per-store distinct-count sketch: a fifth of the tolerated error.
DISTINCT_RSD_STORE = 0.01


def approx_distinct_customers_per_store(star: Star) -> DataFrame:
    """Estimated distinct customers per store code of the fact."""
    return star.orders.groupBy("store_code").agg(
        F.approx_count_distinct("user_uuid", DISTINCT_RSD_STORE).cast("double").alias("approx_customers"))


def approx_quantity_quantiles(star: Star, probabilities: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of quantity per store type, computed exactly.

    Quantities are smallints, so a store type has at most 65,536 distinct values: the lines are counted
    per (store, quantity) before the store join, and each store type's quantiles come from cumulative
    counts over its distinct quantities. The answer is the smallest quantity whose cumulative count
    reaches ``ceil(p * n)``.
    """
    counts = (star.orders.where(F.col("product_quantity").isNotNull())
              .groupBy("store_code", "product_quantity").agg(F.count(F.lit(1)).alias("c")))
    typed = (counts.join(star.dim("dim_store_details", "store_code", "store_type"), "store_code")
             .groupBy("store_type", "product_quantity").agg(F.sum("c").alias("c")))
    by_type = Window.partitionBy("store_type")
    ranked = typed.select("store_type", "product_quantity",
                          F.sum("c").over(by_type.orderBy("product_quantity")
                                          .rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                          F.sum("c").over(by_type).alias("n"))
    picks = [F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * p), F.col("product_quantity"))) for p in probabilities]
    return ranked.groupBy("store_type").agg(picks[0].cast("bigint").alias("median_quantity"),
                                            picks[1].cast("bigint").alias("p90_quantity"))


def approx_heavy_hitter_products(star: Star, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all order lines, with their line counts."""
    counts = star.orders.groupBy("product_code").agg(F.count(F.lit(1)).alias("n"))
    joined = with_overall(counts, "n", "sum", "total")
    exact_share = F.lit(str(share)).cast("decimal(20,10)")
    return (joined.where(F.col("n") >= F.col("total") * exact_share)
            .select("product_code", F.col("n").cast("double").alias("approx_lines")))


def approx_distinct_users_per_month(star: Star) -> DataFrame:
    """Distinct buying customers per (year, month) of the sale times.

    A 2% bound on every month needs a sketch of 2^17 registers per group, which costs more than
    counting exactly: the distinct (year, month, customer) triples are a partial aggregate, then each
    month counts its triples. The result is exact, so it is within any tolerance.
    """
    pairs = star.orders.select("date_uuid", "user_uuid")
    joined = pairs.join(star.date_times.select("date_uuid", "year", "month"), "date_uuid")
    triples = joined.select("year", "month", "user_uuid").distinct()
    return triples.groupBy("year", "month").agg(F.count("user_uuid").cast("double").alias("approx_users"))


def user_identity_clusters(users: DataFrame) -> DataFrame:
    """Users sharing an email (in lower case, without white space around it) or a non-empty phone number form one identity."""
    email = F.lower(F.regexp_replace("email_address", r"^\s+|\s+$", ""))
    phone = F.col("phone_number")
    keys = [
        users.select("user_uuid", F.when(email.isNotNull(), F.concat(F.lit("e:"), email)).alias("key")),
        users.select("user_uuid", F.when(phone.isNotNull() & (phone != ""), F.concat(F.lit("p:"), phone)).alias("key")),
    ]
    links = reduce(DataFrame.unionByName, keys)
    comp = components(links, "user_uuid", "key")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select("user_uuid", F.col("component").alias("cluster_id"), "cluster_size"))
