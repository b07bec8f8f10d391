"""What was known of each customer at the end of every year, beside what they bought in the next one.

Each row is built from its own and earlier years alone, so a model trained on the rows can't peek ahead. Lines are summed
per customer, product and year before anything is shuffled by customer; what follows has at most one row per
customer and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starfold.functions import rules as R
from starfold.plans.sales import money
from starfold.plans.star import Star
from starfold.session import checkpoint_dir


def customer_year_snapshots(star: Star) -> DataFrame:
    """One row per customer and selling year from their first purchase on, years without a purchase included."""
    checkpoint_dir(star.orders.sparkSession)
    lines = star.orders.select("user_uuid", "date_uuid", "product_code", "product_quantity").join(
        star.dim("dim_products", "product_code", "product_price"), "product_code")
    dates = star.date_times.select("date_uuid", R.sale_date("year", "month", "day").alias("sold")).where("sold IS NOT NULL")
    by_product = (lines.join(dates, "date_uuid").groupBy("user_uuid", "product_code", F.year("sold").alias("year"))
                  .agg(F.count(F.lit(1)).alias("lines"), F.max("sold").alias("last"),
                       F.sum(F.col("product_price") * F.col("product_quantity")).alias("revenue")))
    first = F.min("year").over(Window.partitionBy("user_uuid", "product_code"))
    bought = (by_product.withColumn("new", (F.col("year") == first).cast("long")).groupBy("user_uuid", "year")
              .agg(F.sum("lines").alias("lines"), F.max("last").alias("last"), F.sum("revenue").alias("revenue"),
                   F.sum("new").alias("new")).checkpoint())
    years = sorted(r["year"] for r in bought.select("year").distinct().collect())  # 9,999 at most, as dates go
    selling = F.array(*[F.lit(y) for y in years]).cast("array<int>")
    spine = (bought.groupBy("user_uuid").agg(F.min("year").alias("start"))
             .select("user_uuid", F.explode(F.filter(selling, lambda y: y >= F.col("start"))).alias("year")))
    own = Window.partitionBy("user_uuid").orderBy("year")
    so_far = own.rowsBetween(Window.unboundedPreceding, 0)
    year_lines = F.coalesce("lines", F.lit(0))
    follows = F.lead("year").over(own) == F.col("year") + 1
    next_lines = F.when(F.col("year") < (years[-1] if years else 0), F.when(follows, F.lead(year_lines).over(own)).otherwise(0))
    return spine.join(bought, ["user_uuid", "year"], "left").select(
        "user_uuid", "year", F.sum(year_lines).over(so_far).alias("order_lines"),
        money(F.sum("revenue").over(so_far)).alias("total_sales"), F.sum("new").over(so_far).alias("products"),
        F.datediff(F.make_date("year", F.lit(12), F.lit(31)), F.max("last").over(so_far)).alias("days_since_last"),
        year_lines.alias("year_lines"), next_lines.alias("next_year_lines"))
