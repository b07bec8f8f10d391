"""Where customers live and spend, beside where the stores are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.plans.sales import money, priced_by
from starfold.plans.star import Star

# The town in an address: behind a German postcode, before an American state and ZIP code, above a British postcode.
TOWN = (r"(?<![^\n])(?:[0-9]{5} ([^\n]+)|([^\n]+), [A-Z]{2} [0-9]{5}|([^\n]+)\n[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2})(?![^\n])")


def town(address: str | Column) -> Column:
    """The town of an address, from its first line that names one; NULL if none does."""
    return F.coalesce(*[F.nullif(F.regexp_extract(address, TOWN, group), F.lit("")) for group in (1, 2, 3)])


def customer_demand_by_town(star: Star) -> DataFrame:
    """Per country and town: ``customers`` living there, their ``order_lines`` and ``total_sales``, and ``stores``.

    A customer with several rows counts once in each of their towns. NULL is a country or town like others. Sales are summed
    per customer first; towns of customers and of stores are then added up in one grouping, so no town is joined."""
    homes = star.users.select("country_code", town("address").alias("town"), "user_uuid").distinct()
    sales = priced_by(star, ["user_uuid"]).select("user_uuid", "order_lines", "revenue")
    none = F.lit(0).cast("long")
    people = (homes.join(sales, "user_uuid", "left").groupBy("country_code", "town")
              .agg(F.count("user_uuid").alias("customers"), F.sum("order_lines").alias("order_lines"), F.sum("revenue").alias("revenue"))
              .withColumn("stores", none))
    shops = (star.stores.select("country_code", F.col("locality").alias("town"), "store_code").distinct()
             .groupBy("country_code", "town").agg(F.count("store_code").alias("stores"))
             .withColumns({"customers": none, "order_lines": none, "revenue": F.lit(None).cast(people.schema["revenue"].dataType)}))
    return people.unionByName(shops).groupBy("country_code", "town").agg(
        F.sum("customers").alias("customers"), F.coalesce(F.sum("order_lines"), none).alias("order_lines"),
        money(F.sum("revenue")).alias("total_sales"), F.sum("stores").alias("stores"))
