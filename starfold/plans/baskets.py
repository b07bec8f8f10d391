"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators.joins import small_side
from starfold.session import checkpoint_dir


def basket_pairs(bought: DataFrame) -> DataFrame:
    """``product_a`` < ``product_b`` and ``customers``, the customers of ``bought`` who have both."""
    items = bought.groupBy("user_uuid").agg(F.sort_array(F.collect_list("product_code")).alias("items"))
    firsts = items.select("items", F.posexplode("items").alias("at", "product_a"))
    return (firsts.select("product_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers")))


def in_reach(bought: DataFrame, k: int, head: int = 200) -> DataFrame:
    """The rows of ``bought`` whose product can be in one of the ``k`` pairs with the most customers, ties included.

    A pair has no more customers than either product. The ``k``-th best pair among the ``head`` most bought products
    has at most as many customers as the ``k``-th best of all, so a product with fewer is in none of these."""
    products = bought.groupBy("product_code").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    most = products.orderBy(F.desc("n"), "product_code").limit(head).select("product_code")
    pairs = basket_pairs(bought.join(F.broadcast(most), "product_code", "left_semi"))
    top = [r.customers for r in pairs.orderBy(F.desc("customers")).limit(k).select("customers").collect()]
    if len(top) < k:
        return bought
    return bought.join(small_side(products.where(F.col("n") >= top[-1]).select("product_code")), "product_code", "left_semi")


def copurchase_pairs(orders: DataFrame, k: int = 20, basket: int = 500) -> DataFrame:
    """The ``k`` product pairs with the most customers in common, two at least; ties by product codes.

    Products with too few customers for any of these pairs are left out first. Pairs are formed within baskets of up to
    ``basket`` products only. A larger basket adds at most one customer to
    any pair. So once fewer such baskets exist than the k-th best pair has customers without them, a pair in none of
    the small baskets can't be among the best, and large baskets are only asked about pairs that still can. Until
    then the limit rises, which leaves fewer large ones. The result is exact."""
    checkpoint_dir(orders.sparkSession)
    bought = in_reach(orders.select("user_uuid", "product_code").distinct().checkpoint(), k)
    sizes = bought.groupBy("user_uuid").agg(F.count(F.lit(1)).alias("n"))
    best = [F.desc("customers"), "product_a", "product_b"]
    while True:
        large = sizes.where(F.col("n") > basket).select("user_uuid").checkpoint()
        many = large.count()
        if not many:
            return basket_pairs(bought).where("customers > 1").orderBy(*best).limit(k)
        pairs = basket_pairs(bought.join(small_side(large), "user_uuid", "left_anti"))
        top = [r.customers for r in pairs.orderBy(*best).limit(k).select("customers").collect()]
        if len(top) == k and many < top[-1]:
            break
        basket *= 4
    open_ = pairs.where(F.col("customers") >= top[-1] - many)
    in_large = bought.join(small_side(large), "user_uuid")
    more = (open_.join(in_large.withColumnRenamed("product_code", "product_a"), "product_a")
            .join(in_large.withColumnRenamed("product_code", "product_b"), ["product_b", "user_uuid"])
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("more")))
    total = (F.col("customers") + F.coalesce("more", F.lit(0))).alias("customers")
    return (open_.join(more, ["product_a", "product_b"], "left").select("product_a", "product_b", total)
            .where("customers > 1").orderBy(*best).limit(k))
