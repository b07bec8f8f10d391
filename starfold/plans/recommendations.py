"""Products a customer may want next, learned from what all customers bought.

Purchases are implicit feedback: that a customer bought a product says they like it, and how often says how sure
that is. Spark's alternating least squares factors the customer-product matrix, so customers with similar purchases get
similar factors. Each customer's factors are then scored against the catalogue where the customer's row lies; what
they already own is left out there, so no table of all customer-product pairs is ever made. Products with long factors come
first, and a customer's search ends when no later product can score as high as what is found.

How many tastes there are to tell apart depends on the trade: with too many factors, chance purchases pass for taste, and
with a single one everybody is offered the most popular products. So one purchase in five is held back, each of some
settings is judged by how many of these it suggests, and the best one learns from all purchases.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators.ranks import running_totals
from starfold.session import checkpoint_dir

CELLS = 1 << 23  # scores held at once by a task


class Settings(NamedTuple):
    """``factors`` per customer and product, how much a repeated purchase counts, and what keeps factors small."""

    factors: int
    confidence: float
    penalty: float


TRIED = (Settings(1, 1.0, 0.1), Settings(8, 1.0, 1.0), Settings(16, 10.0, 0.1))


def numbered(rows: DataFrame, column: str, out: str) -> DataFrame:
    """The distinct values of ``column`` with their position in its order, from 0. NULL gets none."""
    values = rows.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_one", F.lit(1))
    placed = running_totals(values, [F.col(column).asc()], "_one")
    return placed.select(column, (F.col("position") - 1).cast("int").alias(out)).checkpoint()


def best_of(k: int, ids: np.ndarray, factors: np.ndarray, batch: pd.DataFrame) -> pd.DataFrame:
    """``customer``, ``item`` and ``score`` of the ``k`` best of ``ids`` outside ``owned`` for each customer of ``batch``.

    ``factors`` lie in falling order of their length. No score exceeds the product of both lengths, so a customer is
    done once their ``k``-th best exceeds it for the next item. The rest of the catalogue can't change the result."""
    n, people = len(batch), np.stack(batch["features"].to_numpy()).astype(np.float32)
    reach, lengths = np.linalg.norm(people, axis=1) * 1.0001, np.linalg.norm(factors, axis=1)  # more than rounding can add
    by_id = np.argsort(ids)
    who, what = np.repeat(np.arange(n), batch["owned"].map(len)), np.concatenate(batch["owned"].to_numpy()).astype(ids.dtype)
    at = by_id[np.minimum(np.searchsorted(ids, what, sorter=by_id), len(ids) - 1)]
    there = np.flatnonzero(ids[at] == what)
    there = there[np.argsort(at[there], kind="stable")]
    who, at = who[there], at[there]
    best, items = np.full((n, k), -np.inf, np.float32), np.zeros((n, k), ids.dtype)
    left, start, width = np.arange(n), 0, 256
    while len(left) and start < len(ids):
        stop = min(len(ids), start + max(1, min(width, CELLS // len(left))))
        scores = people[left] @ factors[start:stop].T
        row = np.full(n, -1)
        row[left] = np.arange(len(left))
        some = slice(*np.searchsorted(at, [start, stop]))
        known = row[who[some]] >= 0
        scores[row[who[some]][known], at[some][known] - start] = -np.inf
        good = (scores >= best[left, -1:]) & (scores > -np.inf)
        many = np.flatnonzero(good.sum(axis=1) > k)
        good[many] &= scores[many] >= np.partition(scores[many], -k, axis=1)[:, -k:].min(axis=1, keepdims=True)
        r, c = np.nonzero(good)
        changed = np.unique(left[r])
        whose = np.concatenate([np.repeat(changed, k), left[r]])
        value = np.concatenate([best[changed].ravel(), scores[r, c]])
        item = np.concatenate([items[changed].ravel(), ids[start + c]])
        order = np.lexsort((item, -value, whose))
        first = np.searchsorted(whose[order], changed)
        top = order[first[:, None] + np.arange(k)]
        best[changed], items[changed] = value[top], item[top]
        if stop < len(ids):
            left = left[~(best[left, -1] > reach[left] * lengths[stop])]
        start, width = stop, 2 * width
    r, c = np.nonzero(best > -np.inf)
    return pd.DataFrame({"customer": batch["customer"].to_numpy()[r], "item": items[r, c], "score": best[r, c].astype(float)})


def best_unowned(customers: DataFrame, items: DataFrame, k: int, block: int = 200_000) -> DataFrame:
    """``customer``, ``item`` and ``score`` of each customer's ``k`` best items outside their ``owned``; ties go to the
    smaller item. Both sides have ``features``. Tasks get up to ``block`` items at a time, those with the longest
    features first. A larger catalogue takes several passes over the customers that its next items can still reach; their
    best are ranked together."""
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    items = items.select("item", "features", length.alias("length"), F.lit(1).alias("_one"))
    passes = -(-items.count() // block)
    if passes > 1:
        items = running_totals(items, [F.col("length").desc(), F.col("item").asc()], "_one").checkpoint()
    found = customers.sparkSession.createDataFrame([], "customer int, item int, score double") if not passes else None
    for turn in range(passes):
        part = items.where(F.col("position").between(turn * block + 1, (turn + 1) * block)) if passes > 1 else items
        part = part.select("item", "features").toPandas()
        ids, factors = part["item"].to_numpy(), np.stack(part["features"].to_numpy()).astype(np.float32)
        order = np.lexsort((ids, -np.linalg.norm(factors, axis=1)))
        ids, factors = ids[order], factors[order]
        if turn:  # customers whose k-th best so far is out of reach for all that follows are done
            kth = F.try_element_at(F.sort_array(F.collect_list("score"), asc=False), F.lit(k))
            reached = found.groupBy("customer").agg(kth.alias("kth"))
            longest = float(np.linalg.norm(factors[0])) * 1.0001
            customers = (customers.join(reached, "customer", "left")
                         .where(F.col("kth").isNull() | (F.col("kth") <= length * longest)).drop("kth").checkpoint())

        def score(batches: Iterator[pd.DataFrame], ids=ids, factors=factors) -> Iterator[pd.DataFrame]:
            return (best_of(k, ids, factors, batch) for batch in batches if len(batch))

        best = customers.mapInPandas(score, "customer int, item int, score double")
        best = best.checkpoint() if passes > 1 else best
        found = best if found is None else found.unionByName(best)
    return found


def suggest(pairs: DataFrame, items: DataFrame, k: int, settings: Settings, rounds: int = 10, seed: int = 5) -> DataFrame:
    """``customer``, ``item``, ``score`` and ``rank`` of the ``k`` of ``items`` that suit each customer of ``pairs`` best."""
    model = ALS(rank=settings.factors, maxIter=rounds, regParam=settings.penalty, alpha=settings.confidence, implicitPrefs=True,
                seed=seed, userCol="customer", itemCol="item", ratingCol="times").fit(pairs)
    owned = pairs.groupBy("customer").agg(F.collect_list("item").alias("owned"))
    customers = model.userFactors.withColumnRenamed("id", "customer").join(owned, "customer")
    offered = model.itemFactors.withColumnRenamed("id", "item").join(items, "item", "left_semi")
    place = F.struct((-F.col("score")).alias("cost"), "item")
    best = best_unowned(customers, offered, k).groupBy("customer").agg(F.slice(F.sort_array(F.collect_list(place)), 1, k).alias("best"))
    return (best.select("customer", F.posexplode("best").alias("at", "one"))
            .select("customer", F.col("one.item").alias("item"), (-F.col("one.cost")).alias("score"), (F.col("at") + 1).alias("rank")))


def best_settings(pairs: DataFrame, k: int, tried: Sequence[Settings] = TRIED) -> Settings:
    """Those of ``tried`` that suggest most of the purchases held back; the first of equals."""
    held = F.pmod(F.xxhash64("customer", "item"), F.lit(5)) == 0
    known, hidden = pairs.where(~held), pairs.where(held).select("customer", "item")
    if len(tried) == 1 or known.isEmpty():
        return tried[0]
    return max(tried, key=lambda s: suggest(known, known, k, s).join(hidden, ["customer", "item"], "left_semi").count())


def recommend(orders: DataFrame, products: DataFrame, k: int = 10, tried: Sequence[Settings] = TRIED) -> DataFrame:
    """``user_uuid``, ``rank`` (from 1), ``product_code`` and ``score`` of the ``k`` products that suit each customer best.

    Suggested are products that are still available and that the customer has not bought; a customer who has
    nearly all gets fewer. Lines without customer or product teach nothing."""
    checkpoint_dir(orders.sparkSession)
    bought = orders.groupBy("user_uuid", "product_code").agg(F.count(F.lit(1)).cast("float").alias("times")).na.drop().checkpoint()
    if bought.isEmpty():
        return orders.sparkSession.createDataFrame([], "user_uuid string, rank int, product_code string, score double")
    users, codes = numbered(bought, "user_uuid", "customer"), numbered(bought, "product_code", "item")
    pairs = bought.join(users, "user_uuid").join(codes, "product_code").select("customer", "item", "times").checkpoint()
    sold = codes.join(products.where("still_available"), "product_code", "left_semi")
    return (suggest(pairs, sold, k, best_settings(pairs, k, tried)).join(users, "customer").join(codes, "item")
            .select("user_uuid", "rank", "product_code", "score"))
