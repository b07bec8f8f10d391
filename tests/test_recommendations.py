"""Recommendations on made-up customers whose tastes are known, and the search against scoring every pair."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from starfold.plans.recommendations import TRIED, best_of, best_settings, best_unowned, recommend

ORDERS = "user_uuid string, product_code string"
PRODUCTS = "product_code string, still_available boolean"


def test_best_unowned_equals_scoring_every_pair(spark):
    rng = np.random.default_rng(3)
    people, items = rng.integers(-3, 4, (40, 3)), rng.integers(-3, 4, (25, 3))  # whole numbers: many ties
    owned = [sorted(rng.choice(25, rng.integers(0, 25), replace=False).tolist()) for _ in people]
    customers = spark.createDataFrame([(i, list(map(float, f)), o) for i, (f, o) in enumerate(zip(people, owned))],
                                      "customer int, features array<float>, owned array<int>")
    table = spark.createDataFrame([(i, list(map(float, f))) for i, f in enumerate(items)], "item int, features array<float>")
    want = {i: [(b, float(p @ items[b])) for b in sorted(set(range(25)) - set(o), key=lambda b: (-(p @ items[b]), b))[:6]]
            for i, (p, o) in enumerate(zip(people, owned))}
    for block in (1000, 7):  # one pass, and several whose best are ranked together
        got = {i: [] for i in want}
        for r in best_unowned(customers, table, 6, block).collect():
            got[r["customer"]].append((r["item"], r["score"]))
        assert {i: sorted(g, key=lambda b: (-b[1], b[0]))[:6] for i, g in got.items()} == want


def test_search_ends_when_no_later_product_can_score_as_high():
    """Products sell like a long tail: with a hundred times as many, a customer is still scored against the popular ones."""
    rng = np.random.default_rng(4)
    ids = np.arange(100_000)
    factors = (rng.random((len(ids), 4)) / (1 + ids[:, None])).astype(np.float32)
    order = np.argsort(-np.linalg.norm(factors, axis=1), kind="stable")
    people = pd.DataFrame({"customer": range(50), "features": list(rng.random((50, 4))), "owned": [list(range(i)) for i in range(50)]})
    seen = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            seen.append(key)
            return super().__getitem__(key)

    got = best_of(5, ids[order], factors[order].view(Watched), people)
    assert max(key.stop for key in seen if isinstance(key, slice)) < 5_000
    for customer, rows in got.groupby("customer"):
        scores = factors @ people["features"][customer].astype(np.float32)
        scores[:customer] = -np.inf
        assert rows["item"].tolist() == np.argsort(-scores, kind="stable")[:5].tolist()


def test_suggests_what_others_of_the_same_taste_buy(spark):
    rng = random.Random(1)
    tastes = [[f"{t}-{i:02d}" for i in range(12)] for t in "abcde"]
    rows = [(f"{t}{u}", p) for t, taste in zip("abcde", tastes) for u in range(60) for p in rng.sample(taste, 7)]
    rows += [(f"{t}{u}", "hot") for t in "abcde" for u in range(60) if u % 3]  # most own the most popular product
    rows += [(None, "a-01"), ("a1", None), ("a1", "hot"), ("a1", "hot")]
    products = [(p, p != "a-00") for taste in tastes for p in taste] + [("hot", True), ("never-sold", True), (None, True)]
    orders = spark.createDataFrame(rows, ORDERS)
    found = recommend(orders, spark.createDataFrame(products, PRODUCTS), k=4).collect()
    bought = set(rows)
    assert not bought & {(r["user_uuid"], r["product_code"]) for r in found}
    assert {r["product_code"] for r in found}.isdisjoint({"a-00", "never-sold"})
    assert sorted(r["rank"] for r in found if r["user_uuid"] == "b7") == [1, 2, 3, 4]
    own = [r["user_uuid"][0] == r["product_code"][0] for r in found if r["product_code"] != "hot"]
    assert len(own) > 1000 and sum(own) > 0.9 * len(own)  # a fifth would be chance, as with popular products for all


def test_settings_follow_the_purchases(spark):
    """Where all buy the popular products by chance, one factor is chosen, which ranks by popularity."""
    rng = random.Random(2)
    pairs = {(u, min(int(rng.paretovariate(0.7)), 60)) for u in range(400) for _ in range(6)}
    table = spark.createDataFrame(sorted(pairs), "customer int, item int").withColumn("times", F.lit(1.0).cast("float"))
    assert best_settings(table, 5) == TRIED[0]


def test_nothing_bought(spark):
    none = recommend(spark.createDataFrame([(None, "a"), ("u", None)], ORDERS), spark.createDataFrame([("a", True)], PRODUCTS))
    assert none.columns == ["user_uuid", "rank", "product_code", "score"] and none.count() == 0
    one = recommend(spark.createDataFrame([("u", "a")], ORDERS), spark.createDataFrame([("a", True)], PRODUCTS))
    assert one.count() == 0
