"""Product pairs with few customers of everything, against counting all pairs of made-up baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starfold.plans.baskets import copurchase_pairs, in_reach


@pytest.mark.parametrize("large,basket", [(0, 10), (2, 10), (9, 10), (3, 2)])
def test_pairs_are_exact_whatever_the_baskets(spark, large, basket):
    rng = random.Random(large)
    codes = [f"p-{i:03d}" for i in range(80)]
    baskets = [set(rng.choices(codes[:12], k=rng.randrange(1, 8))) for _ in range(150)] + [set(rng.sample(codes, 70)) for _ in range(large)]
    rows = [(str(u), p) for u, b in enumerate(baskets) for p in b for _ in range(rng.randrange(1, 3))]
    count = Counter(pair for b in baskets for pair in combinations(sorted(b), 2))
    want = sorted(((a, b, n) for (a, b), n in count.items() if n > 1), key=lambda r: (-r[2], r[0], r[1]))[:20]
    orders = spark.createDataFrame(rows, "user_uuid string, product_code string")
    assert [tuple(r) for r in copurchase_pairs(orders, basket=basket).collect()] == want
    assert copurchase_pairs(orders.limit(0)).count() == 0


def test_products_with_too_few_customers_make_no_pairs(spark):
    rows = [(f"u{i}", p) for i in range(30) for p in ("a", "b", "c", *[f"rare-{i}-{j}" for j in range(20)])]
    bought = spark.createDataFrame(rows, "user_uuid string, product_code string")
    kept = in_reach(bought, 3)
    assert {r.product_code for r in kept.collect()} == {"a", "b", "c"}
    assert in_reach(bought.where("product_code = 'a'"), 3).count() == 30  # no pairs to compare with: all stay
