"""Yearly customer snapshots and repaired order lines against reference SQL and on made-up rows."""

import pytest

from starfold import jobs
from starfold.plans import customers_sql
from starfold.plans.pipeline import warehouse_root
from starfold.plans.repairs import repaired_lines
from starfold.schemas import STAR_SCHEMAS
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (jobs.customer_year_snapshots, customers_sql.CUSTOMER_YEAR_SNAPSHOTS_SQL),
    (jobs.recover_order_lines, customers_sql.RECOVER_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    want = duck_rows(duck(path), sql)
    assert want
    assert_same_rows(spark_rows(job(spark, path)), want)


def test_only_a_single_candidate_repairs_a_line(spark):
    raw = [  # made-up lines: number, sale, customer, card, store, product, quantity
        (1, "d-1", "U-1", "c1", "S-1", "p-1", 1), (2, "d-2", "u-1", "c1", "S-1", "p-1", 2),
        (3, "d-3", "u-2", "c2", "S-1", "p-1", 3), (4, "d-4", "u-3", "c2", "S-1", "p-1", 4),
        (5, "d-5", None, "c1", "S1", "p1", 70000),  # all found
        (6, "d-6", None, "c2", "S-1", "p-1", 1),  # two customers have the card
        (7, "d-7", "U-1", None, "AB1", "p-1", 1),  # card found; two codes read AB1
        (8, None, None, None, None, None, None), (8, None, None, None, None, None, None),
    ]
    orders = spark.createDataFrame(raw, "level_0 long, date_uuid string, user_uuid string, card_number string, "
                                        "store_code string, product_code string, product_quantity long")
    stores = spark.createDataFrame([("S-1",), ("S-1",), ("A-B1",), ("AB-1",)], "store_code string")
    products = spark.createDataFrame([("p-1",)], "product_code string")
    assert sorted(map(tuple, repaired_lines(orders, stores, products).collect()), key=repr) == [
        (5, "d-5", "u-1", "c1", "S-1", "p-1", None, True),
        (6, "d-6", None, "c2", "S-1", "p-1", 1, False),
        (7, "d-7", "u-1", "c1", None, "p-1", 1, False),
        (8, None, None, None, None, None, None, False), (8, None, None, None, None, None, None, False)]
    assert repaired_lines(orders.limit(0), stores, products).count() == 0


def test_customers_are_scored_without_reading_the_lines_again(spark, data_root):
    assert jobs.customer_rfm_scores(spark, f"{data_root}/sf0.01").inputFiles() == []


def test_segments_are_formed_without_reading_the_lines_again(spark, data_root):
    assert jobs.customer_segments(spark, f"{data_root}/sf0.01").inputFiles() == []
