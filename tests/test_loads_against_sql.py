"""Each cleaner equals its reference SQL on the sample feeds and on the odd feeds."""

import pytest

from starfold import jobs
from starfold.operators import cleaning_sql as C
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (jobs.load_dim_users, C.DIM_USERS_SQL),
    (jobs.load_dim_card_details, C.DIM_CARD_DETAILS_SQL),
    (jobs.load_dim_store_details, C.DIM_STORE_DETAILS_SQL),
    (jobs.load_dim_products, C.DIM_PRODUCTS_SQL),
    (jobs.load_orders_fact, C.FACT_SQL),
    (jobs.load_dim_date_times, C.DIM_DATE_TIMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    actual = spark_rows(job(spark, path))
    expected = duck_rows(duck(path), sql)
    assert_same_rows(actual, expected)
