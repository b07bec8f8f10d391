"""The business reports equal their reference SQL, in order, on the sample feeds and the odd feeds."""

import pytest

from starfold import jobs
from starfold.plans import reports_sql as Q
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (jobs.stores_by_country, Q.STORES_BY_COUNTRY_SQL),
    (jobs.top_localities, Q.TOP_LOCALITIES_SQL),
    (jobs.top_sales_months, Q.TOP_SALES_MONTHS_SQL),
    (jobs.sales_by_channel, Q.SALES_BY_CHANNEL_SQL),
    (jobs.sales_share_by_store_type, Q.SALES_SHARE_BY_STORE_TYPE_SQL),
    (jobs.top_year_months, Q.TOP_YEAR_MONTHS_SQL),
    (jobs.staff_by_country, Q.STAFF_BY_COUNTRY_SQL),
    (jobs.country_sales_by_store_type, Q.COUNTRY_SALES_BY_STORE_TYPE_SQL),
    (jobs.sales_velocity, Q.SALES_VELOCITY_SQL),
    (jobs.best_month_per_year, Q.BEST_MONTH_PER_YEAR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    actual = spark_rows(job(spark, path))
    expected = duck_rows(duck(path), sql)
    assert_same_rows(actual, expected, ordered=True)
