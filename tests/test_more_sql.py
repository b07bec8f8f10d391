"""Identity clusters, customer segments and the one-batch watermarked stream against reference SQL."""

import pytest

from starfold import jobs
from starfold.plans import analytics_sql, estimates_sql
from starfold.streaming import jobs_sql
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (jobs.user_identity_clusters, estimates_sql.USER_IDENTITY_CLUSTERS_SQL),
    (jobs.customer_segments, analytics_sql.CUSTOMER_SEGMENTS_SQL),
    (jobs.stream_hourly_sales_watermarked, jobs_sql.STREAM_HOURLY_SALES_WATERMARKED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, path)), duck_rows(duck(path), sql))
