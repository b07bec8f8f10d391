"""Quality, integrity and load-summary jobs equal their reference SQL on the sample and odd feeds."""

import pytest

from starfold import jobs
from starfold.plans import quality_sql as Q
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

UNORDERED = [
    (jobs.conform_star, Q.CONFORM_STAR_SQL),
    (jobs.feed_row_accounting, Q.FEED_ROW_ACCOUNTING_SQL),
    (jobs.duplicate_feed_rows, Q.DUPLICATE_FEED_ROWS_SQL),
    (jobs.rejected_order_lines, Q.REJECTED_ORDER_LINES_SQL),
    (jobs.unfetched_store_ids, Q.UNFETCHED_STORE_IDS_SQL),
    (jobs.card_page_inventory, Q.CARD_PAGE_INVENTORY_SQL),
    (jobs.phone_number_compat, Q.PHONE_NUMBER_COMPAT_SQL),
    (jobs.weight_normalization_compat, Q.WEIGHT_NORMALIZATION_COMPAT_SQL),
    (jobs.next_sale_gap, Q.NEXT_SALE_GAP_SQL),
    (jobs.ingest_catalog, Q.INGEST_CATALOG_SQL),
    (jobs.run_full_load, Q.RUN_FULL_LOAD_SQL),
    (jobs.order_arrival_lateness, Q.ORDER_ARRIVAL_LATENESS_SQL),
    (jobs.store_fetch_attempts, Q.STORE_FETCH_ATTEMPTS_SQL),
]
ORDERED = [(jobs.busiest_sale_days, Q.BUSIEST_SALE_DAYS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", UNORDERED + ORDERED, ids=[c[0].__name__ for c in UNORDERED + ORDERED])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    actual = spark_rows(job(spark, path))
    expected = duck_rows(duck(path), sql)
    assert_same_rows(actual, expected, ordered=(job, sql) in ORDERED)
