"""The sales mart, the sales cube, impossible travel and timed sales against reference SQL and hand-made rows."""

import pytest

from starfold import jobs
from starfold.plans import marts_sql as Q
from starfold.schemas import STAR_SCHEMAS
from starfold.streaming import jobs as streams
from starfold.streaming.tables import append_once
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [(jobs.build_sales_mart, Q.SALES_MART_SQL), (jobs.sales_cube, Q.SALES_CUBE_SQL), (jobs.card_impossible_travel, Q.IMPOSSIBLE_TRAVEL_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    want = duck_rows(duck(path), sql)
    assert want
    assert_same_rows(spark_rows(job(spark, path)), want, tol=1e-6)


def test_cube_does_not_shuffle_customers_once_for_every_subset(spark, data_root):
    plan = jobs.sales_cube(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan  # subsets are formed where a customer's groups lie


def test_timed_sales_hold_no_rows_in_memory(spark, data_root, tmp_path):
    feeds = [streams.feed_stream(spark, f"{data_root}/sf0.001", f) for f in ("orders_table", "date_details")]
    query = streams.timed_sales(*feeds, f"{tmp_path}/pairs", f"{tmp_path}/state")
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0 and query.lastProgress["stateOperators"] == []


def test_a_batch_that_runs_again_is_appended_once(spark, tmp_path):
    table, rows = f"{tmp_path}/table", spark.range(10, numPartitions=3)
    append_once(rows, table, 0)
    append_once(rows, table, 1)
    moved = next((tmp_path / "table").glob("part-*.parquet"))
    ids = [r.id for r in spark.read.parquet(str(moved)).collect()]
    batch = next(d for d in (tmp_path / "table/_batches").iterdir() if d.name.endswith("0"))
    moved.rename(batch / moved.name)  # as if the batch had been interrupted before its last file moved
    assert ids and spark.read.parquet(table).count() == 20 - len(ids)
    for _ in range(2):
        append_once(rows, table, 0)
        assert sorted(r.id for r in spark.read.parquet(table).collect()) == sorted([*range(10)] * 2)
