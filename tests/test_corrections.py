"""Cases that once went wrong: rounding, white space, boundaries of ranges, folder feeds, and stopped loads."""

import datetime as dt
import decimal
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from starfold import jobs
from starfold.plans import pipeline
from starfold.plans.estimates import user_identity_clusters
from starfold.plans.sales import percentage
from starfold.sources import rest


@pytest.fixture
def scratch():
    path = tempfile.mkdtemp(prefix="corrections-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def test_percentages_are_rounded_once(spark):
    rows = [("123449996", "1000000000"), ("-50", "100"), ("1", "8"), ("5", "0"), ("1", "-3")]
    df = spark.createDataFrame([(decimal.Decimal(a), decimal.Decimal(b)) for a, b in rows], "a decimal(38,2), b decimal(38,2)")
    got = [r[0] and str(r[0]) for r in df.select(percentage(F.col("a"), F.col("b"))).collect()]
    assert got == ["12.34", "-50.00", "12.50", None, "-33.33"]


def test_white_space_of_any_kind_around_an_address(spark):
    users = spark.createDataFrame([("a", "x@y.z\t", None), ("b", " X@y.z", None), ("c", "w@y.z", None)],
                                  "user_uuid string, email_address string, phone_number string")
    assert {r.user_uuid: r.cluster_id for r in user_identity_clusters(users).collect()} == {"a": "a", "b": "a", "c": "c"}


def test_streams_read_feeds_of_several_files(spark, data_root, scratch):
    for feed in ("orders_table", "date_details", "store_responses", "product_rows"):
        spark.read.parquet(f"{data_root}/sf0.001/{feed}.parquet").repartition(3).write.parquet(f"{scratch}/{feed}.parquet")
    assert jobs.stream_orders_to_fact(spark, scratch).count() == jobs.load_orders_fact(spark, scratch).count() > 0
    assert jobs.stream_sale_times_dedup(spark, scratch).count() == jobs.load_dim_date_times(spark, scratch).count() > 0
    batch = {tuple(r) for r in jobs.sales_share_by_store_type(spark, scratch).select("store_type", "total_sales").collect()}
    assert {(r.store_type, r.total_sales) for r in jobs.stream_revenue_by_store_type(spark, scratch).collect()} == batch


def test_a_stopped_rerun_leaves_the_published_star(spark, data_root, scratch, monkeypatch):
    feeds = f"{data_root}/sf0.001"
    pipeline.run_full_load(spark, feeds, scratch).collect()
    if pipeline.latest_publication(spark, scratch) is None:
        # The sample has violations; publish its first run as if it had none.
        run = next(r[0] for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/runs")
                   .select(F.regexp_extract("path", "/runs/([^/]+)/", 1)).limit(1).collect())
        spark.createDataFrame([(run, dt.datetime(2023, 1, 1))], "run_id string, published_at timestamp").write.parquet(f"{scratch}/published")
    before = pipeline.published_star(spark, scratch).products.count()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(pipeline, "conform_star", stop)
    with pytest.raises(KeyboardInterrupt):
        pipeline.run_full_load(spark, feeds, scratch)
    assert pipeline.published_star(spark, scratch).products.count() == before > 0


def test_a_reset_connection_is_a_retryable_answer(monkeypatch):
    def reset(*_, **__):
        raise ConnectionResetError("reset")

    monkeypatch.setattr(rest.urllib.request, "urlopen", reset)
    assert rest.http_fetcher("http://store.invalid/")(1)[0] in rest.RETRY_STATUSES
