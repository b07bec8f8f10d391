"""Streams stopped part-way and restarted from their checkpoints end with exactly the batch results."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from starfold import jobs
from starfold.plans import reports
from starfold.plans.star import star_from_feeds
from starfold.streaming import jobs as streams
from starfold.streaming.tables import KeyedTable
from tests.compare import assert_same_rows, spark_rows


def _land(src: str, landing: str, feed: str, parts: list[tuple[int, int]], order: list[int]) -> list[str]:
    """Write row ranges of a feed as separate files into ``landing``, in the given arrival order."""
    table = pq.read_table(f"{src}/{feed}.parquet")
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i in order:
        lo, hi = parts[i]
        path = f"{landing}/{feed}-{len(paths):03d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def _ranges(n: int, k: int) -> list[tuple[int, int]]:
    step = (n + k - 1) // k
    return [(i, min(n, i + step)) for i in range(0, n, step)]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def _two_phase(spark, src, scratch, feed, k, start):
    """Land the first half of a feed, run, land the rest, run again from the same checkpoint."""
    landing = f"{scratch}/landing"
    n = pq.read_metadata(f"{src}/{feed}.parquet").num_rows
    parts = _ranges(n, k)
    half = len(parts) // 2
    _land(src, landing, feed, parts[:half], list(range(half)))
    start(streams.feed_stream(spark, landing, feed, f"{feed}-*.parquet", max_files_per_trigger=1)).awaitTermination()
    table = pq.read_table(f"{src}/{feed}.parquet")
    for j, (lo, hi) in enumerate(parts[half:], start=half):
        pq.write_table(table.slice(lo, hi - lo), f"{landing}/{feed}-{j:03d}.parquet")
    for _ in range(2):  # the second restart finds nothing new and must add nothing
        start(streams.feed_stream(spark, landing, feed, f"{feed}-*.parquet", max_files_per_trigger=1)).awaitTermination()


def test_orders_stream_restart_exactly_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    out, cp = f"{scratch}/fact", f"{scratch}/cp"
    _two_phase(spark, src, scratch, "orders_table", 5, lambda s: streams.orders_to_fact(s, out, cp))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(jobs.load_orders_fact(spark, src)))


def test_sale_time_stream_drops_late_repeats(spark, data_root, scratch):
    src = f"{data_root}/odd"
    out, cp = f"{scratch}/dates", f"{scratch}/cp"
    _two_phase(spark, src, scratch, "date_details", 4, lambda s: streams.sale_times_dedup(s, out, cp))
    assert_same_rows(spark_rows(spark.read.parquet(out)), spark_rows(jobs.load_dim_date_times(spark, src)))


def test_store_upserts_keep_latest_success(spark, data_root, scratch):
    src = f"{data_root}/sf0.1"
    held = KeyedTable(f"{scratch}/held", ["store_id"])
    cp = f"{scratch}/cp"
    landing = f"{scratch}/landing"
    n = pq.read_metadata(f"{src}/store_responses.parquet").num_rows
    parts = _ranges(n, 4)
    # The last part (late retries) arrives first and an early part arrives last: older responses
    # arriving after newer ones must not replace them.
    order = [len(parts) - 1, 1, 2, 0]
    _land(src, landing, "store_responses", parts, order)
    for _ in range(2):
        streams.store_upserts(streams.feed_stream(spark, landing, "store_responses", "store_responses-*.parquet",
                                                  max_files_per_trigger=1), held, cp).awaitTermination()
    got = streams.stores_from_upserts(held.current(spark))
    assert_same_rows(spark_rows(got), spark_rows(jobs.load_dim_store_details(spark, src)))


def test_running_revenue_by_store_type_equals_batch(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    star = star_from_feeds(spark, src)
    totals = KeyedTable(f"{scratch}/totals", ["store_type"])
    cp = f"{scratch}/cp"
    _two_phase(spark, src, scratch, "orders_table", 4,
               lambda s: streams.revenue_by_store_type(s, star, totals, cp))
    got = {r.store_type: (r.order_lines, round(r.revenue, 2)) for r in totals.current(spark).collect()}
    batch = reports.sales_by_store_columns(star, ["store_type"]).collect()
    assert got == {r.store_type: (r.order_lines, round(r.revenue, 2)) for r in batch}


def test_daily_sales_stream_includes_late_lines(spark, data_root, scratch):
    src = f"{data_root}/odd"
    star = star_from_feeds(spark, src)
    totals = KeyedTable(f"{scratch}/daily", ["sale_date"])
    cp = f"{scratch}/cp"
    _two_phase(spark, src, scratch, "orders_table", 4, lambda s: streams.daily_sales(s, star, totals, cp))
    got = sorted((r.sale_date, r.order_lines, r.revenue) for r in totals.current(spark).collect())
    full = f"{scratch}/full"
    streams.daily_sales(streams.feed_stream(spark, src, "orders_table"), star, KeyedTable(full, ["sale_date"]),
                        f"{scratch}/cp-full").awaitTermination()
    expected = sorted((r.sale_date, r.order_lines, r.revenue) for r in KeyedTable(full, ["sale_date"]).current(spark).collect())
    assert got == expected


def test_streams_with_nothing_to_merge_return_empty_tables(spark, scratch):
    # A made-up feed folder where every store call failed and no order line survives cleaning.
    import datetime as dt
    from starfold.schemas import RAW_SCHEMAS
    folder = f"{scratch}/feeds"
    spark.createDataFrame([(1, dt.datetime(2023, 3, 1), 503, None)], RAW_SCHEMAS["store_responses"]) \
        .write.parquet(f"{folder}/store_responses.parquet")
    assert jobs.stream_store_upserts(spark, folder).count() == 0
