"""Brute-force checks for the forecast, the customer segments and the watermarked hourly stream."""

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow.parquet as pq

from starfold import jobs
from starfold.operators.cleaning_sql import STAR_CTES
from starfold.plans.star import star_from_feeds
from starfold.streaming import jobs as streams
from tests.compare import duck


def test_segments_follow_the_rules(spark, data_root):
    rows = jobs.customer_segments(spark, f"{data_root}/odd").collect()
    assert len({r.user_uuid for r in rows}) == len(rows)
    for r in rows:
        if r.r_score >= 4 and r.f_score >= 4 and r.m_score >= 4:
            expected = "champions"
        elif r.f_score >= 4:
            expected = "loyal"
        elif r.r_score >= 4 and r.f_score <= 2:
            expected = "new"
        elif r.r_score <= 2 and r.f_score >= 3:
            expected = "at_risk"
        elif r.r_score <= 2 and r.f_score <= 2:
            expected = "hibernating"
        else:
            expected = "needs_attention"
        assert r.segment == expected
        assert all(1 <= s <= 5 for s in (r.r_score, r.f_score, r.m_score))


def test_watermarked_hours_in_one_batch(spark, data_root):
    path = f"{data_root}/sf0.01"
    got = {(r.hour_start, r.sales) for r in jobs.stream_hourly_sales_watermarked(spark, path).collect()}
    con = duck(path)
    rows = con.execute(f"""
        WITH {STAR_CTES}, s AS (
          SELECT try_strptime(d.year || '-' || d.month || '-' || d.day || ' ' || d."timestamp", '%Y-%m-%d %H:%M:%S')
            AS sale_at FROM fact f JOIN dim_date_times d ON d.date_uuid = f.date_uuid)
        SELECT date_trunc('hour', sale_at) AS h, COUNT(*) FROM s WHERE sale_at IS NOT NULL
        GROUP BY 1 HAVING date_trunc('hour', sale_at) + INTERVAL 1 HOUR <= (SELECT MAX(sale_at) FROM s) - INTERVAL 6 HOUR
        """).fetchall()
    assert got == {(h, n) for h, n in rows}


def test_lines_behind_the_watermark_are_dropped(spark, data_root):
    scratch = tempfile.mkdtemp(prefix="run-")
    src = f"{data_root}/sf0.01"
    star = star_from_feeds(spark, src)
    times = {r.date_uuid: r.sale_at for r in star.date_times.selectExpr(
        "date_uuid", "try_make_timestamp_ntz(int(year), int(month), int(day), int(substr(timestamp, 1, 2)), "
        "int(substr(timestamp, 4, 2)), int(substr(timestamp, 7, 2))) AS sale_at").collect() if r.sale_at}
    table = pq.read_table(f"{src}/orders_table.parquet")
    cut = dt.datetime(2010, 1, 1)
    late_mask = [times.get((u or "").lower(), cut) < cut for u in table.column("date_uuid").to_pylist()]
    os.makedirs(f"{scratch}/landing")
    pq.write_table(table.filter([not m for m in late_mask]), f"{scratch}/landing/orders_table-000.parquet")
    out, cp = f"{scratch}/hours", f"{scratch}/cp"
    def run():
        lines = streams.feed_stream(spark, f"{scratch}/landing", "orders_table", "orders_table-*.parquet")
        return streams.hourly_sales_watermarked(lines, star, out, cp)

    run().awaitTermination()
    pq.write_table(table.filter(late_mask), f"{scratch}/landing/orders_table-001.parquet")
    run().awaitTermination()
    hours = spark.read.parquet(out).collect()
    assert hours and all(r.hour_start >= cut for r in hours), "lines far behind the watermark must not count"
