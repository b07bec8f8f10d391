"""A star published to the catalog bucketed on date_uuid joins the fact to sale times without a shuffle,
and gives the same answers."""

import contextlib
import io
import tempfile

from starfold.plans import pipeline, reports
from starfold.plans.star import star_from_feeds


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_bucketed_star_avoids_the_sale_shuffle(spark, data_root):
    src = star_from_feeds(spark, f"{data_root}/sf0.01")
    location = tempfile.mkdtemp(prefix="run-")
    pipeline.publish_to_catalog(src, "starfold_bucketed", location, buckets=8)
    star = pipeline.star_from_catalog(spark, "starfold_bucketed")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(reports.top_year_months(star))
        assert "hashpartitioning(date_uuid" not in plan
        assert sorted(map(tuple, reports.top_year_months(star).collect())) == \
            sorted(map(tuple, reports.top_year_months(src).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
