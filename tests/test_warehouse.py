"""Written tables: loads and answers from them, the conforming part of a star, and a star kept by deliveries."""

import pytest
from pyspark.sql import functions as F

from starfold import jobs
from starfold.operators import integrity
from starfold.plans import answers, conforming, pipeline
from starfold.plans.incremental import IncrementalStar
from starfold.plans.star import star_from_feeds
from starfold.schemas import RAW_SCHEMAS
from starfold.session import BROADCAST_ROWS_CONF
from starfold.sources.feeds import read_feed
from tests.compare import assert_same_rows, spark_rows


def test_answers_come_from_written_tables(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    spark.conf.set(pipeline.WAREHOUSE_CONF, str(tmp_path))
    try:
        first = spark_rows(jobs.answer_business_questions(spark, folder))
        assert {r[0] for r in first} > {"stores_by_country", "top_year_months", "sales_velocity"}
        # A later session knows only the warehouse: no feed folder is named here.
        later = spark.newSession()
        later.conf.set(pipeline.WAREHOUSE_CONF, str(tmp_path))
        again = jobs.answers_from_warehouse(later)
        assert all(str(tmp_path) in f for f in again.inputFiles())
        assert_same_rows(spark_rows(again), first)
    finally:
        spark.conf.unset(pipeline.WAREHOUSE_CONF)
    star = star_from_feeds(spark, folder)
    for name, ask in answers.QUESTIONS.items():
        report = ask(star)
        want = [(name, i, c, None if r[c] is None else str(r[c])) for i, r in enumerate(report.collect(), 1) for c in report.columns]
        assert sorted(r for r in first if r[0] == name) == sorted(want, key=lambda r: r[:3])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_conforming_part_is_published_and_the_rest_explained(spark, data_root, tmp_path, folder):
    path, root = f"{data_root}/{folder}", str(tmp_path)
    report = {r.table_name: r for r in conforming.publish_conforming_star(spark, path, root).collect()}
    star, loaded = pipeline.published_star(spark, root), star_from_feeds(spark, path).tables()
    assert integrity.violations(star.tables()).count() == 0
    run = f"{root}/runs/{pipeline.latest_publication(spark, root)}"
    for name, rows in loaded.items():
        left = spark.read.parquet(f"{run}/_quarantine/{name}")
        both = star.table(name).unionByName(left.drop("reasons"))
        assert both.exceptAll(rows).count() == rows.exceptAll(both).count() == 0
        assert left.where(F.size("reasons") == 0).count() == 0
        assert (report[name].rows_loaded, report[name].rows_published, report[name].rows_quarantined) == (
            rows.count(), star.table(name).count(), left.count())
    # Every key that some sound dimension row has is still there.
    for name, key in conforming.PRIMARY_KEYS.items():
        sound = conforming.with_reasons(loaded[name], conforming.value_faults(name)).where(F.size("reasons") == 0)
        assert sound.select(key).na.drop().distinct().count() == star.table(name).count()


def test_reasons_cascade_from_dimension_to_fact(spark):
    # Made-up rows: one store code is too long, so its line goes too; one line names an unknown product.
    stores = spark.createDataFrame([("s-1", "a"), ("s-1", "b"), ("s-123456789012", "c"), (None, "d")], "store_code string, address string")
    full = stores.select(*[F.col(f.name) if f.name in stores.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in conforming.STAR_SCHEMAS["dim_store_details"]])
    stay, leave = conforming.split_dimension("dim_store_details", full)
    assert [(r.store_code, r.address) for r in stay.collect()] == [("s-1", "a")]
    assert {(r.address, *r.reasons) for r in leave.collect()} == {
        ("b", "primary_key:store_code"), ("c", "length:store_code"), ("d", "primary_key:store_code")}


@pytest.mark.parametrize("folder,parts,order", [("sf0.001", 3, (2, 0, 1)), ("odd", 2, (0, 1)), ("odd", 4, (3, 1, 2, 0))])
def test_deliveries_in_any_cut_and_order_give_the_full_load(spark, data_root, tmp_path, folder, parts, order):
    path = f"{data_root}/{folder}"
    star = IncrementalStar(spark, str(tmp_path))
    assert star.table("dim_users").count() == star.table("dim_store_details").count() == 0

    def delivery(part):
        return {name: read_feed(spark, path, name).where(F.pmod(F.xxhash64(*schema.names, F.lit(parts)), F.lit(parts)) == part)
                for name, schema in RAW_SCHEMAS.items()}

    for step, part in enumerate(order):
        if step == 1:  # one that fails on its way, and is then sent again
            bad = delivery(part)
            bad["store_responses"] = bad["store_responses"].withColumn("body", F.raise_error(F.lit("stopped")).cast("string"))
            with pytest.raises(Exception, match="stopped"):
                star.apply(str(part), bad)
        assert star.apply(str(part), delivery(part))
    assert not star.apply(str(order[0]), delivery(order[0]))
    for name, rows in star_from_feeds(spark, path).tables().items():
        got = star.table(name)
        assert got.exceptAll(rows).count() == rows.exceptAll(got).count() == 0, name
    assert {r.table_name: r["rows"] for r in star.summary().collect()} == {n: t.count() for n, t in star.star().tables().items()}


def test_dimension_rows_are_cleaned_once_for_both_parts(spark, data_root):
    rows = star_from_feeds(spark, f"{data_root}/sf0.001").date_times
    assert rows.inputFiles()
    assert [part.inputFiles() for part in conforming.split_dimension("dim_date_times", rows)] == [[], []]


def test_a_large_delivery_is_joined_to_the_table_once(spark, tmp_path, monkeypatch):
    star = IncrementalStar(spark, str(tmp_path))
    held = spark.createDataFrame([("a", None), ("b", "x")], "k string, t string")
    monkeypatch.setattr(star, "table", lambda name: held)
    rows = spark.createDataFrame([("a", None), ("b", None), ("b", "x"), (None, "y")], "k string, t string")
    joins = []
    for limit in ("0", "100"):
        spark.conf.set(BROADCAST_ROWS_CONF, limit)
        try:
            new = star._new_rows("t", rows)
        finally:
            spark.conf.unset(BROADCAST_ROWS_CONF)
        assert {tuple(r) for r in new.collect()} == {("b", None), (None, "y")}
        joins.append(new._jdf.queryExecution().optimizedPlan().toString().count("Join Left"))
    assert joins == [1, 2]  # a small one first picks its rows out of the table
