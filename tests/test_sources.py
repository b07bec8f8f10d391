"""Connectors: CSV quirks, both JSON layouts, paged documents, REST retries and a JDBC round trip."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starfold.operators.cleaning import clean_stores
from starfold.plans import pipeline
from starfold.plans.quality import unfetched_store_ids
from starfold.schemas import RAW_SCHEMAS
from starfold.sources import documents, files, jdbc, rest
from starfold.sources.feeds import read_feed
from starfold.sources.sinks import write_jdbc, write_table


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def test_csv_feed_keeps_quoted_fields_and_nulls_sentinels(spark, scratch):
    # Made-up catalogue rows with a blank first header, a quoted comma, doubled quotes and a line break.
    text = (',product_name,product_price,weight,category,EAN,date_added,uuid,removed,product_code\n'
            '0,"Tea, green",£2.50,100g,food-and-drink,123,2020-01-01,u-1,Removed,a1-1\n'
            '1,"The ""best"" mug",£9.99,N/A,homeware,456,2021-02-03,u-2,Still_avaliable,b2-2\n'
            '2,"Two\nlines",£1,299.00,1kg,diy,789,2022-03-04,u-3,Removed,c3-3\n')
    path = f"{scratch}/products.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    rows = {r._c0: r for r in files.read_csv_feed(spark, path, RAW_SCHEMAS["product_rows"]).collect()}
    assert rows[0].product_name == "Tea, green" and rows[0].product_price == "£2.50"
    assert rows[1].product_name == 'The "best" mug' and rows[1].weight is None
    assert rows[2].product_name == "Two\nlines"


def test_json_layouts_give_the_same_rows(spark, scratch):
    records = [{"timestamp": "10:00:00", "month": "2", "year": "2020", "day": "1", "time_period": "Morning",
                "date_uuid": f"d-{i}"} for i in range(4)]
    with open(f"{scratch}/records.json", "w") as f:
        json.dump(records, f)
    os.makedirs(f"{scratch}/cols")
    for part, chunk in enumerate((records[:2], records[2:])):
        by_column = {c: {str(i): r[c] for i, r in enumerate(chunk)} for c in records[0]}  # labels reused
        with open(f"{scratch}/cols/part{part}.json", "w") as f:
            json.dump(by_column, f)
    schema = RAW_SCHEMAS["date_details"]
    a = files.read_json_records(spark, f"{scratch}/records.json", schema)
    b = files.read_json_columns(spark, f"{scratch}/cols", schema).drop("_file", "_row")
    assert sorted(a.collect()) == sorted(b.collect())
    assert b.count() == 4


def test_fragments_stack_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2.5)], "s string, w double")
    got = files.stack_fragments([a, b]).collect()
    assert [tuple(r) for r in got] == [(1, "x", None), (None, "y", 2.5)]


def test_document_pages_keep_file_and_page_and_drop_headers(spark, scratch):
    header = "card_number|expiry_date|card_provider|date_payment_confirmed"
    for f in range(2):
        pages = []
        for p in range(3):
            # Made-up card numbers, not real cards.
            lines = [header] + [f"{4000 + f * 100 + p * 10 + i}|0{i + 1}/26|VISA|2020-01-0{i + 1}" for i in range(3)]
            pages.append("\n".join(lines))
        with open(f"{scratch}/cards_{f}.txt", "w") as out:
            out.write("\f".join(pages))
    rows = documents.scan_card_pages(spark, f"{scratch}/*.txt", documents.paged_text_extractor()).collect()
    assert len(rows) == 2 * 3 * 3
    assert len({r.card_number for r in rows}) == len(rows)
    assert {(r.source_file.removeprefix("file:"), r.page) for r in rows} == {
        (f"{scratch}/cards_{f}.txt", p) for f in range(2) for p in (1, 2, 3)}


def test_documents_of_one_name_stay_apart_and_long_rows_stay_whole(spark, scratch):
    for folder, line in (("a", "1|01/26|VISA|2020-01-01|x|y"), ("b", "2|01/26")):  # made-up card numbers
        os.mkdir(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/cards.txt", "w") as out:
            out.write(line)
    rows = documents.scan_card_pages(spark, f"{scratch}/*/*.txt", documents.paged_text_extractor()).collect()
    assert len({r.source_file for r in rows}) == 2
    assert {r.card_number: r.more_cells for r in rows} == {"1": ["x", "y"], "2": None}


def test_rest_fan_out_retries_and_reports_failures(spark, scratch):
    # A made-up store service: id 3 fails once, id 5 never succeeds, the rest answer at once.
    def fetch(i):
        marker = f"{scratch}/failed-once-{i}"
        if i == 5:
            return 503, '{"message": "unavailable"}'
        if i == 3 and not os.path.exists(marker):
            open(marker, "w").close()
            return 500, '{"message": "error"}'
        body = {"index": i, "store_code": f"ST-{i:04d}", "country_code": "GB", "store_type": "Local",
                "address": "1 Road", "locality": "Town", "longitude": "1.5", "latitude": "50.1",
                "staff_numbers": "12", "opening_date": "2010-01-02", "continent": "Europe", "lat": None}
        return 200, json.dumps(body)

    responses = rest.fetch_all(spark, 8, fetch, partitions=3, max_attempts=3, backoff_seconds=0.0).cache()
    attempts = {r.store_id: r.n for r in responses.groupBy("store_id").agg(F.count("*").alias("n")).collect()}
    assert attempts[3] == 2 and attempts[5] == 3 and attempts[0] == 1
    lost = unfetched_store_ids(responses).collect()
    assert [(r.store_id, r.attempts, r.last_status) for r in lost] == [(5, 3, 503)]
    assert clean_stores(responses).count() == 7


def test_jdbc_catalog_routing_partitioned_reads_and_replace(spark, data_root, scratch):
    url = "jdbc:derby:memory:starfold_sources;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    folder = f"{data_root}/sf0.001"
    for name in ("legacy_users", "orders_table", "card_details", "product_rows"):
        write_jdbc(read_feed(spark, folder, name), url, name, props)
    catalog = "SELECT TABLENAME AS table_name FROM SYS.SYSTABLES WHERE TABLETYPE = 'T'"
    listed = {r.table_name.lower() for r in jdbc.list_tables(spark, url, catalog, props).collect()}
    assert {"legacy_users", "orders_table", "card_details", "product_rows"} <= listed
    parts = jdbc.read_table(spark, url, "ORDERS_TABLE", props, "index", num_partitions=4)
    assert parts.rdd.getNumPartitions() == 4
    assert parts.count() == read_feed(spark, folder, "orders_table").count()
    summary = {r.source_table: r for r in
               pipeline.ingest_database(spark, url, scratch, props, catalog, num_partitions=3).collect()}
    assert set(summary) == {"legacy_users", "orders_table"}
    assert summary["orders_table"].rows_written == spark.read.parquet(f"{scratch}/orders_table").count()
    with pytest.raises(KeyError):
        pipeline.read_database_table(spark, url, "no_such_table", props, catalog)
    write_jdbc(read_feed(spark, folder, "card_details").limit(5), url, "card_details", props)
    assert jdbc.read_table(spark, url, "CARD_DETAILS", props).count() == 5


def test_parquet_sink_replaces_contents(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(10), path)
    write_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_partitioned_sink_rewrites_only_its_partitions(spark, scratch):
    from starfold.sources.sinks import write_partitioned
    path = f"{scratch}/p"
    write_partitioned(spark.createDataFrame([(2020, 1), (2021, 2)], "y int, v int"), path, ["y"])
    write_partitioned(spark.createDataFrame([(2021, 5)], "y int, v int"), path, ["y"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).select("y", "v").collect()) == [(2020, 1), (2021, 5)]
