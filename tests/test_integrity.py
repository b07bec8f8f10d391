"""Planted violations are found, a clean star is published, and a failing run keeps the previous star."""

import datetime as dt
import os
import tempfile

import pytest

from starfold import jobs
from starfold.plans import pipeline
from starfold.schemas import RAW_SCHEMAS

# Made-up feeds: two users, cards, stores and products, three sales, all valid.
U1, U2 = "0a1b2c3d-0000-4000-8000-000000000001", "0a1b2c3d-0000-4000-8000-000000000002"
D = [f"1e2f3a4b-0000-4000-8000-00000000000{i}" for i in range(1, 4)]
P1, P2 = "0c0c0c0c-0000-4000-8000-000000000001", "0c0c0c0c-0000-4000-8000-000000000002"


def clean_feeds():
    store = ('{{"index": {i}, "address": "{i} Road", "longitude": "1.5", "lat": null, "locality": "Town", '
             '"store_code": "ST-{i:04d}", "staff_numbers": "12", "opening_date": "2010-01-02", '
             '"store_type": "Local", "latitude": "50.1", "country_code": "GB", "continent": "Europe"}}')
    t0 = dt.datetime(2023, 3, 1, 8, 0, 0)
    return {
        "legacy_users": [(0, "Ann", "Lee", "1980-01-02", "Co", "ann@example.test", "1 Road", "United Kingdom", "GB",
                          "020 7946 0000", "2010-05-06", U1),
                         (1, "Bo", "Kim", "1990-03-04", "Co", "bo@example.test", "2 Road", "Germany", "DE",
                          "030 1234", "2012-07-08", U2)],
        "card_details": [("f.pdf", 1, "4000000000000001", "09/26", "VISA", "2020-01-01"),
                         ("f.pdf", 1, "4000000000000002", "10/27", "VISA", "2021-02-02")],
        "store_responses": [(i, t0 + dt.timedelta(seconds=i), 200, store.format(i=i)) for i in range(2)],
        "product_rows": [(0, "Mug", "£2.50", "300g", "homeware", "123", "2020-01-01", P1, "Still_avaliable", "AB-1"),
                         (1, "Tea", "£10.00", "1kg", "food-and-drink", "456", "2021-01-01", P2, "Removed", "CD-2")],
        "orders_table": [(0, 10, D[0], None, None, U1, "4000000000000001", "ST-0000", "AB-1", None, 2),
                         (1, 11, D[1], None, None, U2, "4000000000000002", "ST-0001", "CD-2", None, 1),
                         (2, 12, D[2], None, None, U1, "4000000000000001", "ST-0001", "AB-1", None, 3)],
        "date_details": [("10:00:00", "2", "2020", "1", "Morning", D[0]),
                         ("12:00:00", "2", "2020", "1", "Midday", D[1]),
                         ("18:30:00", "10", "2021", "5", "Evening", D[2])],
    }


def write_feeds(spark, feeds, folder):
    os.makedirs(folder, exist_ok=True)
    for name, rows in feeds.items():
        (spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/{name}.parquet"))
    return folder


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-")


def violations(spark, folder):
    return {(r.table_name, r.column_name, r.rule, r.value, r.rows) for r in jobs.conform_star(spark, folder).collect()}


def test_clean_feeds_have_no_violations(spark, scratch):
    assert violations(spark, write_feeds(spark, clean_feeds(), f"{scratch}/clean")) == set()


def test_planted_width_format_and_type_violations(spark, scratch):
    feeds = clean_feeds()
    feeds["orders_table"][0] = feeds["orders_table"][0][:10] + (40000,)
    o = feeds["orders_table"][1]
    feeds["orders_table"][1] = o[:7] + ("ST-000000001",) + o[8:]        # 12 characters fit
    feeds["orders_table"].append((3, 13, D[2], None, None, U2, "4000000000000002", "ST-0000000001", "CD-2", None, 1))
    feeds["orders_table"].append((4, 14, D[2].upper(), None, None, "zzzzzzzz-0000-4000-8000-000000000009",
                                  "4000000000000002", "ST-0001", "CD-2", None, 1))
    got = violations(spark, write_feeds(spark, feeds, f"{scratch}/bad"))
    assert ("orders_table", "product_quantity", "type", "40000", 1) in got
    assert ("orders_table", "store_code", "length", "ST-0000000001", 1) in got
    assert ("orders_table", "user_uuid", "uuid", "zzzzzzzz-0000-4000-8000-000000000009", 1) in got
    assert not any(v[1] == "date_uuid" and v[2] == "uuid" for v in got), "upper-case uuids are lower-cased"


def test_duplicates_removed_and_conflicting_keys_reported(spark, scratch):
    feeds = clean_feeds()
    feeds["legacy_users"].append((2,) + feeds["legacy_users"][0][1:])                 # exact copy, new index
    feeds["legacy_users"].append((3,) + feeds["legacy_users"][1][1:9] + ("099",) + feeds["legacy_users"][1][10:])
    got = violations(spark, write_feeds(spark, feeds, f"{scratch}/dup"))
    assert got == {("dim_users", "user_uuid", "primary_key", U2, 2)}
    assert jobs.load_dim_users(spark, f"{scratch}/dup").count() == 3


def test_orphans_for_each_foreign_key(spark, scratch):
    feeds = clean_feeds()
    feeds["orders_table"].append((5, 15, "1e2f3a4b-0000-4000-8000-0000000000ff", None, None,
                                  "0a1b2c3d-0000-4000-8000-0000000000ff", "4999", "ST-9999", "ZZ-9", None, 1))
    got = violations(spark, write_feeds(spark, feeds, f"{scratch}/orphans"))
    assert {v[1] for v in got if v[2] == "foreign_key"} == {"card_number", "date_uuid", "product_code",
                                                           "store_code", "user_uuid"}


def test_publish_only_clean_runs_and_keep_the_previous_star(spark, scratch):
    root = f"{scratch}/warehouse"
    clean = write_feeds(spark, clean_feeds(), f"{scratch}/clean")
    first = {r.table_name: (r.rows, r.published) for r in pipeline.run_full_load(spark, clean, root).collect()}
    assert all(p for _, p in first.values()) and first["orders_table"] == (3, True)
    published = pipeline.latest_publication(spark, root)
    assert published is not None
    again = {r.table_name: (r.rows, r.published) for r in pipeline.run_full_load(spark, clean, root).collect()}
    assert again == first and pipeline.latest_publication(spark, root) == published

    feeds = clean_feeds()
    feeds["orders_table"].append((5, 15, D[0], None, None, U1, "4000000000000001", "ST-0000", "ZZ-9", None, 1))
    dirty = write_feeds(spark, feeds, f"{scratch}/dirty")
    failed = {r.table_name: r.published for r in pipeline.run_full_load(spark, dirty, root).collect()}
    assert not any(failed.values())
    assert pipeline.latest_publication(spark, root) == published
    star = pipeline.published_star(spark, root)
    assert star.orders.count() == 3
