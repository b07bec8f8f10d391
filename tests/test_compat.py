"""The cleaners' compat mode reproduces the legacy values where the default corrects them."""

import datetime as dt
import json

from starfold.operators import cleaning
from starfold.schemas import RAW_SCHEMAS


def _user(phone):
    # A made-up user row.
    return (0, "Ann", "Lee", "1980-01-02", "Co", "ann@example.test", "1 Road", "United Kingdom", "GB", phone,
            "2010-05-06", "0a1b2c3d-0000-4000-8000-000000000001")


def test_phone_compat(spark):
    raw = spark.createDataFrame([_user("+44 20 7946-0000")], RAW_SCHEMAS["legacy_users"])
    assert cleaning.clean_users(raw).first().phone_number == "02079460000"
    assert cleaning.clean_users(raw, compat=True).first().phone_number == "2079460000"


def test_continent_compat(spark):
    bodies = [json.dumps({"store_code": f"ST-{i}", "country_code": "GB", "continent": c})
              for i, c in enumerate(["eeEurope", "eeAmerica", "Europe"])]
    raw = spark.createDataFrame([(i, dt.datetime(2023, 3, 1), 200, b) for i, b in enumerate(bodies)],
                                RAW_SCHEMAS["store_responses"])
    fixed = {r.store_code: r.continent for r in cleaning.clean_stores(raw).collect()}
    legacy = {r.store_code: r.continent for r in cleaning.clean_stores(raw, compat=True).collect()}
    assert fixed == {"ST-0": "Europe", "ST-1": "America", "ST-2": "Europe"}
    assert legacy == {"ST-0": None, "ST-1": "America", "ST-2": "Europe"}


def test_weight_compat(spark):
    rows = [(i, "Mug", "£1.00", w, "homeware", "1", "2020-01-01", "0c0c0c0c-0000-4000-8000-000000000001",
             "Removed", f"A-{i}") for i, w in enumerate(["1.5g", "2 x 1kg", "large", "16oz"])]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["product_rows"])
    fixed = {r.product_code: r.weight for r in cleaning.clean_products(raw).collect()}
    legacy = {r.product_code: r.weight for r in cleaning.clean_products(raw, compat=True).collect()}
    assert fixed == {"A-0": 0.0015, "A-1": 2.0, "A-2": None, "A-3": None}
    assert legacy == {"A-0": 0.005, "A-1": 0.002, "A-2": 0.001, "A-3": None}
