"""Demand by town against a line-by-line reading of the addresses in Python."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starfold import jobs
from starfold.operators.cleaning_sql import STAR_CTES
from starfold.plans.towns import town
from tests.compare import duck

ADDRESSES = {  # made up for the test
    "Weg 1\n60039 Bad Eisen": "Bad Eisen", "1 Elm St, Apt 2\nNew Ham, Lake, CA 90210": "New Ham, Lake",
    "9 Lane\nDraybury\nWK3 0SC": "Draybury", "WK3 0SC": None, "Draybury\nwk3 0SC": None, "": None, None: None,
    "6003 Eisen\n123456 Eisen": None, "A\nE1A 1BB\n12345 Later": "A", "12345 First\nW1 1AA": "First", "A\nB, CA 123456": None,
}


def read_town(address):
    lines = (address or "").split("\n")
    for above, line in zip([None, *lines], lines):
        if found := re.fullmatch(r"[0-9]{5} (.+)", line) or re.fullmatch(r"(.+), [A-Z]{2} [0-9]{5}", line):
            return found[1]
        if above and re.fullmatch(r"[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}", line):
            return above
    return None


def test_towns_of_addresses(spark):
    table = spark.createDataFrame([(a,) for a in ADDRESSES], "address string")
    assert {r[0]: r[1] for r in table.select("address", town("address")).collect()} == ADDRESSES
    assert {a: read_town(a) for a in ADDRESSES} == ADDRESSES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_demand_by_town(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    spent = {u: (n, s) for u, n, s in con.execute(
        f"WITH {STAR_CTES} SELECT f.user_uuid, COUNT(*), SUM(p.product_price * f.product_quantity) FROM fact f "
        "JOIN dim_products p ON p.product_code = f.product_code GROUP BY 1").fetchall()}
    people, shops = defaultdict(set), defaultdict(set)
    for country, address, user in con.execute(f"WITH {STAR_CTES} SELECT country_code, address, user_uuid FROM dim_users").fetchall():
        people[country, read_town(address)].add(user)
    for country, place, store in con.execute(f"WITH {STAR_CTES} SELECT country_code, locality, store_code FROM dim_store_details").fetchall():
        shops[country, place].add(store)
    want = {}
    for key in people.keys() | shops.keys():
        sales = [spent[u] for u in people[key] if u in spent]
        sums = [s for _, s in sales if s is not None]
        total = sum(sums, Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP) if sums else None
        want[key] = (len(people[key]), sum(n for n, _ in sales), total, len(shops[key]))
    found = jobs.customer_demand_by_town(spark, f"{data_root}/{folder}").collect()
    assert len(found) == len(want) and {(r[0], r[1]): tuple(r)[2:] for r in found} == want
