"""Profiles of text columns against counting in Python, over the feeds and over made-up odd values."""

from collections import Counter

import duckdb
import pytest

from starfold import jobs
from starfold.plans.profiles import profile_text

STORE_FIELDS = {"address", "longitude", "lat", "locality", "store_code", "staff_numbers", "opening_date", "store_type", "latitude",
                "country_code", "continent"}


def expected(values):
    count = Counter(v for v in values if v is not None)
    top = min(count.items(), key=lambda c: (-c[1], c[0]), default=(None, 0))
    return len(values), values.count(None), len(count), max(map(len, count), default=None), *top


def test_odd_values(spark):
    values = ["", "", "NULL", "N/A", None, "\U0001f600é", "b", "b", " b", "￿", "\U0001f600é"]
    table = spark.createDataFrame([(v, None, i) for i, v in enumerate(values)], "`a.b` string, none string, i int")
    got = {(r[0], r[1]): tuple(r)[2:] for r in profile_text({"t": table, "empty": table.limit(0), "numbers": table.select("i")}).collect()}
    nothing = (0, 0, 0, None, None, 0)
    assert got == {("t", "a.b"): expected(values), ("t", "none"): expected([None] * len(values)),
                   ("empty", "a.b"): nothing, ("empty", "none"): nothing}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feeds(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.profile_feeds(spark, path).collect()}
    want, con = {}, duckdb.connect()
    for feed in {name for name, _ in got} | {"orders_table"}:
        source = f"read_parquet('{path}/{feed}.parquet')"
        if feed == "store_responses":
            fields = ", ".join(f"json_extract_string(if(json_valid(body), body, NULL), '$.{f}') AS {f}" for f in sorted(STORE_FIELDS))
            source = f"(SELECT {fields} FROM {source} WHERE status = 200)"
        for name, kind, *_ in con.execute(f"DESCRIBE SELECT * FROM {source}").fetchall():
            if kind == "VARCHAR":
                want[feed, name] = expected([r[0] for r in con.execute(f'SELECT "{name}" FROM {source}').fetchall()])
    assert len({feed for feed, _ in want}) == 7
    assert got == want
