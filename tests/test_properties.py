"""Properties: cleaners never fail on arbitrary text and never add rows; the range-partitioned global
operators equal their single-machine definitions for any partition count; reports do not depend on
the number of shuffle partitions."""

import random

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from starfold import jobs
from starfold.operators import cleaning
from starfold.operators.sequence import with_next
from starfold.schemas import RAW_SCHEMAS

TEXT = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(
    ["NULL", "N/A", "", "-", "2005-02-30", "09/26", "9/26", "£1,299.00", "2 x 1kg", "25:00:00", "card_number",
     "Web Portal", "eeEurope", "{\"store_code\": \"A-1\", \"country_code\": \"GB\"}", "+44 (0)20", "1e309"]))

CLEANERS = {
    "legacy_users": cleaning.clean_users,
    "card_details": cleaning.clean_cards,
    "store_responses": cleaning.clean_stores,
    "product_rows": cleaning.clean_products,
    "orders_table": cleaning.clean_orders,
    "date_details": cleaning.clean_sale_times,
}


def _value(dtype, draw):
    if isinstance(dtype, T.StringType):
        return draw(TEXT)
    if isinstance(dtype, T.TimestampNTZType):
        return draw(st.one_of(st.none(), st.datetimes(min_value=pd.Timestamp("2000-01-01").to_pydatetime(),
                                                       max_value=pd.Timestamp("2030-01-01").to_pydatetime())))
    if isinstance(dtype, T.IntegerType):
        return draw(st.one_of(st.none(), st.sampled_from([200, 404, 500]), st.integers(-2**31, 2**31 - 1)))
    return draw(st.one_of(st.none(), st.integers(-2**63, 2**63 - 1)))


@st.composite
def raw_rows(draw, feed):
    schema = RAW_SCHEMAS[feed]
    n = draw(st.integers(0, 6))
    return [tuple(_value(f.dataType, draw) for f in schema.fields) for _ in range(n)]


@pytest.mark.parametrize("feed", sorted(CLEANERS))
def test_cleaners_never_fail_and_never_add_rows(spark, feed):
    @settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
    @given(rows=raw_rows(feed))
    def check(rows):
        df = spark.createDataFrame(rows, RAW_SCHEMAS[feed])
        out = CLEANERS[feed](df).collect()
        assert len(out) <= len(rows)

    check()


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_with_next_equals_a_plain_global_shift(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.randint(0, 5), f"k{i:03d}", rng.random()) for i in range(200)]
    rows += [(2, f"z{i}", 0.5) for i in range(60)]  # one sort value holding a large share of rows
    df = spark.createDataFrame(rows, "t int, k string, v double")
    got = {r.k: (r.next_k, r.next_v) for r in with_next(df, ["t", "k"], ["k", "v"], partitions=partitions).collect()}
    pdf = pd.DataFrame(rows, columns=["t", "k", "v"]).sort_values(["t", "k"])
    nk, nv = pdf.k.shift(-1), pdf.v.shift(-1)
    expected = {k: (None if pd.isna(a) else a, None if pd.isna(b) else b) for k, a, b in zip(pdf.k, nk, nv)}
    assert got == expected


@pytest.mark.parametrize("job", [jobs.sales_share_by_store_type, jobs.top_year_months, jobs.next_sale_gap,
                                 jobs.product_revenue_pareto, jobs.customer_rfm_scores])
def test_results_do_not_depend_on_partitioning(spark, data_root, job):
    path = f"{data_root}/odd"
    results = []
    for n in ("2", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(map(tuple, job(spark, path).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
