"""Estimates within their tolerances, identity clusters against union-find, the legacy velocity
ordering against a direct simulation, and the store-type model on held-out stores."""

from collections import defaultdict

import pandas as pd
import pytest

from starfold import jobs
from starfold.plans import estimates_sql as E
from starfold.plans import reports
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (jobs.approx_heavy_hitter_products, E.APPROX_HEAVY_HITTER_PRODUCTS_SQL),
    (jobs.approx_distinct_users_per_month, E.APPROX_DISTINCT_USERS_PER_MONTH_SQL),
    (jobs.price_weight_regression, E.PRICE_WEIGHT_REGRESSION_SQL),
    (jobs.approx_quantity_quantiles, E.APPROX_QUANTITY_QUANTILES_SQL),
], ids=["heavy_hitters", "distinct_users_per_month", "regression", "quantiles"])
def test_exact_estimates_match_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, path)), duck_rows(duck(path), sql), tol=1e-7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_per_store_within_five_percent(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    from starfold.operators.cleaning_sql import STAR_CTES
    exact = dict(duck(path).execute(
        f"WITH {STAR_CTES} SELECT store_code, COUNT(DISTINCT user_uuid) FROM fact GROUP BY store_code").fetchall())
    approx = {r.store_code: r.approx_customers for r in jobs.approx_distinct_customers_per_store(spark, path).collect()}
    assert set(approx) == set(exact)
    for store, n in exact.items():
        assert abs(approx[store] - n) <= 0.05 * n, (store, approx[store], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantity_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    from starfold.operators.cleaning_sql import STAR_CTES
    rows = duck(path).execute(
        f"WITH {STAR_CTES} SELECT s.store_type, f.product_quantity FROM fact f "
        "JOIN dim_store_details s ON s.store_code = f.store_code WHERE f.product_quantity IS NOT NULL").fetchall()
    groups = defaultdict(list)
    for t, q in rows:
        groups[t].append(q)
    got = {r.store_type: (r.median_quantity, r.p90_quantity) for r in jobs.approx_quantity_quantiles(spark, path).collect()}
    assert set(got) == set(groups)
    for t, values in groups.items():
        values.sort()
        n = len(values)
        for estimate, p in zip(got[t], (0.5, 0.9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks, (t, estimate)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (t, p, estimate)


def _union_find_clusters(users: pd.DataFrame) -> dict[str, tuple[str, int]]:
    parent = {u: u for u in users.user_uuid}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for u, e, p in zip(users.user_uuid, users.email_address, users.phone_number):
        if e is not None:
            by_key["e:" + e.strip().lower()].append(u)
        if p is not None and p != "":
            by_key["p:" + p].append(u)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(set)
    for u in parent:
        groups[find(u)].add(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters_match_union_find(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    users = jobs.load_dim_users(spark, path).select("user_uuid", "email_address", "phone_number").toPandas()
    users = users.astype(object).where(users.notna(), None)
    expected = _union_find_clusters(users)
    got = {r.user_uuid: (r.cluster_id, r.cluster_size) for r in jobs.user_identity_clusters(spark, path).collect()}
    assert got == expected


def test_identity_clusters_follow_long_chains(spark):
    # Made-up users: a chain u0 - u1 - ... - u9 alternating shared emails and phones, plus a loner.
    rows = []
    for i in range(10):
        email = f"chain{i // 2}@example.test" if i % 2 == 0 else f"chain{(i - 1) // 2}@example.test"
        phone = f"0100{(i + 1) // 2}" if i > 0 else "09999"
        rows.append((f"u{i}", email.upper() if i % 3 == 0 else email, phone))
    rows.append(("z-loner", None, None))
    users = spark.createDataFrame(rows, "user_uuid string, email_address string, phone_number string")
    from starfold.plans.estimates import user_identity_clusters
    got = {r.user_uuid: (r.cluster_id, r.cluster_size) for r in user_identity_clusters(users).collect()}
    assert got["z-loner"] == ("z-loner", 1)
    assert {got[f"u{i}"] for i in range(10)} == {("u0", 10)}


def _reference_velocity(dt: pd.DataFrame) -> dict[str, float]:
    """The legacy query run literally: text order, a self-join on equal instants, then the mean."""
    dt = dt.copy()
    dt["sale_at"] = pd.to_datetime(dt.year + "-" + dt.month + "-" + dt.day + " " + dt.timestamp, errors="coerce")
    dt = dt.dropna(subset=["sale_at"]).sort_values(["year", "month", "day", "timestamp", "date_uuid", "time_period"])
    dt["lead"] = dt.sale_at.shift(-1)
    joined = dt[["year", "sale_at"]].merge(dt[["sale_at", "lead"]], on="sale_at")
    joined["gap"] = (joined["lead"] - joined["sale_at"]).dt.total_seconds()
    return joined.dropna(subset=["gap"]).groupby("year").gap.mean().to_dict()


def test_reference_order_velocity_matches_literal_self_join(spark, data_root):
    path = f"{data_root}/sf0.001"
    dt = jobs.load_dim_date_times(spark, path)
    expected = _reference_velocity(dt.toPandas())
    top = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = reports.sales_velocity_reference_order(dt).collect()
    assert [r.year for r in got] == [y for y, _ in top]
    for r, (_, mean) in zip(got, top):
        secs = mean - int(mean / 86400) * 86400
        assert r.time_difference.startswith(f"hours: {int(secs / 3600)}, ")


def test_location_clusters_assign_nearest_center(spark, data_root):
    rows = jobs.store_location_clusters(spark, f"{data_root}/sf0.1").toPandas()
    centers = rows.groupby("cluster")[["center_latitude", "center_longitude"]].first()
    for _, r in rows.iterrows():
        d = ((centers.center_latitude - r.latitude) ** 2 + (centers.center_longitude - r.longitude) ** 2)
        assert d.idxmin() == r.cluster or abs(d.min() - d[r.cluster]) < 1e-9
