"""A store and a product that each hold a third of all lines: the shuffle path (no broadcast) gives the
same answers as the broadcast path, and per-category top-k cuts rows before its shuffle."""

import contextlib
import io
from decimal import Decimal

import pytest

from starfold.plans import analytics, reports
from starfold.plans.star import Star
from starfold.schemas import STAR_SCHEMAS


def _star(spark):
    def table(name, rows):
        schema = STAR_SCHEMAS[name]
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    n = 3000
    orders, dates = [], []
    for i in range(n):
        store = "WEB-1" if i % 3 == 0 else f"ST-{i % 17}"
        product = "HOT-1" if i % 3 == 1 else f"P-{i % 29}"
        d = f"d-{i}"
        orders.append(dict(date_uuid=d, user_uuid=f"u-{i % 101}", card_number=str(i % 50), store_code=store,
                           product_code=product, product_quantity=None if i % 97 == 0 else 1 + i % 5))
        dates.append(dict(date_uuid=d, year=str(2000 + i % 7), month=str(1 + i % 12), day=str(1 + i % 28),
                          timestamp="10:00:00", time_period="Morning"))
    stores = [dict(store_code="WEB-1", store_type="Web Portal", country_code="GB")] + [
        dict(store_code=f"ST-{k}", store_type=["Local", "Outlet", None][k % 3], country_code=["GB", "DE", "US"][k % 3])
        for k in range(17)]
    products = [dict(product_code="HOT-1", product_price=Decimal("9.99"), category="toys-and-games")] + [
        dict(product_code=f"P-{k}", product_price=Decimal(f"{k}.25"), category=["pets", "diy", None][k % 3])
        for k in range(29)]
    return Star(users=table("dim_users", []), cards=table("dim_card_details", []), stores=table("dim_store_details", stores),
                products=table("dim_products", products), date_times=table("dim_date_times", dates),
                orders=table("orders_table", orders))


REPORTS = [reports.sales_share_by_store_type, reports.top_year_months, reports.sales_by_channel,
           analytics.revenue_by_store, analytics.top_products_per_category, analytics.store_rank_in_country,
           analytics.customer_rfm_scores, analytics.product_revenue_pareto]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_hot_keys_same_answer_without_broadcast(spark, report):
    expected = sorted(map(tuple, report(_star(spark)).collect()), key=repr)
    spark.conf.set("spark.starfold.broadcastMaxRows", "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    try:
        got = sorted(map(tuple, report(_star(spark)).collect()), key=repr)
    finally:
        for k in ("spark.starfold.broadcastMaxRows", "spark.sql.autoBroadcastJoinThreshold",
                  "spark.sql.adaptive.autoBroadcastJoinThreshold",
                  "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"):
            spark.conf.unset(k)
    assert got == expected


def test_top_k_per_category_limits_before_the_shuffle(spark):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        analytics.top_products_per_category(_star(spark)).explain("formatted")
    plan = buf.getvalue()
    assert "WindowGroupLimit" in plan


def test_price_bands_count_each_catalogue_row_once(spark):
    star = _star(spark)
    # A second, conflicting catalogue row for the hot product: each line joins both rows.
    extra = spark.createDataFrame([("HOT-1", None, Decimal("60.00"), None, None, "toys-and-games", None, None, None,
                                    True)], STAR_SCHEMAS["dim_products"])
    doubled = Star(users=star.users, cards=star.cards, stores=star.stores, products=star.products.unionByName(extra),
                   date_times=star.date_times, orders=star.orders)
    rows = {(r.category, r.price_band): r for r in analytics.category_price_bands(doubled).collect()}
    hot_lines = sum(1 for i in range(3000) if i % 3 == 1)
    assert rows[("toys-and-games", "5_to_20")].order_lines == hot_lines
    assert rows[("toys-and-games", "50_and_over")].order_lines == hot_lines
