"""A star small enough to check by hand: every business report, rows in order."""

from decimal import Decimal

import pytest

from starfold.plans import reports
from starfold.plans.star import Star
from starfold.schemas import STAR_SCHEMAS


@pytest.fixture(scope="module")
def star(spark):
    def table(name, rows):
        schema = STAR_SCHEMAS[name]
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        return spark.createDataFrame(full, schema)

    stores = table("dim_store_details", [
        dict(store_code="WEB-1", store_type="Web Portal", country_code="GB", staff_numbers=100),
        dict(store_code="BE-1", store_type="Local", country_code="DE", address="a", locality="Berlin", staff_numbers=10),
        dict(store_code="BE-2", store_type="Outlet", country_code="DE", address="b", locality="Berlin", staff_numbers=20),
        dict(store_code="LO-1", store_type="Local", country_code="GB", address="c", locality="London", staff_numbers=30),
        dict(store_code="NY-1", store_type=None, country_code="US", address="d", locality="Albany", staff_numbers=None),
    ])
    products = table("dim_products", [dict(product_code="A-1", product_price=Decimal("10.00")),
                                      dict(product_code="B-2", product_price=Decimal("2.50"))])
    sales = [("d1", "2020", "2", "1", "10:00:00", "WEB-1", "A-1", 2),
             ("d2", "2020", "2", "1", "12:00:00", "BE-1", "B-2", 4),
             ("d3", "2020", "10", "1", "10:00:00", "BE-2", "A-1", 4),
             ("d4", "2021", "1", "1", "00:00:00", "LO-1", "B-2", 2),
             ("d5", "2021", "1", "1", "00:00:03", "NY-1", "A-1", 1),
             ("d6", "2021", "1", "1", "00:00:09", "WEB-1", "B-2", 6)]
    dates = table("dim_date_times", [dict(date_uuid=d, year=y, month=m, day=dd, timestamp=t, time_period="Morning")
                                     for d, y, m, dd, t, *_ in sales])
    orders = table("orders_table", [dict(date_uuid=d, user_uuid="u", card_number="1", store_code=s, product_code=p,
                                         product_quantity=q) for d, _, _, _, _, s, p, q in sales])
    empty_users = table("dim_users", [])
    empty_cards = table("dim_card_details", [])
    return Star(users=empty_users, cards=empty_cards, stores=stores, products=products, date_times=dates, orders=orders)


def rows(df):
    return [tuple(r) for r in df.collect()]


D = Decimal


def test_stores_by_country(star):
    assert rows(reports.stores_by_country(star.stores)) == [("DE", 2), ("GB", 1), ("US", 1)]


def test_top_localities(star):
    assert rows(reports.top_localities(star.stores)) == [("Berlin", 2), ("Albany", 1), ("London", 1), (None, 0)]


def test_top_sales_months(star):
    assert rows(reports.top_sales_months(star)) == [(D("40.00"), "10"), (D("30.00"), "1"), (D("30.00"), "2")]


def test_sales_by_channel(star):
    assert rows(reports.sales_by_channel(star)) == [(2, 8, "Web"), (4, 11, "Offline")]


def test_sales_share_by_store_type(star):
    assert rows(reports.sales_share_by_store_type(star)) == [
        ("Outlet", D("40.00"), D("40.00")), ("Web Portal", D("35.00"), D("35.00")),
        ("Local", D("15.00"), D("15.00")), (None, D("10.00"), D("10.00"))]


def test_top_year_months(star):
    assert rows(reports.top_year_months(star)) == [(D("40.00"), "2020", "10"), (D("30.00"), "2020", "2"),
                                                   (D("30.00"), "2021", "1")]


def test_staff_by_country(star):
    assert rows(reports.staff_by_country(star.stores)) == [(None, "US"), (130, "GB"), (30, "DE")]


def test_country_sales_by_store_type(star):
    assert rows(reports.country_sales_by_store_type(star)) == [(D("10.00"), "Local", "DE"),
                                                               (D("40.00"), "Outlet", "DE")]


def test_sales_velocity(star):
    assert rows(reports.sales_velocity(star.date_times)) == [
        ("2020", "hours: 2676, minutes: 40, seconds: 0, milliseconds: 0"),
        ("2021", "hours: 0, minutes: 0, seconds: 4, milliseconds: 500")]


def test_best_month_per_year(star):
    assert rows(reports.best_month_per_year(star)) == [(D("40.00"), "2020", "10"), (D("30.00"), "2021", "1")]


def test_same_answers_without_broadcast(spark, star):
    spark.conf.set("spark.starfold.broadcastMaxRows", "0")
    try:
        fresh = Star(users=star.users, cards=star.cards, stores=star.stores, products=star.products,
                     date_times=star.date_times, orders=star.orders)
        assert not fresh.is_small("dim_products")
        assert rows(reports.sales_share_by_store_type(fresh)) == rows(reports.sales_share_by_store_type(star))
        assert rows(reports.top_year_months(fresh)) == rows(reports.top_year_months(star))
    finally:
        spark.conf.unset("spark.starfold.broadcastMaxRows")
