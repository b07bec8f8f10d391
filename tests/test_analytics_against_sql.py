"""Extended analytics equal their reference SQL on the sample feeds and the odd feeds."""

import pytest

from starfold import jobs
from starfold.plans import analytics_sql as Q
from tests.compare import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (jobs.revenue_by_store, Q.REVENUE_BY_STORE_SQL, False),
    (jobs.revenue_by_category, Q.REVENUE_BY_CATEGORY_SQL, True),
    (jobs.revenue_by_weight_class, Q.REVENUE_BY_WEIGHT_CLASS_SQL, False),
    (jobs.revenue_by_country_year, Q.REVENUE_BY_COUNTRY_YEAR_SQL, True),
    (jobs.monthly_revenue_running_total, Q.MONTHLY_REVENUE_RUNNING_TOTAL_SQL, False),
    (jobs.month_over_month_growth, Q.MONTH_OVER_MONTH_GROWTH_SQL, False),
    (jobs.top_products_by_revenue, Q.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (jobs.top_products_per_category, Q.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    (jobs.store_rank_in_country, Q.STORE_RANK_IN_COUNTRY_SQL, False),
    (jobs.revenue_per_staff, Q.REVENUE_PER_STAFF_SQL, False),
    (jobs.sales_by_time_period, Q.SALES_BY_TIME_PERIOD_SQL, False),
    (jobs.sales_by_hour, Q.SALES_BY_HOUR_SQL, False),
    (jobs.sales_by_weekday, Q.SALES_BY_WEEKDAY_SQL, False),
    (jobs.customer_spend_summary, Q.CUSTOMER_SPEND_SUMMARY_SQL, False),
    (jobs.customer_revenue_by_country, Q.CUSTOMER_REVENUE_BY_COUNTRY_SQL, False),
    (jobs.card_provider_revenue, Q.CARD_PROVIDER_REVENUE_SQL, True),
    (jobs.removed_product_sales, Q.REMOVED_PRODUCT_SALES_SQL, False),
    (jobs.store_opening_cohort_revenue, Q.STORE_OPENING_COHORT_REVENUE_SQL, False),
    (jobs.top_customers, Q.TOP_CUSTOMERS_SQL, True),
    (jobs.web_vs_offline_by_year, Q.WEB_VS_OFFLINE_BY_YEAR_SQL, False),
    (jobs.customer_purchase_gaps, Q.CUSTOMER_PURCHASE_GAPS_SQL, False),
    (jobs.store_sales_velocity, Q.STORE_SALES_VELOCITY_SQL, False),
    (jobs.customer_rfm_scores, Q.CUSTOMER_RFM_SCORES_SQL, False),
    (jobs.join_cohort_activity, Q.JOIN_COHORT_ACTIVITY_SQL, False),
    (jobs.product_revenue_pareto, Q.PRODUCT_REVENUE_PARETO_SQL, False),
    (jobs.sales_on_expired_cards, Q.SALES_ON_EXPIRED_CARDS_SQL, False),
    (jobs.customer_age_band_revenue, Q.CUSTOMER_AGE_BAND_REVENUE_SQL, False),
    (jobs.daily_store_revenue, Q.DAILY_STORE_REVENUE_SQL, False),
    (jobs.store_revenue_anomalies, Q.STORE_REVENUE_ANOMALIES_SQL, False),
    (jobs.category_price_bands, Q.CATEGORY_PRICE_BANDS_SQL, False),
    (jobs.repeat_purchase_rate, Q.REPEAT_PURCHASE_RATE_SQL, False),
    (jobs.basket_size_distribution, Q.BASKET_SIZE_DISTRIBUTION_SQL, False),
    (jobs.store_staff_productivity_trend, Q.STORE_STAFF_PRODUCTIVITY_TREND_SQL, False),
    (jobs.store_staff_history, Q.STORE_STAFF_HISTORY_SQL, False),
    (jobs.product_copurchase_pairs, Q.PRODUCT_COPURCHASE_PAIRS_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_analytics_matches_sql(spark, data_root, folder, job, sql, ordered):
    path = f"{data_root}/{folder}"
    actual = spark_rows(job(spark, path))
    expected = duck_rows(duck(path, ("store_staff_history",)), sql)
    assert_same_rows(actual, expected, ordered=ordered)
