"""Plan shape of the reports: no Python evaluation, no Cartesian products, no window or exchange
that gathers unaggregated rows into one partition, and column pruning at the scan."""

import contextlib
import io
import re

import pytest

from starfold import jobs

# Jobs that only build a plan (loads, reports, checks, analytics, estimates without fitting).
PLAN_ONLY = [
    "load_dim_users", "load_dim_card_details", "load_dim_store_details", "load_dim_products", "load_orders_fact",
    "load_dim_date_times", "stores_by_country", "top_localities", "top_sales_months", "sales_by_channel",
    "sales_share_by_store_type", "top_year_months", "staff_by_country", "country_sales_by_store_type",
    "sales_velocity", "best_month_per_year", "conform_star", "feed_row_accounting", "duplicate_feed_rows",
    "rejected_order_lines", "unfetched_store_ids", "card_page_inventory", "phone_number_compat",
    "weight_normalization_compat", "next_sale_gap", "busiest_sale_days", "revenue_by_store",
    "revenue_by_category", "revenue_by_weight_class", "revenue_by_country_year", "monthly_revenue_running_total",
    "month_over_month_growth", "top_products_by_revenue", "top_products_per_category", "store_rank_in_country",
    "revenue_per_staff", "sales_by_time_period", "sales_by_hour", "sales_by_weekday", "customer_spend_summary",
    "customer_revenue_by_country", "card_provider_revenue", "removed_product_sales", "store_opening_cohort_revenue",
    "top_customers", "web_vs_offline_by_year", "customer_purchase_gaps", "store_sales_velocity",
    "customer_rfm_scores", "join_cohort_activity", "product_revenue_pareto", "sales_on_expired_cards",
    "customer_age_band_revenue", "approx_distinct_customers_per_store", "approx_quantity_quantiles",
    "approx_heavy_hitter_products", "approx_distinct_users_per_month", "price_weight_regression",
    "monthly_revenue_forecast", "customer_segments", "sales_velocity_reference_order",
]
AGGREGATES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate")
PASS_THROUGH = ("Project", "Filter", "Sort", "Window", "WindowGroupLimit", "AQEShuffleRead", "ShuffleQueryStage")


def _tree(plan: str) -> list[tuple[int, str, int]]:
    """(depth, operator, id) for every line of the formatted plan's tree."""
    nodes = []
    for line in plan.split("\n\n")[0].splitlines():
        m = re.match(r"^([\s:|+-]*?)(\w[\w ]*?) \((\d+)\)$", line.rstrip())
        if m:
            nodes.append((len(m.group(1)), m.group(2).split()[0], int(m.group(3))))
    return nodes


def _child(nodes, i):
    depth = nodes[i][0]
    for d, name, nid in nodes[i + 1:]:
        if d > depth:
            return d, name, nid
        return None
    return None


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_plan_shape(spark, data_root, name):
    plan = _formatted(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan)
    nodes = _tree(plan)
    details = dict(re.findall(r"\((\d+)\) Exchange\s*\nInput \[\d+\]: [^\n]*\nArguments: (\w+)", plan))
    for i, (_, name_, nid) in enumerate(nodes):
        if name_ != "Exchange" or details.get(str(nid)) != "SinglePartition":
            continue
        # Walk down to the first operator that is not a pass-through: it must be an aggregate.
        j = i
        while True:
            child = _child(nodes, j)
            assert child is not None, f"single-partition exchange ({nid}) over a leaf"
            j = nodes.index(child)
            if child[1] in AGGREGATES:
                break
            if child[1] == "Exchange" or child[1] not in PASS_THROUGH:
                raise AssertionError(f"single-partition exchange ({nid}) over {child[1]} in {name}")


def test_store_report_reads_only_needed_fact_columns(spark, data_root):
    plan = _formatted(jobs.sales_by_channel(spark, f"{data_root}/sf0.01"))
    fact_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "level_0" in line]
    assert not fact_scan, "the fact's row numbers should not be read"
    assert "PushedFilters: [IsNotNull(card_number)" in plan


def test_join_dimension_broadcasts_only_a_proven_small_side(spark):
    facts = spark.range(1000).selectExpr("id % 10 AS k", "id AS v")
    dim = spark.range(10).selectExpr("id AS k", "id * 2 AS w")
    from starfold.operators.joins import join_dimension
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert "BroadcastHashJoin" in _formatted(join_dimension(facts, dim, "k", max_rows=10))
        assert "BroadcastHashJoin" not in _formatted(join_dimension(facts, dim, "k", max_rows=9))
        assert join_dimension(facts, dim, "k", max_rows=9).count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
