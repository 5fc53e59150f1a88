"""Dashboard jobs agree with independent DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from orderlake.plans import dashboard, dashboard_sql
from tests.oracle import assert_matches

CASES = [
    ("stg_orders", dashboard.stg_orders, dashboard_sql.STG_ORDERS_SQL),
    ("stg_order_lines", dashboard.stg_order_lines, dashboard_sql.STG_ORDER_LINES_SQL),
    ("order_totals", dashboard.order_totals, dashboard_sql.ORDER_TOTALS_SQL),
    ("dim_orders", dashboard.dim_orders, dashboard_sql.DIM_ORDERS_SQL),
    ("fact_order_status", dashboard.fact_order_status, dashboard_sql.FACT_ORDER_STATUS_SQL),
    ("fact_product_revenue", dashboard.fact_product_revenue, dashboard_sql.FACT_PRODUCT_REVENUE_SQL),
    ("revenue_lines", dashboard.revenue_lines, dashboard_sql.REVENUE_LINES_SQL),
    ("top_products_monthly", dashboard.top_products_monthly, dashboard_sql.TOP_PRODUCTS_MONTHLY_SQL),
    ("top_products_share", dashboard.top_products_share, dashboard_sql.TOP_PRODUCTS_SHARE_SQL),
    ("top_products_pivot", dashboard.top_products_pivot, dashboard_sql.TOP_PRODUCTS_PIVOT_SQL),
    ("total_net_revenue", dashboard.total_net_revenue, dashboard_sql.TOTAL_NET_REVENUE_SQL),
    ("product_revenue", dashboard.product_revenue, dashboard_sql.PRODUCT_REVENUE_SQL),
    ("monthly_product_revenue_all", dashboard.monthly_product_revenue_all,
     dashboard_sql.MONTHLY_PRODUCT_REVENUE_ALL_SQL),
    ("date_bounds", dashboard.date_bounds, dashboard_sql.DATE_BOUNDS_SQL),
    ("product_list", dashboard.product_list, dashboard_sql.PRODUCT_LIST_SQL),
    ("kpi_summary", dashboard.kpi_summary, dashboard_sql.KPI_SUMMARY_SQL),
    ("shipping_distribution", dashboard.shipping_distribution, dashboard_sql.SHIPPING_DISTRIBUTION_SQL),
    ("monthly_timeline", dashboard.monthly_timeline, dashboard_sql.MONTHLY_TIMELINE_SQL),
    ("top_countries", dashboard.top_countries, dashboard_sql.TOP_COUNTRIES_SQL),
    ("shipper_performance", dashboard.shipper_performance, dashboard_sql.SHIPPER_PERFORMANCE_SQL),
    ("employee_performance", dashboard.employee_performance, dashboard_sql.EMPLOYEE_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches(job(spark, root), root, sql)


def test_cards_and_mart_counts(spark, data_root):
    from orderlake.plans import refresh, refresh_sql
    for folder in ("sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        assert_matches(dashboard.kpi_cards(spark, root), root, dashboard_sql.KPI_CARDS_SQL)
        assert_matches(refresh.build_marts(spark, root), root, refresh_sql.BUILD_MARTS_SQL)
