"""Further domain reports agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from orderlake.plans import dashboard_sql, insights, insights_sql, page
from tests.oracle import assert_matches

CASES = [
    ("product_price_drift", insights.product_price_drift, insights_sql.PRODUCT_PRICE_DRIFT_SQL),
    ("customer_retention_monthly", insights.customer_retention_monthly,
     insights_sql.CUSTOMER_RETENTION_MONTHLY_SQL),
    ("products_bought_together", insights.products_bought_together, insights_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("late_line_arrivals", insights.late_line_arrivals, insights_sql.LATE_LINE_ARRIVALS_SQL),
    ("timeline_revisions", insights.timeline_revisions, insights_sql.TIMELINE_REVISIONS_SQL),
    ("revenue_provenance", insights.revenue_provenance, insights_sql.REVENUE_PROVENANCE_SQL),
    ("slo_scorecard", insights.slo_scorecard, insights_sql.SLO_SCORECARD_SQL),
    ("dashboard_page", page.dashboard_page, dashboard_sql.DASHBOARD_PAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches(job(spark, root), root, sql)


def test_overdue_orders_match_duckdb(spark, data_root):
    """Only on tables where no two deliveries of an order tie for the latest."""
    root = f"{data_root}/sf0.01"
    assert_matches(insights.overdue_orders(spark, root), root, insights_sql.OVERDUE_ORDERS_SQL)
