"""Quality, audit and event-log jobs agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from orderlake.plans import checks, checks_sql, load, refresh
from orderlake.streaming import revenue, status
from tests.oracle import assert_matches

CASES = [
    ("quality_report", checks.quality_report, checks_sql.QUALITY_REPORT_SQL),
    ("null_customer_orders", checks.null_customer_orders, checks_sql.NULL_CUSTOMER_ORDERS_SQL),
    ("duplicate_order_ids", checks.duplicate_order_ids, checks_sql.DUPLICATE_ORDER_IDS_SQL),
    ("orphan_lines", checks.orphan_lines, checks_sql.ORPHAN_LINES_SQL),
    ("status_rowcount_check", checks.status_rowcount_check, checks_sql.STATUS_ROWCOUNT_CHECK_SQL),
    ("reconcile_mart_revenue", checks.reconcile_mart_revenue, checks_sql.RECONCILE_MART_REVENUE_SQL),
    ("reconcile_load_counts", checks.reconcile_load_counts, checks_sql.RECONCILE_LOAD_COUNTS_SQL),
    ("reconcile_status_log", checks.reconcile_status_log, checks_sql.RECONCILE_STATUS_LOG_SQL),
    ("status_feed_divergence_monthly", checks.status_feed_divergence_monthly,
     checks_sql.STATUS_FEED_DIVERGENCE_MONTHLY_SQL),
    ("content_checksums", checks.content_checksums, checks_sql.CONTENT_CHECKSUMS_SQL),
    ("table_freshness", checks.table_freshness, checks_sql.TABLE_FRESHNESS_SQL),
    ("fill_rate_alerts", checks.fill_rate_alerts, checks_sql.FILL_RATE_ALERTS_SQL),
    ("run_health", checks.run_health, checks_sql.RUN_HEALTH_SQL),
    ("load_failures", checks.load_failures, checks_sql.LOAD_FAILURES_SQL),
    ("delivery_funnel", checks.delivery_funnel, checks_sql.DELIVERY_FUNNEL_SQL),
    ("late_arrivals", checks.late_arrivals, checks_sql.LATE_ARRIVALS_SQL),
    ("duplicate_delivery_impact", checks.duplicate_delivery_impact, checks_sql.DUPLICATE_DELIVERY_IMPACT_SQL),
    ("fulfilment_lead_times", checks.fulfilment_lead_times, checks_sql.FULFILMENT_LEAD_TIMES_SQL),
    ("order_status_history", refresh.order_status_history, checks_sql.ORDER_STATUS_HISTORY_SQL),
    ("current_order_status", status.current_order_status, checks_sql.CURRENT_ORDER_STATUS_SQL),
    ("status_events_hourly", status.status_events_hourly, checks_sql.STATUS_EVENTS_HOURLY_SQL),
    ("stream_monthly_revenue", revenue.stream_monthly_revenue, checks_sql.STREAM_MONTHLY_REVENUE_SQL),
    ("route_landing_files", load.route_landing_files, checks_sql.ROUTE_LANDING_FILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches(job(spark, root), root, sql)


def test_audit_sample_is_repeatable_and_sized(spark, data_root):
    from orderlake.plans.dashboard import dim
    for folder in ("sf0.001", "sf0.01", "odd"):
        root = f"{data_root}/{folder}"
        d = dim(spark, root)
        ids = d.select("order_id").distinct().count()
        for f in (0.01, 0.05):
            r = checks.audit_sample(spark, root, f).first()
            assert r == checks.audit_sample(spark, root, f).first()
            from orderlake.operators.audit import key_sample
            sampled_ids = key_sample(d, "order_id", f).select("order_id").distinct().count()
            assert abs(sampled_ids - f * ids) <= max(0.2 * f * ids, 1)
            mean = d.agg({"total_revenue": "avg"}).first()[0]
            w = r.ci_high - r.ci_low
            assert r.ci_low - w / 2 <= mean <= r.ci_high + w / 2


def test_schema_drift_matches_duckdb_where_headers_drift(spark, data_root):
    # The sf0.1 landing area holds files with swapped, extra and missing header columns.
    root = f"{data_root}/sf0.1"
    assert_matches(load.schema_drift_report(spark, root), root, checks_sql.SCHEMA_DRIFT_REPORT_SQL)
