"""Quality, audit and reconciliation jobs over the order tables under ``root``."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import audit, history, marts, prepare, quality, staging
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.dashboard import dim, fact_revenue
from orderlake.sources import tables
from orderlake.sources.warehouse import Warehouse

FILL_RATE_COLUMNS = ("customer_id", "shipped_date", "ship_region", "ship_postal_code")


def quality_report_of(raw_orders: DataFrame, raw_lines: DataFrame,
                      at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """The sixteen declared checks over raw tables, staging and marts built from them."""
    stg = staging.stg_orders(raw_orders)
    return quality.quality_report(
        raw_orders, raw_lines, stg, staging.stg_order_lines(raw_lines),
        marts.dim_orders(stg, raw_lines, at), marts.fact_order_status(stg),
        marts.fact_product_revenue(stg, raw_lines))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures per declared check, written as a table."""
    report = quality_report_of(tables.order_headers(spark, root), tables.order_lines(spark, root))
    return Warehouse(spark, work_dir(spark, "checks")).publish("quality_report", report)


def null_customer_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw order rows without a customer id."""
    return audit.null_customer_orders(tables.order_headers(spark, root))


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Order ids delivered more than once."""
    return audit.duplicate_order_ids(tables.order_headers(spark, root))


def orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines whose order never arrived."""
    return audit.orphan_lines(tables.order_lines(spark, root), tables.order_headers(spark, root))


def status_rowcount_check(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the order status mart and the staged orders."""
    stg = staging.stg_orders(tables.order_headers(spark, root))
    return quality.check_equal_rowcount(marts.fact_order_status(stg), stg)


def reconcile_mart_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue of the order mart against the product mart."""
    return audit.reconcile_mart_revenue(dim(spark, root), fact_revenue(spark, root))


def reconcile_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows reported by the load log per file against rows in the raw tables."""
    return audit.reconcile_load_counts(tables.load_runs(spark, root), tables.order_headers(spark, root),
                                       tables.order_lines(spark, root))


def reconcile_status_log(spark: SparkSession, root: str) -> DataFrame:
    """Shipped state per order in the feed against the fulfilment log."""
    return audit.reconcile_status_log(tables.order_headers(spark, root), tables.status_changes(spark, root))


def status_feed_divergence_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per order month, orders on which feed and log disagree."""
    return audit.status_feed_divergence_monthly(tables.order_headers(spark, root),
                                                tables.status_changes(spark, root))


def content_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Row count and checksum per raw orders file."""
    return audit.content_checksums(tables.order_headers(spark, root))


def table_freshness(spark: SparkSession, root: str, at: dt.datetime = DEFAULT_RUN_AT,
                    limit_minutes: int = 60) -> DataFrame:
    """Age of the newest row of each feed table at ``at``."""
    return audit.table_freshness({
        "order_headers": (tables.order_headers(spark, root), "landed_at"),
        "order_lines": (tables.order_lines(spark, root), "landed_at"),
        "order_status_changes": (tables.status_changes(spark, root), "recorded_at"),
    }, at, limit_minutes)


def fill_rate_alerts(spark: SparkSession, root: str, columns: Sequence[str] = FILL_RATE_COLUMNS,
                     max_drop: float = 0.05) -> DataFrame:
    """Monthly fill rate per order column with drop alerts."""
    return audit.fill_rate_alerts(tables.order_headers(spark, root), columns, max_drop)


def audit_sample(spark: SparkSession, root: str, fraction: float = 0.01) -> DataFrame:
    """Repeatable sample of the order mart with a confidence interval of mean revenue."""
    return audit.audit_sample(dim(spark, root), fraction)


def run_health(spark: SparkSession, root: str) -> DataFrame:
    """Per load run outcome from the load log."""
    return audit.run_health(tables.load_runs(spark, root))


def load_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed load attempts with their first error line and recovery."""
    return audit.load_failures(tables.load_runs(spark, root))


def delivery_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Ordered, shipped and on-time counts and rates per month."""
    return audit.delivery_funnel(marts.fact_order_status(staging.stg_orders(tables.order_headers(spark, root))))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Delay between order date and landing, per landing month."""
    return audit.late_arrivals(tables.order_headers(spark, root))


def duplicate_delivery_impact(spark: SparkSession, root: str) -> DataFrame:
    """Revenue the order mart over-counts per repeated order id."""
    return audit.duplicate_delivery_impact(dim(spark, root))


def fulfilment_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Hours from placement to packing, shipping and delivery per order."""
    return history.fulfilment_lead_times(tables.status_changes(spark, root))


RECONCILED_COLUMNS = ("customer_id", "order_date", "required_date", "shipped_date", "ship_country", "freight")


def reconcile_raw_curated(spark: SparkSession, root: str) -> DataFrame:
    """Latest raw delivery of each order against the curated order layer, key by key.

    Shows which orders validation removed ('missing'), which values
    normalization changed, and the match rate in ``match_rate`` form per state.
    """
    raw = prepare.dedupe_latest_orders(tables.order_headers(spark, root))
    curated, _ = prepare.curated_split(tables.order_headers(spark, root), tables.order_lines(spark, root))
    return audit.reconcile(raw, curated, ["order_id"], list(RECONCILED_COLUMNS))
