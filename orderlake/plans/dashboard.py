"""Dashboard jobs: product reports, headline figures and the mart-level breakdowns.

Every job reads ``order_headers`` and ``order_lines`` under ``root`` (plus
``products`` or ``customer_accounts`` where named) and builds its report as
one lazy plan, which the caller's action runs; the marts are written first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import marts, reports, staging
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.refresh import publish_mart
from orderlake.sources import tables
from orderlake.sources.warehouse import Warehouse


def _stg(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orders(tables.order_headers(spark, root))


def fact_revenue(spark: SparkSession, root: str) -> DataFrame:
    return marts.fact_product_revenue(_stg(spark, root), tables.order_lines(spark, root))


def dim(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    return marts.dim_orders(_stg(spark, root), tables.order_lines(spark, root), at)


def lines(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
          product_ids: Sequence[int] = ()) -> DataFrame:
    return reports.revenue_lines(fact_revenue(spark, root), start, end, product_ids)


def _written(spark: SparkSession, name: str, mart: DataFrame) -> DataFrame:
    return publish_mart(Warehouse(spark, work_dir(spark, "mart")), name, mart)


# ---- staging views and marts -------------------------------------------------------------

def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the raw orders."""
    return _stg(spark, root)


def stg_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of the raw lines with each line's net price."""
    return staging.stg_order_lines(tables.order_lines(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units and net revenue per order id over all raw lines."""
    return staging.order_totals(tables.order_lines(spark, root))


def dim_orders(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """The order mart, written as a table."""
    return _written(spark, "dim_orders", dim(spark, root, at))


def fact_order_status(spark: SparkSession, root: str) -> DataFrame:
    """The order status mart, written as a table."""
    return _written(spark, "fact_order_status", marts.fact_order_status(_stg(spark, root)))


def fact_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The product revenue mart, written as a table."""
    return _written(spark, "fact_product_revenue", fact_revenue(spark, root))


# ---- product reports ------------------------------------------------------------------------

def revenue_lines(spark: SparkSession, root: str, start: dt.date | None = None,
                  end: dt.date | None = None, product_ids: Sequence[int] = ()) -> DataFrame:
    """Report base: joined lines in the inclusive period, optionally for listed products."""
    return lines(spark, root, start, end, product_ids)


def top_products_monthly(spark: SparkSession, root: str, start: dt.date | None = None,
                         end: dt.date | None = None, product_ids: Sequence[int] = (),
                         k: int = 10) -> DataFrame:
    """Month-by-month revenue of the k products that earn most over the whole period."""
    return reports.top_products_monthly(lines(spark, root, start, end, product_ids), k)


def top_products_share(spark: SparkSession, root: str, start: dt.date | None = None,
                       end: dt.date | None = None, product_ids: Sequence[int] = (),
                       k: int = 10) -> DataFrame:
    """Top k products with their share of all filtered revenue."""
    return reports.top_products_share(lines(spark, root, start, end, product_ids), k)


def top_products_pivot(spark: SparkSession, root: str, start: dt.date | None = None,
                       end: dt.date | None = None, product_ids: Sequence[int] = (),
                       k: int = 10) -> DataFrame:
    """Month-by-product grid of the top products, in long form."""
    return reports.top_products_pivot(lines(spark, root, start, end, product_ids), k)


def total_net_revenue(spark: SparkSession, root: str, start: dt.date | None = None,
                      end: dt.date | None = None, product_ids: Sequence[int] = ()) -> DataFrame:
    """Total net revenue of the filtered lines."""
    return reports.total_net_revenue(lines(spark, root, start, end, product_ids))


def product_revenue(spark: SparkSession, root: str, start: dt.date | None = None,
                    end: dt.date | None = None, product_ids: Sequence[int] = ()) -> DataFrame:
    """Net revenue per product in the filtered lines."""
    return reports.product_revenue(lines(spark, root, start, end, product_ids))


def monthly_product_revenue_all(spark: SparkSession, root: str, start: dt.date | None = None,
                                end: dt.date | None = None,
                                product_ids: Sequence[int] = ()) -> DataFrame:
    """Revenue and line count of every product in every month it sold."""
    return reports.monthly_product_revenue(lines(spark, root, start, end, product_ids))


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Default report period: first and last order date among joined lines."""
    return reports.date_bounds(fact_revenue(spark, root))


def product_list(spark: SparkSession, root: str) -> DataFrame:
    """Choices for the product filter."""
    return reports.product_list(fact_revenue(spark, root))


# ---- headline figures -----------------------------------------------------------------------

def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, on-time percentage and mean days to ship of the order mart."""
    return reports.kpi_summary(dim(spark, root))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures as display text."""
    return reports.kpi_cards(reports.kpi_summary(dim(spark, root)))


def shipping_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders per shipping performance status."""
    return reports.shipping_distribution(dim(spark, root))


def monthly_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per calendar month of order date."""
    return reports.monthly_timeline(dim(spark, root))


def top_countries(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k ship countries with the highest revenue."""
    return reports.top_countries(dim(spark, root), k)


def shipper_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, shipped orders, on-time share, mean days to ship and mean freight per shipper."""
    # The order mart has no shipper column; its rows are the staged rows, so the
    # same status rule is applied to them directly.
    rows = _stg(spark, root).withColumn("shipping_performance", marts.shipping_performance())
    return reports.performance_by(
        rows, "ship_via", shipped=True, days=True, freight=True,
    ).select("ship_via", "orders", "shipped", "on_time_pct", "avg_days_to_ship", "avg_freight")


def employee_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and on-time share per employee."""
    return reports.performance_by(dim(spark, root), "employee_id", revenue=True).select(
        "employee_id", "orders", "revenue", "on_time_pct")
