"""The dashboard page: six reports for a chosen period, read from the released marts alone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import reports
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.refresh import build_marts, lines_of_months
from orderlake.sources.warehouse import Warehouse


def _figures(report: str, rows: DataFrame, key: str | None = None) -> DataFrame:
    """One row per figure of a report whose rows are told apart by ``key``."""
    measures = [c for c in rows.columns if c != key]
    item = F.col(key).cast("string") if key else F.lit("")
    return rows.select(item.alias("item"), *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        "item", measures, "measure", "value").select(F.lit(report).alias("report"), "item", "measure", "value")


def page_figures(warehouse: Warehouse, start: dt.date | None = None, end: dt.date | None = None,
                 product_ids: Sequence[int] = (), k: int = 10) -> DataFrame:
    """Every figure of the page as (report, item, measure, value), all from one release of the marts.

    The period (inclusive) and the products apply to the two product reports
    only. Raw rows loaded after the release show with the next one.
    """
    marts = warehouse.released("marts", storage_columns=True)
    dim = marts["dim_orders"]
    lines = lines_of_months(marts["fact_product_revenue"], start, end, product_ids)
    grid = reports.top_products_pivot(lines, k)
    return reduce(DataFrame.unionByName, [
        _figures("kpi_summary", reports.kpi_summary(dim)),
        _figures("shipping_distribution", reports.shipping_distribution(dim), "shipping_performance"),
        _figures("monthly_timeline", reports.monthly_timeline(dim), "order_month"),
        _figures("top_countries", reports.top_countries(dim, k), "ship_country"),
        _figures("top_products_share", reports.top_products_share(lines, k), "product_id"),
        grid.select(F.lit("top_products_pivot").alias("report"), F.col("order_month").alias("item"),
                    F.col("product_id").cast("string").alias("measure"), F.col("net_revenue").alias("value")),
    ])


def dashboard_page(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
                   product_ids: Sequence[int] = (), k: int = 10) -> DataFrame:
    """Build and release the marts, then answer the page from them (see ``page_figures``)."""
    warehouse = Warehouse(spark, work_dir(spark, "page"))
    build_marts(spark, root, DEFAULT_RUN_AT, warehouse)
    return page_figures(warehouse, start, end, product_ids, k)
