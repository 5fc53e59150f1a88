"""Dashboard reports over the marts.

Product reports run on ``revenue_lines`` (the product-revenue mart with the
period and product filters applied); headline figures run on ``dim_orders``.
Money is summed as decimals and rounded half to even at the end, so results
do not depend on partitioning.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import kpi_labels, month_label, month_start, pct, round_even, round_money

# Exact type for re-summing revenue stored as double with 8 decimals.
_SUM_TYPE = "decimal(30,8)"


def _dec(c: str) -> Column:
    return F.col(c).cast(_SUM_TYPE)


def revenue_lines(fact: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                  product_ids: Sequence[int] = ()) -> DataFrame:
    """Product-revenue rows with ``start <= order_date <= end`` and, if given, the listed products.

    Both date ends are inclusive and either may be omitted; an empty product
    list keeps every product. ``order_month`` becomes the text ``YYYY-MM``.
    The filters are plain predicates, so they reach the Parquet scan.
    """
    rows = fact
    if start is not None:
        rows = rows.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("order_date") <= F.lit(end))
    if product_ids:
        rows = rows.where(F.col("product_id").isin(list(product_ids)))
    return rows.select(
        "order_id", "product_id", "unit_price", "quantity", "discount", "net_revenue",
        "order_date", month_label("order_date").alias("order_month"),
    )


def total_net_revenue(lines: DataFrame) -> DataFrame:
    """One row: the unrounded revenue of the filtered lines, 0.0 when none pass."""
    return lines.agg(F.coalesce(F.sum(_dec("net_revenue")), F.lit(0)).cast("double").alias("net_revenue"))


def _product_sums(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.sum(_dec("net_revenue")).alias("revenue_exact"))


def product_revenue(lines: DataFrame) -> DataFrame:
    """Unrounded revenue per product that has a filtered line."""
    return _product_sums(lines).select("product_id", F.col("revenue_exact").cast("double").alias("net_revenue"))


def _top_exact(lines: DataFrame, k: int) -> DataFrame:
    # Top-k by exact revenue, ties by product id; planned as a per-partition top-k then a merge.
    return _product_sums(lines).orderBy(F.desc("revenue_exact"), F.asc("product_id")).limit(k)


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest net revenue, ties by product id ascending."""
    return _top_exact(lines, k).select("product_id", F.col("revenue_exact").cast("double").alias("net_revenue"))


def top_products_share(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top k products with their share of all filtered revenue, in percent to 2 decimals.

    The total is a scalar subquery over the per-product sums (exact decimals,
    so equal to the sum over all lines); no row moves to a single partition,
    and both parts build on the same aggregate. A zero total gives a null share.
    """
    sums = _product_sums(lines)
    total = sums.agg(F.sum("revenue_exact").alias("t")).scalar()
    top = sums.orderBy(F.desc("revenue_exact"), F.asc("product_id")).limit(k)
    # Doubles keep the quotient's digits, which a decimal division would cut to six places.
    share = round_even(F.try_divide(F.col("revenue_exact").cast("double"), total.cast("double")) * F.lit(100.0), 2)
    return top.select(
        "product_id",
        F.col("revenue_exact").cast("double").alias("net_revenue"),
        share.alias("share_pct"),
    ).orderBy(F.desc("net_revenue"), "product_id")


def top_product_ids(lines: DataFrame, k: int = 10) -> list[int]:
    """Ids of the k products with the highest revenue (at most k values reach the driver)."""
    return [r.product_id for r in _top_exact(lines, k).select("product_id").collect()]


def top_products_monthly(lines: DataFrame, k: int = 10, ids: list[int] | None = None) -> DataFrame:
    """Monthly revenue of the k products that earn most over the whole filtered period.

    The top list (k ids) is read first and applied as an ``IN`` filter, which
    reaches the Parquet scan, so the monthly pass reads only the top products'
    lines. Only (month, product) pairs with lines appear; a pair summing to 0 stays.
    """
    ids = top_product_ids(lines, k) if ids is None else ids
    return (lines.where(F.col("product_id").isin(ids))
            .groupBy("order_month", "product_id")
            .agg(F.sum(_dec("net_revenue")).cast("double").alias("net_revenue")))


def top_products_pivot(lines: DataFrame, k: int = 10, wide: bool = False) -> DataFrame:
    """Month-by-product grid of the top products' revenue; 0.0 where a product sold nothing.

    Months are those in which some top product sold. The k ids fix the pivot
    columns. ``wide`` returns one column per product; otherwise the grid is
    returned in long form.
    """
    ids = top_product_ids(lines, k)
    monthly = top_products_monthly(lines, k, ids)
    if not ids:
        return monthly.select("order_month", "product_id", "net_revenue").limit(0)
    grid = monthly.groupBy("order_month").pivot("product_id", ids).agg(F.first("net_revenue"))
    grid = grid.fillna(0.0, subset=[str(i) for i in ids])
    if wide:
        return grid
    long = grid.unpivot("order_month", [str(i) for i in ids], "product_id", "net_revenue")
    return long.select(
        "order_month",
        F.col("product_id").cast("long").alias("product_id"),
        F.col("net_revenue").cast("double").alias("net_revenue"),
    )


def monthly_product_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and line count of every product in every month it sold."""
    return lines.groupBy("order_month", "product_id").agg(
        F.sum(_dec("net_revenue")).cast("double").alias("net_revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def date_bounds(fact: DataFrame) -> DataFrame:
    """First and last order date among lines that have an order (both null if none)."""
    return fact.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))


def product_list(fact: DataFrame) -> DataFrame:
    """Distinct products with at least one line that has an order, ascending."""
    return fact.select("product_id").distinct().orderBy("product_id")


# ---- headline figures over the order mart -------------------------------------------------

def _shipped() -> Column:
    return F.col("shipping_performance").isin("on_time", "late")


def _on_time() -> Column:
    return F.col("shipping_performance") == "on_time"


def _late() -> Column:
    return F.col("shipping_performance") == "late"


def kpi_summary(dim: DataFrame) -> DataFrame:
    """Orders, revenue, on-time percentage and mean days to ship, in one pass over the mart."""
    return dim.agg(
        F.count(F.lit(1)).alias("total_orders"),
        round_money(F.coalesce(F.sum(_dec("total_revenue")), F.lit(0))).alias("total_revenue"),
        pct(F.count_if(_on_time()), F.count(F.lit(1)), 1).alias("on_time_pct"),
        round_even(F.avg(F.when(_shipped(), F.col("days_to_ship"))), 1).alias("avg_days_to_ship"),
    )


def kpi_cards(summary: DataFrame) -> DataFrame:
    """The headline figures as display text."""
    return summary.select(*kpi_labels("total_orders", "total_revenue", "on_time_pct", "avg_days_to_ship"))


def shipping_distribution(dim: DataFrame) -> DataFrame:
    """Orders per shipping performance status, largest first, ties by status."""
    return (dim.groupBy("shipping_performance").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), "shipping_performance"))


def monthly_timeline(dim: DataFrame) -> DataFrame:
    """Orders and revenue (2 decimals) per month of order date, ascending; gaps stay absent."""
    return (dim.groupBy(month_start("order_date").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 round_money(F.sum(_dec("total_revenue"))).alias("revenue"))
            .orderBy("order_month"))


def top_countries(dim: DataFrame, k: int = 10) -> DataFrame:
    """The k ship countries (as written) with the highest rounded revenue, ties by name."""
    return (dim.groupBy("ship_country")
            .agg(F.count(F.lit(1)).alias("order_count"),
                 round_money(F.sum(_dec("total_revenue"))).alias("revenue"))
            .orderBy(F.desc("revenue"), "ship_country")
            .limit(k))


def performance_by(dim: DataFrame, key: Column | str, *, revenue: bool = False,
                   late: bool = False, days: bool = False, shipped: bool = False,
                   freight: bool = False) -> DataFrame:
    """Orders and on-time share per group, with optional revenue, late share, mean days and freight."""
    aggs = [F.count(F.lit(1)).alias("orders")]
    if shipped:
        aggs.append(F.count("shipped_date").alias("shipped"))
    if revenue:
        aggs.append(round_money(F.sum(_dec("total_revenue"))).alias("revenue"))
    aggs.append(pct(F.count_if(_on_time()), F.count(F.lit(1)), 1).alias("on_time_pct"))
    if late:
        aggs.append(pct(F.count_if(_late()), F.count(F.lit(1)), 1).alias("late_pct"))
    if days:
        aggs.append(round_even(F.avg(F.when(F.col("shipped_date").isNotNull(), F.col("days_to_ship"))), 1)
                    .alias("avg_days_to_ship"))
    if freight:
        aggs.append(round_money(F.avg(F.col("freight").cast("decimal(20,8)"))).alias("avg_freight"))
    return dim.groupBy(key).agg(*aggs)
