"""Staging views over the raw tables.

Staging keeps every raw row and column and only adds derived columns; it
never trims, filters or deduplicates (that is the preparation layer's job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import days_between, net_revenue
from orderlake.schemas import LINE_COLUMNS, ORDER_COLUMNS

STG_ORDER_COLUMNS = ORDER_COLUMNS + ["source_file", "landed_at", "days_to_ship", "required_days"]
STG_LINE_COLUMNS = LINE_COLUMNS + ["total_price", "source_file", "landed_at"]


# Lines that one task sums or joins at a time, whatever the size of the tables.
TASK_LINES = 250_000


def order_parts(lines: DataFrame) -> int:
    """Number of parts for tables dealt out by order id, so that a task's memory does not grow with the tables."""
    return lines.count() // TASK_LINES + 1


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw orders plus ``days_to_ship`` (null if unshipped, may be negative) and ``required_days``."""
    return raw_orders.select(
        *ORDER_COLUMNS,
        "source_file",
        "landed_at",
        days_between("order_date", "shipped_date").alias("days_to_ship"),
        days_between("order_date", "required_date").alias("required_days"),
    )


def stg_order_lines(raw_lines: DataFrame, exact: bool = False) -> DataFrame:
    """Raw lines plus ``total_price = unit_price * quantity * (1 - discount)``.

    With ``exact`` the price stays a decimal(32,8) so that later sums are
    exact; otherwise it is returned as a double, as the published view shows it.
    """
    price = net_revenue("unit_price", "quantity", "discount")
    return raw_lines.select(
        *LINE_COLUMNS,
        (price if exact else price.cast("double")).alias("total_price"),
        "source_file",
        "landed_at",
    )


def line_revenue_inputs(raw_lines: DataFrame) -> DataFrame:
    """The narrow line projection the marts need: keys, measures and the exact line revenue."""
    return raw_lines.select(
        *LINE_COLUMNS,
        net_revenue("unit_price", "quantity", "discount").alias("total_price"),
    )


def order_totals(raw_lines: DataFrame, exact: bool = False) -> DataFrame:
    """Units and net revenue per order id over all lines, orphans included.

    Aggregates partially on each partition before the shuffle on ``order_id``.
    """
    totals = line_revenue_inputs(raw_lines).groupBy("order_id").agg(
        F.sum("quantity").alias("total_items"),
        F.sum("total_price").alias("total_revenue"),
    )
    if not exact:
        totals = totals.withColumn("total_revenue", F.col("total_revenue").cast("double"))
    return totals
