"""The three marts: orders with totals, order status flags and product revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import month_start
from orderlake.operators.staging import line_revenue_inputs, order_totals

DIM_ORDER_COLUMNS = [
    "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date",
    "ship_country", "freight", "days_to_ship", "required_days", "total_items", "total_revenue",
    "shipping_performance", "updated_at",
]
FACT_STATUS_COLUMNS = [
    "order_id", "customer_id", "order_date", "shipped_date", "required_date",
    "is_shipped", "is_on_time", "is_late",
]
FACT_REVENUE_COLUMNS = [
    "order_id", "product_id", "unit_price", "quantity", "discount", "net_revenue",
    "order_date", "order_month",
]


def run_time(at: dt.datetime | None = None) -> Column:
    """The audit timestamp: the given run time, or the current time when none is given."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def shipping_performance(shipped: Column | str = "shipped_date",
                         required: Column | str = "required_date") -> Column:
    """'on_time' if shipped on or before the required date, 'late' if after, else 'not_shipped'."""
    s = F.col(shipped) if isinstance(shipped, str) else shipped
    r = F.col(required) if isinstance(required, str) else required
    return (F.when(s.isNull(), F.lit("not_shipped"))
            .when(s <= r, F.lit("on_time"))
            .when(s > r, F.lit("late"))
            .otherwise(F.lit("not_shipped")))


def dim_orders(stg: DataFrame, raw_lines: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Each staged order row with its line totals (0 when it has none) and shipping performance.

    Lines are aggregated per order before the join, so the join sees one row
    per order id on the line side.
    """
    totals = order_totals(raw_lines)
    joined = stg.select(
        "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date",
        "ship_country", "freight", "days_to_ship", "required_days",
    ).join(totals, "order_id", "left")
    return joined.select(
        "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date",
        "ship_country", "freight", "days_to_ship", "required_days",
        F.coalesce("total_items", F.lit(0).cast("long")).alias("total_items"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
        shipping_performance().alias("shipping_performance"),
        run_time(at).alias("updated_at"),
    )


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def fact_order_status(stg: DataFrame) -> DataFrame:
    """Shipped, on-time and late flags (0 or 1, never null) per staged order row."""
    s, r = F.col("shipped_date"), F.col("required_date")
    return stg.select(
        "order_id", "customer_id", "order_date", "shipped_date", "required_date",
        _flag(s.isNotNull()).alias("is_shipped"),
        _flag(s.isNotNull() & (s <= r)).alias("is_on_time"),
        _flag(s.isNotNull() & (s > r)).alias("is_late"),
    )


def fact_product_revenue(stg: DataFrame, raw_lines: DataFrame, exact: bool = False) -> DataFrame:
    """Lines joined (inner) to their orders, with the order date and month.

    Orphan lines drop out; an order id repeated in the headers repeats its lines.
    With ``exact`` the revenue stays a decimal for further sums.
    """
    lines = line_revenue_inputs(raw_lines)
    orders = stg.select("order_id", "order_date")
    joined = lines.join(orders, "order_id", "inner")
    rev = F.col("total_price")
    return joined.select(
        "order_id", "product_id", "unit_price", "quantity", "discount",
        (rev if exact else rev.cast("double")).alias("net_revenue"),
        "order_date",
        month_start("order_date").alias("order_month"),
    )
