"""Streaming monthly revenue: order lines arrive as a stream and join the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import month_start, net_revenue
from orderlake.plans.context import work_dir
from orderlake.sources import tables
from orderlake.streaming.sinks import current_rows, run_available
from orderlake.streaming.status import table_stream


def monthly_revenue_stream(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Streaming aggregate: joined lines and exact revenue per order month.

    Lines are the stream; orders are a static table joined on ``order_id``
    (inner, so orphan lines do not count; a repeated order id repeats its lines).
    """
    joined = lines.select("order_id", net_revenue("unit_price", "quantity", "discount").alias("rev")).join(
        orders.select("order_id", "order_date"), "order_id", "inner")
    return joined.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("rev").alias("revenue"))


def stream_monthly_revenue(spark: SparkSession, root: str, state_dir: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Monthly line revenue kept current as line files arrive; returns the current table."""
    state_dir = state_dir or work_dir(spark, "stream_monthly_revenue")
    stream = table_stream(spark, root, tables.ORDER_LINES, source=source)
    agg = monthly_revenue_stream(stream, tables.order_headers(spark, root))
    run_available(agg, f"{state_dir}/checkpoint", f"{state_dir}/updates")
    cur = current_rows(spark, f"{state_dir}/updates", ["order_month"])
    return cur.select("order_month", "lines", F.col("revenue").cast("double").alias("revenue"))
