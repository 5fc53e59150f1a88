"""Further reports in the order domain: prices, customers, baskets, late files, open orders and service targets."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import customer_key, days_between, month_start, net_revenue, safe_ratio
from orderlake.operators import arrivals, audit, baskets, forecast, marts, prepare, staging
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.dashboard import fact_revenue
from orderlake.plans.load import loaded_warehouse
from orderlake.plans.prepare import curated_orders
from orderlake.plans.refresh import current_raw
from orderlake.sources import tables
from orderlake.sources.warehouse import Warehouse

# A line price differs from the list price when they are more than half a cent apart.
PRICE_TOLERANCE = 0.005


def product_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per order month and product: lines, list price, mean line price and lines off the list price.

    Lines may carry an older price than the catalogue's current one; this
    shows where and when. Products missing from the catalogue have a null
    list price and null off-list count.
    """
    fact = fact_revenue(spark, root)
    catalogue = tables.products(spark, root).select(
        "product_id", F.col("unit_price").alias("list_price"))
    rows = fact.join(catalogue, "product_id", "left")
    off = F.abs(F.col("unit_price") - F.col("list_price")) > F.lit(PRICE_TOLERANCE)
    return rows.groupBy("order_month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.first("list_price").alias("list_price"),
        F.avg(F.col("unit_price").cast("decimal(20,8)")).cast("double").alias("avg_line_price"),
        F.when(F.first("list_price").isNotNull(), F.count_if(off)).alias("off_list_lines"),
    )


def customer_retention_monthly(spark: SparkSession, root: str, months: int = 3) -> DataFrame:
    """Per order month: customers who ordered, and how many order again within ``months`` months.

    Customers are keyed by their trimmed, upper-cased code. Order rows are
    first reduced to distinct (customer, month) pairs, so the per-customer
    window sees at most one row per month even for the busiest account.
    ``complete`` is false for the latest months, whose customers may still
    order again in time; their rate can only rise.
    """
    orders = tables.order_headers(spark, root)
    active = (orders.select(customer_key("customer_id").alias("customer"),
                            month_start("order_date").alias("order_month"))
              .where(F.col("customer").isNotNull() & F.col("order_month").isNotNull())
              .distinct())
    nxt = F.lead("order_month").over(Window.partitionBy("customer").orderBy("order_month"))
    flagged = active.withColumn("_next", nxt).withColumn(
        "retained", F.col("_next").isNotNull() & (F.col("_next") <= F.add_months("order_month", months)))
    latest = orders.agg(month_start(F.max("order_date"))).scalar()
    return flagged.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("retained").alias("retained"),
    ).withColumns({"retention_rate": F.col("retained") / F.col("customers"),
                   "complete": F.add_months("order_month", months) < latest})


def products_bought_together(spark: SparkSession, root: str, min_orders: int = 3) -> DataFrame:
    """Product pairs ordered together more often than chance explains."""
    return baskets.products_bought_together(fact_revenue(spark, root), min_orders)


def late_line_arrivals(spark: SparkSession, root: str, grace_minutes: int = 60) -> DataFrame:
    """Per landing month, lines that landed after the first load of their order."""
    return arrivals.late_line_arrivals(tables.order_lines(spark, root), tables.order_headers(spark, root), grace_minutes)


def timeline_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The monthly timeline as it read at the end of each month."""
    return arrivals.timeline_revisions(tables.order_headers(spark, root), tables.order_lines(spark, root))


def overnight_changes(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """How tonight's files change each month's orders and revenue: by new orders or by changes to known ones."""
    warehouse, _ = loaded_warehouse(spark, root, at)
    old_orders, old_lines = tables.order_headers(spark, root), tables.order_lines(spark, root)
    parts = staging.order_parts(old_lines)

    def mart(orders: DataFrame, lines: DataFrame) -> DataFrame:
        return marts.dim_orders(staging.stg_orders(orders.repartition(parts, "order_id")), lines.repartition(parts, "order_id"), at)

    return arrivals.overnight_changes(mart(old_orders, old_lines), mart(*current_raw(warehouse)))


def revenue_provenance(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None,
                       product_ids: Sequence[int] = ()) -> DataFrame:
    """Product revenue per order month and pair of files (orders file, lines file) it came from.

    Lines are summed per order and file before they meet the orders, so a
    file's lines are never joined one by one.
    """
    lines, orders = tables.order_lines(spark, root), tables.order_headers(spark, root)
    if product_ids:
        lines = lines.where(F.col("product_id").isin(list(product_ids)))
    if start is not None:
        orders = orders.where(F.col("order_date") >= F.lit(start))
    if end is not None:
        orders = orders.where(F.col("order_date") <= F.lit(end))
    sums = lines.groupBy("order_id", F.col("source_file").alias("lines_file")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(net_revenue("unit_price", "quantity", "discount")).alias("revenue"))
    return (orders.select("order_id", month_start("order_date").alias("order_month"), F.col("source_file").alias("orders_file"))
            .join(sums, "order_id").groupBy("order_month", "orders_file", "lines_file")
            .agg(F.sum("lines").alias("line_count"), F.sum("revenue").cast("double").alias("net_revenue")))


CLOSED = ("shipped", "delivered", "returned", "cancelled")


def overdue_orders(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Open orders past their required date at ``as_of``, with their value.

    An order is open if its latest delivery has no ship date and the
    fulfilment log never reported it shipped, delivered, returned or cancelled.
    """
    events = tables.status_changes(spark, root)
    closed = events.where(audit.status_text("status").isin(*CLOSED)).select("order_id").distinct()
    due = prepare.dedupe_latest_orders(tables.order_headers(spark, root)).where(
        F.col("shipped_date").isNull() & (F.col("required_date") < F.lit(as_of))).join(closed, "order_id", "left_anti")
    value = staging.order_totals(tables.order_lines(spark, root))
    return due.join(value, "order_id", "left").select(
        "order_id", "customer_id", "required_date", days_between("required_date", F.lit(as_of)).cast("long").alias("days_overdue"),
        F.coalesce("total_revenue", F.lit(0.0)).alias("order_value"))


def slo_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Six service targets as measured: value, target and whether it is met (null where there is nothing to measure)."""
    runs, orders = tables.load_runs(spark, root), tables.order_headers(spark, root)

    def minutes(start: str, end: str) -> Column:
        return F.max((F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0))

    length = (runs.groupBy("run_id").agg(F.min("started_at").alias("start"), F.max("finished_at").alias("end"))
              .agg(minutes("start", "end").alias("value")))
    tries = runs.groupBy("run_id", "file_key").agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("status", "attempt").alias("status")).where("attempts > 1")
    retried = tries.agg((safe_ratio(F.count_if(F.col("status") == "ok"), F.count(F.lit(1))) * 100).alias("value"))
    matched = audit.reconcile_load_counts(runs, orders, tables.order_lines(spark, root)).agg(
        (safe_ratio(F.count_if(F.col("state") == "match"), F.count(F.lit(1))) * 100).alias("value"))
    repeated = audit.duplicate_order_ids(orders).agg(F.count(F.lit(1)).cast("double").alias("value"))
    ids = orders.select("order_id").where("order_id is not null").distinct()
    uncurated = ids.join(curated_orders(spark, root), "order_id", "left_anti").agg(F.count(F.lit(1)).cast("double").alias("value"))
    landed = orders.groupBy(F.col("source_file").alias("file_key")).agg(F.min("landed_at").alias("landed"))
    loaded = runs.where("status = 'ok'").groupBy("file_key").agg(F.min("finished_at").alias("loaded"))
    delay = landed.join(loaded, "file_key").agg(minutes("landed", "loaded").alias("value"))
    value = F.col("value")
    rows = [("run_minutes", length, 10.0, value < 10), ("retry_success_pct", retried, 95.0, value > 95),
            ("reconciled_pct", matched, 99.5, value > 99.5), ("duplicate_orders", repeated, 0.0, value == 0),
            ("orders_not_curated", uncurated, 0.0, value == 0), ("load_delay_minutes", delay, 60.0, value < 60)]
    return reduce(DataFrame.unionByName, (
        measured.select(F.lit(slo).alias("slo"), "value", F.lit(target).alias("target"), met.alias("met"))
        for slo, measured, target, met in rows))


def forecast_product_revenue(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 9, 30)) -> DataFrame:
    """Each product's expected net revenue in the three months after ``cutoff``, from earlier orders only."""
    history = Warehouse(spark, work_dir(spark, "forecast")).publish(
        "product_history", forecast.product_history(fact_revenue(spark, root), cutoff))
    return forecast.forecast_product_revenue(history, cutoff)
