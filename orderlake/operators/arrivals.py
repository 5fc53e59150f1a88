"""What late files change: lines after the first load, stale mart rows, revised months, tonight's differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import month_start, net_revenue, round_even, round_money, utc_month

EXACT = "decimal(38,8)"


def late_line_arrivals(lines: DataFrame, orders: DataFrame, grace_minutes: int = 60) -> DataFrame:
    """Per landing month: lines, those that landed later than their order's first load, and their orders.

    The first load of an order is the earliest landing time of any of its
    rows; a line is late if it landed more than ``grace_minutes`` after it.
    Rows are first counted per order and landing time, so that the order and
    line tables meet as counts and never row by row.
    """
    landed = (lines.select("order_id", "landed_at", F.lit(1).alias("line"))
              .unionByName(orders.select("order_id", "landed_at", F.lit(0).alias("line")))
              .groupBy("order_id", "landed_at").agg(F.sum("line").alias("lines")))
    first = F.min("landed_at").over(Window.partitionBy("order_id"))
    late = F.unix_micros("landed_at") - F.unix_micros(first) > grace_minutes * 60_000_000
    per_order = (landed.withColumn("late", late).where("lines > 0")
                 .groupBy("order_id", utc_month("landed_at").alias("landing_month"))
                 .agg(F.sum("lines").alias("lines"), F.sum(F.when(F.col("late"), F.col("lines")).otherwise(0)).alias("late_lines")))
    known = F.col("order_id").isNotNull()
    return per_order.groupBy("landing_month").agg(
        F.sum("lines").alias("lines"), F.sum("late_lines").alias("late_lines"),
        F.count_if(known).alias("orders"), F.count_if(known & (F.col("late_lines") > 0)).alias("late_orders"))


def mart_freshness(mart: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per order month: mart rows, those older than their order's newest raw row, and orders without a mart row.

    ``mart`` holds order rows with the time they were built (``updated_at``).
    A row's lag is counted in hours up to the newest landing time of any raw
    row of its order. Months are those of the raw orders.
    """
    newest = (orders.select("order_id", "landed_at").unionByName(lines.select("order_id", "landed_at"))
              .groupBy("order_id").agg(F.max("landed_at").alias("raw_at")))
    lag = (F.unix_micros("raw_at") - F.unix_micros("updated_at")) / F.lit(3_600_000_000.0)
    built = mart.select("order_id", month_start("order_date").alias("order_month"), "updated_at").join(newest, "order_id", "left")
    missing = (orders.select("order_id", month_start("order_date").alias("order_month")).distinct()
               .join(mart.select("order_id", F.lit(True).alias("in_mart")).distinct(), "order_id", "left"))
    rows = built.select("order_month", F.lit(True).alias("built"), lag.alias("lag"), F.lit(False).alias("missing")).unionByName(
        missing.select("order_month", F.lit(False).alias("built"), F.lit(None).cast("double").alias("lag"),
                       (F.col("in_mart").isNull() & F.col("order_id").isNotNull()).alias("missing")))
    stale = F.col("lag") > 0
    return rows.groupBy("order_month").agg(
        F.count_if("built").alias("mart_rows"), F.count_if(stale).alias("stale_rows"),
        F.max(F.when(stale, F.col("lag"))).alias("max_lag_hours"), F.count_if("missing").alias("missing_orders"),
        F.bool_or(~F.col("built")).alias("in_raw")).where("in_raw").drop("in_raw")


def timeline_revisions(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The monthly timeline as it read at the end of every calendar month, with each month's change in revenue.

    An order row counts from the month it landed, a line's revenue from the
    month in which both the line and the order row had landed. These changes
    are summed per order month and landing month once; a running sum over
    them then gives every snapshot, without computing one from the raw rows.
    """
    headers = orders.select("order_id", month_start("order_date").alias("order_month"), utc_month("landed_at").alias("row_month"))
    priced = (lines.select("order_id", utc_month("landed_at").alias("line_month"),
                           net_revenue("unit_price", "quantity", "discount").alias("price"))
              .groupBy("order_id", "line_month").agg(F.sum("price").alias("price")))
    revenue = headers.join(priced, "order_id").select(
        "order_month", F.greatest("row_month", "line_month").alias("month"), F.lit(0).alias("orders"), "price")
    counted = headers.select("order_month", F.col("row_month").alias("month"), F.lit(1).alias("orders"), F.lit(0).alias("price"))
    changes = revenue.unionByName(counted).groupBy("order_month", "month").agg(
        F.sum("orders").alias("orders"), F.sum("price").cast(EXACT).alias("price"))
    last = orders.select("landed_at").unionByName(lines.select("landed_at")).agg(utc_month(F.max("landed_at"))).scalar()
    months = changes.groupBy("order_month").agg(F.min("month").alias("first")).select(
        "order_month", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    blank = months.select("order_month", "month", F.lit(0).alias("orders"), F.lit(0).cast(EXACT).alias("price"))
    steps = changes.unionByName(blank).groupBy("order_month", "month").agg(
        F.sum("orders").alias("orders"), F.sum("price").alias("price"))
    in_order = Window.partitionBy("order_month").orderBy("month")
    totals = steps.select(
        F.col("month").alias("snapshot_month"), "order_month", F.sum("orders").over(in_order).alias("order_count"),
        round_money(F.sum("price").over(in_order)).alias("revenue"))
    before = F.lag("revenue", 1, 0.0).over(Window.partitionBy("order_month").orderBy("snapshot_month"))
    return totals.withColumn("revenue_change", round_even(F.col("revenue") - before, 2))


def overnight_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per order month: orders and revenue of two states of the order mart, and what new orders explain.

    An order is new if the earlier state has no row of it in any month; the
    rest of the difference comes from orders that were already known. Each
    state is summed per month on its own, so no task holds a sum per order.
    """
    def state(mart: DataFrame) -> DataFrame:
        return mart.select("order_id", month_start("order_date").alias("order_month"), F.col("total_revenue").cast(EXACT).alias("money"))

    ids = before.select(F.col("order_id").alias("_known_id")).distinct()
    nameless = before.agg(F.coalesce(F.max(F.col("order_id").isNull()), F.lit(False))).scalar()
    later = state(after).join(ids, F.col("order_id") == F.col("_known_id"), "left").withColumn(
        "new", F.when(F.col("order_id").isNull(), ~nameless).otherwise(F.col("_known_id").isNull()))
    none, no_money = F.lit(0).cast("long"), F.lit(0).cast(EXACT)
    was = state(before).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("before"), none.alias("after"), F.sum("money").alias("old"), no_money.alias("now"),
        none.alias("new_orders"), no_money.alias("fresh"))
    now = later.groupBy("order_month").agg(
        none.alias("before"), F.count(F.lit(1)).alias("after"), no_money.alias("old"), F.sum("money").alias("now"),
        F.countDistinct(F.when(F.col("new"), F.col("order_id"))).alias("new_orders"),
        F.sum(F.when(F.col("new"), F.col("money")).otherwise(no_money)).alias("fresh"))
    old, total, fresh = F.sum("old"), F.sum("now"), F.sum("fresh")
    return was.unionByName(now).groupBy("order_month").agg(
        F.sum("before").alias("orders_before"), F.sum("after").alias("orders_after"),
        round_money(old).alias("revenue_before"), round_money(total).alias("revenue_after"),
        F.sum("new_orders").alias("new_orders"), round_money(fresh).alias("new_revenue"),
        round_money(total - fresh - old).alias("known_change"))
