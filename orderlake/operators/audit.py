"""Audit reports: reconciliation, checksums, freshness, fill rates, sampling and load health.

All of them aggregate on the executors and return small result tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import month_start, safe_ratio, strip_ws, utc_date, utc_month
from orderlake.schemas import ORDER_COLUMNS

_SUM_TYPE = "decimal(30,8)"
_SHIPPED_STATES = ["shipped", "delivered", "returned"]


def status_text(c: Column | str = "status") -> Column:
    """Status as compared everywhere: surrounding white space removed, lower case."""
    return F.lower(strip_ws(c))


# ---- orders and lines -----------------------------------------------------------------------

def null_customer_orders(rows: DataFrame) -> DataFrame:
    """Order rows without a customer id (a blank id is not null)."""
    return rows.where(F.col("customer_id").isNull()).select("order_id", "source_file", "landed_at")


def duplicate_order_ids(rows: DataFrame) -> DataFrame:
    """Order ids with two or more rows, with their row and distinct file counts."""
    return (rows.where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("source_file").alias("n_files"))
            .where(F.col("n_records") > 1))


def orphan_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines whose non-null order id matches no order row (anti join on order_id)."""
    keys = orders.select("order_id").distinct()
    return lines.where(F.col("order_id").isNotNull()).join(keys, "order_id", "left_anti").select(*lines.columns)


def duplicate_delivery_impact(dim: DataFrame) -> DataFrame:
    """Revenue counted more than once per order id that has several mart rows."""
    g = (dim.groupBy("order_id")
         .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("total_revenue").cast(_SUM_TYPE)).alias("rev"))
         .where(F.col("copies") > 1))
    return g.select("order_id", "copies", F.col("rev").cast("double").alias("order_revenue"),
                    (F.col("rev") * (F.col("copies") - 1)).cast("double").alias("overcount"))


def delivery_funnel(fact_status: DataFrame) -> DataFrame:
    """Ordered, shipped, on-time and late counts and rates per order month."""
    g = fact_status.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("ordered"),
        F.sum("is_shipped").cast("long").alias("shipped"),
        F.sum("is_on_time").cast("long").alias("on_time"),
        F.sum("is_late").cast("long").alias("late"),
    )
    return g.withColumns({
        "ship_rate": safe_ratio("shipped", "ordered"),
        "on_time_rate": safe_ratio("on_time", "shipped"),
    })


def late_arrivals(rows: DataFrame) -> DataFrame:
    """How many days after the order date rows land, per UTC landing month."""
    delay = F.datediff(utc_date("landed_at"), F.col("order_date")).cast("long")
    return (rows.select(utc_month("landed_at").alias("landing_month"), delay.alias("d"), "order_date")
            .groupBy("landing_month")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("d") > 1).alias("late_rows"),
                 F.max("d").alias("max_delay_days"), F.min("order_date").alias("oldest_order_date")))


# ---- reconciliation -------------------------------------------------------------------------

def reconcile_mart_revenue(dim: DataFrame, fact: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per order month, order-mart revenue against product-mart revenue."""
    a = dim.groupBy(month_start("order_date").alias("order_month")).agg(
        F.sum(F.col("total_revenue").cast(_SUM_TYPE)).alias("a"))
    b = fact.groupBy(F.col("order_month")).agg(F.sum(F.col("net_revenue").cast(_SUM_TYPE)).alias("b"))
    j = a.join(b, "order_month", "full")
    zero = F.lit(0).cast(_SUM_TYPE)
    diff = F.coalesce("a", zero) - F.coalesce("b", zero)
    return j.select(
        "order_month",
        F.coalesce("a", zero).cast("double").alias("order_revenue"),
        F.coalesce("b", zero).cast("double").alias("line_revenue"),
        diff.cast("double").alias("diff"),
        (F.abs(diff) <= F.lit(tolerance)).alias("matched"),
    )


def reconcile_load_counts(runs: DataFrame, raw_orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Rows the load log reports per file against rows present in the raw tables."""
    ok = F.col("status") == "ok"
    reported = runs.groupBy("file_key", "target_table").agg(
        F.max_by(F.when(ok, F.struct(F.col("rows_loaded").alias("r"))),
                 F.when(ok, F.struct("started_at", "attempt"))).alias("latest_ok"))
    reported = reported.select("file_key", "target_table", F.col("latest_ok.r").alias("reported_rows"),
                               F.lit(True).alias("in_log"))
    actual = (raw_orders.groupBy(F.col("source_file").alias("file_key"))
              .agg(F.count(F.lit(1)).alias("actual_rows")).withColumn("target_table", F.lit("raw_orders"))
              .unionByName(raw_lines.groupBy(F.col("source_file").alias("file_key"))
                           .agg(F.count(F.lit(1)).alias("actual_rows"))
                           .withColumn("target_table", F.lit("raw_order_details"))))
    j = reported.join(actual, ["file_key", "target_table"], "full")
    actual_rows = F.coalesce("actual_rows", F.lit(0).cast("long"))
    state = (F.when(F.col("in_log").isNull(), F.lit("not_in_log"))
             .when(F.col("reported_rows").isNull(), F.lit("no_ok_attempt"))
             .when(F.col("reported_rows") == actual_rows, F.lit("match"))
             .otherwise(F.lit("mismatch")))
    return j.select("file_key", "target_table", "reported_rows", actual_rows.alias("actual_rows"),
                    state.alias("state"))


def feed_ship_state(rows: DataFrame) -> DataFrame:
    """Per order id: shipped state and order month of its latest delivery.

    The latest delivery is the set of rows with the greatest landed_at; the
    order is shipped if any of them has a ship date, and its month comes from
    the earliest order date among them.
    """
    latest = F.max(F.struct(
        F.col("landed_at"),
        F.col("shipped_date").isNotNull().alias("shipped"),
    ))
    earliest_date = F.max(F.struct(F.col("landed_at"), (-F.unix_date("order_date")).alias("neg_day")))
    g = rows.groupBy("order_id").agg(latest.alias("s"), earliest_date.alias("d"))
    return g.select("order_id", F.col("s.shipped").alias("shipped_in_feed"),
                    F.trunc(F.date_from_unix_date(-F.col("d.neg_day")), "month").alias("order_month"))


def log_ship_state(events: DataFrame) -> DataFrame:
    """Per order id: whether the event log reports it shipped, delivered or returned."""
    return events.groupBy("order_id").agg(
        F.max(status_text().isin(*_SHIPPED_STATES)).alias("shipped_in_log"))


def reconcile_status_log(rows: DataFrame, events: DataFrame, with_month: bool = False) -> DataFrame:
    """Each order's shipped state in the feed against the event log."""
    j = feed_ship_state(rows).join(log_ship_state(events), "order_id", "full")
    f, lg = F.col("shipped_in_feed"), F.col("shipped_in_log")
    state = (F.when(f.isNull(), F.lit("no_feed"))
             .when(lg.isNull(), F.lit("no_log"))
             .when(f & lg, F.lit("both_shipped"))
             .when(~f & ~lg, F.lit("both_open"))
             .when(f, F.lit("feed_only"))
             .otherwise(F.lit("log_only")))
    cols = ["order_id", "shipped_in_feed", "shipped_in_log", state.alias("state")]
    if with_month:
        cols.append("order_month")
    return j.select(*cols)


def status_feed_divergence_monthly(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Per order month, orders on which feed and log disagree about shipping."""
    r = reconcile_status_log(rows, events, with_month=True).where(F.col("state") != "no_feed")
    g = r.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("state") == "feed_only").alias("feed_only"),
        F.count_if(F.col("state") == "log_only").alias("log_only"),
        F.count_if(F.col("state") == "no_log").alias("no_log"),
    )
    return g.withColumn("match_rate", safe_ratio(
        F.col("orders") - F.col("feed_only") - F.col("log_only") - F.col("no_log"), F.col("orders")))


def reconcile(a: DataFrame, b: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Compare two tables key by key: 'missing' (only in a), 'extra' (only in b), 'changed', 'same'.

    Both sides should hold one row per key. ``changed_columns`` lists the
    compared columns whose values differ (nulls compare equal to nulls).
    """
    left = a.select(*keys, F.struct(*cols).alias("_a"), F.lit(True).alias("_in_a"))
    right = b.select(*keys, F.struct(*cols).alias("_b"), F.lit(True).alias("_in_b"))
    j = left.join(right, list(keys), "full")
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), F.lit(c)) for c in cols]))
    state = (F.when(F.col("_in_b").isNull(), F.lit("missing"))
             .when(F.col("_in_a").isNull(), F.lit("extra"))
             .when(F.size(diff) > 0, F.lit("changed")).otherwise(F.lit("same")))
    return j.select(*keys, state.alias("state"),
                    F.when(F.col("_in_a") & F.col("_in_b"), diff).alias("changed_columns"))


def match_rate(reconciled: DataFrame) -> DataFrame:
    """Keys per state and the share of keys that are the same on both sides."""
    return reconciled.agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("state") == "same").alias("same"),
        F.count_if(F.col("state") == "changed").alias("changed"),
        F.count_if(F.col("state") == "missing").alias("missing"),
        F.count_if(F.col("state") == "extra").alias("extra"),
    ).withColumn("match_rate", safe_ratio("same", "keys"))


# ---- checksums, freshness, fill rates, sampling -----------------------------------------------

def row_text(cols: Sequence[str] = ORDER_COLUMNS) -> Column:
    """Canonical text of an order row: fields joined by '|', null as empty, freight to 2 decimals."""
    parts = []
    for c in cols:
        v = F.col(c)
        if c == "freight":
            v = F.when(v.isNotNull(), F.format_string("%.2f", v))
        elif c in ("order_date", "required_date", "shipped_date"):
            v = F.date_format(v, "yyyy-MM-dd")
        else:
            v = v.cast("string")
        parts.append(F.coalesce(v, F.lit("")))
    return F.concat_ws("|", *parts)


def content_checksums(rows: DataFrame) -> DataFrame:
    """Row count and order-independent checksum per source file.

    The checksum is the sum of the first 15 hex digits of each row's SHA-256,
    so it ignores row order and partitioning but changes with any value.
    """
    h = F.conv(F.substring(F.sha2(row_text(), 256), 1, 15), 16, 10).cast("decimal(38,0)")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(h).cast("decimal(38,0)").alias("checksum"))


def table_freshness(tables: dict[str, tuple[DataFrame, str]], at: dt.datetime,
                    limit_minutes: int = 60) -> DataFrame:
    """Newest row, age in whole minutes and freshness per table; one aggregate per table."""
    at_micros = F.unix_micros(F.lit(at).cast("timestamp"))
    parts = []
    for name, (df, col) in tables.items():
        parts.append(df.agg(F.max(col).alias("newest_at")).select(F.lit(name).alias("table_name"), "newest_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.floor((at_micros - F.unix_micros("newest_at")) / F.lit(60_000_000)).cast("long")
    return out.select("table_name", "newest_at", age.alias("age_minutes"),
                      (age <= F.lit(limit_minutes)).alias("fresh"))


def fill_rate_alerts(rows: DataFrame, columns: Sequence[str], max_drop: float = 0.05) -> DataFrame:
    """Monthly fill rate per column and an alert when it drops by more than ``max_drop``.

    Rows are aggregated to one row per month first; the comparison with the
    previous month then runs over those few rows.
    """
    g = rows.groupBy(utc_month("landed_at").alias("period")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in columns])
    long = g.select("period", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col(c) / F.col("_n")).alias("fill_rate")) for c in columns
    ])).alias("x")).select("period", "x.column_name", "x.fill_rate")
    w = Window.partitionBy("column_name").orderBy("period")
    prev = F.lag("fill_rate").over(w)
    return long.select("period", "column_name", "fill_rate", prev.alias("prev_fill_rate")).withColumn(
        "alert", F.coalesce(F.col("prev_fill_rate") - F.col("fill_rate") > F.lit(max_drop), F.lit(False)))


# Multiplier of Fibonacci hashing: 2**64 divided by the golden ratio (odd).
_FIB_MULTIPLIER = 11400714819323198485
_TWO_64 = 2**64


def key_fraction(key: Column | str) -> Column:
    """A fixed position in [0, 1) for an integer key: ``frac(key * 2**64 / golden ratio) / 2**64``.

    Fibonacci hashing spreads nearby keys evenly over the interval, so the
    share of keys below any cut-off tracks the cut-off closely even for small
    sets. Computed in exact decimals, so it is the same on every engine.
    """
    k = (F.col(key) if isinstance(key, str) else key).cast("decimal(38,0)")
    product = k * F.lit(str(_FIB_MULTIPLIER)).cast("decimal(38,0)")
    return F.pmod(product, F.lit(str(_TWO_64)).cast("decimal(38,0)")) / F.lit(str(_TWO_64)).cast("decimal(38,0)")


def key_sample(rows: DataFrame, key: str, fraction: float) -> DataFrame:
    """Rows whose key falls in the first ``fraction`` of positions: repeatable, whole keys.

    Inclusion depends only on the key and the fraction, never on the run or
    the partitioning, and every row of a sampled key is kept.
    """
    return rows.where(key_fraction(key) < F.lit(fraction))


def audit_sample(dim: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Mean order revenue of a key-based sample with its 95% confidence interval."""
    s = key_sample(dim, "order_id", fraction).agg(
        F.count(F.lit(1)).alias("sample_rows"), F.avg("total_revenue").alias("mean_revenue"),
        F.stddev_samp("total_revenue").alias("sd"))
    half = F.lit(1.96) * F.col("sd") / F.sqrt(F.col("sample_rows"))
    return s.select("sample_rows", "mean_revenue", (F.col("mean_revenue") - half).alias("ci_low"),
                    (F.col("mean_revenue") + half).alias("ci_high"))


# ---- load log -------------------------------------------------------------------------------

def run_health(runs: DataFrame) -> DataFrame:
    """Per load run: files, attempts, final outcomes, loaded rows and retry success."""
    ok = F.col("status") == "ok"
    per_file = runs.groupBy("run_id", "file_key").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        (F.max_by("status", "attempt") == "ok").alias("ends_ok"),
        F.sum(F.when(ok, F.col("rows_loaded"))).alias("rows_ok"),
        F.min("started_at").alias("s"), F.max("finished_at").alias("f"))
    g = per_file.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("n_attempts").cast("long").alias("attempts"),
        F.count_if("ends_ok").alias("files_ok"),
        F.coalesce(F.sum("rows_ok"), F.lit(0)).cast("long").alias("rows_loaded"),
        F.count_if(F.col("n_attempts") > 1).alias("retried_files"),
        F.count_if((F.col("n_attempts") > 1) & F.col("ends_ok")).alias("retried_ok"),
        F.min("s").alias("started_at"), F.max("f").alias("finished_at"))
    return g.select(
        "run_id", "files", "attempts", "files_ok", (F.col("files") - F.col("files_ok")).alias("files_failed"),
        "rows_loaded", "retried_files", safe_ratio("retried_ok", "retried_files").alias("retry_success_rate"),
        "started_at", "finished_at",
        F.when(F.col("files") == F.col("files_ok"), F.lit("success")).otherwise(F.lit("failed")).alias("run_status"))


def load_failures(runs: DataFrame) -> DataFrame:
    """Failed attempts with the first line of their error and whether a later attempt succeeded."""
    w = Window.partitionBy("run_id", "file_key")
    last_ok = F.max(F.when(F.col("status") == "ok", F.col("attempt"))).over(w)
    return (runs.withColumn("_last_ok", last_ok).where(F.col("status") == "failed")
            .select("run_id", "file_key", "attempt", "started_at",
                    F.regexp_extract("error_message", r"^[^\r\n]*", 0).alias("error_first_line"),
                    F.coalesce(F.col("_last_ok") > F.col("attempt"), F.lit(False)).alias("recovered")))
