"""Refresh jobs: build and publish the marts, nightly load-build-check, incremental refresh.

Marts are published as new versions (see ``Warehouse.publish``), so a reader
sees either the previous or the new mart, never a half-written one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import changes, history, marts, prepare, quality, reports, staging
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.load import load_landing, parse_landing_orders, seed_warehouse
from orderlake.schemas import FEEDS, ORDER_COLUMNS
from orderlake.sources import landing, tables
from orderlake.sources.warehouse import Warehouse, new_version

MARTS = ("dim_orders", "fact_order_status", "fact_product_revenue")
MART_PART = "_order_month"


def mart_partition() -> F.Column:
    """Storage partition of a mart row: its order month as text, 'none' without an order date."""
    return F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("none"))


def publish_mart(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write a new full version of one mart and return it."""
    # Marts are stored by order month so a refresh can replace only the months it touches.
    # The rebalance hint lets adaptive execution size the write tasks: small months are
    # coalesced into few files, a large month is split across several tasks.
    stored = df.withColumn(MART_PART, mart_partition()).hint("rebalance", MART_PART)
    return warehouse.publish(name, stored, [MART_PART], list(df.columns))


def publish_marts(spark: SparkSession, warehouse: Warehouse, raw_orders: DataFrame, raw_lines: DataFrame,
                  at: dt.datetime | None) -> dict[str, DataFrame]:
    """Publish the staging views, write new versions of the three marts and turn readers to them together."""
    stg = staging.stg_orders(raw_orders)
    stg.createOrReplaceTempView("stg_orders")
    staging.stg_order_lines(raw_lines).createOrReplaceTempView("stg_order_details")
    built = {
        "dim_orders": marts.dim_orders(stg, raw_lines, at),
        "fact_order_status": marts.fact_order_status(stg),
        "fact_product_revenue": marts.fact_product_revenue(stg, raw_lines),
    }
    published = {name: publish_mart(warehouse, name, df) for name, df in built.items()}
    warehouse.release("marts", MARTS)
    return published


def mart_counts(published: dict[str, DataFrame]) -> DataFrame:
    """One row per mart with the row count of its written version."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("mart_name"), "row_count")
             for n, df in published.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def published_lines(warehouse: Warehouse, start: dt.date | None = None, end: dt.date | None = None,
                    product_ids: Sequence[int] = ()) -> DataFrame:
    """Report base read from the published product mart, pruned to the months of the period (see ``lines_of_months``)."""
    return lines_of_months(warehouse.current("fact_product_revenue", storage_columns=True), start, end, product_ids)


def lines_of_months(fact: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                    product_ids: Sequence[int] = ()) -> DataFrame:
    """Report base over a stored product mart with its month partitions.

    The period bounds become a predicate on the month partitions as well as on
    ``order_date``, so a bounded report reads only the partitions it needs.
    """
    if start is not None:
        fact = fact.where(F.col(MART_PART) >= F.lit(start.strftime("%Y-%m")))
    if end is not None:
        fact = fact.where(F.col(MART_PART) <= F.lit(end.strftime("%Y-%m")))
    return reports.revenue_lines(fact.drop(MART_PART), start, end, product_ids)


def build_marts(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT,
                warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild all three marts from the raw tables, in ``warehouse`` or a new one, and report their row counts."""
    wh = warehouse or Warehouse(spark, work_dir(spark, "marts"))
    published = publish_marts(spark, wh, tables.order_headers(spark, root), tables.order_lines(spark, root), at)
    return mart_counts(published)


def nightly_refresh(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Load waiting files, rebuild staging and marts, run the declared checks; returns the report.

    Marts are built only after both raw tables are fully written, from the
    loaded tables, and the checks read the marts as they were written. The
    load report and the check report are published too. ``warehouse`` carries
    the tables on from an earlier run; without one, a new warehouse starts
    from the current raw rows.
    """
    wh = warehouse or Warehouse(spark, work_dir(spark, "nightly"))
    if warehouse is None:
        seed_warehouse(spark, root, wh)
    load_landing(spark, tables.landing_files(spark, root), wh, at)
    raw_orders, raw_lines = current_raw(wh)
    written = publish_marts(spark, wh, raw_orders, raw_lines, at)
    report = quality.quality_report(raw_orders, raw_lines, staging.stg_orders(raw_orders), staging.stg_order_lines(raw_lines),
                                    *(written[name] for name in MARTS))
    return wh.publish("quality_report", report)


def current_raw(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The raw orders and raw lines as they stand, with their load time as ``landed_at``."""
    return tuple(warehouse.raw(t).withColumnRenamed("ingested_at", "landed_at") for t in ("raw_orders", "raw_order_details"))


def orders_in_files(warehouse: Warehouse, keys: DataFrame) -> DataFrame:
    """Ids of the orders that have a raw row from one of the files in ``keys`` (``file_key``)."""
    files = keys.select(F.col("file_key").alias("source_file"))
    return reduce(DataFrame.unionByName, (warehouse.raw(table, files).select("order_id") for table in FEEDS)).distinct()


def loaded_files(report: DataFrame) -> DataFrame:
    """The files whose rows a load has replaced; those that failed keep the rows they had."""
    return report.where(F.col("status") == "loaded").select("file_key")


def refresh_orders(warehouse: Warehouse, touched: DataFrame, at: dt.datetime | None) -> dict[str, DataFrame]:
    """Recompute the mart rows of the ``touched`` orders from the raw tables and keep all others.

    Only the months that hold such an order before or after are written
    again. Readers turn to the three refreshed marts together. The raw rows
    of the touched orders are stored first, so the raw tables are read once
    and not for each mart.
    """
    stage_dir = f"{warehouse.root}/staging/{new_version()}"
    for name, raw in zip(("orders", "lines"), current_raw(warehouse)):
        changes.match_keys(raw, touched).write.parquet(f"{stage_dir}/{name}")
    stg = staging.stg_orders(warehouse.spark.read.parquet(f"{stage_dir}/orders"))
    lines = warehouse.spark.read.parquet(f"{stage_dir}/lines")
    fresh = {
        "dim_orders": marts.dim_orders(stg, lines, at),
        "fact_order_status": marts.fact_order_status(stg),
        "fact_product_revenue": marts.fact_product_revenue(stg, lines),
    }
    stored = {name: warehouse.current(name, storage_columns=True) for name in MARTS}
    # Months holding a touched order before or after the load; every mart row has its order's date.
    months = [r[0] for r in changes.match_keys(stored["dim_orders"], touched).select(MART_PART)
              .unionByName(stg.select(mart_partition().alias(MART_PART))).distinct().collect()]
    refreshed = {}
    for name, rows in fresh.items():
        in_months = stored[name].where(F.col(MART_PART).isin(months))
        content = changes.reprocess_keys(in_months, rows.withColumn(MART_PART, mart_partition()), touched)
        refreshed[name] = warehouse.publish_parts(name, content.hint("rebalance", MART_PART), MART_PART, months, list(rows.columns))
    warehouse.release("marts", MARTS)
    return refreshed


def incremental_marts(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT,
                      refresh_at: dt.datetime | None = None) -> DataFrame:
    """Refresh the marts after a load by recomputing only the orders the load touched.

    Touched orders are those with rows, before or after the load, in any
    routed landing file. Their mart rows are recomputed from the loaded raw
    tables; every other row is kept as it was. The result equals a full
    rebuild except for ``updated_at`` on untouched rows.
    """
    refresh_at = refresh_at or at
    wh = Warehouse(spark, work_dir(spark, "incremental"))
    seed_warehouse(spark, root, wh)
    publish_marts(spark, wh, *current_raw(wh), at)
    files = tables.landing_files(spark, root)
    keys = landing.routed_files(files.select("file_key")).select("file_key")
    before = wh.publish("touched_before", orders_in_files(wh, keys))
    report = load_landing(spark, files, wh, refresh_at)
    touched = wh.publish("touched", before.unionByName(orders_in_files(wh, loaded_files(report))))
    return refresh_orders(wh, touched, refresh_at)["dim_orders"]


def dashboard_refresh(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT,
                      start: dt.date | None = None, end: dt.date | None = None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Recompute every dashboard report from one published version of the marts.

    Product reports and headline figures read the same mart version, so they
    cannot disagree; product reports read only the months of the period. The
    reports are written to a folder of their own, and readers (see
    ``published_report``) turn to it once all of them are there. Returns one
    row per report with its row count and that folder.
    """
    wh = warehouse or Warehouse(spark, work_dir(spark, "dashboard"))
    m = publish_marts(spark, wh, tables.order_headers(spark, root), tables.order_lines(spark, root), at)
    dim, fact = m["dim_orders"], m["fact_product_revenue"]
    lines = published_lines(wh, start, end)
    built = {
        "kpi_summary": reports.kpi_summary(dim),
        "shipping_distribution": reports.shipping_distribution(dim),
        "monthly_timeline": reports.monthly_timeline(dim),
        "top_countries": reports.top_countries(dim),
        "top_products_share": reports.top_products_share(lines),
        "top_products_monthly": reports.top_products_monthly(lines),
        "top_products_pivot": reports.top_products_pivot(lines),
        "total_net_revenue": reports.total_net_revenue(lines),
        "date_bounds": reports.date_bounds(fact),
        "product_list": reports.product_list(fact),
    }
    built["kpi_cards"] = reports.kpi_cards(built["kpi_summary"])
    edition = Warehouse(spark, f"{wh.root}/dashboard/{uuid.uuid4().hex}")
    counts = [edition.publish(name, df).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
              for name, df in built.items()]
    return wh.publish("dashboard", reduce(DataFrame.unionByName, counts).withColumn("folder", F.lit(edition.root)))


def published_report(warehouse: Warehouse, name: str) -> DataFrame:
    """A dashboard report as of the latest complete refresh of ``warehouse``."""
    folder = warehouse.current("dashboard").select("folder").first()[0]
    return Warehouse(warehouse.spark, folder).current(name)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 status history of every order, written as a table."""
    wh = Warehouse(spark, work_dir(spark, "history"))
    return wh.publish("order_status_history", history.order_status_history(tables.status_changes(spark, root)))


def upsert_orders(spark: SparkSession, root: str) -> DataFrame:
    """Apply the waiting order files to the current order table; the newer version of each order wins.

    The target is the latest delivery of each order (version = landed_at);
    changes are the parsed orders files (version = the file's modified time).
    The merged table is published only after it is complete.
    """
    target = prepare.dedupe_latest_orders(tables.order_headers(spark, root)).select(
        *ORDER_COLUMNS, "source_file", F.col("landed_at").alias("version_at"))
    files = tables.landing_files(spark, root).select("file_key", "modified_at")
    parsed = parse_landing_orders(spark, root).drop("ingested_at")
    changes_df = parsed.join(files, parsed["source_file"] == files["file_key"], "inner").select(
        *ORDER_COLUMNS, "source_file", F.col("modified_at").alias("version_at"))
    merged = changes.upsert(target, changes_df, ["order_id"], ["version_at", "source_file"])
    wh = Warehouse(spark, work_dir(spark, "upsert"))
    return wh.publish("current_orders", merged)
