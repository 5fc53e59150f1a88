"""Refresh laws: an incremental refresh equals a full rebuild; upserts are idempotent and order-free."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import changes, marts, reports, staging
from orderlake.plans import dashboard, load, refresh
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources import tables
from orderlake.sources.warehouse import Warehouse
from tests import fixtures
from tests.oracle import rows_equal, spark_rows


def test_incremental_marts_equal_full_rebuild(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = refresh.incremental_marts(spark, root)
    wh, _ = load.loaded_warehouse(spark, root)
    raw = wh.raw("raw_orders").withColumnRenamed("ingested_at", "landed_at")
    lines = wh.raw("raw_order_details").withColumnRenamed("ingested_at", "landed_at")
    full = marts.dim_orders(staging.stg_orders(raw), lines, DEFAULT_RUN_AT)
    cols = [c for c in full.columns if c != "updated_at"]
    assert rows_equal(spark_rows(got.select(*cols)), spark_rows(full.select(*cols))) is None


def test_nightly_refresh_reports_all_checks(spark, data_root):
    root = f"{data_root}/sf0.001"
    rep = refresh.nightly_refresh(spark, root)
    assert rep.count() == 16
    again = refresh.nightly_refresh(spark, root)
    assert rows_equal(spark_rows(rep), spark_rows(again)) is None


def test_dashboard_reports_change_together(spark, data_root, monkeypatch):
    root = f"{data_root}/sf0.001"
    wh = Warehouse(spark, work_dir(spark, "test-dashboard"))
    done = refresh.dashboard_refresh(spark, root, warehouse=wh)
    assert {r.report for r in done.collect()} >= {"kpi_summary", "top_products_monthly", "top_products_pivot"}
    before = {name: spark_rows(refresh.published_report(wh, name)) for name in ("kpi_summary", "total_net_revenue")}
    assert rows_equal(before["kpi_summary"], spark_rows(dashboard.kpi_summary(spark, root))) is None
    assert rows_equal(before["total_net_revenue"], spark_rows(dashboard.total_net_revenue(spark, root))) is None

    # A refresh that breaks off after its first reports leaves readers with the earlier ones.
    def broken(lines):
        raise RuntimeError("stopped")
    monkeypatch.setattr(refresh.reports, "kpi_cards", broken)
    with pytest.raises(RuntimeError):
        refresh.dashboard_refresh(spark, root, start=dt.date(2023, 2, 1), end=dt.date(2023, 2, 28), warehouse=wh)
    for name, rows in before.items():
        assert rows_equal(rows, spark_rows(refresh.published_report(wh, name))) is None


def test_upsert_is_idempotent_and_order_free(spark, data_root):
    root = f"{data_root}/odd"
    h = tables.order_headers(spark, root).select(*ORDER_COLUMNS, "source_file", F.col("landed_at").alias("version_at"))
    a = h.where("order_id % 2 = 0")
    b = h.where("order_id % 2 = 1").unionByName(h.where("order_id % 3 = 0"))
    keys, order = ["order_id"], ["version_at", "source_file"]
    ab = changes.upsert(changes.upsert(a, b, keys, order), b, keys, order)
    ba = changes.upsert(b, a, keys, order)
    assert ab.count() == ba.count() == h.select("order_id").distinct().count()
    pick = ["order_id", "version_at", "source_file"]
    assert rows_equal(spark_rows(ab.select(*pick)), spark_rows(ba.select(*pick))) is None


def test_published_lines_prune_months(spark, data_root):
    root = f"{data_root}/sf0.01"
    wh = Warehouse(spark, work_dir(spark, "test-published"))
    refresh.publish_marts(spark, wh, tables.order_headers(spark, root), tables.order_lines(spark, root),
                          DEFAULT_RUN_AT)
    start, end = dt.date(2023, 2, 10), dt.date(2023, 4, 5)
    lines = refresh.published_lines(wh, start, end)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_order_month" in plan
    got = spark_rows(reports.top_products_share(lines))
    expected = spark_rows(dashboard.top_products_share(spark, root, start, end))
    assert rows_equal(got, expected) is None


def test_refresh_builds_marts_from_stored_rows_of_touched_orders(spark, monkeypatch):
    wh = Warehouse(spark, work_dir(spark, "stored"))
    for table, rows in (("raw_orders", fixtures.orders(spark)), ("raw_order_details", fixtures.lines(spark))):
        wh.replace_files(table, rows.withColumnRenamed("landed_at", "ingested_at"))
    refresh.publish_marts(spark, wh, *refresh.current_raw(wh), DEFAULT_RUN_AT)
    build, read = refresh.marts.fact_product_revenue, []
    monkeypatch.setattr(refresh.marts, "fact_product_revenue",
                        lambda stg, lines: read.extend([*stg.inputFiles(), *lines.inputFiles()]) or build(stg, lines))
    refreshed = refresh.refresh_orders(wh, spark.createDataFrame([(1,)], "order_id long"), DEFAULT_RUN_AT)
    assert read and not [f for f in read if "/raw/" in f]
    assert (refreshed["dim_orders"].count(), refreshed["fact_product_revenue"].count()) == (6, 8)
