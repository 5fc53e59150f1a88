"""Bad files, empty months, missing ids and tables kept from run to run. All file bodies are made up."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from orderlake.operators import marts, reports, staging
from orderlake.plans import refresh
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.incremental import backfill_mart
from orderlake.plans.load import load_landing, seed_warehouse
from orderlake.sources import landing, tables
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming import ingest, revenue, status
from tests.oracle import rows_equal, spark_rows
from tests.test_landing import GOOD, HEADER, files_df

ROW = "{},AAA,1,2024-01-10,2024-02-07,2024-01-15,1,10.5,Alfa,{},Porto,,01000,Portugal\n"


def test_bad_files_do_not_stop_the_load(spark):
    wh = Warehouse(spark, work_dir(spark, "bad-files"))
    keys = ["a/orders.csv", "b/orders.csv", "c/orders.csv", "d/orders.csv", "e/orders.csv"]
    load_landing(spark, files_df(spark, [(k, HEADER + "\n" + ROW.format(1, "old")) for k in keys]), wh, DEFAULT_RUN_AT)
    bodies = [GOOD, HEADER + "\n" + ROW.format(2, "lone\rreturn"), HEADER + "\n" + ROW.format(3, 'pipe 3" x'),
              HEADER + "\n" + ROW.format(4, '"never closed') + ROW.format(5, "y" * 200_000),
              HEADER + "\n" + ROW.format(6, "z" * 140_000)]
    files = files_df(spark, list(zip(keys, bodies)))
    report = {r.file_key: r.status for r in load_landing(spark, files, wh, DEFAULT_RUN_AT).collect()}
    assert report == dict(zip(keys, ["loaded", "loaded", "loaded", "failed", "loaded"]))
    rows = {(r.source_file, r.order_id): r.ship_address for r in wh.raw("raw_orders").collect()}
    assert {k for k in rows if k[0] == "d/orders.csv"} == {("d/orders.csv", 1)}
    assert rows["b/orders.csv", 2] == "lone\rreturn" and rows["c/orders.csv", 3] == 'pipe 3" x'
    lines = landing.archive_records(files, dt.date(2025, 1, 1))
    assert lines.count() == 7 and landing.dead_letter_split(files).where("not accepted and order_id is null").count() == 1


def test_share_keeps_its_digits_and_large_discounts_compute(spark):
    lines = spark.createDataFrame([(1, 585001.0), (2, 100_000_000.0 - 585001.0)], "product_id long, net_revenue double")
    lines = lines.withColumn("net_revenue", F.col("net_revenue").cast("decimal(32,8)"))
    assert {r.product_id: r.share_pct for r in reports.top_products_share(lines).collect()} == {1: 0.59, 2: 99.41}
    raw = spark.createDataFrame([(1, 1, 2.0, 3, 15.0, "f", DEFAULT_RUN_AT)],
                                "order_id long, product_id long, unit_price double, quantity long, discount double, "
                                "source_file string, landed_at timestamp")
    assert float(staging.stg_order_lines(raw).first()["total_price"]) == -84.0


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    names = [tables.STATUS_CHANGES, tables.LANDING_FILES, tables.ORDER_HEADERS, tables.ORDER_LINES]
    for name in names:
        tables.read_table(spark, root, name).repartition(3).write.parquet(tables.table_path(str(tmp_path), name))
    for job in (status.current_order_status, status.status_events_hourly, revenue.stream_monthly_revenue,
                ingest.stream_ingest_landing):
        assert rows_equal(spark_rows(job(spark, str(tmp_path))), spark_rows(job(spark, root))) is None, job


def test_backfill_clears_a_month_without_rows(spark):
    row = lambda i, d: (i, dt.date.fromisoformat(d))
    old = spark.createDataFrame([row(1, "2024-01-05"), row(2, "2024-02-05"), row(3, "2024-03-05"), (4, None)],
                                "order_id long, order_date date")
    fresh = spark.createDataFrame([row(9, "2024-03-01"), row(8, "2024-01-01")], old.schema)
    out = backfill_mart(spark, old, fresh, work_dir(spark, "backfill"), dt.date(2024, 1, 31), dt.date(2024, 3, 31))
    assert sorted(r.order_id for r in out.collect()) == [1, 4, 9]


def test_incremental_marts_keep_orders_without_id(spark, tmp_path, data_root):
    root = f"{data_root}/sf0.001"
    for name in (tables.ORDER_HEADERS, tables.ORDER_LINES):
        rows = tables.read_table(spark, root, name).limit(200)
        if name == tables.ORDER_HEADERS:
            rows = rows.withColumn("order_id", F.when(F.col("order_id") % 7 != 0, F.col("order_id")))
        rows.write.parquet(tables.table_path(str(tmp_path), name))
    nameless = HEADER + "\n" + re.sub(r"^10,", ",", GOOD.split("\n", 1)[1])
    files_df(spark, [("n/orders.csv", nameless)]).write.parquet(tables.table_path(str(tmp_path), tables.LANDING_FILES))
    got = refresh.incremental_marts(spark, str(tmp_path))
    wh = Warehouse(spark, work_dir(spark, "full"))
    seed_warehouse(spark, str(tmp_path), wh)
    load_landing(spark, tables.landing_files(spark, str(tmp_path)), wh, DEFAULT_RUN_AT)
    raw, lines = (wh.raw(t).withColumnRenamed("ingested_at", "landed_at") for t in ("raw_orders", "raw_order_details"))
    full = marts.dim_orders(staging.stg_orders(raw), lines, DEFAULT_RUN_AT)
    assert full.where("order_id is null").count() > 1
    assert rows_equal(spark_rows(got), spark_rows(full.select(*got.columns))) is None


def test_nightly_refresh_continues_on_its_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    wh = Warehouse(spark, work_dir(spark, "kept"))
    seed_warehouse(spark, root, wh)
    first = spark_rows(refresh.nightly_refresh(spark, root, warehouse=wh))
    size = wh.raw("raw_orders").count()
    assert rows_equal(spark_rows(refresh.nightly_refresh(spark, root, warehouse=wh)), first) is None
    assert wh.raw("raw_orders").count() == size == wh.current("dim_orders").count()
