"""Streaming jobs: results equal the batch answer, with files arriving over several runs and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.operators import history, marts, staging
from orderlake.plans.context import work_dir
from orderlake.sources import tables
from orderlake.streaming import revenue, status
from tests.oracle import rows_equal, spark_rows


@pytest.fixture()
def events_in_two_parts(spark, data_root):
    root = f"{data_root}/odd"
    ev = tables.status_changes(spark, root)
    cut = ev.agg(F.percentile_approx(F.unix_micros("recorded_at"), 0.5)).first()[0]
    first = ev.where(F.unix_micros("recorded_at") <= cut)
    second = ev.where(F.unix_micros("recorded_at") > cut)
    return root, ev, first, second


def test_current_status_across_arrivals_and_restarts(spark, events_in_two_parts):
    root, ev, first, second = events_in_two_parts
    state = work_dir(spark, "test-status")
    source = f"{state}/arrivals"
    first.coalesce(1).write.mode("append").parquet(source)
    status.current_order_status(spark, root, state_dir=state, source=source)
    # A restart with nothing new changes nothing.
    status.current_order_status(spark, root, state_dir=state, source=source)
    # Late and repeated events arrive in a second file, including copies of earlier change ids.
    second.unionByName(first.limit(50)).coalesce(1).write.mode("append").parquet(source)
    got = status.current_order_status(spark, root, state_dir=state, source=source)
    expected = history.latest_status(ev)
    assert rows_equal(spark_rows(got.select(*expected.columns)), spark_rows(expected)) is None
    # The current history version names the same status (it may start earlier, at the first
    # of a run of repeated statuses, while status_at is the latest event's time).
    current = history.order_status_history(ev).where("is_current").select("order_id", "status")
    assert rows_equal(spark_rows(got.select("order_id", "status")), spark_rows(current)) is None


def test_hourly_counts_across_arrivals(spark, events_in_two_parts):
    root, ev, first, second = events_in_two_parts
    state = work_dir(spark, "test-hourly")
    source = f"{state}/arrivals"
    first.coalesce(1).write.mode("append").parquet(source)
    status.status_events_hourly(spark, root, state_dir=state, source=source)
    second.coalesce(1).write.mode("append").parquet(source)
    got = status.status_events_hourly(spark, root, state_dir=state, source=source)
    expected = spark_rows(status.hourly_counts_stream(ev))
    assert rows_equal(spark_rows(got.select("hour_start", "status", "events")), expected) is None


def test_monthly_revenue_equals_mart(spark, data_root):
    root = f"{data_root}/odd"
    lines = tables.order_lines(spark, root)
    state = work_dir(spark, "test-revenue")
    source = f"{state}/arrivals"
    lines.where("product_id % 2 = 0").coalesce(1).write.mode("append").parquet(source)
    revenue.stream_monthly_revenue(spark, root, state_dir=state, source=source)
    lines.where("product_id % 2 = 1").coalesce(1).write.mode("append").parquet(source)
    got = revenue.stream_monthly_revenue(spark, root, state_dir=state, source=source)
    fact = marts.fact_product_revenue(staging.stg_orders(tables.order_headers(spark, root)), lines)
    expected = fact.groupBy("order_month").agg(F.count(F.lit(1)).alias("lines"),
                                               F.sum(F.col("net_revenue").cast("decimal(30,8)")).cast("double")
                                               .alias("revenue"))
    assert rows_equal(spark_rows(got), spark_rows(expected)) is None


def test_landing_ingest_resumes_and_reads_each_key_once(spark, data_root):
    from orderlake.plans.load import load_landing, seed_warehouse
    from orderlake.sources.warehouse import Warehouse
    from orderlake.streaming import ingest

    root = f"{data_root}/sf0.001"
    files = tables.landing_files(spark, root)
    keys = sorted(r.file_key for r in files.select("file_key").collect())
    half = keys[: len(keys) // 2]
    wh = Warehouse(spark, work_dir(spark, "test-ingest"))
    seed_warehouse(spark, root, wh)
    source = f"{wh.root}/arrivals"
    checkpoint = f"{wh.root}/ingest/checkpoint"
    files.where(F.col("file_key").isin(half)).coalesce(1).write.mode("append").parquet(source)
    ingest.stream_ingest(spark, root, wh, checkpoint, source=source)
    ingest.stream_ingest(spark, root, wh, checkpoint, source=source)
    rest = files.where(~F.col("file_key").isin(half))
    # A re-delivered key with other content is not re-read; corrections go through a replay.
    resent = files.where(F.col("file_key") == half[0]).withColumn("body", F.lit(""))
    rest.unionByName(resent).coalesce(1).write.mode("append").parquet(source)
    ingest.stream_ingest(spark, root, wh, checkpoint, source=source)

    batch = Warehouse(spark, work_dir(spark, "test-ingest-batch"))
    seed_warehouse(spark, root, batch)
    load_landing(spark, files, batch)
    for table in ("raw_orders", "raw_order_details"):
        a = wh.raw(table).drop("ingested_at")
        b = batch.raw(table).drop("ingested_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
