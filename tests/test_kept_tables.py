"""Storage folders, scheduled runs, shared releases and restores. All file bodies and rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import arrivals, baskets, changes, marts, staging
from orderlake.plans import insights, page, prepare, refresh, schedule
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.load import load_landing, restore_raw_orders, sync_storage_folder
from orderlake.sources import landing, tables
from orderlake.sources.warehouse import Warehouse
from tests import fixtures
from tests.oracle import rows_equal, spark_rows
from tests.test_landing import GOOD, HEADER, files_df

LINE = "order_id,product_id,unit_price,quantity,discount\n{},7,2.0,3,0\n"
ROW = "{},AAA,1,2024-{}-10,2024-02-07,,1,10.5,Alfa,Rua A,Porto,,01000,Portugal\n"
ODD_PATHS = ["a b/order_details.csv", "a%20b/order_details.csv", "_x/order_details.csv", "_x/_y/.z/order_details.csv",
             "_x=1/order_details.csv", "a[1]/{q}*/order_details.csv", "é/order_details.csv", "order_details.csv"]


def store(folder, key, body):
    path = folder / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(body if isinstance(body, bytes) else body.encode())


def test_folder_sync_keeps_paths_and_repeats(spark, tmp_path):
    folder = tmp_path / ".odd top%20"
    for i, key in enumerate(ODD_PATHS):
        store(folder, key, LINE.format(i))
    store(folder, "_order_details.csv", LINE.format(98))
    store(folder, "bad/order_details.csv", LINE.format(99).encode() + b"\xff\xfe,1\n")
    store(folder, "zero/order_details.csv", "")
    wh = Warehouse(spark, work_dir(spark, "sync"))
    got = {r.file_key: (r.size_bytes, r.status, r.rows_loaded)
           for r in sync_storage_folder(spark, str(folder), wh, at=DEFAULT_RUN_AT).collect()}
    assert got == {**{k: (len(LINE) - 1, "loaded", 1) for k in ODD_PATHS}, "_order_details.csv": (len(LINE), "skipped", None),
                   "bad/order_details.csv": (len(LINE) + 5, "failed", None), "zero/order_details.csv": (0, "loaded", 0)}
    rows = spark_rows(wh.raw("raw_order_details"))
    assert len(rows) == len(ODD_PATHS)
    again = {r.file_key: (r.size_bytes, r.status, r.rows_loaded)
             for r in sync_storage_folder(spark, str(folder), wh, at=DEFAULT_RUN_AT).collect()}
    assert again == got and rows_equal(spark_rows(wh.raw("raw_order_details")), rows) is None
    # A file emptied later loses its rows; with a prefix no other file is touched.
    store(folder, "a b/order_details.csv", "")
    store(folder, "order_details.csv", "")
    assert sync_storage_folder(spark, str(folder), wh, "a b/", DEFAULT_RUN_AT).count() == 1
    assert {r.order_id for r in wh.raw("raw_order_details").collect()} == set(range(1, len(ODD_PATHS)))
    assert sync_storage_folder(spark, str(folder / "nothing"), wh).count() == 0


def test_one_file_can_be_deleted_and_loaded_again(spark):
    wh = Warehouse(spark, work_dir(spark, "delete"))
    files = files_df(spark, [("a/order_details.csv", LINE.format(1)), ("b/order_details.csv", LINE.format(2))])
    load_landing(spark, files, wh, DEFAULT_RUN_AT)
    wh.delete_file("raw_order_details", "a/order_details.csv")
    wh.delete_file("raw_order_details", "never/loaded.csv")
    assert [r.order_id for r in wh.raw("raw_order_details").collect()] == [2]
    load_landing(spark, files, wh, DEFAULT_RUN_AT)
    assert wh.raw("raw_order_details").count() == 2


def day(n):
    return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


def waiting(spark, rows):
    return spark.createDataFrame([(k, t, len(b), b) for k, t, b in rows],
                                 "file_key string, modified_at timestamp, size_bytes long, body string")


def kept_state(wh):
    marts_now = wh.released("marts")
    return [spark_rows(df.drop("updated_at")) for df in (*refresh.current_raw(wh), *(marts_now[m] for m in refresh.MARTS))]


def test_scheduled_runs_take_new_files_only(spark, monkeypatch):
    files = waiting(spark, [
        ("1/orders.csv", day(1), HEADER + "\n" + ROW.format(1, "01") + ROW.format(2, "03")),
        ("1/order_details.csv", day(1), LINE.format(1)),
        ("2/orders.csv", day(2), HEADER + "\n1,2,3\n"),
        ("2/order_details.csv", day(2), LINE.format(2)),
        ("no/time/orders.csv", None, HEADER + "\n" + ROW.format(3, "05"))])
    wh = Warehouse(spark, work_dir(spark, "runs"))
    schedule.run_once(spark, files, wh, day(2), DEFAULT_RUN_AT)

    # The second run stops after the load; run again, it brings the marts up to date all the same.
    def stopped(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(schedule, "refresh_orders", stopped)
        schedule.run_once(spark, files, wh, None, DEFAULT_RUN_AT)
    schedule.run_once(spark, files, wh, None, DEFAULT_RUN_AT)
    before = kept_state(wh)
    schedule.run_once(spark, files, wh, None, DEFAULT_RUN_AT)
    assert all(rows_equal(a, b) is None for a, b in zip(before, kept_state(wh)))
    got = {r.run_no: tuple(r)[1:] for r in schedule.finished_runs(wh).collect()}
    assert got == {1: (2, 0, 2, 1, 6.0), 2: (2, 1, 3, 2, 12.0), 3: (0, 0, 3, 2, 12.0)}
    once = Warehouse(spark, work_dir(spark, "once"))
    schedule.run_once(spark, files, once, None, DEFAULT_RUN_AT)
    assert all(rows_equal(a, b) is None for a, b in zip(before, kept_state(once)))
    # A file delivered again is new: the order it no longer holds leaves the marts.
    changed = waiting(spark, [("1/orders.csv", day(5), HEADER + "\n" + ROW.format(1, "07"))])
    schedule.run_once(spark, changed, wh, None, DEFAULT_RUN_AT)
    dim = {r.order_id: r.order_date.month for r in wh.released("marts")["dim_orders"].collect()}
    assert dim == {1: 7, 3: 5}


def test_page_shows_one_release_of_the_marts(spark, monkeypatch):
    wh = Warehouse(spark, work_dir(spark, "page"))
    orders, lines = fixtures.orders(spark), fixtures.lines(spark)
    refresh.publish_marts(spark, wh, orders, lines, DEFAULT_RUN_AT)
    before = spark_rows(page.page_figures(wh))
    monkeypatch.setattr(wh, "release", lambda *_: None)   # a build that stops before its release
    refresh.publish_marts(spark, wh, orders.limit(2), lines.limit(2), DEFAULT_RUN_AT)
    assert rows_equal(spark_rows(page.page_figures(wh)), before) is None
    monkeypatch.undo()
    refresh.publish_marts(spark, wh, orders.limit(2), lines.limit(2), DEFAULT_RUN_AT)
    now = {(r.report, r.item, r.measure): r.value for r in page.page_figures(wh, dt.date(2024, 1, 1), dt.date(2024, 1, 31), [20]).collect()}
    assert now["kpi_summary", "", "total_orders"] == 2 and now["top_products_pivot", "2024-01", "20"] == 75.0
    assert ("top_products_share", "10", "net_revenue") not in now


def test_restore_keeps_fields_that_span_lines(spark):
    body = GOOD + '15,"a ""b""",1,2024-01-10,2024-02-07,,1,0.1," x ","Rua A,\nfloor 2\r\n",Porto,NULL,,Portugal\n'
    archive = spark.createDataFrame([("x/orders.csv", body), ("y/orders.csv", GOOD)], "file_key string, body string")
    rows = restore_raw_orders(spark, archive, Warehouse(spark, work_dir(spark, "restore"))).collect()
    assert len(rows) == 5
    row = next(r for r in rows if r.order_id == 15)
    assert (row.customer_id, row.ship_name, row.ship_address, row.ship_region) == ('a "b"', " x ", "Rua A,\nfloor 2\r\n", None)


def test_csv_scan_reads_fields_that_span_lines(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(HEADER + '\n1,AAA,1,2024-01-10,2024-02-07,,1,10.5,Alfa,"Rua A,\nfloor 2",Porto,,1,Portugal\n')
    from orderlake.schemas import ORDER_FEED
    rows = landing.scan_csv(spark, [str(tmp_path / "orders.csv")], ORDER_FEED).collect()
    assert [r.ship_address for r in rows] == ["Rua A,\nfloor 2"]


def test_overnight_changes_splits_new_and_known_orders(spark):
    mart = lambda rows: spark.createDataFrame(rows, "order_id long, order_date date, total_revenue double")
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    before = mart([(1, jan, 10.0), (2, jan, 5.0), (3, None, 1.0)])
    after = mart([(1, jan, 12.5), (2, feb, 5.0), (3, None, 1.0), (4, jan, 7.005), (4, jan, 1.0), (None, feb, 0.0)])
    got = {r.order_month: tuple(r)[1:] for r in arrivals.overnight_changes(before, after).collect()}
    assert got == {dt.date(2024, 1, 1): (2, 3, 15.0, 20.5, 1, 8.0, -2.5),
                   dt.date(2024, 2, 1): (0, 2, 0.0, 5.0, 0, 0.0, 5.0), None: (1, 1, 1.0, 1.0, 0, 0.0, 0.0)}


def test_mart_freshness_names_stale_and_missing_orders(spark):
    orders, lines = fixtures.orders(spark), fixtures.lines(spark)
    built = fixtures.LANDED - dt.timedelta(hours=3)
    mart = marts.dim_orders(staging.stg_orders(orders.where("order_id in (1, 2)")), lines, built)
    fresh = marts.dim_orders(staging.stg_orders(orders.where("order_id = 3")), lines, DEFAULT_RUN_AT)
    got = {r.order_month.month: tuple(r)[1:] for r in arrivals.mart_freshness(mart.unionByName(fresh), orders, lines).collect()}
    assert got == {1: (2, 2, 3.0, 0), 2: (1, 0, None, 1), 4: (0, 0, None, 2)}


def test_pairs_of_a_very_large_order(spark, monkeypatch):
    monkeypatch.setattr(baskets, "SLICE", 3)
    rows = [(o, p) for o in (1, 2, 3) for p in range(20)] + [(o, 50) for o in range(4, 10)] + [(1, 0), (9, None)]
    fact = spark.createDataFrame(rows, "order_id long, product_id long")
    got = baskets.products_bought_together(fact)
    assert got.count() == 190 and {(r.orders_together, r.lift) for r in got.collect()} == {(3, 3.0)}
    assert got.where(F.col("product_b") == 50).count() == 0


def test_local_and_hadoop_listing_agree(spark, tmp_path):
    for key in ODD_PATHS:
        store(tmp_path, key, "x" * len(key))
    store(tmp_path, "zero/orders.csv", "")
    store(tmp_path, "zero/.orders.csv.crc", "checksum")
    path = spark._jvm.org.apache.hadoop.fs.Path(str(tmp_path))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    assert sorted(landing.walk_local(str(tmp_path))) == sorted(landing.walk_store(fs, path))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_matching_keys_leaves_dealt_rows_in_place(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "order_id long")
    for listed, kept in (([1, None], {2}), ([1], {2, None})):
        keys = spark.createDataFrame([(k,) for k in listed], "order_id long")
        got = {how: changes.match_keys(rows, keys, how) for how in ("left_anti", "left_semi")}
        assert {r.order_id for r in got["left_anti"].collect()} == kept
        assert {r.order_id for r in got["left_semi"].collect()} == {1, 2, None} - kept
        assert all("isnull(order_id" not in line for df in got.values() for line in plan_of(df).split("\n") if "Join" in line)


def test_order_joins_are_sized_by_their_lines(spark, data_root, monkeypatch):
    monkeypatch.setattr(staging, "TASK_LINES", 1000)
    root = f"{data_root}/sf0.01"
    parts = staging.order_parts(tables.order_lines(spark, root))
    assert parts == 33
    for job in (prepare.category_revenue_monthly, insights.overnight_changes):
        assert f", {parts}), REPARTITION_BY_NUM" in plan_of(job(spark, root))
