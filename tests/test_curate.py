"""Curated orders from new files, erased customers and revenue forecasts. All rows and file texts are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions import customer_key
from orderlake.operators import erasure, marts, prepare, staging
from orderlake.plans import curate
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.load import load_landing
from orderlake.plans.refresh import MARTS, current_raw
from orderlake.sources import tables
from orderlake.sources.feeds import same_rows
from orderlake.sources.warehouse import Warehouse
from tests import fixtures
from tests.oracle import rows_equal, spark_rows
from tests.test_landing import HEADER

FILE_SCHEMA = "file_key string, modified_at timestamp, size_bytes long, body string"
ORDER = "{},{},1,2024-01-10,2024-02-07,{},1,{},Alfa,Rua A,Porto,,01000,Portugal\n"


def waiting(spark, bodies, at):
    return spark.createDataFrame([(k, at, len(b or ""), b) for k, b in bodies.items()], FILE_SCHEMA)


def test_bad_lines_hold_nothing_back_and_old_deliveries_lose(spark):
    old_time, new_time = fixtures.LANDED - dt.timedelta(days=9), fixtures.LANDED + dt.timedelta(days=9)
    bodies = {
        "new/orders.csv": HEADER + "\n" + ORDER.format(1, "AAA", "2024-01-12", 99.5) + ORDER.format(2, "", "", 1) + "7,x\n"
                          + ORDER.format(7, "ZZZ", "", 3) + ORDER.format("", "AAA", "", 3),
        "new/order_details.csv": "order_id,product_id,unit_price,quantity,discount\n7,1,2.0,3,0\n7,1,,3,0\n7,1,x,3,0\n",
        "landing/2024-05-01/order_details.csv": None,
    }
    files = waiting(spark, bodies, new_time).unionByName(
        waiting(spark, {"old/orders.csv": HEADER + "\n" + ORDER.format(3, "AAA", "", 77)}, old_time))
    wh = Warehouse(spark, work_dir(spark, "curate"))
    got = curate.curate_files(fixtures.orders(spark), fixtures.lines(spark), files, wh)
    rows = {r.order_id: r for r in got.collect()}
    # Order 5 was shipped before it was ordered; order 2 keeps its valid delivery; order 3 its newer one.
    assert set(rows) == {1, 2, 3, 4, 6, 7}
    assert (rows[1].freight, rows[1].source_file, rows[1].total_items) == (99.5, "new/orders.csv", 7)
    assert (rows[2].freight, rows[3].freight, rows[7].total_revenue) == (0.0, 7.25, 6.0)
    rejects = {(r.source_file, tuple(r.reasons)) for r in wh.released("curated")["curated_rejects"].collect()}
    assert rejects == {
        ("new/orders.csv", ("customer_missing",)), ("new/orders.csv", ("wrong_field_count",)), ("new/orders.csv", ("order_id_missing",)),
        ("new/order_details.csv", ("value_missing",)), ("new/order_details.csv", ("unparseable_value",)),
        ("landing/2024-05-01/order_details.csv", ("wrong_field_count",)), ("landing/2024-05-01/orders.csv", ("shipped_before_order",))}
    again = curate.curate_files(fixtures.orders(spark), fixtures.lines(spark), files, wh)
    assert rows_equal(spark_rows(again), spark_rows(got)) is None


def test_file_replaces_its_earlier_rows(spark):
    files = waiting(spark, {"landing/2024-05-01/orders.csv": HEADER + "\n" + ORDER.format(9, "AAA", "", 1)}, fixtures.LANDED)
    got = curate.curate_files(fixtures.orders(spark), fixtures.lines(spark), files, Warehouse(spark, work_dir(spark, "curate")))
    assert [r.order_id for r in got.collect()] == [9]


def test_unsound_version_is_not_released(spark, monkeypatch):
    wh = Warehouse(spark, work_dir(spark, "curate"))
    before = spark_rows(curate.publish_curated(wh, fixtures.orders(spark), fixtures.lines(spark)))
    whole = prepare.curated_split
    monkeypatch.setattr(prepare, "curated_split", lambda *a: (whole(*a)[0].where("order_id <> 2"), None))
    with pytest.raises(curate.UnsoundVersion, match="no valid order missing: 1"):
        curate.publish_curated(wh, fixtures.orders(spark), fixtures.lines(spark))
    assert rows_equal(spark_rows(wh.released("curated")["curated_orders"]), before) is None
    assert {r.check_name: r.failures for r in wh.current("curated_checks").collect()}["no valid order missing"] == 1


def test_erasing_finds_orders_by_customer_or_address(spark):
    accounts = spark.createDataFrame([("DDD", "4 Quay D", "Cork"), ("AAA", "Rua A, 1", "São Paulo"), ("EEE", None, "Cork")],
                                     "customer_id string, address string, city string")
    requests = accounts.where("customer_id <> 'AAA'")
    cases = {1: (" ddd ", "elsewhere", "Rome"), 2: (None, " 4 QUAY d", "cork "), 3: ("  ", "4 Quay D", "Cork"),
             4: ("ZZZ", "4 Quay D", "Cork"), 5: ("AAA", "4 Quay D", "Cork"), 6: (None, None, "Cork"), 7: ("eee", None, None), 8: ("ZZZ", "x", "Cork")}
    orders = spark.createDataFrame([(i, c, "Name", a, town, None) for i, (c, a, town) in cases.items()] + [(1, " ddd ", "Name", "elsewhere", "Rome", None)],
                                   "order_id long, customer_id string, ship_name string, ship_address string, ship_city string, ship_postal_code string")
    listed = erasure.erasure_list(requests, "s")
    once = erasure.erase(orders, listed, accounts, "s")
    rows = once.collect()
    got = {r.order_id: r for r in rows}
    code = got[1].customer_id
    assert len(rows) == 9 and code.startswith("ERASED-") and got[7].customer_id.startswith("ERASED-") and got[7].customer_id != code
    assert [got[i].customer_id for i in (2, 3, 4, 5, 6, 8)] == [None, "  ", code, "AAA", None, "ZZZ"]
    assert {i for i, r in got.items() if r.ship_name == "REDACTED"} == {1, 2, 3, 4, 7}
    assert got[7].ship_address is None and got[1].ship_city == "Rome" and got[2].ship_address == "REDACTED"
    twice = erasure.erase(once, listed, accounts, "s")
    assert rows_equal(spark_rows(twice), spark_rows(once)) is None
    assert code not in {r.code for r in erasure.erasure_list(requests, "another secret").collect()}


def test_erased_customers_stay_erased(spark, sf0001):
    requests = tables.customer_accounts(spark, sf0001).limit(3).cache()
    keys = {r[0] for r in requests.select(customer_key("customer_id")).collect()}
    root = work_dir(spark, "erased")
    wh = Warehouse(spark, root, "s")
    got = curate.erase_customers(spark, sf0001, requests, wh)
    raw = tables.order_headers(spark, sf0001)
    assert got.count() == raw.count() and got.columns == raw.columns
    stored = [got, wh.released("marts")["dim_orders"], wh.released("curated")["curated_orders"], wh.current("customer_accounts")]
    assert all(df.where(customer_key("customer_id").isin(keys)).count() == 0 for df in stored)
    sums = [df.agg(F.sum(F.col("total_revenue").cast("decimal(20,4)"))).first() for df in
            (wh.released("marts")["dim_orders"], marts.dim_orders(staging.stg_orders(raw), tables.order_lines(spark, sf0001), DEFAULT_RUN_AT))]
    assert sums[0] == sums[1] and set(wh.released("marts")) == set(MARTS)
    old_file = waiting(spark, {"old/orders.csv": HEADER + "\n" + ORDER.format(1, sorted(keys)[0], "", 1)}, fixtures.LANDED)
    with pytest.raises(ValueError, match="secret"):
        load_landing(spark, old_file, Warehouse(spark, root), DEFAULT_RUN_AT)
    load_landing(spark, old_file, wh, DEFAULT_RUN_AT)
    row = current_raw(wh)[0].where("source_file = 'old/orders.csv'").first()
    assert row.customer_id.startswith("ERASED-") and (row.ship_name, row.ship_city) == ("REDACTED", "Porto")


def test_feed_copies_are_compared_with_repeats(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a long, b string")
    assert same_rows(rows, rows.repartition(3)) and not same_rows(rows, rows.distinct())


def month_rows(spark, sales):
    return spark.createDataFrame([(p, dt.date(m // 12, m % 12 + 1, 9), float(v)) for p, m, v in sales],
                                 "product_id long, order_date date, net_revenue double")
