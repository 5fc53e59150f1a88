"""Landing files: record splitting, routing, typed parsing and per-file load outcomes.

Every file body below is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from orderlake.plans.context import work_dir
from orderlake.plans.load import load_landing, replay_files
from orderlake.schemas import FEEDS, ORDER_COLUMNS
from orderlake.sources import landing
from orderlake.sources.warehouse import Warehouse

HEADER = ("order_id,customer_id,employee_id,order_date,required_date,shipped_date,ship_via,freight,"
          "ship_name,ship_address,ship_city,ship_region,ship_postal_code,ship_country")
GOOD = HEADER + "\n" + "\n".join([
    '10,AAA,1,2024-01-10,2024-02-07,2024-01-15,1,10.5,Alfa,"Rua A, 1",São Paulo,SP,01000,Brazil',
    '11,BBB,2,2024-01-31,2024-02-14,,2,0.0,"Beta ""B""",Weg 2,Köln,NULL,50667,Germany',
]) + "\n"
CRLF = "﻿" + HEADER + "\r\n" + '12,CCC,3,2024-02-01,2024-02-29,2024-03-01,1,7.25,"Multi\nline",3 Rue C,Lyon,,69001,France\r\n'
BAD_DATE = HEADER + "\n13,DDD,3,2024-02-30,2024-03-28,,3,3.0,Delta,4 Quay D,Cork,,,Ireland\n"
SHORT = HEADER + "\n14,EEE,3,2024-02-01\n"
LINES = "order_id,product_id,unit_price,quantity,discount\n10,7,2.5,4,0.1\n11,8,1.0,1,0\n"
AT = dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)


def files_df(spark, items):
    rows = [(k, AT, len(b.encode("utf-8")), b) for k, b in items]
    return spark.createDataFrame(rows, "file_key string, modified_at timestamp, size_bytes long, body string")


def test_split_records_handles_quotes_bom_and_crlf():
    recs = landing.split_records(CRLF)
    assert len(recs) == 1
    assert recs[0]["line_number"] == 1
    assert recs[0]["fields"][8] == "Multi\nline"
    assert recs[0]["raw_line"].startswith("12,CCC")
    assert landing.split_records(HEADER + "\n") == []
    assert landing.split_records("") == []
    assert landing.split_records(None) == []
    good = landing.split_records(GOOD)
    assert [r["fields"][8] for r in good] == ["Alfa", 'Beta "B"']
    assert good[0]["fields"][9] == "Rua A, 1"


def test_routing_is_exact_and_case_sensitive(spark):
    keys = ["a/b/orders.csv", "a/orders.CSV", "a/orders.txt", "a/customers.csv", "x/retry/orders.csv",
            "order_details.csv", "a/Orders.csv", "a/my_orders.csv"]
    df = files_df(spark, [(k, "") for k in keys])
    got = {r.file_key: r.target_table for r in landing.routed_files(df).collect()}
    assert got == {"a/b/orders.csv": "raw_orders", "x/retry/orders.csv": "raw_orders",
                   "order_details.csv": "raw_order_details"}


def test_parse_binds_by_position_and_nulls(spark):
    df = files_df(spark, [("l/1/orders.csv", GOOD), ("l/2/orders.csv", CRLF), ("l/3/orders.csv", BAD_DATE),
                          ("l/4/orders.csv", SHORT), ("l/5/orders.csv", HEADER + "\n"), ("l/6/orders.csv", "")])
    rows, outcomes = landing.parse_routed(df, "raw_orders")
    got = {r.order_id: r for r in rows.collect()}
    assert set(got) == {10, 11, 12}
    assert got[11].ship_region is None and got[11].shipped_date is None
    assert got[12].shipped_date == dt.date(2024, 3, 1)
    out = {r.file_key: (r.data_rows, r.parsed) for r in outcomes.collect()}
    assert out == {"l/1/orders.csv": (2, True), "l/2/orders.csv": (1, True), "l/3/orders.csv": (1, False),
                   "l/4/orders.csv": (1, False), "l/5/orders.csv": (0, True), "l/6/orders.csv": (0, True)}


def test_fields_that_are_null_wrong_or_too_many(spark):
    fields = ["1", "", "NULL", "2024-02-30", "2024-1-05", "2024-01-05", "x", "1e2", " ", "null", "a", "b", "c", "d"]
    recs = spark.createDataFrame([(1, fields), (2, fields[:3]), (3, [*fields, "e"]), (4, []), (5, [""] * 14), (6, [None] * 14)],
                                 "line_number long, fields array<string>")
    got = {r.line_number: r for r in landing.bind_fields(recs, FEEDS["raw_orders"]).collect()}
    assert [(n, r.wrong_field_count, r.unparseable) for n, r in sorted(got.items())] == [
        (1, False, True), (2, True, False), (3, True, False), (4, True, False), (5, False, False), (6, False, False)]
    assert tuple(got[1][f] for f in ORDER_COLUMNS) == (
        1, None, None, None, None, dt.date(2024, 1, 5), None, 100.0, " ", "null", "a", "b", "c", "d")
    assert all(got[n][f] is None for n in range(2, 7) for f in ORDER_COLUMNS) and got[2].fields == fields[:3]


def test_typing_is_short_enough_to_be_compiled(spark, tmp_path, capsys):
    spark.createDataFrame([], "file_key string, fields array<string>").write.parquet(f"{tmp_path}/records")
    bound = landing.bind_fields(spark.read.parquet(f"{tmp_path}/records"), FEEDS["raw_orders"])
    for df in (bound.select(*ORDER_COLUMNS), bound.select("wrong_field_count", "unparseable")):
        df.explain("codegen")
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert sizes and max(map(int, sizes)) < 8000   # the JVM interprets longer methods


def test_dead_letter_keeps_every_line(spark):
    df = files_df(spark, [("l/1/orders.csv", GOOD), ("l/3/orders.csv", BAD_DATE), ("l/4/orders.csv", SHORT)])
    out = {(r.file_key, r.line_number): (r.order_id, r.accepted, list(r.reasons))
           for r in landing.dead_letter_split(df).collect()}
    assert out == {
        ("l/1/orders.csv", 1): (10, True, []),
        ("l/1/orders.csv", 2): (11, True, []),
        ("l/3/orders.csv", 1): (None, False, ["unparseable_value"]),
        ("l/4/orders.csv", 1): (None, False, ["wrong_field_count"]),
    }


def test_schema_drift(spark):
    swapped = HEADER.replace("ship_city", "X").replace("ship_country", "ship_city").replace("X", "ship_country")
    df = files_df(spark, [("a/orders.csv", swapped + ",extra\n"), ("b/order_details.csv", ""),
                          ("c/orders.csv", GOOD)])
    got = {(r.file_key, r.column_name): (r.issue, r.expected_position, r.actual_position)
           for r in landing.schema_drift(df).collect()}
    assert got[("a/orders.csv", "ship_city")] == ("moved", 11, 14)
    assert got[("a/orders.csv", "extra")] == ("extra", None, 15)
    assert got[("b/order_details.csv", "discount")] == ("missing", 5, None)
    assert not any(k[0] == "c/orders.csv" for k in got)


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, work_dir(spark, "test-load"))


def _raw_keys(wh, table="raw_orders"):
    return sorted((r.source_file, r.order_id if table == "raw_orders" else r.product_id)
                  for r in wh.raw(table).collect())


def test_load_report_and_replay_laws(spark, warehouse):
    files = files_df(spark, [("l/1/orders.csv", GOOD), ("l/3/orders.csv", BAD_DATE),
                             ("l/1/order_details.csv", LINES), ("l/x/orders.txt", GOOD)])
    report = {r.file_key: (r.target_table, r.status, r.rows_loaded)
              for r in load_landing(spark, files, warehouse, AT).collect()}
    assert report == {"l/1/orders.csv": ("raw_orders", "loaded", 2),
                      "l/3/orders.csv": ("raw_orders", "failed", None),
                      "l/1/order_details.csv": ("raw_order_details", "loaded", 2),
                      "l/x/orders.txt": (None, "skipped", None)}
    first = _raw_keys(warehouse)
    assert first == [("l/1/orders.csv", 10), ("l/1/orders.csv", 11)]
    # Loading the same files again changes nothing.
    load_landing(spark, files, warehouse, AT)
    assert _raw_keys(warehouse) == first
    # A failed new version keeps the earlier rows.
    replay_files(spark, files_df(spark, [("l/1/orders.csv", SHORT)]), warehouse, AT)
    assert _raw_keys(warehouse) == first
    # A changed file replaces only its own rows.
    replay_files(spark, files_df(spark, [("l/1/orders.csv", CRLF)]), warehouse, AT)
    assert _raw_keys(warehouse) == [("l/1/orders.csv", 12)]
    assert _raw_keys(warehouse, "raw_order_details") == [("l/1/order_details.csv", 7), ("l/1/order_details.csv", 8)]
    # A header-only version empties the file.
    replay_files(spark, files_df(spark, [("l/1/orders.csv", HEADER + "\n")]), warehouse, AT)
    assert _raw_keys(warehouse) == []


def test_adopted_base_rows_are_replaced_per_file(spark, warehouse, tmp_path):
    from tests import fixtures
    path = str(tmp_path / "base")
    fixtures.orders(spark, source_file="l/1/orders.csv").unionByName(
        fixtures.orders(spark, source_file="l/2/orders.csv")).write.parquet(path)
    warehouse.adopt("raw_orders", path, time_column="landed_at")
    assert warehouse.raw("raw_orders").count() == 12
    load_landing(spark, files_df(spark, [("l/1/orders.csv", GOOD)]), warehouse, AT)
    rows = warehouse.raw("raw_orders")
    assert rows.where("source_file = 'l/1/orders.csv'").count() == 2
    assert rows.where("source_file = 'l/2/orders.csv'").count() == 6
    load_landing(spark, files_df(spark, [("l/2/orders.csv", HEADER)]), warehouse, AT)
    assert warehouse.raw("raw_orders").where("source_file = 'l/2/orders.csv'").count() == 0


def test_loads_are_read_once_and_the_base_only_for_its_files(spark, warehouse, tmp_path):
    from tests import fixtures
    base = str(tmp_path / "base")
    fixtures.orders(spark, source_file="l/1/orders.csv").unionByName(
        fixtures.orders(spark).withColumn("source_file", F.lit(None).cast("string"))).write.parquet(base)
    warehouse.adopt("raw_orders", base, time_column="landed_at")
    for body in (CRLF, GOOD):
        load_landing(spark, files_df(spark, [("l/1/orders.csv", body), ("l/2/orders.csv", CRLF)]), warehouse, AT)

    def read(df):
        rows = sorted((r.source_file or "", r.order_id or 0) for r in df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return rows, plan.count("raw/raw_orders/files]"), plan.count(f"{base}]")

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)   # plans show whole paths
    unnamed = [("", r.order_id or 0) for r in fixtures.orders(spark).collect()]
    loaded = [("l/1/orders.csv", 10), ("l/1/orders.csv", 11), ("l/2/orders.csv", 12)]
    assert read(warehouse.raw("raw_orders")) == (sorted(unnamed + loaded), 1, 1)
    files = spark.createDataFrame([("l/1/orders.csv",), (None,)], "source_file string")
    assert read(warehouse.raw("raw_orders", files))[0] == loaded[:2]
    assert read(warehouse.raw("raw_orders", files.where("source_file is not null"))) == (loaded[:2], 1, 0)
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_loads_without_a_list_of_their_files_are_still_read(spark, warehouse):
    for body in (GOOD, CRLF):
        load_landing(spark, files_df(spark, [("l/1/orders.csv", body), ("l/2/orders.csv", body)]), warehouse, AT)
    old = Warehouse(spark, work_dir(spark, "earlier"))
    raw, was = old.raw_path("raw_orders"), warehouse.raw_path("raw_orders")
    spark.read.parquet(f"{was}/files").write.partitionBy("load", "file_part").parquet(f"{raw}/files")
    spark.read.parquet(f"{was}/_loads").select("load").write.parquet(f"{raw}/_loads")
    assert _raw_keys(old) == _raw_keys(warehouse) == [("l/1/orders.csv", 12), ("l/2/orders.csv", 12)]
    load_landing(spark, files_df(spark, [("l/1/orders.csv", GOOD)]), old, AT)
    assert _raw_keys(old) == [("l/1/orders.csv", 10), ("l/1/orders.csv", 11), ("l/2/orders.csv", 12)]


def test_adopting_twice_changes_nothing(spark, warehouse, tmp_path):
    from tests import fixtures
    path = str(tmp_path / "base")
    fixtures.orders(spark).write.parquet(path)
    warehouse.adopt("raw_orders", path, time_column="landed_at")
    warehouse.adopt("raw_orders", path, time_column="landed_at")
    assert warehouse.raw("raw_orders").count() == 6


def test_empty_landing_area_changes_nothing(spark, warehouse):
    from tests import fixtures
    warehouse.replace_files("raw_orders", fixtures.orders(spark).withColumn("ingested_at", F.col("landed_at")))
    before = warehouse.raw("raw_orders").count()
    report = load_landing(spark, files_df(spark, []), warehouse, AT)
    assert report.count() == 0
    assert warehouse.raw("raw_orders").count() == before
    only_skipped = load_landing(spark, files_df(spark, [("a/README.txt", "hello")]), warehouse, AT)
    assert [tuple(r) for r in only_skipped.collect()] == [("a/README.txt", None, "skipped", None)]


def test_many_source_files_share_stored_files(spark, warehouse):
    from tests import fixtures
    rows = fixtures.orders(spark).withColumn("ingested_at", F.col("landed_at"))
    many = rows.crossJoin(spark.range(300)).withColumn("source_file", F.concat(F.lit("l/"), F.col("id"), F.lit("/orders.csv"))).drop("id")
    warehouse.replace_files("raw_orders", many)
    warehouse.replace_files("raw_orders", many.where("source_file = 'l/7/orders.csv'").limit(1))
    assert len(warehouse.raw("raw_orders").inputFiles()) < 100
    assert warehouse.raw("raw_orders").count() == 299 * rows.count() + 1


def test_records_of_a_large_file_leave_in_small_batches():
    import pyarrow as pa
    n = 2 * landing.BATCH_RECORDS + 5
    body = "order_id\n" + "".join(f"{i}\n" for i in range(n))
    file = pa.RecordBatch.from_pydict({"file_key": ["a/orders.csv"], "target_table": ["raw_orders"], "body": [body]})
    got = list(landing.record_batches(iter([file])))
    assert [b.num_rows for b in got] == [landing.BATCH_RECORDS] * 2 + [5]
    assert [r["fields"] for b in got for r in b.to_pylist()] == [[str(i)] for i in range(n)]
