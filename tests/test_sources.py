"""Reading landing files from a folder, scanning CSV in place, reconciling two tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators import audit
from orderlake.schemas import LINE_FEED
from orderlake.sources import feeds, landing


def test_landing_folder_and_csv_scan(spark, tmp_path):
    # Invented files in a landing folder.
    (tmp_path / "b1").mkdir()
    (tmp_path / "b1" / "order_details.csv").write_text(
        "order_id,product_id,unit_price,quantity,discount\n1,2,3.5,4,0.1\n1,3,NULL,1,0\n")
    (tmp_path / "b1" / "README.txt").write_text("not data\n")
    (tmp_path / "b1" / "empty.csv").write_text("")
    files = landing.read_landing_folder(spark, str(tmp_path))
    keys = {r.file_key: r.size_bytes for r in files.collect()}
    assert keys == {"b1/order_details.csv": 76, "b1/README.txt": 9, "b1/empty.csv": 0}
    rows, outcomes = landing.parse_routed(files, "raw_order_details")
    assert sorted((r.product_id, r.unit_price) for r in rows.collect()) == [(2, 3.5), (3, None)]
    scanned = landing.scan_csv(spark, [str(tmp_path / "b1" / "order_details.csv")], LINE_FEED)
    got = sorted((r.order_id, r.product_id, r.unit_price, r._corrupt_record) for r in scanned.collect())
    assert got == [(1, 2, 3.5, None), (1, 3, None, None)]


def test_reconcile_states(spark):
    a = spark.createDataFrame([(1, "x", dt.date(2024, 1, 1)), (2, "y", None), (3, "z", None)],
                              "k long, s string, d date")
    b = spark.createDataFrame([(1, "x", dt.date(2024, 1, 1)), (2, "y", dt.date(2024, 1, 2)), (4, "w", None)],
                              "k long, s string, d date")
    r = {row.k: (row.state, row.changed_columns) for row in audit.reconcile(a, b, ["k"], ["s", "d"]).collect()}
    assert r == {1: ("same", []), 2: ("changed", ["d"]), 3: ("missing", None), 4: ("extra", None)}
    m = audit.match_rate(audit.reconcile(a, b, ["k"], ["s", "d"])).first()
    assert (m.keys, m.same, m.changed, m.missing, m.extra, m.match_rate) == (4, 1, 1, 1, 1, 0.25)


def test_feed_copy_of_many_files_has_few_top_folders(spark, tmp_path):
    # Invented lines of 100 source files, one of them without a name.
    rows = spark.range(200).select(
        F.col("id").alias("order_id"), F.lit(7).cast("long").alias("product_id"), F.lit(2.5).alias("unit_price"),
        F.lit(None).cast("long").alias("quantity"), F.lit(0.0).alias("discount"),
        F.when(F.col("id") % 100 > 0, F.format_string("day=1/é %d:a/lines.csv", F.col("id") % 100)).alias("source_file"))
    for fmt in ("json", "parquet"):
        feeds.write_feed_copy(rows, f"{tmp_path}/{fmt}", fmt, LINE_FEED)
        assert len([p for p in (tmp_path / fmt).iterdir() if p.is_dir()]) <= 8
        assert len(list((tmp_path / fmt).rglob("part-*"))) == 100
        assert feeds.same_rows(rows, feeds.scan_feed(spark, f"{tmp_path}/{fmt}", fmt, LINE_FEED))
