"""Column expressions: labels, rounding, UTC calendar helpers and the archive's line records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.functions import kpi_labels, round_even, utc_date, utc_hour
from orderlake.sources import landing


def test_kpi_labels(spark):
    df = spark.createDataFrame([(1500, 1234.5, 50.0, 11.25), (0, -2000.0, None, None)],
                               "o long, r double, p double, d double")
    got = [tuple(r) for r in df.select(*kpi_labels("o", "r", "p", "d")).collect()]
    assert got == [("1500", "$1,234.50", "50.0%", "11.3 days"), ("0", "$-2,000.00", "None%", "None days")]


def test_round_even_and_utc_helpers(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = dt.datetime(2024, 3, 1, 0, 30, tzinfo=dt.timezone.utc)
        r = spark.createDataFrame([(ts, 28.125, 11.25)], "t timestamp, a double, b double").select(
            utc_date("t").alias("d"), F.unix_micros(utc_hour("t")).alias("h"),
            round_even("a", 2).alias("a"), round_even("b", 1).alias("b")).first()
        assert r.d == dt.date(2024, 3, 1)
        assert r.h == int(dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert (r.a, r.b) == (28.12, 11.2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_archive_keeps_lines_unmodified(spark):
    # Invented file body with a byte-order mark, CRLF ends and a trailing blank line.
    body = "﻿order_id,product_id,unit_price,quantity,discount\r\n1,2, 3.5 ,4,0.1\r\n1,3,NULL,1,0\r\n\r\n"
    files = spark.createDataFrame([("a/order_details.csv", body), ("a/notes.txt", body)], "file_key string, body string")
    got = sorted(tuple(r) for r in landing.archive_records(files, dt.date(2025, 1, 5)).collect())
    assert got == [("a/order_details.csv", 1, "1,2, 3.5 ,4,0.1", dt.date(2025, 1, 5)),
                   ("a/order_details.csv", 2, "1,3,NULL,1,0", dt.date(2025, 1, 5))]
