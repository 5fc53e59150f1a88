"""Small hand-made order tables with the edge cases the reports must get right.

The rows are invented for the tests: a quoted comma and accents, an order
shipped on its required date, one a day late in a leap year, a full
discount, an order without lines shipped before it was ordered, a month
without orders and an orphan line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import RAW_LINES, RAW_ORDERS

LANDED = dt.datetime(2024, 5, 1, 2, 0, tzinfo=dt.timezone.utc)


def _d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


ORDERS = [
    (1, "AAA", 1, "2024-01-10", "2024-02-07", "2024-01-15", 1, 10.5, "Alfa", "Rua A, 1", "São Paulo", "SP", "01000", "Brazil"),
    (2, "BBB", 2, "2024-01-31", "2024-02-14", "2024-02-14", 2, 0.0, 'Beta "B"', "Weg 2", "Köln", None, "50667", "Germany"),
    (3, "AAA", 1, "2024-02-01", "2024-02-29", "2024-03-01", 1, 7.25, "Alfa", "Rua A, 1", "São Paulo", "SP", "01000", "Brazil"),
    (4, "CCC", 3, "2024-02-29", "2024-03-28", None, 3, 3.0, "Gamma", "3 Rue C", "Lyon", None, "69001", "France"),
    (5, "DDD", 3, "2024-04-01", "2024-04-29", "2024-03-29", 2, 1.0, "Delta", "4 Quay D", "Cork", None, None, "Ireland"),
    (6, "BBB", 2, "2024-04-30", "2024-05-28", None, 1, 2.0, 'Beta "B"', "Weg 2", "Köln", None, "50667", "Germany"),
]

LINES = [
    (1, 10, 10.0, 2, 0.0),
    (1, 20, 20.0, 5, 0.25),
    (2, 10, 10.0, 4, 0.5),
    (3, 30, 40.0, 1, 0.0),
    (3, 30, 40.0, 1, 0.0),
    (4, 20, 20.0, 1, 1.0),
    (4, 40, 15.0, 5, 0.0),
    (6, 10, 12.5, 4, 0.0),
    (99, 50, 100.0, 10, 0.0),
]


def orders(spark: SparkSession, rows=ORDERS, source_file: str = "landing/2024-05-01/orders.csv") -> DataFrame:
    data = [(r[0], r[1], r[2], _d(r[3]), _d(r[4]), _d(r[5]), *r[6:], source_file, LANDED) for r in rows]
    return spark.createDataFrame(data, RAW_ORDERS)


def lines(spark: SparkSession, rows=LINES, source_file: str = "landing/2024-05-01/order_details.csv") -> DataFrame:
    return spark.createDataFrame([(*r, source_file, LANDED) for r in rows], RAW_LINES)
