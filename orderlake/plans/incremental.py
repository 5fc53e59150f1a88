"""Incremental reads with a stored cursor, and date-range backfills that rewrite only touched months."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import changes
from orderlake.sources.warehouse import Warehouse


class CursorTable:
    """A target table whose rows carry their own high-water mark.

    ``pending(source)`` returns the source rows beyond the newest stored row.
    Rows and mark are one write, so a job that stops at any point neither
    repeats nor skips rows when it runs again.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark, self.path, self.column = spark, path.rstrip("/"), column

    def cursor(self) -> dt.datetime | None:
        try:
            return self.rows().agg(F.max(self.column)).first()[0]
        except AnalysisException:
            return None

    def pending(self, source: DataFrame) -> DataFrame:
        return changes.incremental_rows(source, self.cursor(), self.column)

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.path}/rows")

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/rows")


def backfill_mart(spark: SparkSession, old: DataFrame, fresh: DataFrame, path: str,
                  start: dt.date, end: dt.date) -> DataFrame:
    """Publish ``old`` by order month under ``path``, then replace only the months that ``[start, end]`` touches.

    Inside the range the fresh rows replace the old; other rows, even in the
    same month, stay. A month for which no row is left becomes empty.
    """
    table, month = Warehouse(spark, path), F.date_format("order_date", "yyyy-MM")
    part = F.coalesce(month, F.lit("none")).alias("_month")
    table.publish("mart", old.select("*", part), ["_month"], list(old.columns))
    months = [f"{m // 12}-{m % 12 + 1:02d}" for m in range(start.year * 12 + start.month - 1, end.year * 12 + end.month)]
    touched = table.current("mart", storage_columns=True).where(F.col("_month").isin(months)).drop("_month")
    rows = changes.backfill_range(touched, fresh, start, end)
    return table.publish_parts("mart", rows.select("*", part), "_month", months, list(old.columns))
