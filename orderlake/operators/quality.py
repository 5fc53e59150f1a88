"""Declared data checks over raw tables, staging and marts.

Each check is a query that passes when it finds nothing. The report builds
all of them into one plan and returns one row per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["model", "column_name", "check_name", "failures", "passed"]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` that occurs more than once, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-null ``column`` value that no parent row has in ``field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return (child.where(F.col(column).isNotNull())
            .join(keys, child[column] == keys["_parent_key"], "left_anti"))


def check_equal_rowcount(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: both row counts and their absolute difference (scalar subqueries, no join)."""
    ca = a.agg(F.count(F.lit(1))).scalar()
    cb = b.agg(F.count(F.lit(1))).scalar()
    spark = a.sparkSession
    return spark.range(1).select(ca.alias("count_a"), cb.alias("count_b"), F.abs(ca - cb).alias("diff"))


def _row(model: str, column: str, check: str, failures: DataFrame) -> DataFrame:
    return failures.select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), F.col("failures").cast("long").alias("failures"))


def _rows_of(model: str, counts: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    # ``counts`` has one row with a column of failures per check; it becomes one row per check.
    return counts.select(F.inline(F.array(*(F.struct(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
        F.coalesce(name, F.lit(0)).cast("long").alias("failures")) for name, column, check in checks))))


def _not_null_rows(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _rows_of(model, counts, [(c, c, "not_null") for c in columns])


def _key_rows(model: str, df: DataFrame, key: str, columns: Sequence[str] = ()) -> DataFrame:
    """Null and repeated values of ``key`` and nulls of the other ``columns``, all from one pass over the table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                  *[F.count_if(F.col(c).isNull()).alias(f"_{c}_nulls") for c in columns])
    counts = per_key.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("_rows"))).alias("_key_nulls"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("_repeated"),
        *[F.sum(f"_{c}_nulls").alias(f"_{c}_nulls") for c in columns])
    return _rows_of(model, counts, [("_key_nulls", key, "not_null"), ("_repeated", key, "unique"),
                                    *((f"_{c}_nulls", c, "not_null") for c in columns)])


def quality_report(raw_orders: DataFrame, raw_lines: DataFrame, stg_orders: DataFrame,
                   stg_lines: DataFrame, dim: DataFrame, fact_status: DataFrame,
                   fact_revenue: DataFrame) -> DataFrame:
    """The sixteen declared checks as (model, column_name, check_name, failures, passed)."""
    parts: list[DataFrame] = []
    parts.append(_key_rows("raw_orders", raw_orders, "order_id", ["customer_id"]))
    parts.append(_not_null_rows("raw_order_details", raw_lines, ["order_id", "product_id"]))
    parts.append(_row("raw_order_details", "order_id", "relationships",
                      check_relationship(raw_lines, "order_id", raw_orders, "order_id")
                      .agg(F.count(F.lit(1)).alias("failures"))))
    parts.append(_key_rows("stg_orders", stg_orders, "order_id"))
    parts.append(_not_null_rows("stg_order_details", stg_lines, ["order_id", "total_price"]))
    parts.append(_key_rows("dim_orders", dim, "order_id", ["total_revenue"]))
    parts.append(_row("fact_order_status", "*", "equal_rowcount",
                      check_equal_rowcount(fact_status, stg_orders).select(F.col("diff").alias("failures"))))
    parts.append(_not_null_rows("fact_product_revenue", fact_revenue, ["product_id", "net_revenue"]))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)
