"""Reading the order data tables that live as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_HEADERS = "order_headers"
ORDER_LINES = "order_lines"
STATUS_CHANGES = "order_status_changes"
LOAD_RUNS = "load_runs"
LANDING_FILES = "landing_files"
PRODUCTS = "products"
CUSTOMER_ACCOUNTS = "customer_accounts"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def order_headers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_HEADERS)


def order_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_LINES)


def status_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, STATUS_CHANGES)


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LOAD_RUNS)


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_FILES)


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRODUCTS)


def customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CUSTOMER_ACCOUNTS)
