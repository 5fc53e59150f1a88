"""Preparation jobs: canonical, validated, deduplicated and enriched order data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import blank_to_null, customer_key, month_start, strip_ws
from orderlake.operators import prepare, reports, staging
from orderlake.plans.context import work_dir
from orderlake.plans.dashboard import dim, lines
from orderlake.sources import tables
from orderlake.sources.warehouse import Warehouse

DEFAULT_SALT = "orderlake"


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders in canonical form."""
    return prepare.normalize_orders(tables.order_headers(spark, root))


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Broken rules of every raw order row."""
    return prepare.validate_orders(tables.order_headers(spark, root), tables.customer_accounts(spark, root))


def validate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Broken rules of every raw line."""
    return prepare.validate_lines(tables.order_lines(spark, root), tables.order_headers(spark, root),
                                  tables.products(spark, root))


def dedupe_latest_orders(spark: SparkSession, root: str) -> DataFrame:
    """The latest delivery of each order id."""
    return prepare.dedupe_latest_orders(tables.order_headers(spark, root))


def curated_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return prepare.curated_split(tables.order_headers(spark, root), tables.order_lines(spark, root))


def curated_orders(spark: SparkSession, root: str) -> DataFrame:
    """Final order layer, written as a table with its rejected rows kept apart."""
    curated, rejected = curated_split(spark, root)
    wh = Warehouse(spark, work_dir(spark, "curated"))
    wh.publish("curated_rejects", rejected)
    return wh.publish("curated_orders", curated)


def current_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures over the curated order layer."""
    curated, _ = curated_split(spark, root)
    rows = curated.withColumn("days_to_ship", F.datediff("shipped_date", "order_date").cast("long"))
    return reports.kpi_summary(rows)


def enrich_lines(spark: SparkSession, root: str) -> DataFrame:
    """Joined lines with product and customer attributes."""
    return prepare.enrich_lines(tables.order_lines(spark, root), tables.order_headers(spark, root),
                                tables.products(spark, root), tables.customer_accounts(spark, root))


def mask_pii(spark: SparkSession, root: str, salt: str = DEFAULT_SALT) -> DataFrame:
    """Raw orders with recipient names pseudonymized and addresses redacted."""
    return prepare.mask_pii(tables.order_headers(spark, root), salt)


def top_products_named(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top products by revenue with catalogue name and category."""
    top = reports.top_products_share(lines(spark, root), k)
    prod = tables.products(spark, root).select(
        F.col("product_id"), strip_ws("product_name").alias("p_name"), F.col("category").alias("p_cat"))
    # The top list has k rows, so ranking it in one partition is bounded by k.
    ranked = top.join(prod, "product_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("net_revenue"), "product_id")).cast("int"))
    return ranked.select(
        "rank", "product_id", F.coalesce("p_name", F.lit("unknown")).alias("product_name"),
        F.coalesce("p_cat", F.lit("unknown")).alias("category"), "net_revenue", "share_pct")


def category_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and distinct orders per product category and order month."""
    raw_lines = tables.order_lines(spark, root)
    parts = staging.order_parts(raw_lines)
    lines = prepare.line_revenue_inputs(raw_lines).select("order_id", "product_id", F.col("total_price").alias("net_revenue"))
    category = F.coalesce("category", F.lit("unknown")).alias("category")
    orders = tables.order_headers(spark, root).select("order_id", "order_date")
    rows = (lines.repartition(parts, "order_id").join(orders.repartition(parts, "order_id"), "order_id")
            .join(tables.products(spark, root).select("product_id", category), "product_id", "left")
            .fillna("unknown", ["category"]))
    return rows.groupBy(month_start("order_date").alias("order_month"), "category").agg(
        F.sum("net_revenue").cast("double").alias("net_revenue"),
        F.countDistinct("order_id").alias("orders"))


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k customers with the highest revenue, with orders, on-time share and company name."""
    d = dim(spark, root).withColumn("customer_id", customer_key("customer_id")).where(
        F.col("customer_id").isNotNull())
    perf = reports.performance_by(d, "customer_id", revenue=True)
    top = perf.orderBy(F.desc("revenue"), "customer_id").limit(k)
    acct = tables.customer_accounts(spark, root).select(
        customer_key("customer_id").alias("customer_id"), "company_name")
    return (top.join(acct, "customer_id", "left")
            .select("customer_id", "company_name", "orders", "revenue", "on_time_pct")
            .orderBy(F.desc("revenue"), "customer_id"))


def country_shipping_performance(spark: SparkSession, root: str) -> DataFrame:
    """Orders, on-time and late shares and mean days to ship per normalized country."""
    headers = tables.order_headers(spark, root)
    spell = prepare.country_spellings(headers)
    d = dim(spark, root)
    d = d.join(spell, F.lower(blank_to_null(d["ship_country"])) == spell["country_group"], "left")
    d = d.withColumn("country", F.col("canonical"))
    return reports.performance_by(d, "country", late=True, days=True).select(
        F.col("country").alias("ship_country"), "orders", "on_time_pct", "late_pct", "avg_days_to_ship")
