"""Preparation jobs agree with independent DuckDB statements."""

from __future__ import annotations

import pytest

from orderlake.plans import prepare, prepare_sql
from tests.oracle import assert_matches

CASES = [
    ("normalize_orders", prepare.normalize_orders, prepare_sql.NORMALIZE_ORDERS_SQL),
    ("validate_orders", prepare.validate_orders, prepare_sql.VALIDATE_ORDERS_SQL),
    ("validate_lines", prepare.validate_lines, prepare_sql.VALIDATE_LINES_SQL),
    ("enrich_lines", prepare.enrich_lines, prepare_sql.ENRICH_LINES_SQL),
    ("category_revenue_monthly", prepare.category_revenue_monthly, prepare_sql.CATEGORY_REVENUE_MONTHLY_SQL),
    ("mask_pii", prepare.mask_pii, prepare_sql.MASK_PII_SQL),
    ("top_products_named", prepare.top_products_named, prepare_sql.TOP_PRODUCTS_NAMED_SQL),
    ("top_customers", prepare.top_customers, prepare_sql.TOP_CUSTOMERS_SQL),
    ("country_shipping_performance", prepare.country_shipping_performance,
     prepare_sql.COUNTRY_SHIPPING_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, name, job, sql):
    root = f"{data_root}/{folder}"
    assert_matches(job(spark, root), root, sql)


def test_dedupe_latest_keeps_one_latest_row_per_order(spark, data_root):
    from orderlake.sources import tables
    from pyspark.sql import functions as F
    root = f"{data_root}/odd"
    raw = tables.order_headers(spark, root)
    out = prepare.dedupe_latest_orders(spark, root)
    assert out.count() == raw.select("order_id").distinct().count()
    assert out.groupBy("order_id").count().where("count > 1").count() == 0
    latest = raw.groupBy("order_id").agg(F.max(F.struct("landed_at", "source_file")).alias("m"))
    chosen = out.join(latest, "order_id").where(
        (F.col("landed_at") != F.col("m.landed_at")) | (F.col("source_file") != F.col("m.source_file")))
    assert chosen.count() == 0
    # Applying it twice equals once.
    from orderlake.operators.prepare import dedupe_latest_orders
    assert dedupe_latest_orders(out).exceptAll(out).count() == 0


DEDUPE_CASES = [
    ("dedupe_latest_orders", prepare.dedupe_latest_orders, prepare_sql.DEDUPE_LATEST_ORDERS_SQL),
    ("curated_orders", prepare.curated_orders, prepare_sql.CURATED_ORDERS_SQL),
    ("current_kpi_summary", prepare.current_kpi_summary, prepare_sql.CURRENT_KPI_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", DEDUPE_CASES, ids=[c[0] for c in DEDUPE_CASES])
def test_latest_delivery_jobs_match_duckdb(spark, data_root, name, job, sql):
    # The sample tables have no ties between differing latest deliveries, so the choice is unique.
    root = f"{data_root}/sf0.01"
    assert_matches(job(spark, root), root, sql)
