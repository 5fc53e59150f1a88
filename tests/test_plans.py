"""Plan properties: filters and column pruning reach the scans; results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from orderlake.plans import dashboard
from tests.oracle import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scans(spark, data_root):
    root = f"{data_root}/sf0.01"
    df = dashboard.top_products_monthly(spark, root, dt.date(2023, 1, 1), dt.date(2023, 6, 30), [17, 4])
    plan = _plan(df)
    assert "GreaterThanOrEqual(order_date,2023-01-01)" in plan
    assert "In(product_id, [17,4])" in plan
    assert "ReadSchema: struct<order_id:bigint,order_date:date>" in plan
    assert "source_file" not in plan.split("order_lines.parquet")[1].split("ReadSchema")[1].split("\n")[0]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    root = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([spark_rows(dashboard.kpi_summary(spark, root)),
                            spark_rows(dashboard.top_products_share(spark, root)),
                            sorted(spark_rows(dashboard.monthly_timeline(spark, root)))])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
