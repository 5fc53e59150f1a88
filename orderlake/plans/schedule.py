"""Scheduled runs on a warehouse that keeps its tables from one run to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.load import load_landing, seed_warehouse
from orderlake.plans.refresh import current_raw, loaded_files, orders_in_files, publish_marts, refresh_orders
from orderlake.sources import landing, tables
from orderlake.sources.warehouse import Warehouse

# Waiting files are taken in three runs, as they had arrived by these times; the fourth finds none.
RUN_TIMES = (dt.datetime(2025, 1, 11, tzinfo=dt.timezone.utc), dt.datetime(2025, 1, 21, tzinfo=dt.timezone.utc), None, None)

RUN = "run_no int, files_loaded long, files_failed long, raw_orders long, raw_lines long, mart_revenue double"


def _log(warehouse: Warehouse, name: str, schema: str) -> DataFrame:
    """A log with one folder per run; empty before the first run."""
    try:
        return warehouse.spark.read.schema(schema).parquet(f"{warehouse.root}/schedule/{name}")
    except AnalysisException:
        return warehouse.spark.createDataFrame([], schema)


def finished_runs(warehouse: Warehouse) -> DataFrame:
    """One row per finished run: its files, the raw tables' rows after it and the order mart's revenue."""
    runs = _log(warehouse, "runs", RUN)
    return runs.select("run_no", *[c for c in runs.columns if c != "run_no"])


def run_once(spark: SparkSession, files: DataFrame, warehouse: Warehouse, until: dt.datetime | None = None,
             at: dt.datetime | None = None) -> None:
    """Load the files no earlier run has taken, bring the marts up to date and log the run.

    Takes files modified before ``until``, or all. A file is known by its key
    and modification time, so a file delivered again is new; one that failed
    is not tried again. Only orders with rows in the new files are recomputed.
    A run counts once its row is in the log: one that stopped earlier is
    done again by the next call, with the same result.
    """
    warehouse.create_raw_tables()
    runs = finished_runs(warehouse)
    run_no, logs = runs.count() + 1, f"{warehouse.root}/schedule"
    taken = _log(warehouse, "taken", "file_key string, modified_at timestamp, status string, rows_loaded long, run_no int")
    taken = taken.where(F.col("run_no") < run_no).select(F.col("file_key").alias("key"), F.col("modified_at").alias("time"))
    new = files if until is None else files.where(F.col("modified_at") < F.lit(until))
    new = new.join(taken, (F.col("file_key") == F.col("key")) & F.col("modified_at").eqNullSafe(F.col("time")), "left_anti")
    if not new.select("file_key").isEmpty():
        keys = landing.routed_files(new.select("file_key")).select("file_key")
        # Orders that lose rows are only known before the load; a stopped run's list is added to, not replaced.
        touched = f"{logs}/touched/run_no={run_no}"
        # The first run builds whole marts and needs no list.
        if run_no > 1:
            orders_in_files(warehouse, keys).write.mode("append").parquet(touched)
        report = load_landing(spark, new, warehouse, at)
        if run_no > 1:
            orders_in_files(warehouse, loaded_files(report)).write.mode("append").parquet(touched)
            refresh_orders(warehouse, spark.read.parquet(touched), at)
        (new.select("file_key", "modified_at").join(report, "file_key").select("file_key", "modified_at", "status", "rows_loaded")
         .write.mode("overwrite").parquet(f"{logs}/taken/run_no={run_no}"))
    if run_no == 1:
        publish_marts(spark, warehouse, *current_raw(warehouse), at)
    outcomes = _log(warehouse, "taken", "status string, run_no int").where(F.col("run_no") == run_no).agg(
        F.count_if(F.col("status") == "loaded").alias("files_loaded"), F.count_if(F.col("status") == "failed").alias("files_failed"))
    orders, lines = (raw.agg(F.count(F.lit(1))).scalar() for raw in current_raw(warehouse))
    revenue = warehouse.released("marts")["dim_orders"].agg(
        F.coalesce(F.sum(F.col("total_revenue").cast("decimal(30,8)")), F.lit(0)).cast("double")).scalar()
    (outcomes.select("*", orders.alias("raw_orders"), lines.alias("raw_lines"), revenue.alias("mart_revenue"))
     .write.mode("overwrite").parquet(f"{logs}/runs/run_no={run_no}"))


def scheduled_runs(spark: SparkSession, root: str, until: tuple[dt.datetime | None, ...] = RUN_TIMES,
                   at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Run the load and mart build once per entry of ``until`` on one warehouse, each on what the last one left.

    The warehouse starts with the current raw rows. Returns its run log.
    """
    warehouse = Warehouse(spark, work_dir(spark, "schedule"))
    seed_warehouse(spark, root, warehouse)
    for time in until:
        run_once(spark, tables.landing_files(spark, root), warehouse, time, at)
    return finished_runs(warehouse)
