"""Load jobs: landing files into the raw tables, with per-file replay semantics.

The whole load is a handful of Spark jobs, not one job per file: all routed
files are split and typed in one pass, staged once, and each raw table gets a
single dynamic-partition overwrite covering every file that parsed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.marts import run_time
from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.schemas import FEEDS, ORDER_COLUMNS, LINE_COLUMNS, ROUTES
from orderlake.sources import landing, tables
from orderlake.sources.warehouse import Warehouse

REPORT_COLUMNS = ["file_key", "target_table", "status", "rows_loaded"]


def stage_files(spark: SparkSession, files: DataFrame, stage_dir: str) -> dict[str, DataFrame]:
    """Split every routed file once; returns the typed records per raw table.

    The split records are written to ``stage_dir``, so file contents are read
    and split once and later steps type the stored fields.
    """
    routed = landing.route_files(files).where(F.col("target_table").isNotNull())
    recs = landing.records(routed).drop("raw_line")
    recs.write.mode("error").partitionBy("target_table").parquet(f"{stage_dir}/records")
    stored = spark.read.schema(recs.schema).parquet(f"{stage_dir}/records")
    return {table: landing.bind_fields(stored.where(F.col("target_table") == table), schema).drop("fields")
            for table, schema in FEEDS.items()}


def outcomes_of(files: DataFrame, staged: dict[str, DataFrame]) -> DataFrame:
    """Per landing file: target table, whether it parsed and its data rows."""
    routed = landing.routed_files(files.select("file_key"))
    return reduce(DataFrame.unionByName, (
        landing.file_outcomes(routed.where(F.col("target_table") == table), bound) for table, bound in staged.items()))


def load_report(files: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per landing file: skipped (no route), failed (a row did not parse) or loaded."""
    j = files.select("file_key").join(outcomes, "file_key", "left")
    status = (F.when(F.col("target_table").isNull(), F.lit("skipped"))
              .when(~F.col("parsed"), F.lit("failed")).otherwise(F.lit("loaded")))
    return j.select("file_key", "target_table", status.alias("status"),
                    F.when(F.col("parsed"), F.col("data_rows")).alias("rows_loaded"))


def load_landing(spark: SparkSession, files: DataFrame, warehouse: Warehouse,
                 at: dt.datetime | None = None) -> DataFrame:
    """Load every routable landing file into the raw tables and return the per-file report.

    Creates the raw tables if absent. A file replaces its earlier rows only if
    all its data rows parse; a failed file, or one whose text cannot be read
    (null), keeps its earlier rows. Header-only and empty files leave their
    file with no rows. Running it again with the same files gives the same
    tables.
    """
    warehouse.create_raw_tables()
    stage_dir = f"{warehouse.root}/staging/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    staged = stage_files(spark, files, stage_dir)
    load_report(files, outcomes_of(files, staged)).write.parquet(f"{stage_dir}/report")
    report = spark.read.parquet(f"{stage_dir}/report")
    for table, bound in staged.items():
        loaded = report.where((F.col("status") == "loaded") & (F.col("target_table") == table))
        rows = bound.join(loaded, "file_key", "left_semi").select(
            *[f.name for f in FEEDS[table].fields], run_time(at).alias("ingested_at"), F.col("file_key").alias("source_file"))
        emptied = loaded.where(F.col("rows_loaded") == 0).select(F.col("file_key").alias("source_file"))
        warehouse.replace_files(table, rows, emptied)
    # The report is published last, so it never claims a load that did not complete.
    return warehouse.publish("load_report", report)


def seed_warehouse(spark: SparkSession, root: str, warehouse: Warehouse) -> None:
    """Start a warehouse from the current raw rows (``order_headers`` and ``order_lines``)."""
    for table, name in (("raw_orders", tables.ORDER_HEADERS), ("raw_order_details", tables.ORDER_LINES)):
        warehouse.adopt(table, tables.table_path(root, name), time_column="landed_at")


def loaded_warehouse(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT
                     ) -> tuple[Warehouse, DataFrame]:
    """A new warehouse seeded from the raw tables with the waiting landing files loaded onto it."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"))
    seed_warehouse(spark, root, wh)
    report = load_landing(spark, tables.landing_files(spark, root), wh, at)
    return wh, report


def restore_raw_orders(spark: SparkSession, archive: DataFrame, warehouse: Warehouse,
                       at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Rebuild the raw orders from archived feed text ``(file_key, body)`` alone; returns the rebuilt rows.

    ``warehouse`` must not hold raw orders yet. The archive is only read. The
    load report names files that cannot be restored; the others are complete.
    """
    load_landing(spark, archive.select("file_key", "body"), warehouse, at)
    return warehouse.raw("raw_orders").select(*ORDER_COLUMNS, "source_file")


# ---- jobs over a data root --------------------------------------------------------------------

def sync_storage_folder(spark: SparkSession, folder: str, warehouse: Warehouse, prefix: str = "",
                        at: dt.datetime | None = None) -> DataFrame:
    """Load every file under ``folder`` whose path starts with ``prefix``; returns one row per file found.

    Files are stored objects at any depth, empty ones included; ``file_key``
    is the path inside the folder. A file that cannot be loaded is reported
    and stops no other. Syncing an unchanged folder again changes no table.
    """
    files = landing.read_landing_folder(spark, folder, prefix)
    report = load_landing(spark, files, warehouse, at)
    return report.join(files.select("file_key", "size_bytes"), "file_key").select(
        "file_key", "size_bytes", "target_table", "status", "rows_loaded")


def route_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Routable CSV keys of the landing area with their raw table."""
    return landing.routed_files(tables.landing_files(spark, root).select("file_key"), ROUTES)


def parse_landing_orders(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Typed order rows of every orders file whose data rows all parse, with lineage."""
    rows, _ = landing.parse_routed(tables.landing_files(spark, root), "raw_orders")
    return rows.select(*ORDER_COLUMNS, "source_file", run_time(at).alias("ingested_at"))


def parse_landing_lines(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Typed line rows of every order_details file whose data rows all parse, with lineage."""
    rows, _ = landing.parse_routed(tables.landing_files(spark, root), "raw_order_details")
    return rows.select(*LINE_COLUMNS, "source_file", run_time(at).alias("ingested_at"))


def load_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Whole load job on a new warehouse seeded from the raw tables; returns the per-file report."""
    _, report = loaded_warehouse(spark, root)
    return report


def raw_orders_after_load(spark: SparkSession, root: str) -> DataFrame:
    """The raw orders table after the landing files are loaded."""
    wh, _ = loaded_warehouse(spark, root)
    return wh.raw("raw_orders").select(*ORDER_COLUMNS, "source_file")


def raw_lines_after_load(spark: SparkSession, root: str) -> DataFrame:
    """The raw order-lines table after the landing files are loaded."""
    wh, _ = loaded_warehouse(spark, root)
    return wh.raw("raw_order_details").select(*LINE_COLUMNS, "source_file")


def archive_raw_files(spark: SparkSession, root: str, load_date: dt.date | None = None) -> DataFrame:
    """Unmodified data lines of routed files, written partitioned by load date and file."""
    load_date = load_date or DEFAULT_RUN_AT.date()
    wh = Warehouse(spark, work_dir(spark, "archive"))
    rows = landing.archive_records(tables.landing_files(spark, root), load_date)
    rows = rows.withColumn("file_part", F.sha2("file_key", 256))
    return wh.publish("raw_archive", rows.repartition("load_date", "file_part"),
                      partition_by=["load_date", "file_part"]).drop("file_part").select(
        "file_key", "line_number", "raw_line", "load_date")


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Header columns missing, extra or moved in each routed landing file."""
    return landing.schema_drift(tables.landing_files(spark, root))


def dead_letter_landing(spark: SparkSession, root: str, at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Split every data line of the waiting orders files into accepted and quarantined lines.

    Accepted lines are written to the raw orders table of a new warehouse;
    rejected lines go, with their raw text and reasons, to a dead-letter table.
    Returns one row per data line with its outcome.
    """
    wh = Warehouse(spark, work_dir(spark, "dead_letter"))
    wh.create_raw_tables()
    split = wh.publish("landing_lines_checked", landing.dead_letter_split(tables.landing_files(spark, root)))
    wh.publish("dead_letter_orders", split.where(~F.col("accepted")).select(
        "file_key", "line_number", "raw_line", "reasons"))
    accepted = split.where(F.col("accepted")).select(
        *ORDER_COLUMNS, run_time(at).alias("ingested_at"), F.col("file_key").alias("source_file"))
    wh.replace_files("raw_orders", accepted)
    return split.select("file_key", "line_number", "order_id", "accepted", "reasons")


def replay_files(spark: SparkSession, files: DataFrame, warehouse: Warehouse,
                 at: dt.datetime | None = DEFAULT_RUN_AT) -> DataFrame:
    """Reload named files from new content ``(file_key, body)``; returns the load report.

    A file's old rows are dropped only once its new content has parsed; new
    content that does not parse leaves the table unchanged.
    """
    return load_landing(spark, files.select("file_key", "body"), warehouse, at)
