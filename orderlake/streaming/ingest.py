"""Continuous landing ingest: each landing file is loaded once, as it arrives.

The landing table is read as a stream; every micro-batch runs the batch load
job on the files it brings. Keys already loaded are recorded in the
warehouse and skipped, so a re-delivered key is not re-read (corrections go
through a replay). The stream checkpoint and the loaded-key log make a
restart resume where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.context import DEFAULT_RUN_AT, work_dir
from orderlake.plans.load import load_landing, seed_warehouse
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources import tables
from orderlake.sources.warehouse import Warehouse
from orderlake.streaming.status import table_stream


def ingest_batch(warehouse: Warehouse, at: dt.datetime | None):
    """``foreachBatch`` body: load the batch's new keys and record them with the batch report."""
    spark = warehouse.spark
    seen_path = f"{warehouse.root}/ingest/seen_keys"
    report_path = f"{warehouse.root}/ingest/reports"

    def run(batch: DataFrame, batch_id: int) -> None:
        try:
            seen = spark.read.parquet(seen_path).where(F.col("batch_id") != batch_id).select("file_key")
            fresh = batch.join(seen, "file_key", "left_anti")
        except AnalysisException:
            # No batch has completed yet: nothing has been seen.
            fresh = batch
        fresh = fresh.dropDuplicates(["file_key"]).checkpoint()
        report = load_landing(spark, fresh, warehouse, at)
        report.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{report_path}/batch_id={batch_id}")
        fresh.select("file_key").write.mode("overwrite").parquet(f"{seen_path}/batch_id={batch_id}")

    return run


def stream_ingest(spark: SparkSession, root: str, warehouse: Warehouse, checkpoint: str,
                  at: dt.datetime | None = DEFAULT_RUN_AT, max_files: int | None = None,
                  source: str | None = None) -> None:
    """Load every landing file available now, resuming from ``checkpoint``.

    ``source`` names a folder that receives landing rows as Parquet files;
    by default the landing table under ``root`` is the stream.
    """
    stream = table_stream(spark, root, tables.LANDING_FILES, max_files, source=source)
    q = (stream.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(ingest_batch(warehouse, at)).trigger(availableNow=True).start())
    q.awaitTermination()


def stream_ingest_landing(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landing files into a warehouse seeded from the raw tables; returns raw orders."""
    wh = Warehouse(spark, work_dir(spark, "stream_ingest"))
    seed_warehouse(spark, root, wh)
    stream_ingest(spark, root, wh, f"{wh.root}/ingest/checkpoint")
    return wh.raw("raw_orders").select(*ORDER_COLUMNS, "source_file")
